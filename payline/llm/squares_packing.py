"""Pack tokenised documents into the fewest sequences, by the sum-of-squares rule.

Only documents longer than a sequence are cut, into whole sequences and a rest. Each
piece goes where the sum of squares becomes smallest: for every size of gap, count the
open sequences that have it, and add up the squared counts. That keeps many kinds of gap
on offer, so later pieces find one that they fill exactly.

1. Each partition tokenises and places its documents as they come, which fills most
   sequences to the last token.
2. The pieces of sequences that were left open meet again, for ``TOGETHER`` partitions at
   once. They are placed anew, longest first, which closes most gaps. Only their
   lengths travel for this, not their tokens.

Edge cases: a NULL or empty text is its end token alone; rows that repeat an id, and rows
without one, are documents of their own; an empty table gives no pieces; texts are
tokenised whole. Other columns are ignored. Sequence ids are unique but not dense.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.common import saved
from payline.llm.word_ends import WordEndEncoder

#: Partitions whose open sequences are packed anew together.
TOGETHER = 32
#: Pieces that a partition holds in open sequences; beyond that they are left to the second step.
MOST_HELD = 40_000
#: Times that the second step tries to close the gaps which are left.
ROUNDS = 4
PIECES = "key {key}, piece int, start long, ids binary, sequence_id long, offset long, place long"


class SquaresPacker:
    """Places items by length, so that the squared numbers of open sequences per gap sum to the least."""

    def __init__(self, size: int):
        self.size = size
        self._count = np.zeros(size + 1, np.int64)
        self._open: list[list[list]] = [[] for _ in range(size + 1)]

    def add(self, item, length: int) -> list | None:
        """Place an item; gives the items of the sequence that it fills, if it does."""
        if length == self.size:
            return [item]
        count, after = self._count, self.size - length
        # Filling a gap g leaves g - length: one count falls, the other rises unless nothing is left.
        change = 2 * (count[:after + 1] - count[length:] + 1)
        change[0] -= 2 * count[0] + 1
        change[count[length:] == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        if change[left] <= 2 * count[after] + 1:
            sequence = self._open[left + length].pop()
            count[left + length] -= 1
        else:
            sequence, left = [], after
        sequence.append(item)
        if not left:
            return sequence
        self._open[left].append(sequence)
        count[left] += 1
        return None

    def rest(self) -> list[list]:
        """The items of every sequence that is still open."""
        return [sequence for alike in self._open for sequence in alike]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["key", "piece", "start", "ids", "sequence_id", "offset", "place"])
    return frame.astype({"sequence_id": "Int64", "offset": "Int64"})


def _place(vocabulary: str | None, end: bytes, size: int):
    """Body: the pieces of a partition's documents; those of sequences left open have no place yet."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEndEncoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer, held, done = SquaresPacker(size), 0, []
        place = sequence_id = TaskContext.get().partitionId() << 36
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                for number, at in enumerate(range(0, len(ids), 4 * size)):
                    piece = ids[at:at + 4 * size]
                    full = packer.add((key, number, at // 4, piece, place), len(piece) // 4)
                    place, held = place + 1, held + 1
                    if full:
                        offset, held = 0, held - len(full)
                        for *item, own_place in full:
                            done.append((*item, sequence_id, offset, own_place))
                            offset += len(item[3]) // 4
                        sequence_id += 1
                if held > MOST_HELD:
                    done += [(*item[:4], None, None, item[4]) for sequence in packer.rest() for item in sequence]
                    packer, held = SquaresPacker(size), 0
                if len(done) >= 2000:
                    yield _frame(done)
                    done = []
        yield _frame(done + [(*item[:4], None, None, item[4]) for sequence in packer.rest() for item in sequence])

    return of


def fewest(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Sequences of item numbers, each at most ``size`` long in all: longest first, and anew while that saves any."""
    items, closed, best = np.argsort(-lengths, kind="stable"), [], None
    for _ in range(ROUNDS):
        packer = SquaresPacker(size)
        full = [done for i in items.tolist() if (done := packer.add(i, int(lengths[i])))]
        rest = packer.rest()
        if best is not None and len(full) + len(rest) >= len(best):
            break
        closed, best = closed + full, rest
        items = np.array(sorted((i for s in rest for i in s), key=lambda i: (-lengths[i], i)), np.int64)
    return closed + (best or [])


def _pack_again(size: int):
    """Grouped body: a sequence and an offset for each of the pieces that several partitions had left."""

    def of(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequences = fewest(lengths, size)
        number = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
        item = np.concatenate(sequences).astype(np.int64)
        own = lengths[item]
        before = np.cumsum(own) - own
        first = np.flatnonzero(np.diff(number, prepend=-1))
        return pd.DataFrame({"place": rows["place"].to_numpy()[item], "new_sequence": (1 << 62) + (int(keys[0]) << 36) + number,
                             "new_offset": before - before[first][number]})

    return of


def pack(documents: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None,
         end_id: int = 0, size: int = 2048) -> DataFrame:
    """Pieces (``key``, ``piece``, ``start``, ``ids``, ``sequence_id``, ``offset``) of all documents.

    ``ids`` are little-endian unsigned 32-bit numbers. ``vocabulary`` is a ``tokenizers`` file with word ends
    on every executor, by default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR. ``end_id`` ends each document.
    """
    schema = PIECES.format(key=documents.schema[key].dataType.simpleString())
    end = np.array([end_id], "<u4").tobytes()
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pieces = saved(rows.mapInPandas(_place(vocabulary, end, size), schema), "squares-packed")
    left = pieces.where("sequence_id is null")
    again = (left.select("place", (F.length("ids") / 4).cast("long").alias("length"))
             .groupBy(F.floor(F.shiftright("place", 36) / TOGETHER).alias("group"))
             .applyInPandas(_pack_again(size), "place long, new_sequence long, new_offset long"))
    placed = left.drop("sequence_id", "offset").join(again, "place").withColumnsRenamed(
        {"new_sequence": "sequence_id", "new_offset": "offset"})
    return pieces.where("sequence_id is not null").unionByName(placed).drop("place").withColumnRenamed("key", key)
