"""Pack tokenised documents into training sequences of a fixed number of tokens.

Each partition keeps a bounded number of open sequences. A document first fills
whole sequences of its own; its rest goes into the open sequence it fits best.
When it fits none and no more may be opened, its beginning fills up the fullest
sequence, which is emitted, and the remainder is placed anew. So every emitted
sequence is full. The few open sequences that partitions end with are merged in
groups, level by level, until one rest is left. That rest becomes sequences whose
lengths are powers of two, which need no padding.

A piece is a run of one document's tokens in one sequence. Its ``ids`` are
little-endian unsigned 32-bit numbers. Sequence ids are unique but not dense.

Edge cases: a NULL or empty text is its end token alone; rows that repeat an id
are packed as documents of their own; an empty table gives no pieces; long texts
are tokenised whole. Other columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.common import saved

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "key {key}, start long, ids binary, doc_tokens long, sequence_id long, offset long, part long"
#: A mark in a text that the vocabulary has an id of its own for, beyond the ranked tokens.
MARK, MARK_ID = "<|endoftext|>", 50_256
#: Open sequences of so many partitions are merged in one task.
MERGED_TOGETHER = 64


class Encoder:
    """Byte-level BPE that remembers the tokens of words it has seen, up to ``remembered`` of them.

    The vocabulary never merges across a space that stands alone before a word, so
    a text is the sum of its space-led words. A text with wider gaps is encoded as a whole.
    """

    def __init__(self, vocabulary: str, remembered: int = 300_000):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes | None] = {}
        self._remembered = remembered

    def _ids(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text, four bytes each; the vocabulary's mark in it counts as one token."""
        if MARK in text:
            return np.array([MARK_ID], "<u4").tobytes().join([self.encode(part) if part else b"" for part in text.split(MARK)])
        first, *words = text.split(" ")
        if not words:
            return self._ids(text)
        known = self._known
        if len(known) > self._remembered:
            known.clear()
        for word in set(words).difference(known):
            # White space next to the separating space belongs to one gap with it.
            known[word] = None if not word or word[0].isspace() or word[-1].isspace() else self._ids(" " + word)
        parts = [known[word] for word in words]
        if None in parts or not first or first[-1].isspace():
            return self._ids(text)
        return self._ids(first) + b"".join(parts)


class _Packer:
    """Best-fit packing of one partition's documents into at most ``most_open`` open sequences."""

    def __init__(self, size: int, most_open: int, first_id: int):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.open: list[list] = []  # [sequence id, tokens held, pieces]

    def _new(self) -> list:
        self.next_id += 1
        return [self.next_id - 1, 0, []]

    def _put(self, sequence: list, key, ids: bytes, start: int, length: int, total: int) -> None:
        sequence[2].append((key, start, ids[4 * start:4 * (start + length)], total, sequence[0], sequence[1]))
        sequence[1] += length

    def add(self, key, ids: bytes) -> Iterator[tuple]:
        """Place a document; gives the pieces of the sequences that it completes."""
        total, start = len(ids) // 4, 0
        while start < total:
            left = total - start
            fits = [s for s in self.open if s[1] + left <= self.size] if left < self.size else []
            if fits:
                chosen = max(fits, key=lambda s: s[1])
            elif left >= self.size or len(self.open) < self.most_open:
                chosen = self._new()
                self.open.append(chosen)
            else:
                chosen = max(self.open, key=lambda s: s[1])
            length = min(left, self.size - chosen[1])
            self._put(chosen, key, ids, start, length, total)
            start += length
            if chosen[1] == self.size:
                self.open.remove(chosen)
                yield from chosen[2]


def _frame(pieces: list[tuple], part: int | None) -> pd.DataFrame:
    frame = pd.DataFrame(pieces, columns=["key", "start", "ids", "doc_tokens", "sequence_id", "offset"])
    return frame.assign(part=pd.array([part] * len(frame), "Int64"))


def _merge(size: int, level: int, last: bool):
    """Refill the open sequences of one group of partitions, in order; the rest goes up a level or ends the corpus."""

    def of(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        group = int(keys[0])
        rows = rows.sort_values(["part", "sequence_id", "offset"])
        left = int(rows["ids"].str.len().sum()) // 4
        next_id = (level << 56) + (group << 24)
        out, room, offset, first_of_rest = [], 0, 0, 0
        for key, start, ids, total in zip(rows["key"], rows["start"], rows["ids"], rows["doc_tokens"], strict=True):
            at, n = 0, len(ids) // 4
            while at < n:
                if not room:
                    if left < size and not first_of_rest:
                        first_of_rest = next_id
                    room = size if left >= size else 1 << (left.bit_length() - 1) if last else left
                    next_id, offset = next_id + 1, 0
                take = min(room, n - at)
                out.append((key, start + at, ids[4 * at:4 * (at + take)], total, next_id - 1, offset))
                at, room, offset, left = at + take, room - take, offset + take, left - take
        frame = _frame(out, None)
        if not last and first_of_rest:
            frame.loc[frame["sequence_id"] >= first_of_rest, "part"] = group
        return frame

    return of


def pack(documents: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None,
         end_id: int = 1, size: int = 2048, most_open: int = 16) -> DataFrame:
    """Pieces (``key``, ``start``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``) of all documents.

    ``vocabulary`` is a file of ranked byte tokens on every executor, by default
    ``byte_bpe_50k.tiktoken`` in the folder named by TOKENIZER_DIR. ``end_id`` ends each document.
    """
    schema = PIECES.format(key=documents.schema[key].dataType.simpleString())
    end = np.array([end_id], "<u4").tobytes()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        encoder = Encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        packer = _Packer(size, most_open, part << 32)
        for batch in batches:
            done: list[tuple] = []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                done.extend(packer.add(key, encoder.encode(text) + end))
                if len(done) >= 2000:
                    yield _frame(done, None)
                    done = []
            yield _frame(done, None)
        yield _frame([piece for s in packer.open for piece in s[2]], part)

    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    level = saved(rows.mapInPandas(place, schema), "packed")
    packed, number = level.where("part is null"), 1
    while (top := level.agg(F.max("part")).first()[0]) is not None:
        last = top < MERGED_TOGETHER
        merged = level.where("part is not null").groupBy(F.floor(F.col("part") / MERGED_TOGETHER).alias("group"))
        level = saved(merged.applyInPandas(_merge(size, number, last), schema), f"merged-{number}")
        packed, number = packed.unionByName(level.where("part is null")), number + 1
    return packed.drop("part").withColumnRenamed("key", key)
