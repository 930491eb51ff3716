"""Align the tokens of two vocabularies over a whole corpus, and count which tokens stand for one another.

Each document's text, led by a space, is encoded with a byte-level and with a piece vocabulary.
``token_groups`` aligns the two over the text's bytes. What matters for a corpus is how often two
tokens are linked, and in how many documents:

1. Each task keeps an inverted list for each pair of linked tokens: the documents in which it is
   linked, as a compressed bitmap (places, or bits where that is shorter). Further bitmaps, one for each
   binary digit, hold how many more links than one a document has.
2. Bitmaps of the same pair are merged over neighbouring tasks. Counting their ones gives the documents
   and links of each pair in the corpus.
3. Each bitmap leads its pair's counts back to the documents in it, where they are summed.

So a pair that is linked in every document travels as bits, not as a row for each document.

Edge cases: a NULL or empty text, and one that a side's tokens do not give back byte by byte (the piece vocabulary
writes a space for one other character), has no tokens: its counts are 0 and its groups are empty. Special
tokens in a text are ordinary text; rows that repeat an id, and rows without one, are documents of their own;
an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.common import saved
from payline.llm.token_groups import ID_BITS, Aligner

#: Documents of one task that share bitmaps, as a power of two, and tasks whose bitmaps are merged.
PLACE_BITS, TASK_BITS = 12, 3
#: Links that a task holds before it writes their bitmaps.
MOST_LINKS = 3_000_000
#: Columns of a document's row, and of a bitmap's row.
DOCUMENT = {"number": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string"}
BITMAP = {"pair": "long", "digit": "int", "dense": "boolean", "block": "long", "ones": "long", "places": "binary"}
_ARROW = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}


def _bitmaps(links: np.ndarray, first_place: int) -> pa.Table:
    """Bitmaps of the documents of each pair. ``links`` has a number for each link: its pair, then its document's place."""
    keys, times = np.unique(links, return_counts=True)
    digits = [(0, keys)] + [(d + 1, keys[(times - 1) >> d & 1 > 0]) for d in range(int(times.max() - 1).bit_length())]
    tables = []
    for digit, own in digits:
        pair, place = own >> PLACE_BITS, (own & (1 << PLACE_BITS) - 1).astype(np.int64)
        begins = np.append(np.flatnonzero(np.diff(pair, prepend=-1)), len(pair))
        ones = np.diff(begins)
        dense = 2 * ones > 2 + (1 << PLACE_BITS) // 8
        sparse = np.repeat(~dense, ones)
        ends = np.append(0, np.cumsum(2 * ones[~dense])).astype(np.int32)
        listed = pa.Array.from_buffers(pa.binary(), int((~dense).sum()), [
            None, pa.py_buffer(ends), pa.py_buffer((first_place + place[sparse]).astype("<u2"))])
        full = []
        for i in np.flatnonzero(dense):
            bits = np.zeros(1 << PLACE_BITS, np.uint8)
            bits[place[begins[i]:begins[i + 1]]] = 1
            full.append(np.array([first_place], "<u2").tobytes() + np.packbits(bits).tobytes())
        order = np.concatenate([np.flatnonzero(~dense), np.flatnonzero(dense)])
        tables.append(pa.table({"pair": pair[begins[:-1]][order], "digit": pa.array(np.full(len(order), digit, np.int32)),
                                "dense": dense[order], "ones": ones[order],
                                "places": pa.concat_arrays([listed, pa.array(full, pa.binary())])}))
    return pa.concat_tables(tables)


def _align(byte_vocabulary: str | None, piece_vocabulary: str | None):
    """Arrow body: a row for each document, and rows with the bitmaps of its partition's pairs."""

    def rows(table: pa.Table, key: pa.DataType) -> list[pa.RecordBatch]:
        schema = pa.schema([("key", key), *((name, _ARROW[kind]) for name, kind in (DOCUMENT | BITMAP).items())])
        columns = [table[f.name].cast(f.type) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema]
        return pa.Table.from_arrays(columns, schema=schema).to_batches()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        aligner = Aligner(byte_vocabulary or os.path.join(folder, "byte_bpe_50k.tiktoken"),
                          piece_vocabulary or os.path.join(folder, "piece_bpe_32k.model"))
        task, count, held, pending = TaskContext.get().partitionId(), 0, 0, []
        first_place = (task & (1 << TASK_BITS) - 1) << PLACE_BITS

        def block() -> int:
            return (task >> TASK_BITS) << 32 | count >> PLACE_BITS

        def bitmaps() -> pa.Table:
            table = _bitmaps(np.concatenate(pending), first_place)
            return table.append_column("block", pa.array(np.full(len(table), block())))

        for batch in batches:
            keys, done = batch["key"], 0
            documents: list[tuple] = []

            def aligned() -> list[pa.RecordBatch]:
                columns = zip(*documents, strict=True)
                table = pa.table({"key": keys[done:done + len(documents)]} | dict(zip(DOCUMENT, map(pa.array, columns), strict=True)))
                return rows(table, keys.type)

            for text in batch["text"]:
                place = count & (1 << PLACE_BITS) - 1
                groups, links, *counts = aligner.align(text.as_py() or "") or ("", b"", 0, 0, 0)
                documents.append((block() << PLACE_BITS + TASK_BITS | first_place + place, *counts, len(links) // 8, groups))
                if links:
                    pending.append(np.frombuffer(links, np.int64) << PLACE_BITS | place)
                    held += len(pending[-1])
                if pending and (held > MOST_LINKS or place == (1 << PLACE_BITS) - 1):
                    yield from rows(bitmaps(), keys.type)
                    held, pending = 0, []
                count += 1
                if len(documents) == 500:
                    yield from aligned()
                    documents, done = [], done + 500
            if documents:
                yield from aligned()
        if pending:
            count -= 1
            yield from rows(bitmaps(), keys.type)

    return of


def align(documents: DataFrame, key: str = "doc_id", text: str = "text", byte_vocabulary: str | None = None,
          piece_vocabulary: str | None = None) -> DataFrame:
    """The alignment of a corpus, written once: read it with ``aligned_documents``, ``pair_counts`` and ``link_scores``.

    ``byte_vocabulary`` is a file of ranked byte tokens, ``piece_vocabulary`` a ``sentencepiece`` model, on every
    executor; by default ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    columns = {"key": rows.schema["key"].dataType.simpleString()} | DOCUMENT | BITMAP
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return saved(rows.mapInArrow(_align(byte_vocabulary, piece_vocabulary), schema), "token-alignment", compression="zstd")


def aligned_documents(alignment: DataFrame) -> DataFrame:
    """``key``, ``number``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` (``a1,a2|b1;a3|b2,b3``) of each document."""
    return alignment.where("pair is null").select("key", *DOCUMENT)


def _merged(alignment: DataFrame) -> DataFrame:
    """Bitmaps of a pair and digit, merged over the tasks that share a block: their places are apart, so they are joined up."""
    same = ("pair", "digit", "dense", "block")
    return alignment.where("pair is not null").groupBy(*same).agg(F.sum("ones").alias("ones"), F.listagg("places").alias("places"))


def pair_counts(alignment: DataFrame) -> DataFrame:
    """``a``, ``b``, ``documents`` and ``links`` of every linked pair, and ``best``: no pair of that ``b`` has more links."""
    links = F.when(F.col("digit") == 0, F.col("ones")).otherwise(F.col("ones") * F.expr("shiftleft(1L, digit - 1)"))
    counts = alignment.where("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("digit") == 0, F.col("ones"))).alias("documents"), F.sum(links).alias("links"))
    sides = counts.select("pair", F.shiftright("pair", ID_BITS).alias("a"),
                          F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), "documents", "links")
    most = sides.groupBy("b").agg(F.max("links").alias("most"))
    return sides.join(most, "b").select("pair", "a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def _lead_back(rows: pd.DataFrame) -> pd.DataFrame:
    """Grouped body: for each document of a block, the summed counts of its links and how many are the best of their ``b``."""
    times = np.where(rows["digit"] > 0, 1 << np.maximum(rows["digit"].to_numpy() - 1, 0), 1)
    links, best, dense = times * rows["links"].to_numpy(), times * rows["best"].to_numpy(), rows["dense"].to_numpy()
    sums = np.zeros((2, 1 << PLACE_BITS + TASK_BITS), np.int64)
    listed = rows["places"][~dense]
    place, n = np.frombuffer(b"".join(listed), "<u2"), listed.str.len().to_numpy(np.int64) // 2
    for total, value in zip(sums, (links, best), strict=True):
        np.add.at(total, place, np.repeat(value[~dense], n))
    wide = 2 + (1 << PLACE_BITS) // 8
    for i in np.flatnonzero(dense):
        for bitmap in np.frombuffer(rows["places"].iat[i], np.uint8).reshape(-1, wide):
            first = int(bitmap[:2].view("<u2")[0])
            ones = np.unpackbits(bitmap[2:]).astype(np.int64)
            sums[:, first:first + len(ones)] += ones * np.array([[links[i]], [best[i]]])
    met = np.flatnonzero(sums[0])
    return pd.DataFrame({"number": (int(rows["block"].iat[0]) << PLACE_BITS + TASK_BITS) + met, "count_sum": sums[0][met], "n_best": sums[1][met]})


def link_scores(alignment: DataFrame) -> DataFrame:
    """``number`` of each document with links, ``count_sum`` of the corpus-wide counts of its links, and ``n_best`` of them."""
    counts = pair_counts(alignment).select("pair", "links", "best")
    return (_merged(alignment).join(counts, "pair").select("block", "digit", "dense", "places", "links", "best")
            .groupBy("block").applyInPandas(_lead_back, "number long, count_sum long, n_best long"))
