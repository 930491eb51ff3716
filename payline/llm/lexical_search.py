"""Ranked lexical search: the best documents for each query text, by trees of documents.

A term is a run of ASCII letters and digits and of any characters beyond ASCII, with A-Z in
lower case. A document scores for each query term it holds: more for rare terms, less for
each further occurrence, and less in long documents. All of it is integer arithmetic, so
every run gives the same ranks.

1. One pass over the texts keeps of each document its length and the query terms in it.
   Counts over all documents follow from that.
2. Each task takes such documents in groups and builds a tree for each query: the
   document's terms that the query has, rarest first, are its path, and documents with
   the same beginning share it. Every branch knows how often its terms occur at most and how short
   its documents are at least, which bounds their scores. Branches are searched depth first
   and left out when they cannot reach the best documents found so far.
3. The best of all tasks are ranked.

Queries are taken in blocks, so the terms sent to every task are bounded, however many
queries there are.

Edge cases: NULL texts and texts without terms match nothing and do not count as documents;
query rows that repeat are ranked each on their own; of equal scores the smaller document id comes
first, and a document without id last; documents that repeat an id are ranked each on their own; an empty table on
either side gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.llm.common import saved
from payline.llm.word_hashes import chunks, hash_words

#: Query terms that go to every task at once, about.
BLOCK_TERMS = 200_000
#: Documents in one group of trees.
TREE_DOCUMENTS = 20_000
#: Branches of so many documents are scored as they are.
SMALL = 24
#: Stands for a missing document id, which ranks last.
NO_ID = (1 << 63) - 1

_GAPS = np.ones(256, bool)
_GAPS[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow body: the distinct terms of each query, as hashes."""
    for batch in batches:
        for at, data, ends in chunks(batch["text"]):
            hashes, upto = hash_words(data, ends, lower=True, gaps=_GAPS)
            terms = [np.unique(own).view(np.int64) for own in np.split(hashes, upto[:-1])]
            yield pa.RecordBatch.from_arrays([batch["number"][at:at + len(ends)], pa.array(terms, pa.list_(pa.int64()))],
                                             names=["number", "terms"])


def _restricted(dictionary: np.ndarray):
    """Arrow body: each document's number of terms, and its terms that some query has, with how often they occur."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, ends in chunks(batch["text"]):
                hashes, upto = hash_words(data, ends, lower=True, gaps=_GAPS)
                length = np.diff(upto, prepend=0)
                place = np.searchsorted(dictionary, hashes)
                place[place == len(dictionary)] = 0
                met = np.flatnonzero(dictionary[place] == hashes)
                document = np.searchsorted(upto, met, "right")
                code, times = np.unique(document * len(dictionary) + place[met], return_counts=True)
                offsets = pa.array(np.searchsorted(code, np.arange(len(ends) + 1) * len(dictionary)).astype(np.int32))
                terms = pa.ListArray.from_arrays(offsets, pa.array((code % len(dictionary)).astype(np.int32)))
                counts = pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))
                rows = pa.RecordBatch.from_arrays([batch["id"][at:at + len(ends)], pa.array(length), terms, counts],
                                                  names=["id", "length", "terms", "counts"])
                yield rows.filter(pa.array(length > 0))

    return of


class DocumentTree:
    """Documents by the query terms they hold, in an order that puts shared beginnings side by side.

    ``times`` has a row for each document and a column for each term, rarest first. A branch is a
    range of rows that agree in their first columns on which terms are there.
    """

    def __init__(self, times: np.ndarray, penalty: np.ndarray, ids: np.ndarray, weights: np.ndarray):
        held = np.packbits(times == 0, axis=1)
        order = np.lexsort([ids, *held.T[::-1]])
        self.times, self.penalty, self.ids, self.weights = times[order], penalty[order], ids[order], weights

    def _score(self, times: np.ndarray, penalty: np.ndarray) -> np.ndarray:
        return (self.weights * (1_000_000_000 * times // (1000 * times + 8 * penalty))).sum(-1)

    def best(self, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of these documents and of those found before, with their scores."""
        branches = [(0, len(self.ids), 0)]
        while branches:
            low, high, column = branches.pop()
            times, penalty = self.times[low:high], self.penalty[low:high]
            if high - low <= SMALL or column == len(self.weights):
                found = self._score(times, penalty[:, None])
                scores, ids = np.append(scores, found), np.append(ids, self.ids[low:high])
                first = np.lexsort([ids, -scores])[:k]
                scores, ids = scores[first], ids[first]
                continue
            if len(scores) == k and self._score(times.max(0), penalty.min()) < scores[-1]:
                continue
            # Rows with the column's term come first. Columns that all rows share, or none has, do not branch.
            while column < len(self.weights) and (times[-1, column] > 0 or times[0, column] == 0):
                column += 1
            if column < len(self.weights):
                cut = low + int(np.count_nonzero(times[:, column]))
                branches += [(cut, high, column + 1), (low, cut, column + 1)]
            else:
                branches.append((low, high, column))
        return scores, ids


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int):
    """Body: for each query (term numbers, rarest first), the best documents of one partition."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)

        def search(rows: pa.Table) -> None:
            ids = rows["id"].to_numpy()
            penalty = np.array([10 + 90 * n * documents // total for n in rows["length"].to_pylist()])
            lists = rows["terms"].combine_chunks()
            term = lists.flatten().to_numpy()
            times = rows["counts"].combine_chunks().flatten().to_numpy()
            row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            by_term = np.argsort(term, kind="stable")
            row, times = row[by_term], times[by_term]
            begins = np.searchsorted(term[by_term], np.arange(len(weights) + 1))
            for number, terms in enumerate(queries):
                size = begins[terms + 1] - begins[terms]
                column = np.repeat(np.arange(len(terms)), size)
                own = np.arange(len(column)) + np.repeat(begins[terms] - np.cumsum(size) + size, size)
                matrix = np.zeros((len(ids), len(terms)), np.int64)
                matrix[row[own], column] = times[own]
                some = np.flatnonzero(matrix.any(1))
                tree = DocumentTree(matrix[some], penalty[some], ids[some], weights[terms])
                best[number] = tree.best(*best[number], k)

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= TREE_DOCUMENTS:
                search(pa.Table.from_batches(held))
                held, rows = [], 0
        if rows:
            search(pa.Table.from_batches(held))
        for number, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)],
                                             names=["query", "id", "score"])

    return of


def _search_block(documents: DataFrame, queries: list, k: int) -> DataFrame:
    """``number`` of the query, ``id``, ``score`` and ``rank`` of the best documents for some queries."""
    spark = documents.sparkSession
    schema = "number long, id long, score long, rank int"
    dictionary = np.unique(np.array([t for q in queries for t in q.terms], np.int64).view(np.uint64))
    if not len(dictionary):
        return spark.createDataFrame([], schema)
    vectors = saved(documents.mapInArrow(_restricted(dictionary), "id long, length long, terms array<int>, counts array<int>"),
                    "query-terms-of-documents")
    n, total = vectors.agg(F.count("*"), F.sum("length")).first()
    found = np.zeros(len(dictionary), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        found[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in found.tolist()], np.int64)
    terms = [np.searchsorted(dictionary, np.array(q.terms, np.int64).view(np.uint64)) for q in queries]
    terms = [t[np.lexsort([t, found[t]])] for t in terms]
    best = vectors.mapInArrow(_search([t[found[t] > 0] for t in terms], weights, n, total or 1, k), "query long, id long, score long")
    numbers = spark.createDataFrame([(i, q.number) for i, q in enumerate(queries)], "query long, number long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (best.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(numbers, "query").select("number", "id", "score", "rank"))


def search(documents: DataFrame, queries: DataFrame, document_key: str = "doc_id", query_key: str = "item_id",
           text: str = "text", k: int = 10) -> DataFrame:
    """``query_key``, ``rank``, ``document_key`` (whole numbers) and ``score`` of the ``k`` best documents for every query."""
    numbered = saved(queries.select(F.monotonically_increasing_id().alias("number"), F.col(query_key).alias("query_key"),
                                    F.col(text).alias("text")), "queries")
    terms = saved(numbered.select("number", "text").mapInArrow(_query_terms, "number long, terms array<long>"), "query-terms")
    blocks = int((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS) + 1
    rows = documents.select(F.coalesce(F.col(document_key).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    found = None
    for block in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).orderBy("number").collect()
        ranked = _search_block(rows, own, k)
        found = ranked if found is None else found.unionByName(ranked)
    return (found.join(numbered.select("number", "query_key"), "number")
            .select(F.col("query_key").alias(query_key), "rank", F.when(F.col("id") != NO_ID, F.col("id")).alias(document_key), "score"))
