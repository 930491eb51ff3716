"""Exact top-k inner-product search with a table of distances to pivots.

A few vectors of the corpus serve as pivots, and every vector's distance to each
of them is computed once. By the triangle inequality, the largest difference
between a query's and a candidate's pivot distances bounds their distance from
below, and so their inner product from above. Each task takes one block of
queries and one block of candidates, evaluates candidates in the order of that
bound, and stops once no bound can reach the k-th best score so far. The search
is exact: pivots change only how early it stops.

Blocks have a fixed number of rows, so a task's memory does not grow with the
corpus. Only pivots, at most ``pivots`` vectors, pass through the driver.

Edge cases: vectors that are NULL or hold a NULL or non-finite component take no
part, nor do those of another length than most; equal scores go to the smaller
id; a query is not its own candidate, also where its id repeats; fewer than k
candidates give fewer rows; an empty table gives none. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payline.llm.common import saved

#: Candidates whose scores are computed before the bound is looked at again.
STEP = 512


def integer_vectors(rows: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """``id`` and ``v``: each component x as floor(scale * x); unusable vectors are left out."""
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (rows.where(F.col(vector).isNotNull() & usable)
            .select(F.col(key).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v")))


def _matrix(rows: pd.Series) -> np.ndarray:
    """Vectors as doubles, which hold sums of products of such integers exactly."""
    return np.stack(rows.to_numpy()).astype(np.float64)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def _best(query: np.ndarray, own_id: int, ids: np.ndarray, x: np.ndarray, bound: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of one query, from candidates taken in order of their bounds."""
    order = np.argsort(-bound, kind="stable")
    scores, found = np.empty(0), np.empty(0, np.int64)
    for at in range(0, len(order), STEP):
        if len(scores) == k and bound[order[at]] < scores[-1]:
            break
        some = order[at:at + STEP]
        some = some[ids[some] != own_id]
        scores = np.concatenate([scores, x[some] @ query])
        found = np.concatenate([found, ids[some]])
        top = np.lexsort((found, -scores))[:k]
        scores, found = scores[top], found[top]
    return list(zip(scores.astype(np.int64).tolist(), found.tolist(), strict=True))


def _search_block(pivots: np.ndarray, k: int):
    """Cogrouped body: the k best candidates of this block for each query of this block."""

    def of(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(candidates):
            x, ids = _matrix(candidates["v"]), candidates["id"].to_numpy()
            table, squared = np.stack(candidates["d"].to_numpy()), (x * x).sum(axis=1)
            q = _matrix(queries["v"])
            for own_id, row, near in zip(queries["id"].tolist(), q, _distances(q, pivots), strict=True):
                apart = np.abs(table - near).max(axis=1)
                # One unit of slack covers rounding in the square roots.
                bound = (squared + row @ row - np.maximum(apart - 1e-6, 0) ** 2) / 2 + 1
                out += [(own_id, i, s) for s, i in _best(row, own_id, ids, x, bound, k)]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    return of


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 32, block_rows: int = 20_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` best candidates of every query.

    ``vectors`` holds ``id`` and the integer vector ``v``. Queries are the rows for which ``is_query`` holds.
    """
    stored = saved(vectors, "vectors")
    width = stored.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, id long, score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    stored = stored.where(F.size("v") == width.n)
    drawn = stored.select("v").orderBy(F.xxhash64(F.lit("pivot"), "id"), "id").limit(pivots).collect()
    centre = np.array([r.v for r in drawn], np.float64)

    def measure(batches):
        for batch in batches:
            yield batch.assign(d=list(_distances(_matrix(batch["v"]), centre))) if len(batch) else batch.assign(d=[])

    blocks = -(-width["count"] // block_rows)
    query_rows = stored.where(is_query)
    query_blocks = max(1, -(-query_rows.count() // block_rows))
    block = lambda n, name: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = (stored.mapInPandas(measure, "id long, v array<long>, d array<double>")
                  .select("*", block(blocks, "candidates").alias("c"), every(query_blocks).alias("q")))
    queries = query_rows.select("*", block(query_blocks, "queries").alias("q"), every(blocks).alias("c"))
    found = queries.groupBy("c", "q").cogroup(candidates.groupBy("c", "q")).applyInPandas(_search_block(centre, k), schema)
    # Each block gives at most k rows a query, and Spark keeps k per query and partition before it shuffles them.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
