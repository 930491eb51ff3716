"""Keep one row per key.

The winner is the first row of its key in a window ordered by the ordering
columns and then every other column, all descending with NULL last, kept by
``row_number() == 1``.  Spark plans that filter with a ``WindowGroupLimit``, so
no task holds a whole group.  It runs once before the shuffle too, where every
input partition sends at most one row per key but is sorted for that in full.
Callers with large input partitions and few repeats in each deal the rows out by key
first, which leaves one sort of a bounded share.  The trailing columns break ties
deterministically, so reruns pick the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK = "_keep_rank"


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULL is a key value): the greatest by ``order``, NULL ranking lowest.

    Ties on ``order`` go to the greatest remaining columns, compared in the
    order they appear in ``df``.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order + rest])
    return df.withColumn(RANK, F.row_number().over(w)).where(F.col(RANK) == 1).drop(RANK)
