"""Which rows a load still has to process.

Bronze lands whole batches it has not seen; silver takes rows written after
its high-water mark.  Both decisions are computed from the target table
itself, so there is no separate state to drift out of sync.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Mark used when silver holds no stamped row: 1900-01-01 00:00:00 UTC.
FLOOR_MARK = datetime(1900, 1, 1, tzinfo=timezone.utc)
FLOOR_MARK_MICROS = -2208988800 * 1_000_000


# Ids that are broadcast at most; each takes some tens of bytes.
BROADCAST_IDS = 500_000


def small_enough(ids: DataFrame, limit: int | None = None) -> DataFrame:
    """``ids`` marked for broadcast if there are few, which is counted first.

    Spark's own estimate for distinct ids is the size of the table they come from, so it would
    shuffle the other side of the join even for a handful of ids.
    """
    limit = BROADCAST_IDS if limit is None else limit
    return F.broadcast(ids) if ids.limit(limit + 1).count() <= limit else ids


def loaded_batches(bronze: DataFrame, batch_col: str = "_batch_id") -> DataFrame:
    """Distinct batch ids already in the target, NULL included."""
    return bronze.select(batch_col).distinct()


def unseen_batches(incoming: DataFrame, bronze: DataFrame, batch_col: str = "_batch_id") -> DataFrame:
    """Rows of ``incoming`` whose batch id is NOT IN the target's batch ids.

    SQL ``NOT IN`` rules: a row with a NULL id is never kept, and a NULL id in
    the target keeps nothing at all.  The NULL test is an ``EXISTS`` subquery
    and the membership test an anti join on the batch id.  ``bronze`` can be any
    table that has the batch ids, such as the counts kept per batch.
    """
    ids = small_enough(loaded_batches(bronze, batch_col))
    target_has_null = bronze.where(F.col(batch_col).isNull()).exists()
    return (
        incoming.where(F.col(batch_col).isNotNull() & ~target_has_null)
        .join(ids, on=batch_col, how="left_anti")
        .select(incoming.columns)
    )


def target_has_null_batch(bronze: DataFrame, batch_col: str = "_batch_id") -> bool:
    """True when the target holds a NULL batch id, which blocks every later load."""
    return bronze.where(F.col(batch_col).isNull()).limit(1).count() > 0


def high_water_mark_micros(silver: DataFrame, ts: str = "_ingested_at") -> int:
    """Greatest write time in the target as microseconds since the epoch; the floor mark if none.

    One aggregate whose single value is read once, before anything is written.
    """
    value = silver.agg(F.max(F.unix_micros(F.col(ts)))).first()[0]
    return FLOOR_MARK_MICROS if value is None else int(value)


def high_water_mark(silver: DataFrame, ts: str = "_ingested_at") -> DataFrame:
    """One row: the greatest write time in ``silver``, or 1900-01-01 00:00:00 UTC when it has none."""
    return silver.agg(
        F.coalesce(F.max(ts), F.timestamp_micros(F.lit(FLOOR_MARK_MICROS))).alias("high_water_mark")
    )


def mark_literal(mark_micros: int) -> Column:
    return F.timestamp_micros(F.lit(mark_micros))


def newer_than(df: DataFrame, mark_micros: int, ts: str = "_ingested_at") -> DataFrame:
    """Rows written strictly after the mark; NULL write times never pass.

    The comparison is on the write time itself: it is pushed into the
    Parquet scan, whose row-group statistics skip data written before the
    mark.  The ingest-date partition column is not used to prune, because a
    stored date need not agree with the write time.
    """
    return df.where(F.col(ts) > mark_literal(mark_micros))


def missing_copies(landing: DataFrame, bronze: DataFrame, batch_col: str = "_batch_id") -> DataFrame:
    """Landing rows that ``bronze`` has fewer copies of, as often as they are missing there.

    Rows compare on all landing columns, text exactly and NULL equal to NULL.  Rows without a batch
    id are left out, as one of them in bronze blocks every later load.  Only bronze rows of the landing
    table's batches are looked at, and equal rows are counted before they are shuffled.
    """
    named = landing.where(F.col(batch_col).isNotNull())
    batches = small_enough(named.select(batch_col).distinct())
    stored = bronze.join(batches, batch_col, "left_semi").select(landing.columns)
    signed = named.withColumn("_copies", F.lit(1)).unionByName(stored.withColumn("_copies", F.lit(-1)))
    counts = signed.groupBy(*landing.columns).agg(F.sum("_copies").alias("_copies")).where("_copies > 0")
    return counts.select(*landing.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")


def null_safe_key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_rows(existing: DataFrame, updates: DataFrame, keys: list[str],
                arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Existing rows not matched by an update key (NULL matching NULL), plus every update.

    ``arrange`` may lay all rows out before they are matched, and add columns that ``keys`` names.
    """
    both = existing.withColumn("_update", F.lit(False)).unionByName(updates.withColumn("_update", F.lit(True)))
    w = Window.partitionBy(*keys).orderBy(F.col("_update").desc())
    return arrange(both).withColumn("_rank", F.rank().over(w)).where("_rank = 1").select(existing.columns)
