"""Audits of the captured broker log: per-partition positions and hourly counts.

They aggregate the position table the capture stream writes, one narrow row
per log message, so exact distinct counts need no unbounded streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def log_positions(positions: DataFrame) -> DataFrame:
    """Per (topic, log_partition): messages, offset range, redeliveries, bad payloads, latest producer time.

    A redelivery is a row whose non-NULL id occurs at a lower offset in the
    same topic partition: per id, every copy but the first.
    """
    per_id = positions.where(F.col("message_id").isNotNull()).groupBy("topic", "log_partition", "message_id") \
        .agg(F.count(F.lit(1)).alias("_copies"))
    redeliveries = per_id.groupBy("topic", "log_partition").agg(
        F.sum(F.col("_copies") - 1).cast("bigint").alias("redelivered"))
    per_partition = positions.groupBy("topic", "log_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
        F.max("publish_time").alias("latest_publish_time"),
    )
    joined = per_partition.join(redeliveries, ["topic", "log_partition"], "left")
    return joined.select(
        "topic", "log_partition", "messages", "first_offset", "last_offset",
        F.coalesce("redelivered", F.lit(0).cast("bigint")).alias("redelivered"),
        "bad", "latest_publish_time",
    )


def hour_start(ts) -> F.Column:
    """The UTC hour a timestamp falls in, independent of the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hourly_counts(positions: DataFrame) -> DataFrame:
    """Messages, distinct ids and bad payloads per topic and producer-time hour, late messages included."""
    return positions.groupBy("topic", hour_start(F.col("publish_time")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("message_id").alias("distinct_ids"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
    )
