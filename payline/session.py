"""A SparkSession configured the way the pipeline's jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "payline", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """Session with UTC time, adaptive execution and skew handling.

    * UTC session time: ingest dates and months are UTC calendar dates (the
      column rules compute them independently of the zone too);
    * adaptive execution coalesces small shuffle partitions, splits skewed
      join partitions and honours ``rebalance`` hints on partitioned writes;
    * ``shuffle_partitions`` is the ceiling adaptive execution coalesces from;
      size it so one partition is a few hundred MB at full scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.files.maxPartitionBytes": "256m",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
