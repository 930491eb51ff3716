"""Readers for the dividend feed: landing table, an existing bronze table, the broker log.

Every reader passes an explicit schema, so no job infers types from the data
and Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payline.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables named ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The 12-column landing table."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(RAW_SCHEMA.names)


def read_bronze_file(spark: SparkSession, path: str) -> DataFrame:
    """A 13-column bronze table stored as Parquet."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(path).select(BRONZE_SCHEMA.names)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The broker log as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(MESSAGE_SCHEMA.names)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The broker log as a stream of Parquet files.

    ``path`` may be a folder the log exporter writes files into, or a glob.
    A single file is read through a one-file glob, since the file source
    needs a folder or pattern.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_pattern(spark, path))


def _as_pattern(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, _, name = path.rpartition("/")
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path
