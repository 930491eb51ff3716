"""Inputs shared by the named queries: the feed tables in one folder, and the lazy layers on them."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from payline.operators.cleaning import typed_rows
from payline.plans.jobs import bronze_after_load, build_silver
from payline.sources.feed import read_bronze_file, read_raw, table_path

# Run date of the named queries: the calendar's as-of date, and the load
# stamp of every silver and gold row, so results repeat run after run.
AS_OF = date(2026, 1, 5)
LOADED_AT = datetime(2026, 1, 5, tzinfo=timezone.utc)

RAW = "raw_dividends"
BRONZE_LANDED = "bronze_landed"
MESSAGES = "dividend_messages"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, RAW))


def bronze_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bronze_file(spark, table_path(data_dir, BRONZE_LANDED))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after landing the feed's unseen batches on the existing bronze table."""
    return bronze_after_load(raw(spark, data_dir), bronze_landed(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as a full refresh over that bronze builds it (lenient parsing)."""
    return build_silver(bronze(spark, data_dir), strict=False, loaded_at=LOADED_AT)


def typed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_rows(bronze(spark, data_dir))
