"""Data checks on bronze: report offending rows, never remove them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bronze columns that must never be NULL.
NOT_NULL_COLUMNS = ["symbol", "date", "_ingested_at"]


def check_not_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per checked column: how many rows hold NULL there and whether the check passed.

    All columns are counted in a single scan; an empty string is not NULL.
    """
    columns = NOT_NULL_COLUMNS if columns is None else columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], columns, "column_name", "null_rows")
    return stacked.select(
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        (F.col("null_rows") == 0).alias("passed"),
    )


def counts_by_batch(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows and NULL counts per batch and partition folder of a load (``part``), for rows read from those folders."""
    columns = NOT_NULL_COLUMNS if columns is None else columns
    part = F.regexp_extract("_metadata.file_path", r"(load=[^/]+/[^/]+)/[^/]+$", 1)
    return bronze.groupBy(part.alias("part"), "_batch_id").agg(
        F.count("*").alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def checks_from_counts(counts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The not-null check result summed from counts per batch."""
    columns = NOT_NULL_COLUMNS if columns is None else columns
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    stacked = totals.unpivot([], columns, "column_name", "null_rows")
    return stacked.select(
        "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        (F.col("null_rows") == 0).alias("passed"),
    )
