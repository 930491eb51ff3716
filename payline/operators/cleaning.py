"""Landing and typing of raw dividend rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.functions.cleaning import (
    amount,
    cadence_days,
    iso_date,
    normalize_frequency,
    normalize_symbol,
    quality_flag,
    utc_date,
    yield_percent,
)
from payline.schemas import BRONZE_COLUMNS, RAW_COLUMNS, SILVER_COLUMNS, TYPED_COLUMNS

# Columns that identify one dividend event after typing.
EVENT_KEY = ["symbol", "ex_date"]

# Typed columns that come straight from one raw field; the rest derive from them.
PARSED_COLUMNS = [
    "symbol", "ex_date", "record_date", "payment_date", "declaration_date",
    "dividend_adj", "dividend_raw", "yield_pct", "frequency",
]
PROVENANCE = ["_ingested_at", "_source", "_batch_id"]


def land(raw: DataFrame) -> DataFrame:
    """Bronze shape of landing rows: the twelve raw columns untouched plus their UTC ingest date."""
    return raw.select(
        *[F.col(c) for c in RAW_COLUMNS[:10]],
        utc_date("_ingested_at").alias("_ingested_date"),
        *[F.col(c) for c in RAW_COLUMNS[10:]],
    ).select(BRONZE_COLUMNS)


def parse_fields(df: DataFrame, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Type and rename the nine business fields of raw or bronze rows.

    ``keep`` lists extra input columns carried through (provenance by default).
    """
    keep = PROVENANCE if keep is None else keep
    return df.select(
        normalize_symbol("symbol").alias("symbol"),
        iso_date("date", strict).alias("ex_date"),
        iso_date("recordDate", strict).alias("record_date"),
        iso_date("paymentDate", strict).alias("payment_date"),
        iso_date("declarationDate", strict).alias("declaration_date"),
        amount("adjDividend", strict).alias("dividend_adj"),
        amount("dividend", strict).alias("dividend_raw"),
        yield_percent(F.col("yield"), strict).alias("yield_pct"),
        normalize_frequency("frequency").alias("frequency"),
        *[F.col(c) for c in keep],
    )


def enrich(parsed: DataFrame) -> DataFrame:
    """Add ex_year if it is not there yet, nominal cadence days, the three day lags and the quality flag."""
    dated = parsed if "ex_year" in parsed.columns else parsed.withColumn("ex_year", F.year("ex_date"))
    return (
        dated.withColumn("frequency_days", cadence_days("frequency"))
        .withColumn("days_to_payment", F.datediff("payment_date", "ex_date"))
        .withColumn("declaration_to_ex_lag", F.datediff("ex_date", "declaration_date"))
        .withColumn("ex_to_record_lag", F.datediff("record_date", "ex_date"))
        .withColumn("dq_flag", quality_flag())
    )


def typed_rows(bronze: DataFrame, strict: bool = False) -> DataFrame:
    """Every bronze row typed, normalised and quality-flagged, without deduplication."""
    return enrich(parse_fields(bronze, strict)).select(TYPED_COLUMNS + PROVENANCE)


def stamp(df: DataFrame, column: str, loaded_at: datetime | None = None) -> DataFrame:
    """Add a load-time audit column: ``loaded_at`` when given, else the query's current time."""
    value = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return df.withColumn(column, value)


def clean_rows(silver: DataFrame) -> DataFrame:
    """Silver rows that trip no quality rule: the only input of the gold tables."""
    return silver.where(~F.col("dq_flag"))


def silver_shape(df: DataFrame) -> DataFrame:
    return df.select(SILVER_COLUMNS)
