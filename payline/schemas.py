"""Table schemas and the cadence table that drives cleaning and growth."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns the landing table delivers, in order.
RAW_COLUMNS = [
    "symbol", "date", "recordDate", "paymentDate", "declarationDate",
    "adjDividend", "dividend", "yield", "frequency",
    "_ingested_at", "_source", "_batch_id",
]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[:9]]
    + [
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source", T.StringType()),
        T.StructField("_batch_id", T.StringType()),
    ]
)

# Bronze keeps the raw columns and adds the UTC ingest date after _ingested_at.
BRONZE_COLUMNS = RAW_COLUMNS[:10] + ["_ingested_date"] + RAW_COLUMNS[10:]

BRONZE_SCHEMA = T.StructType(
    [RAW_SCHEMA[c] for c in RAW_COLUMNS[:10]]
    + [T.StructField("_ingested_date", T.DateType())]
    + [RAW_SCHEMA[c] for c in RAW_COLUMNS[10:]]
)

# What the loads know about bronze: rows and NULLs of each batch in each partition folder of a load.
BRONZE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("part", T.StringType()), T.StructField("_batch_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("rows", "symbol", "date", "_ingested_at")]
)

WITHDRAWN_SCHEMA = T.StructType([T.StructField("_batch_id", T.StringType())])

AMOUNT = T.DecimalType(12, 6)
YIELD_RATIO = T.DecimalType(18, 10)

# Typed per-row columns shared by typed bronze rows and silver.
TYPED_COLUMNS = [
    "symbol", "ex_date", "record_date", "payment_date", "declaration_date",
    "ex_year", "dividend_adj", "dividend_raw", "yield_pct", "frequency",
    "frequency_days", "days_to_payment", "declaration_to_ex_lag",
    "ex_to_record_lag", "dq_flag",
]

SILVER_COLUMNS = TYPED_COLUMNS + ["_ingested_at", "_source", "_batch_id", "_silver_loaded_at"]

SILVER_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("record_date", T.DateType()),
    T.StructField("payment_date", T.DateType()),
    T.StructField("declaration_date", T.DateType()),
    T.StructField("ex_year", T.IntegerType()),
    T.StructField("dividend_adj", AMOUNT),
    T.StructField("dividend_raw", AMOUNT),
    T.StructField("yield_pct", T.DecimalType(19, 6)),
    T.StructField("frequency", T.StringType()),
    T.StructField("frequency_days", T.IntegerType()),
    T.StructField("days_to_payment", T.IntegerType()),
    T.StructField("declaration_to_ex_lag", T.IntegerType()),
    T.StructField("ex_to_record_lag", T.IntegerType()),
    T.StructField("dq_flag", T.BooleanType()),
    T.StructField("_ingested_at", T.TimestampType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_batch_id", T.StringType()),
    T.StructField("_silver_loaded_at", T.TimestampType()),
])

YIELD_HISTORY_COLUMNS = [
    "symbol", "ex_date", "ex_year", "payment_date", "frequency", "dividend_adj",
    "yield_pct", "ttm_dividend_adj", "yield_ma_4q", "yield_ma_8q",
    "yield_min_8q", "yield_max_8q", "_gold_loaded_at",
]

DIVIDEND_GROWTH_COLUMNS = [
    "symbol", "ex_date", "ex_year", "frequency", "dividend_adj",
    "prev_dividend_adj", "yoy_prev_dividend_adj", "five_yr_prev_dividend_adj",
    "qoq_growth_pct", "yoy_growth_pct", "cagr_5y_pct", "cumulative_increases",
    "is_consistent_grower", "_gold_loaded_at",
]

PAYOUT_CALENDAR_COLUMNS = [
    "symbol", "ex_date", "payment_date", "declaration_date", "expected_amount",
    "frequency", "days_to_payment", "is_confirmed", "is_projected",
    "days_until_payment", "_gold_loaded_at",
]

# Normalised cadence label -> nominal days between payments, rows back for one
# year, rows back for five years.
CADENCES = {
    "Quarterly": (91, 4, 20),
    "Monthly": (30, 12, 60),
    "Semi-annual": (182, 2, 10),
    "Annual": (365, 1, 5),
}
# Rows back for one and five years when the label is anything else or NULL.
DEFAULT_LOOKBACK = (4, 20)

# Fields of one broker-log record, as the landing table names them.
PAYLOAD_FIELDS = RAW_COLUMNS[:9]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("message_id", T.StringType()),
])
