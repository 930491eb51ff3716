"""Reference SQL for DuckDB: an independent statement of what the named queries return.

Each constant is a complete query over the feed tables registered as views
(``raw_dividends``, ``bronze_landed``, ``dividend_messages``), run by the
tests to compare with the Spark result.  DuckDB has no ``initcap``, so
words are capitalised from a split.  It covers bronze, the landing table and the
broker log; the cleaning rules, growth and calendar are tested on rows worked out
by hand.
"""

from __future__ import annotations

BRONZE_CTE = """
bronze AS (
    SELECT symbol, date, recordDate, paymentDate, declarationDate, adjDividend, dividend, "yield",
           frequency, _ingested_at, _ingested_date, _source, _batch_id, false AS _new
    FROM bronze_landed
    UNION ALL
    SELECT symbol, date, recordDate, paymentDate, declarationDate, adjDividend, dividend, "yield",
           frequency, _ingested_at, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS _ingested_date,
           _source, _batch_id, true AS _new
    FROM raw_dividends
    WHERE _batch_id NOT IN (SELECT _batch_id FROM bronze_landed)
)"""


def _iso(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


INITCAP_FREQUENCY = (
    "array_to_string(list_transform(string_split(lower(trim(frequency, ' ')), ' '), "
    "lambda w: upper(w[1:1]) || w[2:]), ' ')"
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)

BRONZE_COLUMNS_SQL = """symbol, date, recordDate, paymentDate, declarationDate, adjDividend, dividend, "yield",
       frequency, _ingested_at, _ingested_date, _source, _batch_id"""

LAND_BRONZE_SQL = f"{_with(BRONZE_CTE)}\nSELECT {BRONZE_COLUMNS_SQL} FROM bronze"

LAND_BRONZE_FULL_REFRESH_SQL = f"""SELECT symbol, date, recordDate, paymentDate, declarationDate, adjDividend, dividend,
       "yield", frequency, _ingested_at, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS _ingested_date,
       _source, _batch_id
FROM raw_dividends"""

CHECK_BRONZE_NOT_NULL_SQL = f"""{_with(BRONZE_CTE)}
SELECT 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS null_rows,
       count(*) FILTER (WHERE symbol IS NULL) = 0 AS passed FROM bronze
UNION ALL SELECT 'date', count(*) FILTER (WHERE date IS NULL), count(*) FILTER (WHERE date IS NULL) = 0 FROM bronze
UNION ALL SELECT '_ingested_at', count(*) FILTER (WHERE _ingested_at IS NULL),
       count(*) FILTER (WHERE _ingested_at IS NULL) = 0 FROM bronze"""

UNSEEN_BATCHES_SQL = """
SELECT _batch_id, count(*) AS rows, min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM raw_dividends WHERE _batch_id NOT IN (SELECT _batch_id FROM bronze_landed) GROUP BY _batch_id"""

LANDED_BATCHES_SQL = """
SELECT _batch_id, count(*) AS rows, min(_ingested_date) AS first_ingested_date
FROM bronze_landed GROUP BY _batch_id"""

SOURCE_VOLUME_BY_MONTH_SQL = f"""{_with(BRONZE_CTE)}
SELECT CAST(date_trunc('month', _ingested_at AT TIME ZONE 'UTC') AS DATE) AS month, _source, count(*) AS rows
FROM bronze GROUP BY 1, 2"""

EXACT_DUPLICATE_ROWS_SQL = f"""{_with(BRONZE_CTE)}
SELECT {BRONZE_COLUMNS_SQL}, count(*) AS copies FROM bronze
GROUP BY ALL HAVING count(*) >= 2"""

SYMBOL_NORMALIZATION_SQL = f"""{_with(BRONZE_CTE)}
SELECT symbol AS raw_symbol, upper(trim(symbol, ' ')) AS symbol, count(*) AS rows FROM bronze GROUP BY 1"""

FREQUENCY_NORMALIZATION_SQL = f"""{_with(BRONZE_CTE)},
labels AS (
    SELECT frequency AS raw_frequency,
           CASE WHEN frequency IS NULL THEN NULL ELSE {INITCAP_FREQUENCY} END AS frequency, count(*) AS rows
    FROM bronze GROUP BY 1
)
SELECT raw_frequency, frequency,
       CAST(CASE frequency WHEN 'Quarterly' THEN 91 WHEN 'Monthly' THEN 30
            WHEN 'Semi-annual' THEN 182 WHEN 'Annual' THEN 365 END AS INTEGER) AS frequency_days, rows
FROM labels"""

BRONZE_PARTITIONS_SQL = f"""{_with(BRONZE_CTE)}
SELECT _ingested_date, count(*) AS rows, count(DISTINCT _batch_id) AS batches,
       count(*) FILTER (WHERE _new) AS new_rows
FROM bronze GROUP BY _ingested_date"""

RAW_COLUMNS_SQL = """symbol, date, recordDate, paymentDate, declarationDate, adjDividend, dividend, "yield",
       frequency, _ingested_at, _source, _batch_id"""

_ROW_DIFF_CTE = f"""
tagged AS (
    SELECT {RAW_COLUMNS_SQL}, 1 AS in_raw, 0 AS in_bronze FROM raw_dividends WHERE _batch_id IS NOT NULL
    UNION ALL
    SELECT {RAW_COLUMNS_SQL}, 0, 1 FROM bronze_landed WHERE _batch_id IS NOT NULL
),
row_diff AS (
    SELECT {RAW_COLUMNS_SQL}, sum(in_raw) AS raw_copies, sum(in_bronze) AS bronze_copies FROM tagged GROUP BY ALL
)"""

BRONZE_RAW_RECONCILIATION_SQL = f"""{_with(_ROW_DIFF_CTE)}
SELECT _batch_id, CAST(sum(bronze_copies) AS BIGINT) AS bronze_rows, CAST(sum(raw_copies) AS BIGINT) AS raw_rows,
       CAST(sum(greatest(raw_copies - bronze_copies, 0)) AS BIGINT) AS raw_rows_missing,
       CASE WHEN sum(raw_copies) = 0 THEN 'bronze_only' WHEN sum(bronze_copies) = 0 THEN 'raw_only' ELSE 'both' END AS status
FROM row_diff GROUP BY _batch_id"""

ROWS_MISSING_FROM_LANDED_BATCHES_SQL = f"""{_with(_ROW_DIFF_CTE)}
SELECT {RAW_COLUMNS_SQL}, CAST(raw_copies - bronze_copies AS BIGINT) AS missing_copies
FROM row_diff
WHERE raw_copies > bronze_copies AND _batch_id IN (SELECT _batch_id FROM bronze_landed WHERE _batch_id IS NOT NULL)"""

ROWS_PER_SYMBOL_TOP_SQL = f"""{_with(BRONZE_CTE)},
counts AS (SELECT upper(trim(symbol, ' ')) AS symbol, count(*) AS rows FROM bronze WHERE symbol IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, symbol ASC) AS INTEGER) AS rank, symbol, rows,
       CAST(rows AS DOUBLE) / (SELECT count(*) FROM bronze) AS share
FROM counts ORDER BY rows DESC, symbol ASC LIMIT 20"""

VALUE_PARSE_FAILURES_SQL = f"""{_with(BRONZE_CTE)},
pairs AS (
    SELECT 'date' AS field, date AS raw_value, {_iso('date')} IS NULL AS bad FROM bronze
    UNION ALL SELECT 'recordDate', recordDate, {_iso('recordDate')} IS NULL FROM bronze
    UNION ALL SELECT 'paymentDate', paymentDate, {_iso('paymentDate')} IS NULL FROM bronze
    UNION ALL SELECT 'declarationDate', declarationDate, {_iso('declarationDate')} IS NULL FROM bronze
    UNION ALL SELECT 'adjDividend', adjDividend, TRY_CAST(adjDividend AS DECIMAL(12, 6)) IS NULL FROM bronze
    UNION ALL SELECT 'dividend', dividend, TRY_CAST(dividend AS DECIMAL(12, 6)) IS NULL FROM bronze
    UNION ALL SELECT 'yield', "yield", TRY_CAST("yield" AS DECIMAL(18, 10)) IS NULL FROM bronze
)
SELECT field, raw_value, count(*) AS rows FROM pairs WHERE raw_value IS NOT NULL AND bad GROUP BY 1, 2"""

_MESSAGE_VALID = "(CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)"

QUARANTINE_MESSAGES_SQL = f"""
SELECT topic, log_partition, log_offset, publish_time, message_id,
       CASE WHEN payload IS NULL THEN 'null_payload' ELSE 'malformed' END AS reason, payload
FROM dividend_messages WHERE NOT coalesce({_MESSAGE_VALID}, false)"""

MESSAGE_LOG_POSITIONS_SQL = f"""
SELECT topic, log_partition, count(*) AS messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(message_id) - count(DISTINCT message_id) AS redelivered,
       count(*) FILTER (WHERE NOT coalesce({_MESSAGE_VALID}, false)) AS bad,
       max(publish_time) AS latest_publish_time
FROM dividend_messages GROUP BY topic, log_partition"""

STREAM_HOURLY_COUNTS_SQL = f"""
SELECT topic, timezone('UTC', date_trunc('hour', publish_time AT TIME ZONE 'UTC')) AS window_start,
       count(*) AS messages, count(DISTINCT message_id) AS distinct_ids,
       count(*) FILTER (WHERE NOT coalesce({_MESSAGE_VALID}, false)) AS bad
FROM dividend_messages GROUP BY 1, 2"""

PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH valid AS (SELECT topic, payload FROM dividend_messages WHERE coalesce({_MESSAGE_VALID}, false)),
fields AS (SELECT topic, payload, unnest(json_keys(payload)) AS field_name FROM valid)
SELECT topic, field_name, count(*) AS messages,
       count(*) FILTER (WHERE json_type(payload, '$."' || field_name || '"') = 'NULL') AS null_values,
       count(*) FILTER (WHERE json_type(payload, '$."' || field_name || '"') = 'VARCHAR') AS string_values
FROM fields GROUP BY 1, 2"""

_PAYLOAD_FIELDS = ["symbol", "date", "recordDate", "paymentDate", "declarationDate", "adjDividend", "dividend",
                   "yield", "frequency"]
_NUMBER_TOKEN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _payload_field(name: str) -> str:
    """A top-level field as text: JSON numbers as written in the payload, strings decoded, null as NULL."""
    path = f"'$.\"{name}\"'"
    raw = f"regexp_extract(payload, '\"{name}\"\\s*:\\s*({_NUMBER_TOKEN})', 1)"
    return (f"CASE WHEN json_type(payload, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN {raw} "
            f"ELSE json_extract_string(payload, {path}) END AS \"{name}\"")


INGESTED_CTE = f"""
valid_messages AS (SELECT * FROM dividend_messages WHERE {_MESSAGE_VALID}),
ranked_messages AS (
    SELECT *, CASE WHEN message_id IS NULL THEN 1 ELSE row_number() OVER (
        PARTITION BY message_id ORDER BY log_partition, log_offset, topic) END AS _copy
    FROM valid_messages
),
ingested AS (
    SELECT topic, log_partition, log_offset, publish_time, message_id,
           {", ".join(_payload_field(f) for f in _PAYLOAD_FIELDS)}
    FROM ranked_messages WHERE _copy = 1
)"""

INGEST_MESSAGES_SQL = f"{_with(INGESTED_CTE)}\nSELECT * FROM ingested"

# Query name -> reference SQL.
BY_QUERY = {
    "check_bronze_not_null": CHECK_BRONZE_NOT_NULL_SQL,
    "unseen_batches": UNSEEN_BATCHES_SQL,
    "landed_batches": LANDED_BATCHES_SQL,
    "source_volume_by_month": SOURCE_VOLUME_BY_MONTH_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "symbol_normalization": SYMBOL_NORMALIZATION_SQL,
    "frequency_normalization": FREQUENCY_NORMALIZATION_SQL,
    "bronze_partitions": BRONZE_PARTITIONS_SQL,
    "bronze_raw_reconciliation": BRONZE_RAW_RECONCILIATION_SQL,
    "rows_missing_from_landed_batches": ROWS_MISSING_FROM_LANDED_BATCHES_SQL,
    "rows_per_symbol_top": ROWS_PER_SYMBOL_TOP_SQL,
    "value_parse_failures": VALUE_PARSE_FAILURES_SQL,
}
