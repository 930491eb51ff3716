"""Hand-built cases for the cleaning rules, the gold formulas and the loading traps."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from payline.functions.cleaning import iso_date
from payline.operators.checks import check_not_null
from payline.operators.cleaning import typed_rows
from payline.operators.incremental import unseen_batches
from payline.schemas import BRONZE_SCHEMA, RAW_SCHEMA

T0 = datetime(2025, 1, 1, 6, tzinfo=timezone.utc)
BASE = dict(symbol=" aaa ", date="2024-02-09", recordDate="2024-02-12", paymentDate="2024-02-15",
            declarationDate="2024-02-01", adjDividend="0.24", dividend="0.24", **{"yield": "0.004295125"},
            frequency="QUARTERLY", _ingested_at=T0, _source="api", _batch_id="b1")


def raw_df(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.names) for r in rows], RAW_SCHEMA)


def bronze_df(spark, rows):
    from payline.operators.cleaning import land

    return land(raw_df(spark, rows))


def typed_one(spark, **changes):
    return typed_rows(bronze_df(spark, [{**BASE, **changes}])).first()


def test_base_row_is_cleaned(spark):
    r = typed_one(spark)
    assert r.symbol == "AAA" and r.ex_year == 2024 and r.yield_pct == Decimal("0.429513")
    assert r.frequency == "Quarterly" and r.frequency_days == 91
    assert (r.days_to_payment, r.declaration_to_ex_lag, r.ex_to_record_lag) == (6, 8, 3)
    assert r.dq_flag is False


@pytest.mark.parametrize("changes, flagged", [
    ({"dividend": "0.96"}, True),
    ({"yield": "0"}, True),
    ({"yield": "0.000000004"}, True),
    ({"adjDividend": "0", "dividend": "0"}, True),
    ({"adjDividend": "-0.1", "dividend": "-0.1"}, True),
    ({"paymentDate": "2024-02-08"}, True),
    ({"paymentDate": "2024-02-09"}, False),
    ({"adjDividend": None, "dividend": None, "yield": None, "paymentDate": None}, False),
    ({"yield": "-0.01"}, False),
])
def test_quality_flag(spark, changes, flagged):
    assert typed_one(spark, **changes).dq_flag is flagged


@pytest.mark.parametrize("label, normalized, days", [
    ("SEMI-ANNUAL", "Semi-annual", 182), ("semi annual", "Semi Annual", None),
    (" Monthly ", "Monthly", 30), ("annual", "Annual", 365), ("", "", None), (None, None, None),
])
def test_frequency_labels(spark, label, normalized, days):
    r = typed_one(spark, frequency=label)
    assert (r.frequency, r.frequency_days) == (normalized, days)


@pytest.mark.parametrize("text", ["", "2024-2-1", "2024/02/01", "02/01/2024", "2024-02-30", "2024-02-01T00:00:00", " 2024-02-01"])
def test_bad_dates_become_null(spark, text):
    r = typed_one(spark, declarationDate=text)
    assert r.declaration_date is None and r.dq_flag is False


def test_bad_amounts_become_null(spark):
    r = typed_one(spark, adjDividend="1000000", dividend="N/A")
    assert r.dividend_adj is None and r.dividend_raw is None and r.dq_flag is False


def test_strict_mode_raises(spark):
    with pytest.raises(Exception):
        typed_rows(bronze_df(spark, [{**BASE, "declarationDate": "2024-2-1"}]), strict=True).collect()


def test_symbol_trims_only_ascii_spaces(spark):
    assert typed_one(spark, symbol=" abc").symbol == " ABC"
    assert typed_one(spark, symbol="\tabc ").symbol == "\tABC"


ANNUAL = [(2019, "1.00"), (2020, "1.10"), (2021, "1.10"), (2022, "1.00"), (2023, "1.25"), (2024, "1.50")]


@pytest.mark.parametrize("target_ids, kept", [([], {"a", "b"}), (["a"], {"b"}), (["a", None], set())])
def test_not_in_batch_semantics(spark, target_ids, kept):
    incoming = raw_df(spark, [{**BASE, "_batch_id": b} for b in ("a", "b", None)])
    target = bronze_df(spark, [{**BASE, "_batch_id": b} for b in target_ids]) if target_ids else \
        spark.createDataFrame([], BRONZE_SCHEMA)
    got = {r._batch_id for r in unseen_batches(incoming, target).collect()}
    assert got == kept


def test_not_null_checks(spark):
    rows = [BASE, {**BASE, "symbol": None}, {**BASE, "symbol": None, "date": None}, {**BASE, "date": ""}]
    got = {r.column_name: (r.null_rows, r.passed) for r in check_not_null(bronze_df(spark, rows)).collect()}
    assert got == {"symbol": (2, False), "date": (1, False), "_ingested_at": (0, True)}


def test_restatement_history_names_changed_columns(spark):
    from payline.operators.cleaning import land, typed_rows
    from payline.operators.reports import restatement_history

    first = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [{**BASE, "_ingested_at": first}, {**BASE, "_ingested_at": first + timedelta(days=2)},
            {**BASE, "adjDividend": "9.5", "recordDate": None, "_ingested_at": first + timedelta(days=1)}]
    got = restatement_history(typed_rows(land(raw_df(spark, rows)))).orderBy("version").collect()
    assert [(r.version, r.rows, r.changed) for r in got] == [(1, 2, None), (2, 1, "record_date,dividend_adj")]


def test_lenient_dates_are_cast_and_allow_nothing_around_them(spark):
    texts = ["2024-02-29", "0001-01-01", "2023-02-29", "2024-02-09\n", " 2024-02-09", "2024-02-09 ", "2024-2-9", "", None]
    parsed = spark.createDataFrame([(t,) for t in texts], "text string").select(iso_date("text").alias("date"))
    assert [r.date and r.date.isoformat() for r in parsed.collect()] == ["2024-02-29", "0001-01-01"] + [None] * 7
    assert "gettimestamp" not in parsed._jdf.queryExecution().executedPlan().toString()
