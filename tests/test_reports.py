"""Reports over a few events whose rows are worked out by hand, with NULL keys, flagged events and ties."""

from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from payline.operators import reports
from payline.operators.cleaning import typed_rows
from tests.test_rules import BASE, bronze_df

T = [datetime(2025, 6, 1, tzinfo=timezone.utc) + timedelta(days=i) for i in range(6)]
AS_OF = date(2025, 7, 1)


def event(symbol, ex_date, amount, frequency="Quarterly", paid=6, **extra):
    payment = None if ex_date is None or paid is None else (date.fromisoformat(ex_date) + timedelta(days=paid)).isoformat()
    return {**BASE, "symbol": symbol, "date": ex_date, "recordDate": None, "declarationDate": None, "paymentDate": payment,
            "adjDividend": amount, "dividend": amount, "yield": "0.01", "frequency": frequency, "_ingested_at": T[0], **extra}


EVENTS = [
    event("AAA", "2023-12-08", "0.20"), event("AAA", "2024-03-08", "0.20"), event("AAA", "2024-06-07", "0.15", **{"yield": "0.03"}),
    event("AAA", "2024-12-06", "0.40"), event("AAA", "2025-06-06", "0.70"),
    event("BBB", "2023-03-01", "1.0", "Annual"), event("BBB", "2024-03-01", "1.5", "Annual"), event("BBB", "2025-05-20", "2.0", "Monthly", 30),
    event("CCC", "2025-07-10", "0.5", "Special", None),
    event("DDD", "2020-01-10", "0.5", dividend="1.0"), event("DDD", "2020-04-10", "0", **{"yield": "0"}),
    event("DDD", "2020-07-10", "0.5", paid=-1), event(None, "2025-01-02", "0.1"), event("EEE", None, "0.3"),
]


def rows(df, *columns):
    plain = lambda v: format(v.normalize(), "f") if isinstance(v, Decimal) else v.isoformat() if isinstance(v, date) else v
    return Counter(tuple(plain(v) for v in r) for r in (df.select(*columns) if columns else df).collect())


def test_delivery_reports(spark):
    first = event("AAA", "2025-05-30", "1")
    deliveries = [first, first, {**first, "_batch_id": "b2", "_ingested_at": T[2], "adjDividend": "2", "dividend": "2"},
                  {**first, "_batch_id": "b2", "_ingested_at": T[2], "adjDividend": "3", "dividend": "3", "_source": "manual"},
                  event(None, None, "1", _batch_id="b2", _ingested_at=T[1]), event("BBB", "2025-08-01", "1", _batch_id="b1"),
                  event("CCC", "2025-01-01", "1", _batch_id=None, _ingested_at=None)]
    bronze = bronze_df(spark, deliveries)
    utc = lambda t: t.replace(tzinfo=None).isoformat()
    assert rows(reports.batch_summary(bronze)) == Counter([
        ("b1", 3, 2, 1, utc(T[0]), utc(T[0]), 1), ("b2", 3, 2, 0, utc(T[1]), utc(T[2]), 2), (None, 1, 1, 0, None, None, 1)])
    typed = typed_rows(bronze)
    assert rows(reports.restated_events(typed)) == Counter([("AAA", "2025-05-30", 4, 3, utc(T[0]), utc(T[2]), "3")])
    assert rows(reports.dedupe_ties(typed)) == Counter([("AAA", "2025-05-30", utc(T[2]), 2, 2)])
    assert rows(reports.feed_freshness(typed)) == Counter([
        ("b1", 3, utc(T[0]), 1, "2025-05-30", 2), ("b2", 3, utc(T[2]), 0, "2025-05-30", 4), (None, 1, None, 0, None, None)])


def test_log_and_landing_table_are_reconciled(spark):
    from pyspark.sql import functions as F

    lost, both, twice = event("AAA", "2025-01-01", "1.0"), event("AAA", "2025-01-01", "1"), event(None, None, "2")
    messages = bronze_df(spark, [lost, both, twice])
    landing = bronze_df(spark, [both, twice, {**twice, "_ingested_at": None}, event("OLD", "2025-01-01", "1", _ingested_at=T[0] - timedelta(days=9))])
    got = reports.landing_log_reconciliation(messages, landing, F.lit(T[0]))
    assert rows(got, "symbol", "adjDividend", "message_rows", "landing_rows") == Counter([("AAA", "1.0", 1, 0), (None, "2", 1, 2)])


def test_row_comparison_counts_after_rows_are_dealt_out(spark, data_root):
    from payline.operators.reports import _row_multiset_diff
    from payline.plans import inputs

    d = f"{data_root}/sf0.01"
    plan = _row_multiset_diff(inputs.raw(spark, d), inputs.bronze_landed(spark, d))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
