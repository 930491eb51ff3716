"""Approximate reports stay within their stated error of exact answers over the same rows."""

import math
from collections import defaultdict

import pytest

from payline.operators import reports
from payline.plans import inputs


def _ranks_ok(values, estimate, q):
    """True when ``estimate`` is a value whose ascending rank is within 1 % of n of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target, slack = math.ceil(q * n), math.ceil(0.01 * n)
    return values[max(1, target - slack) - 1] <= estimate <= values[min(n, target + slack) - 1]


def _grouped(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_quantiles_of_clean_events(spark, folder):
    silver = inputs.silver(spark, folder)
    events = [r for r in silver.select("dq_flag", "frequency", "days_to_payment", "ex_year", "yield_pct").collect() if not r.dq_flag]
    days = _grouped((r.frequency, r.days_to_payment) for r in events if r.days_to_payment is not None)
    got = {r.frequency: r for r in reports.payment_lag_quantiles(silver).collect()}
    assert set(got) == set(days)
    for label, values in days.items():
        assert got[label].rows == len(values)
        assert _ranks_ok(values, got[label].p50_days, 0.5) and _ranks_ok(values, got[label].p90_days, 0.9)
    yields = _grouped((r.ex_year, float(r.yield_pct)) for r in events if None not in (r.ex_year, r.yield_pct))
    got = {r.ex_year: r for r in reports.yield_median_by_year(silver).collect()}
    assert set(got) == set(yields)
    assert all(got[y].rows == len(v) and _ranks_ok(v, got[y].median_yield_pct, 0.5) for y, v in yields.items())


def test_distinct_symbols_by_ingest_date(spark, folder):
    bronze = inputs.bronze(spark, folder)
    days = _grouped((r._ingested_date, r.symbol and r.symbol.strip(" ").upper()) for r in bronze.select("_ingested_date", "symbol").collect())
    days.pop(None, None)
    got = {r._ingested_date: r for r in reports.distinct_symbols_by_ingest_date(bronze).collect()}
    assert set(got) == set(days)
    for day, symbols in days.items():
        exact = len(set(symbols) - {None})
        assert got[day].rows == len(symbols) and abs(got[day].symbols_approx - exact) <= 0.05 * exact
