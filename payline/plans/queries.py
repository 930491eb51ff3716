"""Named queries: each runs one job or report over a folder of feed tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``raw_dividends.parquet``, ``bronze_landed.parquet`` and
``dividend_messages.parquet``, and returns a DataFrame.  Jobs that write
tables do so in a fresh store under the session's shared checkpoint folder
and return the table as stored.  Calendar queries use the run date
``inputs.AS_OF``, and stamps use ``inputs.LOADED_AT``, so reruns agree.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payline.operators import backtest, forecast, marts, reports
from payline.operators.checks import check_not_null
from payline.operators.incremental import high_water_mark
from payline.operators.series import by_series_range, in_series_order
from payline.plans import inputs
from payline.plans.inputs import AS_OF, LOADED_AT
from payline.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from payline.sources.feed import read_messages, stream_messages, table_path
from payline.sources.storage import run_store
from payline.sources.tables import TableStore
from payline.streaming import audits, upserts


# -- stores seeded with the feed's existing tables -------------------------


# -- bronze ---------------------------------------------------------------


def check_bronze_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null checks on bronze after the load."""
    return check_not_null(inputs.bronze(spark, data_dir))


def unseen_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unseen_batch_summary(inputs.raw(spark, data_dir), inputs.bronze_landed(spark, data_dir))


def landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.landed_batch_summary(inputs.bronze_landed(spark, data_dir))


def bronze_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bronze_partitions(inputs.raw(spark, data_dir), inputs.bronze_landed(spark, data_dir))


def bronze_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bronze_raw_reconciliation(inputs.bronze_landed(spark, data_dir), inputs.raw(spark, data_dir))


def rows_missing_from_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rows_missing_from_landed_batches(inputs.raw(spark, data_dir), inputs.bronze_landed(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.batch_summary(inputs.bronze(spark, data_dir))


def source_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_volume_by_month(inputs.bronze(spark, data_dir))


def rows_per_symbol_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rows_per_symbol_top(inputs.bronze(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.exact_duplicate_rows(inputs.bronze(spark, data_dir))


def distinct_symbols_by_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_symbols_by_ingest_date(inputs.bronze(spark, data_dir))


def value_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_parse_failures(inputs.bronze(spark, data_dir))


def symbol_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.symbol_normalization(inputs.bronze(spark, data_dir))


def frequency_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequency_normalization(inputs.bronze(spark, data_dir))


def typed_bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.typed_bronze(spark, data_dir)


def restated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.restated_events(inputs.typed_bronze(spark, data_dir))


def dedupe_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dedupe_ties(inputs.typed_bronze(spark, data_dir))


def silver_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each event, for audits of restated amounts and dates."""
    return reports.restatement_history(inputs.typed_bronze(spark, data_dir))


# -- silver ---------------------------------------------------------------


def symbol_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.symbol_series_summary(inputs.silver(spark, data_dir))


def silver_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.silver_partition_sizes(inputs.silver(spark, data_dir))


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_flag_counts(inputs.silver(spark, data_dir))


def flagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_events(inputs.silver(spark, data_dir))


def null_key_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_key_events(inputs.silver(spark, data_dir))


def split_adjusted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.split_adjusted_events(inputs.silver(spark, data_dir))


def annual_dividend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.annual_dividend_totals(inputs.silver(spark, data_dir))


def annual_raise_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.annual_raise_streaks(reports.annual_dividend_totals(inputs.silver(spark, data_dir)))


def frequency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequency_changes(inputs.silver(spark, data_dir))


def ex_date_gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ex_date_gap_outliers(inputs.silver(spark, data_dir))


def payment_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_lag_quantiles(inputs.silver(spark, data_dir))


def yield_median_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yield_median_by_year(inputs.silver(spark, data_dir))


def yield_band_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events whose yield breaks out of the band of the eight clean events before them."""
    return reports.yield_band_breaks(inputs.silver(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze batch: how recent its newest past event is, and how many future events it carries."""
    return reports.feed_freshness(inputs.typed_bronze(spark, data_dir))


def declared_upcoming_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.declared_upcoming_events(inputs.silver(spark, data_dir), AS_OF)


# -- gold -----------------------------------------------------------------

def _gold(spark: SparkSession, data_dir: str, name: str, ordered: bool = False) -> DataFrame:
    silver = inputs.silver(spark, data_dir)
    if ordered and name != "payout_calendar":
        silver = by_series_range(silver)
    if name == "yield_history":
        return marts.yield_history(silver, LOADED_AT)
    if name == "dividend_growth":
        return marts.dividend_growth(silver, LOADED_AT)
    return marts.payout_calendar(silver, AS_OF, LOADED_AT)


def latest_yield_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_yield_snapshot(_gold(spark, data_dir, "yield_history"))


def top_yield_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = reports.latest_yield_snapshot(_gold(spark, data_dir, "yield_history"))
    return reports.top_yield_symbols(snapshot, since=AS_OF.replace(year=AS_OF.year - 1, month=1, day=1))


def consistent_growers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.consistent_growers(_gold(spark, data_dir, "dividend_growth"))


def dividend_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dividend_cuts(_gold(spark, data_dir, "dividend_growth"))


def latest_payment_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.latest_payment(inputs.silver(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stale_symbols(marts.latest_payment(inputs.silver(spark, data_dir)), AS_OF)


def upcoming_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.upcoming_payments(_gold(spark, data_dir, "payout_calendar"))


def projected_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.projected_key_collisions(_gold(spark, data_dir, "payout_calendar"))


def monthly_income_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_income_calendar(_gold(spark, data_dir, "payout_calendar"))


def dividend_calendar_by_symbol_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed and projected amounts per share by symbol and payment month, for portfolio cash flows."""
    return reports.symbol_month_calendar(_gold(spark, data_dir, "payout_calendar"))


# -- whole runs -----------------------------------------------------------


# -- broker log -----------------------------------------------------------


# Quarter-ends at which the grower screen is tried out on the past.
QUARTER_ENDS = [date(year, month, day) for year in (2023, 2024) for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))]


def growth_screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the consistent-grower screen picked at past quarter-ends, and whether the picks cut dividends within a year."""
    return backtest.screen_backtest(inputs.bronze(spark, data_dir), inputs.silver(spark, data_dir), QUARTER_ENDS)


# Write times of the deliveries that the withdrawal query treats as faulty: from the first, up to the second.
FAULTY_FROM, FAULTY_TO = datetime(2025, 5, 1, tzinfo=timezone.utc), datetime(2025, 7, 1, tzinfo=timezone.utc)


FORECAST_CUT_OFF = date(2025, 1, 1)
