"""The three gold tables, built from silver, and the steps they are made of.

Each builder drops quality-flagged rows before any window, so flagged
events never shift a look-back.  Builders return unsorted rows; apply
``series.in_series_order`` (or write through a plan) for the published order.
Window steps over the same series share one shuffle and one sort: Catalyst
merges windows with the same partitioning and ordering.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from payline.functions.growth import cagr_percent, growth_percent
from payline.operators.cleaning import clean_rows, stamp
from payline.operators.series import (
    five_years_back_offsets,
    lagged_by_cadence,
    require_history,
    running_increases,
    series_window,
    trailing_count,
    trailing_mean,
    trailing_range,
    trailing_sum,
    year_back_offsets,
)
from payline.schemas import DIVIDEND_GROWTH_COLUMNS, PAYOUT_CALENDAR_COLUMNS, YIELD_HISTORY_COLUMNS

# Eight-row statistics are shown only once the frame holds this many rows.
MIN_ROWS_8 = 4
# Lifetime raises needed, with a positive five-year CAGR, to count as a consistent grower.
MIN_RAISES = 20


# -- yield history --------------------------------------------------------

def yield_history(silver: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Rolling yield statistics per clean event.

    ``ttm_dividend_adj`` sums the last four amounts (unrounded); the four- and
    eight-row yield mean, minimum and maximum are rounded to 6 places, and the
    eight-row ones stay NULL until the frame holds four rows.
    """
    rows = clean_rows(silver).select(
        "symbol", "ex_date", "ex_year", "payment_date", "frequency", "dividend_adj", "yield_pct")
    rows = trailing_sum(rows, "dividend_adj", 4, "ttm_dividend_adj")
    rows = trailing_mean(rows, "yield_pct", 4, "yield_ma_4q")
    rows = trailing_mean(rows, "yield_pct", 8, "yield_ma_8q")
    rows = trailing_range(rows, "yield_pct", 8, ("yield_min_8q", "yield_max_8q"))
    rows = trailing_count(rows, 8, "_rows_8")
    rows = require_history(rows, ["yield_ma_8q", "yield_min_8q", "yield_max_8q"], "_rows_8", MIN_ROWS_8)
    return stamp(rows, "_gold_loaded_at", loaded_at).select(YIELD_HISTORY_COLUMNS)


# -- dividend growth ------------------------------------------------------

def prior_year(df: DataFrame, w: WindowSpec | None = None) -> DataFrame:
    """``yoy_prev_dividend_adj``: the amount one year back, counted in rows of the row's own cadence."""
    offsets, default = year_back_offsets()
    return df.withColumn("yoy_prev_dividend_adj", lagged_by_cadence("dividend_adj", offsets, default, w=w))


def prior_five_years(df: DataFrame, w: WindowSpec | None = None) -> DataFrame:
    """Amount and ex-date five years back, in rows of the row's own cadence; the date is for CAGR only."""
    offsets, default = five_years_back_offsets()
    return (df.withColumn("five_yr_prev_dividend_adj", lagged_by_cadence("dividend_adj", offsets, default, w=w))
            .withColumn("_five_yr_prev_ex_date", lagged_by_cadence("ex_date", offsets, default, w=w)))


def period_growth(df: DataFrame) -> DataFrame:
    """``qoq_growth_pct`` against the previous clean event, whatever the cadence."""
    return df.withColumn("qoq_growth_pct", growth_percent(F.col("dividend_adj"), F.col("prev_dividend_adj")))


def annual_growth(df: DataFrame) -> DataFrame:
    """``yoy_growth_pct`` against the amount one year back."""
    return df.withColumn("yoy_growth_pct", growth_percent(F.col("dividend_adj"), F.col("yoy_prev_dividend_adj")))


def cagr(df: DataFrame) -> DataFrame:
    """``cagr_5y_pct`` from the amount and date five years back."""
    return df.withColumn("cagr_5y_pct", cagr_percent(
        F.col("dividend_adj"), F.col("five_yr_prev_dividend_adj"), F.col("ex_date"), F.col("_five_yr_prev_ex_date")))


def flag_consistent_grower(df: DataFrame, min_raises: int = MIN_RAISES) -> DataFrame:
    """True when the rounded CAGR is positive and the lifetime raise count reaches ``min_raises``; never NULL."""
    grows = (F.col("cagr_5y_pct") > 0) & (F.col("cumulative_increases") >= min_raises)
    return df.withColumn("is_consistent_grower", F.when(grows, True).otherwise(False))


def dividend_growth(silver: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Period, year-on-year and five-year compound growth per clean event.

    Look-backs are positional: one row for the period, and for a year or five
    years as many rows as the row's own cadence pays in that time.
    """
    w = series_window()
    rows = clean_rows(silver).select("symbol", "ex_date", "ex_year", "frequency", "dividend_adj")
    rows = rows.withColumn("prev_dividend_adj", F.lag("dividend_adj", 1).over(w))
    rows = prior_five_years(prior_year(rows, w), w)
    rows = rows.withColumn("cumulative_increases", running_increases("dividend_adj", "prev_dividend_adj", w))
    rows = flag_consistent_grower(cagr(annual_growth(period_growth(rows))))
    return stamp(rows, "_gold_loaded_at", loaded_at).select(DIVIDEND_GROWTH_COLUMNS)


# -- payout calendar ------------------------------------------------------

def latest_payment(silver: DataFrame) -> DataFrame:
    """Per symbol, the clean event with the greatest ex-date among those with a payment date.

    A NULL ex-date ranks below every date.  Computed as an aggregation, so it
    combines map-side.
    """
    fields = ["ex_date", "payment_date", "dividend_adj", "frequency", "frequency_days"]
    best = (
        clean_rows(silver)
        .where(F.col("payment_date").isNotNull())
        .groupBy("symbol")
        .agg(F.max(F.struct(*fields)).alias("_latest"))
    )
    return best.select(
        "symbol",
        F.col("_latest.ex_date").alias("latest_ex_date"),
        F.col("_latest.payment_date").alias("latest_payment_date"),
        F.col("_latest.dividend_adj").alias("latest_dividend_adj"),
        F.col("_latest.frequency").alias("frequency"),
        F.col("_latest.frequency_days").alias("frequency_days"),
    )


def project_next(latest: DataFrame, as_of: date) -> DataFrame:
    """Move the latest event forward by its cadence once; days from ``as_of`` to the projected payment."""
    next_payment = F.date_add("latest_payment_date", F.col("frequency_days"))
    return latest.select(
        "*",
        F.date_add("latest_ex_date", F.col("frequency_days")).alias("next_ex_date"),
        next_payment.alias("next_payment_date"),
        F.datediff(next_payment, F.lit(as_of)).alias("days_until_payment"),
    )


def upcoming(projected: DataFrame) -> DataFrame:
    """Projections whose payment is on or after the as-of date; no cadence means no projection."""
    return projected.where(F.col("days_until_payment") >= 0)


def confirmed_rows(clean: DataFrame) -> DataFrame:
    """Calendar rows for every clean event: confirmed, not projected, no days-until."""
    return clean.select(
        "symbol", "ex_date", "payment_date", "declaration_date",
        F.col("dividend_adj").alias("expected_amount"),
        "frequency", "days_to_payment",
        F.lit(True).alias("is_confirmed"),
        F.lit(False).alias("is_projected"),
        F.lit(None).cast("int").alias("days_until_payment"),
    )


def projected_rows(projections: DataFrame) -> DataFrame:
    """Calendar rows for projections: last amount carried flat, no declaration, days_to_payment = cadence."""
    return projections.select(
        "symbol",
        F.col("next_ex_date").alias("ex_date"),
        F.col("next_payment_date").alias("payment_date"),
        F.lit(None).cast("date").alias("declaration_date"),
        F.col("latest_dividend_adj").alias("expected_amount"),
        "frequency",
        F.col("frequency_days").alias("days_to_payment"),
        F.lit(False).alias("is_confirmed"),
        F.lit(True).alias("is_projected"),
        "days_until_payment",
    )


def payout_calendar(silver: DataFrame, as_of: date | None = None, loaded_at: datetime | None = None) -> DataFrame:
    """Every clean event as a confirmed row, plus one projected next payment per symbol.

    A projection is kept only when its payment date is on or after ``as_of``
    (today in UTC when not given); symbols without a nominal cadence get none.
    """
    as_of = as_of or datetime.now(timezone.utc).date()
    calendar = confirmed_rows(clean_rows(silver)).unionByName(
        projected_rows(upcoming(project_next(latest_payment(silver), as_of))))
    return stamp(calendar, "_gold_loaded_at", loaded_at).select(PAYOUT_CALENDAR_COLUMNS)
