"""Forecast a symbol's next dividend amount from how amounts went on in the past.

The last amount is scaled by the typical next step: the weighted median ratio of an amount to the one before it, over
all past events with the same cadence and the same kind of last change. So yearly payers are expected to raise, and an
amount far above the one before it, such as a one-off or a mistyped one, to fall back. Kinds of event seen too rarely keep the last amount.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.operators.cleaning import clean_rows
from payline.operators.series import series_window

#: Past steps needed before their median counts.
MIN_STEPS = 20
#: A change beyond these ratios is a cut or a jump, not a usual step.
CUT, JUMP = 0.8, 1.25


def paid_events(silver: DataFrame) -> DataFrame:
    """Clean events that have a symbol, an ex-date and an amount."""
    return clean_rows(silver).where("symbol is not null and ex_date is not null and dividend_adj is not null")


def _change(ratio: Column) -> Column:
    """Kind of the change from one amount to the next; ``first`` without an earlier one."""
    return (F.when(ratio.isNull(), "first").when(ratio < CUT, "cut").when(ratio < 1, "lower")
            .when(ratio == 1, "same").when(ratio <= JUMP, "raise").otherwise("jump"))


def next_amounts(events: DataFrame) -> DataFrame:
    """``symbol``, ``last_amount`` and ``forecast_amount`` of the event after each symbol's last one in ``events``."""
    w = series_window()
    amount = F.col("dividend_adj").cast("double")
    # Rounded ratios are few, so the exact median needs little memory however many events there are.
    steps = (events.withColumn("_cadence", F.coalesce("frequency_days", F.lit(0)))
             .withColumn("_ratio", F.round(amount / F.lag(amount).over(w), 4)).withColumn("_change", _change(F.col("_ratio")))
             .select("symbol", "ex_date", "dividend_adj", "_cadence", "_change", "_ratio",
                     F.lag("_cadence").over(w).alias("_cadence_before"), F.lag("_change").over(w).alias("_change_before")))
    # An error counts relative to the amount that came, so a step weighs less the higher it went.
    weight = F.greatest(F.lit(1), F.round(1000 / F.col("_ratio"))).cast("long")
    typical = (steps.where("_ratio > 0").groupBy(F.col("_cadence_before").alias("_cadence"), F.col("_change_before").alias("_change"))
               .agg(F.percentile("_ratio", F.lit(0.5), weight).alias("_step"), F.count("*").alias("_steps")).where(F.col("_steps") >= MIN_STEPS))
    last = steps.groupBy("symbol").agg(F.max_by(F.struct("dividend_adj", "_cadence", "_change"), "ex_date").alias("_last")).select("symbol", "_last.*")
    # One row per cadence and kind of change, a few dozen at most.
    return last.join(F.broadcast(typical), ["_cadence", "_change"], "left").select(
        "symbol", F.col("dividend_adj").alias("last_amount"), (amount * F.coalesce("_step", F.lit(1.0))).alias("forecast_amount"))


def forecast_check(silver: DataFrame, cut_off: date) -> DataFrame:
    """Each symbol's first event on or after ``cut_off`` beside its forecast from earlier events alone."""
    events = paid_events(silver)
    actual = (events.where(F.col("ex_date") >= F.lit(cut_off)).groupBy("symbol")
              .agg(F.min("ex_date").alias("ex_date"), F.min_by("dividend_adj", "ex_date").alias("actual_amount")))
    return next_amounts(events.where(F.col("ex_date") < F.lit(cut_off))).join(actual, "symbol").select(
        "symbol", "ex_date", "last_amount", "forecast_amount", "actual_amount")


def payment_forecasts(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """The calendar's projected payments with ``forecast_amount``, learned from all events; NULL for symbols without an amount."""
    projected = calendar.where("is_projected").select("symbol", "ex_date", "payment_date", "expected_amount")
    return projected.join(next_amounts(paid_events(silver)).drop("last_amount"), "symbol", "left")
