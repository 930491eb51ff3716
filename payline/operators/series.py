"""Positional window operators over one symbol's dividend series.

A series is one symbol's rows in ex-date order (NULL first); positions count
rows, not time.  Silver holds at most one row per (symbol, ex_date), so a
window partition is bounded by the number of distinct ex-dates of a symbol
(a few thousand at most) even when that symbol dominates the raw feed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payline.schemas import CADENCES, DEFAULT_LOOKBACK


def series_window(key: str = "symbol", order: str = "ex_date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first())


def trailing(w: WindowSpec, rows: int) -> WindowSpec:
    """This row and the ``rows - 1`` before it."""
    return w.rowsBetween(-(rows - 1), Window.currentRow)


def year_back_offsets() -> tuple[dict[str, int], int]:
    return {label: one for label, (_, one, _) in CADENCES.items()}, DEFAULT_LOOKBACK[0]


def five_years_back_offsets() -> tuple[dict[str, int], int]:
    return {label: five for label, (_, _, five) in CADENCES.items()}, DEFAULT_LOOKBACK[1]


def running_increases(value: str, previous: str, w: WindowSpec) -> Column:
    """Rows so far whose value is strictly above the previous row's; cuts never reset it."""
    rise = F.when(F.col(value) > F.col(previous), 1).otherwise(0)
    return F.sum(rise).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def in_series_order(df: DataFrame, key: str = "symbol", order: str = "ex_date") -> DataFrame:
    """Sort by symbol, then ex-date, ascending with NULL first."""
    return df.orderBy(F.col(key).asc_nulls_first(), F.col(order).asc_nulls_first())


def by_series_range(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Range-partition rows by symbol, for series windows whose output is then sorted by symbol and ex-date.

    A range partitioning on the symbol satisfies both the windows (all rows
    of a symbol together) and the global sort (partitions in symbol order),
    so the window's sort within each partition is the final order: one
    shuffle instead of a hash shuffle followed by a range shuffle.
    """
    return df.repartitionByRange(F.col(key).asc_nulls_first())


def trailing_sum(df: DataFrame, value: str, rows: int, name: str, w: WindowSpec | None = None) -> DataFrame:
    """Sum of ``value`` over this row and the ``rows - 1`` before it, NULLs skipped, unrounded."""
    return df.withColumn(name, F.sum(value).over(trailing(w or series_window(), rows)))


def trailing_mean(df: DataFrame, value: str, rows: int, name: str, places: int = 6,
                  w: WindowSpec | None = None) -> DataFrame:
    """Mean of ``value`` over the trailing frame, NULLs skipped, rounded half-up to ``places``."""
    return df.withColumn(name, F.round(F.avg(value).over(trailing(w or series_window(), rows)), places))


def trailing_range(df: DataFrame, value: str, rows: int, names: tuple[str, str], places: int = 6,
                   w: WindowSpec | None = None) -> DataFrame:
    """Minimum and maximum of ``value`` over the trailing frame, rounded half-up to ``places``."""
    frame = trailing(w or series_window(), rows)
    return (df.withColumn(names[0], F.round(F.min(value).over(frame), places))
            .withColumn(names[1], F.round(F.max(value).over(frame), places)))


def trailing_count(df: DataFrame, rows: int, name: str, w: WindowSpec | None = None) -> DataFrame:
    """Rows in the trailing frame, NULL values included."""
    return df.withColumn(name, F.count(F.lit(1)).over(trailing(w or series_window(), rows)))


def require_history(df: DataFrame, columns: list[str], count_col: str, min_rows: int) -> DataFrame:
    """NULL the given columns on rows whose trailing frame holds fewer than ``min_rows`` rows."""
    enough = F.col(count_col) >= min_rows
    return df.select(*[F.when(enough, F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def lagged_by_cadence(value: str, offsets: dict[str, int], default: int, frequency: str = "frequency",
                      w: WindowSpec | None = None) -> Column:
    """``value`` as many rows back as the row's own cadence label says (``default`` for other labels)."""
    w = w or series_window()
    freq = F.col(frequency)
    expr = None
    for label, n in offsets.items():
        lagged = F.lag(value, n).over(w)
        expr = F.when(freq == label, lagged) if expr is None else expr.when(freq == label, lagged)
    return expr.otherwise(F.lag(value, default).over(w))
