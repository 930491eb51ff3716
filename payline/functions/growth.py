"""Growth arithmetic with the exact decimal typing of the dividend growth table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = Decimal("365.25")
ONE = Decimal("1.0")


def growth_percent(current: Column, base: Column) -> Column:
    """100 * (current - base) / base, rounded half-up to 4 places; NULL unless base > 0.

    Decimal throughout: for decimal(12,6) inputs the result is decimal(22,4).
    """
    return F.when(
        base.isNotNull() & (base > 0),
        F.round((current - base) / base * 100, 4),
    )


def cagr_percent(current: Column, base: Column, current_date: Column, base_date: Column) -> Column:
    """Compound annual growth rate in percent, rounded to 4 places, as a double.

    Years are the day count divided by 365.25 in decimal arithmetic, which
    rounds them half-up to 6 places before the reciprocal is taken; the power
    itself is computed on doubles.  NULL unless base > 0 and its date is known.
    """
    years = F.datediff(current_date, base_date) / F.lit(DAYS_PER_YEAR)
    exponent = F.lit(ONE) / years
    ratio = current.cast("double") / base.cast("double")
    return F.when(
        base.isNotNull() & (base > 0) & base_date.isNotNull(),
        F.round((F.pow(ratio, exponent) - 1) * 100, 4),
    )
