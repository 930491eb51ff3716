"""Per-row cleaning rules for dividend records.

Every function returns a ``Column`` built from Spark's own functions, so the
rules run inside whole-stage code generation.  ``strict=True`` keeps the
behaviour of a plain SQL cast under ANSI mode (a bad value fails the job);
``strict=False`` turns a bad value into NULL so it can be counted instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payline.schemas import AMOUNT, CADENCES, YIELD_RATIO

# An ISO calendar date with nothing around it, not even a line break: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_symbol(c: Column | str) -> Column:
    """Ticker with leading and trailing spaces removed, upper case.

    Only the ASCII space is trimmed; tabs and non-breaking spaces stay, so a
    ticker led by one of them stays distinct.
    """
    return F.upper(F.trim(_col(c)))


def iso_date(c: Column | str, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date.

    Lenient: anything but an exact, valid ``yyyy-MM-dd`` date is NULL
    (``2024-2-9``, ``2024/02/09``, ``2024-02-30``, a time part, padding).
    Strict: Spark's ``to_date`` raises on such values under ANSI mode.
    The lenient cast reads this one form several times faster than a date pattern does.
    """
    c = _col(c)
    if strict:
        return F.to_date(c, "yyyy-MM-dd")
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def amount(c: Column | str, strict: bool = False) -> Column:
    """Amount per share as decimal(12,6), half-up; NULL (lenient) when not a number or >= 1,000,000."""
    c = _col(c)
    return c.cast(AMOUNT) if strict else c.try_cast(AMOUNT)


def yield_percent(c: Column | str, strict: bool = False) -> Column:
    """Yield ratio read as decimal(18,10), times 100, rounded half-up to 6 places: decimal(19,6)."""
    c = _col(c)
    ratio = c.cast(YIELD_RATIO) if strict else c.try_cast(YIELD_RATIO)
    return F.round(ratio * 100, 6)


def normalize_frequency(c: Column | str) -> Column:
    """Cadence label trimmed of spaces, each space-separated word capitalised, the rest lower case.

    ``SEMI-ANNUAL`` becomes ``Semi-annual``; ``semi annual`` becomes ``Semi Annual``.
    """
    return F.initcap(F.trim(_col(c)))


def cadence_days(normalized_frequency: Column | str) -> Column:
    """Nominal days between payments for a normalised label; NULL for any other label."""
    c = _col(normalized_frequency)
    expr = None
    for label, (days, _, _) in CADENCES.items():
        expr = F.when(c == label, F.lit(days)) if expr is None else expr.when(c == label, F.lit(days))
    return expr.otherwise(F.lit(None).cast("int"))


def quality_rules(
    dividend_adj: Column | str = "dividend_adj",
    dividend_raw: Column | str = "dividend_raw",
    yield_pct: Column | str = "yield_pct",
    payment_date: Column | str = "payment_date",
    ex_date: Column | str = "ex_date",
) -> list[tuple[str, Column]]:
    """The four quality rules in the order they are reported.

    A comparison with NULL is not true, so a NULL never trips a rule.
    """
    return [
        ("amount_mismatch", _col(dividend_adj) != _col(dividend_raw)),
        ("zero_yield", _col(yield_pct) == 0),
        ("non_positive_amount", _col(dividend_adj) <= 0),
        ("payment_before_ex", _col(payment_date) < _col(ex_date)),
    ]


def quality_flag(**columns: Column | str) -> Column:
    """True when any quality rule holds, else false; never NULL."""
    expr = None
    for _, rule in quality_rules(**columns):
        expr = F.when(rule, True) if expr is None else expr.when(rule, True)
    return expr.otherwise(False)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    whole_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
