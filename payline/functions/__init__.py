"""Column expressions: the per-row rules of the pipeline, all built-in Spark functions."""

from payline.functions.cleaning import (
    amount,
    cadence_days,
    iso_date,
    normalize_frequency,
    normalize_symbol,
    quality_flag,
    quality_rules,
    utc_date,
    yield_percent,
)
from payline.functions.growth import cagr_percent, growth_percent

__all__ = [
    "amount", "cadence_days", "iso_date", "normalize_frequency", "normalize_symbol",
    "quality_flag", "quality_rules", "utc_date", "yield_percent",
    "cagr_percent", "growth_percent",
]
