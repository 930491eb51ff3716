"""Reports over the pipeline's layers: audits of bronze, profiles of silver, screens on gold.

Every report is an aggregation, window or join that Spark distributes.
Aggregations over possibly hot groups (one symbol, one batch, one repeated
row) use functions that combine map-side: counts, sums, min/max of structs,
``count_distinct`` (planned as two aggregation levels), ``percentile_approx``
and ``approx_count_distinct`` sketches.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payline.functions.cleaning import (
    amount,
    utc_date,
    cadence_days,
    iso_date,
    normalize_frequency,
    normalize_symbol,
    quality_rules,
    utc_month,
)
from payline.operators.cleaning import EVENT_KEY, clean_rows, land, parse_fields
from payline.operators.incremental import high_water_mark, null_safe_key_match, small_enough, unseen_batches
from payline.operators.series import series_window
from payline.schemas import BRONZE_COLUMNS, RAW_COLUMNS, YIELD_RATIO

# Fields of a typed row that make up one version of an event.
VERSION_FIELDS = [
    "record_date", "payment_date", "declaration_date", "dividend_adj",
    "dividend_raw", "yield_pct", "frequency",
]
# Relative accuracy target of the approximate quantiles (1 / accuracy).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct counts.
DISTINCT_RSD = 0.01


def _count() -> Column:
    return F.count(F.lit(1))


def _latest(order: list[str], fields: list[str], alias: str) -> Column:
    """Greatest struct by ``order`` columns (NULL lowest), carrying ``fields``."""
    return F.max(F.struct(*[F.col(c) for c in order + fields])).alias(alias)


# -- silver profiles ------------------------------------------------------

def annual_dividend_totals(silver: DataFrame) -> DataFrame:
    """Clean events and summed adjusted amount per (symbol, ex_year)."""
    return (
        clean_rows(silver).where(F.col("ex_year").isNotNull())
        .groupBy("symbol", "ex_year")
        .agg(_count().alias("events"), F.sum("dividend_adj").alias("total_dividend_adj"))
    )


def annual_raise_streaks(totals: DataFrame, through_year: int = 2025) -> DataFrame:
    """Consecutive years up to ``through_year`` in which a symbol's yearly total rose.

    A year rises when the year before it has a total and the total grew; a
    missing year or a missing total ends the streak.
    """
    w = Window.partitionBy("symbol").orderBy("ex_year")
    prev_year = F.lag("ex_year").over(w)
    prev_total = F.lag("total_dividend_adj").over(w)
    years = (
        totals.where(F.col("symbol").isNotNull() & (F.col("ex_year") <= through_year))
        .select(
            "symbol", "ex_year", "total_dividend_adj",
            F.coalesce(
                (prev_year == F.col("ex_year") - 1) & (F.col("total_dividend_adj") > prev_total),
                F.lit(False),
            ).alias("rose"),
        )
    )
    per_symbol = years.groupBy("symbol").agg(
        F.max(F.when(~F.col("rose"), F.col("ex_year"))).alias("last_break"),
        F.max(F.when(F.col("ex_year") == through_year, F.col("total_dividend_adj"))).alias("total_now"),
    )
    return per_symbol.where(F.col("total_now").isNotNull()).select(
        "symbol",
        (F.lit(through_year) - F.col("last_break")).cast("int").alias("streak_years"),
        F.col("total_now").alias(f"total_{through_year}"),
    )


def symbol_series_summary(silver: DataFrame) -> DataFrame:
    """Size, span and latest cadence of each symbol's silver history."""
    dated = F.col("ex_date").isNotNull()
    return silver.groupBy("symbol").agg(
        _count().alias("events"),
        F.count_if(~F.col("dq_flag")).alias("clean_events"),
        F.min("ex_date").alias("first_ex_date"),
        F.max("ex_date").alias("last_ex_date"),
        F.max(F.when(dated, F.struct("ex_date", "frequency")))["frequency"].alias("latest_frequency"),
    )


def frequency_changes(silver: DataFrame) -> DataFrame:
    """Clean events whose cadence label differs from the previous clean event's (NULL is a value)."""
    w = series_window()
    prev = clean_rows(silver).select(
        "symbol", "ex_date", "frequency",
        F.lag("frequency").over(w).alias("previous_frequency"),
        F.lag(F.lit(True)).over(w).alias("_has_prev"),
    )
    return prev.where(F.col("_has_prev") & ~F.col("frequency").eqNullSafe(F.col("previous_frequency"))) \
        .select("symbol", "ex_date", "previous_frequency", "frequency")


def ex_date_gap_outliers(silver: DataFrame) -> DataFrame:
    """Clean events spaced from the previous one by more than half the nominal cadence off."""
    w = series_window()
    gaps = (
        clean_rows(silver).where(F.col("ex_date").isNotNull())
        .select("symbol", "ex_date", "frequency_days",
                F.datediff("ex_date", F.lag("ex_date").over(w)).alias("gap_days"))
    )
    off = F.abs(F.col("gap_days") - F.col("frequency_days")) * 2 > F.col("frequency_days")
    return gaps.where(F.col("gap_days").isNotNull() & F.col("frequency_days").isNotNull() & off) \
        .select("symbol", "ex_date", "gap_days", "frequency_days")


def payment_lag_quantiles(silver: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of ex-to-payment days per cadence label."""
    rows = clean_rows(silver).where(F.col("days_to_payment").isNotNull())
    q = F.percentile_approx("days_to_payment", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("frequency").agg(_count().alias("rows"), q.alias("_q")).select(
        "frequency", "rows",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def yield_median_by_year(silver: DataFrame) -> DataFrame:
    """Approximate median yield per ex-date year over clean events."""
    rows = clean_rows(silver).where(F.col("ex_year").isNotNull() & F.col("yield_pct").isNotNull())
    return rows.groupBy("ex_year").agg(
        _count().alias("rows"),
        F.percentile_approx("yield_pct", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_yield_pct"),
    )


def silver_partition_sizes(silver: DataFrame) -> DataFrame:
    """Rows, clean rows and distinct symbols per ex_year partition."""
    return silver.groupBy("ex_year").agg(
        _count().alias("rows"),
        F.count_if(~F.col("dq_flag")).alias("clean_rows"),
        F.count_distinct("symbol").alias("symbols"),
    )


def declared_upcoming_events(silver: DataFrame, as_of: date) -> DataFrame:
    """Clean events already declared with an ex-date on or after ``as_of``."""
    return clean_rows(silver).where(F.col("ex_date") >= F.lit(as_of)).select(
        "symbol", "ex_date", "payment_date", "declaration_date", "dividend_adj", "frequency",
        F.datediff("ex_date", F.lit(as_of)).alias("days_until_ex"),
    )


def quality_flag_counts(silver: DataFrame) -> DataFrame:
    """Silver rows tripping each quality rule, and all flagged rows, in one scan."""
    rules = quality_rules()
    counts = silver.agg(
        *[F.count_if(rule).alias(name) for name, rule in rules],
        F.count_if(F.col("dq_flag")).alias("any"),
    )
    names = [name for name, _ in rules] + ["any"]
    return counts.unpivot([], names, "rule", "rows").select("rule", F.col("rows").cast("bigint"))


def flagged_events(silver: DataFrame) -> DataFrame:
    """Flagged silver events with the first rule they trip."""
    first = None
    for name, rule in quality_rules():
        first = F.when(rule, F.lit(name)) if first is None else first.when(rule, F.lit(name))
    return silver.where(F.col("dq_flag")).select(
        "symbol", "ex_date", "dividend_adj", "dividend_raw", "yield_pct", "payment_date",
        first.alias("first_rule"),
    )


def null_key_events(silver: DataFrame) -> DataFrame:
    """Silver rows whose symbol or ex-date is NULL."""
    return silver.where(F.col("symbol").isNull() | F.col("ex_date").isNull())


def split_adjusted_events(silver: DataFrame) -> DataFrame:
    """Events whose adjusted and declared amounts differ, with declared / adjusted rounded to 4 places."""
    adj, raw = F.col("dividend_adj"), F.col("dividend_raw")
    return silver.where(adj.isNotNull() & raw.isNotNull() & (adj > 0) & (adj != raw)).select(
        "symbol", "ex_date", "dividend_adj", "dividend_raw",
        F.round(raw / adj, 4).cast("double").alias("ratio"),
    )


# -- bronze audits --------------------------------------------------------

def value_parse_failures(bronze: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw value that fails to parse as its typed column, with its row count."""
    checks = [(c, iso_date(c)) for c in ("date", "recordDate", "paymentDate", "declarationDate")]
    checks += [(c, amount(c)) for c in ("adjDividend", "dividend")]
    checks += [("yield", F.col("yield").try_cast(YIELD_RATIO))]
    # Nearly all rows parse, so the others are picked first; only they need a list of failures.
    fails = reduce(or_, [F.col(c).isNotNull() & parsed.isNull() for c, parsed in checks])
    failures = F.array(*[
        F.when(F.col(c).isNotNull() & parsed.isNull(), F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value")))
        for c, parsed in checks
    ])
    return (
        bronze.where(fails).select(F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
        .groupBy(F.col("f.field").alias("field"), F.col("f.raw_value").alias("raw_value"))
        .agg(_count().alias("rows"))
    )


def symbol_normalization(bronze: DataFrame) -> DataFrame:
    """Every raw ticker spelling with the symbol silver uses and its row count."""
    return bronze.groupBy(F.col("symbol").alias("raw_symbol")).agg(_count().alias("rows")).select(
        "raw_symbol", normalize_symbol("raw_symbol").alias("symbol"), "rows")


def frequency_normalization(bronze: DataFrame) -> DataFrame:
    """Every raw cadence label with its normalised label, nominal days and row count."""
    counted = bronze.groupBy(F.col("frequency").alias("raw_frequency")).agg(_count().alias("rows"))
    label = normalize_frequency("raw_frequency")
    return counted.select("raw_frequency", label.alias("frequency"),
                          cadence_days(label).alias("frequency_days"), "rows")


def batch_summary(bronze: DataFrame) -> DataFrame:
    """Per batch: rows, distinct events, exact repeats, write-time range and sources.

    Whole rows are first counted per distinct value, so a batch dominated by
    repeats shrinks before its per-batch aggregation.
    """
    distinct_rows = bronze.groupBy(*BRONZE_COLUMNS).agg(_count().alias("_copies"))
    keyed = parse_fields(distinct_rows, keep=["_copies", "_batch_id", "_ingested_at", "_source"])
    return keyed.groupBy("_batch_id").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count_distinct(F.struct(*EVENT_KEY)).alias("distinct_keys"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated_rows"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
        F.count_distinct("_source").alias("sources"),
    )


def source_volume_by_month(bronze: DataFrame) -> DataFrame:
    """Rows written per UTC month of write time and source system."""
    return bronze.groupBy(utc_month("_ingested_at").alias("month"), "_source").agg(_count().alias("rows"))


def rows_per_symbol_top(bronze: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` symbols with most bronze rows and their share of all rows (NULL symbols count in the total)."""
    total = bronze.select(_count()).scalar()
    counts = (
        bronze.select(normalize_symbol("symbol").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .groupBy("symbol").agg(_count().alias("rows"))
    )
    top = counts.orderBy(F.col("rows").desc(), F.col("symbol").asc()).limit(n)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("symbol").asc())).alias("rank"),
        "symbol", "rows",
    )
    return ranked.select("rank", "symbol", "rows", (F.col("rows") / total).cast("double").alias("share"))


def exact_duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Whole bronze rows occurring more than once, with their copy counts."""
    return bronze.groupBy(*BRONZE_COLUMNS).agg(_count().alias("copies")).where(F.col("copies") >= 2)


def _row_multiset_diff(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per distinct twelve-column row value: copies in raw and in bronze (one shuffle, no join).

    Rows are dealt out by value before they are counted, so a task counts its share of the values and not all of a split.
    """
    tagged = raw.select(*RAW_COLUMNS, F.lit(1).alias("_in_raw"), F.lit(0).alias("_in_bronze")).unionByName(
        bronze.select(*RAW_COLUMNS, F.lit(0).alias("_in_raw"), F.lit(1).alias("_in_bronze")))
    return tagged.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(
        F.sum("_in_raw").alias("raw_copies"), F.sum("_in_bronze").alias("bronze_copies"))


def bronze_raw_reconciliation(bronze: DataFrame, raw: DataFrame) -> DataFrame:
    """Per non-NULL batch id: rows in bronze and raw, raw rows bronze lacks, and where the batch is."""
    diff = _row_multiset_diff(raw.where(F.col("_batch_id").isNotNull()),
                              bronze.where(F.col("_batch_id").isNotNull()))
    per = diff.groupBy("_batch_id").agg(
        F.sum("bronze_copies").cast("bigint").alias("bronze_rows"),
        F.sum("raw_copies").cast("bigint").alias("raw_rows"),
        F.sum(F.greatest(F.col("raw_copies") - F.col("bronze_copies"), F.lit(0))).cast("bigint").alias("raw_rows_missing"),
    )
    status = (F.when(F.col("raw_rows") == 0, "bronze_only")
              .when(F.col("bronze_rows") == 0, "raw_only").otherwise("both"))
    return per.select("_batch_id", "bronze_rows", "raw_rows", "raw_rows_missing", status.alias("status"))


def rows_missing_from_landed_batches(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Raw rows filed under batch ids bronze holds, which bronze lacks; no load will add them.

    Only batches that both tables hold are compared, so bronze's older history stays where it is.
    """
    ids = small_enough(raw.select("_batch_id").distinct().join(bronze.select("_batch_id").distinct(), "_batch_id"))
    diff = _row_multiset_diff(raw.join(ids, "_batch_id", "left_semi"), bronze.join(ids, "_batch_id", "left_semi"))
    return diff.where(F.col("raw_copies") > F.col("bronze_copies")).select(
        *RAW_COLUMNS, (F.col("raw_copies") - F.col("bronze_copies")).cast("bigint").alias("missing_copies"))


def source_rows_with_origin(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Bronze after the load with a flag telling appended rows from rows already there."""
    old = bronze.select(*BRONZE_COLUMNS, F.lit(False).alias("_new"))
    new = land(unseen_batches(raw, bronze)).select(*BRONZE_COLUMNS, F.lit(True).alias("_new"))
    return old.unionByName(new)


def bronze_partitions(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per ingest-date partition after the load: rows, distinct batches and rows the load appended."""
    rows = source_rows_with_origin(raw, bronze)
    return rows.groupBy("_ingested_date").agg(
        _count().alias("rows"),
        F.count_distinct("_batch_id").alias("batches"),
        F.count_if(F.col("_new")).alias("new_rows"),
    )


def distinct_symbols_by_ingest_date(bronze: DataFrame) -> DataFrame:
    """Rows and approximate distinct cleaned symbols per ingest date (HyperLogLog++, 1 % error)."""
    return bronze.where(F.col("_ingested_date").isNotNull()).groupBy("_ingested_date").agg(
        _count().alias("rows"),
        F.approx_count_distinct(normalize_symbol("symbol"), DISTINCT_RSD).alias("symbols_approx"),
    )


def unseen_batch_summary(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """The batches the next load will append, with their sizes and write-time ranges."""
    return unseen_batches(raw, bronze).groupBy("_batch_id").agg(
        _count().alias("rows"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def landed_batch_summary(bronze: DataFrame) -> DataFrame:
    """Batch ids already in bronze, with row counts and first ingest date."""
    return bronze.groupBy("_batch_id").agg(
        _count().alias("rows"), F.min("_ingested_date").alias("first_ingested_date"))


def late_rows_skipped(raw: DataFrame, bronze: DataFrame, silver_before: DataFrame) -> DataFrame:
    """Rows the load appends to bronze that the incremental silver load will not pick up."""
    mark = high_water_mark(silver_before).scalar()
    appended = land(unseen_batches(raw, bronze))
    return appended.where(F.col("_ingested_at").isNull() | (F.col("_ingested_at") <= mark))


# -- typed-row audits -----------------------------------------------------

def restated_events(typed: DataFrame) -> DataFrame:
    """Events delivered in two or more versions, with arrival times and the amount silver keeps."""
    order = ["_ingested_at", "_batch_id"]
    rest = ["record_date", "payment_date", "declaration_date", "dividend_adj", "dividend_raw",
            "yield_pct", "frequency", "_source"]
    grouped = typed.groupBy(*EVENT_KEY).agg(
        _count().alias("rows"),
        F.count_distinct(F.struct(*VERSION_FIELDS)).alias("versions"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
        _latest(order, rest, "_kept"),
    )
    return grouped.where(F.col("versions") >= 2).select(
        *EVENT_KEY, "rows", "versions", "first_ingested_at", "last_ingested_at",
        F.col("_kept.dividend_adj").alias("kept_dividend_adj"))


def dedupe_ties(typed: DataFrame) -> DataFrame:
    """Keys whose latest deliveries share one write time but disagree.

    Rows are first counted per (key, write time); the latest time per key is
    then picked by a second aggregation, so no group is ever gathered whole.
    """
    per_time = typed.where(F.col("_ingested_at").isNotNull()).groupBy(*EVENT_KEY, "_ingested_at").agg(
        _count().alias("_rows"), F.count_distinct(F.struct(*VERSION_FIELDS)).alias("_versions"))
    latest = per_time.groupBy(*EVENT_KEY).agg(_latest(["_ingested_at"], ["_rows", "_versions"], "_t"))
    return latest.where(F.col("_t._versions") >= 2).select(
        *EVENT_KEY,
        F.col("_t._ingested_at").alias("latest_ingested_at"),
        F.col("_t._rows").alias("tied_rows"),
        F.col("_t._versions").alias("tied_versions"),
    )


# -- gold screens ---------------------------------------------------------

def latest_yield_snapshot(yield_rows: DataFrame) -> DataFrame:
    """Each symbol's most recent rolling yield figures (NULL ex-date lowest)."""
    fields = ["yield_pct", "ttm_dividend_adj", "yield_ma_4q", "yield_ma_8q"]
    latest = yield_rows.groupBy("symbol").agg(_latest(["ex_date"], fields, "_l"))
    return latest.select("symbol", *[F.col(f"_l.{c}").alias(c) for c in ["ex_date"] + fields])


def top_yield_symbols(snapshot: DataFrame, since: date, n: int = 100) -> DataFrame:
    """The ``n`` current payers with the highest four-event average yield, ranked."""
    current = snapshot.where(F.col("symbol").isNotNull() & F.col("yield_ma_4q").isNotNull()
                             & (F.col("ex_date") >= F.lit(since)))
    order = [F.col("yield_ma_4q").desc(), F.col("symbol").asc()]
    top = current.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "symbol", "ex_date", "yield_ma_4q")


def consistent_growers(growth: DataFrame) -> DataFrame:
    """Symbols whose most recent clean event is flagged as a consistent grower."""
    fields = ["frequency", "dividend_adj", "cagr_5y_pct", "cumulative_increases", "is_consistent_grower"]
    latest = growth.groupBy("symbol").agg(_latest(["ex_date"], fields, "_l"))
    return latest.where(F.col("_l.is_consistent_grower")).select(
        "symbol", *[F.col(f"_l.{c}").alias(c) for c in ["ex_date"] + fields[:-1]])


def dividend_cuts(growth: DataFrame) -> DataFrame:
    """Clean events that paid less than the previous clean event."""
    return growth.where(F.col("qoq_growth_pct") < 0).select(
        "symbol", "ex_date", "frequency", "prev_dividend_adj", "dividend_adj", "qoq_growth_pct")


def upcoming_payments(calendar: DataFrame, within_days: int = 30) -> DataFrame:
    """Projected payments due within ``within_days`` days after the calendar's as-of date."""
    d = F.col("days_until_payment")
    return calendar.where(F.col("is_projected") & (d >= 0) & (d <= within_days)).select(
        "symbol", "ex_date", "payment_date", "expected_amount", "frequency", "days_until_payment")


def stale_symbols(latest: DataFrame, as_of: date) -> DataFrame:
    """Symbols with a known cadence whose next payment should already have happened."""
    projected = F.date_add("latest_payment_date", F.col("frequency_days"))
    return latest.where(F.col("frequency_days").isNotNull() & (projected < F.lit(as_of))).select(
        "symbol", "frequency", "latest_ex_date", "latest_payment_date",
        projected.alias("projected_payment_date"),
        F.datediff(F.lit(as_of), projected).alias("days_overdue"),
    )


def projected_key_collisions(calendar: DataFrame) -> DataFrame:
    """Projected rows that repeat the (symbol, ex_date) of a confirmed row (NULL matching NULL)."""
    projected = calendar.where(F.col("is_projected")).select(
        "symbol", "ex_date", F.col("payment_date").alias("projected_payment_date"))
    confirmed = calendar.where(F.col("is_confirmed")).select(
        "symbol", "ex_date", F.col("payment_date").alias("confirmed_payment_date"))
    joined = projected.join(confirmed, null_safe_key_match(projected, confirmed, EVENT_KEY), "inner")
    return joined.select(projected["symbol"], projected["ex_date"], "projected_payment_date", "confirmed_payment_date")


def monthly_income_calendar(calendar: DataFrame) -> DataFrame:
    """Confirmed and projected amounts per share by payment month."""
    proj = F.col("is_projected")
    return calendar.where(F.col("payment_date").isNotNull()).groupBy(
        F.trunc("payment_date", "month").alias("pay_month")).agg(
        F.count_if(~proj).alias("confirmed_events"),
        F.sum(F.when(~proj, F.col("expected_amount"))).alias("confirmed_amount"),
        F.count_if(proj).alias("projected_events"),
        F.sum(F.when(proj, F.col("expected_amount"))).alias("projected_amount"),
    )


def symbol_month_calendar(calendar: DataFrame) -> DataFrame:
    """Confirmed and projected amounts per share by symbol and payment month."""
    proj = F.col("is_projected")
    amount = lambda rows: F.sum(F.when(rows, F.col("expected_amount"))).cast("decimal(22,6)")
    return calendar.where(F.col("payment_date").isNotNull()).groupBy("symbol", F.trunc("payment_date", "month").alias("pay_month")).agg(
        amount(~proj).alias("confirmed_amount"), amount(proj).alias("projected_amount"))


def restatement_history(typed: DataFrame) -> DataFrame:
    """Every distinct version of each event in the order it first arrived, and which columns changed since the one before.

    Repeated deliveries are counted together first, so a window holds an event's distinct versions only.
    """
    versions = typed.groupBy(*EVENT_KEY, *VERSION_FIELDS).agg(
        _count().alias("rows"), F.min("_ingested_at").alias("first_ingested_at"), F.max("_ingested_at").alias("last_ingested_at"))
    w = Window.partitionBy(*EVENT_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in ["first_ingested_at", *VERSION_FIELDS]])
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in VERSION_FIELDS])
    return versions.withColumns({"version": F.row_number().over(w), "_before": F.lag(F.struct(*VERSION_FIELDS)).over(w)}).select(
        *EVENT_KEY, "version", *VERSION_FIELDS, "rows", "first_ingested_at", "last_ingested_at",
        F.when(F.col("version") > 1, changed).alias("changed"))


def silver_diff(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Keys where two silver versions disagree on presence or on the kept row's write time."""
    f = full.select(*EVENT_KEY, F.col("_ingested_at").alias("full_ingested_at"), F.lit(True).alias("_f"))
    i = incremental.select(*EVENT_KEY, F.col("_ingested_at").alias("incremental_ingested_at"),
                           F.lit(True).alias("_i"))
    joined = f.join(i, null_safe_key_match(f, i, EVENT_KEY), "full_outer")
    out = joined.select(
        F.coalesce(f["symbol"], i["symbol"]).alias("symbol"),
        F.when(F.col("_f").isNotNull(), f["ex_date"]).otherwise(i["ex_date"]).alias("ex_date"),
        F.coalesce(F.col("_f"), F.lit(False)).alias("in_full"),
        F.coalesce(F.col("_i"), F.lit(False)).alias("in_incremental"),
        "full_ingested_at", "incremental_ingested_at",
    )
    return out.where(~(F.col("in_full") & F.col("in_incremental"))
                     | ~F.col("full_ingested_at").eqNullSafe(F.col("incremental_ingested_at")))


def yield_band_breaks(silver: DataFrame, rows: int = 8, min_rows: int = 4) -> DataFrame:
    """Clean events whose yield leaves the range of the ``rows`` clean events before it.

    The band is the minimum and maximum yield_pct of up to ``rows`` preceding
    clean events of the symbol, shown only when at least ``min_rows`` of them
    exist; events without a yield count among them; ``direction`` tells whether the yield broke above or below it.
    """
    w = series_window()
    before = w.rowsBetween(-rows, -1)
    banded = clean_rows(silver).select(
        "symbol", "ex_date", "yield_pct",
        F.min("yield_pct").over(before).alias("band_min"),
        F.max("yield_pct").over(before).alias("band_max"),
        F.count(F.lit(1)).over(before).alias("_n"),
    )
    direction = (F.when(F.col("yield_pct") > F.col("band_max"), "above")
                 .when(F.col("yield_pct") < F.col("band_min"), "below"))
    return banded.where((F.col("_n") >= min_rows) & direction.isNotNull()).select(
        "symbol", "ex_date", "yield_pct", "band_min", "band_max", direction.alias("direction"))


def feed_freshness(typed: DataFrame) -> DataFrame:
    """Per batch: rows, events dated after the write, and days from the newest past ex-date to the write.

    A growing lag means the feed stopped delivering recent events.
    """
    write_day = utc_date("_ingested_at")
    dated = typed.select("_batch_id", "ex_date", write_day.alias("_day"), "_ingested_at")
    per_batch = dated.groupBy("_batch_id").agg(
        _count().alias("rows"),
        F.max("_ingested_at").alias("last_ingested_at"),
        F.count_if(F.col("ex_date") > F.col("_day")).alias("future_events"),
        F.max(F.when(F.col("ex_date") <= F.col("_day"), F.col("ex_date"))).alias("newest_past_ex_date"),
    )
    return per_batch.select(
        "_batch_id", "rows", "last_ingested_at", "future_events", "newest_past_ex_date",
        F.datediff(utc_date("last_ingested_at"), F.col("newest_past_ex_date")).alias("lag_days"),
    )


def landing_log_reconciliation(messages: DataFrame, landing: DataFrame, log_start: Column) -> DataFrame:
    """Records that the broker log and the landing table hold a different number of times.

    ``messages`` are the log's valid records without redeliveries. Landing rows count from ``log_start`` on, and
    without a write time. Records compare on all business fields, text exactly; one shuffle of counted records does it.
    """
    fields = RAW_COLUMNS[:9]
    recent = landing.where(F.col("_ingested_at").isNull() | (F.col("_ingested_at") >= log_start))
    sides = messages.select(*fields, F.lit(1).alias("_message")).unionByName(recent.select(*fields, F.lit(0).alias("_message")))
    counts = sides.groupBy(*fields).agg(F.sum("_message").alias("message_rows"), F.sum(1 - F.col("_message")).alias("landing_rows"))
    return counts.where("message_rows != landing_rows")


def calendar_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Payments that a run added to the calendar, removed from it, or gave another date or amount."""
    key, values = [*EVENT_KEY, "is_projected"], ["payment_date", "expected_amount"]
    # Keys are unique on each side, so one of each side's rows at most meets in a group.
    side = lambda rows, name: rows.select(*key, *[F.when(F.lit(n == name), F.struct(*values)).alias(n) for n in ("old", "new")])
    both = side(before, "old").unionByName(side(after, "new")).groupBy(*key).agg(
        *[F.max(n).alias(n) for n in ("old", "new")])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *key, change.alias("change"), F.col("old.payment_date").alias("old_payment_date"), F.col("new.payment_date").alias("new_payment_date"),
        F.col("old.expected_amount").alias("old_amount"), F.col("new.expected_amount").alias("new_amount"))
