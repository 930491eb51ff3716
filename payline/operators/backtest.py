"""What a screen would have picked in the past, with only the data known then."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payline.operators.cleaning import EVENT_KEY, enrich, parse_fields
from payline.operators.dedupe import keep_latest
from payline.operators.marts import dividend_growth
from payline.operators.reports import consistent_growers

LATEST_FIRST = ["_ingested_at", "_batch_id"]


def events_as_known(bronze: DataFrame, days: list[date]) -> DataFrame:
    """Typed events as silver held them at the end (UTC) of each of the ascending ``days``, whose number is ``known_at``.

    One pass for all days: of the deliveries of an event between two days only the latest can matter, and it
    holds from then until the next one that is kept. Rows without a write time are never known.
    """
    ends = [datetime.combine(d + timedelta(days=1), datetime.min.time(), timezone.utc) for d in days]
    written = F.unix_micros("_ingested_at")
    first = sum((written >= int(end.timestamp()) * 1_000_000).cast("int") for end in ends)
    parsed = parse_fields(bronze.where(F.col("_ingested_at").isNotNull())).withColumn("_first", first)
    kept = keep_latest(parsed.where(F.col("_first") < len(days)), [*EVENT_KEY, "_first"], LATEST_FIRST)
    following = F.lead("_first", 1, len(days)).over(Window.partitionBy(*EVENT_KEY).orderBy("_first"))
    return (enrich(kept.withColumn("_until", following - 1))
            .withColumn("known_at", F.explode(F.sequence("_first", "_until"))).drop("_first", "_until"))


def screen_backtest(bronze: DataFrame, silver: DataFrame, days: list[date], follow_days: int = 365) -> DataFrame:
    """The consistent growers picked at the end of each day, and how many events and cuts followed within ``follow_days``.

    ``silver`` holds what is known now; later deliveries change the counts but never the picks.
    """
    known = events_as_known(bronze, days)
    # The series of one symbol as known at one day is a series of its own.
    growth = dividend_growth(known.withColumn("symbol", F.struct("known_at", "symbol")))
    picks = consistent_growers(growth).select(
        F.array(*[F.lit(d) for d in days])[F.col("symbol.known_at")].alias("snapshot_date"),
        F.col("symbol.symbol").alias("symbol"), "ex_date")
    events = dividend_growth(silver).where(F.col("ex_date") > F.lit(days[0])).select(
        F.col("symbol").alias("_symbol"), F.col("ex_date").alias("_ex_date"), (F.col("qoq_growth_pct") < 0).alias("_cut"))
    after = F.datediff("_ex_date", "snapshot_date")
    return (picks.join(events, picks["symbol"].eqNullSafe(events["_symbol"]) & (after > 0) & (after <= follow_days), "left")
            .groupBy("snapshot_date", "symbol", "ex_date")
            .agg(F.count("_ex_date").alias("events_next_year"), F.count_if("_cut").alias("cuts_next_year")))
