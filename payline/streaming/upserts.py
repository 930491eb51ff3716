"""Streaming consumers of the landed broker records.

``stream_silver`` keeps a silver-shaped table of the log's records: each
micro-batch is cleaned with the same per-row rules as the batch silver load,
reduced to one row per (symbol, ex_date), and merged into the ex_year
partitions it touches.  The merge keeps, per key, the row with the greatest
(publish_time, log_partition, log_offset), comparing incoming rows with the
stored ones, so a late message with an older producer time never replaces a
newer row.

``latest_event_per_symbol`` is a stateful streaming aggregation: the state
store keeps each symbol's greatest (ex_date, publish_time, position) and the
full result is rewritten on every trigger.

A redelivery may be merged before its first copy arrives and supersedes it.  Both
tables then choose anew, among all landed records, for the keys that it held, so
neither depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payline.operators.cleaning import EVENT_KEY, enrich, parse_fields
from payline.operators.dedupe import keep_latest
from payline.schemas import SILVER_SCHEMA, TYPED_COLUMNS
from payline.sources.tables import TableStore, by_partition
from payline.streaming.capture import EPOCH, LANDING, LANDING_SCHEMA, SUPERSEDED, SUPERSEDED_SCHEMA, landed_messages
from payline.streaming.messages import POSITION

STREAM_SILVER = "stream_silver"
LATEST_EVENT = "latest_event_per_symbol"

NEWEST_FIRST = ["publish_time", "log_partition", "log_offset"]
STREAM_SILVER_COLUMNS = TYPED_COLUMNS + ["publish_time", "topic"]

STREAM_SILVER_SCHEMA = T.StructType(
    [SILVER_SCHEMA[c] for c in TYPED_COLUMNS]
    + [
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
    ]
)


def clean_messages(records: DataFrame) -> DataFrame:
    """Landed broker records typed and flagged with the silver rules, keeping their log position."""
    parsed = parse_fields(records, keep=["publish_time", "topic", "log_partition", "log_offset"])
    return enrich(parsed).select(STREAM_SILVER_SCHEMA.names)


def landing_stream(spark: SparkSession, store: TableStore) -> DataFrame:
    """New files of the landing table as a stream."""
    return spark.readStream.schema(LANDING_SCHEMA).parquet(store.path(LANDING))


def _without_superseded(store: TableStore, records: DataFrame) -> DataFrame:
    if not store.exists(SUPERSEDED):
        return records
    gone = store.read(SUPERSEDED, SUPERSEDED_SCHEMA).select(*POSITION)
    return records.join(gone, POSITION, "left_anti")


def _displaced(store: TableStore, held: DataFrame, key: list[str]) -> DataFrame | None:
    """Cleaned landed records of the keys that superseded rows of ``held`` occupy; None if there are no such rows."""
    if not store.exists(SUPERSEDED):
        return None
    gone = store.read(SUPERSEDED, SUPERSEDED_SCHEMA).select(*POSITION)
    keys = held.join(gone, POSITION, "left_semi").select(*[F.col(k).alias(f"_{k}") for k in key]).distinct()
    if keys.isEmpty():
        return None
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    return clean_messages(landed_messages(store)).join(keys, same, "left_semi")


class SilverUpsert:
    """``foreachBatch`` merge of one micro-batch of landed records into the stream silver table."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        store = self.store
        records = _without_superseded(store, batch.drop(EPOCH))
        cleaned = clean_messages(records)
        if store.exists(STREAM_SILVER):
            displaced = _displaced(store, store.read(STREAM_SILVER, STREAM_SILVER_SCHEMA), EVENT_KEY)
            cleaned = cleaned if displaced is None else cleaned.unionByName(displaced)
        updates = keep_latest(cleaned, EVENT_KEY, NEWEST_FIRST)
        staged = f"{STREAM_SILVER}_updates"
        store.replace(updates, staged)
        updates = store.read(staged, STREAM_SILVER_SCHEMA)
        years = [r[0] for r in updates.select("ex_year").distinct().collect()]
        if not years:
            return
        if store.exists(STREAM_SILVER):
            known = [y for y in years if y is not None]
            cond = F.col("ex_year").isin(known) if known else F.lit(False)
            if None in years:
                cond = cond | F.col("ex_year").isNull()
            existing = _without_superseded(store, store.read(STREAM_SILVER, STREAM_SILVER_SCHEMA).where(cond))
            rows = keep_latest(existing.unionByName(updates), EVENT_KEY, NEWEST_FIRST)
        else:
            rows = updates
        store.overwrite_partitions(by_partition(rows, ["ex_year"]), STREAM_SILVER, ["ex_year"])


def start_stream_silver(spark: SparkSession, store: TableStore, checkpoint: str, available_now: bool = True):
    writer = landing_stream(spark, store).writeStream.foreachBatch(SilverUpsert(store)) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_silver_table(store: TableStore) -> DataFrame:
    """The merged table; a superseded row that nothing has replaced is left out. Empty before the first record."""
    if not store.exists(STREAM_SILVER):
        return store.spark.createDataFrame([], STREAM_SILVER_SCHEMA).select(STREAM_SILVER_COLUMNS)
    return _without_superseded(store, store.read(STREAM_SILVER, STREAM_SILVER_SCHEMA)).select(STREAM_SILVER_COLUMNS)


LATEST_FIELDS = ["payment_date", "dividend_adj", "frequency", "dq_flag"]
LATEST_COLUMNS = ["symbol", "ex_date", *LATEST_FIELDS, "publish_time"]


def latest_event_aggregation(cleaned: DataFrame) -> DataFrame:
    """Per non-NULL symbol, the newest dated event and its log position: greatest ex_date, then newest delivery."""
    dated = cleaned.where(F.col("symbol").isNotNull() & F.col("ex_date").isNotNull())
    packed = F.struct("ex_date", *NEWEST_FIRST, "topic", *LATEST_FIELDS)
    return dated.groupBy("symbol").agg(F.max(packed).alias("_l")).select("symbol", "_l.*")


class LatestEvents:
    """``foreachBatch`` sink that rewrites the latest events in full (complete output mode)."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            latest, displaced = batch, _displaced(self.store, batch, ["symbol"])
            if displaced is not None:
                latest = _without_superseded(self.store, batch).unionByName(latest_event_aggregation(displaced))
            self.store.replace(latest.select(LATEST_COLUMNS), LATEST_EVENT)
        finally:
            batch.unpersist()


def start_latest_event(spark: SparkSession, store: TableStore, checkpoint: str, available_now: bool = True):
    agg = latest_event_aggregation(clean_messages(landing_stream(spark, store).drop(EPOCH)))
    writer = agg.writeStream.outputMode("complete").foreachBatch(LatestEvents(store)) \
        .option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def latest_event_table(store: TableStore) -> DataFrame:
    """The newest event of each symbol; empty before the first record."""
    if not store.exists(LATEST_EVENT):
        return store.spark.createDataFrame([], STREAM_SILVER_SCHEMA).select(LATEST_COLUMNS)
    return store.read_stored(LATEST_EVENT)
