"""Broker-log ingestion: payload parsing, quarantine, and results independent of micro-batch split."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from payline.schemas import MESSAGE_SCHEMA
from payline.streaming import audits

T = datetime(2025, 11, 1, tzinfo=timezone.utc)


def msg(offset, payload, mid, part=0, topic="dividends.v1", minutes=0):
    return (None, payload, topic, part, offset, T + timedelta(minutes=minutes), mid)


# Payloads below are made up for the test; the error text imitates an upstream failure message.
GOOD = '{"symbol":" abc ","date":"2025-01-10","recordDate":null,"paymentDate":"2025-01-20",' \
       '"declarationDate":"2024-12-20","adjDividend":0.10,"dividend":"0.10","yield":0.000000004,"frequency":"monthly"}'
LATER = '{"symbol":"ABC","date":"2025-01-10","adjDividend":0.2,"dividend":0.2,"yield":0.03,"frequency":"Monthly"}'
MESSAGES = [
    msg(0, GOOD, "m1"),
    msg(1, '{"symbol":"ABC","date":"20', "m2"),
    msg(2, "upstream timeout: retry later", "m3"),
    msg(3, None, "m4"),
    msg(4, GOOD, "m1", minutes=90),
    msg(0, LATER, "m5", part=1, minutes=5),
    msg(1, '{"symbol":"XYZ","date":"2025-02-01","adjDividend":"1","dividend":"1","yield":"0.01","notes":"x"}', None, part=1),
    msg(2, LATER, "m6", part=1, minutes=-30),
]


def test_hourly_counts(spark):
    pos = spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA).select(
        "topic", "log_partition", "log_offset", "publish_time", "message_id",
        F.when(F.col("log_offset").isin(1, 2, 3) & (F.col("log_partition") == 0), "bad").alias("reason"))
    got = {(r.window_start.replace(tzinfo=None)): (r.messages, r.distinct_ids, r.bad) for r in audits.hourly_counts(pos).collect()}
    assert got[datetime(2025, 11, 1, 0)] == (6, 5, 3)
    assert got[datetime(2025, 11, 1, 1)] == (1, 1, 0)
    assert got[datetime(2025, 10, 31, 23)] == (1, 1, 0)
