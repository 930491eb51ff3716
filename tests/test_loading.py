"""Bronze and silver loading against a table store: idempotence, the mark, upserts, recovery, schema sync."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from payline.sources import tables
from tests.test_rules import BASE

T1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
T2, T3 = T1 + timedelta(days=1), T1 + timedelta(days=2)


def ev(key, amount, batch, ts, **extra):
    dates = {"K1": "2023-03-01", "K2": "2024-03-01", "K3": "2024-06-01"}
    return {**BASE, "symbol": "AAA", "date": dates[key], "adjDividend": amount, "dividend": amount,
            "_batch_id": batch, "_ingested_at": ts, **extra}


class Stopped(RuntimeError):
    pass


def stop_at_rename(m, store, number):
    """Let a store's renames succeed until the given one, which never happens."""
    done, move = [], store._move

    def renamed(source, target):
        if len(done) == number:
            raise Stopped
        done.append(source)
        move(source, target)

    m.setattr(store, "_move", renamed)


def test_landing_table_is_not_shuffled_to_find_new_batches(spark, data_root):
    from payline.operators.incremental import unseen_batches
    from payline.plans import inputs

    d = f"{data_root}/sf0.01"
    plan = unseen_batches(inputs.raw(spark, d), inputs.bronze_landed(spark, d))._jdf.queryExecution().executedPlan().toString()
    above_landing = plan[plan.index("LeftAnti"):].split("BroadcastExchange")[0]
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in above_landing


@pytest.fixture
def no_partition_shuffle(monkeypatch):
    """Fail a write that would shuffle its rows to bring partitions together."""
    def refuse(df, partition_by):
        raise AssertionError(f"rows are shuffled by {partition_by}")

    return lambda: monkeypatch.setattr(tables, "by_partition", refuse)


def test_rows_that_lie_by_partition_are_recognised(spark):
    rows = spark.range(0, 1000, 1, 4)
    assert tables.lies_by_partition(rows.select((F.col("id") / 10).cast("int").alias("day")), ["day"])
    assert not tables.lies_by_partition(rows.select((F.col("id") % 100).alias("day")), ["day"])
