"""Merging of bronze files, numbering, the screen's back-test and portfolio income."""
from datetime import date, datetime, timezone

import pytest

from payline.operators.backtest import screen_backtest

DAY = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", [
                                   "growth_screen_backtest"])
def test_empty_feed_gives_no_rows(spark, data_root, tmp_path_factory, name):
    from payline.plans import inputs, queries

    folder = tmp_path_factory.mktemp("empty")
    for table in (inputs.RAW, inputs.BRONZE_LANDED, inputs.MESSAGES):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    found = getattr(queries, name)(spark, str(folder)).collect()
    assert not [r for r in found if "row_count" not in r or r.row_count]
