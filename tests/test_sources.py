"""Feed readers and the table store."""

from payline.schemas import MESSAGE_SCHEMA
from payline.sources.feed import read_messages, stream_messages, table_path
from payline.sources.storage import shared_root


def test_single_log_file_streams_whole(spark, data_root, tmp_path):
    path = table_path(f"{data_root}/sf0.001", "dividend_messages")
    stream = stream_messages(spark, path)
    assert stream.isStreaming and stream.schema == MESSAGE_SCHEMA
    q = stream.writeStream.format("memory").queryName("log_copy").trigger(availableNow=True) \
        .option("checkpointLocation", str(tmp_path / "ck")).start()
    q.awaitTermination()
    assert spark.table("log_copy").count() == read_messages(spark, path).count()


def test_replace_via_copy_keeps_previous_version(spark, store):
    store.replace(spark.createDataFrame([(1,)], "k int"), "t")
    retired = store.replace_via_copy(spark.read.parquet(store.path("t")).selectExpr("k + 1 AS k"), "t")
    assert [r.k for r in spark.read.parquet(store.path("t")).collect()] == [2]
    assert [r.k for r in spark.read.parquet(store.path(retired)).collect()] == [1]


def test_shared_root_is_the_checkpoint_folder(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
