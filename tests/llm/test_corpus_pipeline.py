"""The stages of the corpus pipeline over real-sized documents, with odd rows and a column whose name clashes."""

from collections import Counter

import numpy as np
import pytest
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import functions as F

import corpus_pipeline

register_pickle_by_value(corpus_pipeline)

# Made-up rows: near copies, a credential, and texts that are missing or empty.
LONG = " ".join(f"plain{i} words" for i in range(60))
SECRET = "abcdefgh12345"
ODD = [(900_001, LONG), (900_002, LONG + " more"), (900_003, LONG), (900_004, f'config password = "{SECRET}" ends here'), (900_005, None), (900_006, "")]


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """The documents before the first stage and after each."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = spark.createDataFrame([(i, t, "en", None if i % 2 else "odd", len(t or "")) for i, t in ODD], given.schema)
    given.unionByName(odd).withColumn("spans", F.lit("kept")).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, results[-1], folder).write.parquet(f"{folder}/{number}")
        results.append(spark.read.parquet(f"{folder}/{number}"))
    return folder, results


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_all_but_the_last_stage_keep_the_columns(stages):
    _, results = stages
    assert all(df.columns == results[0].columns for df in results[:-1])


def test_toxic_documents_go_and_clean_ones_stay(spark, stages):
    folder, (before, after, *_) = stages
    kept, labels = texts(after), spark.read.parquet(f"{folder}/labels.parquet").collect()
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    clean = {r.doc_id for r in labels if r.toxic == 0}
    assert len(toxic & set(kept)) < len(toxic) and not clean - set(kept)
    assert {i for i, _ in ODD} <= set(kept) and all(texts(before)[i] == t for i, t in kept.items())


def test_one_near_copy_stays_and_secrets_are_masked(stages):
    _, (_, toxic_free, distinct, masked, *_) = stages
    kept = texts(distinct)
    assert [i for i, _ in ODD if i in kept] == [900_001, 900_004, 900_005, 900_006] and set(kept) <= set(texts(toxic_free))
    assert set(texts(masked)) == set(kept) and not any(SECRET in (t or "") for t in texts(masked).values())


def test_mixed_documents_are_packed_whole(stages):
    *_, mixed, pieces = stages[1]
    assert set(texts(mixed)) and mixed.where("text is not null and n_chars != length(text)").isEmpty()
    rows = pieces.collect()
    documents, tokens = Counter(r.doc_id for r in mixed.collect()), Counter()
    for r in rows:
        tokens[r.doc_id] += len(np.frombuffer(r.ids, "<u4"))
    assert set(tokens) == set(documents)
    assert sum(1 for r in rows if r.start == 0) == sum(documents.values())
