"""Vector search and mixing against brute force, and the classifiers' held-out accuracy, on made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from payline.llm import mixing, quality, toxicity, vector_search


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(300, 8)).round(2)
    x[50:60] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = vector_search.top_k(vectors, F.col("id") % 50 == 0, k=5, pivots=6, block_rows=70).collect()
    whole = np.floor(x * 256).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, n, i, int(scores[i])) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_water_fill_reshares_the_excess(spark):
    sources = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), ("c", 100, 2.0), ("d", 0, 1.0)], "source string, source_size long, weight double")
    got = {r.source: round(r.target, 6) for r in mixing.water_fill(sources, 140.0, 2.0).collect()}
    assert got == {"a": 20.0, "b": 40.0, "c": 80.0, "d": 0.0}


def test_mix_meets_targets_and_repeats_runs(spark):
    r = random.Random(2)
    rows = [(i, " ".join(["w"] * r.randint(0, 60)), r.choice(["a", "a", "a", "b", None]), "x") for i in range(300)] + [(300, None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")

    def words():
        mixed = mixing.mix(docs, budget_share=1.5, max_epochs=2.0, weights=(3.0, 1.0, 2.0))
        return {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}

    sizes = docs.select("source", mixing.word_count(F.col("text")).alias("size"))
    targets = {r.source: r.target for r in mixing.source_targets(sizes, 1.5, 2.0, (3.0, 1.0, 2.0)).collect()}
    first = words()
    assert first == words() and all(abs(first[s] - t) <= 5 for s, t in targets.items())


def _labelled(spark, make):
    r = random.Random(5)
    rows = [(i, *make(r, i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows] + [(1000, None)], "doc_id long, label int")


def _accuracy(docs, labels, fit, score):
    held = F.col("doc_id") % 5 == 0
    model = fit(docs, labels.where(~held), "doc_id", "text", "label")
    scored = docs.select("doc_id", score(model, F.col("text")).alias("score"))
    assert scored.where("score between 0 and 1").count() == docs.count()
    return scored.join(labels.where(held & F.col("label").isNotNull()), "doc_id").select(
        F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("double"))).first()[0]


def test_toxicity_learns_words_and_folds_disguises(spark):
    def make(r, bad):
        words = [r.choice("river stone cloud green walk paper light north".split()) for _ in range(r.randint(10, 60))]
        # "blorf" is an invented insult.
        return " ".join(words + (["blorf" + r.choice(["s", "er", ""])] * 2 if bad else [])), int(bad)

    docs, labels = _labelled(spark, make)
    assert _accuracy(docs, labels, toxicity.fit, toxicity.score) > 0.95
    assert toxicity.fold("1dіоt!") == " idiot "
    model = toxicity.Model({"trash": 3.0}, ("trash can",))
    found = toxicity.automaton(model)
    assert toxicity.weigh(toxicity.fold("the trash can"), found) == 0 and toxicity.weigh(toxicity.fold("you trash"), found) == 3


def test_quality_separates_junk(spark):
    def make(r, junk):
        words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 8))) for _ in range(r.randint(20, 80))]
        return (" ".join(w + "%%" for w in words) if junk else " ".join(words) + "."), int(not junk)

    docs, labels = _labelled(spark, make)
    assert _accuracy(docs, labels, quality.fit, quality.score) > 0.95
    assert quality.fit(docs, labels.where("label = 1"), "doc_id", "text", "label") is None
