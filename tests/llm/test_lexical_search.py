"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from payline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL_LETTERS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def brute_force(documents, queries, k=10):
    terms = [(key, Counter(TERM.findall((text or "").translate(SMALL_LETTERS)))) for key, text in documents]
    terms = [(key, c, c.total()) for key, c in terms if c]
    n, total = len(terms), sum(size for *_, size in terms)
    holding = Counter(t for _, c, _ in terms for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for key, counts, size in terms:
            m = 10 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(SMALL_LETTERS))) if t in counts)
            if score > 0:
                scores.append((-score, key is None, key))
        rows += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return Counter(rows)


def search(spark, documents, queries, parts=3, **kw):
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in documents], "doc_id long, text string, score int, id int").repartition(parts)
    items = spark.createDataFrame([(k, t, 3) for k, t in queries], "item_id long, text string, number int")
    return Counter(tuple(r) for r in lexical_search.search(docs, items, **kw).select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("tree, small, block", [(20_000, 24, 200_000), (40, 1, 30)])
def test_equals_scoring_every_document(spark, monkeypatch, tree, small, block):
    for name, value in (("TREE_DOCUMENTS", tree), ("SMALL", small), ("BLOCK_TERMS", block)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "漢字", "WORD", "word"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(words[min(int(rng.expovariate(0.1)), 63)] for _ in range(n))
    documents = [(i, text(rng.randint(1, 60))) for i in range(150)]
    # Copies tie; then rows without a text, without terms or without an id, a repeated id, and one very long text.
    documents += [(1000 - i, documents[7][1]) for i in range(20)]
    documents += [(2000, None), (2001, ""), (2002, " .,; "), (None, "w1 w2"), (None, "w1 w2"), (5, "w3 w3"), (2003, "w1 w5 " * 50_000)]
    queries = [(i, text(rng.randint(1, 90))) for i in range(12)] + [(50, None), (51, "?"), (52, "unheard"), (3, "w1"), (3, "w1")]
    assert search(spark, documents, queries) == brute_force(documents, queries)


def test_empty_tables(spark):
    assert not search(spark, [], [(1, "a")], parts=1) and not search(spark, [(1, "a")], [], parts=1)


def test_whole_table(spark, data_root):
    docs, items = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("documents", "benchmark"))
    rows = lambda df, key: [(r[key], r.text) for r in df.collect()]
    got = Counter(tuple(r) for r in lexical_search.search(docs, items).select("item_id", "rank", "doc_id", "score").collect())
    assert got == brute_force(rows(docs, "doc_id"), rows(items, "item_id"))
