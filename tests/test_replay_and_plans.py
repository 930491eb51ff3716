"""Batch-by-batch replay against a brute-force simulation, and the shape of the main plans."""

from datetime import datetime, timezone
from payline.plans import inputs, queries

T = datetime(2025, 3, 1, tzinfo=timezone.utc)


def simulate(rows):
    """Sequential loads in plain Python: first batch in full, then only rows newer than the running mark."""
    batches = {}
    for r in rows:
        batches.setdefault(r["_batch_id"], []).append(r)
    stamps = {b: max((r["_ingested_at"] for r in rs if r["_ingested_at"]), default=None) for b, rs in batches.items()}
    order = sorted(batches, key=lambda b: (stamps[b] is None, stamps[b] or T, b is None, b or ""))
    silver, mark = {}, None
    for i, b in enumerate(order):
        take = batches[b] if i == 0 else [r for r in batches[b] if r["_ingested_at"] and r["_ingested_at"] > mark]
        best = {}
        for r in take:
            key = (r["symbol"].strip(" ").upper(), r["date"])
            rank = (r["_ingested_at"] is not None, r["_ingested_at"] or T)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
        for key, (_, r) in best.items():
            silver[key] = r["adjDividend"]
        stamped = [r["_ingested_at"] for r in silver_rows(silver, rows) if r["_ingested_at"]]
        mark = max(stamped) if stamped else datetime(1900, 1, 1, tzinfo=timezone.utc)
    return silver


def silver_rows(silver, rows):
    out = []
    for key, amount in silver.items():
        for r in rows:
            if (r["symbol"].strip(" ").upper(), r["date"]) == key and r["adjDividend"] == amount:
                out.append(r)
                break
    return out


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_rows_before_the_shuffle(spark, data_root):
    text = inputs.silver(spark, f"{data_root}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in text and "WindowGroupLimit" in text
