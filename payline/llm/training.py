"""Bounded labelled samples and a small logistic fit, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int,
                    name: str) -> tuple[DataFrame, dict[int, int]]:
    """Texts of at most ``per_class`` documents of each label (0 and 1), and how many labels there are of each.

    The documents are those whose ids hash lowest, so a rerun draws the same ones.
    Only labels are sorted; the chosen ids, bounded by ``per_class``, are then
    broadcast to the documents.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("label"), F.xxhash64(F.lit(name), F.col(key)).alias("_order"))
    prior = {int(r.label): int(r["count"]) for r in known.groupBy("label").count().collect()}
    drawn = [known.where(F.col("label") == c).orderBy("_order").limit(per_class) for c in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1]).drop("_order")
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    return rows.join(F.broadcast(chosen), "_key").select("text", "label"), prior


def logistic(x: np.ndarray, y: np.ndarray, prior: dict[int, int], ridge: float = 0.1) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton steps; each class weighs as much as in ``prior``."""
    counts = {c: max(1, int((y == c).sum())) for c in (0, 1)}
    weight = np.where(y == 1, prior[1] / counts[1], prior[0] / counts[0])
    weight = weight * len(y) / weight.sum()
    beta, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(slope, x.T @ (weight * (y - p)) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta
