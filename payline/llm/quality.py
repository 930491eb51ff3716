"""Score documents for quality with a regularised quadratic discriminant over document statistics.

Each text becomes a vector of transformed statistics: its length, word lengths,
the shares of signs, capitals and digits, and how much of it repeats. Each class
gets a mean and a covariance shrunk towards the pooled one and its diagonal. The
score comes from the difference of the two Gaussian log densities, whose
Mahalanobis distances use Cholesky factors computed once per fit.

``fit`` uses at most ``per_class`` labelled documents of each label, chosen by a
hash of their ids; scoring covers all rows.

Edge cases: NULL and empty texts have the statistics of an empty text and are
scored by them; long texts count whole; rows that repeat are scored alike; a
label set without both classes scores everything 0.5. Other columns pass through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.llm.training import labelled_sample, logistic

#: Kinds of the 128 ASCII characters; the bytes of others count as letters.
_UPPER, _DIGIT, _SIGN, _SPACE = (np.array([f(chr(i)) and i < 128 for i in range(256)]) for f in (
    str.isupper, str.isdigit, lambda c: not (c.isalnum() or c.isspace() or c in ".,;:'\"-?!()"), str.isspace))
_MARKS = np.array([chr(i) in ".,;:'\"-?!()" for i in range(256)])
STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = len(words), max(1, len(raw))
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = lambda kind: float(np.sqrt(kinds[kind].sum() / size))
    lines = raw.split(b"\n")
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    packed = len(zlib.compress(raw, 1)) if raw else 0
    return [
        np.log1p(n),
        np.log1p((size - kinds[_SPACE].sum()) / max(1, n)),
        share(_UPPER), share(_DIGIT), share(_SIGN), share(_MARKS),
        float(np.sqrt(repeated / max(1, n))),
        # Distinct words grow more slowly than words; the square root evens that out.
        np.log1p(len(set(words))) - 0.85 * np.log1p(n),
        float(np.sqrt(1 - len(set(lines)) / len(lines))),
        np.log1p(n / len(lines)),
        np.log((packed + 20) / (size + 20)),
        float(np.sqrt(kinds.max() / size)),
    ]


class Model(NamedTuple):
    """Per class (0, 1) the mean, the inverse Cholesky factor and the log determinant, then the score's curve."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    curve: np.ndarray


def _shrunk(x: np.ndarray, pooled: np.ndarray, shrink: float) -> np.ndarray:
    """A class covariance pulled towards the pooled one, and both towards their diagonal."""
    own = np.cov(x, rowvar=False, bias=True) if len(x) > 1 else pooled
    alpha = max(shrink, min(0.9, x.shape[1] / max(1, len(x))))
    mixed = (1 - alpha) * own + alpha * pooled
    return 0.95 * mixed + 0.05 * np.diag(np.diag(mixed)) + 1e-4 * np.eye(x.shape[1])


def discriminant(model: Model, x: np.ndarray) -> np.ndarray:
    """Log density of class 1 less that of class 0, damped so that far outliers stay ordered."""
    density = []
    for c in (0, 1):
        z = (x - model.means[c]) @ model.factors[c].T
        density.append(-0.5 * (z * z).sum(axis=1) - 0.5 * model.log_dets[c])
    gap = density[1] - density[0]
    return np.sign(gap) * np.log1p(np.abs(gap))


def fit_vectors(x: np.ndarray, y: np.ndarray, prior: dict[int, int], shrink: float = 0.05) -> Model:
    """A model from statistic vectors and their labels."""
    centred = np.vstack([x[y == c] - x[y == c].mean(axis=0) for c in (0, 1)])
    pooled = centred.T @ centred / len(x)
    covs = [_shrunk(x[y == c], pooled, shrink) for c in (0, 1)]
    lower = [np.linalg.cholesky(c) for c in covs]
    model = Model(np.array([x[y == c].mean(axis=0) for c in (0, 1)]), np.array([np.linalg.inv(f) for f in lower]),
                  np.array([2 * np.log(np.diag(f)).sum() for f in lower]), np.zeros(2))
    d = discriminant(model, x)
    return model._replace(curve=logistic(np.column_stack([np.ones(len(d)), d]), y.astype(float), prior))


def fit(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int = 5000) -> Model | None:
    """A model from at most ``per_class`` labelled documents of each label; None without both labels."""
    sample, prior = labelled_sample(documents, labels, key, text, label, per_class, "quality")
    if len(prior) < 2:
        return None

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"label": pdf["label"], "x": [statistics(t) for t in pdf["text"]]})

    seen = sample.mapInPandas(measure, "label int, x array<double>").toPandas()
    if seen["label"].nunique() < 2:
        return None
    return fit_vectors(np.array(seen["x"].tolist()), seen["label"].to_numpy(), prior)


def score(model: Model | None, text: Column) -> Column:
    """Quality of a text from 0 to 1."""
    if model is None:
        return F.lit(0.5)

    def of(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series(dtype=float)
        d = discriminant(model, np.array([statistics(t) for t in texts]))
        return pd.Series(1 / (1 + np.exp(-(model.curve[0] + model.curve[1] * d))))

    return F.pandas_udf(of, "double")(text)
