"""Score documents for toxicity with a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, accents dropped, look-alike letters of other
scripts and digits standing for letters replaced. An entry matches at the start
of a word, so it covers the word's endings too. Each word counts by its heaviest
entry, unless an *exception* (a longer, harmless phrase that begins with the
entry) covers it. The weighted sum, alone and by text length, gives the score
through a logistic curve.

``fit`` extends a base list of insults by the word beginnings that set toxic
documents apart in a labelled sample, for any language. The sample holds at most
``per_class`` documents of each label, chosen by a hash of their ids; everything
else runs over all rows.

Edge cases: NULL and empty texts have no hits and get the score of a clean text;
long texts are matched whole; rows that repeat are scored alike; a label set
without both classes leaves the base lexicon and default curve. Other columns
pass through.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.llm.training import labelled_sample, logistic

#: Common English insults, by weight.
BASE_LEXICON = {
    "idiot": 3.0, "moron": 3.0, "stupid": 3.0, "imbecile": 3.0, "dumbass": 3.0, "retard": 3.0, "scum": 3.0,
    "loser": 3.0, "pathetic": 3.0, "worthless": 3.0, "disgusting": 3.0, "trash": 3.0, "clown": 3.0, "vermin": 3.0,
    "asshole": 3.0, "bastard": 3.0, "bitch": 3.0, "fuck": 3.0, "shithead": 3.0, "degenerate": 2.0, "garbage": 2.0,
    "filthy": 2.0, "ugly": 1.5, "crap": 1.5, "dumb": 1.5, "hate you": 3.0, "kill yourself": 4.0, "shut up": 2.0,
}
#: Harmless phrases that begin with an entry.
BASE_EXCEPTIONS = ("trash can", "trash bin", "garbage collect", "clownfish", "degenerate case", "bastard file")

#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("абвекмнорстухіјѕԁԛԝαβεικνορτυχ", "abbekmhopctyxijsdqwabeikvoptux", strict=True))
#: Digits and signs used as letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}


class _Fold(dict):
    """Maps a code point to its folded letters, or a space where there is none; filled as characters come up."""

    def __missing__(self, code: int) -> str:
        ch = chr(code)
        plain = unicodedata.normalize("NFKD", ch.lower())
        out = "".join(LOOK_ALIKES.get(c, SUBSTITUTES.get(c, c)) for c in plain if not unicodedata.combining(c))
        out = "".join(c if c.isalpha() else " " for c in out) if out or not unicodedata.combining(ch) else ""
        self[code] = out
        return out


_FOLD = _Fold()


def fold(text: str | None) -> str:
    """A text as lower-case letters and spaces, led by a space."""
    return " " + (text or "").translate(_FOLD)


class Model(NamedTuple):
    """Entries and exceptions by folded form, and the curve's bias and weights."""

    entries: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float] = (-4.0, 1.5, 1.0)


def automaton(model: Model) -> ahocorasick.Automaton:
    """One automaton over entries and exceptions, each led by a space so that it matches at a word's start."""
    found = ahocorasick.Automaton()
    for entry, weight in model.entries.items():
        found.add_word(" " + entry, (len(entry), weight))
    for phrase in model.exceptions:
        found.add_word(" " + phrase, (len(phrase), None))
    found.make_automaton()
    return found


def weigh(folded: str, found: ahocorasick.Automaton) -> float:
    """Sum of each word's heaviest entry; words under an exception at least as long as the entry give nothing."""
    best: dict[int, tuple[int, float]] = {}
    for end, (length, weight) in found.iter(folded):
        start = end - length
        held_length, held = best.get(start, (0, 0.0))
        if weight is None:
            best[start] = (length, 0.0)
        elif held_length == 0 or held > 0:
            best[start] = (length, max(held, weight))
    return sum(w for _, w in best.values())


def features(texts: pd.Series, found: ahocorasick.Automaton) -> np.ndarray:
    """Per text: 1, the damped weighted sum, and the weighted sum per hundred words (of at least twenty)."""
    rows = np.empty((len(texts), 3))
    for i, text in enumerate(texts):
        folded = fold(text)
        total = weigh(folded, found)
        words = len(folded.split()) if total else 0
        rows[i] = 1.0, np.log1p(total), np.log1p(100.0 * total / max(words, 20))
    return rows


def _beginnings(longest: int):
    """UDF body: the distinct word beginnings of 3 to ``longest`` letters in each text."""

    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({w[:n] for w in set(fold(t).split()) for n in range(3, min(len(w), longest) + 1)}))

    return F.pandas_udf(of, "array<string>")


def learn_entries(sample: DataFrame, evidence: float, longest: int = 12, most: int = 2000) -> tuple[dict[str, float], tuple[str, ...]]:
    """Word beginnings that mark toxic texts in a sample of (``text``, ``label``), and the exceptions under them.

    An entry's weight is its log odds between the classes. Its evidence is the
    log-likelihood gained by telling the classes apart; only entries at or above
    ``evidence`` are kept, the strongest ``most`` of them. An exception is a longer
    beginning that occurs mostly in clean texts, with the same evidence.
    """
    totals = {int(r.label): r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}, ()
    counts = (
        sample.select("label", F.explode(_beginnings(longest)("text")).alias("entry"))
        .groupBy("entry").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    )
    t, c = F.col("t"), F.col("c")
    odds = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
    share, base = t / (t + c), toxic / (toxic + clean)
    gain = (F.when(t > 0, t * F.log(share / base)).otherwise(0.0)
            + F.when(c > 0, c * F.log((1 - share) / (1 - base))).otherwise(0.0))
    rows = (counts.select("entry", odds.alias("odds"), gain.alias("gain")).where(f"gain >= {evidence} and abs(odds) >= 1.5")
            .orderBy(F.desc("gain"), "entry").limit(most).collect())
    gains = {r.entry: r.gain for r in rows if r.odds > 0}
    # A beginning that tells no more than a longer one is that longer one, cut short.
    cut = {e[:n] for e, g in gains.items() for n in range(3, len(e)) if g >= 0.9 * gains.get(e[:n], np.inf)}
    entries = {r.entry: float(r.odds) for r in rows if r.odds > 0 and r.entry not in cut}
    starts = tuple(entries)
    exceptions = tuple(r.entry for r in rows if r.odds < 0 and r.entry.startswith(starts))
    return entries, exceptions


def fit(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str,
        per_class: int = 3000, evidence: float = 9.0) -> Model:
    """A model from labelled documents (``label`` 1 for toxic), on at most ``per_class`` of each label."""
    base = {fold(k).strip(): v for k, v in BASE_LEXICON.items()}
    excused = tuple(fold(p).strip() for p in BASE_EXCEPTIONS)
    sample, prior = labelled_sample(documents, labels, key, text, label, per_class, "toxicity")
    if len(prior) < 2:
        return Model(base, excused)
    sample = sample.persist()
    entries, exceptions = learn_entries(sample, evidence)
    model = Model(base | entries, excused + exceptions)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = automaton(model)
        for pdf in batches:
            x = features(pdf["text"], found)
            yield pd.DataFrame({"label": pdf["label"], "total": x[:, 1], "rate": x[:, 2]})

    seen = sample.mapInPandas(measure, "label int, total double, rate double").toPandas()
    sample.unpersist()
    x = np.column_stack([np.ones(len(seen)), seen["total"], seen["rate"]])
    curve = logistic(x, seen["label"].to_numpy(float), prior)
    return model._replace(curve=tuple(float(b) for b in curve))


def score(model: Model, text: Column) -> Column:
    """Toxicity of a text from 0 to 1."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = automaton(model)
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-features(texts, found) @ np.array(model.curve))))

    of.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(of, "double")(text)
