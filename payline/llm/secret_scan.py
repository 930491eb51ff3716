"""Scan documents for secrets once per distinct text and rule version, with a ledger of what was scanned.

A text is stored under its SHA-256 (its *blob*), so every path and every past
version with the same content share one scan. The ledger holds a row per scanned
blob: the rule versions run on it and the spans they found. ``scan_unseen`` runs
only those rule versions on a blob that the ledger lacks; ``spans_by_document``
joins the spans back to every document with that content.

Everything is column expressions. A match's position follows from the lengths of
the matches and of the text between them, since splitting and extracting by one
pattern find the same leftmost, non-overlapping matches.

Edge cases: NULL text counts as empty; repeated rows and copies share a blob;
positions count code points, with the end exclusive; an empty table gives an
empty ledger. Other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """One kind of secret. A match counts if its ``group`` has at least ``min_chars`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    min_chars: int
    #: Text that every match contains; documents without it are not searched.
    hint: str = ""

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1,
         r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16, "AKIA"),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1, "PRIVATE KEY-----"),
)

SPANS = "array<struct<start:bigint,order:int,kind:string,version:int,end:bigint>>"


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches in a text, in order."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("hit"), judged.alias("value"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                        F.lit(rule.version).alias("version"), end.alias("end"))
        kept = F.when(F.length(part["value"]) >= rule.min_chars, F.array_append(state["spans"], span))
        return F.struct(end.alias("at"), kept.otherwise(state["spans"]).cast(SPANS).alias("spans"))

    there = text.rlike(rule.pattern)
    if rule.hint:
        there = text.contains(rule.hint) & there
    return F.when(there, F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def with_blob(documents: DataFrame, text: str = "text") -> DataFrame:
    """Documents with the content address of their text as ``blob``."""
    return documents.withColumn("blob", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan_unseen(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """New ledger rows (``blob``, ``rules``, ``spans``) for the rule versions not yet run on each blob.

    Of several documents with one content, only that with the smallest id is
    scanned; the others are found by their ids alone, so copies are left out
    without moving any text when they are few.
    """
    blobs = with_blob(documents.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text")), "_text")
    # Both tables of ids have unique keys, so a content with very many copies does not gather anywhere.
    firsts = blobs.groupBy("blob").agg(F.min("_key").alias("_key")).select("_key")
    copies = blobs.select("_key").join(firsts, "_key", "left_anti")
    due = blobs.join(copies, "_key", "left_anti")
    ids = F.array(*[F.lit(r.id) for r in rules])
    if ledger is None:
        due = due.withColumn("_due", ids)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("_seen"))
        due = (due.join(seen, "blob", "left")
               .withColumn("_due", F.array_except(ids, F.coalesce("_seen", F.array().cast("array<string>"))))
               .where(F.size("_due") > 0))
    spans = [F.when(F.array_contains("_due", r.id), _matches(F.col("_text"), r, i)).otherwise(F.array().cast(SPANS))
             for i, r in enumerate(rules)]
    return due.select("blob", F.col("_due").alias("rules"), F.array_sort(F.concat(*spans)).alias("spans"))


def spans_by_document(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES,
                      text: str = "text") -> DataFrame:
    """Every document with the ``spans`` that the given rule versions found in its content.

    Columns of the documents that are called ``spans`` or ``blob`` are replaced.
    Only blobs with findings are joined, so a content shared by very many clean
    documents never meets the ledger.
    """
    ids = [r.id for r in rules]
    current = F.filter("spans", lambda s: F.concat_ws("@", s["kind"], s["version"]).isin(ids))
    found = (
        ledger.select("blob", current.alias("spans")).where(F.size("spans") > 0)
        .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    )
    return (with_blob(documents.drop("spans", "blob"), text).join(found, "blob", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))))


def span_list(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined in order of start and rule."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans count as one."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), F.greatest(s["start"] - state["at"], F.lit(0)).cast("int"))
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    end = lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, end)).otherwise(text)
