"""Mix sources to target weights, repeating scarce sources up to a number of epochs.

``water_fill`` shares a budget of words among sources by weight. A source whose
share exceeds its cap (``max_epochs`` times its own words) is clamped there, and
the excess goes to the others in proportion to their weights, until no share is
above its cap. ``mix_plan`` then gives every document its number of whole
repetitions and the words it adds to the last, fractional one:

* documents of a source are put in a seeded random order of hash buckets;
* buckets join the fractional repetition whole, in that order, until the
  source's target is met, and the bucket that crosses it gives the missing part
  of each of its documents.

So a source's words meet its target to within rounding, whatever the sizes of
its documents, and a rerun takes the same words.

Edge cases: NULL text has size 0; a NULL source is a source of its own; rows that
repeat an id are mixed as documents of their own and are treated alike; a source
or table without words has target 0. Other columns pass through ``mix`` untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payline.llm.common import saved, word_count

#: Buckets per source; a window over them sees at most this many rows of a source.
BUCKETS = 4096


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (``source_size``, ``weight``): the capped, weighted share of ``budget``.

    ``level`` is the words each unit of weight receives. Every pass clamps the
    sources that the level puts above their cap and spreads what is left over the
    rest. Only one row of sums reaches the driver per pass. Sources without
    weight get nothing.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        above = cap <= F.col("weight") * F.lit(level)
        row = sources.where("weight > 0").agg(
            F.count_if(above).alias("clamped"),
            F.sum(F.when(above, cap)).alias("held"),
            F.sum(F.when(~above, F.col("weight"))).alias("free_weight"),
        ).first()
        if row.clamped == clamped or not row.free_weight:
            break
        clamped = row.clamped
        level = max(0.0, (budget - (row.held or 0.0)) / row.free_weight)
    return sources.withColumn("target", F.coalesce(F.least(cap, F.col("weight") * F.lit(level)), F.lit(0.0)))


def _uniform(key: Column, seed: int, name: str) -> Column:
    """A number in [0, 1) fixed by the key, the seed and what it is used for."""
    return F.pmod(F.xxhash64(F.lit(name), F.lit(seed), key), F.lit(1 << 30)) / F.lit(float(1 << 30))


def mix_plan(sizes: DataFrame, targets: DataFrame, key: str, seed: int = 0) -> DataFrame:
    """How often each document is repeated whole, and how many words its last, partial repetition gives.

    ``sizes`` holds ``key``, ``source`` and ``size``; ``targets`` holds one row per
    source with ``source_size`` and ``target``. Adds ``copies`` and ``part`` (long)
    and the source's two figures. Documents and sources meet on (source, bucket), so one large source is
    spread over thousands of keys.
    """
    bucket = F.floor(_uniform(F.col(key), seed, "order") * BUCKETS).cast("int")
    sizes = sizes.withColumn("_bucket", bucket)
    filled = sizes.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    missing = F.col("target") - F.col("copies") * F.col("source_size") - F.coalesce(F.sum("_words").over(before), F.lit(0))
    shares = (
        filled.alias("f").join(targets.alias("t"), F.col("f.source").eqNullSafe(F.col("t.source")))
        .select("f.source", "_bucket", "_words", "source_size", "target", whole.cast("long").alias("copies"))
        .withColumn("_share", F.when(F.col("_words") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), missing / F.col("_words"))))
                    .otherwise(F.lit(0.0)))
    )
    part = F.least(F.col("size"), F.floor(F.col("_share") * F.col("size") + _uniform(F.col(key), seed, "rounding")))
    return (
        sizes.alias("d")
        .join(shares.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d._bucket") == F.col("s._bucket")))
        .select("d.*", "source_size", "target", "copies",
                F.when(F.col("_share") > 0, part).otherwise(F.lit(0)).cast("long").alias("part"))
        .drop("_bucket")
    )


def source_targets(sizes: DataFrame, budget_share: float, max_epochs: float, weights: tuple[float, ...]) -> DataFrame:
    """Per source its size, weight and target; ``weights`` are dealt to sources in code-point order, repeating.

    The budget is ``budget_share`` times all words. The ranking runs over one row per source.
    """
    per_source = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    total = per_source.agg(F.sum("source_size")).first()[0] or 0
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(rank, F.lit(len(weights))) + 1)
    return water_fill(per_source.withColumn("weight", dealt), budget_share * total, max_epochs)


def mix(documents: DataFrame, targets: DataFrame | None = None, key: str = "doc_id", text: str = "text",
        source: str = "source", budget_share: float = 1.5, max_epochs: float = 2.0,
        weights: tuple[float, ...] = (3.0, 1.0, 2.0), seed: int = 0) -> DataFrame:
    """The mixed corpus: each document's row once per whole repetition, and once more cut to its partial words.

    Columns are those of ``documents``. Documents that the mix leaves out give no row.
    """
    columns = documents.columns
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"))
    sized = rows.select("_row", F.col("_row")[key].alias("_key"), F.col("_row")[source].alias("source"),
                        word_count(F.col("_row")[text]).alias("size"))
    if targets is None:
        targets = source_targets(sized.select("source", "size"), budget_share, max_epochs, weights)
    planned = mix_plan(sized, targets, "_key", seed)
    # Each repetition names the words it takes: all of them, or the first ``part``.
    repeats = F.concat(F.array_repeat(F.col("size"), F.col("copies").cast("int")),
                       F.when(F.col("part") > 0, F.array(F.col("part"))).otherwise(F.array().cast("array<bigint>")))
    taken = planned.select("_row", "size", F.explode(repeats).alias("_take"))
    return taken.select(*[
        F.when(F.col("_take") == F.col("size"), F.col("_row")[c]).otherwise(_first_words(F.col("_row")[c], F.col("_take"))).alias(c)
        if c == text else F.col("_row")[c].alias(c)
        for c in columns
    ])


def _first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, with its own white space."""
    pieces = F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")
