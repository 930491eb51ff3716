"""Group near-duplicate documents: MinHash signatures, a multi-index join on them, and an exact check.

A document is its set of distinct word shingles. Two documents are linked when
their sets' Jaccard similarity reaches a threshold; groups are what links connect.

1. Documents with equal sets form one class, found by grouping. Only a class's
   smallest id goes on.
2. Each class gets a signature of 48 MinHash values of 14 bits. A value differs
   between two sets with the probability 1 - similarity, so pairs at a similarity
   of 0.8 differ in more than 23 values three times in a million, closer ones less.
3. The signature is cut into 12 chunks of 4 values. Signatures that differ in at
   most 23 values have a chunk with at most one difference. So each chunk is
   indexed with each of its values left out, and every such pair meets under one
   of 48 keys.
4. Each class also has a parity bitmap: a bit is set if an odd number of shingles
   hash to it. Two sets differ in at least as many shingles as their bitmaps in
   bits, so pairs that differ in too many bits are dropped inside the joins and no
   link is lost.
5. Pairs that meet and pass both tests are confirmed on full sets.

A key may hold a very large group of near copies. Its pairs are never all made:
members are first compared with one leader per key, drawn at random, round after
round while that joins groups. Only members that are still in different groups
are then compared with each other.

Edge cases: NULL texts and texts without words have an empty set and no links;
with fewer words than a shingle has, the whole sequence is the one shingle; rows
that repeat an id or a text join one class; rows with a NULL id are kept and
linked with nothing; an empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payline.llm.common import saved
from payline.llm.components import components
from payline.llm.word_hashes import chunks, hash_words, mix

#: Values of a signature; four of them share a 64-bit number, which is one chunk.
VALUES, LANES = 48, 4
CHUNKS = VALUES // LANES
MOST_DIFFERENT = 2 * CHUNKS - 1
#: Bits of a parity bitmap, kept as 64-bit numbers.
BITS = 512
_MULTIPLY = (mix(np.arange(1, VALUES + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_ADD = (mix(np.arange(1001, VALUES + 1001)) >> np.uint64(32)).astype(np.uint32)

#: Remaining pairs per index row that are few enough to compare them all.
FEW_PAIRS = 4


def _shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: the first one's index, the sorted distinct shingle hashes, and where each text's begin (and the end)."""
    for at, data, ends in chunks(texts):
        h, upto = hash_words(data, ends, lower=True)
        begins = np.append(0, upto)
        counts = np.diff(begins)
        rolled = h.copy()
        for i in range(1, words):
            rolled[:-i or None] = mix(rolled[:-i or None] * np.uint64(3) + h[i:]) if len(h) > i else rolled[:-i or None]
        text = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(h)) - begins[text]
        whole = counts[text] >= words
        keep = whole & (place <= counts[text] - words)
        # A shorter text is one shingle: its words' hashes, chained.
        for i in np.flatnonzero((counts > 0) & (counts < words)):
            chained = np.uint64(counts[i])
            for x in h[begins[i]:begins[i + 1]]:
                chained = mix(np.array([chained ^ x]))[0]
            rolled[begins[i]], keep[begins[i]] = chained, True
        rolled, text = rolled[keep], text[keep]
        order = np.lexsort((rolled, text))
        rolled, text = rolled[order], text[order]
        new = np.ones(len(rolled), bool)
        new[1:] = (rolled[1:] != rolled[:-1]) | (text[1:] != text[:-1])
        rolled, text = rolled[new], text[new]
        yield at, rolled, np.searchsorted(text, np.arange(len(counts) + 1))


def _sign(words: int):
    """Arrow body: each document's set size, a 128-bit fingerprint of its set, its signature and its parity bitmap."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, shingles, begins in _shingles(batch["text"], words):
                sizes = np.diff(begins)
                filled = np.flatnonzero(sizes)
                starts = begins[:-1][filled]
                signature = np.zeros((len(sizes), VALUES), "<u2")
                prints = np.zeros((2, len(sizes)), np.uint64)
                if len(filled):
                    short = (shingles >> np.uint64(32)).astype(np.uint32)
                    for k in range(VALUES):
                        least = np.minimum.reduceat(short * _MULTIPLY[k] + _ADD[k], starts)
                        signature[filled, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(18)
                    for k in (0, 1):
                        prints[k, filled] = np.add.reduceat(mix(shingles + np.uint64(k)), starts)
                bits = np.repeat(np.arange(len(sizes)) * BITS, sizes) + (shingles % np.uint64(BITS)).astype(np.int64)
                odd = np.packbits(np.bincount(bits, minlength=len(sizes) * BITS) & 1).view("<i8")
                parity = pa.FixedSizeListArray.from_arrays(pa.array(odd), BITS // 64)
                chunked = pa.FixedSizeListArray.from_arrays(pa.array(signature.view("<i8").ravel()), CHUNKS)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(at, len(sizes)), pa.array(sizes, pa.int64()), pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)), chunked.cast(pa.list_(pa.int64())),
                    parity.cast(pa.list_(pa.int64()))], names=["id", "n", "print_a", "print_b", "signature", "parity"])

    return of


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class under one key for every value of its signature: the value's chunk without it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch["signature"].flatten().to_numpy().view("<u2").reshape(-1, VALUES)
        placed = mix(values.astype(np.uint64) + (np.arange(VALUES, dtype=np.uint64) << np.uint64(16)))
        for slot in range(VALUES):
            chunk = placed[:, slot - slot % LANES:slot - slot % LANES + LANES].sum(axis=1, dtype=np.uint64)
            key = mix(chunk - placed[:, slot] + np.uint64(slot))
            slots = pa.array(np.full(batch.num_rows, slot, np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), slots, batch["id"]], names=["key", "slot", "id"])


def _differences(a: str, b: str) -> list[Column]:
    """Per chunk, in how many of its values two signatures differ."""
    # A value has 14 of its 16 bits; adding the largest value sets the next bit of every value that is not 0.
    return [F.bit_count((F.col(a)[i].bitwiseXOR(F.col(b)[i]) + F.lit(0x3FFF3FFF3FFF3FFF)).bitwiseAND(F.lit(0x4000400040004000)))
            for i in range(CHUNKS)]


def _close(a: str, b: str, percent: int) -> Column:
    """Whether two classes are near enough by signature, set size and parity to be compared in full."""
    sizes = 100 * F.least(f"n_{a}", f"n_{b}") >= percent * F.greatest(f"n_{a}", f"n_{b}")
    apart = sum((F.bit_count(F.col(f"parity_{a}")[i].bitwiseXOR(F.col(f"parity_{b}")[i])) for i in range(BITS // 64)), F.lit(0))
    # Sets at the similarity differ in at most this share of their summed sizes.
    parity = (100 + percent) * apart <= (100 - percent) * (F.col(f"n_{a}") + F.col(f"n_{b}"))
    return sizes & parity & (sum(_differences(f"sig_{a}", f"sig_{b}"), F.lit(0)) <= MOST_DIFFERENT)


def _first_meeting() -> Column:
    """Whether ``slot`` is the first key under which two signatures meet, so that a pair is made once."""
    differ = _differences("sig_a", "sig_b")
    first = F.when(differ[0] <= 1, 0)
    for i in range(1, CHUNKS):
        first = first.when(differ[i] <= 1, i)
    chunk = F.floor(F.col("slot") / LANES).cast("int")
    # Equal chunks meet under each of their keys; chunks with one difference under one.
    return (first == chunk) & ((F.col("slot") % LANES == 0) | (F.col("sig_a")[chunk] != F.col("sig_b")[chunk]))


def _sets(words: int):
    """Arrow body: each document's shingle hashes as an array."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, shingles, begins in _shingles(batch["text"], words):
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(lists)), lists], names=["id", "set"])

    return of


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets reach the similarity."""
    pairs = saved(pairs, "near-pairs")
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    used = saved(sets.join(ids, "id", "left_semi"), "compared-sets")
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    enough = 100 * overlap >= percent * (F.size("set_a") + F.size("set_b") - overlap)
    return (pairs.join(used.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(used.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b").where(enough).select("a", "b"))


def group(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept`` of every document.

    Documents are linked at a similarity of ``percent`` hundredths or more on shingles of ``words`` words.
    """
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    signed = saved(rows.mapInArrow(_sign(words), f"id {kind}, n long, print_a long, print_b long, signature array<long>, parity array<long>"), "signed")
    same = ["n", "print_a", "print_b"]
    filled = signed.where("n > 0 and id is not null")
    firsts = saved(filled.groupBy(*same).agg(F.min_by(F.struct("signature", "parity"), "id").alias("of"), F.min("id").alias("id"))
                   .select("id", *same, "of.signature", "of.parity"), "classes")
    index = firsts.select("id", "signature").mapInArrow(_index, f"key long, slot int, id {kind}")
    shared = index.groupBy("key").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x <> y").select("key")
    index = saved(index.join(shared, "key"), "index")
    met = index.select("id").distinct()
    sets = saved(rows.join(met, "id", "left_semi").mapInArrow(_sets(words), f"id {kind}, set array<long>"), "sets")

    signed_as = lambda name: firsts.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("signature").alias(f"sig_{name}"),
                                           F.col("parity").alias(f"parity_{name}"))
    near = _close("a", "b", percent)

    links, groups, labelled, before = None, None, index.withColumn("component_id", F.col("id")), float("inf")
    while True:
        # One draw serves all keys, so keys that share most of a large group share its leader too, and a member meets
        # few of them. Each round draws anew, from each key's largest group: it has the most to link.
        leader = F.max(F.struct(F.xxhash64(F.lit(before), "id").alias("order"), "id", "component_id"))
        parts = labelled.groupBy("key", "component_id").agg(F.count("*").alias("n"), leader.alias("leader"))
        open_keys = saved(
            parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"), F.count("*").alias("parts"),
                                     F.max(F.struct("n", "leader")).alias("top")).where("parts > 1")
            .select("key", "n", "within", "parts", "top.leader", F.col("top.leader.component_id").alias("main")), "open-keys")
        pairs, rows_left = open_keys.agg(F.sum((F.col("n") * F.col("n") - F.col("within")) / 2), F.sum("n")).first()
        if not pairs:
            break
        # Leaders are worth another round only while they join groups.
        last = pairs <= FEW_PAIRS * rows_left or pairs > 0.75 * before
        before = pairs
        if last:
            here = labelled.join(open_keys.select("key", "main"), "key").withColumnRenamed("component_id", "of_a").join(
                signed_as("a"), F.col("id") == F.col("a")).drop("id")
            # Every pair of two groups has a side outside the key's main group, which may be very large.
            there = here.where("of_a <> main").select("key", F.col("a").alias("b"), F.col("of_a").alias("of_b"), F.col("n_a").alias("n_b"),
                                                      F.col("sig_a").alias("sig_b"), F.col("parity_a").alias("parity_b"))
            # The branch keeps Spark from comparing signatures before it has seen that the pair counts at all.
            counts = (F.col("of_a") != F.col("of_b")) & ((F.col("of_a") == F.col("main")) | (F.col("a") < F.col("b")))
            met_pairs = here.join(there, "key").where(F.coalesce(F.when(counts, near & _first_meeting()), F.lit(False)))
        else:
            led = labelled.join(open_keys.select("key", "leader"), "key").where("component_id <> leader.component_id")
            met_pairs = (led.select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b")).distinct()
                         .join(signed_as("a"), "a").join(signed_as("b"), "b").where(near))
        found = saved(_confirmed(met_pairs.select("a", "b"), sets, percent), "confirmed")
        links = found if links is None else links.unionByName(found)
        groups = components(links)
        if last:
            break
        labelled = index.join(groups, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))

    if groups is None:
        groups = firsts.select("id", F.col("id").alias("component_id")).limit(0)
    rest = signed.where("n = 0 or id is null").select("id", F.col("id").alias("component_id"), "n")
    return (filled.select("id", "n", *same[1:]).join(firsts.select(*same, F.col("id").alias("_first")), same)
            .join(groups.withColumnRenamed("id", "_first"), "_first", "left")
            .select("id", F.coalesce("component_id", "_first").alias("component_id"), "n").unionByName(rest)
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
