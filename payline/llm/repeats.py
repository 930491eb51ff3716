"""Remove long passages that occur more than once, found with FM-indexes over word sequences.

A *window* is a run of ``window`` words. Every word covered by a window whose
sequence starts anywhere else too is removed, first occurrences included.

1. Each window names one of its word runs, the one that hashes lowest, as its
   *anchor*. Equal windows have equal anchors, so only windows whose anchor occurs
   more than once can repeat. Counting anchors leaves out most of the corpus.
2. Neighbouring windows with one anchor form a stretch of text. Equal stretches are
   counted together and go on once.
3. Stretches are dealt to shards by their anchor. Each shard builds a compressed
   FM-index of its stretches and streams them through it: backward search extends
   the match that ends at each word, and windows found twice are reported.
4. The reported spans are joined back to every document with that stretch.

An anchor with very many stretches would fill one shard. Its stretches are cut into
single windows, which are dealt by their own content instead.

Edge cases: NULL, empty and short texts lose nothing; a text that repeats within
itself loses those words; rows that repeat lose all their long passages, as each
occurs elsewhere; rows may share an id or have none; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payline.llm.common import saved
from payline.llm.fm_index import FMIndex
from payline.llm.word_hashes import chunks, hash_words, mix

#: Words of an anchor.
ANCHOR = 14
#: Words that one FM-index holds, about.
SHARD_WORDS = 400_000
#: Anchors met more often than this have their stretches cut into windows.
HOT = 5_000


def _anchored(hashes: np.ndarray, begins: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of adjoining texts: each one's anchor hash, and its first and last window's first word."""
    grams = hashes.copy()
    for i in range(1, ANCHOR):
        grams[:-i] = grams[:-i] * np.uint64(0x9E3779B97F4A7C15) + hashes[i:]
    grams = mix(grams)
    # The least run of each window by doubling; of equal runs the first. Places stay apart from hashes, so texts may be of any length.
    least, place, covered, wide = grams.copy(), np.arange(len(grams)), 1, window - ANCHOR + 1
    while covered < wide:
        step = min(covered, wide - covered)
        later = least[step:] < least[:-step]
        least[:-step], place[:-step] = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        covered += step
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= begins[1:][text])
    anchor = place[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[starts][1:] != text[starts][:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return grams[anchor[first]], starts[first], starts[last]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for at, data, ends in chunks(batch["text"]):
        hashes, upto = hash_words(data, ends, lower=False)
        yield at, hashes, np.append(0, upto)


def _anchors(window: int):
    """Arrow body: every stretch's anchor with the row it is in."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for at, hashes, begins in _texts(batch):
                if len(hashes) >= window:
                    keys, first, _ = _anchored(hashes, begins, window)
                    row = rows[at + np.searchsorted(begins, first, "right") - 1]
                    yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(keys.view(np.int64))], names=["row", "anchor"])

    return of


def _stretches(window: int):
    """Arrow body: the stretches of the listed anchors, as word hashes, with their place in the row's text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            lists = batch["anchors"]
            for at, hashes, begins in _texts(batch):
                if len(hashes) < window:
                    continue
                keys, first, last = _anchored(hashes, begins, window)
                text = np.searchsorted(begins, first, "right") - 1
                wanted, hot = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
                cuts = np.searchsorted(text, np.arange(len(begins)))
                for i in range(len(begins) - 1):
                    listed = lists[at + i].values
                    own = keys[cuts[i]:cuts[i + 1]].view(np.int64)
                    anchors = listed.field("anchor").to_numpy()
                    wanted[cuts[i]:cuts[i + 1]] = np.isin(own, anchors)
                    hot[cuts[i]:cuts[i + 1]] = np.isin(own, anchors[listed.field("hot").to_numpy(zero_copy_only=False)])
                whole, cut = np.flatnonzero(wanted & ~hot), np.flatnonzero(wanted & hot)
                single = np.concatenate([np.arange(first[i], last[i] + 1) for i in cut]) if len(cut) else cut
                start = np.concatenate([first[whole], single])
                stop = np.concatenate([last[whole], single]) + window
                shard = np.concatenate([keys[whole], np.zeros(len(single), np.uint64)])
                text = np.searchsorted(begins, start, "right") - 1
                short = (hashes >> np.uint64(32)).astype("<u4")
                words = pa.array([short[a:b].tobytes() for a, b in zip(start.tolist(), stop.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[at + text]), pa.array(start - begins[text]), pa.array(shard.view(np.int64)), words],
                    names=["row", "start", "anchor", "words"])

    return of


def repeated_windows(stretches: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows found at least twice in an FM-index of the stretches: the stretch's number and the window's first word."""
    symbols, text = np.unique(np.concatenate(stretches), return_inverse=True)
    sizes = np.array([len(s) for s in stretches])
    begins = np.cumsum(sizes + 1) - sizes - 1
    joined = np.zeros(int((sizes + 1).sum()), np.int64)
    number = np.repeat(np.arange(len(sizes)), sizes)
    joined[np.arange(len(text)) + number] = text + 1  # 0 ends a stretch
    index = FMIndex(joined, len(symbols) + 1, window)
    windows = np.maximum(sizes - window + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    end = begins[owner] + offset + window
    low, high = np.zeros(len(owner), np.int64), np.full(len(owner), index.size, np.int64)
    live = np.arange(len(owner))
    for back in range(1, window + 1):
        low, high = index.step(joined[end[live] - back], low, high)
        several = high - low > 1
        live, low, high = live[several], low[several], high[several]
    return owner[live], offset[live]


def _search(window: int):
    """Grouped body: spans (in words of the stretch) of repeated windows, for each stretch of one shard."""

    def of(rows: pd.DataFrame) -> pd.DataFrame:
        stretches = [np.frombuffer(w, "<u4") for w in rows["words"]]
        owner, offset = repeated_windows(stretches, window)
        cuts = np.searchsorted(owner, np.arange(len(stretches) + 1))
        found = [offset[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        # All windows of a stretch that occurs more than once repeat.
        for i in np.flatnonzero(rows["n"].to_numpy() > 1):
            found[i] = list(range(len(stretches[i]) - window + 1))
        out = pd.DataFrame({"content": rows["content"], "windows": found})
        return out[out["windows"].str.len() > 0]

    return of


def _without(window: int):
    """Body: each text's words, how many were removed, and the rest joined by single spaces."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts in zip(batch["text"], batch["starts"], strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                if starts is None or not len(starts):
                    out.append((len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")))
                    continue
                edge = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(np.asarray(starts, np.int64))
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + window, -1)
                kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()
                out.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode("utf-8", "surrogatepass")))
            done = pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), done], axis=1)

    return of


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and the ``kept`` text of every document, without its repeated passages."""
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    texts = rows.select("row", "text")
    anchors = saved(texts.mapInArrow(_anchors(window), "row long, anchor long"), "anchors")
    several = anchors.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > HOT).alias("hot"))
    listed = anchors.join(several, "anchor").groupBy("row").agg(F.collect_set(F.struct("anchor", "hot")).alias("anchors"))
    stretches = saved(
        texts.join(listed, "row").mapInArrow(_stretches(window), "row long, start long, anchor long, words binary")
        .withColumn("content", F.xxhash64("anchor", "words")), "stretches")
    size = stretches.agg(F.sum(F.length("words")) / 4).first()[0] or 0
    shards = int(size // SHARD_WORDS) + 1
    dealt_by = F.when(F.col("anchor") == 0, F.col("content")).otherwise(F.xxhash64("anchor"))
    distinct = (stretches.groupBy("content", F.pmod(dealt_by, F.lit(shards)).alias("shard"), "words").agg(F.count("*").alias("n")))
    found = distinct.groupBy("shard").applyInPandas(_search(window), "content long, windows array<int>")
    starts = (stretches.select("row", "start", "content").join(found, "content")
              .select("row", F.transform("windows", lambda w: w + F.col("start")).alias("starts"))
              .groupBy("row").agg(F.flatten(F.collect_list("starts")).alias("starts")))
    return (rows.join(starts, "row", "left").select("id", "text", "starts")
            .mapInPandas(_without(window), f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", key))
