"""Hash the words of a batch of texts at once, straight from the batch's bytes.

A word is a run of anything but the space and the ASCII control white space. Its
hash is a sum over its bytes, each multiplied by a pseudo-random number of its
place in the word, so one pass over the bytes hashes all words. Equal words hash
equally on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed together, unless one text is longer.
CHUNK = 1 << 21
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLACES = mix(np.arange(1, 65)) | np.uint64(1)


def _places(longest: int) -> np.ndarray:
    return _PLACES if longest <= len(_PLACES) else mix(np.arange(1, longest + 1)) | np.uint64(1)


def hash_words(data: np.ndarray, ends: np.ndarray, lower: bool, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in adjoining texts, and per text the number of words up to its end.

    ``data`` holds the texts' UTF-8 bytes and ``ends`` where each text stops. ``gaps`` tells
    for each byte whether it lies between words; by default those are white space.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    inside = ~gaps[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = ends[ends < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else (
        np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]]))))
    letters = _LOWER[data] if lower else data
    place[~inside] = 0
    value = (letters.astype(np.uint64) + np.uint64(1)) * _places(int(place.max()) + 1)[place]
    value[~inside] = 0
    return mix(np.add.reduceat(value, starts)), np.searchsorted(starts, ends)


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``CHUNK`` bytes: the first one's index, their bytes, and where each stops. NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, "right")) - 1)
        yield at, data[offsets[at]:offsets[upto]], offsets[at + 1:upto + 1] - offsets[at]
        at = upto
