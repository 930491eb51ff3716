"""Fingerprint documents by winnowing: the least hash of every window of character runs, with its position.

Every run of ``gram`` characters is hashed, and every row of ``window`` hashes gives
its least one, the rightmost of equals. So two texts that share ``gram + window - 1``
characters in a row share a hash, and the kept positions tell where. White space is
left out first. Texts of any length, with or without spaces between words, are
treated alike, so a small edit changes few of the hashes.

Everything is column expressions over arrays. Runs at a text's end are shorter, so
any text with a character has a fingerprint.

Edge cases: a NULL text counts as empty, and an empty text has an empty
fingerprint; two empty fingerprints are alike; equal texts have equal
fingerprints, also where rows repeat; other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words.
_WHITE = r"[\x20\x09-\x0D]+"
#: A hash and its position share one number, position last and counted down, so the least number is the rightmost least hash.
_POSITION_BITS = 24
_LAST = (1 << _POSITION_BITS) - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shifted(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, 1 << 30)


def winnow(runs: Column, window: int) -> Column:
    """Selected hashes of an array of texts, packed with their positions, in order."""

    def widened(by: int) -> Callable[[Column], Column]:
        return lambda v: F.zip_with(v, _shifted(v, by), lambda x, y: F.least(x, y))

    least, covered = F.transform(runs, lambda g, i: F.shiftleft(F.shiftright(F.xxhash64(g), _POSITION_BITS), _POSITION_BITS)
                                 + (F.lit(_LAST) - i.bitwiseAND(F.lit(_LAST)))), 1
    while covered < window:
        step = min(covered, window - covered)
        least = _once(least, widened(step))
        covered += step
    return F.array_distinct(least)


def fingerprint(text: Column, gram: int = 12, window: int = 8) -> Column:
    """The packed fingerprint of a text; see ``hashes`` and ``places``."""
    letters = F.regexp_replace(F.coalesce(text, F.lit("")), _WHITE, "")
    # A lookahead takes no characters, so a run is found at each one.
    return winnow(F.regexp_extract_all(letters, F.lit(f"(?s)(?=(.{{1,{gram}}}))"), F.lit(1)), window)


def hashes(packed: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(packed, lambda v: F.shiftright(v, _POSITION_BITS)))


def places(packed: Column) -> Column:
    """Each hash with the position of its run's first character, white space not counted."""
    return F.transform(packed, lambda v: F.struct(F.shiftright(v, _POSITION_BITS).alias("hash"),
                                                  (F.lit(_LAST) - v.bitwiseAND(F.lit(_LAST))).alias("position")))


def as_text(found: Column) -> Column:
    """Hashes as hexadecimal numbers, comma-joined."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.hex(h.bitwiseAND(F.lit((1 << 40) - 1))))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' hashes that both have, from 0 to 1."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)
