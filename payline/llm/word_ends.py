"""Fast encoding with a byte-pair vocabulary that marks word ends, drops white space and folds case.

The ids are those of the ``tokenizers`` library for the same file. Such a vocabulary
never merges across white space, so a text is the sum of its words, and most words of a
corpus have been met before. A new word is cut into its letter runs, digits and symbol
runs here and merged by ``tiktoken``, which is several times faster: a line feed, which
no such run holds, stands for the word end. Words that need more care go to ``tokenizers``:
those with a special token in them, with characters that are not composed, or with a
capital sigma, whose small letter depends on its place.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary splits folded text before merging; single spaces are kept to tell words apart.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\x20")
_END = "</w>"


def byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class WordEndEncoder:
    """Ids of texts, four bytes each, remembering the ids of up to ``remembered`` words."""

    def __init__(self, vocabulary: str, remembered: int = 600_000):
        with open(vocabulary, encoding="utf-8") as file:
            described = json.load(file)
        self._exact = Tokenizer.from_file(vocabulary)
        self._special = [t["content"] for t in described["added_tokens"]]
        letters, ranks = byte_letters(), {}
        tokens = {t: i for t, i in described["model"]["vocab"].items() if t not in self._special}
        for token, rank in tokens.items():
            ranks.setdefault(bytes(letters[c] for c in token.removesuffix(_END)) + b"\n" * token.endswith(_END), rank)
        self._gap = ranks[b" \n"]
        self._merge = tiktoken.Encoding("word-ends", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word, merged all at once: a space between words becomes one token that no word has."""
        text = " ".join(words)
        if "Σ" in text or not unicodedata.is_normalized("NFC", text) or any(s in text for s in self._special):
            exact = self._exact.encode_batch(words, add_special_tokens=False)
            return [np.array(e.ids, "<u4").tobytes() for e in exact]
        ids = np.array(self._merge.encode_ordinary("\n".join([*_SPLIT.findall(text.lower()), ""])), "<u4")
        gaps = ids == self._gap
        cuts = (4 * (np.flatnonzero(gaps) - np.arange(len(words) - 1))).tolist()
        data = ids[~gaps].tobytes()
        return [data[a:b] for a, b in zip([0, *cuts], [*cuts, len(data)], strict=True)]

    def encode(self, text: str) -> bytes:
        """The ids of a text; special tokens in it count as such."""
        words = text.split(" ")
        if len(self._known) > self._remembered:
            self._known.clear()
        if unmet := list(set(words).difference(self._known)):
            self._known.update(zip(unmet, self._ids(unmet), strict=True))
        return b"".join(map(self._known.__getitem__, words))
