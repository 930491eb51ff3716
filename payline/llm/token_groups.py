"""Align the tokens of two vocabularies over the bytes of one text, word by word.

Both vocabularies begin a new token at a space after anything else, so a text is the sum of
its words with the spaces before them, and the alignment of a word can be remembered. A
*group* is the shortest run of bytes that ends where tokens of both sides end; a *link* is a pair of
tokens, one of each side, whose bytes overlap.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import sentencepiece
import tiktoken

from payline.llm.packing import SPLIT

#: Bits of a token id in the number of a pair.
ID_BITS = 20
_WORDS = re.compile(r"(?<=\S)(?= +[^ ])")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Aligner:
    """Groups and links of words, for up to ``remembered`` words it has met."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str, remembered: int = 400_000):
        with open(byte_vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bytes = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._token_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_size[list(ranks.values())] = [len(token) for token in ranks]
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self._piece = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self._piece_size = np.array([len(p) for p in self._piece])
        self._token_text = np.array([[f"{i}{end}" for i in range(len(self._token_size))] for end in ",|"], object)
        self._piece_text = np.array([[f"{i}{end}" for i in range(len(pieces))] for end in ",;"], object)
        self._known: dict[str, tuple | None] = {}
        self._remembered = remembered

    def _align(self, words: list[str]) -> list[tuple | None]:
        """For each word, led by a space, its groups as text, its links as pair numbers, and how many tokens and groups it has.

        Words are aligned all at once. A word that a side does not give back byte by byte has None.
        """
        text = " ".join(words)
        b = self._pieces.encode(text)
        text = " " + text
        if b"".join([self._piece[i] for i in b]) != text.encode("utf-8", "replace"):
            return [None] if len(words) == 1 else [found for word in words for found in self._align([word])]
        a, b = np.array(self._bytes.encode_ordinary(text)), np.array(b)
        end_a, end_b = np.cumsum(self._token_size[a]), np.cumsum(self._piece_size[b])
        both = np.intersect1d(end_a, end_b, assume_unique=True)
        # A token overlaps the others from the first that ends after its start to the last that starts before its end.
        first = np.searchsorted(end_b, end_a - self._token_size[a], "right")
        wide = np.searchsorted(end_b - self._piece_size[b], end_a) - first
        upto = np.cumsum(wide)
        other = np.arange(upto[-1]) + np.repeat(first - upto + wide, wide)
        links = (np.repeat(a, wide) << ID_BITS | b[other]).tobytes()
        # Written out, each group has its tokens of one side, then those of the other; a separator follows every token.
        group_a, group_b = (np.append(0, np.searchsorted(end, both) + 1) for end in (end_a, end_b))
        in_group_a, in_group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + group_b[in_group_a]] = self._token_text[np.isin(end_a, both).astype(int), a]
        written[np.arange(len(b)) + group_a[in_group_b + 1]] = self._piece_text[np.isin(end_b, both).astype(int), b]
        written = written.tolist()
        word_ends = np.cumsum([len(w.encode("utf-8", "replace")) + 1 for w in words])
        in_a, in_b, in_groups = (np.append(0, np.searchsorted(end, word_ends) + 1) for end in (end_a, end_b, both))
        cuts, in_links = (in_a + in_b).tolist(), (8 * np.append(0, upto)[in_a]).tolist()
        counts = zip(np.diff(in_a).tolist(), np.diff(in_b).tolist(), np.diff(in_groups).tolist(), strict=True)
        return [("".join(written[cuts[k]:cuts[k + 1]]), links[in_links[k]:in_links[k + 1]], *count) for k, count in enumerate(counts)]

    def align(self, text: str) -> tuple[str, bytes, int, int, int] | None:
        """The alignment of a space and the text; None for an empty text and for one that a side does not give back."""
        if not text:
            return None
        words = text.split(" ")
        if "" in words:  # Spaces side by side can share a token.
            words = [w[1:] for w in _WORDS.split(" " + text)]
        if len(self._known) > self._remembered:
            self._known.clear()
        if unmet := list(set(words).difference(self._known)):
            # Only the last word of a text may end with spaces, so it is aligned last.
            unmet.sort(key=lambda w: w.endswith(" "))
            self._known.update(zip(unmet, self._align(unmet), strict=True))
        found = [self._known[w] for w in words]
        if None in found:
            return None
        groups, links, *counts = zip(*found, strict=True)
        return "".join(groups)[:-1], b"".join(links), *map(sum, counts)
