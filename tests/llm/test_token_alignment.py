"""Token alignment against encoding whole texts with the tokenizer libraries and comparing all token pairs."""

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from payline.llm import token_alignment
from payline.llm.word_ends import byte_letters


@pytest.fixture(scope="module")
def spans():
    """A function that gives both sides' tokens of a text with their byte ranges, or None."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    letters = byte_letters()
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def of_piece(i):
        piece = pieces.id_to_piece(i)
        byte = re.fullmatch("<0x(..)>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def ranges(ids, tokens):
        end, out = 0, []
        for i, token in zip(ids, tokens, strict=True):
            out.append((i, end, end + len(token)))
            end += len(token)
        return out

    def of(text):
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        tokens = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a], [of_piece(i) for i in b]
        whole = " " + (text or "")
        return (ranges(a, tokens[0]), ranges(b, tokens[1])) if text and all(b"".join(t) == whole.encode() for t in tokens) else None

    return of


def brute_force(documents, spans):
    """Per document: tokens of both sides, groups, links, best links, summed counts, and the groups written out."""
    linked, found, pair_documents = Counter(), [], Counter()
    for key, text in documents:
        a, b = spans(text) or ([], [])
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        side = lambda tokens, low, high: ",".join(str(i) for i, s, _ in tokens if low <= s < high)
        groups = [f"{side(a, low, high)}|{side(b, low, high)}" for low, high in zip([0, *ends], ends)]
        linked.update(links)
        pair_documents.update(set(links))
        found.append((key, len(a), len(b), links, groups))
    most = Counter()
    for (_, y), n in linked.items():
        most[y] = max(most[y], n)
    rows = Counter((key, n_a, n_b, len(groups), len(links), sum(linked[p] == most[p[1]] for p in links), sum(linked[p] for p in links), ";".join(groups))
                   for key, n_a, n_b, links, groups in found)
    return rows, {(x, y, pair_documents[x, y], n, n == most[y]) for (x, y), n in linked.items()}


def aligned(alignment):
    scores = {r.number: (r.n_best, r.count_sum) for r in token_alignment.link_scores(alignment).collect()}
    rows = token_alignment.aligned_documents(alignment).collect()
    assert len({r.number for r in rows}) == len(rows)
    pairs = {(r.a, r.b, r.documents, r.links, r.best) for r in token_alignment.pair_counts(alignment).collect()}
    return Counter((r.key, r.n_a, r.n_b, r.n_groups, r.n_links, *scores.get(r.number, (0, 0)), r.groups) for r in rows), pairs


@pytest.mark.parametrize("places, links, parts", [(12, 3_000_000, 3), (5, 400, 11)])
def test_equals_comparing_all_tokens(spark, spans, monkeypatch, places, links, parts):
    monkeypatch.setattr(token_alignment, "PLACE_BITS", places)
    monkeypatch.setattr(token_alignment, "MOST_LINKS", links)
    rng = random.Random(4)
    # Made-up texts of odd characters and spaces; some characters have no token of their own.
    letters = "aAb'sre!. \n\t  1é漢<|>endoftext‍ ▁Å가\x00\x1c\x85   "
    documents = [(i, "".join(rng.choices(letters, k=rng.randint(1, 40)))) for i in range(150)]
    documents += [(200 + i, " ".join(rng.choices(["the", "erblest", "of", "Ciónue.", "x\n\ny"], k=rng.randint(1, 30)))) for i in range(500)]
    documents += [(1000, None), (1001, ""), (1002, " "), (1003, "<|endoftext|> <s> <0x41>"), (None, "a b"), (None, "a b"), (7, "again")]
    documents += [(1004, "the of " * 300)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in documents], "doc_id long, text string, groups string, number int")
    got = aligned(token_alignment.align(docs.repartition(parts)))
    want = brute_force(documents, spans)
    assert got[0] == want[0] and got[1] == want[1]


def test_empty_table(spark):
    alignment = token_alignment.align(spark.createDataFrame([], "doc_id long, text string"))
    assert aligned(alignment) == (Counter(), set())
