"""Near duplicates, repeated passages, fingerprints, secrets and packing against brute force on small texts.

All texts, credentials and licence notices here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payline.llm import fingerprints, licenses, near_duplicates, packing, repeats, secret_scan

WORDS = [f"w{i}" for i in range(60)]
ODD = [None, "", " \t\n", "one", "one two", "ONE two", "é" * 3000, "x" * 5000]


def texts(seed: int) -> list:
    """Random texts with exact copies, near copies and shared passages, and odd ones."""
    r = random.Random(seed)
    base = [[r.choice(WORDS) for _ in range(r.randint(3, 120))] for _ in range(25)]
    passage = [r.choice(WORDS) for _ in range(40)]
    near = []
    for words in base[:12]:
        edited = words[:]
        edited[r.randrange(len(edited))] = "changed"
        near.append(edited)
    shared = [words[:5] + passage + words[5:] for words in base[12:16]]
    return [" ".join(w) for w in base + near + shared + base[:3]] + ODD


def frame(spark, rows):
    """Documents with an extra column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(rows)], "doc_id long, text string, id string").repartition(3)


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_equal_brute_force(spark, size):
    rows = texts(size)
    sets = []
    for t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group(frame(spark, rows), words=size).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_near_copies_are_compared_with_few_leaders(spark, monkeypatch):
    r = random.Random(7)
    base = [f"b{i}" for i in range(200)]
    rows = []
    for i in range(600):
        words = base[:]
        for j in r.sample(range(200), 5):
            words[j] = f"new{i}-{j}"
        rows.append(" ".join(words))
    compared, confirm = [], near_duplicates._confirmed

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return confirm(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    got = near_duplicates.group(frame(spark, rows), words=2)
    assert {x.component_id for x in got.collect()} == {0}
    assert sum(compared) <= 5 * len(rows)


def test_large_group_of_near_copies_is_one_group(spark):
    base = [f"b{i}" for i in range(100)]
    rows = [" ".join(base[:i] + [f"new{i}"] + base[i + 1:]) for i in range(100)]
    got = near_duplicates.group(frame(spark, rows), words=2)
    assert got.where("component_id = 0").count() == 100


def test_repeated_passages_equal_brute_force(spark):
    rows = texts(9)
    words = [(t or "").encode().split() for t in rows]
    seen = Counter(tuple(w[i:i + 20]) for w in words for i in range(len(w) - 19))
    want = {}
    for k, w in enumerate(words):
        gone = {i + j for i in range(len(w) - 19) if seen[tuple(w[i:i + 20])] > 1 for j in range(20)}
        want[k] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(frame(spark, rows), window=20).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_repeats_are_removed_only_from_their_own_text_when_ids_are_shared(spark):
    passage, clean = " ".join(f"p{i}" for i in range(30)), " ".join(f"c{i}" for i in range(60))
    rows = [(k, t) for k in (None, 7) for t in (f"start{k} {passage}", clean + f" {k}", "short text")]
    # The clean texts differ from one another in every word.
    rows[4] = (7, clean.replace("c", "d"))
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=20).collect()
    want = [(k, t.replace(f" {passage}", "")) for k, t in rows]
    assert sorted(map(str, ((r.doc_id, r.kept) for r in got))) == sorted(map(str, want))


def test_fm_index_counts_patterns():
    from payline.llm.fm_index import FMIndex

    r = np.random.default_rng(1)
    text = np.append(r.integers(1, 5, 300), 0)
    index = FMIndex(text, 5, 7)
    for _ in range(100):
        pattern = r.integers(1, 5, r.integers(1, 7))
        low, high = np.array([0]), np.array([len(text)])
        for symbol in pattern[::-1]:
            low, high = index.step(np.array([symbol]), low, high)
        assert high[0] - low[0] == sum((text[i:i + len(pattern)] == pattern).all() for i in range(len(text) - len(pattern)))


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    rows = texts(3) + ["a  b \n c\n", " lead", "trail ", "don't 's x y"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(rows)}
    pieces = packing.pack(frame(spark, rows), size=256, most_open=2).collect()
    ids = {i: {} for i in want}
    sequences = {}
    for p in pieces:
        part = np.frombuffer(p.ids, "<u4").tolist()
        ids[p.doc_id].update(enumerate(part, p.start))
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(part)))
        assert p.doc_tokens == len(want[p.doc_id])
    assert {i: [v[k] for k in sorted(v)] for i, v in ids.items()} == want
    short = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        short += [at] if at != 256 else []
    assert all(n & (n - 1) == 0 for n in short)


def test_fingerprints_share_runs_and_place_them(spark):
    run = "five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [f"a b c d {run} {'x ' * 100}", f"{'y ' * 120} {run} z", None, "", "ab"]
    marks = fingerprints.fingerprint(F.col("text"))
    got = {r.doc_id: {x.hash: x.position for x in r.p} for r in frame(spark, rows).select("doc_id", fingerprints.places(marks).alias("p")).collect()}
    common = set(got[0]) & set(got[1])
    assert common and all(got[1][h] - got[0][h] == 116 for h in common)
    assert got[2] == got[3] == {} and got[4]


def test_small_edits_keep_fingerprints_alike_at_any_length(spark):
    r = random.Random(4)
    # Made-up texts: words, and Chinese characters in random order without spaces.
    spaced = " ".join("".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(r.randint(2, 8))) for _ in range(100))
    solid = "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(600))
    pairs = [(spaced[:260], spaced[:250]), (spaced[:250], spaced[:240]), (spaced[:400], spaced[:200] + "#" + spaced[201:400]),
             (solid, solid[:300] + "x" + solid[301:]), (solid, solid[:100] + solid[101:]), (solid[:260], solid[:250]), (spaced[:300], spaced[300:])]
    marks = [fingerprints.hashes(fingerprints.fingerprint(F.col(c))) for c in "ab"]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    *near, other = [x.s for x in rows.select("i", fingerprints.likeness(*marks).alias("s")).orderBy("i").collect()]
    assert min(near) > 0.7 and other < 0.1


def test_secrets_are_scanned_once_per_content_and_rule_version(spark):
    secret = 'password = "abcdefgh12345"'
    rows = [f"é {secret} end", f"é {secret} end", "AKIA" + "A1" * 8, "token=short", None, "", "f" * 40]
    docs = frame(spark, rows)
    ledger = secret_scan.scan_unseen(docs).persist()
    assert ledger.count() == 5 and secret_scan.scan_unseen(docs, ledger).count() == 0
    newer = tuple(r._replace(version=2) if r.kind == "hex" else r for r in secret_scan.RULES)
    again = secret_scan.scan_unseen(docs, ledger, newer)
    assert {tuple(r.rules) for r in again.collect()} == {("hex@2",)}
    found = secret_scan.spans_by_document(docs.withColumn("spans", F.lit(1)), ledger).select(
        "doc_id", secret_scan.span_list(F.col("spans")).alias("s"), secret_scan.redact(F.col("text"), F.col("spans")).alias("t"))
    got = {r.doc_id: (r.s, r.t) for r in found.collect()}
    assert got[0] == got[1] == ("assign:2:27", 'é [secret]" end')
    assert got[2][0] == "access:0:20" and got[3][0] == "" and got[4] == ("", None) and got[6][0] == "hex:0:40"


def test_files_inherit_the_nearest_folders_license(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/LICENSE.txt", licenses.TEMPLATES["GPL-3.0"]),
            ("a/b/c/d/y.py", None), ("a/b/c/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("top.py", ""), (None, "code")]
    got = {r.path: (r.license, r.found_in) for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("MIT", "a"), "a/b/c/LICENSE.txt": ("GPL-3.0", "a/b/c/LICENSE.txt"),
                   "a/b/c/d/y.py": ("GPL-3.0", "a/b/c"), "a/b/c/z.py": ("Apache-2.0", "a/b/c/z.py"), "top.py": (None, None), None: (None, None)}


def test_common_notices_are_told_apart(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    bsd = licenses.TEMPLATES["BSD-2-Clause"].replace(" ... ", ":\n * 1. ")
    rows = {"GPL-3.0": [gpl.format(3), "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007"],
            "GPL-2.0": [gpl.format(2), "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991\n Everyone is permitted to copy"],
            "MIT": ["// SPDX-License-Identifier: MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
                    "associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including",
                    "The tools in this folder were written last year and are released under the MIT License, as is the manual that comes with them."],
            "Apache-2.0": ["/* SPDX-License-Identifier: Apache-2.0 */"], "BSD-2-Clause": [bsd],
            "BSD-3-Clause": [bsd + ".\n * 3. Neither the name of Example nor the names of its contributors may be used to endorse or promote products derived "
                             "from this software without permission"],
            "MIT OR Apache-2.0": ["# SPDX-License-Identifier: MIT OR Apache-2.0", "/* (SPDX-License-Identifier: (MIT OR Apache-2.0)) */"],
            "GPL-2.0 WITH Classpath-exception-2.0": ["SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0\nimport java"],
            "BSL-1.0": ["// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)"],
            "Unlicense": ["This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy"],
            "NCSA": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
                     "(the \"Software\"), to deal with the Software without restriction, including"],
            None: ["A licence to fish is sold at the harbour.", "Copyright held by MIT researchers"]}
    files = [(f"{name}{i}/x", text, name) for name, texts in rows.items() for i, text in enumerate(texts)]
    got = {r.path: r.license for r in licenses.scan(spark.createDataFrame(files, "path string, text string, name string")).collect()}
    assert got == {path: name for path, _, name in files}


def test_similarity_is_the_best_windows_cosine(spark):
    """Against dense vectors of every window of a notice's length and a little more."""
    notice = "one two three four five six seven eight nine ten"
    templates = {"A": notice, "B": "one two three license text"}
    runs = lambda text: [" ".join(w[i:i + 3]) for w in [re.findall("[a-z]+", text)] for i in range(len(w) - 2)]
    count = Counter(r for t in templates.values() for r in set(runs(t)))
    idf = lambda run: np.log(3) - np.log(count.get(run, 1))

    def cosine(window):
        tf, own = Counter(window), {r: idf(r) for r in runs(notice)}
        dot = sum(n * idf(r) * own.get(r, 0) for r, n in tf.items())
        unknown = sum(n for r, n in tf.items() if r not in count)
        return dot / np.sqrt(sum(v * v for v in own.values())) / np.sqrt(sum((n * idf(r)) ** 2 for r, n in tf.items() if r in count) + unknown * np.log(3) ** 2)

    fill = " ".join(f"license {c}" for c in "abcdefghijk")
    texts = [notice + " license", f"{fill} {notice} {fill}", f"{fill} {notice.replace('six', 'sex')} {fill}", f"{notice} {notice} {fill}"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)] * 2, "path string, text string")
    got = {r.path: r.similarity for r in licenses.scan(rows, templates=templates, at_least=0.3).where("license = 'A'").collect()}
    width, step = 8 + 2 - 1, 1
    for i, text in enumerate(texts):
        whole = runs(text)
        assert got[str(i)] == pytest.approx(max(cosine(whole[max(0, a):a + width]) for a in range(-8, len(whole), step) if whole[max(0, a):a + width]), abs=1e-6)


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    assert near_duplicates.group(none).count() == repeats.remove_repeats(none).count() == packing.pack(none).count() == 0
    assert secret_scan.scan_unseen(none).count() == 0


def test_word_hashes_do_not_depend_on_neighbours():
    import pyarrow as pa

    from payline.llm.word_hashes import chunks, hash_words

    alone = [hash_words(d, e, False)[0].tolist() for t in ("ab", "b c") for _, d, e in chunks(pa.array([t]))]
    (_, data, ends), = chunks(pa.array(["ab", "b c"]))
    hashes, upto = hash_words(data, ends, False)
    assert [hashes[:upto[0]].tolist(), hashes[upto[0]:].tolist()] == alone
