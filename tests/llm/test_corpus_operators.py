"""Small invented rows for every corpus operator. All texts, secrets and insults are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (decontamination, example_pages, licenses, main_text, mixing, near_duplicates, quality, secrets,
                        toxicity, vector_search)
from quarry.llm.corpus import WordHasher, shingles

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, score double, spans string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("ka lo mi ne pu ra si to".split(), k=rng.randint(1, 4))) for _ in range(n))


def table(spark, rows):
    """Documents with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t), "k", 1.0, "s") for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    base = sentence(rng, 60).split()
    edited = base[:30] + ["changed"] + base[31:]
    other = sentence(rng, 80)
    return [(1, " ".join(base), "a"), (2, " ".join(edited), "b"), (3, other, "a"), (3, other, "a"), (4, "", "a"), (5, None, None), (None, "three short words", "c"),
            (6, "Three  SHORT\nwords", "c"), (7, " ".join([other] * 300), "b"), (8, " \t ", None), (9, 'token = "abcdef123456" é AKIA' + "B" * 16, "a")]


def test_word_hashes_follow_words():
    words = WordHasher()
    assert list(words("Ab  c d\tÉ")) == list(words(" ab c d É\n")) and len(words("Ab  c d\tÉ")) == 3
    assert words("É") != words("é") and len(words(None)) == 0 and len(shingles(words("a b"), 5)) == 1


def test_near_duplicates_match_brute_force(spark, odd_rows):
    rng, rows = random.Random(2), list(odd_rows)
    for group in range(8):  # edits of growing weight, so that some pairs lie on either side of the limit
        base = sentence(rng, 50).split()
        for k in range(8):
            copy = list(base)
            for at in rng.sample(range(50), k // 2):
                copy[at] = f"x{rng.random()}"
            rows.append((100 + 10 * group + k, " ".join(copy), "a"))

    def members(text):
        w = (text or "").lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [members(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    got = near_duplicates.near_duplicates(table(spark, rows))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == want


def test_secrets_match_plain_search(spark, odd_rows):
    texts = [t for _, t, _ in odd_rows] + ["secret: token: abcdefgh", "API_KEY='" + "0a" * 14 + "' passwd=x", "ghp_" + "a1B2" * 9, "𝄞 password:hunter22"]
    got = secrets.find_secrets(table(spark, [(k, t, "a") for k, t in enumerate(texts)])).select("doc.doc_id", "doc.text", "spans", secrets.redacted(F.col("doc.text"), F.col("spans")).alias("clean"))
    for row in got.collect():
        want = []
        for order, rule in enumerate(secrets.RULES):
            for m in re.finditer(rule.pattern, row["text"] or "", re.I | re.A if rule.any_case else 0):
                if len(m[rule.group]) >= rule.min_length:
                    want.append((m.start(), order, m.end(), rule.kind))
        assert [tuple(s) for s in row["spans"]] == sorted(want)
        assert row["clean"] == row["text"] if not want else "hunter22" not in row["clean"] and "[secret]" in row["clean"]
    assert secrets.trigram_query("[0-9a-f]+") == [] and secrets.trigram_query("abcd|x?yz") == []


def test_mix_reaches_targets(spark, odd_rows):
    rng = random.Random(3)
    rows = odd_rows[:6] + [(100 + k, sentence(rng, rng.randint(1, 20)), rng.choice("aaaaaabcd")) for k in range(600)]
    mixed = mixing.fair_mix(table(spark, rows)).collect()
    assert len(mixed) == len(rows) and all(0 <= r["copies"] <= 3 for r in mixed)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mixed:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 100 and targets[s] <= 3 * sizes[s] for s in sizes)


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(k, v.tolist()) for k, v in enumerate(np.round(rng.normal(0, 0.3, (300, 12)), 1))]  # rounded: many ties
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (904, [])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows[:300]} | {904: np.zeros(12, int)}
    for q in range(0, 300, 50):
        best = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_edited_benchmark_items_are_found(spark, odd_rows):
    rng = random.Random(5)
    items = [sentence(rng, 40) for _ in range(5)]
    edited = items[1].split()
    edited[7], edited[20], edited[33] = "one", "two", "three"
    rows = odd_rows + [(50, f"{sentence(rng, 300)} {items[0].upper()} {sentence(rng, 50)}", "a"), (51, f"{sentence(rng, 30)} {' '.join(edited)}", "a")]
    tests = spark.createDataFrame(list(enumerate(items)) + [(90, None), (91, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in decontamination.contaminated(table(spark, rows), tests).collect()}
    assert set(got) == {(50, 0), (51, 1)} and got[50, 0]["score"] == 1.0 and (got[50, 0]["start_word"], got[50, 0]["end_word"]) == (300, 340)


def test_leaks_in_small_tables_and_widespread_leaks(spark):
    rng = random.Random(12)
    item, half = sentence(rng, 24), sentence(rng, 40).split()
    few = [(1, item, "a"), (2, "nothing of it here", "a"), (3, "so " + item + " it goes", "a")]
    many = [(k, f"{sentence(rng, 20)} {item if k % 3 == 0 else ' '.join(half[:25]) if k % 3 == 1 else ''} {sentence(rng, 20)}", "a") for k in range(90)]
    tests = spark.createDataFrame([(1, item), (2, " ".join(half))], "item_id long, text string")
    found = lambda rows: {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(table(spark, rows), tests).collect()}
    assert found(few) == {(1, 1), (3, 1)}
    assert found(many) == {(k, k % 3 + 1) for k in range(90) if k % 3 < 2}


def test_only_texts_with_seeds_go_on_to_the_alignment(spark):
    keyed = spark.range(3000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.unhex(F.md5(F.col("id").cast("string").cast("binary"))).alias("text_key"))
    found = keyed.where("doc_id is null or doc_id % 1000 = 7")
    left = {r["doc_id"] for r in decontamination.texts_with(keyed, found).collect()}
    assert {None, 7, 1007, 2007} <= left and len(left) < 10


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(6)
    rows = []
    for k in range(900):
        words = sentence(rng, 60).split()
        if k % 3 == 0:
            words[5], words[30] = rng.choice(("grobnik", "snarfel")), "blubwit"
        rows.append((k, " ".join(w + "###" for w in words) if k % 4 == 0 else " ".join(words), k % 3 == 0, k % 4 != 0))
    docs = spark.createDataFrame([(r[0], r[1]) for r in rows] + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2]), int(r[3])) for r in rows if r[0] < 600], "doc_id long, toxic int, quality int")
    toxic = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select("doc.doc_id", "score").collect()}
    good = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).select("doc.doc_id", "score").collect()}
    assert sum((toxic[r[0]] >= 0.7) == r[2] for r in rows[600:]) >= 290 and sum((good[r[0]] >= 0.5) == r[3] for r in rows[600:]) >= 290
    assert toxic[None] == toxic[5000] < 0.5 and 0 <= good[None] == good[5000] <= 1


def test_main_text_on_unseen_pages():
    field, rng, right, total = main_text.trained_field(pages=300), random.Random(8), 0, 0
    for _ in range(100):
        page, labels = main_text.labelled_blocks(example_pages.labelled_page(rng))
        right, total = right + sum(a == b for a, b in zip(labels, field.label(page, {}))), total + len(labels)
    assert right / total > 0.98
    assert [b[0] for b in main_text.blocks("<p>a&amp;b\n <i>c</i>d<script>x<p></script><p>e<!-- f -->")] == ["a&b cd", "e"] and main_text.blocks(None) == []


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/b/c/x.py", "code"),
            ("a/y.py", None), ("z.py", ""), (None, "All rights reserved."), ("a/b/w.py", "text\nLicensed under CC BY-NC 4.0.")]
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).select("file.path", "license").collect()}
    assert got == {"a/LICENSE": "MIT", "a/b/COPYING": "Apache-2.0", "a/b/c/x.py": "Apache-2.0", "a/y.py": "MIT", "z.py": None, None: "Proprietary", "a/b/w.py": "CC-BY-NC-4.0"}


def test_whole_license_texts_and_headers(spark):
    full = {name: text for name, text, least in licenses.templates() if least == licenses.TEXT_THRESHOLD}
    gpl = ("/*\n * Copyright (C) 2019 Some Author\n *\n * This program is free software; you can redistribute it and/or modify\n"
           " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n"
           " * (at your option) any later version.\n */\nint main() { return 0; }\n")
    rows = [("LICENSE", "MIT License\n\nCopyright (c) 2020 Some Author\n\n" + full["MIT"]), ("x.py", "code"), ("a/COPYING", full["GPL-2.0"]), ("a/x.py", "code"),
            ("b/COPYING", full["GPL-3.0"]), ("c/LICENSE.txt", "Copyright (c) 2020, Foo. All rights reserved.\n\n" + full["BSD-2-Clause"]), ("d/x.c", gpl),
            ("e/LICENSE", "You may look at these files on Sundays."), ("e/f/x.py", "code"), ("g/license.py", "code"), ("g/x.py", "code"),
            ("h.c", "// SPDX-License-Identifier: (MIT OR Apache-2.0)\ncode"), ("i.c", "Copyright (c) 2020, Foo. All rights reserved.")]
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).select("file.path", "license").collect()}
    assert got == {"LICENSE": "MIT", "x.py": "MIT", "a/COPYING": "GPL-2.0", "a/x.py": "GPL-2.0", "b/COPYING": "GPL-3.0", "c/LICENSE.txt": "BSD-2-Clause", "d/x.c": "GPL-2.0",
                   "e/LICENSE": None, "e/f/x.py": None, "g/license.py": "MIT", "g/x.py": "MIT", "h.c": "(MIT OR Apache-2.0)", "i.c": "Proprietary"}


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_on_odd_rows(spark, tmp_out, odd_rows, empty):
    docs = table(spark, [] if empty else odd_rows)
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    got = corpus_pipeline.run(spark, tmp_out)
    assert got.columns == [*docs.columns, "repeat"]
    texts = [r["text"] for r in got.collect() if r["repeat"] == 1]
    assert len(texts) == len(set(texts)) and (empty or "abcdef123456" not in " ".join(texts))
