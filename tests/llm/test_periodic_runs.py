"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random
from fractions import Fraction

import numpy as np

from quarry.llm import periodic_runs


def plain_runs(words):
    """(start, length, period) of all runs: for each period the longest stretches that keep it, unless a smaller period does too."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    # a stretch whose period is a multiple of a smaller one lies in the smaller one's run
    return sorted((s, e - s, p) for (s, e), p in found.items()
                  if not any(q < p and p % q == 0 and a <= s and e <= b for (a, b), q in found.items()))


def plain_row(doc_id, text):
    words = (text or "").encode().split()
    runs = plain_runs(words)
    dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
    listed = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r[0], r[2])))
    return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None, hashlib.sha256(listed.encode()).hexdigest(),
            b" ".join(w for k, w in enumerate(words) if k not in dropped).decode())


def texts():
    rng = random.Random(3)
    rows = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "a b a b a b a", " x\ty x y\n x y x y x z", "é É é É é É é É", "one two " * 3000,
            "a b " * 9, "a a a a a a b a a a a a a b a a a a a a b a a a a a a b"]
    for _ in range(400):  # few different words, so that runs of all kinds overlap and touch
        rows.append(" ".join(rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 60))))
    for _ in range(200):
        root = rng.choices("abcdefgh", k=rng.randint(1, 20))
        rows.append(" ".join(rng.choices("abcdefgh", k=rng.randint(0, 30)) + root * rng.randint(2, 7) + root[: rng.randint(0, len(root))] + rng.choices("abcdefgh", k=rng.randint(0, 30))))
    return rows


def test_runs_match_plain_search(spark):
    rows = texts()
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(rows)] + [(None, "b b b b b b", 1, "x"), (0, "b", 1, "x"), (0, "b", 1, "x")],
                                 "doc_id long, text string, start long, collapsed string")
    got = periodic_runs.periodic_runs(docs).collect()
    want = [plain_row(k, t) for k, t in enumerate(rows)] + [plain_row(None, "b b b b b b"), plain_row(0, "b"), plain_row(0, "b")]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_successor_matches_sorted_search():
    rng = np.random.default_rng(1)
    values = rng.permutation(1000)
    tree = periodic_runs.WaveletTree(values)
    low = rng.integers(0, 990, 500)
    high = low + rng.integers(1, 10, 500)
    above = rng.integers(0, 999, 500)
    want = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, above)]
    assert list(tree.successor(low, high, above)) == want
