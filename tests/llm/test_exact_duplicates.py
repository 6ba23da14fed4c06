"""Exact duplicates against a plain grouping in memory."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates


def plain(rows):
    squeeze = lambda text: "".join(c for c in text or "" if c not in " \t\n\x0b\f\r")
    groups = defaultdict(list)
    for k, (doc_id, text) in enumerate(rows):
        groups[squeeze(text)].append((-len(text or ""), doc_id is None, doc_id, k))
    want = []
    for text, members in groups.items():
        first = min(members, key=lambda m: (m[0], m[1], m[2] or 0, m[3]))
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(m[2], first[2], len(members), m is first, digest) for m in members]
    return Counter(want)


@pytest.mark.parametrize("hashed", [exact_duplicates.content_hash, lambda text: F.substring(text, 1, 1).cast("binary")])
def test_groups_match_plain_grouping(spark, hashed):
    """The second hash gives different texts the same value all the time."""
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "ab"), (5, "ab"), (None, "a  b"), (6, "a b"), (7, "𝄞 é"), (8, "𝄞é "), (9, "x " * 30_000), (10, "X " * 30_000)]
    rows += [(100 + k, " ".join(rng.choices("ab", k=rng.randint(1, 5)))) for k in range(300)] + [(1000 + k, "the same text") for k in range(300)]
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in rows], "doc_id long, text string, hash string, length int").repartition(5)
    assert Counter(map(tuple, exact_duplicates.exact_duplicates(docs, hashed=hashed).collect())) == plain(rows)
    assert exact_duplicates.exact_duplicates(docs.limit(0), hashed=hashed).count() == 0
