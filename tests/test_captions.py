import math

import pytest
from pyspark.sql import functions as F

import oracle
from quarry.operators import catalog as C
from quarry.operators import ordering as O
from quarry.plans import captions as P


def test_dense_ids_and_first_per_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).alias("o"))
    got = O.dense_ids(df, ["o"], group=["g"], name="rid", n_ranges=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["o"], r["rid"]))
    for rows in by_group.values():
        rows.sort()
        assert [rid for _, rid in rows] == list(range(len(rows)))
    first = O.first_per_group(df, ["g"], ["o"], 10, salt_buckets=5).collect()
    assert len(first) == 30
    for g in range(3):
        mine = sorted((r["position"], r["o"]) for r in first if r["g"] == g)
        want = sorted(x for x, _ in by_group[g])[:10]
        assert [o for _, o in mine] == want


def test_length_batches_laws(spark):
    caps = spark.createDataFrame([(i, 1 + i % 3) for i in range(60)], "record_no long, length int")
    out = P.length_batches(caps, n_batches=300, batch_size=10, seed=1).collect()
    assert len(out) == 3000
    lengths = {i: 1 + i % 3 for i in range(60)}
    per_batch = {}
    for r in out:
        assert lengths[r["record_no"]] == r["length"]
        per_batch.setdefault(r["batch"], set()).add(r["length"])
    assert all(len(v) == 1 for v in per_batch.values())
    counts = {}
    for v in per_batch.values():
        counts[next(iter(v))] = counts.get(next(iter(v)), 0) + 1
    for c in counts.values():
        assert abs(c - 100) <= 4 * math.sqrt(300 * (1 / 3) * (2 / 3))
    again = P.length_batches(caps, n_batches=300, batch_size=10, seed=1).collect()
    assert sorted(out) == sorted(again)


def test_eligibility_and_one_hot(spark):
    recs = spark.createDataFrame(
        [(1, "A", "t", ["u"]), (2, "A", "", ["u"]), (3, "B", "x getTime y", ["u"]), (4, "B", "ok", []),
         (5, "C", "ok", None), (6, "C", " ", ["u"])],
        "record_no long, category string, title string, image_url array<string>")
    assert sorted(r["record_no"] for r in C.eligible_records(recs).collect()) == [1, 6]
    levels = C.category_levels(recs)
    vecs = {r["record_no"]: r["category_vec"] for r in C.one_hot(C.eligible_records(recs), levels, 2).collect()}
    assert vecs == {1: [1, 0], 6: [0, 1]}


@pytest.mark.parametrize("name, sql", [
    ("catalog_sample_per_category", P.CATALOG_SAMPLE_PER_CATEGORY_SQL),
    ("catalog_category_counts", P.CATALOG_CATEGORY_COUNTS_SQL),
    ("catalog_caption_rows", P.CATALOG_CAPTION_ROWS_SQL),
    ("caption_split", P.CAPTION_SPLIT_SQL),
    ("caption_split_steps", P.CAPTION_SPLIT_STEPS_SQL),
    ("caption_vocabulary", P.CAPTION_VOCABULARY_SQL),
    ("caption_encode", P.CAPTION_ENCODE_SQL),
    ("caption_shift_pairs", P.CAPTION_SHIFT_PAIRS_SQL),
    ("category_one_hot", P.CATEGORY_ONE_HOT_SQL),
    ("catalog_image_index", P.CATALOG_IMAGE_INDEX_SQL),
    ("document_token_counts", P.DOCUMENT_TOKEN_COUNTS_SQL),
    ("caption_words_clean", P.CAPTION_WORDS_CLEAN_SQL),
])
@pytest.mark.parametrize("where", ["0.01", "odd"])
def test_matches_sql(spark, name, sql, where):
    d = oracle.odd_dir() if where == "odd" else oracle.sf_dir(where)
    oracle.assert_same(getattr(P, name)(spark, d), oracle.duck(d), sql)


def test_sample_writes(spark, tmp_out):
    d = oracle.sf_dir("0.01")
    sample = P.catalog_sample_per_category(spark, d, tmp_out)
    assert spark.read.json(f"{tmp_out}/sample").count() == sample.count()
    assert spark.read.json(f"{tmp_out}/positions").count() == 100
