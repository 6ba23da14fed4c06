import pytest

import oracle
from quarry.operators import audit as A
from quarry.plans import audit as PA

# log lines made up for the test
LINES = [
    ("r1", "train", 1, "Epoch train: [0/3], Step train: [1/2], Loss train: 2.0000, Perplexity train: 7.3891"),
    ("r1", "train", 2, "Epoch train: [0/3], Step train: [2/2], Loss train: 1.0000, Perplexity train: 2.7183"),
    ("r1", "train", 3, "Epoch train: [0/3], Step train: [2/2], Loss train: 3.0000, Perplexity train: 20.0855"),
    ("r1", "train", 4, "Epoch train: [0/3], Step valid: [1/2], Loss train: 1.0, Perplexity train: 2.7"),
    ("r1", "train", 5, "Epoch train: [1/3], Step train: [1/2], Loss train: nan, Perplexity train: 7.3891"),
    ("r1", "train", 6, "Epoch train: [1/3], Step train: [1/2], Loss train: 2.00"),
    ("r1", "valid", 1, "Epoch valid: [0/3], Step valid: [1/1], Loss valid: 1.0000, Perplexity valid: 2.7183"),
    ("r1", "bleu", 1, "Avg. Loss valid: 1.0000, Avg. Perplexity valid: 2.7183,     "
                      "BLEU-1: 0.65, BLEU-2: 0.63, BLEU-3: 0.60, BLEU-4: 0.55"),
    ("r1", "bleu", 2, "Avg. Loss valid: 1.0000, Avg. Perplexity valid: 2.7183,    "
                      "BLEU-1: 0.65, BLEU-2: 0.63, BLEU-3: 0.60, BLEU-4: 0.55"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "run_id string, log_file string, line_no long, line string")


def test_vog_rankings(spark):
    scores = spark.createDataFrame(
        [("d", "train", 3, i, v, lab, pred) for i, (v, lab, pred) in
         enumerate([(0.5, 0, 0), (0.1, 0, 0), (0.5, 0, 0), (0.9, 0, 1), (0.1, 1, 1)])],
        "dataset string, split string, stage int, example_id long, vog double, label int, pred int")
    ranked = A.rank_extremes(A.select_stage(scores, 80), ["dataset", "split"])
    low = [r["example_id"] for r in ranked.where("end = 'low'").orderBy("rank").collect()]
    high = [r["example_id"] for r in ranked.where("end = 'high'").orderBy("rank").collect()]
    assert low == [1, 4, 0, 2, 3] and high == [3, 2, 0, 4, 1]
    cls = A.rank_extremes(A.correct_in_class(A.select_stage(scores, 80), 0), ["dataset", "split", "label"])
    assert [r["example_id"] for r in cls.where("end = 'high'").orderBy("rank").collect()] == [2, 0, 1]


def test_percent_validation():
    with pytest.raises(ValueError):
        A.stage_of(0)
    assert A.stage_of(100) == 4


def test_vog_scores_brute_force(spark):
    import numpy as np

    rows = []
    rng = np.random.default_rng(0)
    grads = {}
    for ex in range(6):
        for ck in range(1, 4):
            g = rng.normal(size=4).astype(np.float32)
            grads.setdefault(ex, []).append(g)
            rows.append(("d", "train", ex, ex % 2, ck, [float(x) for x in g]))
    rows.append(rows[0])  # an exact repeat counts once
    df = spark.createDataFrame(rows, "dataset string, split string, example_id long, label int, "
                                     "checkpoint int, gradient array<float>")
    got = {r["example_id"]: r for r in A.vog_scores(df).collect()}
    raw = {ex: float(np.mean(np.std(np.stack(g).astype(np.float64), axis=0))) for ex, g in grads.items()}
    for ex, v in raw.items():
        assert got[ex]["vog_raw"] == pytest.approx(v, rel=1e-9)
        peers = np.array([raw[e] for e in raw if e % 2 == ex % 2])
        assert got[ex]["vog"] == pytest.approx((v - peers.mean()) / peers.std(), rel=1e-6)


@pytest.mark.parametrize("module, name, sql", [
    (PA, "vog_class_audit", PA.VOG_CLASS_AUDIT_SQL),
    (PA, "vog_rank_extremes", PA.VOG_RANK_EXTREMES_SQL),
    (PA, "gradient_vog_audit", PA.GRADIENT_VOG_AUDIT_SQL),
    (PA, "vog_decile_errors", PA.VOG_DECILE_ERRORS_SQL),
    (PA, "example_learning_history", PA.EXAMPLE_LEARNING_HISTORY_SQL),
])
@pytest.mark.parametrize("where", ["0.01", "odd"])
def test_matches_sql(spark, module, name, sql, where):
    d = oracle.odd_dir() if where == "odd" else oracle.sf_dir(where)
    oracle.assert_same(getattr(module, name)(spark, d), oracle.duck(d), sql)


def test_learning_history_of_known_examples(spark):
    outcomes = {1: "rrr", 2: "www", 3: "rwr", 4: "wr.r", 5: "rww", 6: "rwrw"}  # right or wrong by stage, a dot is a missing stage
    rows = [(None, "train", ex, stage, 1, 1 if mark == "r" else 0) for ex, marks in outcomes.items() for stage, mark in enumerate(marks) if mark != "."]
    df = spark.createDataFrame(rows, "dataset string, split string, example_id long, stage int, label int, pred int")
    got = {r["example_id"]: tuple(r)[3:] for r in A.learning_history(df).collect()}
    assert got == {1: (3, 3, 0, 0), 2: (3, 0, None, 0), 3: (3, 2, 2, 1), 4: (3, 2, 1, 0), 5: (3, 1, None, 1), 6: (4, 2, None, 2)}


def test_score_groups_differ_by_one_row_at_most(spark):
    rows = [(g, i, float(i // 2), 1, int(i < 9)) for g in (None, "x") for i in range(13)] + [("x", 99, float("nan"), 1, 1), ("x", 98, None, 1, 1)]
    df = spark.createDataFrame(rows, "dataset string, example_id long, vog double, label int, pred int")
    got = A.error_by_score_group(df, ["dataset"]).orderBy("dataset", "decile").collect()
    assert [r["n_examples"] for r in got] == [2, 2, 2, 1, 1, 1, 1, 1, 1, 1] * 2
    assert [r["n_wrong"] for r in got[:10]] == [0] * 6 + [1] * 4 and got[0]["max_vog"] == 0.0
