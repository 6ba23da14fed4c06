"""The jobs that fit and compare models, held against plain computations or what any sound fit must give."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from quarry.plans import learning as P
from quarry.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def health(spark):
    """Complete health rows as pandas, with their split and hash."""
    data_dir = oracle.sf_dir("0.1")
    rows = spark.read.parquet(f"{data_dir}/country_health.parquet").na.drop(subset=[*P.HEALTH_MEASURES, P.TARGET])
    return rows.join(P.health_train_test_split(spark, data_dir), ["country", "year"]).toPandas()


def test_neighbour_cross_validation_equals_brute_force(spark, health):
    train = health[health["split"] == "train"].sort_values(["h", "country", "year"])
    x, y = train[P.HEALTH_MEASURES].to_numpy(float), train[P.TARGET].to_numpy(float)
    names = list(zip(train["country"], train["year"]))
    tie = np.argsort(np.argsort([f"{c}\0{y:05d}" for c, y in names]))
    fold = np.repeat(range(1, P.N_FOLDS + 1), [len(part) for part in np.array_split(y, P.N_FOLDS)])
    want = {}
    for f in range(1, P.N_FOLDS + 1):
        fit = np.flatnonzero(fold != f)
        order = np.array([fit[np.lexsort((tie[fit], ((x[fit] - row) ** 2).sum(axis=1)))] for row in x])
        for k in P.CV_KS:
            error = (y - y[order[:, :k]].mean(axis=1)) ** 2
            want[k, f] = (error[fit].mean() ** 0.5, error[fold == f].mean() ** 0.5)
    got = {(r["k"], r["fold"]): (r["train_rmse"], r["valid_rmse"]) for r in P.knn_cross_validation(spark, oracle.sf_dir("0.1")).collect()}
    assert got.keys() == want.keys()
    for key, errors in want.items():
        assert got[key] == pytest.approx(errors, rel=1e-6, abs=1e-9)


def test_deeper_ensembles_beat_stumps_and_the_mean(spark, health):
    of = lambda split: health.loc[health["split"] == split, P.TARGET].to_numpy(float)
    by_mean = ((of("test") - of("train").mean()) ** 2).mean() ** 0.5
    rows = P.ensemble_regressors_by_depth(spark, oracle.sf_dir("0.1")).collect()
    errors = {(r["model"], r["max_depth"]): r["test_rmse"] for r in rows}
    assert len(rows) == len(errors) == 12
    for model in ("tree", "forest", "gbt"):
        assert min(errors[model, d] for d in P.TREE_DEPTHS) < errors[model, 1]
        assert all(errors[model, d] < by_mean for d in P.TREE_DEPTHS if d >= 3)


def test_library_logistic_scores_as_newton_steps_do(spark):
    data_dir = oracle.sf_dir("0.01")
    notes = P.banknote_gd_predictions(spark, data_dir).select("note_id", "split").join(spark.read.parquet(f"{data_dir}/banknotes.parquet"), "note_id").toPandas()
    x, y = np.column_stack([notes[P.NOTE_FEATURES].to_numpy(float), np.ones(len(notes))]), notes[P.NOTE_LABEL].to_numpy(float)
    train, weights = (notes["split"] == "train").to_numpy(), np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x[train] @ weights))
        weights += np.linalg.solve((x[train] * (p * (1 - p))[:, None]).T @ x[train], x[train].T @ (y[train] - p))
    found = x @ weights > 0
    f1 = lambda rows: 2 * (found & (y == 1))[rows].sum() / (2 * (found & (y == 1))[rows].sum() + (found != (y == 1))[rows].sum())
    got = {r["split"]: (r["n_rows"], r["f1"]) for r in P.banknote_library_logistic(spark, data_dir).collect()}
    assert got == {"train": (train.sum(), pytest.approx(f1(train), abs=0.005)), "test": ((~train).sum(), pytest.approx(f1(~train), abs=0.005))}


@pytest.fixture(scope="module")
def small_health(spark, tmp_path_factory):
    """A folder with a table of invented measures in which few neighbours predict worse than many."""
    folder, rng = str(tmp_path_factory.mktemp("health")), np.random.default_rng(4)
    rows = []
    for i in range(360):
        values = [int(v) for v in rng.integers(0, 60, len(P.HEALTH_MEASURES))]
        rows.append((f"c{i % 40}", 2000 + i // 40, "Developing", *values, float(sum(values) / 20 + rng.normal() * 4)))
    table = spark.createDataFrame(rows, ["country", "year", "status", *P.HEALTH_MEASURES, P.TARGET])
    table.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["country_health"]]).write.parquet(f"{folder}/country_health.parquet")
    return folder


def test_cross_validation_summary_averages_the_folds(spark, small_health):
    folds = P.knn_cross_validation(spark, small_health).toPandas()
    assert len(folds) == len(P.CV_KS) * P.N_FOLDS
    for row in P.knn_cv_summary(spark, small_health).collect():
        of_k = folds[folds["k"] == row["k"]]
        want = of_k["train_rmse"].mean(), of_k["valid_rmse"].mean(), of_k["valid_rmse"].std(ddof=0)
        assert (row["mean_train_rmse"], row["mean_valid_rmse"], row["std_valid_rmse"]) == pytest.approx(want)


def test_grid_search_picks_the_best_neighbour_count(spark, small_health):
    rows = spark.read.parquet(f"{small_health}/country_health.parquet").join(P.health_train_test_split(spark, small_health), ["country", "year"]).toPandas()
    rows = rows.sort_values(["country", "year"])  # in this order a stable sort settles ties
    x, y, train = rows[P.HEALTH_MEASURES].to_numpy(float), rows[P.TARGET].to_numpy(float), (rows["split"] == "train").to_numpy()

    def predicted(queries, fit, k):
        return np.array([y[fit[np.argsort(((x[fit] - x[q]) ** 2).sum(axis=1), kind="stable")[:k]]].mean() for q in queries])

    places = np.flatnonzero(train)
    folds = np.array_split(places[np.argsort(rows["h"].to_numpy()[places], kind="stable")], P.N_FOLDS)
    error = lambda queries, fit, k: np.sqrt(((y[queries] - predicted(queries, np.sort(fit), k)) ** 2).mean())
    valid = {k: np.mean([error(fold, np.setdiff1d(places, fold), k) for fold in folds]) for k in P.GRID_KS}
    best = min(valid, key=lambda k: (valid[k], k))
    got = P.knn_grid_search(spark, small_health).first()
    assert tuple(got) == (best, pytest.approx(valid[best]), pytest.approx(error(np.flatnonzero(~train), places, best)))
