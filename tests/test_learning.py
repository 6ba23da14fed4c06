import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from quarry.operators import learning as L
from quarry.operators import neighbours
from quarry.plans import learning as P


def test_gradient_fixture_and_one_step(spark):
    df = spark.createDataFrame([(1.0, 1), (-1.0, 0)], "x double, y int")
    assert L.logistic_gradient(df, [0.0, 0.0], ["x"], "y") == pytest.approx([0.0, -1.0])
    w = L.fit_logistic_gd(df, ["x"], "y", lr=0.1, num_iter=1)
    assert w == pytest.approx([0.0, 0.1])
    scored = df.withColumn("s", L.sigmoid(L.logit(w, ["x"])))
    loss = scored.agg(F.avg(L.log_loss(L.logit(w, ["x"]), F.col("y")))).first()[0]
    assert loss == pytest.approx(0.644397, abs=1e-6)
    far = spark.createDataFrame([(40.0, 0), (800.0, 1), (-800.0, 1)], "z double, y int")
    assert [r[0] for r in far.select(L.log_loss(F.col("z"), F.col("y"))).collect()] == pytest.approx([40.0, 0.0, 800.0])
    pred = scored.withColumn("p", (F.col("s") > 0.5).cast("int")).orderBy("x").collect()
    assert [r["p"] for r in pred] == [0, 1]


def test_gradient_is_twice_finite_difference(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 2))
    y = (rng.random(40) > 0.5).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, y int")
    w = [0.1, -0.2, 0.3]

    def loss(v):
        z = v[0] + x @ np.array(v[1:])
        s = 1 / (1 + np.exp(-z))
        return float(np.mean(-(y * np.log(s) + (1 - y) * np.log(1 - s))))

    g = L.logistic_gradient(df, w, ["a", "b"], "y")
    for i in range(3):
        e = [0.0] * 3
        e[i] = 1e-6
        fd = (loss([a + b for a, b in zip(w, e)]) - loss([a - b for a, b in zip(w, e)])) / 2e-6
        assert g[i] == pytest.approx(2 * fd, rel=1e-4)


def test_f1_undefined_is_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "p int, y int")
    assert df.agg(L.binary_f1(F.col("p"), F.col("y"))).first()[0] == 0.0


def test_knn_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(2)
    pts = np.round(rng.normal(size=(120, 3)) * 3)  # coarse values make distance ties common
    rows = [(f"c{i % 7}", i, *map(float, p), float(i % 11)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "country string, year int, a double, b double, c double, t double")
    train, test = df.where("year < 90"), df.where("year >= 90")
    neigh = L.knn_neighbours(test, train, ["a", "b", "c"], 5, ["country", "year"], ["country", "year"], "t")
    got = {(r["country"], r["year"]): r["pred_5"] for r in
           L.predict_from_neighbours(neigh, ["country", "year"], "t", [5]).collect()}
    tr = [r for r in rows if r[1] < 90]
    for q in (r for r in rows if r[1] >= 90):
        ranked = sorted(tr, key=lambda t: (sum((q[j] - t[j]) ** 2 for j in (2, 3, 4)), t[0], t[1]))
        assert got[(q[0], q[1])] == pytest.approx(np.mean([t[5] for t in ranked[:5]]))


def test_knn_fewer_rows_than_k(spark):
    df = spark.createDataFrame([("a", 1, 0.0, 1.0), ("b", 2, 5.0, 3.0), ("q", 3, 1.0, 0.0)],
                               "country string, year int, x double, t double")
    neigh = L.knn_neighbours(df.where("country = 'q'"), df.where("country <> 'q'"), ["x"], 5,
                             ["country", "year"], ["country", "year"], "t")
    pred = L.predict_from_neighbours(neigh, ["country", "year"], "t", [5]).first()
    assert pred["pred_5"] == pytest.approx(2.0)


def test_contiguous_folds(spark):
    df = spark.range(23).withColumnRenamed("id", "k")
    sizes = {r["fold"]: r["count"] for r in L.contiguous_folds(df, ["k"], 5).groupBy("fold").count().collect()}
    assert sizes == {1: 5, 2: 5, 3: 5, 4: 4, 5: 4}
    first = [r["k"] for r in L.contiguous_folds(df, ["k"], 5).where("fold = 1").collect()]
    assert sorted(first) == [0, 1, 2, 3, 4]


def test_hash_split_is_partition_independent(spark):
    df = spark.range(1000).withColumnRenamed("id", "note_id")
    a = {r["note_id"]: r["split"] for r in L.hash_split(df, [F.col("note_id")]).collect()}
    b = {r["note_id"]: r["split"] for r in L.hash_split(df.repartition(13), [F.col("note_id")]).collect()}
    assert a == b and 700 < sum(v == "train" for v in a.values()) < 900


def test_adaboost_beats_mean(spark):
    from pyspark.ml.feature import VectorAssembler

    rng = np.random.default_rng(3)
    x = rng.uniform(-2, 2, size=300)
    rows = [(i, float(v), float(math.sin(v) * 3 + rng.normal() * 0.1)) for i, v in enumerate(x)]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame(rows, "id long, x double, y double"))
    trees, alphas = L.fit_adaboost_r2(df, "features", "y", n_estimators=5, max_depth=3)
    pred = L.predict_adaboost(df, trees, alphas, "features", ["id"]).join(df, "id")
    err = pred.agg(L.rmse(F.col("y"), F.col("prediction"))).first()[0]
    base = float(np.std([r[2] for r in rows]))
    assert err < 0.5 * base


@pytest.mark.parametrize("name, sql", [
    ("logistic_gradient_at_zero", P.LOGISTIC_GRADIENT_AT_ZERO_SQL),
    ("banknote_feature_pairs", P.BANKNOTE_FEATURE_PAIRS_SQL),
    ("health_train_test_split", P.HEALTH_TRAIN_TEST_SPLIT_SQL),
    ("knn_regress", P.KNN_REGRESS_SQL),
])
@pytest.mark.parametrize("where", ["0.01", "odd"])
def test_matches_sql(spark, name, sql, where):
    d = oracle.odd_dir() if where == "odd" else oracle.sf_dir(where)
    oracle.assert_same(getattr(P, name)(spark, d), oracle.duck(d), sql)


def test_profile_counts(spark):
    d = oracle.sf_dir("0.01")
    rows = {r["column_name"]: r for r in P.health_table_profile(spark, d).collect()}
    con = oracle.duck(d)
    n = con.execute("SELECT count(*) FROM country_health").fetchone()[0]
    assert rows["population"]["non_null"] == con.execute(
        "SELECT count(population) FROM country_health").fetchone()[0]
    assert rows["year"]["data_type"] == "int" and rows["measles"]["data_type"] == "bigint"
    assert all(r["n_rows"] == n for r in rows.values())


def test_linear_fit_matches_least_squares(spark):
    d = oracle.sf_dir("0.1")
    got = {r["term"]: r["coefficient"] for r in P.linear_regression_fit(spark, d).collect()}
    train = P._health(spark, d).where("split = 'train'").toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in P.HEALTH_MEASURES])
    beta = np.linalg.lstsq(x, train[P.TARGET].to_numpy(), rcond=None)[0]
    pred_got = x @ np.array([got["intercept"]] + [got[c] for c in P.HEALTH_MEASURES])
    assert np.sqrt(np.mean((pred_got - x @ beta) ** 2)) < 1e-4


def test_descent_weights_match_numpy(spark):
    d = oracle.sf_dir("0.001")
    got = [r["weight"] for r in P.logistic_gd_weights(spark, d).orderBy("idx").collect()]
    train = P._notes(spark, d).where("split = 'train'").toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c] for c in P.NOTE_FEATURES])
    y = train[P.NOTE_LABEL].to_numpy(float)
    w = np.zeros(5)
    for _ in range(100):
        s = 1 / (1 + np.exp(-(x @ w)))
        w = w - 0.001 * (2 / len(y)) * (x.T @ (s - y))
    assert got == pytest.approx(list(w), rel=1e-9, abs=1e-12)


def test_hashed_neighbours_agree_with_exact_ones_on_skewed_features(spark):
    rng = np.random.default_rng(8)
    points = np.exp(rng.normal(size=(6000, 4)) * [2.5, 1.5, 1.0, 0.2])  # long tails, as in populations and incomes
    rows = [(i, *map(float, p), float(i % 97)) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, d double, t double")
    train, queries = df.where("id >= 200"), df.where("id < 200")
    train = train.unionByName(df.where("id = 300"))  # a repeated row counts twice
    found = L.hashed_neighbours(queries, train, ["a", "b", "c", "d"], 5, ["id"], ["id"], "t")
    got = {r["id"]: r["pred_5"] for r in L.predict_from_neighbours(found, ["id"], "t", [5]).collect()}
    targets = np.append(np.arange(200, 6000), 300) % 97
    others = np.vstack([points[200:], points[300:301]])
    want = {i: targets[np.argsort(((others - points[i]) ** 2).sum(axis=1), kind="stable")[:5]].mean() for i in range(200)}
    assert len(got) == 200 and sum(got[i] == pytest.approx(want[i]) for i in want) >= 180


def test_hashed_neighbours_of_few_rows_are_exact(spark):
    df = spark.createDataFrame([(i, float(i * i), float(i)) for i in range(12)], "id int, a double, t double")
    found = L.hashed_neighbours(df.where("id = 0"), df.where("id > 0"), ["a"], 3, ["id"], ["id"], "t")
    assert sorted((r["rank"], r["t"]) for r in found.collect()) == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_neighbours_of_many_blocks_equal_brute_force(spark, monkeypatch):
    for name, size in {"QUERY_BLOCK": 60, "TRAIN_BLOCK": 90, "CHUNK": 16, "TILE": 32}.items():
        monkeypatch.setattr(neighbours, name, size)
    points = np.round(np.random.default_rng(5).normal(size=(400, 3)) * [40, 4, 1])  # coarse values make distance ties common
    rows = [(i % 2, i, *map(float, p)) for i, p in enumerate(points)]
    df = spark.createDataFrame([*rows, (0, 999, None, 1.0, 1.0)], "part int, id int, a double, b double, c double")
    found = L.knn_neighbours(df, df.withColumn("t", F.col("id").cast("double")), ["a", "b", "c"], 7, ["id"], ["id"], "t", ["part"])
    got = {(r["id"], r["rank"]): r["t"] for r in found.collect()}
    assert len(got) == 400 * 7
    for i, point in enumerate(points):
        same = np.arange(i % 2, 400, 2)
        nearest = same[np.argsort(((points[same] - point) ** 2).sum(axis=1), kind="stable")[:7]]
        assert [got[i, rank] for rank in range(1, 8)] == nearest.tolist()


def test_neighbour_search_exchanges_no_pairs_of_rows(spark):
    df = spark.range(3000).select("id", (F.col("id") % 10).cast("double").alias("a"), F.col("id").cast("double").alias("t"))
    blocks = neighbours.nearest_rows(df, df, ["a"], 3, ["id"], ["id"], "t")
    assert blocks.count() == 3000 and blocks.agg(F.max(F.size("nearest"))).first()[0] == 3
