"""Tabular learning jobs: banknote logistic regression and life-expectancy regressors."""

from __future__ import annotations

import traceback

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import boosting
from quarry.operators import learning as L
from quarry.operators.neighbours import nearest_rows
from quarry.sources.tables import HEALTH_MEASURES, read_table

NOTE_FEATURES = ["variance", "skewness", "curtosis", "entropy"]
NOTE_LABEL = "genuine"
GD_RATE, GD_STEPS, THRESHOLD = 0.001, 100, 0.5
TARGET = "life_expectancy"
KNN_K = 5
CV_KS = [1, 2, 3, 5]
GRID_KS = [1, 2, 3, 5, 8, 10, 12, 15, 20, 25, 50]
TREE_DEPTHS = [1, 2, 3, 5]
N_FOLDS = 5
MODEL_SEED = 42


# ----------------------------------------------------------------------------- banknotes

def _notes(spark: SparkSession, data_dir: str) -> DataFrame:
    notes = read_table(spark, data_dir, "banknotes")
    return L.hash_split(notes, [F.col("note_id")]).persist()


def _gd_weights(notes: DataFrame) -> list[float]:
    train = notes.where(F.col("split") == "train")
    return L.fit_logistic_gd(train, NOTE_FEATURES, NOTE_LABEL, GD_RATE, GD_STEPS)


def _scored(notes: DataFrame, w: list[float]) -> DataFrame:
    z = L.logit(w, NOTE_FEATURES)
    return notes.withColumn("logit", z).withColumn("score", L.sigmoid(z)).withColumn("predicted", (F.col("score") > THRESHOLD).cast("int"))


def logistic_gd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five weights (bias first) after 100 full-batch descent steps on the training split."""
    w = _gd_weights(_notes(spark, data_dir))
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(w)], "idx int, weight double")


def banknote_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 80/20, fit by gradient descent, and report rows, log loss and F1 per split."""
    notes = _notes(spark, data_dir)
    scored = _scored(notes, _gd_weights(notes))
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(L.log_loss(F.col("logit"), F.col(NOTE_LABEL))).alias("log_loss"),
        L.binary_f1(F.col("predicted"), F.col(NOTE_LABEL)).alias("f1"))


def banknote_gd_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label every note with the descent weights at threshold 0.5."""
    notes = _notes(spark, data_dir)
    return _scored(notes, _gd_weights(notes)).select("note_id", "split", "score", "predicted", NOTE_LABEL)


def logistic_gradient_at_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loss gradient at zero weights over all notes, keeping the factor 2."""
    notes = read_table(spark, data_dir, "banknotes")
    return L.gradient_table(notes, [0.0] * (len(NOTE_FEATURES) + 1), NOTE_FEATURES, NOTE_LABEL)


def banknote_library_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib logistic regression (no penalty, run to convergence) on the same split, F1 per split."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    notes = VectorAssembler(inputCols=NOTE_FEATURES, outputCol="features").transform(_notes(spark, data_dir))
    model = LogisticRegression(featuresCol="features", labelCol=NOTE_LABEL, regParam=0.0, maxIter=1000,
                               tol=1e-9).fit(notes.where(F.col("split") == "train"))
    iterations = int(model.summary.totalIterations)
    if iterations >= model.getMaxIter():
        raise RuntimeError(f"the logistic regression did not converge in {iterations} iterations")
    pred = model.transform(notes).withColumn("predicted", F.col("prediction").cast("int"))
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        L.binary_f1(F.col("predicted"), F.col(NOTE_LABEL)).alias("f1"),
        F.lit(iterations).alias("iterations"))


def banknote_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature pair of every note with its label, for pairwise scatter plots."""
    return L.feature_pairs(read_table(spark, data_dir, "banknotes"), "note_id", NOTE_FEATURES, NOTE_LABEL)


# ----------------------------------------------------------------------------- health regression

def health_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column of the health table."""
    return L.profile(read_table(spark, data_dir, "country_health"))


def health_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded-hash train/test assignment of every health row."""
    health = read_table(spark, data_dir, "country_health")
    split = L.hash_split(health, [F.col("country"), F.col("year")])
    return split.select("country", "year", "h", "split")


def prepare_health(health: DataFrame) -> DataFrame:
    """``country, year, split, features, label`` of the rows with a target: filled and scaled measures, then 1 for developed countries."""
    known = L.hash_split(health.where(F.col(TARGET).isNotNull() & ~F.isnan(TARGET)), [F.col("country"), F.col("year")]).checkpoint()
    developed = F.coalesce(F.col("status") == "Developed", F.lit(False)).cast("double")
    measures = L.prepared_features(known, F.col("split") == "train", HEALTH_MEASURES)
    return known.select("country", "year", "split", F.array(*measures, developed).alias("features"), F.col(TARGET).alias("label"))


def health_feature_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health rows ready for any regressor, with nothing learned from test rows."""
    return prepare_health(read_table(spark, data_dir, "country_health"))


def _health(spark: SparkSession, data_dir: str) -> DataFrame:
    health = read_table(spark, data_dir, "country_health").na.drop(subset=[*HEALTH_MEASURES, TARGET])
    return L.hash_split(health, [F.col("country"), F.col("year")]).persist()


def _knn(queries: DataFrame, train: DataFrame, k: int) -> DataFrame:
    return L.knn_neighbours(queries, train, HEALTH_MEASURES, k, ["country", "year"], ["country", "year"], TARGET)


def _knn_hashed(queries: DataFrame, train: DataFrame, k: int) -> DataFrame:
    return L.hashed_neighbours(queries, train, HEALTH_MEASURES, k, ["country", "year"], ["country", "year"], TARGET)


def _knn_predictions(health: DataFrame, k: int, search=_knn) -> DataFrame:
    train = health.where(F.col("split") == "train")
    test = health.where(F.col("split") == "test")
    neigh = search(test, train, k)
    pred = L.predict_from_neighbours(neigh, ["country", "year"], TARGET, [k])
    return (test.select("country", "year", F.col(TARGET).alias("actual"))
            .join(pred, ["country", "year"], "left")
            .select("country", "year", "actual", F.col(f"pred_{k}").alias("prediction")))


def knn_regress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test row's target predicted as the mean of its five nearest training rows."""
    return _knn_predictions(_health(spark, data_dir), KNN_K)


def knn_regress_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-nearest-neighbour regression with neighbours found by locality-sensitive hashing."""
    return _knn_predictions(_health(spark, data_dir), KNN_K, _knn_hashed)


def _assembled(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=HEALTH_MEASURES, outputCol="features").transform(df)


def _fit_linear(train: DataFrame):
    from pyspark.ml.regression import LinearRegression

    return LinearRegression(featuresCol="features", labelCol=TARGET, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, standardization=False, solver="normal").fit(train)


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares with intercept: coefficients and the test RMSE."""
    health = _assembled(_health(spark, data_dir))
    model = _fit_linear(health.where(F.col("split") == "train"))
    test_rmse = (model.transform(health.where(F.col("split") == "test"))
                 .agg(L.rmse(F.col(TARGET), F.col("prediction"))).first()[0])
    terms = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(HEALTH_MEASURES, model.coefficients.toArray())]
    return spark.createDataFrame([(t, c, test_rmse) for t, c in terms],
                                 "term string, coefficient double, test_rmse double")


def _tree_model(kind: str, depth: int | None = None):
    from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor

    args = {"featuresCol": "features", "labelCol": TARGET, "seed": MODEL_SEED}
    if depth is not None:
        args["maxDepth"] = depth
    return {"tree": DecisionTreeRegressor, "forest": RandomForestRegressor, "gbt": GBTRegressor}[kind](**args)


def _test_rmse(pred: DataFrame) -> float:
    return pred.agg(L.rmse(F.col(TARGET), F.col("prediction"))).first()[0]


def life_expectancy_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of six regressors with default settings; a failing model reports its error."""
    health = _assembled(_health(spark, data_dir))
    train = health.where(F.col("split") == "train").persist()
    test = health.where(F.col("split") == "test").persist()

    def knn():
        pred = _knn_predictions(health, KNN_K)
        return pred.agg(L.rmse(F.col("actual"), F.col("prediction"))).first()[0]

    def linear():
        return _test_rmse(_fit_linear(train).transform(test))

    def trees(kind):
        return lambda: _test_rmse(_tree_model(kind).fit(train).transform(test))

    def adaboost():
        models, alphas = L.fit_adaboost_r2(train, "features", TARGET, seed=MODEL_SEED)
        pred = L.predict_adaboost(test, models, alphas, "features", ["country", "year"])
        return _test_rmse(pred.join(test.select("country", "year", TARGET), ["country", "year"]))

    rows = []
    for name, fit in [("knn", knn), ("linear", linear), ("tree", trees("tree")), ("adaboost", adaboost),
                      ("forest", trees("forest")), ("gbt", trees("gbt"))]:
        try:
            rows.append((name, float(fit()), None))
        except Exception as err:  # one model's failure must not stop the others
            rows.append((name, None, f"{type(err).__name__}: {err}\n{traceback.format_exc(limit=3)}"))
    return spark.createDataFrame(rows, "model string, test_rmse double, error string")


def ensemble_regressors_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of tree, forest and boosted trees at depths 1, 2, 3 and 5."""
    health = _assembled(_health(spark, data_dir))
    train = health.where(F.col("split") == "train").persist()
    test = health.where(F.col("split") == "test").persist()
    rows = [(kind, depth, float(_test_rmse(_tree_model(kind, depth).fit(train).transform(test))))
            for kind in ("tree", "forest", "gbt") for depth in TREE_DEPTHS]
    return spark.createDataFrame(rows, "model string, max_depth int, test_rmse double")


def _train_folds(health: DataFrame) -> DataFrame:
    train = health.where(F.col("split") == "train")
    return L.contiguous_folds(train, ["h", "country", "year"], N_FOLDS).persist()


def _cv_rmse(folds: DataFrame, ks) -> DataFrame:
    """Per fold and k: RMSE over fitting rows (predicted from them, self included) and held-out rows."""
    key, every_fold = ["country", "year"], F.explode(F.sequence(F.lit(1), F.lit(N_FOLDS)))
    # each row meets each fold once; the model of a fold takes the nearest rows of all other folds
    parts = nearest_rows(folds.withColumn("part", every_fold), folds.withColumn("part", F.col("fold")), HEALTH_MEASURES, max(ks), key, key, TARGET, ["part"])
    met = parts.groupBy(*key).agg(F.collect_list(F.struct("part", "nearest")).alias("parts")).join(folds.select(*key, "fold", TARGET), key)
    others = F.filter("parts", lambda p: p["part"] != F.col("model_fold"))
    nearest = F.slice(F.array_sort(F.flatten(F.transform(others, lambda p: p["nearest"]))), 1, max(ks))
    models = met.withColumn("model_fold", every_fold).select("model_fold", "fold", TARGET, F.transform(nearest, lambda r: r["_target"]).alias("targets")).where("size(targets) > 0")
    held = F.col("fold") == F.col("model_fold")

    def errors(k: int) -> Column:
        first = F.slice("targets", 1, k)
        off = F.pow(F.col(TARGET) - F.aggregate(first, F.lit(0.0), lambda total, y: total + y) / F.size(first), 2)
        return F.struct(F.lit(k).cast("int").alias("k"), F.sqrt(F.avg(F.when(~held, off))).alias("train_rmse"), F.sqrt(F.avg(F.when(held, off))).alias("valid_rmse"))

    scored = models.groupBy(F.col("model_fold").alias("fold")).agg(F.array(*[errors(k) for k in ks]).alias("scores"))
    return scored.select("fold", F.explode("scores").alias("s")).select("s.k", "fold", "s.train_rmse", "s.valid_rmse")


def knn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold train and validation RMSE of nearest-neighbour regression for k = 1, 2, 3, 5."""
    return _cv_rmse(_train_folds(_health(spark, data_dir)), CV_KS)


def _cv_summary(cv: DataFrame) -> DataFrame:
    return cv.groupBy("k").agg(F.avg("train_rmse").alias("mean_train_rmse"),
                               F.avg("valid_rmse").alias("mean_valid_rmse"),
                               F.stddev_pop("valid_rmse").alias("std_valid_rmse"))


def knn_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean train and validation RMSE and validation spread per neighbour count."""
    return _cv_summary(knn_cross_validation(spark, data_dir))


def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick k by five-fold validation RMSE over the long grid, refit, and score the test rows."""
    health = _health(spark, data_dir)
    summary = _cv_summary(_cv_rmse(_train_folds(health), GRID_KS)).collect()
    best = min(summary, key=lambda r: (r["mean_valid_rmse"], r["k"]))
    pred = _knn_predictions(health, best["k"])
    test_rmse = pred.agg(L.rmse(F.col("actual"), F.col("prediction"))).first()[0]
    return spark.createDataFrame([(int(best["k"]), float(best["mean_valid_rmse"]), float(test_rmse))],
                                 "best_k int, mean_valid_rmse double, test_rmse double")


def tree_depth_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold train and validation RMSE of a regression tree at depths 1, 2, 3 and 5."""
    folds = _assembled(_train_folds(_health(spark, data_dir))).persist()
    rows = []
    for depth in TREE_DEPTHS:
        for fold in range(1, N_FOLDS + 1):
            fit = folds.where(F.col("fold") != fold)
            model = _tree_model("tree", depth).fit(fit)
            scored = model.transform(folds).agg(
                F.sqrt(F.avg(F.when(F.col("fold") != fold, F.pow(F.col(TARGET) - F.col("prediction"), 2)))),
                F.sqrt(F.avg(F.when(F.col("fold") == fold, F.pow(F.col(TARGET) - F.col("prediction"), 2))))).first()
            rows.append((depth, fold, float(scored[0]), float(scored[1])))
    return spark.createDataFrame(rows, "max_depth int, fold int, train_rmse double, valid_rmse double")


# --------------------------------------------------------------------------- the same results as DuckDB SQL

_NOTE_SPLIT = """(SELECT *, ('0x' || substr(md5('0:' || note_id), 1, 8))::BIGINT AS h,
    CASE WHEN ('0x' || substr(md5('0:' || note_id), 1, 8))::BIGINT < 0.8 * 4294967296 THEN 'train' ELSE 'test' END
    AS split FROM banknotes)"""

LOGISTIC_GRADIENT_AT_ZERO_SQL = """
SELECT idx::INTEGER AS idx, 2.0 / n * g AS gradient FROM (
  SELECT count(*) AS n, sum(0.5 - genuine) AS g0, sum(variance * (0.5 - genuine)) AS g1,
         sum(skewness * (0.5 - genuine)) AS g2, sum(curtosis * (0.5 - genuine)) AS g3,
         sum(entropy * (0.5 - genuine)) AS g4 FROM banknotes)
CROSS JOIN LATERAL (VALUES (0, g0), (1, g1), (2, g2), (3, g3), (4, g4)) v(idx, g)
"""

BANKNOTE_FEATURE_PAIRS_SQL = """
SELECT note_id, fx AS feature_x, fy AS feature_y, x, y, genuine FROM banknotes
CROSS JOIN LATERAL (VALUES ('variance', 'skewness', variance, skewness), ('variance', 'curtosis', variance, curtosis),
  ('variance', 'entropy', variance, entropy), ('skewness', 'curtosis', skewness, curtosis),
  ('skewness', 'entropy', skewness, entropy), ('curtosis', 'entropy', curtosis, entropy)) v(fx, fy, x, y)
"""

HEALTH_TRAIN_TEST_SPLIT_SQL = """
SELECT country, year, h, CASE WHEN h < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM (SELECT country, year, ('0x' || substr(md5('0:' || country || ':' || year), 1, 8))::BIGINT AS h
      FROM country_health)
"""

_M = HEALTH_MEASURES
_HEALTH = (f"(SELECT * FROM ({HEALTH_TRAIN_TEST_SPLIT_SQL}) s JOIN country_health USING (country, year) "
           f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in [*_M, TARGET])})")
_D2 = " + ".join(f"(q.{c}::DOUBLE - t.{c}::DOUBLE) * (q.{c}::DOUBLE - t.{c}::DOUBLE)" for c in _M)

KNN_REGRESS_SQL = f"""
WITH h AS {_HEALTH},
p AS (SELECT q.country, q.year, q.life_expectancy AS actual, t.life_expectancy AS tgt,
             row_number() OVER (PARTITION BY q.country, q.year ORDER BY {_D2}, t.country, t.year) AS rn
      FROM h q JOIN h t ON q.split = 'test' AND t.split = 'train')
SELECT country, year, actual, avg(tgt) FILTER (WHERE rn <= 5) AS prediction FROM p GROUP BY country, year, actual
"""


BOOST_SIZES, BOOST_RATES, BOOST_DEPTHS = (25, 50), (0.5, 1.0), (3, 5)


def adaboost_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold grid search of AdaBoost.R2 trees, refit of the best setting, and its test RMSE.

    All folds and settings are boosted together. A model of 25 trees is the first half of the one
    with 50, and the refits on all train rows (test rows held out, as fold 0) run along with the folds.
    """
    health = _health(spark, data_dir)
    columns = [*HEALTH_MEASURES, TARGET, "fold"]
    test = health.where(F.col("split") == "test").withColumn("fold", F.lit(0))
    rows = boosting.binned(_train_folds(health).select(columns).unionByName(test.select(columns)), HEALTH_MEASURES, TARGET, "fold").checkpoint()
    models = [boosting.Boosted(rate, depth, fold) for rate in BOOST_RATES for depth in BOOST_DEPTHS for fold in range(N_FOLDS + 1)]
    boosting.fit_boosted(rows, models, max(BOOST_SIZES))
    rmse = boosting.held_out_rmse(rows, models, BOOST_SIZES)
    valid, tested = {}, {}
    for (k, n), error in rmse.items():
        setting = (n, models[k].learning_rate, models[k].max_depth)
        if models[k].held_out:
            valid.setdefault(setting, []).append(error)
        else:
            tested[setting] = error
    mean, best = min((sum(errors) / len(errors), setting) for setting, errors in valid.items())
    return spark.createDataFrame([(*best, mean, tested.get(best))],
                                 "n_estimators int, learning_rate double, max_depth int, mean_valid_rmse double, "
                                 "test_rmse double")
