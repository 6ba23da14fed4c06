"""Tabular learning on DataFrames: seeded splits, full-batch logistic descent, metrics,
exact and approximate nearest-neighbour regression, contiguous folds and AdaBoost.R2.

Only model parameters (a handful of doubles) ever reach the driver; every pass over
the rows is a distributed aggregation or join.
"""

from __future__ import annotations

import math
import operator
import random
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import below_fraction, seeded_hash
from quarry.operators.neighbours import nearest_rows
from quarry.operators.ordering import dense_ids
from quarry.session import conf_overrides

#: Quantile cuts along one random direction of the hashed neighbour search at most.
MAX_CUTS = 1000


# ----------------------------------------------------------------------------- splits and profiles

def hash_split(df: DataFrame, parts: Sequence, train_fraction: float = 0.8, seed: int = 0,
               names=("train", "test")) -> DataFrame:
    """Add ``h`` (seeded md5 of the key parts) and ``split``: train below the fraction, else test."""
    h = seeded_hash(seed, *parts)
    return (df.withColumn("h", h)
            .withColumn("split", F.when(below_fraction(F.col("h"), train_fraction), F.lit(names[0]))
                        .otherwise(F.lit(names[1]))))


def profile(df: DataFrame) -> DataFrame:
    """Per column: its simple type name, its non-null count and the table's row count (one pass)."""
    counts = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(c) for c in df.columns])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = counts.select("__n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"`{c}`").cast("long").alias("non_null")) for c in df.columns])).alias("s"))
    return stacked.select("s.column_name", "s.data_type", "s.non_null", F.col("__n").cast("long").alias("n_rows"))


def feature_pairs(df: DataFrame, key: str, features: Sequence[str], label: str) -> DataFrame:
    """One row per input row and feature pair (a before b): names, values and the label."""
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    structs = [F.struct(F.lit(a).alias("feature_x"), F.lit(b).alias("feature_y"),
                        F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")) for a, b in pairs]
    return df.select(key, label, F.inline(F.array(*structs))).select(key, "feature_x", "feature_y", "x", "y", label)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Median of the present values (neither null nor NaN) of each column; columns without any are left out.

    The values are numbered in order over many tasks, so no column is sorted in one.
    """
    value = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), value(c).alias("value")) for c in columns]))).where("value is not null")
    numbered = dense_ids(values, ["value"], ["name"], name="place")
    middle = numbered.join(values.groupBy("name").agg(F.count("*").alias("n")), "name").where("place = (n - 1) div 2 or place = n div 2")
    return {r["name"]: r["median"] for r in middle.groupBy("name").agg(F.avg("value").alias("median")).collect()}


def prepared_features(df: DataFrame, train: Column, columns: Sequence[str]) -> list[Column]:
    """``columns`` with missing values filled by the median and put on one scale (mean 0, deviation 1), as learned from the ``train`` rows.

    A column without present train values is filled with 0; one with a single filled value becomes 0.
    """
    learned = df.where(train)
    medians = exact_medians(learned, columns)
    filled = {c: F.coalesce(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), F.lit(float(medians.get(c, 0.0)))) for c in columns}
    stats = learned.agg(*[f(x).alias(f"{name}_{c}") for c, x in filled.items() for name, f in (("m", F.avg), ("s", F.stddev_pop), ("lo", F.min), ("hi", F.max))]).first()
    flat = lambda c: stats[f"lo_{c}"] is None or stats[f"lo_{c}"] == stats[f"hi_{c}"]
    return [F.lit(0.0) if flat(c) else (x - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"]) for c, x in filled.items()]


# ----------------------------------------------------------------------------- logistic regression

def _design(features: Sequence[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(c).cast("double") for c in features]


def logit(weights: Sequence[float], features: Sequence[str]) -> Column:
    x = _design(features)
    z = F.lit(float(weights[0])) * x[0]
    for w, c in zip(weights[1:], x[1:]):
        z = z + F.lit(float(w)) * c
    return z


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def logistic_gradient(df: DataFrame, weights: Sequence[float], features: Sequence[str], label: str,
                      factor: float = 2.0) -> list[float]:
    """``factor / n * X^T (sigmoid(Xw) - y)`` in one aggregation; the bias column comes first."""
    x = _design(features)
    r = sigmoid(logit(weights, features)) - F.col(label).cast("double")
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.sum(r * xi).alias(f"g{i}") for i, xi in enumerate(x)]).first()
    n = row["n"]
    if n == 0:
        return [0.0] * len(x)
    return [factor / n * row[f"g{i}"] for i in range(len(x))]


def gradient_table(df: DataFrame, weights: Sequence[float], features: Sequence[str], label: str,
                   factor: float = 2.0) -> DataFrame:
    """The gradient as a table ``idx, gradient`` without collecting anything."""
    x = _design(features)
    r = sigmoid(logit(weights, features)) - F.col(label).cast("double")
    agg = df.agg(F.count(F.lit(1)).alias("n"), *[F.sum(r * xi).alias(f"g{i}") for i, xi in enumerate(x)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), (F.lit(factor) / F.col("n") * F.col(f"g{i}")).alias("gradient"))
        for i in range(len(x))])).alias("s")).select("s.idx", "s.gradient")


def fit_logistic_gd(df: DataFrame, features: Sequence[str], label: str, lr: float = 0.001,
                    num_iter: int = 100, theta0: Sequence[float] | None = None) -> list[float]:
    """Full-batch gradient descent from ``theta0`` (zeros by default), no penalty or early stop.

    Each step is one distributed aggregation over the cached rows; only the weights
    return to the driver. A global aggregate gains nothing from adaptive re-planning,
    so it is switched off for the loop, which halves the fixed cost of each step.
    """
    rows = df.select(*features, label).persist()
    w = list(theta0) if theta0 is not None else [0.0] * (len(features) + 1)
    with conf_overrides(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        for _ in range(num_iter):
            g = logistic_gradient(rows, w, features, label)
            w = [wi - lr * gi for wi, gi in zip(w, g)]
    rows.unpersist()
    return w


def log_loss(logit: Column, label: Column) -> Column:
    """Per-row binary cross-entropy ``-(y ln s + (1 - y) ln(1 - s))`` of the score ``s = 1 / (1 + exp(-logit))``.

    Written in terms of the logit, it stays finite where the score rounds to 0 or 1.
    """
    return F.greatest(logit, F.lit(0.0)) - label.cast("double") * logit + F.log1p(F.exp(-F.abs(logit)))


def binary_f1(pred: Column, label: Column) -> Column:
    """Aggregate: F1 of class 1, ``2tp / (2tp + fp + fn)``, 0 when undefined."""
    tp = F.count_if((pred == 1) & (label == 1))
    fp = F.count_if((pred == 1) & (label == 0))
    fn = F.count_if((pred == 0) & (label == 1))
    return F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn).cast("double"), F.lit(0.0))


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate: root mean squared error."""
    return F.sqrt(F.avg(F.pow(actual - predicted, 2)))


# ----------------------------------------------------------------------------- nearest neighbours

def knn_neighbours(queries: DataFrame, train: DataFrame, features: Sequence[str], k: int,
                   qkey: Sequence[str], tkey: Sequence[str], target: str, group: Sequence[str] = ()) -> DataFrame:
    """The ``k`` nearest training rows of every query (Euclidean, ties by ``tkey``), per ``group``.

    Returns ``*group, *qkey, rank, <target>`` with ranks 1..k, or fewer if the group has fewer rows.
    """
    keys = [*group, *qkey]
    blocks = nearest_rows(queries, train, features, k, qkey, tkey, target, group)
    nearest = blocks.groupBy(*keys).agg(F.slice(F.array_sort(F.flatten(F.collect_list("nearest"))), 1, k).alias("nearest"))
    ranked = nearest.select(*keys, F.posexplode("nearest").alias("place", "row"))
    return ranked.select(*keys, (F.col("place") + 1).alias("rank"), F.col("row._target").alias(target))


def hashed_neighbours(queries: DataFrame, train: DataFrame, features: Sequence[str], k: int, qkey: Sequence[str],
                      tkey: Sequence[str], target: str, tables: int = 12, bucket_rows: int = 64, seed: int = 0) -> DataFrame:
    """Nearly always the ``k`` nearest training rows, by locality-sensitive hashing.

    Every table hashes rows by their places along a few random directions, cut at the training
    rows' quantiles, so that dense regions get narrow buckets and a bucket holds about
    ``bucket_rows`` rows however skewed the features are. Rows that share a bucket with a query
    in any table are compared by true distance (ties by ``tkey``). Queries that meet fewer than
    ``k`` rows are searched exactly, as are all queries of a small training set. Returns the
    columns of :func:`knn_neighbours`.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    exact = lambda some: knn_neighbours(some, train, features, k, qkey, tkey, target)
    cells = train.count() / bucket_rows
    if cells < 4:
        return exact(queries)
    width = max(2, next(p for p in range(2, 64) if cells ** (1 / p) <= MAX_CUTS))
    cuts = max(2, round(cells ** (1 / width)))
    rng = random.Random(seed)
    places = [f"_place_{i}" for i in range(tables * width)]

    def placed(df: DataFrame, *columns: str) -> DataFrame:
        rng.seed(seed)
        along = [reduce(operator.add, [F.lit(rng.gauss(0, 1)) * F.col(c).cast("double") for c in features]).alias(p) for p in places]
        return df.select(*dict.fromkeys(columns), *along)

    t = placed(train, *tkey, *features, target)
    t = t.groupBy(t.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies")).withColumn("_row", F.struct(F.col(target).alias("target"), F.col("_copies").alias("copies"))).checkpoint()
    buckets = QuantileDiscretizer(inputCols=places, outputCols=[p + "_cut" for p in places], numBuckets=cuts,
                                  relativeError=0.1 / cuts, handleInvalid="keep").fit(t)

    def hashed(df: DataFrame) -> DataFrame:
        of_table = [F.xxhash64(F.lit(i), *[F.col(p + "_cut") for p in places[i * width:(i + 1) * width]]) for i in range(tables)]
        return buckets.transform(df).withColumn("_bucket", F.explode(F.array(*of_table))).drop(*places, *[p + "_cut" for p in places])

    # only the nearest rows of each bucket leave it, since the nearest of all are among them
    met = nearest_rows(hashed(placed(queries, *qkey, *features)), hashed(t), features, k, qkey, tkey, "_row", ["_bucket"])
    nearest = met.groupBy(*qkey).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("nearest")))).alias("nearest"))
    targets = F.flatten(F.transform("nearest", lambda r: F.array_repeat(r["_target"]["target"], r["_target"]["copies"])))
    found = (nearest.select(*qkey, F.posexplode(F.slice(targets, 1, k)).alias("_place", target))
             .select(*qkey, (F.col("_place") + 1).alias("rank"), target).checkpoint())
    short = queries.join(found.where(F.col("rank") == k), list(qkey), "left_anti").checkpoint()
    if short.isEmpty():
        return found
    return found.join(short.select(*qkey).distinct(), list(qkey), "left_anti").unionByName(exact(short))


def predict_from_neighbours(neigh: DataFrame, keys: Sequence[str], target: str, ks: Sequence[int]) -> DataFrame:
    """Mean target of the first k neighbours for every k in ``ks`` (all found ones when fewer)."""
    aggs = [F.avg(F.when(F.col("rank") <= k, F.col(target))).alias(f"pred_{k}") for k in ks]
    return neigh.groupBy(*keys).agg(*aggs)


def contiguous_folds(df: DataFrame, order_by: Sequence[str], n_folds: int = 5, name: str = "fold") -> DataFrame:
    """Cut rows in ``order_by`` order into ``n_folds`` contiguous folds (1-based), larger folds first."""
    ranked = dense_ids(df, list(order_by), name="_r")
    n = ranked.count()
    base, extra = divmod(n, n_folds)
    big = extra * (base + 1)
    r = F.col("_r")
    fold = (F.when(r < big, (r / F.lit(base + 1)).cast("long") + 1)
            .otherwise(F.lit(extra + 1) + ((r - big) / F.lit(max(base, 1))).cast("long")))
    return ranked.withColumn(name, fold.cast("int")).drop("_r")


# ----------------------------------------------------------------------------- AdaBoost.R2

def fit_adaboost_r2(df: DataFrame, features_col: str, label: str, n_estimators: int = 50,
                    learning_rate: float = 1.0, max_depth: int = 3, seed: int = 0):
    """AdaBoost.R2 (Drucker 1997) over MLlib regression trees with linear loss.

    Sample weights are a column. Each round fits a weighted tree, then one aggregation
    gives the largest error D, the weight total and the weighted error sum, from which
    the average loss ``sum(w e) / (D sum(w))`` follows. Tree fits do not depend on the
    weights' scale, so weights are renormalised only every few rounds. Returns
    ``(trees, estimator_weights)``.
    """
    from pyspark.ml.regression import DecisionTreeRegressor

    data = df.select(features_col, label).withColumn("_w", F.lit(1.0)).checkpoint(eager=True)
    trees, alphas = [], []
    for m in range(n_estimators):
        model = DecisionTreeRegressor(featuresCol=features_col, labelCol=label, weightCol="_w",
                                      maxDepth=max_depth, seed=seed + m).fit(data)
        scored = model.transform(data).withColumn("_e", F.abs(F.col(label) - F.col("prediction")))
        stats = scored.agg(F.max("_e").alias("d"), F.sum("_w").alias("sw"),
                           F.sum(F.col("_w") * F.col("_e")).alias("swe")).first()
        if not stats["d"]:
            trees.append(model)
            alphas.append(1.0)
            break
        avg_loss = stats["swe"] / (stats["d"] * stats["sw"])
        if avg_loss >= 0.5:
            if not trees:
                trees.append(model)
                alphas.append(1.0)
            break
        beta = avg_loss / (1.0 - avg_loss)
        trees.append(model)
        if beta <= 0:
            alphas.append(1.0)
            break
        alphas.append(learning_rate * math.log(1.0 / beta))
        scale = 1.0 / stats["sw"] if m % 10 == 9 else 1.0
        data = (scored.withColumn("_w", F.col("_w") * F.lit(scale) * F.pow(
            F.lit(beta), F.lit(learning_rate) * (1 - F.col("_e") / F.lit(stats["d"]))))
            .select(features_col, label, "_w").checkpoint(eager=True))
    return trees, alphas


def predict_adaboost(df: DataFrame, trees, alphas, features_col: str, key: Sequence[str]) -> DataFrame:
    """Weighted median of the trees' predictions (estimator weights ``alphas``) per row.

    All trees are applied in one chain of narrow ``transform`` steps over the same rows.
    """
    scored = df.select(*key, features_col)
    for i, tree in enumerate(trees):
        scored = tree.copy().setPredictionCol(f"_p{i}").transform(scored)
    arr = F.array_sort(F.array(*[F.struct(F.col(f"_p{i}").alias("p"), F.lit(float(a)).alias("a"))
                                 for i, a in enumerate(alphas)]))
    total = float(sum(alphas))
    # the first prediction, in sorted order, whose cumulative weight reaches half the total
    cum = F.transform(arr, lambda s, i: F.struct(
        s["p"].alias("p"),
        F.aggregate(F.slice(arr, 1, i + 1), F.lit(0.0), lambda acc, x: acc + x["a"]).alias("c")))
    median = F.filter(cum, lambda s: s["c"] >= F.lit(0.5 * total))[0]["p"]
    return scored.select(*key, median.alias("prediction"))
