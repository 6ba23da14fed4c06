import numpy as np
from pyspark.sql import functions as F

from quarry.operators import boosting as B


def table(spark, n=300):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 3))
    y = np.where(x[:, 0] > 0, 5.0, 0.0) + 2 * x[:, 1] + rng.normal(scale=0.3, size=n)
    return spark.createDataFrame([(*map(float, r), float(t), k % 4) for k, (r, t) in enumerate(zip(x, y))], "a double, b double, c double, y double, fold int")


def test_first_tree_splits_where_error_falls_most(spark):
    rows = B.binned(table(spark), ["a", "b", "c"], "y", "fold").checkpoint()
    models = [B.Boosted(1.0, 1, 1)]
    B.fit_boosted(rows, models, 1)
    data = rows.where("fold > 1").toPandas()
    bins, y = np.stack(data["bins"]), data["label"].to_numpy()
    error = {(f, c): sum(((part - part.mean()) ** 2).sum() for part in (y[bins[:, f] <= c], y[bins[:, f] > c]))
             for f in range(3) for c in range(bins[:, f].max())}
    tree = models[0].trees[0]
    assert (tree.feature[1], tree.cut[1]) == min(error, key=error.get)
    assert np.allclose(tree.value[2], y[bins[:, tree.feature[1]] <= tree.cut[1]].mean())


def test_models_grown_together_equal_models_grown_alone(spark):
    rows = B.binned(table(spark), ["a", "b", "c"], "y", "fold").checkpoint()
    settings = [(1.0, 2, 0), (0.5, 3, 2)]
    together = [B.Boosted(*s) for s in settings]
    B.fit_boosted(rows, together, 3)
    for k, setting in enumerate(settings):
        alone = [B.Boosted(*setting)]
        B.fit_boosted(rows, alone, 3)
        assert np.allclose(alone[0].votes, together[k].votes)
        assert np.isclose(B.held_out_rmse(rows, alone, [3])[0, 3], B.held_out_rmse(rows, together, [3])[k, 3])  # sums in another order


def plain_tree(bins, y, w, depth):
    """Weighted regression tree by trying every cut; returns a function from bins to predictions."""
    mean, best = np.average(y, weights=w), None
    for f in range(bins.shape[1]) if depth else ():
        for c in np.unique(bins[:, f])[:-1]:
            low = bins[:, f] <= c
            error = sum((w[m] * (y[m] - np.average(y[m], weights=w[m])) ** 2).sum() for m in (low, ~low))
            if best is None or error < best[0] - 1e-12:
                best = (error, f, c, low)
    if best is None:
        return lambda x: np.full(len(x), mean)
    _, f, c, low = best
    left, right = (plain_tree(bins[m], y[m], w[m], depth - 1) for m in (low, ~low))
    return lambda x: np.where(x[:, f] <= c, left(x), right(x))


def test_boosting_matches_plain_version(spark):
    rows = B.binned(table(spark), ["a", "b", "c"], "y", "fold").checkpoint()
    models = [B.Boosted(0.5, 2, 0)]
    B.fit_boosted(rows, models, 4)
    data = rows.where("fold > 0").toPandas()
    bins, y = np.stack(data["bins"]), data["label"].to_numpy()
    w, votes = np.ones(len(y)), []
    for _ in range(4):
        error = np.abs(plain_tree(bins, y, w, 2)(bins) - y)
        error /= error.max()
        loss = (w * error).sum() / w.sum()
        votes.append(0.5 * np.log((1 - loss) / loss))
        w = w * (loss / (1 - loss)) ** (0.5 * (1 - error))
    assert np.allclose(models[0].votes, votes)


def test_constant_target_ends_after_one_tree(spark):
    rows = B.binned(table(spark, 20).withColumn("y", F.lit(3.0)), ["a", "b"], "y", "fold").checkpoint()
    models = [B.Boosted(1.0, 3, 0)]
    B.fit_boosted(rows, models, 5)
    assert len(models[0].trees) == 1 and B.held_out_rmse(rows, models, [5]) == {(0, 5): 0.0}
