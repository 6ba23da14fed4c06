"""AdaBoost.R2 regression trees (Drucker 1997), many models at a time.

Grid search fits the same rows again and again: once for every setting and fold. Here all these
models grow together. One pass over the rows sums the histograms of one tree level for every
model, so the number of Spark jobs depends on rounds and depth, not on the number of models.
Sample weights of all models are one array column, stored anew after each round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fine bins, since later trees have to separate rows close to each other.
BINS = 128


class Tree:
    """A regression tree over binned features. Node 1 is the root; node n has the children 2n and 2n + 1."""

    def __init__(self, max_depth: int) -> None:
        self.feature = np.full(2 << max_depth, -1)
        self.cut = np.zeros(2 << max_depth, int)
        self.value = np.zeros(2 << max_depth)

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        node, rows = np.ones(len(bins), int), np.arange(len(bins))
        while (inner := self.feature[node] >= 0).any():
            node = np.where(inner, 2 * node + (bins[rows, self.feature[node]] > self.cut[node]), node)
        return node

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value[self.nodes(bins)]


@dataclass
class Boosted:
    """One model: its setting, the fold it does not see, and its trees with their say in the vote."""

    learning_rate: float
    max_depth: int
    held_out: int
    trees: list[Tree] = field(default_factory=list)
    votes: list[float] = field(default_factory=list)
    finished: bool = False

    def predict(self, bins: np.ndarray, n_trees: int) -> np.ndarray:
        """Weighted median of the first ``n_trees`` trees."""
        votes = np.array(self.votes[:n_trees])
        found = np.column_stack([tree.predict(bins) for tree in self.trees[:n_trees]])
        order = np.argsort(found, axis=1, kind="stable")
        middle = (np.cumsum(votes[order], axis=1) >= votes.sum() / 2).argmax(axis=1)
        return found[np.arange(len(bins)), order[np.arange(len(bins)), middle]]


def binned(rows: DataFrame, features: Sequence[str], label: str, fold: str, test_fold: int = 0) -> DataFrame:
    """(``bins``, ``label``, ``fold``): features as bin numbers.

    Bins end near the quantiles of the rows outside ``test_fold``, half way to the next value.
    """
    shares = [k / (8 * BINS) for k in range(8 * BINS + 1)]
    cuts = []
    for values in rows.where(F.col(fold) != test_fold).approxQuantile(list(features), shares, 0.001):
        known = np.unique(values)
        after = np.searchsorted(known, np.unique(values[8:-1:8]), side="right")
        after = after[after < len(known)]
        cuts.append((known[after - 1] + known[after]) / 2)
    number = lambda name, at: F.size(F.filter(F.array(*[F.lit(float(c)) for c in at]), lambda c: c < F.col(name).cast("double")))
    return rows.select(F.array(*[number(name, at) for name, at in zip(features, cuts)]).alias("bins"),
                       F.col(label).cast("double").alias("label"), F.col(fold).cast("int").alias("fold"))


def _columns(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.stack(batch["bins"]), batch["label"].to_numpy(), np.stack(batch["weights"])


def _grow(rows: DataFrame, models: list[Boosted], trees: list[Tree], level: int, n_features: int) -> None:
    """Split the nodes of one level in all trees, each where the squared error falls most."""
    first, size = 1 << level, n_features * BINS
    growing = [k for k, m in enumerate(models) if not m.finished and level < m.max_depth]

    def histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {k: np.zeros((2, first * size)) for k in growing}
        for batch in batches:
            if not len(batch):
                continue
            bins, label, weights = _columns(batch)
            place = np.arange(n_features) * BINS + bins
            for k in growing:
                node, weight = trees[k].nodes(bins) - first, weights[:, k]
                here = (node >= 0) & (weight > 0)
                cells = (node[here, None] * size + place[here]).ravel()
                for total, value in zip(sums[k], (weight, weight * label)):
                    total += np.bincount(cells, np.repeat(value[here], n_features), first * size)
        found = [(k, n, both[:, n].ravel()) for k, total in sums.items() for both in [total.reshape(2, first, size)]
                 for n in np.flatnonzero(both[0].any(axis=1))]
        yield pd.DataFrame(found, columns=["model", "node", "sums"])

    def best_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for k, n, part in zip(batch["model"], batch["node"], batch["sums"]):
                sums[k, n] = sums.get((k, n), 0.0) + part
        if not sums:
            return
        weight, value = np.stack(list(sums.values())).reshape(len(sums), 2, n_features, BINS).cumsum(axis=3).transpose(1, 0, 2, 3)
        whole, whole_value = weight[..., -1:], value[..., -1:]
        right, right_value = whole - weight, whole_value - value
        real = (weight > 1e-12 * whole) & (right > 1e-12 * whole)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(real, value**2 / weight + right_value**2 / right - whole_value**2 / whole, 0.0).reshape(len(sums), -1)
            best, rows = gain.argmax(axis=1), np.arange(len(sums))
            at = lambda x, y: (np.broadcast_to(x, real.shape).reshape(len(sums), -1) / np.broadcast_to(y, real.shape).reshape(len(sums), -1))[rows, best]
            out = {"feature": np.where(gain[rows, best] > 1e-9 * whole[:, 0, 0], best // BINS, -1), "cut": best % BINS,
                   "mean": at(whole_value, whole), "low": at(value, weight), "high": at(right_value, right)}
        keys = pd.DataFrame(list(sums), columns=["model", "node"])
        yield pd.concat([keys, pd.DataFrame(out)], axis=1)

    splits = (rows.mapInPandas(histograms, "model int, node int, sums array<double>").repartition("model", "node")
              .mapInPandas(best_splits, "model int, node int, feature int, cut int, mean double, low double, high double"))
    for s in splits.collect():  # at most one row per model and node of the level
        tree, node = trees[s["model"]], s["node"] + first
        tree.value[node] = s["mean"]
        if s["feature"] >= 0:
            tree.feature[node], tree.cut[node] = s["feature"], s["cut"]
            tree.value[2 * node], tree.value[2 * node + 1] = s["low"], s["high"]


def fit_boosted(rows: DataFrame, models: list[Boosted], rounds: int, test_fold: int = 0) -> None:
    """Fit all ``models`` to ``rows`` (see :func:`binned`), each without its held-out fold and the test fold.

    A model ends early as the method says: when a tree fits exactly or has an average loss of a half or more.
    """
    n_features = len(rows.first()["bins"])
    weights = F.array(*[F.when(F.col("fold").isin(test_fold, m.held_out), 0.0).otherwise(1.0) for m in models])
    state = rows.withColumn("weights", weights).hint("rebalance").checkpoint()
    schema = state.schema
    for _ in range(rounds):
        active = [k for k, m in enumerate(models) if not m.finished]
        if not active:
            break
        trees = [Tree(m.max_depth) for m in models]
        for level in range(max(models[k].max_depth for k in active)):
            _grow(state, models, trees, level, n_features)

        def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    bins, label, weight = _columns(batch)
                    error = np.column_stack([np.abs(trees[k].predict(bins) - label) for k in active])
                    weight = weight[:, active]
                    yield pd.DataFrame({"model": active, "largest": np.where(weight > 0, error, 0).max(axis=0),
                                        "weight": weight.sum(axis=0), "loss": (weight * error).sum(axis=0)})

        sums = state.mapInPandas(losses, "model int, largest double, weight double, loss double").groupBy("model").agg(
            F.max("largest").alias("largest"), F.sum("weight").alias("weight"), F.sum("loss").alias("loss"))
        change = {}
        for s in sums.collect():  # one row per model
            model, exact = models[s["model"]], s["largest"] <= 1e-12
            loss = 0.0 if exact else s["loss"] / (s["largest"] * s["weight"])
            if loss >= 0.5 and model.trees:
                model.finished = True
                continue
            model.trees.append(trees[s["model"]])
            model.finished = exact or loss >= 0.5
            model.votes.append(1.0 if model.finished else model.learning_rate * math.log((1 - loss) / loss))
            if not model.finished:
                change[s["model"]] = (loss / (1 - loss), s["largest"], s["weight"])

        def reweigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    bins, label, weight = _columns(batch)
                    for k, (beta, largest, total) in change.items():
                        error = np.abs(trees[k].predict(bins) - label) / largest
                        weight[:, k] *= beta ** (models[k].learning_rate * (1 - error)) / total
                    yield batch.assign(weights=list(weight))

        state = state.mapInPandas(reweigh, schema).checkpoint()


def held_out_rmse(rows: DataFrame, models: list[Boosted], sizes: Sequence[int]) -> dict[tuple[int, int], float]:
    """Root mean squared error of every model on its held-out fold, by (model position, number of trees)."""
    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, model in enumerate(models):
                part = batch[batch["fold"] == model.held_out]
                if len(part):
                    bins = np.stack(part["bins"])
                    squares = [((model.predict(bins, n) - part["label"]) ** 2).sum() for n in sizes]
                    yield pd.DataFrame({"model": k, "n_trees": list(sizes), "squares": squares, "n": len(part)})

    sums = rows.mapInPandas(errors, "model int, n_trees int, squares double, n long").groupBy("model", "n_trees").agg(
        F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"))
    return {(r["model"], r["n_trees"]): r["rmse"] for r in sums.collect()}
