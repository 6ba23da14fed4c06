"""Difficulty audit: rank examples by variance of gradients (VoG, Agarwal et al. 2022).

Rankings are per-group top-k windows (``row_number() <= k``), which Spark plans as a
``WindowGroupLimit`` before the shuffle, so a class holding a large share of all
examples only ships ``k`` rows per task to the final sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import dense_ids

STAGE_PERCENTS = (20, 40, 60, 80, 100)
TOP_K = 25


def stage_of(percent: int) -> int:
    """Training stage index of a percentage of training: 20 -> 0, ..., 100 -> 4."""
    if percent not in STAGE_PERCENTS:
        raise ValueError(f"percent must be one of {STAGE_PERCENTS}, got {percent!r}")
    return percent // 20 - 1


def select_stage(scores: DataFrame, percent: int) -> DataFrame:
    """Rows of one training stage with a score; exact repeats count once."""
    return scores.where((F.col("stage") == stage_of(percent)) & F.col("vog").isNotNull()).dropDuplicates()


def correct_in_class(scores: DataFrame, class_id: int | None = None) -> DataFrame:
    """Correctly predicted rows, optionally of one class only."""
    cond = F.col("pred") == F.col("label")
    if class_id is not None:
        cond = cond & (F.col("label") == class_id)
    return scores.where(cond)


def rank_extremes(scores: DataFrame, group: list[str], k: int = TOP_K,
                  keep: list[str] | None = None) -> DataFrame:
    """The ``k`` lowest and ``k`` highest ``vog`` rows per group.

    'low' breaks ties toward smaller ``example_id``, 'high' toward larger, which is the
    order a stable ascending sort and its reversal give.
    """
    keep = keep or []
    low_w = Window.partitionBy(*group).orderBy(F.col("vog").asc(), F.col("example_id").asc())
    high_w = Window.partitionBy(*group).orderBy(F.col("vog").desc(), F.col("example_id").desc())
    cols = [*group, "example_id", "vog", *keep]
    low = (scores.select(*cols, F.row_number().over(low_w).alias("rank"))
           .where(F.col("rank") <= k).withColumn("end", F.lit("low")))
    high = (scores.select(*cols, F.row_number().over(high_w).alias("rank"))
            .where(F.col("rank") <= k).withColumn("end", F.lit("high")))
    return low.unionByName(high).withColumn("rank", F.col("rank").cast("int"))


def attach_class_names(ranked: DataFrame, classes: DataFrame, label: str = "label") -> DataFrame:
    """Add ``class_id`` and ``class_name`` (null when the class list lacks it)."""
    names = classes.select("dataset", F.col("class_id"), "class_name").dropDuplicates(["dataset", "class_id"])
    return (ranked.withColumn("class_id", F.col(label))
            .join(names, ["dataset", "class_id"], "left"))


def resolve_class(classes: DataFrame, dataset: str, class_name: str) -> DataFrame:
    """The id of an exactly named class of a dataset (no row when the name is unknown)."""
    return (classes.where((F.col("dataset") == dataset) & (F.col("class_name") == class_name))
            .select("class_id").distinct())


def vog_scores(gradients: DataFrame) -> DataFrame:
    """Class-normalised VoG from per-checkpoint input gradients.

    Per example and gradient position, the population standard deviation over
    checkpoints; ``vog_raw`` averages these over positions; ``vog`` z-scores ``vog_raw``
    within ``(dataset, split, label)`` and is null when that spread is zero. Every step
    is an algebraic aggregate, so all of them are combined map-side before shuffling.
    """
    rows = gradients.where(F.col("gradient").isNotNull()).dropDuplicates()
    key = ["dataset", "split", "example_id"]
    per_example = rows.groupBy(*key).agg(
        F.min("label").alias("label"),
        F.count_distinct("checkpoint").cast("int").alias("n_checkpoints"))
    values = rows.select(*key, F.posexplode("gradient").alias("pos", "g"))
    spread = (values.groupBy(*key, "pos").agg(F.stddev_pop(F.col("g").cast("double")).alias("sd"))
              .groupBy(*key).agg(F.avg("sd").alias("vog_raw")))
    ex = per_example.join(spread, key)
    cls = ["dataset", "split", "label"]
    stats = ex.groupBy(*cls).agg(F.avg("vog_raw").alias("_mu"), F.stddev_pop("vog_raw").alias("_sd"))
    return (ex.join(stats, cls)
            .select(*key, "label", "n_checkpoints", "vog_raw",
                    F.when(F.col("_sd") != 0, (F.col("vog_raw") - F.col("_mu")) / F.col("_sd")).alias("vog")))


def error_by_score_group(scores: DataFrame, group: list[str], n_groups: int = 10, name: str = "decile") -> DataFrame:
    """Misclassification rate in ``n_groups`` equal parts of each group, from the lowest ``vog`` to the highest.

    Rows without a score are left out. Part sizes differ by at most one, larger parts first.
    A prediction or label that is missing counts as wrong.
    """
    used = scores.where(F.col("vog").isNotNull() & ~F.isnan("vog")).select(*group, "example_id", "vog", _right().alias("right"))
    placed = dense_ids(used, ["vog", "example_id", "right"], group, "place").checkpoint()
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    same_group = [F.col("p." + c).eqNullSafe(F.col("s." + c)) for c in group]
    placed = placed.alias("p").join(sizes.alias("s"), same_group).select("p.*", "n")
    small, larger = F.floor(F.col("n") / n_groups), F.col("n") % n_groups
    in_larger = larger * (small + 1)
    part = (F.when(F.col("place") < in_larger, F.floor(F.col("place") / (small + 1)))
            .otherwise(larger + F.floor((F.col("place") - in_larger) / F.greatest(small, F.lit(1)))))
    return (placed.groupBy(*group, (part + 1).cast("int").alias(name))
            .agg(F.count(F.lit(1)).alias("n_examples"), F.count_if(~F.col("right")).alias("n_wrong"),
                 F.avg((~F.col("right")).cast("int")).alias("error_rate"), F.min("vog").alias("min_vog"), F.max("vog").alias("max_vog")))


def learning_history(scores: DataFrame) -> DataFrame:
    """When each example is learned for good, and how often it is forgotten.

    ``learned_stage`` is the first stage from which on every prediction is right (null if the last
    one is wrong), ``n_forgotten`` counts right stages followed by a wrong one. Missing stages are
    skipped; a stage with several rows is right if all of them are.
    """
    example = ["dataset", "split", "example_id"]
    stages = scores.groupBy(*example, "stage").agg(F.bool_and(_right()).alias("right"))
    history = stages.groupBy(*example).agg(F.sort_array(F.collect_list(F.struct("stage", "right"))).alias("h"))
    wrong = F.filter("h", lambda s: ~s["right"])
    last_wrong = F.array_max(F.transform(wrong, lambda s: s["stage"]))
    after = F.filter("h", lambda s: last_wrong.isNull() | (s["stage"] > last_wrong))
    forgotten = F.filter("h", lambda s, i: s["right"] & ~F.coalesce(F.get("h", i + 1)["right"], F.lit(True)))
    return history.select(*example, F.size("h").alias("n_stages"), (F.size("h") - F.size(wrong)).alias("n_right"),
                          F.get(after, F.lit(0))["stage"].alias("learned_stage"), F.size(forgotten).alias("n_forgotten"))


def _right() -> Column:
    return F.coalesce(F.col("pred") == F.col("label"), F.lit(False))
