"""Product-catalogue preparation: eligibility, per-category sampling, splits and encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import below_fraction, seeded_hash
from quarry.operators.ordering import dense_ids, first_per_group

SAMPLE_SEED = 29
SAMPLE_SIZE = 100
SAMPLE_POOL = 1200
SAMPLE_CAP = 2001
SPLIT_SEED = 0
SPLIT_TRAIN, SPLIT_VALID = 0.6, 0.8


def is_eligible() -> Column:
    """A usable record: a title that is not null, not '' and free of 'getTime', and an image URL."""
    title = F.col("title")
    return (title.isNotNull() & (title != "") & ~title.contains("getTime")
            & F.col("image_url").isNotNull() & (F.size("image_url") > 0))


def eligible_records(records: DataFrame) -> DataFrame:
    return records.where(is_eligible())


def sample_positions(spark, seed: int = SAMPLE_SEED, n: int = SAMPLE_SIZE, pool: int = SAMPLE_POOL) -> DataFrame:
    """The ``n`` positions of ``0..pool-1`` with the smallest seeded hash (ties by position)."""
    grid = spark.range(pool).select(F.col("id").cast("int").alias("position"))
    return (grid.withColumn("_g", seeded_hash(seed, F.col("position")))
            .orderBy("_g", "position").limit(n).select("position"))


def sample_per_category(records: DataFrame, seed: int = SAMPLE_SEED, n: int = SAMPLE_SIZE,
                        pool: int = SAMPLE_POOL, cap: int = SAMPLE_CAP) -> DataFrame:
    """The same seeded positions from the eligible records of every category (by record_no)."""
    spark = records.sparkSession
    numbered = first_per_group(eligible_records(records), ["category"], ["record_no"], min(cap, pool))
    positions = sample_positions(spark, seed, n, pool)
    # the position table has exactly n rows
    return numbered.join(F.broadcast(positions), "position")


def split_records(records: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Train/valid/test by a seeded hash of ``record_no`` and dense ``row_id`` per split."""
    h = seeded_hash(seed, F.col("record_no"))
    split = (F.when(below_fraction(h, SPLIT_TRAIN), F.lit("train"))
             .when(below_fraction(h, SPLIT_VALID), F.lit("valid")).otherwise(F.lit("test")))
    with_split = eligible_records(records).withColumn("split", split)
    return dense_ids(with_split, ["record_no"], group=["split"], name="row_id")


def category_levels(records: DataFrame) -> DataFrame:
    """Distinct categories of the eligible records with their 0-based level in code-point order."""
    cats = eligible_records(records).select("category").distinct()
    return dense_ids(cats, ["category"], name="level")


def one_hot(df: DataFrame, levels: DataFrame, n_levels: int, column: str = "category",
            out: str = "category_vec") -> DataFrame:
    """Indicator vector of ``column`` over the fitted levels; unknown values give all zeros."""
    lv = levels.select(F.col("category").alias(column), F.col("level").alias("_level"))
    # one row per fitted level; the count is checked by the caller
    lv = F.broadcast(lv) if n_levels <= 100_000 else lv
    joined = df.join(lv, column, "left")
    vec = F.transform(F.sequence(F.lit(0), F.lit(n_levels - 1)),
                      lambda i: F.when(i == F.col("_level"), 1).otherwise(0)) if n_levels > 0 \
        else F.array().cast("array<int>")
    return joined.withColumn(out, vec.cast("array<int>")).drop("_level")


def caption_rows(records: DataFrame, min_entries: int = 5) -> DataFrame:
    """One row per non-null description entry of records with more than ``min_entries`` entries."""
    return (records.where(F.size("description") > min_entries)
            .select("record_no", "category", "file_name", F.posexplode("description").alias("pos", "caption"))
            .where(F.col("caption").isNotNull())
            .select("record_no", F.col("pos").cast("int"), "category", "caption", "file_name"))


def category_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(is_eligible()).alias("n_eligible"),
        F.count_distinct("product_id").alias("n_products"))


def image_index(records: DataFrame) -> DataFrame:
    """Category -> its distinct image file names, ascending; reduced to distinct pairs first."""
    pairs = records.where(F.col("file_name").isNotNull()).select("category", "file_name").distinct()
    return (pairs.groupBy("category").agg(F.sort_array(F.collect_list("file_name")).alias("files"))
            .withColumn("n_files", F.size("files")))
