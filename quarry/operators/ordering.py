"""Order-sensitive operators that stay distributed.

``dense_ids`` numbers rows 0, 1, 2... within groups in a given order without a window
over a whole group: rows are range-partitioned on ``(group, order)`` (balanced by
sampling), numbered inside each range, and shifted by the counts of the earlier ranges.
Only the small table of per-range counts is ever ordered as a whole.

``first_per_group`` keeps the first ``n`` rows of each group. It trims every salted
slice of a group to ``n`` rows before the final per-group window, so a group holding a
third of all rows is cut down in many tasks instead of sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

SALT_BUCKETS = 64


def dense_ids(df: DataFrame, order_by: list[str], group: list[str] | None = None,
              name: str = "row_id", start: int = 0, n_ranges: int | None = None) -> DataFrame:
    """Add ``name``: consecutive ids from ``start`` within each group, in ``order_by`` order.

    ``order_by`` must be a total order within each group (ties get arbitrary ids).
    """
    group = group or []
    keys = [*group, *order_by]
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    # stored once: counts and numbers must see the same ranges, and sampling may draw them differently each time
    ranged = df.repartitionByRange(n_ranges, *keys).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_range", *group).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_range")
    offsets = counts.select("_range", *group,
                            F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                       F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range", *group).orderBy(*order_by)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("_range", *group)]
    joined = numbered.alias("l").join(offsets.alias("r"), same).select("l.*", "_offset")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local") - 1 + start).cast("long")).drop(
        "_range", "_local", "_offset")


def first_per_group(df: DataFrame, group: list[str], order_by: list[Column | str], n: int,
                    name: str = "position", salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Rows numbered 0..n-1 within each group by ``order_by``; later rows are dropped.

    ``order_by`` must be a total order within each group.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    salted = df.withColumn("_salt", F.abs(F.xxhash64(*[F.col(c) if isinstance(c, str) else c
                                                       for c in order_by])) % salt_buckets)
    trimmed = (salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
               .where(F.col("_r") <= n).drop("_r", "_salt"))
    ranked = trimmed.withColumn(name, (F.row_number().over(Window.partitionBy(*group).orderBy(*order)) - 1)
                                .cast("int"))
    return ranked.where(F.col(name) < n)
