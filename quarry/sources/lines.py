"""Lines of large text files with their exact positions, read by many tasks.

Spark splits a file into blocks and reads each block's lines in order. Counting the lines of
each block and adding the counts of the earlier blocks gives every line its number, so no file
passes through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as they stand: ``file``, ``block`` (where in the file its block starts), ``at`` (ascending within a block), ``line``.

    Only a line feed ends a line; one at the end of a file starts no further line. Blank lines
    are lines. A byte order mark at the start of a file is left out.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))


def before(sums: DataFrame, name: str, per_file: bool) -> DataFrame:
    """``sums`` (one row per block) with its column ``name`` replaced by the total of the earlier blocks."""
    order = Window.partitionBy("file").orderBy("block") if per_file else Window.orderBy("file", "block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn(name, F.coalesce(F.sum(name).over(earlier), F.lit(0)))


def numbered_lines(spark: SparkSession, path: str, per_file: bool = False) -> DataFrame:
    """(``file``, ``line_no``, ``line``): lines counted from 1, on from file to file in path order or anew in each file."""
    lines = read_lines(spark, path)
    # a block's lines have consecutive positions, whatever other blocks the same task reads
    blocks = lines.groupBy("file", "block").agg(F.min("at").alias("first"), F.count("*").alias("lines_before"))
    return (lines.join(before(blocks, "lines_before", per_file), ["file", "block"])
            .select("file", (F.col("lines_before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line"))
