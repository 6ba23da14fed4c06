"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue in a shuffled order and may pass up to ``max_repeats`` times.
A document's virtual finish time is the number of words its source has sent when the
document is through, divided by the source's weight; it counts as through at its middle, so
that a source ends half a document off its share at most. Taking documents in order of finish time until the
budget is spent gives each source its weighted share; a source that has sent all its
repeats leaves the rest to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.corpus import read, stored, text_key, word_count

#: Finish times are first summed in this many ranges; only the range where the budget ends is sorted.
RANGES = 1 << 14
#: About so many documents of one source are numbered together in one task.
SLICE_ROWS = 50_000


def source_targets(sizes: DataFrame, max_repeats: int = 3, cycle: int = 3) -> DataFrame:
    """Weight, word target and last finish time of every source.

    ``sizes`` has one row per source: ``source``, ``source_size``. In code-point order (null
    last) the sources weigh 1, 2, ..., ``cycle``, repeating. They share all words by weight;
    no target exceeds ``max_repeats`` times its source's size, and what is cut off is shared
    again among the rest. One row per source: the table of sources fits one task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weighted = sizes.select("source", "source_size",
                            ((F.row_number().over(by_name) - 1) % cycle + 1).cast("double").alias("weight"))
    # sources fill up in the order of limit / weight; before each, the earlier ones are full
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(max_repeats))
    levels = weighted.select(
        "*", limit.alias("limit"), F.sum("source_size").over(everything).alias("budget"),
        F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("full"),
        F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("open_weight"),
    ).withColumn("level", (F.col("budget") - F.col("full")) / F.col("open_weight"))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return levels.select(
        "source", "source_size", "weight", "budget",
        F.least(F.col("weight") * F.coalesce(level, F.lit(0.0)), F.col("limit")).alias("target"))


def fair_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (md5 of the text), ``source``,
    ``size`` (words; null text: 0), ``source_size``, ``target`` and ``copies`` (0 to ``max_repeats``).

    The order within a source is a hash of id and text, so reruns agree; equal rows are
    interchangeable. Null sources form one source of their own. Documents without words are
    never taken. An empty table gives an empty result. Other columns are ignored.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
        F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("place")), "mix-sizes")
    slices = max(1, rows.count() // SLICE_ROWS)
    # places are spread evenly over all longs: slice k holds the k-th range of them
    piece = F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * slices).alias("piece")
    rows = rows.select("*", piece)

    pieces = rows.groupBy("source", "piece").agg(F.sum("size").alias("piece_size"))
    sources = source_targets(pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size")), max_repeats)
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("source", "piece", F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)).alias("before"))
    starts = offsets.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    within = Window.partitionBy("source", "piece").orderBy("place", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, 0)
    queued = rows.select("*", F.sum("size").over(within).alias("sent")).alias("q").join(
        starts.alias("s"), F.col("q.source").eqNullSafe(F.col("s.source")) & (F.col("q.piece") == F.col("s.piece")))
    queued = stored(queued.select("q.doc_id", "q.text_key", "q.source", "q.size", "s.source_size", "s.weight", "s.target",
                                  "s.budget", (F.col("q.sent") + F.col("s.before") - F.col("q.size") / 2).alias("sent")), "mix-queue")
    cut = last_finish_time(queued, max_repeats)
    taken = sum((F.when((F.col("size") > 0) & (finish(k) <= F.lit(cut)), 1).otherwise(0) for k in range(max_repeats)), F.lit(0))
    return queued.select("doc_id", "text_key", "source", "size", "source_size", "target", taken.cast("int").alias("copies"))


def finish(repeat: int | Column) -> Column:
    """Virtual finish time of a document's pass number ``repeat`` (from 0)."""
    return (F.col("source_size") * F.lit(repeat) + F.col("sent")).cast("double") / F.col("weight")


def last_finish_time(queued: DataFrame, max_repeats: int) -> float:
    """Finish time of the last pass that the word budget covers (-1 when nothing is taken).

    The passes are ordered globally in two steps: words are summed per range of finish times,
    then the passes of the one range in which the budget ends are sorted.
    """
    passes = queued.where("size > 0").select(
        "size", "budget", F.explode(F.array(*[finish(k) for k in range(max_repeats)])).alias("time"))
    ends = passes.agg(F.max("time").alias("last"), F.max("budget").alias("budget")).first()
    if ends["last"] is None:
        return -1.0
    passes = passes.withColumn("range", F.floor(F.col("time") / F.lit(ends["last"]) * RANGES))
    sums = passes.groupBy("range").agg(F.sum("size").alias("words"))
    running = sums.select("range", "words", F.sum("words").over(Window.orderBy("range")).alias("upto"))
    crossing = running.where(F.col("upto") > ends["budget"]).orderBy("range").first()
    if crossing is None:
        return float(ends["last"])
    before = crossing["upto"] - crossing["words"]
    times = passes.where(F.col("range") == crossing["range"]).groupBy("time").agg(F.sum("size").alias("words"))
    inside = times.select("time", F.sum("words").over(Window.orderBy("time")).alias("upto"))
    fits = inside.where(F.col("upto") + before <= ends["budget"]).agg(F.max("time")).first()[0]
    if fits is not None:
        return float(fits)
    below = passes.where(F.col("range") < crossing["range"]).agg(F.max("time")).first()[0]
    return -1.0 if below is None else float(below)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table mixed: per document its size and the words that the mix takes of it."""
    mixed = fair_mix(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
