"""From raw documents to a training mix.

Five stages, each written as Parquet and read again by the next: rejected for quality, near
duplicates reduced to one document per group, documents that hold benchmark items removed,
secrets masked, and sources mixed to their target weights. All stages but the last keep the
columns of ``documents``. The documents need ``doc_id``, ``text`` and ``source``; other columns
pass through under any name. Nulls, empty texts and repeated rows are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read, row_key, stored, text_key, training_labels
from quarry.llm.decontamination import contaminated
from quarry.llm.mixing import fair_mix
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.quality import fit_quality, score_quality
from quarry.llm.secrets import find_secrets, redacted


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("doc"), row_key(F.col("doc_id"), text_key(F.col("text"))).alias("key"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts (score of at least 0.5)."""
    model = fit_quality(docs.select("doc_id", "text"), training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).where("score >= 0.5").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Texts without words all stay."""
    groups = stored(near_duplicates(docs), "pipeline-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = groups.where("group_key is not null").groupBy("group_key").agg(F.min(order).alias("first"))
    winners = first.select(row_key(F.col("first.doc_id"), F.col("first.text_key")).alias("key"))
    wordless = groups.where("group_key is null").select(row_key(F.col("doc_id"), F.col("text_key")).alias("key")).distinct()
    rows = _keyed(docs)
    return (rows.join(winners, "key", "left_semi").dropDuplicates(["key"])
            .unionByName(rows.join(wordless, "key", "left_semi")).select("doc.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contaminated(docs, read(spark, data_dir, "benchmark")).select(row_key(F.col("doc_id"), F.col("text_key")).alias("key")).distinct()
    return _keyed(docs).join(leaks, "key", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = find_secrets(docs)
    text = redacted(F.col("doc.text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.when(F.size("spans") == 0, F.col("doc.n_chars")).otherwise(F.length(text))} if "n_chars" in docs.columns else {"text": text}
    return found.select(*[changed.get(c, F.col("doc")[c]).cast(kind).alias(c) for c, kind in docs.dtypes])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target weight asks for, numbered by ``repeat``."""
    copies = (fair_mix(docs).where("copies > 0").groupBy(row_key(F.col("doc_id"), F.col("text_key")).alias("key"))
              .agg(F.min("copies").alias("copies")))
    return _keyed(docs).join(copies, "key").select("doc.*", F.explode(F.sequence(F.lit(1), "copies")).alias("repeat"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
