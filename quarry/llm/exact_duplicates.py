"""Exact duplicates: groups of texts that are equal apart from white space.

Texts are grouped by a 128-bit hash of their content. A second aggregation groups them by the
hash and the content itself, which compares the bytes. Where it finds different contents under
one hash, those rows are grouped by content instead. Only hashes, lengths and ids travel with the
rows; the contents are reduced within each task before they are exchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.corpus import read, stored

WHITE_SPACE = " \t\n\x0b\f\r"
#: Groups with more than this share of all rows are joined by broadcast; there are fewer than its inverse.
LARGE_SHARE = 1e-5


def content(text: Column) -> Column:
    """The text without white space; '' for null."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Which row of each group of equal texts stays.

    One row comes back per input row: ``doc_id``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space, in hex). The
    row with the longest original text stays, then the smallest id (null last); among rows equal
    in both, one stays. Null texts equal empty ones. An empty table gives an empty result. Other
    columns are ignored. ``hashed`` may be any function of the content: the result is the same.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("length"),
                        content(F.col(text_col)).alias("content")).withColumn("hash", hashed(F.col("content")))
    rows = stored(texts.select("doc_id", "length", "hash", F.unhex(F.sha2(F.col("content").cast("binary"), 256)).alias("sha256"),
                               F.monotonically_increasing_id().alias("row")), "text-hashes")

    clashes = stored(texts.groupBy("hash", "content").agg(F.count("*").alias("n")).groupBy("hash").agg(F.count("*").alias("contents"))
                     .where("contents > 1").select("hash"), "text-hash-clashes")
    if clashes.isEmpty():
        return _keepers(rows, ["hash"])
    mixed = texts.join(clashes, "hash", "left_semi").select(
        "doc_id", "length", "hash", F.unhex(F.sha2(F.col("content").cast("binary"), 256)).alias("sha256"),
        F.monotonically_increasing_id().alias("row"), "content")
    return _keepers(rows.join(clashes, "hash", "left_anti"), ["hash"]).unionByName(_keepers(stored(mixed, "text-clashing"), ["hash", "content"]))


def _keepers(rows: DataFrame, same: list[str]) -> DataFrame:
    """The result for rows whose texts are equal exactly when the columns ``same`` are."""
    order = F.struct((-F.col("length")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = rows.groupBy(*same).agg(F.count("*").alias("group_size"), F.min(order).alias("keep"))
    groups = stored(groups.select(*same, "group_size", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row").alias("keep_row")), "text-groups")
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    is_large = F.col("group_size") > total * LARGE_SHARE
    # a large group would put all its rows into one task of a shuffled join
    large = groups.where(is_large).select(*same, F.struct("group_size", "keep_id", "keep_row").alias("found"))
    first = rows.join(F.broadcast(large), same, "left")
    columns = ["doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256")]
    return (first.where("found is not null").select("doc_id", "row", "sha256", "found.*").select(*columns)
            .unionByName(first.where("found is null").drop("found").join(groups.where(~is_large), same).select(*columns)))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts among all documents, and which of them stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))
