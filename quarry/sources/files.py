"""Readers for the raw file formats behind the tables, each yielding the table schema jobs use.

* map extracts in XML (``node`` and ``way`` elements) -> ``map_nodes`` / ``map_ways``;
* route request text files -> ``route_requests`` (one row per line, with its position);
* invoice exports as CSV with a header -> ``invoice_lines``;
* catalogue dumps as (gzipped) JSON lines, one file per category -> ``product_records``;
* a JSON record array stored as one JSON string -> one row per record;
* image folders -> ``product_images`` style binary listings, or decoded RGB rows;
* NumPy score arrays -> one long score table;
* training log text files -> ``train_log_lines``.

Gzip files and single-document JSON cannot be split, so convert them to Parquet once.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import dense_ids
from quarry.sources.lines import numbered_lines
from quarry.sources.tables import SCHEMAS

_XML_NODE = T.StructType([T.StructField("_id", T.LongType()), T.StructField("_lat", T.DoubleType()),
                          T.StructField("_lon", T.DoubleType())])
_XML_WAY = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("nd", T.ArrayType(T.StructType([T.StructField("_ref", T.LongType())]))),
    T.StructField("tag", T.ArrayType(T.StructType([T.StructField("_k", T.StringType()),
                                                   T.StructField("_v", T.StringType())]))),
])


def read_osm_nodes(spark: SparkSession, path: str) -> DataFrame:
    """``node`` elements of an XML map extract as ``node_id, lat, lon``."""
    raw = spark.read.format("xml").option("rowTag", "node").schema(_XML_NODE).load(path)
    return raw.select(F.col("_id").alias("node_id"), F.col("_lat").alias("lat"), F.col("_lon").alias("lon"))


def read_osm_ways(spark: SparkSession, path: str) -> DataFrame:
    """``way`` elements as ``way_id, nd array<struct<ref>>, tag array<struct<k, v>>`` (null when untagged)."""
    raw = spark.read.format("xml").option("rowTag", "way").schema(_XML_WAY).load(path)
    return raw.select(
        F.col("_id").alias("way_id"),
        F.transform("nd", lambda n: F.struct(n["_ref"].alias("ref"))).alias("nd"),
        F.transform("tag", lambda t: F.struct(t["_k"].alias("k"), t["_v"].alias("v"))).alias("tag"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their 1-based position, ``line_no, line``, counted on from file to file in path order."""
    return numbered_lines(spark, path).select("line_no", "line")


def read_route_requests(spark: SparkSession, path: str) -> DataFrame:
    """A route request text file as ``route_requests`` rows."""
    return read_numbered_lines(spark, path)


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """An invoice export CSV (header Invoice, StockCode, Description, Quantity, InvoiceDate, Price,
    Customer ID) as ``invoice_lines``, with ``line_no`` the export position."""
    schema = T.StructType([
        T.StructField("Invoice", T.StringType()), T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()), T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()), T.StructField("Price", T.DoubleType()),
        T.StructField("Customer ID", T.DoubleType()),
    ])
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", False)
           .schema(schema).csv(path))
    numbered = dense_ids(_in_file_order(raw), ["_file", "_block", "_pos"], name="line_no", start=1)
    return numbered.select(
        "line_no",
        F.col("Invoice").alias("invoice"), F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"), F.col("Quantity").alias("quantity"),
        F.col("InvoiceDate").alias("invoice_date"), F.col("Price").alias("price"),
        F.col("`Customer ID`").alias("customer_id"))


def _in_file_order(raw: DataFrame) -> DataFrame:
    """Add keys that sort rows in file order: path, split offset, position within the split."""
    return raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("_name"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_pos"))


_CATALOG_JSON = T.StructType([
    T.StructField("asin", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("description", T.ArrayType(T.StringType())),
    T.StructField("imageURL", T.ArrayType(T.StringType())),
    T.StructField("file_name", T.StringType()),
])


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue dumps, one JSON-lines file (optionally gzipped) per category named after it.

    The category comes from the file name (``Home_Goods.json.gz`` -> ``Home Goods``).
    """
    raw = spark.read.schema(_CATALOG_JSON).json(path)
    numbered = dense_ids(_in_file_order(raw), ["_file", "_block", "_pos"], name="record_no")
    category = F.regexp_replace(F.regexp_extract("_name", r"^(.*?)(\.json)?(\.gz)?$", 1), "_", " ")
    return numbered.select(
        "record_no", category.alias("category"),
        F.col("asin").alias("product_id"), "title", "description", F.col("imageURL").alias("image_url"),
        "file_name")


def read_wrapped_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A JSON array of records that is itself stored as one JSON string, one row per record."""
    whole = spark.read.text(path, wholetext=True).withColumn("file", F.input_file_name())
    unwrapped = whole.select(F.get_json_object("value", "$").alias("doc"))
    return unwrapped.select(F.inline(F.from_json("doc", T.ArrayType(schema))))


def read_image_files(spark: SparkSession, path: str) -> DataFrame:
    """An image folder as a binary listing with the ``product_images`` columns."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select(*[f.name for f in SCHEMAS["product_images"].fields]))


def read_images_rgb(spark: SparkSession, path: str) -> DataFrame:
    """Spark's image source, with the stored BGR bytes reordered to RGB ``pixels`` (channel last)."""
    img = spark.read.format("image").option("dropInvalid", False).load(path)
    n = F.col("image.height") * F.col("image.width")
    data = F.col("image.data")
    pixels = F.transform(F.sequence(F.lit(0), n * 3 - 1),
                         lambda i: F.conv(F.hex(F.substring(data, ((i / 3).cast("int")) * 3 + 3 - i % 3, 1)), 16, 10)
                         .cast("int"))
    ok = F.col("image.nChannels") == 3
    return img.select(F.col("image.origin").alias("path"), ok.alias("ok"),
                      F.when(ok, F.col("image.height")).alias("height"),
                      F.when(ok, F.col("image.width")).alias("width"),
                      F.when(ok & (n > 0), pixels).alias("pixels"))


SCORE_SCHEMA = "dataset string, split string, array string, stage int, example_id long, value double"
#: Array values are handed over in pieces of this many.
ARRAY_PIECE = 500_000


def read_score_arrays(spark: SparkSession, path: str) -> DataFrame:
    """NumPy score arrays as a long table; ``example_id`` is the position in the array, from 0.

    A file is named ``<dataset>_<split>_<array>.npy`` (stage x example) or, for one stage alone,
    ``<dataset>_<split>_<stage>_<array>.npy``. Files are decoded with ``allow_pickle=False``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.npy").load(path)
             .select("path", "content"))

    def explode(batches):
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                dataset, split, *stage, name = p.rsplit("/", 1)[-1][:-4].split("_")
                values = np.atleast_2d(np.load(io.BytesIO(bytes(content)), allow_pickle=False))
                for row, scores in enumerate(values):
                    for low in range(0, len(scores), ARRAY_PIECE):
                        part = scores[low : low + ARRAY_PIECE].astype("float64")
                        yield pd.DataFrame({"dataset": dataset, "split": split, "array": name, "stage": np.int32(stage[0] if stage else row),
                                            "example_id": np.arange(low, low + len(part)), "value": part})

    return files.mapInPandas(explode, SCORE_SCHEMA)


def join_score_arrays(arrays: DataFrame) -> DataFrame:
    """One row per example from its ``vog``, ``label`` and ``pred`` arrays, joined by position.

    ``arrays`` is the result of :func:`read_score_arrays`. A score of NaN becomes null. Arrays of one
    stage that differ in length, or of which one is missing, raise ValueError: no position could be trusted.
    """
    stage, names = ["dataset", "split", "stage"], ["vog", "label", "pred"]
    of = lambda name: F.col("array") == name
    sizes = arrays.groupBy(*stage).agg(*[F.count_if(of(n)).alias(n) for n in names])
    uneven = sizes.where("vog != label or vog != pred").limit(5).collect()
    if uneven:
        raise ValueError("score arrays differ in length: " + "; ".join(str(r.asDict()) for r in uneven))
    joined = arrays.groupBy(*stage, F.col("example_id").alias("position")).agg(*[F.max(F.when(of(n), F.col("value"))).alias(n) for n in names])
    return joined.select(*stage, "position", F.when(~F.isnan("vog"), F.col("vog")).alias("vog"), F.col("label").cast("int").alias("label"), F.col("pred").cast("int").alias("pred"))


def read_train_logs(spark: SparkSession, path: str) -> DataFrame:
    """Log folders laid out as ``<run_id>/<train|valid|bleu>.txt`` as ``train_log_lines`` rows."""
    lines = numbered_lines(spark, path, per_file=True)
    parts = F.split("file", "/")
    return lines.select(F.element_at(parts, -2).alias("run_id"), F.regexp_replace(F.element_at(parts, -1), r"\.txt$", "").alias("log_file"), "line_no", "line")
