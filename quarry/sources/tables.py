"""Declared schemas of the input tables and a reader that never infers.

Every job reads its inputs through :func:`read_table`, so the scan carries a fixed
schema (no inference pass over 100 TB) and Catalyst can prune columns and push
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import ensure_checkpoint_dir

_NODE_REF = T.StructType([T.StructField("ref", T.LongType())])
_TAG = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "map_nodes": T.StructType([
        T.StructField("node_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "map_ways": T.StructType([
        T.StructField("way_id", T.LongType()),
        T.StructField("nd", T.ArrayType(_NODE_REF)),
        T.StructField("tag", T.ArrayType(_TAG)),
    ]),
    "route_requests": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "dense_requests": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "invoice_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
    ]),
    "product_records": T.StructType([
        T.StructField("record_no", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.ArrayType(T.StringType())),
        T.StructField("image_url", T.ArrayType(T.StringType())),
        T.StructField("file_name", T.StringType()),
    ]),
    "product_images": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "train_log_lines": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "banknotes": T.StructType([
        T.StructField("note_id", T.LongType()),
        T.StructField("variance", T.DoubleType()),
        T.StructField("skewness", T.DoubleType()),
        T.StructField("curtosis", T.DoubleType()),
        T.StructField("entropy", T.DoubleType()),
        T.StructField("genuine", T.IntegerType()),
    ]),
    "country_health": T.StructType(
        [
            T.StructField("country", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("status", T.StringType()),
        ]
        + [
            T.StructField(name, T.LongType() if name in ("infant_deaths", "measles", "under_five_deaths")
                          else T.DoubleType())
            for name in (
                "adult_mortality", "infant_deaths", "alcohol", "percentage_expenditure", "hepatitis_b",
                "measles", "bmi", "under_five_deaths", "polio", "total_expenditure", "diphtheria",
                "hiv_aids", "gdp", "population", "thinness_10_19", "thinness_5_9", "income_composition",
                "schooling", "life_expectancy",
            )
        ]
    ),
    "example_gradients": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("example_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("checkpoint", T.IntegerType()),
        T.StructField("gradient", T.ArrayType(T.FloatType())),
    ]),
    "difficulty_scores": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("example_id", T.LongType()),
        T.StructField("vog", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("pred", T.IntegerType()),
    ]),
    "class_names": T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("class_name", T.StringType()),
    ]),
    "lineitem": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
    ]),
    "part": T.StructType([
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_size", T.IntegerType()),
        T.StructField("p_retailprice", T.DoubleType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
}

HEALTH_MEASURES = [
    "adult_mortality", "infant_deaths", "alcohol", "percentage_expenditure", "hepatitis_b", "measles",
    "bmi", "under_five_deaths", "polio", "total_expenditure", "diphtheria", "hiv_aids", "gdp",
    "population", "thinness_10_19", "thinness_5_9", "income_composition", "schooling",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Every job reads through here, so this is also where a session without a checkpoint
    folder gets one (see :func:`quarry.session.ensure_checkpoint_dir`).
    """
    ensure_checkpoint_dir(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
