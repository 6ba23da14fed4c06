import os

from pyspark.sql import functions as F
from quarry.operators.ordering import dense_ids
from quarry.sources.files import read_route_requests, read_train_logs


def test_dense_ids_have_no_gaps_on_many_rows_with_other_columns(spark):
    rows = spark.range(40_000).select(F.md5(F.col("id").cast("string")).alias("word"), F.rand(3).alias("other"), F.lit("x").alias("more"))
    numbered = dense_ids(rows, ["word"])
    got = numbered.agg(F.count("*"), F.countDistinct("row_id"), F.min("row_id"), F.max("row_id")).first()
    assert tuple(got) == (40_000, 40_000, 0, 39_999)
    folds = numbered.groupBy((F.col("row_id") * 5 / 40_000).cast("int")).count().collect()
    assert [r["count"] for r in folds] == [8_000] * 5


def test_lines_are_numbered_on_from_file_to_file(spark, tmp_out):
    for name, text in (("a.txt", "1 2\n3 4\n"), ("b.txt", "5 6\n")):
        with open(os.path.join(tmp_out, name), "w") as f:
            f.write(text)
    assert sorted(map(tuple, read_route_requests(spark, tmp_out).collect())) == [(1, "1 2"), (2, "3 4"), (3, "5 6")]


def test_blank_log_lines_stay(spark, tmp_out):
    os.mkdir(os.path.join(tmp_out, "run1"))
    with open(os.path.join(tmp_out, "run1", "train.txt"), "w") as f:
        f.write("a\n\nb\n")
    assert [r["line"] for r in read_train_logs(spark, tmp_out).orderBy("line_no").collect()] == ["a", "", "b"]
