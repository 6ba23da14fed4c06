"""Comma-separated records with a schema given by the caller.

Quoted fields may hold line breaks, so a line starts a record only if the quotes before it in
its file are even in number. Each block of a file counts its quotes, and the counts of earlier
blocks settle where its records start; large files are read by many tasks. Only the lines of
records that span several lines are brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.lines import before, read_lines

#: A field with its separator: quoted with inner quotes doubled, or plain.
FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)$"


def raw_records(spark: SparkSession, path: str) -> DataFrame:
    """(``file``, ``line_no``, ``record``): the text of each record and the line of its file on which it starts.

    Quotes must be balanced, as they are wherever quoted fields double their inner quotes. Blank
    lines between records are left out, and so is a carriage return at the end of a record.
    """
    lines = read_lines(spark, path).withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))))
    in_block = Window.partitionBy("file", "block").orderBy("at")
    lines = lines.withColumn("even", ((F.sum("quotes").over(in_block) - F.col("quotes")) % 2 == 0).cast("long"))
    lines = lines.withColumn("evens", F.sum("even").over(in_block))
    blocks = lines.groupBy("file", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"), F.sum("quotes").alias("quotes"), F.sum("even").alias("evens"))
    blocks = before(blocks, "quotes", per_file=True).withColumn("inside", F.col("quotes") % 2 == 1)
    # in a block that begins inside quotes, the lines after an odd number of its own quotes start records
    blocks = blocks.withColumn("records_before", F.when(F.col("inside"), F.col("n") - F.col("evens")).otherwise(F.col("evens")))
    blocks = before(before(blocks.withColumnRenamed("n", "lines_before"), "lines_before", per_file=True), "records_before", per_file=True)
    place = F.col("at") - F.col("first") + 1
    lines = lines.join(blocks.select("file", "block", "first", "inside", "lines_before", "records_before"), ["file", "block"]).select(
        "file", (F.col("lines_before") + place).alias("line_no"), "line",
        (F.col("records_before") + F.when(F.col("inside"), place - F.col("evens")).otherwise(F.col("evens"))).alias("record_no"),
        ((F.col("even") == 1) != F.col("inside")).alias("starts"), (F.col("quotes") % 2 == 1).alias("turns"))

    whole = F.col("starts") & ~F.col("turns")
    single = lines.where(whole).select("file", "line_no", F.col("line").alias("record"))
    pieces = lines.where(~whole).groupBy("file", "record_no").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    several = pieces.select("file", F.col("lines")[0]["line_no"].alias("line_no"), F.array_join("lines.line", "\n").alias("record"))
    return single.unionByName(several).withColumn("record", F.regexp_replace("record", "\r\\z", "")).where(F.col("record") != "")


def typed(field: Column, kind: T.DataType) -> tuple[Column, Column]:
    """The value of a field's text, and whether the type can hold it. An empty field is null; quoted empty text is ''."""
    quoted = field.startswith('"')
    text = F.when(quoted, F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(F.when(field != "", field))
    if isinstance(kind, T.StringType):
        return text, F.lit(True)
    value = text.try_cast(kind)
    if isinstance(kind, T.IntegralType):
        value = F.when(text.rlike(WHOLE_NUMBER), value)
    elif isinstance(kind, T.FractionalType):
        value = F.when(text.rlike(NUMBER), value)
    return value, text.isNull() | value.isNotNull()


def read_records(spark: SparkSession, path: str, schema: T.StructType, header: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of the CSV files at ``path`` (a file or folder), and the records that do not fit.

    The first table has the columns of ``schema``, in the order of the fields; its types are
    never inferred. Text is taken as it stands, white space, line breaks and backslashes
    included. The second has ``file``, ``line_no``, ``record`` (raw text) and ``problem`` for every record with
    too few or too many fields, stray quotes, or a value that its type can't hold. Records that
    repeat the column names (``header``, by default those of ``schema``) are headers, wherever
    they stand, so files that were joined need no repair. An empty file gives two empty tables.
    """
    records = raw_records(spark, path)
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(FIELD), F.lit(1))
    split = records.withColumn("fields", fields)
    names = F.array(*[F.lit(n) for n in header or schema.names])
    split = split.where(F.transform("fields", lambda f: F.regexp_replace(f, '^"|"$', "")) != names)
    covered = F.aggregate("fields", F.lit(0), lambda n, f: n + F.length(f) + 1) == F.length("record") + 1
    parts = [typed(F.get("fields", F.lit(k)), f.dataType) for k, f in enumerate(schema.fields)]
    wrong = [F.when(~fits, F.lit(f.name)) for (_, fits), f in zip(parts, schema.fields)]
    problem = (F.when(~covered, F.lit("stray quote")).when(F.size("fields") != len(schema), F.concat_ws(" ", F.size("fields"), F.lit("fields")))
               .otherwise(F.concat(F.lit("value of "), F.coalesce(*wrong))))
    judged = split.select("file", "line_no", "record", problem.alias("problem"), F.struct(*[v.alias(f.name) for (v, _), f in zip(parts, schema.fields)]).alias("row"))
    return judged.where("problem is null").select("row.*"), judged.where("problem is not null").drop("row")
