"""Readers of large text files, with blocks so small that every file is read in many pieces."""

import csv
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import types as T

from quarry.session import conf_overrides
from quarry.sources import files, lines, records

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("note", T.StringType())])


@pytest.fixture(params=[37, 1 << 20])
def blocks(spark, request):
    with conf_overrides(spark, {"spark.sql.files.maxPartitionBytes": str(request.param), "spark.sql.files.openCostInBytes": "1"}):
        yield spark


def folder(**contents):
    path = tempfile.mkdtemp(prefix="run-lines-")
    for name, text in contents.items():
        with open(os.path.join(path, f"{name}.txt"), "w", newline="") as out:
            out.write(text)
    return path


def test_line_numbers_are_exact_in_any_number_of_pieces(blocks):
    rng = random.Random(1)
    first = "".join(rng.choice(["", "é line\r", " x ", "word " * rng.randint(0, 20)]) + "\n" for _ in range(300))
    path = folder(a=first, b="", c="one\n\nlast line without an end")
    want = first.split("\n")[:-1] + ["one", "", "last line without an end"]
    got = sorted((r["line_no"], r["line"]) for r in lines.numbered_lines(blocks, path).collect())
    assert got == list(enumerate(want, 1))
    assert sorted((r["line_no"], r["line"]) for r in files.read_numbered_lines(blocks, path).collect()) == got
    own = sorted((r["line_no"], r["line"]) for r in lines.numbered_lines(blocks, path, per_file=True).collect() if r["file"].endswith("c.txt"))
    assert own == [(1, "one"), (2, ""), (3, "last line without an end")]


def test_records_read_back_exactly(blocks):
    rng = random.Random(2)
    words = ["", " ", "a,b", 'say "hi"', "two\nlines", "\n\n", "back\\slash", "é", "\r\n in text", '"', "NULL", "name"]
    rows = [(rng.choice(words), rng.randint(-9, 9), rng.choice([0.1, 1e-17, -5.0, 12345678.901234567]), rng.choice(words)) for _ in range(200)]
    rows += rows[:5] + [(None, None, None, None), (None, 1, None, "")]
    out = io.StringIO()
    plain = csv.writer(out, lineterminator="\n")
    plain.writerow(SCHEMA.names)
    for k, row in enumerate(rows):
        quoted = ["" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else repr(v) for v in row]
        out.write(",".join(quoted) + "\n" + ("name,n,x,note\n" if k == 100 else ""))
    good, bad = records.read_records(blocks, folder(a=out.getvalue(), b=out.getvalue().replace("\n", "\r\n", 1)), SCHEMA)
    assert sorted(map(tuple, good.collect()), key=repr) == sorted(rows * 2, key=repr)
    assert bad.count() == 0


def test_records_that_do_not_fit_are_kept_aside(blocks):
    # made-up records, most of them broken on purpose
    text = 'name,n,x,note\na,1,2.5,ok\nb,1.5,2,\nc,1,x,\nd,1,2\ne,1,2,,\n"f"g,1,2,h\ni,99999999999999999999,2,\n"two\nlines",no,2,\nj,,NaN,\n'
    good, bad = records.read_records(blocks, folder(a=text), SCHEMA)
    assert [r["name"] for r in good.orderBy("name").collect()] == ["a", "j"]
    assert sorted((r["line_no"], r["record"], r["problem"]) for r in bad.collect()) == [
        (3, "b,1.5,2,", "value of n"), (4, "c,1,x,", "value of x"), (5, "d,1,2", "3 fields"), (6, "e,1,2,,", "5 fields"), (7, '"f"g,1,2,h', "stray quote"),
        (8, "i,99999999999999999999,2,", "value of n"), (9, '"two\nlines",no,2,', "value of n")]
    good, bad = records.read_records(blocks, folder(a=""), SCHEMA)
    assert good.count() == 0 and bad.count() == 0
