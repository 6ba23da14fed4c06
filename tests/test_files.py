import io
import os
import tempfile

import numpy as np
from pyspark.sql import types as T
from quarry.sources import files as S


def _write(folder, name, text, mode="w"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode) as fh:
        fh.write(text)
    return path


def test_text_csv_json_logs(spark):
    folder = tempfile.mkdtemp(prefix="run-files-")
    _write(folder, "req/tasks.txt", "1 2\n# comment\n3\t4\n")
    lines = S.read_route_requests(spark, os.path.join(folder, "req")).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(1, "1 2"), (2, "# comment"), (3, "3\t4")]
    # made-up invoice export with a quoted comma and a missing customer
    _write(folder, "csv/export.csv", 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID\n'
                                     '1,85123A,"HEART, WHITE",6,12/01/25 08:26 AM,2.55,17850.0\n'
                                     'C2,22,"SAY ""HI""",-1,12/01/25 08:28 AM,1.0,\n')
    inv = S.read_invoice_csv(spark, os.path.join(folder, "csv")).orderBy("line_no").collect()
    assert inv[0]["description"] == "HEART, WHITE" and inv[0]["customer_id"] == 17850.0
    assert inv[1]["description"] == 'SAY "HI"' and inv[1]["customer_id"] is None and inv[1]["line_no"] == 2
    _write(folder, "json/doc.json", '"[{\\"a\\": 1, \\"b\\": \\"x\\"}, {\\"a\\": 2, \\"b\\": null}]"')
    recs = S.read_wrapped_json(spark, os.path.join(folder, "json"),
                               T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())]))
    assert sorted(tuple(r) for r in recs.collect()) == [(1, "x"), (2, None)]
    _write(folder, "logs/run-1/bleu.txt", "first\nsecond\n")
    _write(folder, "logs/run-1/train.txt", "a\n")
    logs = S.read_train_logs(spark, os.path.join(folder, "logs")).collect()
    assert sorted((r["run_id"], r["log_file"], r["line_no"], r["line"]) for r in logs) == [
        ("run-1", "bleu", 1, "first"), ("run-1", "bleu", 2, "second"), ("run-1", "train", 1, "a")]


def test_score_arrays(spark):
    folder = tempfile.mkdtemp(prefix="run-npy-")
    buf = io.BytesIO()
    np.save(buf, np.array([[0.5, 0.1], [0.2, 0.9]]))
    _write(folder, "shapes10_train_vog.npy", buf.getvalue(), "wb")
    rows = S.read_score_arrays(spark, folder).collect()
    got = {(r["stage"], r["example_id"]): r["value"] for r in rows}
    assert got == {(0, 0): 0.5, (0, 1): 0.1, (1, 0): 0.2, (1, 1): 0.9}
    assert {(r["dataset"], r["split"], r["array"]) for r in rows} == {("shapes10", "train", "vog")}
