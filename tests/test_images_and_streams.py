import os
import re
import tempfile

import numpy as np
import pytest

import oracle
from quarry.streaming import jobs as S
from quarry.streaming import tables as V


def _split_copy(spark, src, name, parts):
    """A table stored as a folder of part files; returns the folder above it."""
    top = tempfile.mkdtemp(prefix="run-stream-")
    out = os.path.join(top, f"{name}.parquet")
    os.mkdir(out)
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        folder = os.path.join(top, f"tmp{i}")
        piece.coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.rename(os.path.join(folder, f), os.path.join(out, f"{name}_{i}.parquet"))
    return top


@pytest.mark.parametrize("table, job, stored", [
    ("invoice_lines", S.item_dictionary_stream, "dictionary"),
    ("train_log_lines", S.epoch_metrics_stream, "summary"),
])
def test_waiting_files_share_a_batch(spark, table, job, stored):
    src, state = _split_copy(spark, oracle.sf_dir("0.001"), table, 3), tempfile.mkdtemp(prefix="run-state-")
    job(spark, src, state)
    assert V.versions(spark, f"{state}/{stored}") == [0]
