"""Recommendations, run ranking, prepared features, image transforms and score arrays."""

import io
import math
import os
import tempfile

import numpy as np
import pytest

import oracle
from quarry.plans import  learning
from quarry.sources import files
from quarry.sources.tables import HEALTH_MEASURES, SCHEMAS, read_table


def test_features_are_learned_from_train_rows_only(spark):
    health = read_table(spark, oracle.sf_dir("0.01"), "country_health")
    rows = {(r["country"], r["year"]): r for r in learning.prepare_health(health).collect()}
    raw = {(r["country"], r["year"]): r for r in health.collect()}
    train = [k for k, r in rows.items() if r["split"] == "train"]
    test = next(k for k, r in rows.items() if r["split"] == "test")
    for at, name in enumerate(HEALTH_MEASURES):
        median = np.median([raw[k][name] for k in train if raw[k][name] is not None])
        filled = np.array([median if raw[k][name] is None else raw[k][name] for k in train], float)
        want = (filled - filled.mean()) / filled.std() if filled.std() else filled * 0
        assert [rows[k]["features"][at] for k in train] == pytest.approx(list(want), rel=1e-7, abs=1e-9)
    changed = spark.createDataFrame([tuple(1000.0 if c == "bmi" and k == test else v for c, v in zip(health.columns, r)) for k, r in raw.items()], SCHEMAS["country_health"])
    again = {(r["country"], r["year"]): r for r in learning.prepare_health(changed).collect()}
    assert all(all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(again[k]["features"], rows[k]["features"])) for k in rows if k != test)
    assert again[test]["features"] != rows[test]["features"]


def test_score_arrays_join_by_position(spark):
    folder = tempfile.mkdtemp(prefix="run-arrays-")

    def save(name, values):
        content = io.BytesIO()
        np.save(content, np.array(values))
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content.getvalue())

    save("d_train_3_vog.npy", [0.5, float("nan"), 0.1])
    save("d_train_3_label.npy", [1, 2, 3])
    save("d_train_3_pred.npy", [1, 0, 3])
    got = files.join_score_arrays(files.read_score_arrays(spark, folder)).orderBy("position").collect()
    assert [tuple(r) for r in got] == [("d", "train", 3, 0, 0.5, 1, 1), ("d", "train", 3, 1, None, 2, 0), ("d", "train", 3, 2, 0.1, 3, 3)]
    save("d_test_0_vog.npy", [0.5])
    with pytest.raises(ValueError, match="differ in length"):
        files.join_score_arrays(files.read_score_arrays(spark, folder))
