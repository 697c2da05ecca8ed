"""Clinical jobs: split stability, category codes, validation and the model fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import ml
from quarry.plans import clinical
from quarry.sources.schemas import PATIENTS_SCHEMA
from tests.oracle import data_dir

# Made-up clinical records: padded and lower-case sex, an unseen category, nulls.
ROWS = [
    (1, 45, "M", "ASY", 130, 250, 0, "Normal", 150, "N", 1.0, "Up", 1),
    (2, 39, " m", "NAP", 120, 0, 1, "LVH", 160, "Y", -0.5, "Flat", 0),
    (3, None, "F", "ATA", 110, 200, 0, "ST", 170, "N", 0.0, "Down", 0),
    (4, 70, "f ", "XYZ", 140, 300, 0, "Normal", 120, "Y", 2.0, "Flat", 1),
    (5, 52, "M", "TA", None, 220, 0, None, 130, "N", 1.5, "Up", 1),
    (5, 52, "M", "TA", None, 220, 0, None, 130, "N", 1.5, "Up", 1),
]


def _df(spark):
    return spark.createDataFrame(ROWS, PATIENTS_SCHEMA)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "patient_id")
    a = ml.split_rows(df, "patient_id").select("patient_id", "split")
    b = ml.split_rows(df.repartition(13), "patient_id").select("patient_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.filter(F.col("split") == "train").count() / 5000
    assert 0.66 < share < 0.74


def test_category_codes_frequency_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (" a",), (None,)], "v string")
    got = {r["value"]: (r["n"], r["code"]) for r in ml.category_codes(df, ["v"]).collect()}
    assert got == {"a": (2, 0), "c": (2, 1), "b": (1, 2)}


def test_normalize_sends_each_row_to_one_side(spark, tmp_root):
    path = f"{tmp_root}/quarantine"
    valid = clinical.normalize_patients(_df(spark), path).collect()
    bad = spark.read.parquet(path).collect()
    assert len(valid) + len(bad) == len(ROWS)
    assert sorted(r["patient_id"] for r in valid) == [1, 2]
    assert [r["sex"] for r in valid if r["patient_id"] == 2] == ["M"]
    rules = {r["patient_id"]: r["failed_rule"] for r in bad}
    assert rules == {3: "null:age", 4: "value:chest_pain_type", 5: "null:resting_bp"}
    assert [r["sex"] for r in bad if r["patient_id"] == 4] == ["f "]


def test_summary_uses_sample_deviation(spark):
    got = {r["measure"]: r for r in clinical.describe_numeric(_df(spark), ["age", "oldpeak"]).collect()}
    ages = [45, 39, 70, 52, 52]
    assert got["age"]["n"] == 5
    assert got["age"]["stddev"] == pytest.approx(float(np.std(ages, ddof=1)))
    assert got["age"]["min_value"] == 39.0 and got["age"]["max_value"] == 70.0


def _newton(X, y):
    w = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        step = np.linalg.solve((X * (p * (1 - p))[:, None]).T @ X, X.T @ (y - p))
        w += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_heart_model_is_the_maximum_likelihood_fit(spark):
    patients = spark.read.parquet(f"{data_dir('sf0.01')}/patients.parquet")
    train = ml.split_rows(patients, "patient_id").filter(F.col("split") == "train")
    model = clinical.fit_heart_model(train)
    prepared = model.stages[0].transform(clinical.prepare_heart(train))
    cols = [f"{c}_clean_code" if c in clinical.CATEGORICAL else c for c in clinical.HEART_FEATURES]
    pdf = prepared.select(*cols, "label").toPandas()
    X = np.column_stack([pdf[c].astype(float) for c in cols] + [np.ones(len(pdf))])
    exact = _newton(X, pdf["label"].to_numpy(float))
    lr = model.stages[-1]
    fitted = np.append(lr.coefficients.toArray(), lr.intercept)
    assert np.allclose(fitted, exact, rtol=1e-3, atol=1e-6)


def test_unseen_category_is_skipped_when_scoring(spark):
    patients = spark.read.parquet(f"{data_dir('sf0.001')}/patients.parquet")
    train = patients.filter(F.col("chest_pain_type") != "XYZ")
    model = clinical.fit_heart_model(train)
    scored = clinical.score_heart(model, _df(spark)).collect()
    assert 4 not in {r["patient_id"] for r in scored}
    assert all(0.0 <= r["prob_1"] <= 1.0 for r in scored)


def test_auc_counts_ties_as_half(spark):
    rows = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.7, 0)]
    df = spark.createDataFrame(rows, "prob_1 double, heart_disease int")
    # positives beat negatives: 0.9 beats all 3; 0.5 beats 0.1, ties 0.5 -> 1 + 0.5
    assert ml.roc_auc(df, "heart_disease") == pytest.approx((3 + 1.5) / 6)
