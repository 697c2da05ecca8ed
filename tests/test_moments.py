"""The model kept up to date while records arrive, against a fit on all of them at once."""

import os

import numpy as np
import pytest

from quarry.plans.clinical import CATEGORICAL, HEART_FEATURES, fit_arriving_records, prepare_heart
from quarry.session import read_table
from quarry.streaming.moments import latest_moments
from tests.oracle import data_dir


def fit_at_once(records, penalty):
    rows = prepare_heart(records).toPandas()
    columns = []
    for name in HEART_FEATURES:
        column = rows[f"{name}_clean"] if name in CATEGORICAL else rows[name]
        if name in CATEGORICAL:
            counts = column.value_counts()
            order = sorted(counts.index, key=lambda v: (-counts[v], v))
            column = column.map({v: i for i, v in enumerate(order)})
        columns.append(column.astype(float).to_numpy())
    x = np.column_stack([*columns, np.ones(len(rows))])
    # The penalty on squared weights, as further rows; the intercept has none.
    more = np.sqrt(penalty) * np.eye(len(columns), x.shape[1])
    y = np.concatenate([rows["label"].to_numpy(), np.zeros(len(columns))])
    return dict(zip([*HEART_FEATURES, "intercept"], np.linalg.lstsq(np.vstack([x, more]), y, rcond=None)[0]))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_model_of_arriving_records_equals_a_fit_on_all(spark, tmp_root, sf):
    patients = read_table(spark, data_dir(sf), "patients")
    folder = f"{tmp_root}/fit-{sf}"
    first, second = patients.filter("patient_id % 3 = 0"), patients.filter("patient_id % 3 <> 0 OR patient_id IS NULL")

    def fit():
        stream = spark.readStream.schema(patients.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/records")
        return {r.feature: r.coefficient for r in fit_arriving_records(stream, folder, penalty=2.0).collect()}

    first.repartition(2).write.parquet(f"{folder}/records")
    assert fit() == pytest.approx(fit_at_once(first, 2.0), rel=1e-5, abs=1e-8)
    second.repartition(2).write.mode("append").parquet(f"{folder}/records")
    whole = fit()
    assert whole == pytest.approx(fit_at_once(patients, 2.0), rel=1e-5, abs=1e-8)

    # Without its commit the last batch counts as failed and runs again.
    commits = f"{folder}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    assert fit() == pytest.approx(whole)
    assert latest_moments(spark, f"{folder}/moments").count() > 0


def test_no_usable_record_gives_no_model(spark, tmp_root):
    patients = read_table(spark, data_dir("sf0.001"), "patients")
    folder = f"{tmp_root}/fit-none"
    patients.limit(5).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in patients.schema]).write.parquet(f"{folder}/records")
    stream = spark.readStream.schema(patients.schema).parquet(f"{folder}/records")
    assert fit_arriving_records(stream, folder).collect() == []
