"""The heart model follows its table; the scoring and profile streams agree with the batch scores."""

import uuid

import numpy as np

from quarry.plans import clinical
from quarry.session import read_table
from tests.oracle import data_dir


def test_scores_follow_the_table_at_the_same_path(spark, tmp_root):
    folder = f"{tmp_root}/{uuid.uuid4().hex}"
    patients = read_table(spark, data_dir("sf0.001"), "patients")
    patients.limit(150).write.parquet(f"{folder}/patients.parquet")
    few = clinical.heart_classifier(spark, folder).count()
    patients.write.mode("overwrite").parquet(f"{folder}/patients.parquet")
    assert clinical.heart_classifier(spark, folder).count() > few


def test_metrics_and_matrix_equal_those_of_the_scores(spark):
    folder = data_dir("sf0.001")
    scores = clinical.heart_classifier(spark, folder).toPandas()
    metrics = clinical.heart_eval_metrics(spark, folder).first()
    hit = scores.heart_disease == scores.prediction
    positive, negative = scores.prob_1[scores.heart_disease == 1], scores.prob_1[scores.heart_disease == 0]
    wins = np.subtract.outer(positive.to_numpy(), negative.to_numpy())
    assert metrics.n == len(scores)
    assert abs(metrics.accuracy - hit.mean()) < 1e-9
    assert abs(metrics.auc - ((wins > 0) + 0.5 * (wins == 0)).mean()) < 1e-6
    matrix = {(r[0], r[1]): r[2] for r in clinical.heart_confusion_matrix(spark, folder).collect()}
    assert matrix == scores.groupby(["heart_disease", "prediction"]).size().to_dict()


def test_streams_agree_with_the_batch_scores(spark):
    folder = data_dir("sf0.001")
    batch = clinical.heart_classifier(spark, folder).toPandas()
    stream = clinical.heart_stream_scoring(spark, folder).toPandas()
    assert sorted(batch.patient_id) == sorted(stream.patient_id)
    assert spark.table("heart_scores").count() == len(stream)
    assert np.allclose(sorted(batch.prob_1), sorted(stream.prob_1), rtol=1e-6)
    profile = clinical.heart_stream_profile(spark, folder).toPandas()
    assert profile.n.sum() == len(stream)
    hits = (stream.prediction == stream.heart_disease).sum()
    assert round((profile.n * profile.accuracy).sum()) == hits
