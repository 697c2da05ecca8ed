"""Machine-learning operators on MLlib: splits, category codes, logistic pipelines, metrics.

Fitting runs on MLlib's distributed solver (each iteration is one tree aggregation over
the partitions); only the fitted parameters reach the driver. Feature preparation is a
set of Column expressions applied before the pipeline, so the same preparation serves
a table and a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.bands import bin_index, label_bands
from quarry.functions.numeric import md5_bucket
from quarry.functions.strings import strip

# Solver settings: no penalty, with an intercept, iterated to a tight tolerance so
# the result is the maximum-likelihood fit rather than an early stop.
LOGISTIC_PARAMS = dict(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, maxIter=1000, tol=1e-10)


def split_rows(df: DataFrame, key: str, seed: int = 42, share: int = 70) -> DataFrame:
    """Adds ``bucket`` (0-99, an MD5 of ``seed:key``) and ``split`` (``train``/``test``).

    Membership depends only on the key, so it is the same on every run, under any
    partitioning, and repeated records land on the same side.
    """
    bucket = md5_bucket(F.col(key), seed, 100)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < F.lit(share), F.lit("train")).otherwise(F.lit("test"))
    )


def category_codes(df: DataFrame, cols: Sequence[str], trim: bool = True) -> DataFrame:
    """Codes of categorical values: per column, 0 for the most frequent value, then 1, ...

    Ties go to the smaller value in code-point order, as MLlib's string indexer orders
    them. Values are stripped of white space when ``trim``; nulls are ignored.
    Returns ``column_name, value, n, code``. All columns are counted in one
    aggregation; the numbering runs per column over its distinct values only.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), (strip(F.col(c)) if trim else F.col(c)).alias("value"))
                for c in cols
            ]
        )
    )
    counts = (
        df.select(pairs.alias("p"))
        .select("p.*")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def logistic_pipeline(
    categorical: Sequence[str],
    features: Sequence[str],
    label: str,
    index_label: bool = False,
) -> Pipeline:
    """String indexers for ``categorical`` (frequency order), an assembler, and the solver.

    Category codes enter the model as plain numbers, in the order of ``features``
    (which name ``<col>_code`` for indexed columns). Rows with a category not seen in
    training are skipped when scoring, so an unseen value never stops a stream.
    """
    stages = []
    inputs = list(categorical) + ([label] if index_label else [])
    if inputs:
        stages.append(
            StringIndexer(
                inputCols=inputs,
                outputCols=[f"{c}_code" for c in categorical] + (["label"] if index_label else []),
                stringOrderType="frequencyDesc",
                handleInvalid="skip",
            )
        )
    stages.append(VectorAssembler(inputCols=list(features), outputCol="features"))
    stages.append(
        LogisticRegression(
            featuresCol="features",
            labelCol="label" if index_label else label,
            **LOGISTIC_PARAMS,
        )
    )
    return Pipeline(stages=stages)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Scores rows: ``keep`` columns, ``prob_1`` (probability of class 1) and ``prediction``."""
    out = model.transform(df)
    return out.select(
        *keep,
        vector_to_array(F.col("probability")).getItem(1).alias("prob_1"),
        F.col("prediction"),
    )


def accuracy(label: Column | str, prediction: Column | str = "prediction") -> Column:
    """Aggregate: share of rows whose prediction equals the label; a null counts as wrong."""
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    hit = F.when(pred == lab.cast("double"), 1.0).otherwise(0.0)
    return F.avg(hit)


def roc_auc(scored: DataFrame, label: str, score_col: str = "prob_1") -> float:
    """Exact area under the ROC curve of ``score_col`` against a 0/1 ``label``.

    Tied scores count as half (the Mann-Whitney statistic). MLlib's evaluator sorts
    the scores across the cluster; with ``numBins=0`` it keeps every distinct score.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="_label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.select(F.col(score_col), F.col(label).cast("double").alias("_label"))))


def confusion_matrix(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Rows per ``(label, prediction)`` that occurs, column ``n``, sorted."""
    return (
        scored.groupBy(label, prediction)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(label, prediction)
    )


def rate_by_bucket(df: DataFrame, col: str, splits: Sequence[float], flag: str, name: str = "bucket") -> DataFrame:
    """Size ``n`` and mean of a 0/1 ``flag`` per left-closed bin of ``col``; null is its own bin."""
    binned = df.select(bin_index(F.col(col), splits).alias(name), F.col(flag))
    return binned.groupBy(name).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(flag).cast("double")).alias("rate")
    )


def rate_by_band(df: DataFrame, col: str, flag: str, name: str = "band") -> DataFrame:
    """Size ``n`` and mean of a 0/1 ``flag`` per labelled band of ``col``."""
    banded = df.select(label_bands(F.col(col)).alias(name), F.col(flag))
    return banded.groupBy(name).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(flag).cast("double")).alias("rate")
    )


def coefficient_rows(model: PipelineModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """``(feature, coefficient)`` pairs of the pipeline's logistic model, then the intercept."""
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    return list(zip(names, coefs)) + [("intercept", float(lr.intercept))]
