"""Quality classifier over document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen text statistics.
Each partition sums its part of the normal equations, a ridge solution gives raw scores,
and isotonic regression on rows kept out of the fit turns them into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import bounded_labels, id_remainder, word_array
from quarry.operators.lineage import saved
from quarry.session import read_table

MAX_FIT_ROWS = 50_000
ACCEPT_AT = 0.7
# Share of the score that follows the raw ridge value, so that rows on one isotonic step
# keep their order.
TIE_SHARE = 0.01


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``x``, an array of text statistics; null texts count as empty.

    Ratios of an empty text are zero. Only the text is read, never another column.
    """
    base = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        word_array(F.col(text_col)).alias("words"),
    )
    text, words = F.col("text"), F.col("words")
    counted = base.select(
        "doc_id",
        F.length(text).alias("chars"),
        F.size(words).alias("n"),
        F.size(F.array_distinct(words)).alias("distinct"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        _length_without(text, r"[^\p{L}]+").alias("letters"),
        _length_without(text, r"[^\p{Lu}]+").alias("capitals"),
        _length_without(text, r"[^0-9]+").alias("digits"),
        _length_without(text, r"[^.,;:!?]+").alias("stops"),
        _length_without(text, r"[^!]+").alias("bangs"),
        F.split(text, "\n").alias("lines"),
    )

    def ratio(top: Column | str, bottom: Column | str) -> Column:
        top, bottom = (F.col(c) if isinstance(c, str) else c for c in (top, bottom))
        return F.when(bottom > 0, top / bottom).otherwise(0.0)

    others = F.col("word_chars") - F.col("letters") - F.col("digits") - F.col("stops")
    features = [
        F.log1p("n"),
        F.log1p("chars"),
        ratio("word_chars", "n"),
        ratio("distinct", "n"),
        ratio("letters", "word_chars"),
        ratio("capitals", "letters"),
        ratio("digits", "word_chars"),
        ratio("stops", "n"),
        ratio("bangs", "n"),
        ratio(others, "n"),
        F.log1p(F.size("lines")),
        ratio(F.size(F.array_distinct("lines")), F.size("lines")),
    ]
    return counted.select("doc_id", F.array(*[f.cast("double") for f in features]).alias("x"))


@dataclass(frozen=True)
class QualityModel:
    """Centre and scale of the statistics, random directions, ridge weights, calibration."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    values: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Cosine features of standardized rows, values beyond five deviations drawn in."""
        z = np.clip((x - self.centre) / self.scale, -5, 5)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        raw = self.raw(x)
        calibrated = np.interp(raw, self.steps, self.values)
        return np.clip((1 - TIE_SHARE) * calibrated + TIE_SHARE * np.clip(raw, 0, 1), 0, 1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _with_raw(rows: DataFrame, model: QualityModel) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column("label"), pa.array(model.raw(_matrix(batch)))], ["label", "raw"])

    return rows.mapInArrow(run, "label double, raw double")


def fit_quality(
    rows: DataFrame, n_features: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 7
) -> QualityModel:
    """Fits on ``doc_id, x, label``; a fifth of the rows only calibrates.

    ``width`` is the kernel's standard deviation in units of the standardized statistics.
    Without labelled rows every document scores about one half.
    """
    rows = rows.withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0)
    size = len(document_statistics_names())
    moments = rows.agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(size)]), F.array(*[F.stddev_pop(F.col("x")[i]) for i in range(size)])
    ).first()
    random = np.random.default_rng(seed)
    centre, scale = (np.array([v or 0.0 for v in m]) for m in moments)
    model = QualityModel(
        centre,
        np.maximum(scale, 1e-3),
        random.normal(0, 1 / width, (size, n_features)),
        random.uniform(0, 2 * np.pi, n_features),
        np.zeros(n_features + 1),
        np.array([0.0]),
        np.array([0.5]),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, target = np.zeros((n_features + 1, n_features + 1)), np.zeros(n_features + 1)
        for batch in batches:
            if batch.num_rows:
                z = model.features(_matrix(batch))
                gram += z.T @ z
                target += z.T @ batch.column("label").to_numpy()
        yield pa.record_batch([pa.array([gram.tobytes()]), pa.array([target.tobytes()])], ["gram", "target"])

    parts = (
        rows.filter(~F.col("calibrates")).select("x", "label").coalesce(16).mapInArrow(sums, "gram binary, target binary")
    ).collect()
    gram = sum((np.frombuffer(p.gram) for p in parts), np.zeros((n_features + 1) ** 2)).reshape(n_features + 1, -1)
    target = sum((np.frombuffer(p.target) for p in parts), np.zeros(n_features + 1))
    n_rows = max(gram[-1, -1], 1)
    weights = np.linalg.solve(gram + ridge * n_rows / n_features * np.eye(n_features + 1), target)
    model = QualityModel(**{**model.__dict__, "weights": weights})

    kept_out = _with_raw(rows.filter("calibrates").select("x", "label"), model)
    if kept_out.isEmpty():
        return model
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(kept_out)
    return QualityModel(
        **{**model.__dict__, "steps": curve.boundaries.toArray(), "values": curve.predictions.toArray()}
    )


def document_statistics_names() -> tuple[str, ...]:
    """Names of the statistics in ``x``, in order."""
    return (
        "log_words", "log_chars", "word_length", "distinct_words", "letters", "capitals", "digits", "stops",
        "exclamations", "symbols", "log_lines", "distinct_lines",
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``document_statistics``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = pa.array(model.probability(_matrix(batch)))
                yield pa.record_batch([batch.column("doc_id"), scores], ["doc_id", "score"])

    kind = statistics.schema["doc_id"].dataType.simpleString()
    return statistics.select("doc_id", "x").mapInArrow(run, f"doc_id {kind}, score double")


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS, id_col: str = "doc_id", label_key: str = "doc_id"
) -> DataFrame:
    """``doc_id, score`` of every document, by a model of ``labels`` (``doc_id, quality``).

    At most about ``max_fit_rows`` labelled rows enter the fit; the statistics of all texts
    are computed once. Repeated rows are scored each; null ids too. Where ids are structs,
    ``label_key`` names the field that labels refer to, such as ``doc_id.id``.
    """
    statistics = saved(document_statistics(docs, id_col), "quality-statistics")
    chosen = F.broadcast(bounded_labels(labels, "quality", max_fit_rows).withColumnRenamed("doc_id", "labelled"))
    rows = statistics.join(chosen, F.col(label_key) == F.col("labelled")).select("doc_id", "x", "label")
    return score_quality(statistics, fit_quality(saved(rows, "quality-fit")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality probability of every document; a quarter of the ids never enters the fit."""
    labels = read_table(spark, data_dir, "labels").filter(id_remainder("doc_id", 4) != 2)
    scores = classify_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id",
        F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_AT).cast("int").alias("predicted"),
    )
