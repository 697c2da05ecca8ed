"""Toxicity scores from a factorization machine over hashed terms.

Terms are lower-cased words and word beginnings, hashed into buckets. The buckets whose
presence goes with the label are kept; the machine learns a weight for each and, through
factor vectors, one for each pair, so that two terms can matter together more than their
sum says.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import bounded_labels, id_remainder
from quarry.operators.lineage import saved
from quarry.session import read_table

MAX_FIT_ROWS = 20_000
FLAG_AT = 0.7
BUCKETS = 1 << 20
STEM_LENGTHS = (4, 5, 6)
WORD = re.compile(r"\w+")
# Words whose buckets a worker remembers before it starts afresh.
MEMO_WORDS = 500_000


def term_buckets(word: str) -> tuple[int, ...]:
    """Buckets of a lower-cased word and of its beginnings."""
    terms = [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n)]
    return tuple(xxhash.xxh64_intdigest(t) % BUCKETS for t in terms)


class TermReader:
    """Maps texts to the sorted distinct features of their words, remembering words."""

    def __init__(self, features_of: Callable[[str], tuple[int, ...]]):
        self.features_of, self.memo = features_of, {}

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            features = self.memo.get(word)
            if features is None:
                features = self.memo[word] = self.features_of(word)
            if features:
                found.update(features)
        return np.array(sorted(found), dtype=np.int64)


def _logistic(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def _feature_value(n_active: np.ndarray) -> np.ndarray:
    """Value of each present feature; it falls slowly with their number, so one telling term still counts."""
    return np.maximum(n_active, 1) ** -0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Kept buckets (sorted), bias, and each bucket's weight and factor vector."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def reader(self) -> TermReader:
        index = {int(b): i for i, b in enumerate(self.buckets)}
        return TermReader(lambda word: tuple(index[b] for b in term_buckets(word) if b in index))

    def probability(self, active: np.ndarray) -> float:
        """Probability for one document, given its kept features."""
        value = np.array([self.bias])
        if len(active):
            x = _feature_value(np.array([len(active)]))
            own = self.factors[active] * x
            value = value + self.weights[active].sum() * x + 0.5 * ((own.sum(0) ** 2).sum() - (own**2).sum())
        return float(_logistic(value)[0])


def _bucket_counts(rows: DataFrame) -> np.ndarray:
    """Documents with each bucket by label, row 0 for label 0; the last column counts all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = TermReader(term_buckets), np.zeros((2, BUCKETS + 1), dtype=np.int32)
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist()):
                counts[int(label > 0), reader(text.as_py())] += 1
                counts[int(label > 0), BUCKETS] += 1
        label, bucket = counts.nonzero()
        names = ["label", "bucket", "n"]
        yield pa.record_batch([pa.array(label), pa.array(bucket), pa.array(counts[label, bucket].astype(np.int64))], names)

    total = np.zeros((2, BUCKETS + 1))
    summed = (
        rows.mapInArrow(count, "label long, bucket long, n long")
        .groupBy("bucket")
        .pivot("label", [0, 1])
        .sum("n")
        .filter(F.coalesce(F.col("0"), F.lit(0)) + F.coalesce(F.col("1"), F.lit(0)) >= 3)
    ).toPandas()
    for label in (0, 1):
        total[label, summed["bucket"]] = summed[str(label)].fillna(0)
    return total


def select_buckets(counts: np.ndarray, most: int, least_chi2: float = 20.0) -> np.ndarray:
    """Buckets seen in three documents or more whose presence depends on the label.

    Dependence is the chi-square statistic of the two-by-two table; the ``most`` strongest
    above ``least_chi2`` are kept.
    """
    clean, toxic = counts[:, -1]
    without, within = counts[:, :-1]
    total, present = clean + toxic, without + within
    spread = present * (total - present) * clean * toxic
    chi2 = np.where(
        (present >= 3) & (spread > 0),
        total * (within * (clean - without) - without * (toxic - within)) ** 2 / np.maximum(spread, 1),
        0,
    )
    strongest = np.argsort(-chi2, kind="stable")[:most]
    return np.sort(strongest[chi2[strongest] >= least_chi2])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` from each start to the next; all runs have rows."""
    return np.add.reduceat(values, starts, axis=0)


def _train(
    active: list[np.ndarray], labels: np.ndarray, n_features: int, n_factors: int, steps: int, seed: int,
    toxic_weight: float,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Full-batch Adam on the logistic loss over documents given as lists of features."""
    random = np.random.default_rng(seed)
    lengths = np.array([len(a) for a in active], dtype=np.int64)
    some = lengths > 0
    importance = np.where(labels > 0, toxic_weight, 1.0) / max(len(labels), 1)
    table = np.hstack([np.zeros((n_features, 1)), random.normal(0, 0.05, (n_features, n_factors))])
    bias = 0.0
    if not some.any():
        return bias, table[:, 0], table[:, 1:]
    features, lengths = np.concatenate([a for a in active if len(a)]), lengths[some]
    starts, row = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(lengths)), lengths)
    x, wanted = _feature_value(lengths)[row, None], labels[some]
    mean, square = np.zeros(table.size + 1), np.zeros(table.size + 1)
    for step in range(1, steps + 1):
        taken = table[features] * x
        total = _sums(taken, starts)
        own = _sums(taken[:, 1:] ** 2, starts).sum(1)
        score = bias + total[:, 0] + 0.5 * ((total[:, 1:] ** 2).sum(1) - own)
        error = (_logistic(score) - wanted) * importance[some]
        slope = np.hstack([x, x * (total[row, 1:] - taken[:, 1:])]) * error[row, None]
        gradient = np.stack([np.bincount(features, s, n_features) for s in slope.T], axis=1) + 1e-6 * table
        blank = ((_logistic(np.full(1, bias)) - labels[~some]) * importance[~some]).sum()
        flat = np.append(gradient.ravel(), error.sum() + blank)
        mean = 0.9 * mean + 0.1 * flat
        square = 0.999 * square + 0.001 * flat**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        table, bias = table - move[:-1].reshape(table.shape), bias - float(move[-1])
    return bias, table[:, 0].copy(), table[:, 1:].copy()


def fit_toxicity(
    rows: DataFrame, max_features: int = 4096, n_factors: int = 4, steps: int = 300, toxic_weight: float = 5.0,
    seed: int = 7,
) -> ToxicityModel:
    """Fits on ``text, label``, a table of bounded size.

    A missed toxic document costs ``toxic_weight`` times as much as a flagged clean one.
    Without rows, or when no term goes with the label, all scores are one half.
    """
    buckets = select_buckets(_bucket_counts(rows), max_features)
    shape = ToxicityModel(buckets, 0.0, np.zeros(len(buckets)), np.zeros((len(buckets), n_factors)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = shape.reader()
        for batch in batches:
            found = pa.array([reader(t.as_py()).tolist() for t in batch.column("text")], pa.list_(pa.int64()))
            yield pa.record_batch([found, batch.column("label")], ["active", "label"])

    read = rows.mapInArrow(features, "active array<long>, label double").toPandas()
    active = [np.asarray(a, dtype=np.int64) for a in read["active"]]
    labels = (read["label"].to_numpy(dtype=float) > 0).astype(float)
    return ToxicityModel(buckets, *_train(active, labels, len(buckets), n_factors, steps, seed, toxic_weight))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row; null and empty texts get the score of no term."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = model.reader()
        for batch in batches:
            scores = pa.array([model.probability(reader(t.as_py())) for t in batch.column("text")], pa.float64())
            yield pa.record_batch([batch.column("doc_id"), scores], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def classify_toxicity(docs: DataFrame, labels: DataFrame, max_fit_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """``doc_id, score`` of every document, by a model of ``labels`` (``doc_id, toxic``).

    About ``max_fit_rows`` labelled documents at most enter the fit, which runs on the driver over
    the numbers of their terms: at most ``max_fit_rows`` times 4,096 of 8 bytes each, about 650 MB
    with the default, and a few percent of that for texts of usual length. Every row gets a score,
    repeated rows and those without an id too; rows without an id never enter the fit.
    """
    chosen = bounded_labels(labels, "toxic", max_fit_rows)
    rows = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "toxicity-fit")
    return score_toxicity(docs, fit_toxicity(rows))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity probability of every document; a third of the ids never enters the fit."""
    labels = read_table(spark, data_dir, "labels").filter(id_remainder("doc_id", 3) != 1)
    scores = classify_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select(
        "doc_id",
        F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= FLAG_AT).cast("int").alias("predicted"),
    )
