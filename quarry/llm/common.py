"""Helpers shared by the corpus operators: word arrays, labels, folds and sums over tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_array(text: Column) -> Column:
    """The words of a text, split at ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only, so that lengths and other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def bounded_labels(labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, label`` of about ``max_rows`` labelled rows, chosen by a hash of the id.

    Tables within the bound are taken whole. Rows without an id or a label are left out;
    an id with several labels gets their smallest. Reruns choose the same rows.
    """
    known = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    share = min(1.0, max_rows / max(known.count(), 1))
    return known.filter(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))


def id_remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the id as text modulo ``divisor``: a fold that any tool can reproduce."""
    return F.crc32(F.col(id_col).cast("string")) % divisor


def summed(rows: DataFrame, read: Callable[[pa.RecordBatch], np.ndarray], kind: str = "double", size: int = 0) -> np.ndarray:
    """The sum of ``read(batch)`` over all rows: each task adds up its own, Spark the tasks' sums.

    Without rows it is ``size`` zeros.
    """
    schema = pa.list_(pa.float64() if kind == "double" else pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [sum(read(batch) for batch in batches if batch.num_rows)]
        yield pa.record_batch([pa.array([f.tolist() for f in found if np.size(f) > 1], schema)], ["part"])

    parts = rows.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("place", "value"))
    totals = sorted(parts.groupBy("place").agg(F.sum("value")).collect())
    return np.array([total for _, total in totals]) if totals else np.zeros(size)


def row_parts(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose rows have ``sizes`` of about ``most`` together; a larger row goes alone."""
    bounds = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1).tolist(), batch.num_rows]
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end > start:
            yield batch.slice(start, end - start)
