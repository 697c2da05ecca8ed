"""Sums over arriving rows from which a linear model can be fitted at any time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

COUNT = "one"


def _product(a: str, b: str) -> str:
    return f"{a} * {b}"


def keep_moments(
    rows: DataFrame, path: str, checkpoint: str, categories: Sequence[str], numbers: Sequence[str], available_now: bool = False
) -> StreamingQuery:
    """Adds every batch of a stream to sums of products of ``numbers``, one row for each combination of ``categories``.

    Categories stay as they are in the sums, so codes may change later without reading any row
    again. Batch ``n`` writes version ``n``, which is the version before it and the batch. So a
    batch that is repeated after a failure replaces what it wrote, and counts once.
    """
    spark = rows.sparkSession
    pairs = list(combinations_with_replacement([COUNT, *numbers], 2))
    terms = rows.select(*categories, F.lit(1.0).alias(COUNT), *[F.col(c).cast("double").alias(c) for c in numbers])
    products = terms.select(*categories, *[(F.col(a) * F.col(b)).alias(_product(a, b)) for a, b in pairs])
    spark.createDataFrame([], products.schema).write.mode("ignore").parquet(f"{path}/version=-1")

    def add(batch: DataFrame, number: int) -> None:
        before = latest_moments(spark, path, before=number).select(batch.columns)
        sums = [F.sum(F.col(f"`{_product(a, b)}`")).alias(_product(a, b)) for a, b in pairs]
        batch.unionByName(before).groupBy(*categories).agg(*sums).write.mode("overwrite").parquet(f"{path}/version={number}")

    writer = products.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_moments(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest version that ``keep_moments`` has written, or the newest ``before`` a batch."""
    versions = spark.read.schema(spark.read.parquet(f"{path}/version=-1").schema.add("version", "long")).parquet(path)
    if before is not None:
        versions = versions.filter(F.col("version") < before)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(newest)).drop("version")


def ridge_from_moments(
    moments: DataFrame, categories: Sequence[str], features: Sequence[str], label: str, penalty: float = 1.0
) -> list[tuple[str, float]]:
    """``(feature, coefficient)`` and the intercept of the least-squares fit with ``penalty`` on squared weights.

    A category enters as its code: 0 for its most frequent value, then 1 and so on, ties by value.
    The intercept has no penalty. Without rows there is no model and the list is empty.
    """
    n = F.col(f"`{_product(COUNT, COUNT)}`")
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value"), n.alias("n")) for c in categories]))
    counts = moments.select(values).groupBy("name", "value").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("n"), "value")) - 1
    codes = counts.select("name", "value", place.cast("double").alias("code"))
    coded = moments
    for c in categories:
        coded = coded.join(codes.filter(F.col("name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c} code")), c)

    order = [COUNT, *(c for c in features if c not in categories), label]

    def total(a: str, b: str) -> F.Column:
        """The sum of ``a * b``: codes are the same for all rows of a combination."""
        factor, left = F.lit(1.0), []
        for term in (a, b):
            if term in categories:
                factor = factor * F.col(f"`{term} code`")
                left.append(COUNT)
            else:
                left.append(term)
        return F.sum(factor * F.col(f"`{_product(*sorted(left, key=stored.index))}`"))

    # Products are stored once, in the order of the columns that hold them.
    stored = sorted(order, key=lambda t: moments.columns.index(_product(COUNT, t)))
    terms = [COUNT, *features, label]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = coded.agg(*[total(terms[i], terms[j]).alias(f"s{i}_{j}") for i, j in pairs]).first()
    if not sums[0]:
        return []
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), value in zip(pairs, sums):
        gram[i, j] = gram[j, i] = value
    mean = gram[0, 1:] / gram[0, 0]
    centred = gram[1:, 1:] - gram[0, 0] * np.outer(mean, mean)
    weights = np.linalg.solve(centred[:-1, :-1] + penalty * np.eye(len(features)), centred[:-1, -1])
    return [*zip(features, weights.tolist()), ("intercept", float(mean[-1] - mean[:-1] @ weights))]
