"""Unbroken runs of events against a plain walk through them."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.windows import unbroken_runs


@pytest.mark.parametrize("chunk_seconds", [1, 7, 3600])
def test_runs_equal_walking_through_the_events(spark, chunk_seconds):
    random = np.random.default_rng(5)
    rows = [(i, "ab"[int(random.random() < 0.2)], int(random.integers(-60, 60)), float(random.integers(0, 4))) for i in range(200)]
    expected = set()
    for key in "ab":
        events = sorted((t, i, v) for i, k, t, v in rows if k == key)
        for cold, run in itertools.groupby(events, lambda e: e[2] <= 2):
            run = list(run)
            if cold:
                expected.add((key, run[0][1], run[0][0], run[-1][0], len(run), min(v for _, _, v in run)))
    events = spark.createDataFrame([*rows, (999, None, 0, 0.0)], "id long, k string, t int, v double").withColumn("t", F.timestamp_seconds("t"))
    runs = unbroken_runs(events, F.col("v") <= 2, "k", "t", "id", F.min("v").alias("low"), chunk_seconds=chunk_seconds)
    found = runs.withColumns({c: F.unix_timestamp(c) for c in ("started_at", "ended_at")})
    assert {tuple(r) for r in found.collect()} == expected
