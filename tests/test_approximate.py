"""Approximate jobs stay within their error bounds of the exact answers."""

import math

import pandas as pd
from pyspark.sql import functions as F

from quarry.plans import clinical, posts
from quarry.plans.posts import authors_by_range, summarize_daily_authors
from quarry.session import scratch_path
from tests.oracle import data_dir


def _exact_quantile(values, q):
    ordered = sorted(values)
    need = math.ceil(q * len(ordered) - 1e-12)
    return ordered[max(need, 1) - 1]


def test_cholesterol_quartiles_within_two_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r["heart_disease"], r["q"]): r["value"] for r in clinical.cholesterol_quantiles_approx(spark, folder).collect()}
    pdf = pd.read_parquet(f"{folder}/patients.parquet", columns=["heart_disease", "cholesterol"])
    kept = pdf[pdf["cholesterol"].notna() & (pdf["cholesterol"] > 0)]
    assert len(got) == 2 * 3
    for (label, q), value in got.items():
        exact = _exact_quantile(kept[kept["heart_disease"] == label]["cholesterol"].tolist(), q)
        assert abs(value - exact) <= 0.02 * exact


def test_daily_authors_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r["post_date"]: r["n_authors"] for r in posts.distinct_authors_daily_approx(spark, folder).collect()}
    pdf = pd.read_parquet(f"{folder}/posts.parquet", columns=["author_name", "posted_at"]).dropna()
    exact = pdf.groupby(pdf["posted_at"].dt.date)["author_name"].nunique()
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_authors_of_any_range_of_days(spark):
    """Made-up posts: on day d, authors d * 400 to d * 400 + 999 are active."""
    days = spark.range(6).withColumnRenamed("id", "day")
    rows = days.select("day", F.explode(F.sequence(F.col("day") * 400, F.col("day") * 400 + 999)).alias("author"))
    posts = rows.select(
        F.timestamp_seconds(F.lit(1_780_000_000) + F.col("day") * 86400).alias("posted_at"), F.col("author").cast("string").alias("author_name")
    )
    path = scratch_path(spark, "daily-authors")
    summarize_daily_authors(posts.unionByName(posts), path)
    found = authors_by_range(spark.read.parquet(path)).collect()
    assert len(found) == 21
    for r in found:
        exact = 1000 + 400 * (r["last_date"] - r["first_date"]).days
        assert abs(r["n_authors"] / exact - 1) < 0.05
