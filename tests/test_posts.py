"""Post feed jobs on hand-made rows: tag rules, windows, pairs and late arrivals."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.windows import tag_rows, trending_tags, windowed_tag_counts
from quarry.plans import posts as post_jobs
from tests.oracle import assert_same, data_dir
from quarry.session import read_table
from quarry.sources.schemas import POSTS_SCHEMA

T0 = dt.datetime(2026, 6, 11, 10, 0, 0)


def _posts(spark, rows):
    """rows: (post_id, minutes after T0, hashtags). Other columns are null; text is made up."""
    full = [
        (pid, "en", T0 + dt.timedelta(minutes=m), None, None, "t", "t", 0, 0, tags, None, None, "x", None, None, None)
        for pid, m, tags in rows
    ]
    return spark.createDataFrame(full, POSTS_SCHEMA)


def test_tags_are_split_exactly(spark):
    df = _posts(spark, [(1, 0, "Goal,goal,Goal, Goal,"), (2, 0, ""), (3, 0, None), (None, 0, "Goal")])
    got = sorted(r["tag"] for r in tag_rows(df).collect())
    assert got == ["", "", " Goal", "Goal", "Goal", "goal"]


def test_sliding_windows_are_half_open_and_threshold_is_strict(spark):
    # 10:30 lies in [10:00, 11:00) and [10:30, 11:30) but not in [09:30, 10:30)
    df = _posts(spark, [(1, 30, "a"), (2, 31, "a"), (3, 59, "a"), (4, 60, "a")])
    counts = {
        (r["window_start"].replace(tzinfo=None), r["tag"]): r["n"]
        for r in windowed_tag_counts(tag_rows(df)).collect()
    }
    assert counts[(T0, "a")] == 3
    assert counts[(T0 + dt.timedelta(minutes=30), "a")] == 4
    assert counts[(T0 + dt.timedelta(minutes=60), "a")] == 1
    assert (T0 - dt.timedelta(minutes=30), "a") not in counts
    assert trending_tags(df, above=3).count() == 1
    assert trending_tags(df, above=4).count() == 0


def test_top_k_breaks_ties_by_tag(spark):
    df = _posts(spark, [(1, 0, "b,a"), (2, 0, "c")])
    got = [(r["rank"], r["tag"]) for r in post_jobs.top_k(post_jobs.tag_totals(df), [F.desc("n"), F.asc("tag")], 2).collect()]
    assert got == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("chunk_seconds", [1, 60, 10**6])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_late_arrivals_match_sql(spark, sf, chunk_seconds):
    folder = data_dir(sf)
    posts, arrivals = (read_table(spark, folder, name) for name in ("posts", "post_arrivals"))
    late = post_jobs.late_arrivals(posts, arrivals, chunk_seconds=chunk_seconds)
    assert late.count() > 0
    assert_same(late, post_jobs.LATE_POSTS_SQL, folder)


def test_cooccurrence_counts_each_post_once(spark):
    df = _posts(spark, [(1, 0, "a,b,a,"), (1, 0, "a,b,a,"), (2, 0, "b,a,c"), (3, 0, "c")])
    df.createOrReplaceTempView("cooc_input")
    tags = F.array_sort(F.array_distinct(F.filter(F.split("hashtags", ",", -1), lambda t: t != "")))
    from quarry.functions.arrays import ordered_pairs_within

    pairs = df.dropDuplicates(["post_id"]).select(F.explode(ordered_pairs_within(tags)).alias("p"))
    got = {(r["p"]["a"], r["p"]["b"]) for r in pairs.collect()}
    assert got == {("a", "b"), ("a", "c"), ("b", "c")}


def test_word_count_keeps_empty_tokens(spark):
    from quarry.operators.text import word_count

    df = spark.createDataFrame([(" a  b ",), ("a",), (None,)], "text string")
    got = {r["word"]: r["n"] for r in word_count(df).collect()}
    assert got == {"": 3, "a": 2, "b": 1}
    assert sum(got.values()) == 4 + 1 + 1
