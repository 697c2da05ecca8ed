"""Event-time windows: counts of comma-separated tags, and unbroken runs of events.

The tag counts serve batch and streaming: the same function runs on a table or on a
stream read from files, so a drained stream gives exactly the batch result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.strings import split_delimited
from quarry.session import utc_instant


def tag_rows(
    posts: DataFrame,
    time_col: str = "posted_at",
    tags_col: str = "hashtags",
    required: Sequence[str] = ("post_id",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per tag occurrence: ``event_time`` (TIMESTAMP) and ``tag``, plus ``keep``.

    Rows with a null time, tag list or ``required`` column are dropped. The list is
    split at every comma and each piece is a tag exactly as written: untrimmed,
    case-sensitive, an empty piece is the empty tag and a repeated tag counts again.
    """
    cond = F.col(time_col).isNotNull() & F.col(tags_col).isNotNull()
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return posts.filter(cond).select(
        *keep,
        utc_instant(posts, time_col).alias("event_time"),
        F.explode(split_delimited(F.col(tags_col), ",")).alias("tag"),
    )


def windowed_tag_counts(
    tags: DataFrame, size: str = "60 minutes", slide: str = "30 minutes", time_col: str = "event_time"
) -> DataFrame:
    """Counts per window and tag, with flat ``window_start, window_end, tag, n``.

    Windows are half-open and aligned to the Unix epoch; with ``slide < size`` each
    event lies in ``size / slide`` windows, with ``slide == size`` in one.
    """
    return (
        tags.groupBy(F.window(F.col(time_col), size, slide).alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "tag",
            "n",
        )
    )


def trending_tags(
    posts: DataFrame,
    size: str = "60 minutes",
    slide: str = "30 minutes",
    above: int = 100,
    time_col: str = "posted_at",
    tags_col: str = "hashtags",
    required: Sequence[str] = ("post_id",),
) -> DataFrame:
    """Sliding-window tag counts strictly above ``above``.

    Returns ``window_start, window_end, tag, n``. Works on batch and streaming input.
    """
    counts = windowed_tag_counts(tag_rows(posts, time_col, tags_col, required), size, slide)
    return counts.filter(F.col("n") > F.lit(above))


def unbroken_runs(
    events: DataFrame, holds: Column, key: str, time_col: str, id_col: str, *measures: Column, chunk_seconds: int = 3600
) -> DataFrame:
    """The longest runs of successive events of one ``key`` for which ``holds`` is true.

    Events go by ``time_col`` (a TIMESTAMP), ties by ``id_col``; those without a key are left out.
    All events of a run have the same number of breaks before them. Breaks are counted inside
    chunks of ``chunk_seconds`` and over the chunks' totals, so no task sorts all events of a busy
    key. Returns ``key, first_id, started_at, ended_at, n`` and the ``measures`` over each run.
    """
    chunk = F.floor(F.unix_timestamp(time_col) / chunk_seconds)
    marked = events.withColumns({"_chunk": chunk, "_break": F.when(holds, 0).otherwise(1)})
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = marked.groupBy(key, "_chunk").agg(F.sum("_break").alias("_breaks")).select(
        key, "_chunk", F.coalesce(F.sum("_breaks").over(earlier), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy(key, "_chunk").orderBy(time_col, id_col).rowsBetween(Window.unboundedPreceding, 0)
    counted = marked.withColumn("_inside", F.sum("_break").over(inside)).filter("_break = 0").join(totals, [key, "_chunk"])
    return counted.groupBy(key, (F.col("_before") + F.col("_inside")).alias("_run")).agg(
        F.min(F.struct(time_col, id_col))[id_col].alias("first_id"),
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        F.count(F.lit(1)).alias("n"),
        *measures,
    ).drop("_run")
