"""Streaming jobs: sliding-window tag counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.windows import tag_rows, windowed_tag_counts
from quarry.streaming.sinks import sink_append, sink_complete


def stream_trending_tags(
    posts: DataFrame,
    size: str = "60 minutes",
    slide: str = "30 minutes",
    above: int = 100,
    delay: str = "24 hours",
    mode: str = "complete",
    required: Sequence[str] = ("post_id",),
) -> DataFrame:
    """Windowed tag counts over a stream of posts, with a watermark of ``delay``.

    ``mode='complete'``: all window counts are kept and re-emitted every trigger, so
    no late row is lost and the drained result equals the batch job; the state grows
    with the number of windows. ``mode='append'``: a window is emitted once, after the
    watermark passes its end; rows behind the watermark are dropped and the state
    stays bounded by ``delay``.
    """
    if mode not in ("complete", "append"):
        raise ValueError("mode must be 'complete' or 'append'")
    tags = tag_rows(posts, required=required).withWatermark("event_time", delay)
    counts = windowed_tag_counts(tags, size, slide)
    return counts.filter(F.col("n") > F.lit(above))


def start_trending_tags(
    posts: DataFrame,
    name: str,
    checkpoint: str,
    mode: str = "complete",
    path: str | None = None,
    available_now: bool = False,
    every: str | None = "5 seconds",
    **params,
) -> StreamingQuery:
    """Starts ``stream_trending_tags`` into a sink named ``name`` with a checkpoint."""
    counts = stream_trending_tags(posts, mode=mode, **params)
    if mode == "complete":
        return sink_complete(counts, name, checkpoint, every=every, available_now=available_now)
    return sink_append(counts, name, checkpoint, path=path, every=every, available_now=available_now)
