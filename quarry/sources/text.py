"""Text line sources and the page-link line format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import split_whitespace


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line (column ``value``) across one or more text files."""
    return spark.read.text(list(paths) if not isinstance(paths, str) else paths)


def link_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Tokens of each non-blank link line: ``src`` (first token) and ``targets`` (the rest).

    Lines split at runs of Unicode white space; blank lines are dropped. A line that
    holds only a page id gives an empty ``targets`` array.
    """
    tokens = split_whitespace(F.col(line_col))
    return (
        lines.select(tokens.alias("t"))
        .filter(F.size("t") > 0)
        .select(
            F.get(F.col("t"), 0).alias("src"),
            F.slice(F.col("t"), 2, F.size("t") - 1).alias("targets"),
        )
    )


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adjacency lists: one row per distinct source with its distinct targets, sorted.

    Lines of the same source, in any file, are merged.
    """
    return (
        link_tokens(lines, line_col)
        .select("src", F.explode_outer("targets").alias("dst"))
        .groupBy("src")
        .agg(F.array_sort(F.collect_set("dst")).alias("targets"))
    )


def link_edges_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct directed ``(src, dst)`` pairs of the link lines; self-loops are kept."""
    return (
        link_tokens(lines, line_col)
        .select("src", F.explode("targets").alias("dst"))
        .distinct()
    )
