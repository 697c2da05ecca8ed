"""General relational operators: projection, aggregates, ordering and SQL.

Most are thin, named compositions of DataFrame calls so that jobs read as a sequence
of steps; each documents the Spark plan it produces.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.strings import strip


# Projections


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename in one step: ``{new_name: source column or expression}``.

    Source names may contain spaces (``' source airport'``); they are quoted.
    """
    cols = []
    for new, src in mapping.items():
        c = F.col(f"`{src}`") if isinstance(src, str) else src
        cols.append(c.alias(new))
    return df.select(*cols)


def trim_columns(df: DataFrame, characters: str | None = None) -> DataFrame:
    """Strips column names and string values (other types kept): of white space, or of ``characters`` only."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            c = strip(c) if characters is None else F.trim(c, F.lit(characters))
        cols.append(c.alias(field.name.strip(characters)))
    return df.select(*cols)


# Aggregates


def filtered_mean(df: DataFrame, expr: Column, cond: Column) -> DataFrame:
    """``n``, ``total`` and ``mean`` of ``expr`` over rows where ``cond`` holds.

    One pass with map-side partial sums. With no rows, ``n`` is 0, ``total`` 0 and
    ``mean`` null.
    """
    kept = df.select(expr.alias("v")).filter(cond)
    return kept.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("total"),
        F.avg("v").alias("mean"),
    )


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key, column ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def group_rate(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Per key: group size ``n`` and ``rate``, the mean of a 0/1 ``flag``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(flag).cast("double")).alias("rate")
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: ``n`` non-null values, ``mean``, sample ``stddev``, ``min_value``, ``max_value``.

    All columns are summarized in one aggregation (one scan, map-side partial
    aggregates), then reshaped into one row per column. Values stay numbers.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__sd"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(f"{c}__n").cast("long").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
            )
            for c in cols
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


# Ordering


def top_k(df: DataFrame, keys: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in the order ``keys``, numbered 1 to ``k`` in ``rank_col``.

    ``keys`` must end in a unique tie-breaker for the result to be unique. Spark runs
    this as a per-partition top-k followed by a merge of at most ``k`` rows per
    partition; the numbering then runs over those ``k`` rows only.
    """
    best = df.orderBy(*keys).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)))


# SQL


def sql_query(spark: SparkSession, text: str, args: Mapping | None = None, **views: DataFrame) -> DataFrame:
    """Runs SQL over DataFrames named in ``views`` (``{name}`` in the text).

    No global temporary view is created, so concurrent jobs cannot clash on names.
    ``args`` binds named parameters (``:name``).
    """
    return spark.sql(text, args=dict(args) if args else None, **views)
