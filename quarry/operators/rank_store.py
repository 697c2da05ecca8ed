"""Undamped link rank kept in a folder and brought up to date by what new links change.

The folder holds ``links`` with their source's ``out_degree``, ``sources``, and ``rounds``: each
page's value after every round. Values are ranks without the factor 1/N, so new sources don't change
those of pages that they don't reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import rank_step, with_out_degree
from quarry.operators.lineage import Levels, saved


def store_ranks(sources: DataFrame, edges: DataFrame, path: str, iterations: int = 10) -> None:
    """Ranks the pages from the start and keeps every round; ``sources`` (``page``) and ``edges`` are distinct."""
    spark = sources.sparkSession
    sources.write.parquet(f"{path}/sources")
    with_out_degree(edges).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    rounds = Levels(spark.read.parquet(f"{path}/sources").withColumn("rank", F.lit(1.0)), path=f"{path}/rounds")
    for i in range(iterations):
        rounds.put(i + 1, rank_step(rounds.part(i), links))


def read_ranks(spark: SparkSession, path: str, iterations: int = 10) -> DataFrame:
    """``page, rank`` after the last round."""
    n = spark.read.parquet(f"{path}/sources").agg(F.count(F.lit(1))).scalar()
    return spark.read.parquet(f"{path}/rounds/level={iterations}").select("page", (F.col("rank") / n).alias("rank"))


def merge_links(spark: SparkSession, path: str, sources: DataFrame, edges: DataFrame, merged_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Writes the united sources and links to ``merged_path``.

    Returns the sources that are new, the pages that got a first or another link, and all links with
    their source's degree before (``old_degree``, null for a new link).
    """
    links, known = spark.read.parquet(f"{path}/links"), spark.read.parquet(f"{path}/sources")
    new_sources = saved(sources.join(known, "page", "left_anti"), "new-sources")
    new_links = saved(edges.join(links, ["src", "dst"], "left_anti"), "new-links")
    gained = saved(new_links.groupBy("src").agg(F.count(F.lit(1)).alias("more")), "gained")
    fresh = new_links.join(links.groupBy("src").agg(F.first("out_degree").alias("had")), "src", "left").select(
        "src", "dst", F.col("had").alias("out_degree"), F.lit(None).cast("long").alias("old_degree")
    )
    united = links.select("src", "dst", "out_degree", F.col("out_degree").alias("old_degree")).unionByName(fresh)
    united = united.join(gained, "src", "left").select(
        "src", "dst", (F.coalesce("out_degree", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("out_degree"), "old_degree"
    )
    known.unionByName(new_sources).write.parquet(f"{merged_path}/sources")
    united.write.parquet(f"{merged_path}/links")
    return new_sources, gained.select(F.col("src").alias("page")), spark.read.parquet(f"{merged_path}/links")


def refresh_ranks(spark: SparkSession, path: str, sources: DataFrame, edges: DataFrame, merged_path: str, iterations: int = 10) -> None:
    """Merges new sources and links into the ranks stored at ``path``; the result goes to ``merged_path``.

    In each round only pages whose value or links have changed pass something on: the difference
    between what they give now and what they gave before. Links of other pages are not followed.
    Without new links nothing changes.
    """
    new_sources, relinked, links = merge_links(spark, path, sources, edges, merged_path)

    def stored(i: int) -> DataFrame:
        return spark.read.parquet(f"{path}/rounds/level={i}").select("page", F.col("rank").alias("old"))

    changed = new_sources.select("page", F.lit(None).cast("double").alias("old"), F.lit(1.0).alias("rank"))
    rounds = Levels(stored(0).select("page", F.col("old").alias("rank")).unionByName(changed.select("page", "rank")), path=f"{merged_path}/rounds")
    for i in range(iterations):
        same = relinked.join(changed, "page", "left_anti").join(stored(i), "page").select("page", "old", F.col("old").alias("rank"))
        givers = changed.unionByName(same)
        before = F.coalesce(F.col("old") / F.col("old_degree"), F.lit(0.0))
        gifts = givers.join(links, givers["page"] == links["src"]).select(
            F.col("dst").alias("page"), (F.col("rank") / F.col("out_degree") - before).alias("gift")
        )
        sums = gifts.groupBy("page").agg(F.sum("gift").alias("gift"))
        known = stored(i + 1)
        changed = saved(
            sums.join(known, "page", "left").filter("old IS NULL OR gift <> 0")
            .select("page", "old", (F.coalesce("old", F.lit(0.0)) + F.col("gift")).alias("rank")),
            "changed-ranks",
        )
        rest = known.join(changed, "page", "left_anti").select("page", F.col("old").alias("rank"))
        rounds.put(i + 1, rest.unionByName(changed.select("page", "rank")))
