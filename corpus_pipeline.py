"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which the caller may
store before the next stage. All but the last return the columns of ``docs``; the last
returns the token rows. Rows that share an id but not a text are separate documents, null
ids included, and rows that repeat both count as copies. Null texts are empty texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_overlap
from quarry.llm.mixing import mix_sources
from quarry.llm.quality_classifier import ACCEPT_AT, classify_quality
from quarry.llm.simhash import near_duplicates
from quarry.llm.token_store import tokenized
from quarry.operators.lineage import saved
from quarry.session import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``key, text, source``, where the key tells apart texts that share an id."""
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    return docs.select(key.alias("key"), "text", "source")


def _join(docs: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    """Joins ``docs`` with ``verdict_id, verdict_key`` and what else ``verdicts`` has."""
    same = docs["doc_id"].eqNullSafe(verdicts["verdict_id"]) & (F.xxhash64(docs["text"]) == verdicts["verdict_key"])
    return docs.join(verdicts, same, how)


def _unkeyed(verdicts: DataFrame, *columns: str) -> DataFrame:
    return verdicts.select(
        F.col("doc_id.id").alias("verdict_id"), F.col("doc_id.text_key").alias("verdict_key"), *columns
    ).distinct()


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    scores = classify_quality(_keyed(docs), read_table(spark, data_dir, "labels"), id_col="key", label_key="doc_id.id")
    rejected = saved(_unkeyed(scores.filter(F.col("score") < ACCEPT_AT)), "rejected")
    return _join(docs, rejected, "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicates(_keyed(docs), id_col="key")
    first = saved(_unkeyed(groups.filter(F.col("doc_id") == F.col("component_id"))), "group-firsts")
    kept = _join(docs, first, "inner")
    return kept.dropDuplicates(["verdict_id", "verdict_key"]).select(*[docs[c] for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark."""
    overlap = benchmark_overlap(_keyed(docs), read_table(spark, data_dir, "benchmark"), id_col="key")
    return _join(docs, saved(_unkeyed(overlap.filter("n_hit > 0")), "contaminated"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources come near their target weights."""
    copies = saved(_unkeyed(mix_sources(_keyed(docs), id_col="key").filter("copies > 0"), "copies"), "mix-copies")
    repeated = _join(docs, copies.withColumnRenamed("copies", "verdict_copies"), "inner")
    return repeated.select(
        *[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), "verdict_copies")).alias("verdict_pass")
    ).drop("verdict_pass")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the token files and returns their rows: ``doc_id, start, n_tokens, ids``."""
    return tokenized(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``, storing what each returns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
