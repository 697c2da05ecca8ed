"""Rule-based quality filter, evaluated as a short-circuit cascade.

Counts that every document needs are computed once. The rules then run in the order
of most rejections per unit of cost, both estimated on a sample, and a document leaves
the cascade at the first rule that rejects it. The order changes the work, never the
verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import word_array
from quarry.session import read_table

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which the SQL condition ``rejects`` holds.

    The condition may use ``text`` and the columns of ``text_counts``. A condition that
    gives null rejects nothing.
    """

    name: str
    rejects: str


RULES = (
    Rule("symbols", "n_symbols > 0.3 * n_words"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
    Rule("duplicate_lines", "n_dup_lines >= 3 AND 2 * n_dup_lines > n_lines"),
    Rule("shouting", r"2 * length(regexp_replace(text, '[^A-Z]+', '')) > word_chars"),
    Rule("few_letters", r"2 * length(regexp_replace(text, '[^\\p{L}]+', '')) < word_chars"),
)


def _covered(starts: Column, width: int) -> Column:
    """Positions covered by windows of ``width`` that begin at the sorted ``starts``."""
    gaps = F.transform(
        starts,
        lambda p, i: F.when(i + 1 < F.size(starts), F.least(F.get(starts, i + 1) - p, F.lit(width))).otherwise(width),
    )
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id, text`` and the counts that the rules use.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier
    line; ``n_repeat_words``, words inside five-word windows that occur twice or more.
    Null and blank texts count zero everywhere. Each window is hashed once; only texts
    in which a hash recurs sort their windows, so the work is near linear in the text.
    """
    words = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        word_array(F.col(text_col)).alias("words"),
        F.filter(
            F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("lines"),
    )
    last = F.size("words") - REPEAT_WINDOW
    windows = words.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            last >= 0,
            F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.xxhash64(*[F.get(F.col("words"), i + k) for k in range(REPEAT_WINDOW)]),
            ),
        ).alias("hashes"),
    )
    counts = ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    ordered = windows.select(
        *counts,
        F.when(
            F.size(F.array_distinct("hashes")) < F.size("hashes"),
            F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ).alias("ordered"),
    )
    at = F.col("ordered")
    repeated = ordered.select(
        *counts,
        F.sort_array(
            F.transform(
                F.filter(
                    at,
                    lambda w, k: F.coalesce(F.get(at, k - 1)["h"] == w["h"], F.lit(False))
                    | F.coalesce(F.get(at, k + 1)["h"] == w["h"], F.lit(False)),
                ),
                lambda w: w["i"],
            )
        ).alias("starts"),
    )
    covered = F.coalesce(_covered(F.col("starts"), REPEAT_WINDOW), F.lit(0))
    return repeated.select(*counts, covered.cast("long").alias("n_repeat_words"))


def cheapest_first(counts: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000) -> list[Rule]:
    """The rules by rejections per second, both measured on ``sample_rows`` documents.

    The sample decides only the order. It comes from the first partitions that hold enough
    documents and leaves out texts above a megabyte, so its cost does not follow the table.
    Rules that reject nothing in it come last, cheapest first; so do all rules of an empty table.
    """
    some = counts.filter(F.octet_length(F.coalesce("text", F.lit(""))) < 1_000_000).take(sample_rows)
    sample = counts.sparkSession.createDataFrame(some, counts.schema).persist()

    def timed(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - began, hits

    timed("n_words < 0")
    idle = min(timed("n_words < 0")[0] for _ in range(2))
    measured = []
    for rule in rules:
        seconds, hits = timed(rule.rejects)
        cost = max(seconds - idle, 1e-4)
        measured.append((-hits / cost, cost, rule.name, rule))
    sample.unpersist()
    return [rule for *_, rule in sorted(measured, key=lambda m: m[:3])]


def judge(counts: DataFrame, ordered_rules: list[Rule]) -> DataFrame:
    """Adds ``base_failed`` and ``rejected_by``, the first rule in order that rejects.

    ``base_failed`` marks texts of fewer than ten words or with over a fifth of their words
    in repeated windows; they skip the cascade. Both are decided without nulls.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    cascade = F.when(base_failed, F.lit("base"))
    for rule in ordered_rules:
        cascade = cascade.when(F.expr(rule.rejects), F.lit(rule.name))
    return counts.select(*counts.columns, base_failed.alias("base_failed"), cascade.alias("rejected_by"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    counts = text_counts(read_table(spark, data_dir, "documents"))
    return judge(counts, cheapest_first(counts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("rejected_by").isNull().alias("kept"),
    )
