"""Finds benchmark passages in documents by a prefix-filtered join.

A benchmark item is cut into windows of ten words. A document can hold a window only if it
holds the window's rarest shingle, so only that one is joined; its place in the window fixes
where the window would begin, and so whether the document is long enough. Each candidate is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import UPPER
from quarry.operators.lineage import saved
from quarry.session import read_table

WINDOW = 10
SHINGLE = 3
# Up to this many benchmark shingles (8 bytes each) are sent to every executor.
BROADCAST_SHINGLES = 2_000_000
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A to Z lower-cased; null has none."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lowered, BREAKS), "")


def _from(words: Column, start: int) -> Column:
    return F.slice(words, start + 1, F.greatest(F.size(words) - start, F.lit(0)))


def _shingles(rows: DataFrame, keep: list[str], sizes: list[int]) -> DataFrame:
    """``keep`` columns, ``pos`` and ``shingle``: a hash for each size at each word of ``words``."""
    words = F.col("words")
    shifted = F.arrays_zip(*[_from(words, k).alias(f"w{k}") for k in range(max(sizes))])
    placed = rows.select(*keep, F.posexplode(shifted).alias("pos", "at"))
    hashes = [F.xxhash64(*[F.col(f"at.w{k}") for k in range(size)]) for size in sizes]
    one = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    return placed.select(*keep, "pos", one.alias("shingle"))


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``words, items``: each distinct window with the sorted ids, as text, of its items.

    An item of fewer than ten words is one window; one without words has none.
    """
    words = items.select(F.col(id_col).cast("string").alias("item_id"), plain_words(F.col(text_col)).alias("words"))
    last = F.greatest(F.size("words") - WINDOW, F.lit(0))
    windows = words.filter(F.size("words") > 0).select(
        "item_id", F.explode(F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.slice("words", i, WINDOW))).alias("words")
    )
    return windows.groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def _candidates(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where a window may begin: one row per document with an array ``found``."""
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]
    whole = F.size("words") >= F.lit(1)
    parts = _shingles(windows.filter(whole), ["words"], sizes).filter(
        F.col("pos") <= F.size("words") - F.least(F.size("words"), F.lit(SHINGLE))
    )
    # Shorter hashes than the window's own shingle size match too often, so they are left out.
    own_size = F.least(F.size("words"), F.lit(SHINGLE))
    own = [
        F.when(own_size == size, F.xxhash64(*[F.get("words", F.col("pos") + k) for k in range(size)])) for size in sizes
    ]
    parts = saved(parts.filter(F.col("shingle") == F.coalesce(*own)).distinct(), "benchmark-shingles")
    keys = saved(parts.select("shingle").distinct(), "benchmark-keys")
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_SHINGLES else keys
    words = docs.select("doc_id", "text_key", plain_words(F.col("text")).alias("words"))
    placed = _shingles(words.withColumn("n_words", F.size("words")), ["doc_id", "text_key", "n_words"], sizes)
    located = saved(placed.join(keys, "shingle"), "benchmark-matches")
    rarity = located.groupBy("shingle").count()
    rarest = (
        parts.join(rarity, "shingle", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "pos")).alias("rarest"))
        .filter("rarest.count > 0")
    )
    prefixes = rarest.join(windows, "words").select(
        F.col("rarest.shingle").alias("shingle"), F.col("rarest.pos").alias("offset"), "words", "items"
    )
    start = F.col("pos") - F.col("offset")
    starts = located.join(saved(prefixes, "benchmark-prefixes"), "shingle").filter(
        (start >= 0) & (start + F.size("words") <= F.col("n_words"))
    )
    place = F.struct(start.alias("start"), "words", "items")
    return starts.groupBy(F.col("doc_id").alias("of_id"), F.col("text_key").alias("of_key")).agg(
        F.collect_set(place).alias("found")
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, items``.

    ``n_hit`` counts the words inside any occurrence of any window, ``items`` are the sorted ids
    of the items these come from. Null and empty texts have no words and no hits. Repeated
    rows each get a row, and rows that share an id but not a text are judged apart.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("text_key")
    )
    candidates = saved(_candidates(rows, saved(item_windows(items), "benchmark-windows")), "benchmark-candidates")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key"))
    words = rows.join(candidates, same, "left").select("doc_id", plain_words(F.col("text")).alias("words"), "found")
    verified = words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(
            F.filter("found", lambda c: F.slice(F.col("words"), c["start"] + 1, F.size(c["words"])) == c["words"])
        ).alias("hits"),
    )
    nothing = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))

    def extend(state: Column, hit: Column) -> Column:
        end = F.greatest(state["end"], hit["start"] + F.size(hit["words"]))
        fresh = F.greatest(end - F.greatest(state["end"], hit["start"]), F.lit(0))
        return F.struct((state["covered"] + fresh).alias("covered"), end.alias("end"))

    covered = F.aggregate("hits", nothing, extend)["covered"]
    found = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    return verified.select(
        "doc_id",
        "n_words",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(found, F.array().cast("array<string>")).alias("items"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items, with a digest of their ids."""
    overlap = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
