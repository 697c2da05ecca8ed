"""Mixing sources to target weights by hash thresholds.

Every document has a fixed place between 0 and 1 given by a hash. A source's budget is met
by the documents below a threshold. Thresholds come from histograms of words by source and
hash bucket: the bucket in which the budget runs out is split again, so nothing is sorted.
What is then left of the budget goes the same way to documents that are small enough for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import word_array
from quarry.operators.lineage import saved
from quarry.session import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
# A 60-bit hash is read in digits of this many bits, one histogram for each digit.
DIGIT_BITS = 10
HASH_BITS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target``: the words each source gives to the mix.

    Sources in code point order, null last, take ``weights`` in turn and share the total
    by them. No target exceeds ``max_epochs`` times its source; the excess is shared by weight
    among the rest. Sources are filled in the order in which they reach their limit, so one
    running sum replaces repeated sharing. Works on one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    placed = (
        totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.lit(float(max_epochs)) * F.col("source_size"))
    )
    everything = Window.partitionBy(F.lit(1))
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "place")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    # The first source whose limit is not reached fixes the common level per unit of weight.
    open_at = F.struct((F.col("limit") / F.col("weight")).alias("at"), "place", "level")
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    levelled = placed.withColumn("level", level).withColumn(
        "common", F.min(F.when(fits, open_at)).over(everything)["level"]
    )
    target = F.least(F.col("limit"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit")))
    return levelled.select("source", "source_size", target.alias("target"))


def _digit(level: int) -> Column:
    shift = HASH_BITS - DIGIT_BITS * (level + 1)
    return F.shiftright(F.col("place"), shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, threshold, left, words``: documents whose ``place`` is below the threshold fit the budget.

    ``sizes`` has ``source, size, place`` (a hash of 60 bits) and ``budgets`` has ``source,
    budget``. Each level sums words by bucket of one hash digit and keeps only the bucket in
    which a budget runs out. The last digit leaves one document, or some of equal hash, with
    ``words`` words, more than the ``left`` ones. If all documents fit, ``words`` is null.
    """
    state = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("threshold"))
    inside = sizes.select("source", "size", "place")
    for level in range(HASH_BITS // DIGIT_BITS):
        histogram = inside.groupBy("source", _digit(level).alias("digit")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("digit")
        known = state.select(F.col("source").alias("of"), "left", "threshold")
        cut = (
            histogram.withColumn("through", F.sum("words").over(running))
            .join(known, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source")
            .agg(
                F.min("left").alias("left"),
                F.min("threshold").alias("threshold"),
                # The first bucket that does not fit, with the words of those before it.
                F.min(
                    F.when(
                        F.col("through") > F.col("left"),
                        F.struct("digit", (F.col("through") - F.col("words")).alias("before"), "words"),
                    )
                ).alias("cut"),
            )
        )
        width = 1 << (HASH_BITS - DIGIT_BITS * (level + 1))
        state = saved(
            cut.select(
                "source",
                (F.col("left") - F.coalesce(F.col("cut.before"), F.lit(0))).alias("left"),
                # A source that fits whole is cut beyond its last place.
                F.when(F.col("cut").isNull(), F.lit(1 << HASH_BITS))
                .otherwise(F.col("threshold") + F.col("cut.digit") * width)
                .alias("threshold"),
                F.col("cut.digit").alias("digit"),
                F.col("cut.words").alias("words"),
            ),
            "mix-thresholds",
        )
        whole = state.filter("digit IS NULL").select("source", "threshold", "left", "words")
        settled = whole if level == 0 else settled.unionByName(whole)
        open_cuts = state.filter("digit IS NOT NULL")
        boundary = open_cuts.select(F.col("source").alias("of"), F.col("digit").alias("at"))
        inside = saved(
            inside.join(boundary, F.col("source").eqNullSafe(F.col("of")) & (_digit(level) == F.col("at"))).select(
                "source", "size", "place"
            ),
            "mix-boundary",
        )
        state = open_cuts.drop("digit")
    return settled.unionByName(state.select("source", "threshold", "left", "words"))


def fill_budgets(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, threshold, room, second``: which documents hold nearly the budget.

    They are those with a ``place`` below ``threshold``, and of the others with at most ``room`` words
    those with a place below ``second``. The last of these comes in if that ends nearer to the budget.
    """
    first = saved(hash_thresholds(sizes, budgets).select("source", "threshold", F.col("left").alias("room")), "mix-first")
    known = first.withColumnRenamed("source", "of")
    small = sizes.join(known, F.col("source").eqNullSafe(F.col("of"))).filter("place >= threshold AND size <= room")
    second = hash_thresholds(small, first.select("source", F.col("room").alias("budget")))
    nearer = F.coalesce((2 * F.col("left") > F.col("words")).cast("long"), F.lit(0))
    second = second.select(F.col("source").alias("of"), (F.col("threshold") + nearer).alias("second"))
    return first.join(second, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "threshold", "room", F.coalesce("second", F.lit(0)).alias("second")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, place, size, source_size, target, copies``.

    ``size`` is the number of words (null text: none). A source whose target is above its size
    gives whole passes, then documents chosen by their hash once more. Null is a source of
    its own. ``place`` hashes id and text, so reruns agree and exact repeats are taken together.
    Empty documents count nothing and are taken like others of their source.
    """
    sizes = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.size(word_array(F.col(text_col))).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS).alias("place"),
        ),
        "mix-sizes",
    )
    targets = saved(source_targets(sizes, weights, max_epochs), "mix-targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plans = targets.withColumn("passes", passes.cast("int"))
    budgets = plans.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    cuts = fill_budgets(sizes, budgets).withColumnRenamed("source", "cut_source")
    plans = saved(
        plans.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
            F.col("source").alias("of"), "source_size", "target", "passes",
            # Only a source with words left to give takes part of another pass.
            F.when(F.col("target") > F.col("passes") * F.col("source_size"), F.coalesce("threshold", F.lit(0)))
            .otherwise(0).alias("threshold"),
            F.when(F.col("target") > F.col("passes") * F.col("source_size"), F.col("second")).otherwise(0).alias("second"),
            "room",
        ),
        "mix-plans",
    )
    again = (F.col("place") < F.col("threshold")) | ((F.col("size") <= F.col("room")) & (F.col("place") < F.col("second")))
    return sizes.join(plans, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "place", "size", "source_size", "target",
        (F.col("passes") + F.coalesce(again, F.lit(False)).cast("int")).alias("copies"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
