"""Near-duplicate groups by SimHash, joined over a binary trie of fingerprints.

Each text becomes a 64-bit fingerprint in which similar texts differ in few bits. Distinct
fingerprints form a binary trie. Walking pairs of its nodes together and adding up the bits
in which they part finds all close pairs, since a pair of nodes that is too far apart is
dropped with everything below it. The upper levels are walked by Spark, which deals node
pairs out to tasks; each task walks the rest in arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import smallest_linked
from quarry.operators.lineage import saved
from quarry.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
# Node pairs with more fingerprints than this are split by the next STEP bits.
PAIR_ROWS = 30_000
STEP = 4
# Pairs of nodes that a task extends at once.
FRONTIER = 500_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text over shingles of white-space words, A to Z lower-cased.

    A bit is set if it is set in over half of the shingles' 64-bit xxHashes. A text shorter
    than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :])
    digest, counts, n = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64), 0
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), dtype="<u8")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` holds the 64 bits as a signed long."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), dtype=np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def _deal_node_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``lower, upper, depth, spare, fp``: fingerprints under each pair of trie nodes.

    ``lower`` and ``upper`` are the nodes' leading ``depth`` bits, equal for a node with itself;
    ``spare`` is how many more bits may differ. Starts from the root with itself and splits every
    crowded pair by the next bits, however the fingerprints are spread.
    """
    root = F.lit(0).cast("long")
    pairs = distinct.select(
        root.alias("lower"), root.alias("upper"), F.lit(0).alias("depth"), F.lit(max_bits).alias("spare"), "fp"
    )
    done = None
    for depth in range(0, BITS, STEP):
        crowded = saved(
            pairs.groupBy("lower", "upper").count().filter(F.col("count") > PAIR_ROWS).drop("count"), "trie-crowded"
        )
        if crowded.isEmpty():
            break
        rest = pairs.join(crowded, ["lower", "upper"], "left_anti")
        done = rest if done is None else done.unionByName(rest)
        chunk = F.shiftrightunsigned("fp", BITS - depth - STEP).bitwiseAND(F.lit((1 << STEP) - 1))
        node = F.shiftrightunsigned("fp", BITS - depth) if depth else root
        other = F.when(node == F.col("lower"), F.col("upper")).otherwise(F.col("lower"))
        masks = F.array(*[F.lit(m).cast("long") for m in range(1 << STEP) if m.bit_count() <= max_bits])
        split = pairs.join(crowded, ["lower", "upper"], "left_semi").select(
            (node * (1 << STEP) + chunk).alias("mine"),
            other.alias("other"), chunk.alias("chunk"), "spare", "fp",
            F.explode(F.filter(masks, lambda m: F.bit_count(m) <= F.col("spare"))).alias("mask"),
        ).withColumn("other", F.col("other") * (1 << STEP) + F.col("chunk").bitwiseXOR(F.col("mask")))
        pairs = saved(
            split.select(
                F.least("mine", "other").alias("lower"), F.greatest("mine", "other").alias("upper"),
                F.lit(depth + STEP).alias("depth"), (F.col("spare") - F.bit_count("mask")).cast("int").alias("spare"), "fp",
            ),
            "trie-pairs",
        )
    return pairs if done is None else done.unionByName(pairs)


def close_pairs(left: np.ndarray, right: np.ndarray | None, depth: int, spare: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that differ in at most ``spare`` bits after ``depth`` equal ones.

    Both arrays are sorted and free of repeats; without ``right``, ``left`` is joined with itself.
    Nodes are ranges of the sorted arrays. A frontier of node pairs descends bit by bit and is
    halved when it grows too large, so memory stays bounded.
    """
    alone = right is None
    right = left if alone else right
    if not len(left) or not len(right):
        return
    start = np.array([[0, len(left), 0, len(right), spare]], dtype=np.int64)
    stack = [(BITS - depth - 1, start)]
    while stack:
        bit, nodes = stack.pop()
        if len(nodes) > FRONTIER:
            half = len(nodes) // 2
            stack += [(bit, nodes[:half]), (bit, nodes[half:])]
            continue
        a, a_end, b, b_end, left_over = nodes.T
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            i, j = a[single], b[single]
            near = np.bitwise_count((left[i] ^ right[j]) & np.uint64((1 << (bit + 1)) - 1)) <= left_over[single]
            if alone:
                near &= i < j
            if near.any():
                yield i[near], j[near]
            a, a_end, b, b_end, left_over = nodes[~single].T
        if not len(a) or bit < 0:
            continue
        high, one = np.uint64(((1 << BITS) - 1) ^ ((1 << (bit + 1)) - 1)), np.uint64(1 << bit)
        a_mid = np.clip(np.searchsorted(left, (left[a] & high) | one), a, a_end)
        b_mid = np.clip(np.searchsorted(right, (right[b] & high) | one), b, b_end)
        apart = left_over > 0
        mirrored = apart & ~((a == b) & (a_end == b_end)) if alone else apart
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, left_over], 1),
            np.stack([a_mid, a_end, b_mid, b_end, left_over], 1),
            np.stack([a, a_mid, b_mid, b_end, left_over - 1], 1)[apart],
            np.stack([a_mid, a_end, b, b_mid, left_over - 1], 1)[mirrored],
        ])
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])]
        if len(below):
            stack.append((bit - 1, below))


def _connect(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merges the trees of each linked pair; ``label`` points every member at its smallest."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label != label[label]).any():
            label = label[label]


def _links(dealt: DataFrame) -> DataFrame:
    """``a, b``: links that join what belongs together; one per member, not one per close pair."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lower, upper, depth, spare = (k.as_py() for k in key)
        keys = np.unique(table.column("fp").to_numpy().view(np.uint64))
        if lower == upper:
            parts, offset = (keys, None), 0
        else:
            in_lower = (keys >> np.uint64(BITS - depth)) == np.uint64(lower)
            parts, offset = (keys[in_lower], keys[~in_lower]), int(in_lower.sum())
            keys = np.concatenate(parts)
        label = np.arange(len(keys))
        for i, j in close_pairs(*parts, depth, spare):
            label = _connect(label, i, j + offset)
        moved = label != np.arange(len(keys))
        return pa.table({"a": keys[moved].view(np.int64), "b": keys[label[moved]].view(np.int64)})

    return dealt.groupBy("lower", "upper", "depth", "spare").applyInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fp, component_id, component_fp`` for every row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits. ``component_id`` is
    the smallest id reachable over links, null if all are null; ``component_fp`` names the group
    even then. Null, empty and blank texts share fingerprint zero. Copies are joined as one
    fingerprint and never paired.
    """
    marked = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_linked(_links(_deal_node_pairs(distinct.select("fp"), max_bits)))
    members = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("component_fp")
    )
    ids = members.groupBy("component_fp").agg(F.min("first_id").alias("component_id"))
    groups = saved(members.join(ids, "component_fp").select("fp", "component_fp", "component_id"), "components")
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id", "component_fp")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
