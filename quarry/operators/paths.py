"""Searches over directed edges that spread level by level or bucket by bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import graph_vertices
from quarry.operators.lineage import saved


def carried_by(links: pa.Table) -> pa.Table:
    """``id, trips``: what vertices carry of the shortest connections that begin where an edge ``src, dst`` is marked ``own``.

    Ways are counted level by level from each beginning; then each level hands back to the one before
    what its vertices carry (Brandes 2001).
    """
    ends = pa.chunked_array([*links["src"].chunks, *links["dst"].chunks]).combine_chunks().dictionary_encode()
    src, dst = np.split(ends.indices.to_numpy().astype(np.int64), 2)
    begins, n = np.unique(src[links["own"].to_numpy()]), len(ends.dictionary)
    dst, degree = dst[np.argsort(src, kind="stable")], np.bincount(src, minlength=n)
    starts, last, trips = np.cumsum(degree) - degree, np.empty(n, np.int64), np.zeros(n)
    for begin in begins:
        ways, load, levels, here = np.zeros(n), np.zeros(n), [], np.array([begin])
        ways[begin] = 1
        while len(here):
            count = degree[here]
            # The places in ``dst`` of all edges that leave this level.
            leaving = np.arange(count.sum()) + np.repeat(starts[here] - np.cumsum(count) + count, count)
            near, far = np.repeat(here, count), dst[leaving]
            new = ways[far] == 0
            near, far = near[new], far[new]
            np.add.at(ways, far, ways[near])
            levels.append((near, far))
            # Each vertex goes on once, for the last edge that reaches it.
            place = np.arange(len(far))
            last[far] = place
            here = far[last[far] == place]
        for near, far in reversed(levels):
            np.add.at(load, near, ways[near] * ((1 + load[far]) / ways[far]))
        load[begin] = 0
        trips += load
    return pa.table({"id": ends.dictionary, "trips": trips})


def transfer_shares(edges: DataFrame, parts: int = 96) -> DataFrame:
    """``id, trips``: how many shortest connections between other vertices pass through each vertex.

    Every ordered pair of vertices with a connection counts as one, shared equally among its shortest
    paths. The vertices are dealt into ``parts``, each of which gets a copy of the edges and follows the
    connections that begin at its own vertices. The work grows with vertices times edges, what is
    shuffled and held at once only with the edges.
    """
    edges = saved(edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL").distinct(), "edges")
    copies = edges.filter("src <> dst").select("src", "dst", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    links = copies.withColumn("own", F.pmod(F.xxhash64("src"), F.lit(parts)) == F.col("part"))
    kind = edges.schema["src"].dataType.simpleString()
    trips = links.groupBy("part").applyInArrow(carried_by, f"id {kind}, trips double").groupBy("id").agg(F.sum("trips").alias("trips"))
    return graph_vertices(edges).join(trips, "id", "left").select("id", F.coalesce("trips", F.lit(0.0)).alias("trips"))


def lightest_paths(edges: DataFrame, target: Column, width: float | None = None) -> DataFrame:
    """``id, length, path``: the shortest way from every vertex to ``target`` by total edge ``length``.

    Vertices settle in buckets of ``width``, nearest first: those of the nearest open bucket offer their
    neighbours a way until none of them changes any more, before the next bucket begins. A wide bucket
    means fewer jobs, a narrow one fewer ways that are improved later. The default is the mean length.
    """
    edges = saved(edges.select("src", "dst", "length").filter("src <> dst"), "lengths")
    width = width or edges.agg(F.avg("length")).first()[0] or 1.0
    known = graph_vertices(edges).filter(F.col("id") == target).select(
        "id", F.lit(0.0).alias("length"), F.array("id").alias("path"), F.lit(True).alias("open")
    )
    while True:
        known = saved(known, "ways")
        nearest = known.filter("open").agg(F.min("length")).first()[0]
        if nearest is None:
            return known.select("id", "length", "path")
        now = F.col("open") & (F.col("length") < (nearest // width + 1) * width)
        offers = known.filter(now).withColumnsRenamed({"id": "dst", "length": "rest"}).join(edges, "dst").select(
            F.col("src").alias("id"), (F.col("rest") + F.col("length")).alias("length"), F.concat(F.array("src"), "path").alias("path"),
            F.lit(True).alias("open"), F.lit(True).alias("offered"),
        )
        # An offer must be shorter than the way known already, so ways never run in circles.
        both = known.select("id", "length", "path", (F.col("open") & ~now).alias("open"), F.lit(False).alias("offered")).unionByName(offers)
        best = both.groupBy("id").agg(F.min(F.struct("length", "offered", "path", "open")).alias("best"))
        known = best.select("id", "best.length", "best.path", "best.open")


def core_numbers(edges: DataFrame, steps: int = 3) -> DataFrame:
    """``id, n_neighbors, core``: the greatest k for which a vertex is in a group whose members all have k neighbours in it.

    Direction and self-loops don't count. Every vertex begins with its number of neighbours and takes
    the greatest h for which h neighbours have at least h, until nothing changes; ``steps`` of these
    rounds go between two writes. Neighbours with equal numbers are counted before the shuffle.
    """
    ends = saved(edges.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL"), "edges")
    either = ends.filter("src <> dst").select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("other")), F.struct(F.col("dst").alias("id"), F.col("src").alias("other"))
    )))
    near = saved(either.distinct(), "neighbours")
    degrees = saved(near.groupBy("id").agg(F.count(F.lit(1)).alias("n_neighbors")), "degrees")
    held, total = degrees.select("id", F.col("n_neighbors").alias("core")), None
    while True:
        for _ in range(steps):
            seen = near.join(held.select(F.col("id").alias("other"), "core"), "other").groupBy("id", "core").agg(F.count(F.lit(1)).alias("n"))
            # Neighbours with at least this number, the greatest number first.
            held = seen.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("core", "n")), asc=False).alias("seen")).select(
                "id",
                F.aggregate(
                    "seen", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("h")),
                    lambda a, s: F.struct((a["n"] + s["n"]).alias("n"), F.greatest(a["h"], F.least(a["n"] + s["n"], s["core"])).alias("h")),
                )["h"].alias("core"),
            )
        held = saved(held, "cores")
        last, total = total, held.agg(F.sum("core")).first()[0]
        if total == last:
            found = degrees.join(held, "id")
            return graph_vertices(ends).join(found, "id", "left").select(
                "id", F.coalesce("n_neighbors", F.lit(0)).cast("long").alias("n_neighbors"), F.coalesce("core", F.lit(0)).cast("int").alias("core")
            )
