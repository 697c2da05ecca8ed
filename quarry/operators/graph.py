"""Graph operators over edge tables ``(src, dst)``.

Graphs are plain DataFrames: vertices are the edge endpoints, iterative algorithms
are loops of joins and aggregations with the lineage cut every round. Aggregations
that meet a very popular vertex (a page linked from everywhere, a hub airport) are
combined map-side first, so the vertex's rows never meet in one task before they are
reduced.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.lineage import Levels, bucketed, saved


def graph_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct vertex ids (column ``id``) that are an endpoint of some edge."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("id")).distinct()


def graph_size(edges: DataFrame) -> DataFrame:
    """One row: ``n_vertices`` (distinct endpoints) and ``n_edges`` of distinct edges.

    Each edge contributes exactly two endpoint rows (a self-loop too), so the edge
    count is half the endpoint count and one aggregation gives both numbers.
    """
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return endpoints.agg(
        F.countDistinct("id").alias("n_vertices"),
        (F.count(F.lit(1)) / 2).cast("long").alias("n_edges"),
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Per vertex ``id``: ``out_degree`` and ``in_degree`` over distinct edges.

    One aggregation over both endpoints replaces two aggregations and an outer join.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("id").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")
    )


def busiest_vertex(edges: DataFrame) -> Column:
    """The vertex with most incoming edges, smallest id on ties, as a scalar subquery.

    The value is computed by Spark when the plan runs; nothing is collected first.
    """
    top = (
        edges.groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("id"))
        .limit(1)
        .select("id")
    )
    return top.scalar()


def top_in_degree(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` vertices with most incoming edges (ties by id), column ``landmark``."""
    return (
        edges.groupBy(F.col("dst").alias("landmark"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("landmark"))
        .limit(k)
        .select("landmark")
    )


def reverse_index(edges: DataFrame) -> DataFrame:
    """For each target ``page``: its distinct referring ``sources``, sorted by code point.

    ``edges`` must be distinct. The result row of a page holds all of its referrers,
    so a page linked from a very large share of the graph yields a very large array.
    """
    return edges.groupBy(F.col("dst").alias("page")).agg(
        F.array_sort(F.collect_list("src")).alias("sources")
    )


def dead_ends(tokens: DataFrame) -> DataFrame:
    """Pages with no out-edge, from link tokens ``(src, targets)``.

    ``listed`` is true when the page heads a line (with no targets anywhere).
    """
    heads = tokens.select(
        F.col("src").alias("page"),
        F.lit(True).alias("listed"),
        (F.size("targets") > 0).alias("has_out"),
    )
    targets = tokens.select(
        F.explode("targets").alias("page"), F.lit(False).alias("listed"), F.lit(False).alias("has_out")
    )
    per_page = heads.unionByName(targets).groupBy("page").agg(
        F.bool_or("listed").alias("listed"), F.bool_or("has_out").alias("has_out")
    )
    return per_page.filter(~F.col("has_out")).select("page", "listed")


def with_out_degree(edges: DataFrame) -> DataFrame:
    """Edges with the source's number of distinct targets (``out_degree``)."""
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return edges.join(degree, "src")


def initial_ranks(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Every source ``page`` with its ``out_degree`` and rank ``1 / N``.

    ``sources`` holds one row per distinct source page (pages with no targets
    included), ``edges`` the distinct edges. N, the number of sources, is a scalar
    subquery evaluated by Spark, so no count runs before the plan.
    """
    n = sources.agg(F.count(F.lit(1))).scalar()
    degree = edges.groupBy(F.col("src").alias("page")).agg(F.count(F.lit(1)).alias("out_degree"))
    return sources.join(degree, "page", "left").select(
        "page",
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("long").alias("out_degree"),
        (F.lit(1.0) / n).alias("rank"),
    )


def rank_step(ranks: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    """One undamped round: each ranked source gives ``rank / out_degree`` to each target.

    ``ranks`` is ``(page, rank)``, ``weighted_edges`` is ``(src, dst, out_degree)``.
    A page's new rank is the sum it receives; pages receiving nothing drop out and the
    rank of a page with no out-edges is lost. The sum is combined map-side, so a page
    that receives from most of the graph is not reduced in a single task.
    """
    shares = ranks.join(weighted_edges, ranks["page"] == weighted_edges["src"]).select(
        F.col("dst").alias("page"), (F.col("rank") / F.col("out_degree")).alias("share")
    )
    return shares.groupBy("page").agg(F.sum("share").alias("rank"))


def link_parts(edges: DataFrame, most: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """``edges`` with their ``out_degree``, stored by source for many joins, and the sources in several parts.

    A source with over ``most`` links has them in parts of about that size, so that none fills a
    task. The first table is ``src, part, dst, out_degree``; the second, ``wide, parts``, has at
    most one row for every ``most`` edges.
    """
    parts = F.ceil(F.col("out_degree") / most)
    weighted = with_out_degree(edges).select("src", F.pmod(F.xxhash64("dst"), parts).alias("part"), "dst", "out_degree")
    stored = bucketed(weighted, "links", "src", "part")
    wide = stored.filter(F.col("out_degree") > most).groupBy(F.col("src").alias("wide")).agg(F.first(parts).alias("parts"))
    return stored, saved(wide, "wide")


def parted_rank_step(ranks: DataFrame, links: DataFrame, wide: DataFrame) -> DataFrame:
    """``rank_step`` over the two tables of ``link_parts``: ranks travel to the links, which stay in place."""
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)
    sent = ranks.join(wide, F.col("page") == F.col("wide"), "left").select("page", "rank", F.explode(parts).alias("to_part"))
    shares = links.join(sent, (F.col("src") == F.col("page")) & (F.col("part") == F.col("to_part"))).select(
        F.col("dst").alias("page"), (F.col("rank") / F.col("out_degree")).alias("share")
    )
    return shares.groupBy("page").agg(F.sum("share").alias("rank"))


def pagerank(
    sources: DataFrame, edges: DataFrame, iterations: int = 10, checkpoint_every: int = 3, part_links: int = 100_000
) -> DataFrame:
    """Undamped link rank: rank ``1/N`` per source, then exactly ``iterations`` rounds.

    There is no damping factor and no convergence test, unlike the damped form of
    Brin and Page (1998): rank held by pages without out-links leaks away, and pages
    that receive nothing disappear. Edges are shuffled once, into buckets that every round
    joins where they lie (a page with over ``part_links`` links
    has several); the rank table is written every ``checkpoint_every`` rounds.
    Returns ``(page, rank)`` by descending rank.
    """
    links, wide = link_parts(edges, part_links)
    ranks = sources.select("page", (F.lit(1.0) / sources.agg(F.count(F.lit(1))).scalar()).alias("rank"))
    for i in range(iterations):
        ranks = parted_rank_step(ranks, links, wide)
        if checkpoint_every and (i + 1) % checkpoint_every == 0 and i + 1 < iterations:
            ranks = saved(ranks, "ranks")
    return ranks.orderBy(F.desc("rank"), F.asc("page"))


def induced_edges(edges: DataFrame, allowed: DataFrame, key: str = "id") -> DataFrame:
    """Distinct edges whose two endpoints are both in ``allowed`` (column ``key``).

    Two semi-joins: the allowed set is a dimension, so adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and shuffles otherwise.
    """
    ids = allowed.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    kept = edges.join(ids, edges["src"] == ids["_k"], "left_semi")
    kept = kept.join(ids, kept["dst"] == ids["_k"], "left_semi")
    return kept.select("src", "dst").distinct()


def unreciprocated_edges(pairs: DataFrame) -> DataFrame:
    """Distinct edges ``(a, b)`` whose reverse ``(b, a)`` is not an edge.

    Both directions of a pair share the key ``(least, greatest)``; one aggregation
    ORs a direction bit per key, so the dedupe and the anti-join become a single
    shuffle with map-side combining. A self-loop is its own reverse and never appears.
    """
    keyed = pairs.select(
        F.least("src", "dst").alias("lo"),
        F.greatest("src", "dst").alias("hi"),
        F.when(F.col("src") < F.col("dst"), 1).when(F.col("src") > F.col("dst"), 2).otherwise(0).alias("d"),
    )
    dirs = keyed.groupBy("lo", "hi").agg(F.bit_or("d").alias("dirs"))
    return dirs.filter(F.col("dirs").isin(1, 2)).select(
        F.when(F.col("dirs") == 1, F.col("lo")).otherwise(F.col("hi")).alias("src"),
        F.when(F.col("dirs") == 1, F.col("hi")).otherwise(F.col("lo")).alias("dst"),
    )


def one_way_neighbors(edges: DataFrame, hub: str | Column, out_col: str = "iata") -> DataFrame:
    """Vertices other than ``hub`` linked to it in exactly one direction.

    Only edges touching the hub are read (the filter reaches the scan when ``hub`` is
    a literal); one aggregation per neighbour records which directions exist.
    """
    h = F.lit(hub) if isinstance(hub, str) else hub
    touching = edges.filter((F.col("src") == h) | (F.col("dst") == h)).select(
        F.when(F.col("src") == h, F.col("dst")).otherwise(F.col("src")).alias(out_col),
        (F.col("src") == h).cast("int").alias("o"),
        (F.col("dst") == h).cast("int").alias("i"),
    )
    per_vertex = touching.filter(F.col(out_col) != h).groupBy(out_col).agg(
        F.max("o").alias("o"), F.max("i").alias("i")
    )
    return per_vertex.filter(F.col("o") + F.col("i") == 1).select(out_col)


def suggested_links(edges: DataFrame, k: int = 10) -> DataFrame:
    """Per ``src``, the ``k`` vertices most of its neighbours link to but it doesn't itself.

    ``edges`` must be distinct. Returns ``src, rank, suggested, n_via``: suggestions by the number
    of neighbours that lead to them, ties by code point; never ``src`` itself. Links known already
    are marked in the same aggregation that counts the neighbours, so the two-step paths are
    shuffled once, and each task keeps its own best ``k`` before the ranking.
    """
    edges = saved(edges.select("src", "dst"), "links")
    onward = edges.select(F.col("src").alias("via"), F.col("dst").alias("suggested"))
    paths = edges.join(onward, F.col("dst") == F.col("via")).filter("src <> suggested").select("src", "suggested", F.lit(1).alias("via"))
    known = edges.select("src", F.col("dst").alias("suggested"), F.lit(None).cast("int").alias("via"))
    counted = paths.unionByName(known).groupBy("src", "suggested").agg(
        F.count("via").alias("n_via"), F.bool_or(F.col("via").isNull()).alias("known")
    )
    best = Window.partitionBy("src").orderBy(F.desc("n_via"), "suggested")
    ranked = counted.filter("NOT known").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("src", "rank", "suggested", "n_via")


def shortest_paths(
    edges: DataFrame,
    landmarks: DataFrame | Iterable[str],
    direction: str = "to",
) -> DataFrame:
    """Unweighted hop counts between every vertex and each landmark.

    ``direction='to'`` counts edges on a shortest path from the vertex to the
    landmark; ``'from'`` from the landmark to the vertex. A landmark that is not a
    vertex gives nothing; unreachable pairs are absent; a landmark is 0 hops from
    itself. Breadth-first by levels for all landmarks at once: each level joins the last
    one to the edges, removes pairs already reached and is added to the table of them;
    the loop ends when a level is empty. Returns ``(id, landmark, hops)``.
    """
    if direction not in ("to", "from"):
        raise ValueError("direction must be 'to' or 'from'")
    spark = edges.sparkSession
    if not isinstance(landmarks, DataFrame):
        landmarks = spark.createDataFrame([(str(x),) for x in landmarks], "landmark string")
    here, there = ("dst", "src") if direction == "to" else ("src", "dst")
    steps = saved(edges.select(F.col(here).alias("id"), F.col(there).alias("next")).distinct(), "steps")
    start = landmarks.select("landmark").distinct().join(graph_vertices(edges), F.col("landmark") == F.col("id"), "left_semi")
    reached = Levels(start.select(F.col("landmark").alias("id"), "landmark"), "hops")
    while not reached.part(reached.depth).isEmpty():
        ahead = reached.part(reached.depth).join(steps, "id").select(F.col("next").alias("id"), "landmark").distinct()
        reached.put(reached.depth + 1, ahead.join(reached.all(), ["id", "landmark"], "left_anti"))
    return reached.all().withColumnRenamed("level", "hops")


def landmark_map(paths: DataFrame) -> DataFrame:
    """Per vertex ``id``: a map from landmark to hops (landmarks not reached are absent)."""
    return paths.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("landmark", "hops"))).alias("distances")
    )


def far_vertices(paths: DataFrame, landmark: str | None = None, min_hops: int = 4) -> DataFrame:
    """Vertices at least ``min_hops`` from the landmark, by ascending hops then id."""
    rows = paths if landmark is None else paths.filter(F.col("landmark") == F.lit(landmark))
    return rows.filter(F.col("hops") >= min_hops).select("id", "hops").orderBy("hops", "id")


def _signature(df: DataFrame, *cols: str):
    """Row count and order-free hash sum, by which a loop sees that nothing has changed."""
    return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*cols).cast("decimal(20,0)"))).first()


def smallest_linked(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node that each node of ``links`` (``a, b``) can reach.

    Links count both ways. Every round points the larger neighbours of a node, then the smaller
    ones, at the smallest of them. Rounds go on until nothing changes; their number grows with
    the logarithm of the longest chain. Minima combine before the shuffle, so a node with very
    many links is no burden. Nodes linked to nothing but themselves are absent.
    """

    def nearest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = None
    while True:
        new_state = _signature(edges, "a", "b")
        if new_state == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new_state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = nearest(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
        edges = saved(small.filter("a <> b").distinct(), "links")


def smallest_upstream(labels: DataFrame, edges: DataFrame, steps: int = 4) -> DataFrame:
    """``id, label``: the smallest label from which a path leads to each vertex, its own included.

    Labels travel ``steps`` edges between two writes, until none changes.
    """
    links, state = edges.select(F.col("src").alias("id"), "dst"), None
    while True:
        for _ in range(steps):
            sent = labels.join(links, "id").select(F.col("dst").alias("id"), "label")
            labels = labels.unionByName(sent).groupBy("id").agg(F.min("label").alias("label"))
        labels = saved(labels, "labels")
        new_state = _signature(labels, "id", "label")
        if new_state == state:
            return labels
        state = new_state


def round_trip_regions(edges: DataFrame) -> DataFrame:
    """``id, region``: the smallest vertex that each vertex can reach and be reached from.

    These are the strongly connected components. Each round puts the vertices in a new random
    order and labels each with the first vertex upstream of it; those that can also go back to that
    vertex, within the same label, make up its region. No region has two labels, so the rest goes
    on with the edges inside labels. The number of rounds grows with the logarithm of the graph.
    """
    left, edges = saved(graph_vertices(edges), "vertices"), saved(edges.select("src", "dst").filter("src <> dst").distinct(), "edges")
    found, turn = None, 0
    while True:
        order = left.select("id", F.struct(F.xxhash64("id", F.lit(turn)).alias("place"), F.col("id").alias("first")).alias("label"))
        label = smallest_upstream(order, edges)
        ends = label.select(F.col("id").alias("dst"), F.col("label").alias("dst_label"))
        inside = saved(
            edges.join(label.withColumnRenamed("id", "src"), "src").join(ends, "dst").filter("label = dst_label").select("src", "dst"),
            "inside",
        )
        back = smallest_upstream(order, inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        judged = saved(label.join(back.withColumnRenamed("label", "back"), "id"), "judged")
        settled = judged.filter("label = back").select("id", F.col("label.first").alias("first"))
        found = settled if found is None else found.unionByName(settled)
        left, turn = judged.filter("label <> back").select("id"), turn + 1
        if left.isEmpty():
            break
        edges = saved(
            inside.join(left.withColumnRenamed("id", "src"), "src", "left_semi").join(
                left.withColumnRenamed("id", "dst"), "dst", "left_semi"
            ),
            "edges",
        )
    names = found.groupBy("first").agg(F.min("id").alias("region"))
    return found.join(names, "first").select("id", "region")
