"""Link lines: parsing quirks and the undamped rank on small hand-made graphs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.sources.text import link_edges_from_lines, link_tokens

LINES = [
    "a b c b",      # repeated target
    "a\td",         # a second line of the same source, tab separated
    "b a  a \r",    # double space, trailing carriage return
    "",             # blank
    "   ",          # white space only
    "c",            # source with no targets
    "d d",          # self-loop
    "e a",          # e has no in-links
]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_edges_are_distinct_and_merged(spark):
    edges = {tuple(r) for r in link_edges_from_lines(_lines(spark, LINES)).collect()}
    assert edges == {("a", "b"), ("a", "c"), ("a", "d"), ("b", "a"), ("d", "d"), ("e", "a")}


def test_dead_ends_and_listed_flag(spark):
    got = {r["page"]: r["listed"] for r in graph.dead_ends(link_tokens(_lines(spark, LINES))).collect()}
    assert got == {"c": True}
    only_target = graph.dead_ends(link_tokens(_lines(spark, ["x y"]))).collect()
    assert [(r["page"], r["listed"]) for r in only_target] == [("y", False)]


def _brute_rank(lines, rounds):
    adj = {}
    for line in lines:
        tokens = line.split()
        if tokens:
            adj.setdefault(tokens[0], set()).update(tokens[1:])
    ranks = {p: 1.0 / len(adj) for p in adj}
    for _ in range(rounds):
        new = {}
        for p, r in ranks.items():
            targets = adj.get(p, set())
            for t in targets:
                new[t] = new.get(t, 0.0) + r / len(targets)
        ranks = new
    return ranks


@pytest.mark.parametrize("rounds, part_links", [(0, 9), (1, 9), (3, 1), (10, 9), (10, 2)])
def test_pagerank_matches_brute_force(spark, rounds, part_links):
    lines = _lines(spark, LINES)
    tokens = link_tokens(lines)
    edges = tokens.select("src", F.explode("targets").alias("dst")).distinct()
    sources = tokens.select(F.col("src").alias("page")).distinct()
    got = {r["page"]: r["rank"] for r in graph.pagerank(sources, edges, rounds, part_links=part_links).collect()}
    expected = _brute_rank(LINES, rounds)
    assert got.keys() == expected.keys()
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, rel=1e-12)


def test_rank_rounds_leave_the_links_in_place(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c")], "src string, dst string")
    links, wide = graph.link_parts(edges, 1)
    ranks = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "page string, rank double")
    plan = graph.parted_rank_step(ranks, links.hint("merge"), wide)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [src" in plan and "Exchange hashpartitioning(page" in plan
    assert "Exchange hashpartitioning(src" not in plan


def test_rank_is_conserved_without_dead_ends(spark):
    lines = ["p1 p2 p3", "p2 p1", "p3 p1 p2"]
    tokens = link_tokens(_lines(spark, lines))
    edges = tokens.select("src", F.explode("targets").alias("dst")).distinct()
    sources = tokens.select(F.col("src").alias("page")).distinct()
    total = graph.pagerank(sources, edges, 10).agg(F.sum("rank")).first()[0]
    assert total == pytest.approx(1.0, abs=1e-12)


def test_initial_ranks_count_sources_not_lines(spark):
    tokens = link_tokens(_lines(spark, ["a b", "a c", "b", "c a"]))
    edges = tokens.select("src", F.explode("targets").alias("dst")).distinct()
    sources = tokens.select(F.col("src").alias("page")).distinct()
    got = {r["page"]: (r["out_degree"], r["rank"]) for r in graph.initial_ranks(sources, edges).collect()}
    assert got == {"a": (2, 1 / 3), "b": (0, 1 / 3), "c": (1, 1 / 3)}


def test_reverse_index_sorts_by_code_point(spark):
    edges = spark.createDataFrame([("p2", "x"), ("p10", "x"), ("P1", "x")], "src string, dst string")
    row = graph.reverse_index(edges).first()
    assert row["sources"] == ["P1", "p10", "p2"]


def test_suggested_links_equal_walking_two_steps(spark):
    random = np.random.default_rng(3)
    pairs = {(f"v{a}", f"v{b}") for a, b in random.integers(0, 25, (90, 2))} | {("v1", "v1"), ("v1", "v2"), ("v2", "v1")}
    expected = set()
    for a in {a for a, _ in pairs}:
        ways = Counter(c for x, b in pairs if x == a for y, c in pairs if y == b and c != a and (a, c) not in pairs)
        best = sorted(ways.items(), key=lambda w: (-w[1], w[0]))[:3]
        expected |= {(a, i + 1, c, n) for i, (c, n) in enumerate(best)}
    edges = spark.createDataFrame(sorted(pairs), "src string, dst string")
    assert {tuple(r) for r in graph.suggested_links(edges, 3).collect()} == expected
    assert graph.suggested_links(edges.limit(0)).count() == 0
