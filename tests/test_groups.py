"""Linked groups and round-trip regions of small random graphs, against a plain search."""

import random

import pytest

from quarry.operators.graph import round_trip_regions, smallest_linked


def _reachable(edges, start):
    seen, todo = {start}, [start]
    while todo:
        here = todo.pop()
        for a, b in edges:
            if a == here and b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def _random_edges(seed, n_edges):
    draw = random.Random(seed)
    return [(f"v{draw.randrange(30):02}", f"v{draw.randrange(30):02}") for _ in range(n_edges)]


CHAIN = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]


@pytest.mark.parametrize("edges", [_random_edges(1, 25), _random_edges(2, 45), [*CHAIN[:12], ("c09", "c03"), ("c12", "c11")]])
def test_regions_can_be_travelled_both_ways(spark, edges):
    got = {r.id: r.region for r in round_trip_regions(spark.createDataFrame(edges, "src string, dst string")).collect()}
    reach = {v: _reachable(edges, v) for v in {v for e in edges for v in e}}
    assert got == {v: min(o for o in reach[v] if v in reach[o]) for v in reach}


def test_groups_follow_chains_of_links(spark):
    links = [*_random_edges(3, 20), *CHAIN, ("x", "x")]
    got = {r.node: r.root for r in smallest_linked(spark.createDataFrame(links, "a string, b string")).collect()}
    both = links + [(b, a) for a, b in links]
    want = {v: min(_reachable(both, v)) for v in {v for a, b in links if a != b for v in (a, b)}}
    assert {**{v: v for v in want}, **got} == want


def test_graph_without_edges(spark):
    none = spark.createDataFrame([], "a string, b string")
    assert smallest_linked(none).count() == 0
    assert round_trip_regions(none.toDF("src", "dst")).count() == 0
