import heapq
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, paths


def table(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def random_edges(seed, vertices=14, n=30):
    pick = random.Random(seed)
    return sorted({(f"v{pick.randrange(vertices)}", f"v{pick.randrange(vertices)}") for _ in range(n)})


def trips_by_hand(edges):
    after = defaultdict(set)
    for a, b in edges:
        if a != b:
            after[a].add(b)
    carried = {v: 0.0 for e in edges for v in e}
    for start in carried:
        hops, ways, order, queue = {start: 0}, defaultdict(int, {start: 1}), [], deque([start])
        while queue:
            v = queue.popleft()
            order.append(v)
            for w in after[v]:
                if w not in hops:
                    hops[w] = hops[v] + 1
                    queue.append(w)
                if hops[w] == hops[v] + 1:
                    ways[w] += ways[v]
        load = defaultdict(float)
        for w in reversed(order):
            for v in order:
                if w in after[v] and hops[w] == hops[v] + 1:
                    load[v] += ways[v] / ways[w] * (1 + load[w])
            if w != start:
                carried[w] += load[w]
    return carried


@pytest.mark.parametrize("edges", [
    [("a", "b"), ("b", "d"), ("a", "c"), ("c", "d"), ("d", "e")],  # two ways of equal length
    [("a", "a")],
    [("a", "b"), ("b", "a"), ("b", "c"), ("c", "c")],
    random_edges(1),
    random_edges(2, 12, 40),
])
def test_transfer_shares_equal_counting_by_hand(spark, edges):
    got = {r["id"]: r["trips"] for r in paths.transfer_shares(table(spark, edges)).collect()}
    assert got == pytest.approx(trips_by_hand(edges))


def test_transfer_shares_take_no_more_jobs_for_longer_ways(spark):
    jobs = []
    for n in (4, 12):
        chain = [(f"{i:02}", f"{i + 1:02}") for i in range(n)]
        spark.sparkContext.setJobGroup(group := f"transfers-{n}", "a chain")
        try:
            got = {r["id"]: r["trips"] for r in paths.transfer_shares(table(spark, chain)).collect()}
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert got == {f"{i:02}": i * (n - i) for i in range(n + 1)}
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    assert 0 < jobs[1] <= jobs[0]


def cores_by_hand(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    found, left, k = {}, set(near), 0
    while left:
        weak = {v for v in left if len(near[v] & left) <= k}
        found |= {v: k for v in weak}
        left -= weak
        k += not weak
    return {v: (len(near[v]), found[v]) for v in near}


@pytest.mark.parametrize("edges", [[("a", "a")], [("a", "b"), ("b", "a")], random_edges(3), random_edges(4, 10, 45)])
def test_core_numbers_equal_peeling(spark, edges):
    got = {r["id"]: (r["n_neighbors"], r["core"]) for r in paths.core_numbers(table(spark, edges + edges[:1])).collect()}
    assert got == cores_by_hand(edges)


@pytest.mark.parametrize("width", [None, 0.5, 1000.0])
def test_lightest_paths_equal_dijkstra(spark, width):
    pick = random.Random(5)
    edges = [(a, b, float(pick.choice([0, 1, 2, 7, 20]))) for a, b in random_edges(5, 12, 40)]
    edges += [("v0", "far", 1.0), ("far", "v1", 1.0)]
    into = defaultdict(list)
    for a, b, length in edges:
        into[b].append((a, length))
    expected, heap = {}, [(0.0, "v1")]
    while heap:
        length, v = heapq.heappop(heap)
        if v not in expected:
            expected[v] = length
            for u, step in into[v]:
                heapq.heappush(heap, (length + step, u))
    rows = paths.lightest_paths(spark.createDataFrame(edges, "src string, dst string, length double"), F.lit("v1"), width).collect()
    assert {r["id"]: r["length"] for r in rows} == expected
    steps = {(a, b): length for a, b, length in edges}
    for r in rows:
        assert (r["path"][0], r["path"][-1]) == (r["id"], "v1") and len(set(r["path"])) == len(r["path"])
        assert sum(steps[s] for s in zip(r["path"], r["path"][1:])) == r["length"]


def test_fewest_edges_need_not_be_the_shortest_way(spark):
    edges = [("a", "t", 10.0), ("a", "b", 3.0), ("b", "t", 3.0)]
    rows = paths.lightest_paths(spark.createDataFrame(edges, "src string, dst string, length double"), F.lit("t")).collect()
    assert {r["id"]: r["path"] for r in rows}["a"] == ["a", "b", "t"]


def test_searches_of_empty_graphs_end(spark):
    none = table(spark, [])
    assert paths.transfer_shares(none).count() == paths.core_numbers(none).count() == 0
    assert paths.lightest_paths(none.withColumn("length", F.lit(1.0)), F.lit("a")).count() == 0


def test_the_plan_of_a_deep_search_stays_small(spark):
    chain = [(f"{i:02}", f"{i + 1:02}") for i in range(25)]
    found = graph.shortest_paths(table(spark, chain), ["25"])
    assert {r["id"]: r["hops"] for r in found.collect()} == {f"{i:02}": 25 - i for i in range(26)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
