"""Point parsing and the grid distance join against brute force."""

import math
import random
import re

import pytest

from quarry.operators import spatial
from quarry.operators.graph import smallest_linked
from quarry.operators.spatial import cell_counts, close_pairs, half_neighbourhood
from quarry.sources.points import parse_points

# Made-up point lines with the usual defects of hand-edited CSV files.
RAW = [
    "pointid,x,y",
    " PointID , X , Y ",
    "",
    "   ",
    "A, 1.0, 2.0",
    "B,1.5,2.0",
    "C, 1.0",
    "D, 1, 2, 3",
    ", 1.0, 2.0",
    "E, NaN, 1.0",
    "F, inf, 1.0",
    "G, abc, 1.0",
    "H, 1e999, 1.0",
    "I, -0.1, -2.5e0",
    "A, 1.0, 2.0",
]


def test_parse_points_drops_bad_lines(spark):
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(RAW)], "file_name string, line_no long, line string")
    got = [(r["id"], r["x"], r["y"]) for r in parse_points(lines).orderBy("line_no").collect()]
    assert got == [("A", 1.0, 2.0), ("B", 1.5, 2.0), ("I", -0.1, -2.5), ("A", 1.0, 2.0)]


def test_half_neighbourhood_covers_each_offset_once():
    for reach in (1, 2, 3):
        offs = set(half_neighbourhood(reach))
        for dx in range(-reach, reach + 1):
            for dy in range(-reach, reach + 1):
                if (dx, dy) == (0, 0):
                    assert (0, 0) in offs
                else:
                    assert ((dx, dy) in offs) != ((-dx, -dy) in offs)


def _brute(points, radius):
    best = {}
    for i, (a, ax, ay) in enumerate(points):
        for b, bx, by in points[i + 1:]:
            if a == b:
                continue
            d = math.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))
            if d <= radius:
                key = (min(a, b), max(a, b))
                best[key] = min(best.get(key, d), d)
    return best


@pytest.mark.parametrize("cell", [None, 0.3, 0.75, 2.0])
def test_close_pairs_equals_brute_force(spark, cell):
    rng = random.Random(7)
    pts = [(f"p{i}", rng.uniform(-3, 3), rng.uniform(-3, 3)) for i in range(150)]
    pts += [("edge1", 10.0, 10.0), ("edge2", 10.75, 10.0)]        # exactly the radius apart
    pts += [("twin", 0.0, 0.0), ("twin", 5.0, 5.0)]                # one id, two positions
    pts += [("dup", 1.0, 1.0), ("dup", 1.0, 1.0)]                  # a repeated line
    df = spark.createDataFrame(pts, "id string, x double, y double")
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in close_pairs(df, 0.75, cell).collect()}
    expected = _brute(pts, 0.75)
    assert got.keys() == expected.keys()
    for k, d in expected.items():
        assert got[k] == pytest.approx(d, abs=1e-12)
    assert ("edge1", "edge2") in got


def test_close_pairs_plan_is_an_equi_join(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.5, 0.0)], "id string, x double, y double")
    plan = close_pairs(df, 0.75)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_cell_counts_floor_towards_minus_infinity(spark):
    df = spark.createDataFrame(
        [("a", -0.1, 0.1), ("b", 0.1, 0.1), ("b", 0.1, 0.1), ("c", 0.7, -0.75)], "id string, x double, y double"
    )
    got = {(r["cell_x"], r["cell_y"]): r["n"] for r in cell_counts(df, 0.75).collect()}
    assert got == {(-1, 0): 1, (0, 0): 1, (0, -1): 1}


def test_pairs_next_to_cell_edges_are_found(spark):
    cases = [(0.75, None), (0.75, 0.75), (0.75, 0.25), (0.3, 0.1), (2.0, 0.7)]
    for radius, cell in cases:
        xs = [-1e-20, 0.0, radius, -radius, 2 * radius, 1e6, 1e6 + radius, 3 * radius - 1e-17]
        rows = [(i, x, 0.0) for i, x in enumerate(xs)]
        got = {(r.id_a, r.id_b) for r in close_pairs(spark.createDataFrame(rows, "id long, x double, y double"), radius, cell).collect()}
        want = {(i, j) for i, x, _ in rows for j, y, _ in rows if i < j and abs(x - y) <= radius}
        assert got == want, (radius, cell)


def nearest_by_hand(points, k):
    apart = {}
    for a, ax, ay in points:
        for b, bx, by in points:
            if a != b:
                apart.setdefault(a, {})[b] = min(apart.get(a, {}).get(b, math.inf), math.sqrt((ax - bx) ** 2 + (ay - by) ** 2))
    return {(a, i + 1, b, d) for a, near in apart.items() for i, (d, b) in enumerate(sorted((d, b) for b, d in near.items())[:k])}


@pytest.mark.parametrize("points", [
    [],
    [("a", 1.0, 1.0)],
    [("a", 0.0, 0.0), ("b", 1e6, -1e6), ("c", 3.0, 4.0)],  # fewer than k others
    [(f"p{i}", float(i % 5), float(i // 5)) for i in range(40)],  # ties everywhere
    [(f"p{i}", 2.0, 2.0) for i in range(30)] + [("far", 900.0, 2.0), ("p3", 5.0, 5.0)],  # one crowded place
    [(f"p{i}", i * 1e-7, 0.0) for i in range(50)] + [(f"q{i}", 100.0 * i, 50.0) for i in range(9)] + [("q1", 0.0, 0.0)],
])
def test_nearest_neighbours_equal_comparing_all(spark, points):
    rows = spark.createDataFrame(points, "id string, x double, y double")
    got = spatial.nearest_neighbours(rows.unionByName(rows), 4).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == nearest_by_hand(points, 4)


def test_nearest_neighbours_move_what_a_point_finds_once(spark):
    rows = spark.createDataFrame([(f"p{i}", float(i), 0.0) for i in range(20)], "id string, x double, y double")
    plan = spatial.nearest_neighbours(rows)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(id#\d+, neighbor#", plan)


@pytest.mark.parametrize(("radius", "compare"), [(0.75, 4096), (0.75, 2), (0.1, 3), (0.0, 9)])
def test_chain_links_join_what_close_pairs_join(spark, radius, compare):
    rng = random.Random(7)
    spots = [(rng.gauss(0, 4), rng.gauss(0, 4)) for _ in range(250)] + [(rng.gauss(9, 0.2), rng.gauss(-9, 0.2)) for _ in range(150)]
    # Two dense groups a little more than the radius apart, repeated places, and an id at two places.
    spots += [(20 + rng.random() / 50, rng.random()) for _ in range(60)] + [(20.7701 + rng.random() / 50, rng.random()) for _ in range(60)]
    rows = [(f"p{i}", *spot) for i, spot in enumerate(spots)] + [("q1", *spots[0]), ("q2", *spots[0]), ("q2", 50.0, 50.0), ("q3", 50.0, 50.0)]
    points = spark.createDataFrame(rows, "id string, x double, y double")
    root = {row[0]: row[0] for row in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x, y in rows:
        for j, u, v in rows:
            if i < j and math.sqrt((x - u) ** 2 + (y - v) ** 2) <= radius:
                low, high = sorted((top(i), top(j)))
                root[high] = low
    got = {r.node: r.root for r in smallest_linked(spatial.chain_links(points, radius, compare)).collect()}
    assert {i: got.get(i, i) for i in root} == {i: top(i) for i in root}
