"""Grid-based distance join for planar points.

A bare distance predicate would make Spark compare every pair (a nested-loop join).
Instead each point gets a square grid cell; one side of the join is copied to the
cells around it and the join becomes an equi-join on the cell, which Spark can hash
or sort-merge and which adaptive execution splits when one cell is very dense.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.lineage import saved


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Length of the great circle between two points given in degrees."""
    half_lat, half_lon = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    chord = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def grid_cells(points: DataFrame, cell: float, x: str = "x", y: str = "y") -> DataFrame:
    """Adds ``cell_x, cell_y``: ``floor(x / cell)``, ``floor(y / cell)``, towards minus infinity."""
    return points.withColumn("cell_x", F.floor(F.col(x) / F.lit(cell)).cast("long")).withColumn(
        "cell_y", F.floor(F.col(y) / F.lit(cell)).cast("long")
    )


def cell_counts(points: DataFrame, cell: float = 0.75) -> DataFrame:
    """Number of distinct ``(id, x, y)`` points per nonempty cell."""
    distinct_points = points.select("id", "x", "y").distinct()
    return (
        grid_cells(distinct_points, cell)
        .groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def half_neighbourhood(reach: int) -> list[tuple[int, int]]:
    """Cell offsets ``(dx, dy)`` within ``reach`` that lie in one half plane, plus ``(0, 0)``.

    For any two different cells within reach, exactly one of ``d`` and ``-d`` is in
    the list, so each pair of cells is joined once.
    """
    offsets = [(0, 0)]
    for dx in range(0, reach + 1):
        for dy in range(-reach, reach + 1):
            if dx > 0 or (dx == 0 and dy > 0):
                offsets.append((dx, dy))
    return offsets


def close_pairs(
    points: DataFrame,
    radius: float = 0.75,
    cell: float | None = None,
    id_col: str = "id",
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Every pair of different ids within Euclidean ``radius`` (inclusive), once.

    Returns ``(id_a, id_b, distance)`` with ``id_a < id_b``. Points are deduplicated
    on ``(id, x, y)``; when an id has several positions the smallest distance counts.
    ``cell`` defaults to slightly more than ``radius``, so that rounding cannot put two close
    points more than one cell apart; a given cell that divides the radius gets one step more.
    Copying one side to that half-neighbourhood finds every pair and no pair twice. The
    result equals comparing all pairs.
    """
    if radius < 0:
        raise ValueError("radius must be non-negative")
    cell = float(cell or radius * (1 + 1e-6) or 1.0)
    reach = math.floor(radius / cell * (1 + 1e-9)) + 1
    pts = grid_cells(
        points.select(F.col(id_col).alias("id"), F.col(x).alias("x"), F.col(y).alias("y")).distinct(),
        cell,
    )
    offsets = half_neighbourhood(reach)
    shifted = F.explode(
        F.array(
            *[
                F.struct(
                    (F.col("cell_x") + dx).alias("cx"),
                    (F.col("cell_y") + dy).alias("cy"),
                    F.lit(dx == 0 and dy == 0).alias("same"),
                )
                for dx, dy in offsets
            ]
        )
    )
    left = pts.select(
        F.col("id").alias("l_id"), F.col("x").alias("l_x"), F.col("y").alias("l_y"),
        F.col("cell_x").alias("cx"), F.col("cell_y").alias("cy"),
    )
    right = pts.select(
        F.col("id").alias("r_id"), F.col("x").alias("r_x"), F.col("y").alias("r_y"), shifted.alias("s")
    ).select("r_id", "r_x", "r_y", "s.cx", "s.cy", "s.same")
    dx = F.col("l_x") - F.col("r_x")
    dy = F.col("l_y") - F.col("r_y")
    candidates = left.join(right, ["cx", "cy"]).filter(
        F.when(F.col("same"), F.col("l_id") < F.col("r_id")).otherwise(F.col("l_id") != F.col("r_id"))
    )
    within = candidates.select(
        F.least("l_id", "r_id").alias("id_a"),
        F.greatest("l_id", "r_id").alias("id_b"),
        F.sqrt(dx * dx + dy * dy).alias("distance"),
    ).filter(F.col("distance") <= F.lit(float(radius)))
    return within.groupBy("id_a", "id_b").agg(F.min("distance").alias("distance"))


def chain_links(points: DataFrame, radius: float, compare: int = 4096) -> DataFrame:
    """Links ``a, b`` between ids that join the same ids into chains as all pairs within ``radius`` would.

    All points of a square with a diagonal below the radius are linked to its smallest id, and two
    such squares need a single link. Squares with few points are compared point by point. For full
    ones, the first points of both are tried; then the squares are quartered, quarters too far apart
    are left out, and so on until a link is found or ruled out. So the work is linear in the points
    however dense they lie. Coordinates should stay below a billion radii.
    """
    if radius < 0:
        raise ValueError("radius must be non-negative")
    points = saved(points.select("id", "x", "y").distinct(), "points")
    if radius == 0:
        return points.join(points.groupBy("x", "y").agg(F.min("id").alias("b")), ["x", "y"]).select(F.col("id").alias("a"), "b")
    side = radius / math.sqrt(2) * (1 - 1e-6)

    def squares(level: int) -> DataFrame:
        placed = grid_cells(points, side / 2**level).groupBy("cell_x", "cell_y")
        return placed.agg(F.min(F.struct("id", "x", "y")).alias("first"), F.count(F.lit(1)).alias("n"))

    def within(p: str, q: str) -> Column:
        dx, dy = F.col(f"{p}.x") - F.col(f"{q}.x"), F.col(f"{p}.y") - F.col(f"{q}.y")
        return F.sqrt(dx * dx + dy * dy) <= F.lit(float(radius))

    def square(name: str, cell_x: str = "cell_x", cell_y: str = "cell_y") -> Column:
        return F.struct(F.col(cell_x).alias("x"), F.col(cell_y).alias("y")).alias(name)

    full = saved(squares(0), "squares")
    links = grid_cells(points, side).join(full, ["cell_x", "cell_y"]).select(F.col("id").alias("a"), F.col("first.id").alias("b"))
    around = F.inline(F.array(*[
        F.struct((F.col("cell_x") + i).alias("to_x"), (F.col("cell_y") + j).alias("to_y")) for i, j in half_neighbourhood(2)[1:]
    ]))
    here = full.select(square("p"), F.col("first").alias("p_first"), F.col("n").alias("p_n"), around)
    there = full.select(square("q"), F.col("first").alias("q_first"), F.col("n").alias("q_n"), F.col("cell_x").alias("to_x"), F.col("cell_y").alias("to_y"))
    pairs = here.join(there, ["to_x", "to_y"]).drop("to_x", "to_y").withColumn("of", F.struct("p", "q"))
    level = 0
    while True:
        size = side / 2**level
        gap_x, gap_y = [F.greatest(F.abs(F.col(f"p.{c}") - F.col(f"q.{c}")) - 1, F.lit(0)) * size for c in "xy"]
        near = pairs.filter(gap_x * gap_x + gap_y * gap_y <= radius * radius * (1 + 1e-6))
        tried = saved(near.withColumn("close", within("p_first", "q_first")), "square-pairs")
        hits = tried.filter("close").groupBy("of").agg(F.min(F.struct("p_first.id", "q_first.id")).alias("link"))
        undecided = tried.filter("NOT close AND p_n * q_n > 1").join(hits.select("of"), "of", "left_anti")
        placed = grid_cells(points, size).select(square("at"), F.struct("id", "x", "y").alias("point"))
        few = undecided.filter(F.col("p_n") * F.col("q_n") <= compare).select("of", "p", "q")
        compared = few.join(placed.select(F.col("at").alias("p"), F.col("point").alias("a")), "p").join(
            placed.select(F.col("at").alias("q"), F.col("point").alias("b")), "q"
        )
        found = compared.filter(within("a", "b")).groupBy("of").agg(F.min(F.struct("a.id", "b.id")).alias("link"))
        found = saved(hits.select("link.*").toDF("a", "b").unionByName(found.select("link.*").toDF("a", "b")), "links")
        links = links.unionByName(found)
        undecided = undecided.filter(F.col("p_n") * F.col("q_n") > compare).select("of", "p", "q")
        if undecided.isEmpty():
            return links
        level += 1
        quarters = squares(level).withColumn("in", F.struct(F.floor(F.col("cell_x") / 2).alias("x"), F.floor(F.col("cell_y") / 2).alias("y")))
        quarters = saved(quarters, "quarters")
        for end in "pq":
            parts = quarters.select(F.col("in").alias(end), square("part"), F.col("first").alias(f"{end}_first"), F.col("n").alias(f"{end}_n"))
            undecided = undecided.join(parts, end).drop(end).withColumnRenamed("part", end)
        pairs = undecided


def nearest_neighbours(points: DataFrame, k: int = 5, levels: int = 24) -> DataFrame:
    """The ``k`` nearest other ids of every id, ties by id: ``id, rank, neighbor, distance``.

    Points are ``id, x, y`` with finite coordinates. The plane is cut into grids, each with cells half
    as wide as the last. A point looks around itself in the finest grid whose cell holds more than
    ``k`` ids: its k nearest lie no farther away than that cell's diagonal, so within two cells each
    way. Nothing has to be searched twice, and a lone point looks as far as it must.

    Ids at one place count as one point with the first ``k + 1`` of them, as no search needs more.
    """
    points = saved(points.select("id", "x", "y").distinct(), "points")
    box = points.agg(F.min("x"), F.min("y"), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()
    left, bottom, side = box[0] or 0.0, box[1] or 0.0, (box[2] or 1.0) * (1 + 1e-9)
    # Cells are a trifle wider than their share, so that rounding can't put a neighbour a cell too far.
    level = F.posexplode(F.array(*[F.lit(side / 2**i * (1 + 1e-6)) for i in range(levels)])).alias("level", "cell")

    def placed(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.select(*columns, "x", "y", level).select(
            *columns, "x", "y", "level",
            F.floor((F.col("x") - left) / F.col("cell")).alias("cx"), F.floor((F.col("y") - bottom) / F.col("cell")).alias("cy"),
        )

    first = Window.partitionBy("x", "y").orderBy("id")
    members = points.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    # One place for each id, so that an id is not counted twice.
    once = points.groupBy("id").agg(F.min(F.struct("x", "y")).alias("at")).select("id", "at.x", "at.y")
    crowded = placed(once).groupBy("level", "cx", "cy").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > k)
    finest = placed(points, "id").join(crowded, ["level", "cx", "cy"]).groupBy("id", "x", "y").agg(F.max("level").alias("finest"))
    seekers = placed(points.join(finest, ["id", "x", "y"], "left"), "id", "finest").filter(F.col("level") == F.coalesce("finest", F.lit(0)))
    seekers = saved(seekers.drop("finest"), "seekers")
    used = [r["level"] for r in seekers.select("level").distinct().collect()]
    around = F.array(*[F.struct((F.col("cx") + i).alias("cx"), (F.col("cy") + j).alias("cy")) for i in range(-2, 3) for j in range(-2, 3)])
    # No farther than the diagonal of the cell, with some room for rounding.
    width = F.lit(side * (1 + 1e-6)) / F.pow(F.lit(2.0), F.col("level"))
    gap_x, gap_y = [
        F.greatest(*[F.nanvl(gap, F.lit(0.0)) for gap in (F.col(c) * width - (F.col(p) - low), F.col(p) - low - (F.col(c) + 1) * width)], F.lit(0.0))
        for p, c, low in (("x", "cx", left), ("y", "cy", bottom))
    ]
    reach = width * (math.sqrt(2) + 1e-3)
    looks = seekers.select("id", "x", "y", "level", F.inline(around)).filter(gap_x * gap_x + gap_y * gap_y <= reach * reach)
    there = placed(members, "id").filter(F.col("level").isin(used)).withColumnsRenamed({"id": "neighbor", "x": "to_x", "y": "to_y"})
    dx, dy = F.col("x") - F.col("to_x"), F.col("y") - F.col("to_y")
    square = dx * dx + dy * dy
    near = looks.join(there, ["level", "cx", "cy"]).filter((F.col("id") != F.col("neighbor")) & (square <= reach * reach)).select(
        "id", "neighbor", F.sqrt(square).alias("distance")
    )
    # All that a point has found comes together once, for both steps.
    ranked = near.repartition("id").groupBy("id", "neighbor").agg(F.min("distance").alias("distance")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbor"))
    )
    return ranked.filter(F.col("rank") <= k).select("id", "rank", "neighbor", "distance")
