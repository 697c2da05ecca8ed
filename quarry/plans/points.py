"""Jobs over planar points: parsing point CSV lines, grid occupancy and close pairs.

``point_lines`` holds raw lines ``id, x, y`` from several CSV files; ``airports``
supplies a second point set (longitude, latitude).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import is_finite
from quarry.operators import graph, spatial
from quarry.session import read_table
from quarry.sources.points import parse_points


def points_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed points ``file_name, line_no, id, x, y`` from every valid line."""
    return parse_points(read_table(spark, data_dir, "point_lines"))


def close_pairs(spark: SparkSession, data_dir: str, radius: float = 0.75, cell: float | None = None) -> DataFrame:
    """Pairs of point ids within ``radius`` of each other: ``id_a < id_b, distance``."""
    return spatial.close_pairs(points_parse(spark, data_dir), radius=radius, cell=cell)


def grid_cell_counts(spark: SparkSession, data_dir: str, cell: float = 0.75) -> DataFrame:
    """Distinct points per nonempty grid cell: ``cell_x, cell_y, n``."""
    return spatial.cell_counts(points_parse(spark, data_dir), cell)


def airport_close_pairs(spark: SparkSession, data_dir: str, radius: float = 0.75) -> DataFrame:
    """Airport pairs whose (longitude, latitude) points lie within ``radius`` (planar)."""
    airports = read_table(spark, data_dir, "airports").select(
        F.col("airport_id").alias("id"), F.col("longitude").alias("x"), F.col("latitude").alias("y")
    )
    points = airports.filter(is_finite("x") & is_finite("y") & F.col("id").isNotNull())
    return spatial.close_pairs(points, radius=radius)


def point_clusters(spark: SparkSession, data_dir: str, radius: float = 0.75) -> DataFrame:
    """Points that hang together through chains of close pairs: ``id, cluster, n_points``.

    A cluster is named by its smallest id; a point without close neighbours is one of its own.
    """
    points = points_parse(spark, data_dir)
    roots = graph.smallest_linked(spatial.chain_links(points, radius))
    members = points.select("id").distinct().join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("root", "id").alias("cluster")
    )
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))
    return members.join(sizes, "cluster").select("id", "cluster", "n_points")


def nearest_points(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other points of every point: ``id, rank, neighbor, distance``."""
    return spatial.nearest_neighbours(points_parse(spark, data_dir), k)


# Reference SQL (DuckDB): the parse, then brute force over all pairs.

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

_PARSED = rf"""
fields AS (
    SELECT file_name, line_no,
           list_transform(string_split(line, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS f
    FROM point_lines
),
parsed AS (
    SELECT file_name, line_no, f[1] AS id, TRY_CAST(f[2] AS DOUBLE) AS x, TRY_CAST(f[3] AS DOUBLE) AS y
    FROM fields
    WHERE len(f) = 3 AND NOT starts_with(lower(f[1]), 'pointid') AND f[1] <> ''
      AND regexp_full_match(f[2], '{_NUMBER}') AND regexp_full_match(f[3], '{_NUMBER}')
),
points AS (
    SELECT * FROM parsed WHERE isfinite(x) AND isfinite(y)
),
distinct_points AS (SELECT DISTINCT id, x, y FROM points)"""

POINTS_PARSE_SQL = f"WITH {_PARSED}\nSELECT file_name, line_no, id, x, y FROM points"

CLOSE_PAIRS_SQL = f"""WITH {_PARSED},
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM distinct_points a JOIN distinct_points b ON a.id < b.id
)
SELECT id_a, id_b, min(distance) AS distance FROM pairs WHERE distance <= 0.75 GROUP BY id_a, id_b"""

GRID_CELL_COUNTS_SQL = f"""WITH {_PARSED}
SELECT CAST(floor(x / 0.75) AS BIGINT) AS cell_x, CAST(floor(y / 0.75) AS BIGINT) AS cell_y, count(*) AS n
FROM distinct_points GROUP BY 1, 2"""

AIRPORT_CLOSE_PAIRS_SQL = """WITH p AS (
    SELECT DISTINCT airport_id AS id, longitude AS x, latitude AS y FROM airports
    WHERE isfinite(longitude) AND isfinite(latitude) AND airport_id IS NOT NULL
),
pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM p a JOIN p b ON a.id < b.id
)
SELECT id_a, id_b, min(distance) AS distance FROM pairs WHERE distance <= 0.75 GROUP BY id_a, id_b"""

POINT_CLUSTERS_SQL = f"""WITH RECURSIVE {_PARSED},
near AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM distinct_points a JOIN distinct_points b ON a.id <> b.id
    WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.75
),
reach AS (
    SELECT DISTINCT id, id AS other FROM distinct_points
    UNION
    SELECT r.id, n.b FROM reach r JOIN near n ON n.a = r.other
)
SELECT id, min(other) AS cluster, count(*) AS n_points FROM reach GROUP BY id"""

NEAREST_POINTS_SQL = f"""WITH {_PARSED},
pairs AS (
    SELECT a.id, b.id AS neighbor, min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS distance
    FROM distinct_points a JOIN distinct_points b ON a.id <> b.id GROUP BY a.id, b.id
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance, neighbor) AS INTEGER) AS rank, neighbor, distance
FROM pairs QUALIFY rank <= 5"""
