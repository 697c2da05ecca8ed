"""Jobs over the airline route graph: the domestic subgraph, its size and degrees,
one-way links, hop distances to and from landmark airports, and an undamped rank.

Inputs: ``airports`` (codes per country; some have no code and cannot be routed) and
``routes`` (one row per airline and direction, codes in ``src_code``/``dst_code``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, paths, spatial
from quarry.functions.numeric import is_finite
from quarry.operators.lineage import saved
from quarry.operators.relational import project
from quarry.session import read_table
from quarry.sources.csv import read_csv, read_csv_positional
from quarry.sources.schemas import (
    AIRPORT_EXPORT_COLUMNS,
    EXPORT_NULL,
    ROUTE_DESTINATION_HEADER,
    ROUTE_SOURCE_HEADER,
)

DEFAULT_COUNTRY = "United States"


def allowed_codes(airports: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct non-null airport codes (column ``id``) of one country, compared exactly."""
    return (
        airports.filter((F.col("country") == F.lit(country)) & F.col("iata").isNotNull())
        .select(F.col("iata").alias("id"))
        .distinct()
    )


def route_pairs(routes: DataFrame) -> DataFrame:
    """``(src, dst)`` code pairs of every route row (repeats kept)."""
    return routes.select(F.col("src_code").alias("src"), F.col("dst_code").alias("dst"))


def domestic_edges(airports: DataFrame, routes: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct directed pairs whose two ends are routable airports of ``country``."""
    return graph.induced_edges(route_pairs(routes), allowed_codes(airports, country))


def _edges(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    return domestic_edges(read_table(spark, data_dir, "airports"), read_table(spark, data_dir, "routes"), country)


def _landmarks(edges: DataFrame, landmarks: Iterable[str] | None, default_k: int) -> DataFrame | list[str]:
    return list(landmarks) if landmarks is not None else graph.top_in_degree(edges, default_k)


def domestic_routes(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Edges ``src, dst`` of the domestic route graph."""
    return _edges(spark, data_dir, country)


def domestic_route_graph_size(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One row: airports with a domestic route, and distinct directed routes."""
    return graph.graph_size(_edges(spark, data_dir, country))


def route_vertices(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Airports of the domestic graph with distinct outgoing and incoming route counts."""
    return graph.vertex_degrees(_edges(spark, data_dir, country))


def one_way_neighbors(
    spark: SparkSession, data_dir: str, hub: str | None = None, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Airports linked to ``hub`` in one direction only (column ``iata``).

    Without ``hub`` the airport with most incoming routes is used (smallest code on
    ties), found by Spark inside the same plan.
    """
    edges = _edges(spark, data_dir, country)
    return graph.one_way_neighbors(edges, hub if hub is not None else graph.busiest_vertex(edges))


def unreciprocated_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directed code pair served one way only, over the whole route table."""
    pairs = route_pairs(read_table(spark, data_dir, "routes")).filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    return graph.unreciprocated_edges(pairs)


def hops_to_landmarks(
    spark: SparkSession,
    data_dir: str,
    landmarks: Iterable[str] | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Fewest flights from each airport to each landmark: ``id, landmark, hops``.

    Without ``landmarks`` the three airports with most incoming routes are used.
    """
    edges = _edges(spark, data_dir, country)
    return graph.shortest_paths(edges, _landmarks(edges, landmarks, 3), direction="to")


def hops_from_landmark(
    spark: SparkSession,
    data_dir: str,
    landmarks: Iterable[str] | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Fewest flights from each landmark to each airport: ``id, landmark, hops``."""
    edges = _edges(spark, data_dir, country)
    return graph.shortest_paths(edges, _landmarks(edges, landmarks, 3), direction="from")


def far_airports(
    spark: SparkSession,
    data_dir: str,
    landmark: str | None = None,
    min_hops: int = 4,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Airports needing at least ``min_hops`` flights to reach the landmark: ``id, hops``.

    Without ``landmark`` the airport with most incoming routes is used.
    """
    edges = _edges(spark, data_dir, country)
    target = [landmark] if landmark is not None else graph.top_in_degree(edges, 1)
    paths = graph.shortest_paths(edges, target, direction="to")
    return graph.far_vertices(paths, None, min_hops)


def nearest_hubs(
    spark: SparkSession, data_dir: str, hubs: Iterable[str] | None = None, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """The hub that each airport reaches with fewest flights: ``id, hub, hops, extra_hops``.

    Of equally near hubs it is the one with the smallest code. ``extra_hops`` says how many more flights
    the busiest airport takes, null if there is no way to it or it is not among ``hubs``. Without ``hubs``
    the three airports with most incoming routes are used. Airports that reach no hub are absent.
    """
    edges = _edges(spark, data_dir, country)
    distances = graph.landmark_map(graph.shortest_paths(edges, _landmarks(edges, hubs, 3), direction="to"))
    by_hops = F.transform(F.map_entries("distances"), lambda e: F.struct(e["value"].alias("hops"), e["key"].alias("hub")))
    to_busiest = F.try_element_at("distances", graph.busiest_vertex(edges))
    found = distances.select("id", F.array_min(by_hops).alias("nearest"), to_busiest.alias("to_busiest"))
    return found.select("id", "nearest.hub", "nearest.hops", (F.col("to_busiest") - F.col("nearest.hops")).alias("extra_hops"))


def route_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 10, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Undamped rank of airports after ``iterations`` rounds: ``id, rank``."""
    edges = _edges(spark, data_dir, country)
    sources = edges.select(F.col("src").alias("page")).distinct()
    ranks = graph.pagerank(sources, edges, iterations)
    return ranks.select(F.col("page").alias("id"), "rank")


def flown_edges(airports: DataFrame, edges: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Edges with their ``length`` in km, for those whose ends both have a finite position.

    A code lies where the country's airport of that code with the smallest id lies.
    """
    own = airports.filter((F.col("country") == F.lit(country)) & F.col("iata").isNotNull())
    places = own.groupBy(F.col("iata").alias("id")).agg(F.min_by(F.struct("latitude", "longitude"), "airport_id").alias("at"))
    places = places.filter(is_finite("at.latitude") & is_finite("at.longitude"))
    begins, ends = (places.select(F.col("id").alias(end), F.col("at").alias(f"{end}_at")) for end in ("src", "dst"))
    length = spatial.great_circle_km(F.col("src_at.latitude"), F.col("src_at.longitude"), F.col("dst_at.latitude"), F.col("dst_at.longitude"))
    return edges.join(begins, "src").join(ends, "dst").select("src", "dst", length.alias("length"))


def shortest_flown_distance(
    spark: SparkSession, data_dir: str, landmark: str | None = None, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Shortest distance flown from each airport to ``landmark``: ``id, km, path``.

    Without ``landmark`` the airport with most incoming routes is used. More flights may be shorter.
    """
    edges = saved(flown_edges(read_table(spark, data_dir, "airports"), _edges(spark, data_dir, country), country), "flown")
    found = paths.lightest_paths(edges, F.lit(landmark) if landmark is not None else graph.busiest_vertex(edges))
    return found.select("id", F.col("length").alias("km"), "path")


def transfer_airports(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Airports by the fewest-flight connections between others that change planes there: ``id, trips``."""
    return paths.transfer_shares(_edges(spark, data_dir, country))


def route_core_numbers(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """How firmly each airport is tied into the domestic network: ``id, n_neighbors, core``."""
    return paths.core_numbers(_edges(spark, data_dir, country))


# Exports


def route_export_pairs(
    spark: SparkSession,
    path: str,
    src_header: str = ROUTE_SOURCE_HEADER,
    dst_header: str = ROUTE_DESTINATION_HEADER,
) -> DataFrame:
    """Distinct ``(src, dst)`` pairs from route export CSV files with a header line.

    The export's header names carry a leading space (and a misspelt destination); they
    are matched exactly and renamed. Values stay text as written, the export's null
    marker included.
    """
    return project(read_csv(spark, path), {"src": src_header, "dst": dst_header}).distinct()


def export_allowed_codes(spark: SparkSession, path: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct codes of routable airports of ``country`` from a headerless airport export.

    Columns are named by position; rows whose code is empty or the export's null
    marker cannot be routed and are left out.
    """
    airports = read_csv_positional(spark, path, AIRPORT_EXPORT_COLUMNS)
    code = F.col("iata")
    usable = (F.col("country") == F.lit(country)) & code.isNotNull() & (code != "") & (code != EXPORT_NULL)
    return airports.filter(usable).select("iata").distinct()



def round_trip_regions(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Regions in which every airport can be reached from every other: ``id, region, n_airports``."""
    regions = graph.round_trip_regions(_edges(spark, data_dir, country))
    sizes = regions.groupBy("region").agg(F.count(F.lit(1)).alias("n_airports"))
    return regions.join(sizes, "region").select("id", "region", "n_airports")


# Reference SQL (DuckDB).

_EDGES = """allowed AS (
    SELECT DISTINCT iata AS id FROM airports WHERE country = 'United States' AND iata IS NOT NULL
),
edges AS (
    SELECT DISTINCT src_code AS src, dst_code AS dst FROM routes
    WHERE src_code IN (SELECT id FROM allowed) AND dst_code IN (SELECT id FROM allowed)
),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
indeg AS (SELECT dst AS id, count(*) AS n FROM edges GROUP BY dst)"""

DOMESTIC_ROUTES_SQL = f"WITH {_EDGES}\nSELECT src, dst FROM edges"

DOMESTIC_ROUTE_GRAPH_SIZE_SQL = f"""WITH {_EDGES}
SELECT (SELECT count(*) FROM vertices) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges"""

ROUTE_VERTICES_SQL = f"""WITH {_EDGES}
SELECT v.id,
       (SELECT count(*) FROM edges e WHERE e.src = v.id) AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.dst = v.id) AS in_degree
FROM vertices v"""

ONE_WAY_NEIGHBORS_SQL = f"""WITH {_EDGES},
hub AS (SELECT id FROM indeg ORDER BY n DESC, id LIMIT 1),
touch AS (
    SELECT CASE WHEN src = (SELECT id FROM hub) THEN dst ELSE src END AS iata,
           src = (SELECT id FROM hub) AS o, dst = (SELECT id FROM hub) AS i
    FROM edges WHERE src = (SELECT id FROM hub) OR dst = (SELECT id FROM hub)
)
SELECT iata FROM touch WHERE iata <> (SELECT id FROM hub)
GROUP BY iata HAVING CAST(bool_or(o) AS INT) + CAST(bool_or(i) AS INT) = 1"""

UNRECIPROCATED_ROUTES_SQL = """WITH e AS (
    SELECT DISTINCT src_code AS src, dst_code AS dst FROM routes WHERE src_code IS NOT NULL AND dst_code IS NOT NULL
)
SELECT a.src, a.dst FROM e a WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.src = a.dst AND b.dst = a.src)"""


def _bfs_sql(direction: str, k: int, max_depth: int = 64) -> str:
    here, there = ("dst", "src") if direction == "to" else ("src", "dst")
    return f"""WITH RECURSIVE {_EDGES},
landmarks AS (SELECT id AS landmark FROM indeg ORDER BY n DESC, id LIMIT {k}),
bfs(id, landmark, hops) AS (
    SELECT landmark, landmark, 0 FROM landmarks WHERE landmark IN (SELECT id FROM vertices)
    UNION
    SELECT e.{there}, b.landmark, b.hops + 1 FROM bfs b JOIN edges e ON e.{here} = b.id WHERE b.hops < {max_depth}
),
best AS (SELECT id, landmark, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY id, landmark)"""


HOPS_TO_LANDMARKS_SQL = _bfs_sql("to", 3) + "\nSELECT id, landmark, hops FROM best"
HOPS_FROM_LANDMARK_SQL = _bfs_sql("from", 3) + "\nSELECT id, landmark, hops FROM best"
NEAREST_HUBS_SQL = _bfs_sql("to", 3) + """
SELECT b.id, b.landmark AS hub, b.hops, m.hops - b.hops AS extra_hops
FROM best b LEFT JOIN best m ON m.id = b.id AND m.landmark = (SELECT id FROM indeg ORDER BY n DESC, id LIMIT 1)
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY b.hops, b.landmark) = 1"""
FAR_AIRPORTS_SQL = _bfs_sql("to", 1) + "\nSELECT id, hops FROM best WHERE hops >= 4 ORDER BY hops, id"


def _route_rank_sql(iterations: int) -> str:
    parts = [
        "sources AS (SELECT DISTINCT src AS page FROM edges)",
        "degree AS (SELECT src AS page, count(*) AS out_degree FROM edges GROUP BY src)",
        "r0 AS (SELECT page, 1.0::DOUBLE / (SELECT count(*) FROM sources) AS rank FROM sources)",
    ]
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS (SELECT e.dst AS page, sum(r.rank / d.out_degree) AS rank "
            f"FROM r{i - 1} r JOIN edges e ON r.page = e.src JOIN degree d ON d.page = e.src GROUP BY e.dst)"
        )
    return f"WITH {_EDGES},\n" + ",\n".join(parts) + f"\nSELECT page AS id, rank FROM r{iterations} ORDER BY rank DESC"


ROUTE_PAGERANK_SQL = _route_rank_sql(10)

ROUND_TRIP_REGIONS_SQL = f"""WITH RECURSIVE {_EDGES},
reach AS (
    SELECT id, id AS other FROM vertices
    UNION
    SELECT r.id, e.dst FROM reach r JOIN edges e ON e.src = r.other
)
SELECT a.id, min(a.other) AS region, count(*) AS n_airports
FROM reach a JOIN reach b ON a.id = b.other AND a.other = b.id GROUP BY a.id"""
