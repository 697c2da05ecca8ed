"""Roster write and partition-pruned lookup; route graph operators on small graphs."""

from quarry.operators import graph
from quarry.plans import roster
from quarry.plans.routes import nearest_hubs
from quarry.sources.parquet import read_partition


def test_roster_fans_out_per_team_name_and_prunes_on_read(spark, tmp_root):
    picks = spark.createDataFrame(
        [("p1", "1990", "T1"), ("p1", "1991", "T1"), ("p2", "1990", "T2"), ("zz", "1990", "T1"), ("p2", "1990", "t2")],
        "player_id string, year_id string, team_id string",
    )
    players = spark.createDataFrame([("p1", "Ann", "Lee"), ("p2", "Bo", "Ray")], "player_id string, name_first string, name_last string")
    teams = spark.createDataFrame(
        [("1990", "T1", "Owls"), ("1991", "T1", "Night Owls"), ("1990", "T2", "007")],
        "year_id string, team_id string, name string",
    )
    built = roster.build_roster(picks, players, teams)
    path = f"{tmp_root}/roster"
    written = roster.write_roster(built, path)
    assert sorted(tuple(r) for r in written.collect()) == [
        ("p1", "T1", "Ann", "Lee", "Night Owls"),
        ("p1", "T1", "Ann", "Lee", "Owls"),
        ("p2", "T2", "Bo", "Ray", "007"),
    ]
    one = read_partition(spark, path, "team_name", "007", roster.ROSTER_SCHEMA)
    assert [r["team_name"] for r in one.collect()] == ["007"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(team_name" in plan and "= 007)" in plan


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_shortest_paths_directions(spark):
    # chain a -> b -> c -> d, a cycle c -> e -> c, and an unreachable f
    e = _edges(spark, [("a", "b"), ("b", "c"), ("c", "d"), ("c", "e"), ("e", "c"), ("f", "a")])
    to_d = {(r["id"], r["landmark"]): r["hops"] for r in graph.shortest_paths(e, ["d", "x"], "to").collect()}
    assert to_d == {("d", "d"): 0, ("c", "d"): 1, ("e", "d"): 2, ("b", "d"): 2, ("a", "d"): 3, ("f", "d"): 4}
    from_d = {(r["id"], r["landmark"]): r["hops"] for r in graph.shortest_paths(e, ["a", "c"], "from").collect()}
    assert from_d == {
        ("a", "a"): 0, ("b", "a"): 1, ("c", "a"): 2, ("d", "a"): 3, ("e", "a"): 3,
        ("c", "c"): 0, ("d", "c"): 1, ("e", "c"): 1,
    }


def test_unreciprocated_edges(spark):
    e = _edges(spark, [("a", "b"), ("b", "a"), ("a", "c"), ("d", "d"), ("c", "e"), ("c", "e")])
    got = sorted(tuple(r) for r in graph.unreciprocated_edges(e).collect())
    assert got == [("a", "c"), ("c", "e")]


def test_one_way_neighbors(spark):
    e = _edges(spark, [("h", "a"), ("a", "h"), ("h", "b"), ("c", "h"), ("h", "h"), ("b", "c")])
    got = sorted(r["iata"] for r in graph.one_way_neighbors(e, "h").collect())
    assert got == ["b", "c"]
    hub = sorted(r["iata"] for r in graph.one_way_neighbors(e, graph.busiest_vertex(e)).collect())
    assert hub == ["b", "c"]


def test_graph_size_and_degrees(spark):
    e = _edges(spark, [("a", "b"), ("b", "a"), ("a", "a"), ("c", "a")])
    size = graph.graph_size(e).first()
    assert (size["n_vertices"], size["n_edges"]) == (3, 4)
    deg = {r["id"]: (r["out_degree"], r["in_degree"]) for r in graph.vertex_degrees(e).collect()}
    assert deg == {"a": (2, 3), "b": (1, 1), "c": (1, 0)}


def test_landmark_map_lists_reached_landmarks_only(spark):
    e = _edges(spark, [("a", "b"), ("b", "c")])
    paths = graph.shortest_paths(e, ["b", "c"], "to")
    got = {r["id"]: r["distances"] for r in graph.landmark_map(paths).collect()}
    assert got == {"a": {"b": 1, "c": 2}, "b": {"b": 0, "c": 1}, "c": {"c": 0}}
    far = [tuple(r) for r in graph.far_vertices(paths, "c", 2).collect()]
    assert far == [("a", 2)]


def test_nearest_hub_without_a_way_to_the_busiest_airport(spark, tmp_root):
    folder = f"{tmp_root}/hubs"
    routes = [("a", "x"), ("b", "x"), ("a", "y"), ("b", "a"), ("y", "z"), ("c", "y"), ("c", "d")]
    spark.createDataFrame(routes, "src_code string, dst_code string").write.parquet(f"{folder}/routes.parquet")
    codes = [(code, "United States") for code in "abcdxyz"]
    spark.createDataFrame(codes, "iata string, country string").write.parquet(f"{folder}/airports.parquet")
    got = {tuple(r) for r in nearest_hubs(spark, folder, ["x", "z"]).collect()}
    assert got == {("x", "x", 0, 0), ("a", "x", 1, 0), ("b", "x", 1, 0), ("z", "z", 0, None), ("y", "z", 1, None), ("c", "z", 2, None)}
