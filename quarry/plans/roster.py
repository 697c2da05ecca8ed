"""All-star roster jobs: a denormalized roster written as a partitioned table and read
back by team, plus per-player and per-team summaries.

Inputs (all text): ``allstar_picks`` (a fact table of selections), ``players`` (player
master) and ``teams`` (one row per team and season). Keys compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quarry.operators.lineage import saved
from quarry.session import read_table, table_location, work_path
from quarry.sources.parquet import read_partition, read_partitioned, write_partitioned

ROSTER_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("player_id", "team_id", "name_first", "name_last", "team_name")]
)


def build_roster(picks: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Picks joined to player names and to every name the team id carried; distinct rows.

    Each input is projected and deduplicated before the joins, so a team id with
    several seasons fans out once per distinct name, not once per season. The team
    dimension is small and broadcast by adaptive execution when its measured size
    allows; the player join is a shuffle join on ``player_id``.
    """
    p = picks.select("player_id", "team_id").distinct()
    names = players.select("player_id", "name_first", "name_last")
    team_names = teams.select("team_id", F.col("name").alias("team_name")).distinct()
    return (
        p.join(names, "player_id")
        .join(team_names, "team_id")
        .select("player_id", "team_id", "name_first", "name_last", "team_name")
        .distinct()
    )


def write_roster(roster: DataFrame, path: str) -> DataFrame:
    """Writes the roster partitioned by ``team_name`` (replacing earlier output) and
    returns the written table read back with its declared schema.

    Reading back checks the table: the columns and types must be the roster's.
    """
    write_partitioned(roster, path, "team_name")
    back = read_partitioned(roster.sparkSession, path, ROSTER_SCHEMA)
    if back.schema != ROSTER_SCHEMA:
        raise ValueError(f"written roster has schema {back.schema.simpleString()}")
    return back


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "allstar_picks"),
        read_table(spark, data_dir, "players"),
        read_table(spark, data_dir, "teams"),
    )


def allstar_roster(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Builds and writes the roster; returns the written table."""
    target = path or table_location(spark, "allstar_roster", data_dir)
    return write_roster(build_roster(*_inputs(spark, data_dir)), target)


def merge_picks(picks: DataFrame, players: DataFrame, teams: DataFrame, path: str) -> DataFrame:
    """Merges new picks into the roster at ``path``: ``team_name, n_before, n_after`` of the teams that gain rows.

    Only these teams' folders are replaced; the files of all others stay as they are. Picks that are
    stored already change nothing.
    """
    spark = picks.sparkSession
    stored = read_partitioned(spark, path, ROSTER_SCHEMA)
    gained = saved(build_roster(picks, players, teams).subtract(stored), "gained")
    changed = gained.groupBy(F.col("team_name").alias("changed")).agg(F.count(F.lit(1)).alias("n_new"))
    same_team = F.col("team_name").eqNullSafe(F.col("changed"))
    teams_rows = saved(stored.join(changed, same_team, "left_semi").unionByName(gained), "changed-teams")
    sizes = teams_rows.groupBy("team_name").agg(F.count(F.lit(1)).alias("n_after"))
    (
        teams_rows.hint("rebalance", "team_name").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("team_name").parquet(path)
    )
    return sizes.join(changed, same_team).select("team_name", (F.col("n_after") - F.col("n_new")).alias("n_before"), "n_after")


def busiest_team_name(roster: DataFrame) -> str | None:
    """The team name with most roster rows, smallest name on ties (one scalar)."""
    row = (
        roster.filter(F.col("team_name").isNotNull())
        .groupBy("team_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("team_name"))
        .select("team_name")
        .first()
    )
    return row[0] if row else None


def roster_team_lookup(
    spark: SparkSession, data_dir: str, team_name: str | None = None, path: str | None = None
) -> DataFrame:
    """Players of one team name, read from the written roster (only that folder is read).

    ``path`` names a roster written before and is only read; without it the roster is built
    first. Without ``team_name`` the team with most roster rows is looked up.
    """
    target = path or work_path(spark, "allstar_roster")
    written = read_partitioned(spark, path, ROSTER_SCHEMA) if path else allstar_roster(spark, data_dir, target)
    name = team_name if team_name is not None else busiest_team_name(written)
    return read_partition(spark, target, "team_name", name, ROSTER_SCHEMA)


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team id: sorted distinct names carried, and the number of seasons."""
    teams = read_table(spark, data_dir, "teams")
    return teams.groupBy("team_id").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.countDistinct("year_id").alias("n_seasons"),
    )


def allstar_counts_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per picked player: names, distinct picks, distinct years, first and last year.

    Picks are reduced per player before the join, so the join sees one row per player.
    """
    picks = read_table(spark, data_dir, "allstar_picks")
    players = read_table(spark, data_dir, "players").select("player_id", "name_first", "name_last")
    distinct_picks = picks.select("player_id", "year_id", "game_num", "game_id").distinct()
    per_player = distinct_picks.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_picks"),
        F.countDistinct("year_id").alias("n_years"),
        F.min("year_id").alias("first_year"),
        F.max("year_id").alias("last_year"),
    )
    return per_player.join(players, "player_id").select(
        "player_id", "name_first", "name_last", "n_picks", "n_years", "first_year", "last_year"
    )


def allstars_by_birth_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct all-star players per birth country as written."""
    picks = read_table(spark, data_dir, "allstar_picks").select("player_id").distinct()
    players = read_table(spark, data_dir, "players").select("player_id", "birth_country")
    picked = players.join(picks, "player_id", "left_semi")
    return picked.groupBy("birth_country").agg(F.countDistinct("player_id").alias("n_players"))


# Reference SQL (DuckDB).

ALLSTAR_ROSTER_SQL = """SELECT DISTINCT a.player_id, a.team_id, p.name_first, p.name_last, t.name AS team_name
FROM allstar_picks a JOIN players p ON a.player_id = p.player_id JOIN teams t ON a.team_id = t.team_id"""

TEAM_NAME_HISTORY_SQL = """SELECT team_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       count(DISTINCT year_id) AS n_seasons
FROM teams GROUP BY team_id"""

ALLSTAR_COUNTS_BY_PLAYER_SQL = """WITH d AS (SELECT DISTINCT player_id, year_id, game_num, game_id FROM allstar_picks)
SELECT d.player_id, p.name_first, p.name_last, count(*) AS n_picks, count(DISTINCT year_id) AS n_years,
       min(year_id) AS first_year, max(year_id) AS last_year
FROM d JOIN players p ON d.player_id = p.player_id
GROUP BY d.player_id, p.name_first, p.name_last"""

ALLSTARS_BY_BIRTH_COUNTRY_SQL = """SELECT birth_country, count(DISTINCT player_id) AS n_players FROM players
WHERE player_id IN (SELECT player_id FROM allstar_picks) GROUP BY birth_country"""

ROSTER_TEAM_LOOKUP_SQL = f"""WITH r AS ({ALLSTAR_ROSTER_SQL}),
busiest AS (
    SELECT team_name FROM r WHERE team_name IS NOT NULL
    GROUP BY team_name ORDER BY count(*) DESC, team_name LIMIT 1
)
SELECT * FROM r WHERE team_name = (SELECT team_name FROM busiest)"""
