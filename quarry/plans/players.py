"""Jobs over the player master list: raw-line parsing and two table queries given in
both SQL and DataFrame form.

Input: ``players``, 24 text columns as read from CSV (missing values are empty
strings; ``height`` in inches, sometimes padded or written feet-inches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import all_digits
from quarry.operators.relational import sql_query
from quarry.session import read_table
from quarry.sources.csv import extract_fields, parse_csv_lines
from quarry.sources.schemas import PLAYER_COLUMNS, PLAYERS_SCHEMA

# Fields picked by position from a comma-split player line (0-based).
PLAYER_FIELD_POSITIONS = {"player_id": 0, "birth_country": 4, "birth_state": 5, "height": 17}
PLAYERS_HEADER = ",".join(PLAYER_COLUMNS)


def extract_player_fields(lines: DataFrame, min_fields: int = 19, digit_field: int = 17) -> DataFrame:
    """Birth place and height picked by position from raw lines split at bare commas.

    Only lines with at least ``min_fields`` fields and an all-digit field
    ``digit_field`` are kept; a comma inside a value shifts the later fields.
    Returns ``player_id, birth_country, birth_state, height`` (height as int).
    """
    return extract_fields(
        lines, PLAYER_FIELD_POSITIONS, min_fields=min_fields, digit_field=digit_field, integer_fields=("height",)
    )


def parse_player_lines(lines: DataFrame, header: str = PLAYERS_HEADER) -> DataFrame:
    """The 24 player columns from quoted CSV lines; header lines dropped, empty fields null."""
    return parse_csv_lines(lines, PLAYERS_SCHEMA, header)


def _valid_height(players: DataFrame) -> DataFrame:
    return players.filter(all_digits(F.col("height")))


def players_born_in_state(spark: SparkSession, data_dir: str, state: str = "CO") -> DataFrame:
    """One row: ``state`` and ``n``, players with an all-digit height born in ``state``."""
    players = read_table(spark, data_dir, "players")
    kept = _valid_height(players).filter(F.col("birth_state") == F.lit(state))
    return kept.agg(F.count(F.lit(1)).alias("n")).select(F.lit(state).alias("state"), "n")


def players_born_in_state_sql(spark: SparkSession, data_dir: str, state: str = "CO") -> DataFrame:
    """``players_born_in_state`` written in SQL; Spark plans both forms the same way."""
    return sql_query(
        spark,
        r"""SELECT :state AS state, count(*) AS n FROM {players}
            WHERE height RLIKE '^[0-9]+\\z' AND birth_state = :state""",
        args={"state": state},
        players=read_table(spark, data_dir, "players"),
    )


def mean_height_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean height per birth country as written, rounded half-up to 2 decimals, tallest first."""
    players = _valid_height(read_table(spark, data_dir, "players"))
    return (
        players.groupBy("birth_country")
        .agg(F.round(F.avg(F.col("height").try_cast("int")), 2).alias("avg_height"))
        .orderBy(F.desc("avg_height"), F.asc("birth_country"))
    )


def mean_height_by_country_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mean_height_by_country`` written in SQL."""
    return sql_query(
        spark,
        r"""SELECT birth_country, round(avg(try_cast(height AS INT)), 2) AS avg_height
            FROM {players} WHERE height RLIKE '^[0-9]+\\z'
            GROUP BY birth_country ORDER BY avg_height DESC, birth_country""",
        players=read_table(spark, data_dir, "players"),
    )


# Reference SQL (DuckDB).

PLAYERS_BORN_IN_STATE_SQL = """SELECT 'CO' AS state, count(*) AS n FROM players
WHERE regexp_full_match(height, '[0-9]+') AND birth_state = 'CO'"""

MEAN_HEIGHT_BY_COUNTRY_SQL = """SELECT birth_country, round(avg(CAST(height AS INTEGER)), 2) AS avg_height
FROM players WHERE regexp_full_match(height, '[0-9]+')
GROUP BY birth_country ORDER BY avg_height DESC"""
