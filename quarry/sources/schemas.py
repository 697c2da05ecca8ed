"""Declared schemas of the inputs and of the exports they come from."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Social post feed, sixteen columns in export order.
POSTS_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("lang", StringType()),
        StructField("posted_at", TimestampType()),
        StructField("source", StringType()),
        StructField("len", LongType()),
        StructField("orig_text", StringType()),
        StructField("text", StringType()),
        StructField("likes", LongType()),
        StructField("reposts", LongType()),
        StructField("hashtags", StringType()),
        StructField("mention_names", StringType()),
        StructField("mention_ids", StringType()),
        StructField("author_name", StringType()),
        StructField("place", StringType()),
        StructField("followers", LongType()),
        StructField("friends", LongType()),
    ]
)

# Clinical records with the heart-disease label.
PATIENTS_SCHEMA = StructType(
    [
        StructField("patient_id", LongType()),
        StructField("age", IntegerType()),
        StructField("sex", StringType()),
        StructField("chest_pain_type", StringType()),
        StructField("resting_bp", IntegerType()),
        StructField("cholesterol", IntegerType()),
        StructField("fasting_bs", IntegerType()),
        StructField("resting_ecg", StringType()),
        StructField("max_hr", IntegerType()),
        StructField("exercise_angina", StringType()),
        StructField("oldpeak", DoubleType()),
        StructField("st_slope", StringType()),
        StructField("heart_disease", IntegerType()),
    ]
)

# Player master list, all text, in file order (height is the 18th column).
PLAYER_COLUMNS = (
    "player_id", "birth_year", "birth_month", "birth_day", "birth_country", "birth_state",
    "birth_city", "death_year", "death_month", "death_day", "death_country", "death_state",
    "death_city", "name_first", "name_last", "name_given", "weight", "height", "bats",
    "throws", "debut", "final_game", "retro_id", "bbref_id",
)
PLAYERS_SCHEMA = StructType([StructField(c, StringType()) for c in PLAYER_COLUMNS])

# Column names of the headerless airport export, by position.
AIRPORT_EXPORT_COLUMNS = (
    "id", "name", "city", "country", "iata", "icao", "latitude", "longitude", "altitude",
    "timezone", "dst", "tz_database", "type", "source",
)

# Header names of the source and destination columns in the route export, written with
# a leading space and, for the destination, a misspelling.
ROUTE_SOURCE_HEADER = " source airport"
ROUTE_DESTINATION_HEADER = " destination apirport"

# Text that the airport and route exports write for a missing value.
EXPORT_NULL = "\\N"
