"""Jobs over thermometer readings: a filtered mean in Celsius, daily station summaries and frost spells.

Input: ``temp_readings`` (``reading_id, station_id, read_at, fahrenheit``); repeated
deliveries share ``reading_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import fahrenheit_to_celsius
from quarry.operators.relational import filtered_mean
from quarry.operators.windows import unbroken_runs
from quarry.session import read_table, utc_date, utc_instant


def freezing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean Celsius of readings strictly above 0 °C (every row counts).

    Null and NaN readings are dropped; other values, sentinels included, are used as
    they are.
    """
    readings = read_table(spark, data_dir, "temp_readings").select("fahrenheit")
    present = readings.filter(F.col("fahrenheit").isNotNull() & ~F.isnan("fahrenheit"))
    celsius = fahrenheit_to_celsius("fahrenheit")
    return filtered_mean(present, celsius, F.col("v") > F.lit(0.0)).select(
        "n", "total", F.col("mean").alias("mean_celsius")
    )


def station_daily_temps(spark: SparkSession, data_dir: str, floor_f: float = -200.0) -> DataFrame:
    """Per station and UTC day: kept readings, min, max and mean Fahrenheit, mean Celsius.

    Repeated deliveries count once; null, NaN and values below ``floor_f`` (sentinels)
    are dropped. Both aggregations combine map-side, so a station with most of the
    readings does not overload one task.
    """
    readings = read_table(spark, data_dir, "temp_readings")
    kept = readings.filter(
        F.col("fahrenheit").isNotNull() & ~F.isnan("fahrenheit") & (F.col("fahrenheit") >= F.lit(floor_f))
    )
    one = kept.select("reading_id", "station_id", utc_date(readings, "read_at").alias("read_date"), "fahrenheit")
    one = one.dropDuplicates(["reading_id"])
    daily = one.groupBy("station_id", "read_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fahrenheit").alias("min_f"),
        F.max("fahrenheit").alias("max_f"),
        F.avg("fahrenheit").alias("mean_f"),
    )
    return daily.withColumn("mean_c", fahrenheit_to_celsius("mean_f"))


def frost_spells(spark: SparkSession, data_dir: str, freezing_f: float = 32.0, floor_f: float = -200.0) -> DataFrame:
    """Longest runs of successive readings of a station that never rise above ``freezing_f``.

    Repeated deliveries count once; null, NaN and values below ``floor_f`` (sentinels) are left out
    and don't end a spell. One row per spell, named by its first reading.
    """
    readings = read_table(spark, data_dir, "temp_readings")
    kept = readings.filter(~F.isnan("fahrenheit") & (F.col("fahrenheit") >= F.lit(floor_f))).select(
        "reading_id", "station_id", utc_instant(readings, "read_at").alias("read_at"), "fahrenheit"
    )
    runs = unbroken_runs(
        kept.dropDuplicates(["reading_id"]), F.col("fahrenheit") <= F.lit(freezing_f), "station_id", "read_at", "reading_id",
        F.min("fahrenheit").alias("min_f"),
    )
    return runs.select("first_id", "station_id", "started_at", "ended_at", "n", "min_f")


# Reference SQL (DuckDB).

FREEZING_MEAN_SQL = """WITH c AS (
    SELECT (fahrenheit - 32) * 5 / 9 AS v FROM temp_readings WHERE fahrenheit IS NOT NULL AND NOT isnan(fahrenheit)
)
SELECT count(*) AS n, coalesce(sum(v), 0.0) AS total, avg(v) AS mean_celsius FROM c WHERE v > 0"""

STATION_DAILY_TEMPS_SQL = """WITH d AS (
    SELECT DISTINCT reading_id, station_id, CAST(read_at AS DATE) AS read_date, fahrenheit FROM temp_readings
    WHERE fahrenheit IS NOT NULL AND NOT isnan(fahrenheit) AND fahrenheit >= -200
)
SELECT station_id, read_date, count(*) AS n, min(fahrenheit) AS min_f, max(fahrenheit) AS max_f,
       avg(fahrenheit) AS mean_f, (avg(fahrenheit) - 32) * 5 / 9 AS mean_c
FROM d GROUP BY station_id, read_date"""

FROST_SPELLS_SQL = """WITH d AS (
    SELECT DISTINCT reading_id, station_id, read_at, fahrenheit FROM temp_readings
    WHERE fahrenheit IS NOT NULL AND NOT isnan(fahrenheit) AND fahrenheit >= -200
),
r AS (
    SELECT *, count(*) FILTER (fahrenheit > 32) OVER (PARTITION BY station_id ORDER BY read_at, reading_id) AS spell FROM d
)
SELECT arg_min(reading_id, (read_at, reading_id)) AS first_id, station_id, min(read_at) AS started_at, max(read_at) AS ended_at,
       count(*) AS n, min(fahrenheit) AS min_f
FROM r WHERE fahrenheit <= 32 GROUP BY station_id, spell"""
