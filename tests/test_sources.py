"""Readers and sinks: CSV quirks, positional names, partitioned round trips."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.operators.relational import project, trim_columns
from quarry.sources.csv import (
    extract_fields,
    parse_csv_lines,
    read_csv,
    read_csv_positional,
    read_csv_typed,
    write_csv,
)
from quarry.sources.parquet import read_partitioned, write_partitioned
from quarry.sources.text import parse_adjacency, read_lines

SCHEMA = StructType([StructField("id", StringType()), StructField("name", StringType()), StructField("n", IntegerType())])


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_parse_csv_lines_handles_quotes_and_repeated_headers(spark):
    lines = ["id,name,n", '1,"Smith, Jr.",5', '2,"say ""hi""",', "id,name,n", "3,,x", "4"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in parse_csv_lines(df, SCHEMA, "id,name,n").collect()]
    assert got == [("1", "Smith, Jr.", 5), ("2", 'say "hi"', None), ("3", None, None), ("4", None, None)]


def test_extract_fields_splits_on_bare_commas(spark):
    df = spark.createDataFrame([("a,b,7",), ("a,b, 7",), ("a,x,y,8",), ("h,h,height",)], "line string")
    got = [tuple(r) for r in extract_fields(df, {"id": 0, "v": 2}, min_fields=3, digit_field=2, integer_fields=("v",)).collect()]
    assert got == [("a", 7)]


def test_read_csv_typed_nulls_bad_fields_and_short_lines(spark, tmp_root):
    folder = os.path.join(tmp_root, "typed")
    _write(folder, "a.csv", 'id,name,n\r\n1,"a, b",7\r\n2,c,notanumber\r\n3\r\n')
    _write(folder, "b.csv", "id,name,n\n4,d,9,extra\n")
    got = sorted(tuple(r) for r in read_csv_typed(spark, folder, SCHEMA).collect())
    assert got == [("1", "a, b", 7), ("2", "c", None), ("3", None, None), ("4", "d", 9)]


def test_padded_header_names_are_kept_and_can_be_trimmed(spark, tmp_root):
    folder = os.path.join(tmp_root, "padded")
    _write(folder, "r.csv", "airline, source airport, destination apirport\nAA,JFK, LAX\nAA,JFK, LAX\n")
    df = read_csv(spark, folder)
    assert df.columns == ["airline", " source airport", " destination apirport"]
    pairs = project(df, {"src": " source airport", "dst": " destination apirport"}).distinct().collect()
    assert [tuple(r) for r in pairs] == [("JFK", " LAX")]
    assert trim_columns(df).columns == ["airline", "source airport", "destination apirport"]
    assert trim_columns(df).select("destination apirport").first()[0] == "LAX"


def test_positional_names(spark, tmp_root):
    folder = os.path.join(tmp_root, "positional")
    _write(folder, "x.csv", "1,Alpha,\\N\n2,Beta,BB\n")
    df = read_csv_positional(spark, folder, ["id", "name", "code"])
    assert [tuple(r) for r in df.orderBy("id").collect()] == [("1", "Alpha", "\\N"), ("2", "Beta", "BB")]


def test_write_csv_round_trip_keeps_padding_and_file_count(spark, tmp_root):
    df = spark.createDataFrame([("1", " m", 3), ("2", 'q"uote', None), ("3", "a,b", 1)], SCHEMA)
    folder = os.path.join(tmp_root, "roundtrip")
    write_csv(df, folder, n_files=2)
    assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 2
    back = sorted(tuple(r) for r in read_csv_typed(spark, folder, SCHEMA).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_partitioned_round_trip_keeps_value_types(spark, tmp_root):
    df = spark.createDataFrame([("a", "007"), ("b", "New York"), ("c", "007")], "k string, part string")
    folder = os.path.join(tmp_root, "parts")
    write_partitioned(df, folder, "part")
    back = read_partitioned(spark, folder, StructType([StructField("k", StringType()), StructField("part", StringType())]))
    assert sorted(tuple(r) for r in back.collect()) == [("a", "007"), ("b", "New York"), ("c", "007")]


def test_read_lines_and_adjacency(spark, tmp_root):
    folder = os.path.join(tmp_root, "links")
    a = _write(folder, "a.txt", "p1 p2 p2\np3\n")
    b = _write(folder, "b.txt", "p1 p3\n\n")
    lines = read_lines(spark, [a, b]).withColumnRenamed("value", "line")
    got = {r["src"]: r["targets"] for r in parse_adjacency(lines).collect()}
    assert got == {"p1": ["p2", "p3"], "p3": []}
