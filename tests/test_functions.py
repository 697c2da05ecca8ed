import hashlib

from pyspark.sql import functions as F

from quarry.functions.arrays import ordered_pairs_within, tail
from quarry.functions.bands import bin_index, label_bands
from quarry.functions.numeric import is_finite, md5_bucket
from quarry.functions.strings import (
    all_digits,
    is_decimal_number,
    split_delimited,
    split_whitespace,
    strip,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_delimited_keeps_empty_pieces(spark):
    assert _one(spark, lambda c: split_delimited(c, ","), "a,,b,") == ["a", "", "b", ""]
    assert _one(spark, lambda c: split_delimited(c, ","), "") == [""]
    assert _one(spark, lambda c: split_delimited(c, "."), "a.b") == ["a", "b"]


def test_split_whitespace_uses_unicode_space(spark):
    assert _one(spark, split_whitespace, " p1\tp2  p3 \r") == ["p1", "p2", "p3"]
    assert _one(spark, split_whitespace, "p1 p2") == ["p1", "p2"]
    assert _one(spark, split_whitespace, "   ") == []


def test_strip_removes_tabs_and_no_break_space(spark):
    assert _one(spark, strip, "\t x y \n") == "x y"


def test_all_digits_rejects_trailing_newline_and_padding(spark):
    assert _one(spark, all_digits, "74") is True
    assert _one(spark, all_digits, "74\n") is False
    assert _one(spark, all_digits, " 74") is False
    assert _one(spark, all_digits, "6-2") is False
    assert _one(spark, all_digits, "") is False


def test_decimal_number(spark):
    for text, ok in [("1.5", True), ("-.5", True), ("3e-2", True), ("+7", True), ("1.", True),
                     ("NaN", False), ("inf", False), ("abc", False), ("", False), ("1e", False)]:
        assert _one(spark, is_decimal_number, text) is ok, text


def test_is_finite(spark):
    for v, ok in [(1.0, True), (float("nan"), False), (float("inf"), False), (float("-inf"), False)]:
        assert _one(spark, is_finite, v, "v double") is ok


def test_bins_and_bands_on_edges(spark):
    rows = [(None,), (-1.0,), (0.0,), (39.0,), (40.0,), (49.9,), (50.0,), (69.0,), (70.0,), (120.0,)]
    df = spark.createDataFrame(rows, "v double").select(
        "v", bin_index(F.col("v")).alias("bin"), label_bands(F.col("v")).alias("band")
    )
    got = {r["v"]: (r["bin"], r["band"]) for r in df.collect()}
    assert got[None] == (None, None)
    assert got[-1.0] == (None, "Below 40")
    assert got[0.0] == (0.0, "Below 40")
    assert got[39.0] == (0.0, "Below 40")
    assert got[40.0] == (1.0, "40-49")
    assert got[49.9] == (1.0, "40-49")
    assert got[50.0] == (2.0, "50-59")
    assert got[69.0] == (3.0, "60-69")
    assert got[70.0] == (4.0, "70 and above")
    assert got[120.0] == (4.0, "70 and above")


def test_md5_bucket_matches_python(spark):
    keys = [0, 1, 17, 123456789012]
    df = spark.createDataFrame([(k,) for k in keys], "k long").select("k", md5_bucket("k", 42).alias("b"))
    for row in df.collect():
        digest = hashlib.md5(f"42:{row['k']}".encode()).hexdigest()
        assert row["b"] == int(digest[:8], 16) % 100


def test_pairs_within_array(spark):
    got = _one(spark, ordered_pairs_within, ["a", "b", "c"], "v array<string>")
    assert [(p["a"], p["b"]) for p in got] == [("a", "b"), ("a", "c"), ("b", "c")]
    assert _one(spark, ordered_pairs_within, ["a"], "v array<string>") == []
    assert _one(spark, tail, ["a", "b"], "v array<string>") == ["b"]
    assert _one(spark, tail, ["a"], "v array<string>") == []
