"""General operators: aggregates, ordering and SQL."""

from pyspark.sql import functions as F

from quarry.operators import relational as R


def test_filtered_mean_on_empty_input(spark):
    df = spark.createDataFrame([(1.0,), (-2.0,)], "v double")
    row = R.filtered_mean(df, F.col("v"), F.col("v") > 5).first()
    assert (row["n"], row["total"], row["mean"]) == (0, 0.0, None)
    row = R.filtered_mean(df, F.col("v") * 2, F.col("v") > 0).first()
    assert (row["n"], row["total"], row["mean"]) == (1, 2.0, 2.0)


def test_describe_numeric_single_value_has_no_deviation(spark):
    df = spark.createDataFrame([(1, None), (None, 2.5)], "a int, b double")
    got = {r["measure"]: r for r in R.describe_numeric(df, ["a", "b"]).collect()}
    assert got["a"]["n"] == 1 and got["a"]["stddev"] is None and got["a"]["mean"] == 1.0
    assert got["b"]["max_value"] == 2.5


def test_top_k_with_ties_at_the_cut(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 3), ("d", 3)], "k string, n int")
    got = [(r["rank"], r["k"]) for r in R.top_k(df, [F.desc("n"), F.asc("k")], 3).collect()]
    assert got == [(1, "b"), (2, "a"), (3, "c")]


def test_group_helpers(spark):
    df = spark.createDataFrame([("a", 1, 1), ("a", 2, 0), ("b", 5, None), ("b", 5, 1)], "k string, v int, f int")
    rate = {r["k"]: (r["n"], r["rate"]) for r in R.group_rate(df, ["k"], "f").collect()}
    assert rate == {"a": (2, 0.5), "b": (2, 1.0)}


def test_sql_and_dataframe_forms_agree(spark):
    df = spark.createDataFrame([("CO", "74"), ("CO", " 74"), ("co", "70"), ("CO", "6-2")], "state string, height string")
    sql = R.sql_query(
        spark, r"SELECT count(*) AS n FROM {t} WHERE state = :s AND height RLIKE '^[0-9]+\\z'", args={"s": "CO"}, t=df
    ).first()["n"]
    frame = df.filter((F.col("state") == "CO") & F.col("height").rlike(r"^[0-9]+\z")).count()
    assert sql == frame == 1
