"""Cutting lineage in iterative jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quarry.session import scratch_path


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back.

    Cuts lineage so that a lost executor costs no recomputation, gives every later
    reader the same rows, and lets the planner see the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, *keys: str) -> DataFrame:
    """Like ``saved``, but in buckets by ``keys``: joins on all of them don't shuffle these rows again.

    There are as many buckets as the session has shuffle partitions. The catalog entry that Spark
    needs to write buckets goes at once; the files stay until the application ends.
    """
    spark = df.sparkSession
    n, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"{name}_{uuid.uuid4().hex}"
    rows = df.repartition(n, *keys).write.bucketBy(n, *keys).sortBy(*keys)
    rows.option("path", scratch_path(spark, name)).format("parquet").saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


class Levels:
    """A table that grows by one part for each level of a search; ``level`` tells the parts apart.

    All parts lie in one Parquet folder, so the plan of a level stays as small as that of the first,
    however deep the search goes. Without ``path`` the folder goes when the application ends.
    """

    def __init__(self, first: DataFrame, name: str = "levels", path: str | None = None):
        self.spark, self.schema, self.depth = first.sparkSession, first.schema, 0
        self.path = path or scratch_path(self.spark, name)
        self.put(0, first)

    def put(self, level: int, rows: DataFrame) -> None:
        rows.select(self.schema.names).write.parquet(f"{self.path}/level={level}")
        self.depth = max(self.depth, level)

    def part(self, level: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/level={level}")

    def all(self) -> DataFrame:
        """The rows of all levels so far, with their ``level``."""
        return self.spark.read.schema(self.schema).parquet(self.path)
