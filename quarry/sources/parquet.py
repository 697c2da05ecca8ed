"""Partitioned Parquet sink and partition-pruned reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Write Parquet with one folder per value of ``by``, replacing earlier output.

    A rebalance on ``by`` groups each value's rows into few files; adaptive execution
    splits a value that holds far more rows than the others and merges small ones, so
    a hot value neither becomes one huge task nor thousands of tiny files.
    """
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .partitionBy(by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a partitioned Parquet dataset; with ``schema``, partition values keep their type.

    Without a schema Spark infers partition value types, so ``'007'`` would read back
    as 7; and an empty string value is stored as the default partition and reads back
    as null.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_partition(
    spark: SparkSession, path: str, col: str, value, schema: StructType | None = None
) -> DataFrame:
    """Rows of one partition value. The filter on the partition column prunes folders,
    so only the matching folder is listed and read."""
    return read_partitioned(spark, path, schema).filter(F.col(col) == F.lit(value))
