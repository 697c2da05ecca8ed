"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.csv import RFC4180, TIMESTAMP_FORMAT


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    drop_malformed: bool = False,
    multiline: bool = True,
    null_value: str = "",
) -> DataFrame:
    """Watch a folder of CSV files with header lines, using a declared schema.

    ``max_files`` caps the files taken per micro-batch (arrivals are paced);
    ``drop_malformed`` drops rows that do not fit the schema instead of nulling fields.
    The parser only looks at columns that are used, so a condition that holds for every row
    uses them all. ``null_value`` is how the files write null.
    """
    reader = (
        spark.readStream.schema(schema)
        .options(
            header="true",
            mode="DROPMALFORMED" if drop_malformed else "PERMISSIVE",
            multiLine=str(multiline).lower(),
            timestampFormat=TIMESTAMP_FORMAT,
            timeZone="UTC",
            nullValue=null_value,
            **RFC4180,
        )
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    rows = reader.csv(path)
    if drop_malformed:
        rows = rows.filter(F.length(F.concat_ws("", *[F.col(c).cast("string") for c in schema.names])) >= 0)
    return rows


def stream_csv_paced(
    spark: SparkSession, path: str, schema: StructType, max_files: int = 1, null_value: str = ""
) -> DataFrame:
    """``stream_csv`` taking at most ``max_files`` files per batch and dropping malformed rows."""
    return stream_csv(spark, path, schema, max_files=max_files, drop_malformed=True, null_value=null_value)
