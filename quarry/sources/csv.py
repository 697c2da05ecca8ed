"""CSV readers, line parsers and the CSV sink.

Readers declare their schema where one is known: inference costs an extra pass over
the data and changes with the data. Parsers that start from raw lines (already in a
DataFrame) use ``from_csv`` and ``split`` so parsing stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.strings import all_digits, split_delimited

# RFC 4180 quoting: fields in double quotes, a quote inside a field doubled.
RFC4180 = {"quote": '"', "escape": '"'}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_csv(spark: SparkSession, path: str | Sequence[str], **options: str) -> DataFrame:
    """Read CSV with a header line; every column is a string named by the header."""
    return spark.read.options(header="true", **RFC4180).options(**options).csv(path)


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read CSV with a header line and let Spark infer column types (one extra pass)."""
    return spark.read.options(header="true", inferSchema="true", **RFC4180).csv(path)


def read_csv_typed(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    header: bool = True,
    multiline: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV with a declared schema; a field that does not parse becomes null.

    Short lines get nulls for the missing fields and extra fields are ignored
    (``PERMISSIVE`` mode). Empty fields are null. Header lines are skipped in every file.
    """
    reader = (
        spark.read.schema(schema)
        .options(
            header=str(header).lower(),
            mode="PERMISSIVE",
            multiLine=str(multiline).lower(),
            timestampFormat=TIMESTAMP_FORMAT,
            timeZone="UTC",
            **RFC4180,
        )
        .options(**options)
    )
    return reader.csv(path)


def read_csv_positional(
    spark: SparkSession, path: str | Sequence[str], names: Sequence[str], **options: str
) -> DataFrame:
    """Read headerless CSV as strings and name the columns by position."""
    df = spark.read.options(header="false", **RFC4180).options(**options).csv(path)
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def parse_csv_lines(
    lines: DataFrame, schema: StructType, header: str, line_col: str = "line"
) -> DataFrame:
    """Parse lines of CSV text already in a DataFrame.

    Every line equal to ``header`` is dropped (a header may recur when files were
    concatenated); the other lines are split with RFC 4180 quoting undone. Empty fields
    become null.
    """
    parsed = F.from_csv(F.col(line_col), schema.simpleString(), {**RFC4180, "mode": "PERMISSIVE"})
    return (
        lines.filter(F.col(line_col) != F.lit(header))
        .select(parsed.alias("row"))
        .select(*[F.col("row").getField(f.name).alias(f.name) for f in schema.fields])
    )


def extract_fields(
    lines: DataFrame,
    positions: Mapping[str, int],
    min_fields: int = 19,
    digit_field: int = 17,
    integer_fields: Sequence[str] = (),
    line_col: str = "line",
) -> DataFrame:
    """Pick fields by 0-based position from lines split at every comma (no quoting).

    Keeps lines with at least ``min_fields`` fields whose field ``digit_field`` is one
    or more ASCII digits and nothing else, so a header line or a padded number fails.
    A comma inside a value shifts the later fields, as with a plain split. Fields
    named in ``integer_fields`` are converted to int.
    """
    fields = split_delimited(F.col(line_col), ",")
    kept = lines.select(fields.alias("f")).filter(
        (F.size("f") >= min_fields) & all_digits(F.get(F.col("f"), digit_field))
    )
    cols = []
    for name, pos in positions.items():
        value = F.get(F.col("f"), pos)
        if name in integer_fields:
            value = value.try_cast("int")
        cols.append(value.alias(name))
    return kept.select(*cols)


def write_csv(
    df: DataFrame,
    path: str,
    n_files: int | None = None,
    header: bool = True,
    null_value: str = "",
    empty_value: str | None = None,
) -> None:
    """Write CSV with a header, replacing earlier output.

    ``n_files`` fixes the file count with a round-robin repartition (a stream reading
    the folder then sees that many arrivals); otherwise each task writes its own file.
    Values are written as they are, padding included. Nulls are written as ``null_value``,
    and so are empty strings unless ``empty_value`` sets them apart. Timestamps are written in UTC
    with microseconds.
    """
    out = df.repartition(n_files) if n_files else df
    (
        out.write.mode("overwrite")
        .options(
            header=str(header).lower(),
            nullValue=null_value,
            emptyValue=null_value if empty_value is None else empty_value,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            timeZone="UTC",
            **RFC4180,
        )
        .csv(path)
    )
