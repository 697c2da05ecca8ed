"""Parser for point CSV lines ``id, x, y``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numeric import is_finite
from quarry.functions.strings import is_decimal_number, split_delimited, starts_with_ci, strip_all


def parse_points(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("file_name", "line_no"),
    header_prefix: str = "pointid",
) -> DataFrame:
    """Typed points ``id, x, y`` from raw CSV lines, one row per valid line.

    Each line is split at commas and every field stripped of white space. Dropped:
    blank lines, header lines (first field starting with ``header_prefix`` in any
    case), lines without exactly three fields, an empty id, and coordinates that are
    not decimal numbers or not finite. Repeated lines stay.
    """
    fields = strip_all(split_delimited(F.col(line_col), ","))
    staged = lines.select(*keep, fields.alias("f"))
    ident, x, y = (F.get(F.col("f"), i) for i in range(3))
    valid = (
        (F.size("f") == 3)
        & ~starts_with_ci(ident, header_prefix)
        & (ident != F.lit(""))
        & is_decimal_number(x)
        & is_decimal_number(y)
    )
    typed = staged.filter(valid).select(
        *keep,
        ident.alias("id"),
        x.try_cast("double").alias("x"),
        y.try_cast("double").alias("y"),
    )
    return typed.filter(is_finite("x") & is_finite("y"))
