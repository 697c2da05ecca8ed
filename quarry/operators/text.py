"""Token counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.strings import split_delimited


def word_count(df: DataFrame, col: str = "text", sep: str = " ") -> DataFrame:
    """Occurrences of each token (``word, n``) after splitting at every ``sep``.

    Nothing else separates tokens, case is kept, and doubled or edge separators give
    the empty token ``''``. Null values contribute nothing. Counts are combined
    map-side, so very common tokens are cheap.
    """
    tokens = df.filter(F.col(col).isNotNull()).select(F.explode(split_delimited(F.col(col), sep)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
