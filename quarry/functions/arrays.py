"""Array Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def head(values: Column | str) -> Column:
    """First element, or null for an empty array."""
    return F.get(_col(values), 0)


def tail(values: Column | str) -> Column:
    """All elements after the first (an empty array when there are none)."""
    v = _col(values)
    return F.when(F.size(v) > 1, F.slice(v, 2, F.size(v) - 1)).otherwise(
        F.array().cast("array<string>")
    )


def ordered_pairs_within(values: Column | str) -> Column:
    """Every pair ``(a, b)`` with ``a`` before ``b`` in the array, as structs.

    Applied to a sorted distinct array this gives each unordered pair once with the
    smaller value first. Work is per row and bounded by that row's own array, so no
    shuffle or join is needed.
    """
    v = _col(values)
    return F.flatten(
        F.transform(
            v,
            lambda x, i: F.transform(
                F.slice(v, i + 2, F.greatest(F.size(v) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
