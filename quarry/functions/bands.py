"""Binning expressions for numeric columns.

Two binnings are used by the clinical jobs:

* an index form, the left-closed bins of a splits list (``[0, 40), [40, 50), ...``),
  returned as a double like an ML bucketizer;
* a label form, a readable band name per age.

Both are plain ``CASE WHEN`` chains, so they never raise on unusual values and work
unchanged on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bin edges of the heart-disease model: [0,40), [40,50), [50,60), [60,70), [70,inf).
AGE_SPLITS = (0.0, 40.0, 50.0, 60.0, 70.0, float("inf"))
# Band edges and names of the banded model; lower ends are inclusive.
AGE_BAND_EDGES = (40, 50, 60, 70)
AGE_BAND_LABELS = ("Below 40", "40-49", "50-59", "60-69", "70 and above")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bin_index(c: Column | str, splits: Sequence[float] = AGE_SPLITS) -> Column:
    """Index of the left-closed bin holding the value, as a double.

    Bins are ``[splits[i], splits[i+1])``; the last one also includes its upper edge
    when that edge is finite. Null, NaN and values outside the splits give null.
    """
    c = _col(c).cast("double")
    expr = None
    for i in range(len(splits) - 1):
        lo, hi = splits[i], splits[i + 1]
        last = i == len(splits) - 2
        upper = (c <= F.lit(hi)) if (last and hi != float("inf")) else (c < F.lit(hi))
        cond = (c >= F.lit(lo)) & upper
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr.otherwise(F.lit(None).cast("double"))


def label_bands(
    c: Column | str,
    edges: Sequence[float] = AGE_BAND_EDGES,
    labels: Sequence[str] = AGE_BAND_LABELS,
) -> Column:
    """Band name of the value: ``labels[0]`` below ``edges[0]``, then one per range.

    Lower edges are inclusive. Null and NaN give null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    c = _col(c).cast("double")
    expr = F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
    expr = expr.when(c < F.lit(float(edges[0])), F.lit(labels[0]))
    for i in range(1, len(edges)):
        expr = expr.when(c < F.lit(float(edges[i])), F.lit(labels[i]))
    return expr.otherwise(F.lit(labels[-1]))
