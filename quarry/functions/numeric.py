"""Numeric Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True for a real number: not null, not NaN and not infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def fahrenheit_to_celsius(c: Column | str) -> Column:
    """``(f - 32) * 5 / 9``, in that order of operations."""
    return (_col(c) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def md5_bucket(key: Column | str, seed: int, buckets: int = 100) -> Column:
    """Stable bucket of ``key``: first 8 hex digits of MD5(``seed:key``) modulo ``buckets``.

    The value depends only on the key, never on partitioning or row order, and is easy
    to reproduce in any SQL engine with an MD5 function.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")
