"""String Column expressions: splitting, trimming and simple text tests.

All run inside the JVM (no Python UDFs), so they stay in whole-stage code generation.
Java regexes with ``(?U)`` use Unicode character classes, so white space includes tab,
carriage return, no-break space and the other Unicode space characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of non-white-space characters, with Unicode white space.
TOKEN_PATTERN = r"(?U)\S+"
# Leading or trailing Unicode white space; \z is the true end (unlike $, which also
# matches before a final line break).
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+\z"
# One or more ASCII digits and nothing else.
ALL_DIGITS_PATTERN = r"^[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_literal(text: str) -> str:
    """Quote ``text`` so a Java regex matches it literally."""
    return re.sub(r"([^A-Za-z0-9_])", r"\\\1", text)


def split_delimited(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``, keeping empty pieces.

    ``'a,,b,'`` gives ``['a', '', 'b', '']`` and ``''`` gives ``['']``.
    """
    return F.split(_col(c), regex_literal(sep), -1)


def split_whitespace(c: Column | str) -> Column:
    """Split at runs of Unicode white space; no empty pieces (Python's ``str.split()``)."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Python's ``str.strip()``).

    Spark's ``trim`` removes only the ASCII space, so tabs and no-break spaces would stay.
    """
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def all_digits(c: Column | str) -> Column:
    """True when the value is one or more ASCII digits with nothing else (null stays null)."""
    return _col(c).rlike(ALL_DIGITS_PATTERN)


def is_decimal_number(c: Column | str) -> Column:
    """True for text such as ``-1.5``, ``.25`` or ``3e-2``; false for ``NaN``, ``inf``, ``abc``."""
    return _col(c).rlike(DECIMAL_PATTERN)


def starts_with_ci(c: Column | str, prefix: str) -> Column:
    """Case-insensitive prefix test."""
    return F.lower(_col(c)).startswith(prefix.lower())


def strip_all(values: Column | str) -> Column:
    """``strip`` applied to every element of an array."""
    return F.transform(_col(values), strip)
