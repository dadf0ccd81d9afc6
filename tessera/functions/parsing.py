"""Strict parsing of numeric text.

Spark's own casts are lenient in ways that hide bad input: they trim blanks,
accept a '+' sign or a fraction in some modes, and in ANSI mode they raise on
bad text.  These expressions accept exactly the documented text forms and
return NULL for everything else, so malformed records can be counted and set
aside instead of failing the job or being silently rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole string; '$' would also match before a final newline.
SIGNED_INT_TEXT = r"\A-?[0-9]+\z"
OPTIONALLY_SIGNED_INT_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(c: str | Column) -> Column:
    """32-bit integer written as an optional minus sign and decimal digits, else NULL.

    Out-of-range values are NULL too (``try_cast``).
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_INT_TEXT), c.try_cast("int"))


def long_from_text(c: str | Column) -> Column:
    """64-bit integer written as an optional sign and decimal digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(OPTIONALLY_SIGNED_INT_TEXT), c.try_cast("bigint"))


def finite_double_from_text(c: str | Column) -> Column:
    """A finite decimal number (sign, fraction and exponent allowed), else NULL.

    'NA', 'NaN', 'Infinity' and numbers that overflow a double are NULL.
    """
    c = _col(c)
    v = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(v) < F.lit(float("inf"))), v)


def trimmed_fields(c: str | Column, sep: str, chars: str) -> Column:
    """The fields of a line split at every ``sep`` (a regular expression), each trimmed of ``chars``.

    Splitting and trimming once into an array lets every later field access
    reuse it instead of re-splitting the line.
    """
    return F.transform(F.split(_col(c), sep, -1), lambda x: F.btrim(x, F.lit(chars)))
