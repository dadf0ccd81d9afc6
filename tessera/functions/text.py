"""Text splitting and name parts.

Spark's regular expressions are Java's: ``\\s`` is exactly the six ASCII
white-space characters (space, tab, LF, VT, FF, CR), never a Unicode space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = r"\s"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_every_space(c: str | Column) -> Column:
    """Split at every single white-space character; runs and ends give empty tokens."""
    return F.split(_col(c), ASCII_SPACE, -1)


def words(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters, in order; never empty strings."""
    return F.filter(F.split(_col(c), ASCII_SPACE + "+", -1), lambda w: w != F.lit(""))


def first_token(tokens: Column) -> Column:
    """The first token."""
    return F.get(tokens, 0)


def last_token(tokens: Column) -> Column:
    """The last token (NULL for an empty array)."""
    return F.try_element_at(tokens, F.lit(-1))


def all_but_last_joined(tokens: Column, sep: str = " ") -> Column:
    """All tokens but the last, joined by ``sep``; '' for a single token."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.array_join(F.slice(tokens, F.lit(1), n), sep)
