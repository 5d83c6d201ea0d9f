"""Rank values as text: validation when reading saved snapshots, formatting when
writing them.

Ranks are written the way Java prints a double (``0.0012``, ``3.525681915275068E-4``),
which is exactly Spark's cast from double to string, so snapshots and reports stay
readable by the tools that produced the original files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_rank(text: Column) -> Column:
    """The double written in ``text``, or null unless it is a finite decimal number."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def format_rank(rank: Column) -> Column:
    """A rank as Java's ``Double.toString`` prints it."""
    return rank.cast("string")
