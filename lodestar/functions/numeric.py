"""Strict parsing of numbers held as text.

A cell is a number when, after removing leading and trailing spaces, it is an
optional sign, ASCII digits, and optionally a '.' followed by digits.  Anything
else (blank, 'NA', 'nan', '1,0', exponents, infinity) is not.  The patterns end
in ``\\z`` rather than ``$`` because Java's ``$`` also matches before a final
line break, which would let "1.0\\n" through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Integer: optional sign and digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column, trim: bool = True) -> Column:
    """True when the text is a decimal number under the strict rule."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: str | Column, trim: bool = True) -> Column:
    """Double value of a strictly numeric cell, else NULL."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(c: str | Column, type_name: str = "int") -> Column:
    """Integer value of untrimmed text that is a sign and digits and fits the type."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
