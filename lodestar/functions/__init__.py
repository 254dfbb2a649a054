"""Column expressions shared by the operators: strict number parsing and the
reproducible per-row hash that drives every split."""

from lodestar.functions.hashing import unit_hash
from lodestar.functions.numeric import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    parse_integer,
    parse_number,
)

__all__ = ["unit_hash", "NUMBER_PATTERN", "INTEGER_PATTERN", "parse_number", "parse_integer"]
