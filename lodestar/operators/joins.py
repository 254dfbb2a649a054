"""Set relations between two sides of a split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def complement(df: DataFrame, sample: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``sample`` (left anti join)."""
    return df.join(sample, key if isinstance(key, str) else list(key), "left_anti")


def split_overlap(a: DataFrame, b: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Every key value found on both sides, once; empty for disjoint sides."""
    keys = [key] if isinstance(key, str) else list(key)
    left = a.select(*keys).distinct()
    right = b.select(*keys).distinct()
    return left.join(right, keys, "left_semi")
