"""Reproducible uniform draws keyed by row content.

``unit_hash(seed, key...)`` maps a row key to [0, 1) through the first eight
hex digits of ``md5("<seed>:<key1>:<key2>...")`` divided by 2^32.  The value
depends only on the seed and the key, never on partitioning, file layout or
task retries, so a split computed twice (or on a recomputed partition after an
executor loss) puts every row on the same side.  The same formula is easy to
state in other SQL engines, which lets tests check splits exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def unit_hash(seed: int | str, *keys: str | Column) -> Column:
    """Uniform value in [0, 1) determined by ``seed`` and the key columns.

    Keys must be non-null integers or strings; several keys are joined with ':'.
    """
    if not keys:
        raise ValueError("unit_hash needs at least one key column")
    parts = [F.lit(str(seed))]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts.append(c.cast("string"))
    text = F.concat_ws(":", *parts)
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def unit_hash_sql(seed: int | str, key_sql: str) -> str:
    """The same draw written for DuckDB, for SQL that states a split's expected result."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
            f" / {_TWO_POW_32})")
