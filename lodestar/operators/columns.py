"""Projections: numeric casting and keeping or dropping columns by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.numeric import is_number, parse_number


def cast_numeric(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Parse every listed column (default: all) to double under the strict number rule.

    Unparseable text becomes NULL; names and column order are kept.
    """
    targets = set(df.columns if cols is None else cols)
    return df.select(*[parse_number(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def project(df: DataFrame, keep: Iterable[str] | None = None,
            drop: Iterable[str] | None = None) -> DataFrame:
    """Keep the listed columns in order, then drop the listed ones."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def bad_cell_counts(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Per column: NULL cells, non-null cells that are not numbers, and complete rows.

    One aggregation pass (partial aggregation per task), then an unpivot of
    the single result row into one row per column.
    """
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"m{i}"))
        aggs.append(F.sum((F.col(c).isNotNull() & ~is_number(c)).cast("long")).alias(f"b{i}"))
    complete = F.lit(True)
    for c in cols:
        complete = complete & is_number(c)
    aggs.append(F.sum(complete.cast("long")).alias("usable"))
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.coalesce(F.col(f"m{i}"), F.lit(0)).alias("missing_cells"),
                                 F.coalesce(F.col(f"b{i}"), F.lit(0)).alias("bad_cells"))
                        for i, c in enumerate(cols)])
    return (one.select(F.explode(entries).alias("e"), F.coalesce(F.col("usable"), F.lit(0)).alias("usable_rows"))
            .select("e.column_name", "e.missing_cells", "e.bad_cells", "usable_rows"))
