"""Add computed columns to a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from lodestar.llm.words import ship_package


def add_columns(df: DataFrame, text: str, schema: str, compute: Callable[[pa.Array], Sequence],
                keep: Sequence[str] | None = None) -> DataFrame:
    """Run ``compute`` on the string column ``text`` and attach the columns it returns.

    ``schema`` is the DDL of the new columns, in the order in which ``compute`` returns
    them.  ``keep`` names the input columns to pass through (default: all).  A new column
    replaces an input column of the same name.  Null texts reach ``compute`` as null.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(schema)
    names = {f.name.lower() for f in new}
    passed = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    source = "__text"
    while source in df.columns:
        source += "_"
    shown = df.select(*[df[f"`{c}`"] for c in passed], df[f"`{text}`"].cast(StringType()).alias(source))
    out = StructType([f for f in shown.schema if f.name != source] + list(new))
    types = [f.type for f in to_arrow_schema(new)]
    added = [f.name for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = compute(batch.column(batch.num_columns - 1))
            made = [c if isinstance(c, pa.Array) and c.type == t else pa.array(c, t) if not isinstance(c, pa.Array) else c.cast(t)
                    for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + made, names=batch.schema.names[:-1] + added)

    return shown.mapInArrow(run, out)


#: Ids are dealt to this many buckets, which bounds what :func:`split_by_ids` broadcasts.
ID_BUCKETS = 1 << 20


def split_by_ids(df: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``key`` may be in ``ids`` (one column), and those whose key is surely not.

    Only hash buckets are broadcast, so wide rows that a following exact join doesn't need
    are never shuffled.  The first part still holds a few rows of other ids.
    """
    bucket = lambda column: F.pmod(F.xxhash64(column.cast("long")), F.lit(ID_BUCKETS))
    buckets = F.broadcast(ids.select(bucket(F.col(ids.columns[0])).alias("bucket__")).distinct())
    marked = df.withColumn("bucket__", bucket(F.col(key)))
    return tuple(marked.join(buckets, "bucket__", how).select(df.columns) for how in ("left_semi", "left_anti"))
