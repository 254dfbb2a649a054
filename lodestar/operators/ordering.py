"""Global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
These operators number rows the distributed way instead:

1. Range-partition the rows by the whole sort key and write them with the
   number of their partition, so buckets are balanced even where one value
   of the first key holds many rows, and later steps see the same buckets
   after an executor is lost.
2. Count (or sum a weight) per bucket with map-side combine.  There are as many
   buckets as shuffle partitions, so their running sum is computed in one small
   task and broadcast back with a known size bound.
3. Number rows inside each bucket with a window partitioned by the bucket.

Exact copies of a row are collapsed first (``groupBy`` on every column with a
copy count, combined map-side) and dealt on as chunks of at most ``COPY_CHUNK``
copies, so a group of identical rows, however large, is spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import materialize

COPY_CHUNK = 1_000

_BUCKET = "_lodestar_bucket"


def ordered_buckets(df: DataFrame, order_by: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` cut into buckets that are numbered in ``order_by`` order, and read it back.

    There are as many buckets as shuffle partitions unless ``buckets`` says otherwise.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.repartitionByRange(n, *order_by).withColumn(_BUCKET, F.spark_partition_id())
    return materialize(df.sparkSession, cut, "ordered-rows")


def _total_order(df: DataFrame, order_by: Sequence[str]) -> list[str]:
    return [*order_by, *[c for c in df.columns if c not in order_by]]


def prefix_sum(df: DataFrame, order_by: Sequence[str], weight: str, name: str,
               buckets: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows before this one in ``order_by``.

    Rows equal on ``order_by`` are ordered by their remaining columns, so the
    result is deterministic.
    """
    order = _total_order(df, order_by)
    x = ordered_buckets(df, order, buckets)
    per_bucket = x.groupBy(_BUCKET).agg(F.sum(weight).alias("_lodestar_bucket_total"))
    offsets = per_bucket.select(
        _BUCKET,
        F.coalesce(F.sum("_lodestar_bucket_total").over(
            Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_lodestar_bucket_offset"))
    w = (Window.partitionBy(_BUCKET).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    y = x.withColumn("_lodestar_running", F.sum(weight).over(w))
    # offsets has one row a bucket: a bounded broadcast.
    y = y.join(F.broadcast(offsets), _BUCKET)
    y = y.withColumn(name, F.col("_lodestar_bucket_offset") + F.col("_lodestar_running") - F.col(weight))
    return y.drop(_BUCKET, "_lodestar_bucket_offset", "_lodestar_running")


def prefix_max(df: DataFrame, order_by: Sequence[str], value: str, name: str,
               partition_by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Add ``name`` = the largest ``value`` over all earlier rows in ``order_by``.

    With ``partition_by``, "earlier" means earlier rows with the same key.
    NULL values are ignored; rows with nothing (or only NULLs) before them
    get NULL.  Same bucketed plan as ``prefix_sum``: per-bucket maxima, their
    running maximum over the small (key, bucket) table, and a window inside
    each bucket, so a key with a large share of the rows is still cut into
    many tasks.
    """
    keys = list(partition_by)
    order = _total_order(df, order_by)
    x = ordered_buckets(df, order, buckets)
    per_bucket = x.groupBy(*keys, _BUCKET).agg(F.max(value).alias("_lodestar_bucket_max"))
    before = per_bucket.select(
        *keys, _BUCKET, F.max("_lodestar_bucket_max").over(
            Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_lodestar_before_bucket"))
    w = (Window.partitionBy(*keys, _BUCKET).orderBy(*[c for c in order if c not in keys])
         .rowsBetween(Window.unboundedPreceding, -1))
    y = x.withColumn("_lodestar_inside", F.max(value).over(w))
    if keys:
        # (key, bucket) pairs grow with the number of keys: a plain join, which
        # the planner broadcasts only when the measured table is small.
        y = y.join(before, [*keys, _BUCKET])
    else:
        # one row a bucket: a bounded broadcast.
        y = y.join(F.broadcast(before), _BUCKET)
    y = y.withColumn(name, F.greatest(F.col("_lodestar_before_bucket"), F.col("_lodestar_inside")))
    return y.drop(_BUCKET, "_lodestar_before_bucket", "_lodestar_inside")


def collapse_copies(df: DataFrame, name: str = "_lodestar_copies") -> DataFrame:
    """One row per distinct row with the number of exact copies (map-side combined)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def chunk_copies(df: DataFrame, count_col: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """One row for every ``chunk`` copies: ``_lodestar_chunk`` numbers them, ``count_col`` becomes each one's share."""
    c = F.col(count_col).cast("bigint")
    x = df.withColumn("_lodestar_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((c - 1) / F.lit(chunk)))))
    return x.withColumn(count_col, F.least(F.lit(chunk).cast("bigint"), c - F.col("_lodestar_chunk") * F.lit(chunk)))


def explode_copies(df: DataFrame, count_col: str, index_col: str,
                   chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0.

    Copies are generated in chunks of at most ``chunk``, so no single array
    grows with the size of a copy group, and the chunks of larger groups are
    dealt evenly, so that many tasks repeat one row.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.withColumn("_lodestar_left", F.col(count_col))
    few = chunk_copies(counted.filter(F.col(count_col) <= chunk), "_lodestar_left", chunk)
    many = chunk_copies(counted.filter(F.col(count_col) > chunk), "_lodestar_left", chunk).repartition(tasks)
    first = F.col("_lodestar_chunk") * F.lit(chunk)
    x = few.unionByName(many).withColumn(index_col, F.explode(F.sequence(first, first + F.col("_lodestar_left") - 1)))
    return x.drop("_lodestar_chunk", "_lodestar_left")


def add_row_id(df: DataFrame, order_by: Sequence[str], name: str = "id", buckets: int | None = None) -> DataFrame:
    """Add a gap-free 0..n-1 position in ``order_by`` order.

    ``order_by`` should be a total order up to exact copies; exact copies are
    interchangeable and get consecutive positions.  Rows equal on ``order_by``
    but different elsewhere are ordered by their other columns.
    """
    cols = df.columns
    chunks = chunk_copies(collapse_copies(df), "_lodestar_copies")
    numbered = prefix_sum(chunks, _total_order(df, order_by), "_lodestar_copies", "_lodestar_first", buckets)
    positions = F.sequence(F.col("_lodestar_first"), F.col("_lodestar_first") + F.col("_lodestar_copies") - 1)
    return numbered.select(F.explode(positions).alias(name), *cols)


def sort_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Global sort by ``keys`` (range-partitioned, so it scales with the data)."""
    return df.orderBy(*keys)


def sort_ratings(df: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Ratings sorted numerically by user, then item, as split files are written."""
    return sort_rows(df, user, item)


def union_splits(*dfs: DataFrame) -> DataFrame:
    """Bag union of split sides (for example the folds around a test fold); duplicates kept."""
    return union_all(*dfs)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
