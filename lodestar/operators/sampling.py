"""Reproducible splits.  A split adds a column; it never returns several frames.

Random splits draw ``unit_hash(seed, key)`` per row, so the assignment depends
only on the seed and the key: it survives repartitioning, re-reads and task
retries.  Nested splits must use different seeds (an 80% split of an 80%
split with one seed keeps every row).  Ordered splits use the distributed
numbering of ``ordering``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lodestar.functions.hashing import unit_hash
from lodestar.operators.ordering import (
    add_row_id,
    collapse_copies,
    explode_copies,
    prefix_sum,
)
from lodestar.session import materialize


def stratified_split(df: DataFrame, stratum: str, fractions: Mapping[float, float],
                     key: str | Sequence[str], seed: int = 0, name: str = "split",
                     train: str = "train", holdout: str = "holdout") -> DataFrame:
    """Keep each row with its stratum's probability as ``train``; the rest is ``holdout``.

    A stratum without a fraction, and a NULL stratum, go wholly to holdout.
    """
    keys = [key] if isinstance(key, str) else list(key)
    frac = F.lit(None).cast("double")
    for value, p in fractions.items():
        frac = F.when(F.col(stratum) == F.lit(value), F.lit(float(p))).otherwise(frac)
    u = unit_hash(seed, *keys)
    return df.withColumn(name, F.when(u < F.coalesce(frac, F.lit(0.0)), F.lit(train)).otherwise(F.lit(holdout)))


def random_split(df: DataFrame, key: str | Sequence[str], weights: Sequence[float] = (0.8, 0.2),
                 seed: int = 1, name: str = "side",
                 labels: Sequence[str] = ("train", "test")) -> DataFrame:
    """Disjoint, exhaustive split by cumulative normalised weights of ``unit_hash``."""
    if len(weights) != len(labels):
        raise ValueError("one label per weight is needed")
    keys = [key] if isinstance(key, str) else list(key)
    total = float(sum(weights))
    u = unit_hash(seed, *keys)
    cumulative = 0.0
    expr = F.lit(labels[-1])
    bounds = []
    for w, lab in zip(weights[:-1], labels[:-1]):
        cumulative += w / total
        bounds.append((cumulative, lab))
    for bound, lab in reversed(bounds):
        expr = F.when(u < F.lit(bound), F.lit(lab)).otherwise(expr)
    return df.withColumn(name, expr)


def hash_folds(df: DataFrame, key: str | Sequence[str], folds: int = 5, seed: int = 2,
               name: str = "fold") -> DataFrame:
    """Random fold number 0..folds-1 per row, ``floor(u * folds)``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.withColumn(name, F.floor(unit_hash(seed, *keys) * F.lit(folds)).cast("int"))


def kfold_split(df: DataFrame, order_by: Sequence[str], k: int = 5, name: str = "fold",
                position: str = "_lodestar_pos") -> DataFrame:
    """Cut rows, in ``order_by`` order, into ``k`` contiguous blocks numbered 1..k.

    Row at position ``pos`` of ``n`` belongs to block ``floor(pos * k / n) + 1``.
    """
    n = df.count()
    numbered = add_row_id(df, order_by, position)
    fold = (F.floor(F.col(position) * F.lit(k) / F.lit(max(n, 1))) + 1).cast("int")
    out = numbered.withColumn(name, fold)
    return out.drop(position) if position.startswith("_lodestar") else out


def fold_sides(df: DataFrame, k: int = 5, fold: str = "fold", side: str = "side") -> DataFrame:
    """Emit every row once per fold f in 1..k, as 'test' in its own block and 'base' elsewhere."""
    own = F.col(fold)
    x = df.withColumn("_lodestar_own", own).withColumn(fold, F.explode(F.sequence(F.lit(1), F.lit(k))))
    x = x.withColumn(side, F.when(F.col(fold) == F.col("_lodestar_own"), F.lit("test")).otherwise(F.lit("base")))
    return x.drop("_lodestar_own")


def _early_bounds(df: DataFrame, first: str, max_test: int) -> list:
    """Values of the leading order column below which ever larger beginnings of ``df`` lie; None, for all rows, comes last."""
    if max_test <= 0 or not isinstance(df.schema[first].dataType, NumericType):
        return [None]
    rows = df.count()
    shares = [size * max_test / rows for size in (16, 256) if 2 * size * max_test < rows]
    return [*(df.agg(F.percentile_approx(first, shares)).first()[0] or []), None] if shares else [None]


def _kept_tests(copies: DataFrame, cols: Sequence[str], user: str, order_by: Sequence[str], ranges: Sequence[tuple[int, int]], max_test: int) -> DataFrame:
    """Rows of ``copies`` that a holdout tests, as ``_lodestar_k_`` columns, with how many of their copies each one keeps."""
    stop = max(hi for _, hi in ranges)
    w = Window.partitionBy(user).orderBy(*order_by, *[c for c in cols if c not in order_by and c != user])
    first = (copies.withColumn("_lodestar_rn", F.row_number().over(w))
             .filter(F.col("_lodestar_rn") <= stop).drop("_lodestar_rn"))
    hi = F.sum("_lodestar_copies").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = first.withColumn("_lodestar_hi", hi)
    lo = F.col("_lodestar_hi") - F.col("_lodestar_copies") + 1
    taken = [F.greatest(F.lit(0), F.least(F.col("_lodestar_hi"), F.lit(end)) - F.greatest(lo, F.lit(start)) + 1).cast("bigint")
             for start, end in ranges]
    entries = F.array(*[F.struct(F.lit(i).alias("_lodestar_set"), t.alias("_lodestar_t")) for i, t in enumerate(taken)])
    cand = first.select(*cols, F.inline(entries)).filter(F.col("_lodestar_t") > 0)
    kept = F.col("_lodestar_t")
    if max_test > 0:
        cand = prefix_sum(cand, ["_lodestar_set", *order_by], "_lodestar_t", "_lodestar_before")
        # One row a holdout: where its own running count begins.
        begins = cand.groupBy("_lodestar_set").agg(F.min("_lodestar_before").alias("_lodestar_begin"))
        cand = cand.join(F.broadcast(begins), "_lodestar_set")
        left = F.lit(max_test) - (F.col("_lodestar_before") - F.col("_lodestar_begin"))
        kept = F.greatest(F.lit(0), F.least(kept, left))
    cand = cand.withColumn("_lodestar_kept", kept).where("_lodestar_kept > 0")
    per_set = [F.coalesce(F.sum(F.when(F.col("_lodestar_set") == i, F.col("_lodestar_kept"))), F.lit(0)).alias(f"_lodestar_kept_{i}") for i in range(len(ranges))]
    return cand.groupBy(*[F.col(c).alias(f"_lodestar_k_{c}") for c in cols]).agg(*per_set)


def mark_user_holdouts(df: DataFrame, user: str, order_by: Sequence[str], ranges: Mapping[str, tuple[int, int]],
                       max_test: int = 0, name: str = "tested") -> DataFrame:
    """Every input row once, with a number ``name`` whose i-th bit tells whether the i-th holdout tests it.

    ``ranges`` gives the first and last position of each user's rows (1-based, in ``order_by``
    order) that a holdout tests.  Walking all rows in ``order_by`` order, a row is test only while
    fewer than ``max_test`` rows of its holdout are already test (``max_test <= 0``: no cap).
    ``user`` and ``order_by`` must be non-null and identify a row up to exact copies.

    All holdouts come from one numbering of each user's first rows, which Spark evaluates as a
    group limit before the shuffle: a very active user never sends all of their rows to one
    task.  Rows with very many copies are repeated by many tasks.  A row's position depends only
    on rows before it, so as soon as a beginning of the rows fills every holdout up to
    ``max_test``, the others are known to be base and are neither numbered nor shuffled.
    """
    cols, order_by, spark = df.columns, list(order_by), df.sparkSession
    for bound in _early_bounds(df, order_by[0], max_test):
        early = F.lit(True) if bound is None else F.coalesce(F.col(order_by[0]) <= F.lit(bound), F.lit(True))
        copies = materialize(spark, collapse_copies(df.where(early), "_lodestar_copies"), "distinct-rows")
        marks = _kept_tests(copies, cols, user, order_by, list(ranges.values()), max_test)
        if max_test > 0:
            marks = materialize(spark, marks, "tested-rows")
        if bound is None or all((n or 0) >= max_test for n in marks.agg(*[F.sum(f"_lodestar_kept_{i}") for i in range(len(ranges))]).first()):
            break
    joined = copies.join(marks, [copies[c].eqNullSafe(marks[f"_lodestar_k_{c}"]) for c in cols], "left")
    rows = explode_copies(joined.drop(*[f"_lodestar_k_{c}" for c in cols]), "_lodestar_copies", "_lodestar_copy")
    bits = [F.when(F.col("_lodestar_copy") < F.col(f"_lodestar_kept_{i}"), 1 << i).otherwise(0) for i in range(len(ranges))]
    marked = rows.select(*cols, sum(bits[1:], bits[0]).alias(name))
    return marked if bound is None else marked.unionByName(df.where(~early).withColumn(name, F.lit(0)))


def holdout_sides(marked: DataFrame, names: Sequence[str], holdout: str = "holdout", side: str = "side", tested: str = "tested") -> DataFrame:
    """Emit every row of :func:`mark_user_holdouts` once for each named holdout, on its 'test' or 'base' side."""
    sides = [F.struct(F.lit(n).alias(holdout), F.when(F.col(tested).bitwiseAND(F.lit(1 << i)) != 0, "test").otherwise("base").alias(side))
             for i, n in enumerate(names)]
    return marked.select(*[c for c in marked.columns if c != tested], F.inline(F.array(*sides)))


def per_user_holdouts(df: DataFrame, user: str, order_by: Sequence[str], ranges: Mapping[str, tuple[int, int]],
                      max_test: int = 0, holdout: str = "holdout", side: str = "side") -> DataFrame:
    """Every input row once for each named holdout, on its 'test' or 'base' side, by :func:`mark_user_holdouts`."""
    marked = mark_user_holdouts(df, user, order_by, ranges, max_test, "_lodestar_tested")
    return holdout_sides(marked, list(ranges), holdout, side, "_lodestar_tested")


def per_user_holdout(df: DataFrame, user: str, order_by: Sequence[str], start: int = 1,
                     stop: int = 10, max_test: int = 0, side: str = "side") -> DataFrame:
    """Mark each user's rows ``start``..``stop`` as test and all else as base: one of :func:`per_user_holdouts`."""
    return per_user_holdouts(df, user, order_by, {"only": (start, stop)}, max_test, "_lodestar_holdout", side).drop("_lodestar_holdout")


def latest_holdout(df: DataFrame, user: str, time: str, key: str, latest: int = 10, side: str = "side") -> DataFrame:
    """Mark each user's ``latest`` rows by ``time`` as 'test' and all earlier ones as 'train'.

    A NULL time comes before every other; equal times go by ``key``, which identifies a row.
    Only the candidates for the latest rows are shuffled by user, so that a very active user
    doesn't send every row to one task; the mark returns to the rows by their key.
    """
    newest = Window.partitionBy(user).orderBy(F.desc_nulls_last(time), F.desc(key))
    test = (df.select(user, time, key).withColumn("_lodestar_rn", F.row_number().over(newest))
            .filter(F.col("_lodestar_rn") <= latest).select(key, F.lit("test").alias(side)))
    return df.join(test, key, "left").withColumn(side, F.coalesce(F.col(side), F.lit("train")))
