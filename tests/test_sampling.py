from collections import Counter

from pyspark.sql import functions as F

from lodestar.operators.sampling import hash_folds, mark_user_holdouts, random_split, stratified_split


def test_random_split_weights_and_stability(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    split = random_split(df, "k", (0.6, 0.3, 0.1), seed=4, labels=("a", "b", "c"))
    counts = {r.side: r["count"] for r in split.groupBy("side").count().collect()}
    for side, w in (("a", 0.6), ("b", 0.3), ("c", 0.1)):
        n = 20000
        assert abs(counts[side] - w * n) <= 4 * (w * (1 - w) * n) ** 0.5 + 1
    again = random_split(df.repartition(7), "k", (0.6, 0.3, 0.1), seed=4, labels=("a", "b", "c"))
    a = {(r.k, r.side) for r in split.collect()}
    b = {(r.k, r.side) for r in again.collect()}
    assert a == b


def test_different_seeds_differ(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    one = {r.k for r in random_split(df, "k", seed=1).filter("side = 'train'").collect()}
    two = {r.k for r in random_split(df, "k", seed=2).filter("side = 'train'").collect()}
    assert one != two


def test_hash_folds_cover_range(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    folds = hash_folds(df, "k", 5, seed=2)
    got = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(got) == {0, 1, 2, 3, 4}
    assert all(800 <= c <= 1200 for c in got.values())


def test_stratified_split_unlisted_and_null_strata_go_to_holdout(spark):
    rows = [(i, float(i % 3) if i % 7 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, s double")
    split = stratified_split(df, "s", {0.0: 0.8, 1.0: 0.5}, "k", seed=0)
    by = {(r.s, r.split): r["count"] for r in split.groupBy("s", "split").count().collect()}
    assert (2.0, "train") not in by and (None, "train") not in by
    zeros = by[(0.0, "train")] + by[(0.0, "holdout")]
    assert abs(by[(0.0, "train")] - 0.8 * zeros) <= 4 * (0.16 * zeros) ** 0.5 + 1
    ones = by[(1.0, "train")] + by[(1.0, "holdout")]
    assert abs(by[(1.0, "train")] - 0.5 * ones) <= 4 * (0.25 * ones) ** 0.5 + 1
    assert split.filter(F.col("split").isNull()).count() == 0


def test_capped_holdouts_number_only_the_beginning(spark):
    # Users with few or many rows, and every 50th row twice.
    rows = [(n % (3 + n % 60), n) for n in range(600)]
    rows += rows[::50]
    df = spark.createDataFrame(rows, "user long, seq long").repartition(3)
    # The first holdout is full early, so that later rows are left alone; no user reaches the third.
    for ranges in ({"a": (1, 2), "b": (3, 4)}, {"a": (1, 2), "c": (900, 901)}):
        expected, seen, full = Counter(), Counter(), Counter()
        for user, seq in sorted(rows, key=lambda r: r[1]):
            seen[user] += 1
            tested = 0
            for i, (name, (start, stop)) in enumerate(ranges.items()):
                if start <= seen[user] <= stop and full[name] < 5:
                    full[name] += 1
                    tested |= 1 << i
            expected[user, seq, tested] += 1
        marked = mark_user_holdouts(df, "user", ["seq"], ranges, max_test=5)
        assert Counter(map(tuple, marked.collect())) == expected
        copied = [f for f in marked.inputFiles() if "distinct-rows" in f]
        numbered = spark.read.parquet(*copied).count()
        assert numbered < 150 if "b" in ranges else numbered == 600
