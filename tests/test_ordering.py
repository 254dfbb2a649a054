import random

from pyspark.sql import functions as F

from lodestar.operators import ordering
from lodestar.operators.ordering import add_row_id, explode_copies, prefix_max, prefix_sum
from lodestar.operators.sampling import fold_sides, kfold_split, per_user_holdout, per_user_holdouts


def _rows_with_copies():
    rnd = random.Random(3)
    rows = []
    for seq in range(300):
        copies = 1 + (seq % 7 == 0) * rnd.randint(1, 4)
        rows += [(seq, rnd.randint(1, 20), f"v{seq}")] * copies
    # a hot group of copies holding a large share of the rows
    rows += [(150, 9, "v150")] * 400
    rnd.shuffle(rows)
    return rows


def test_add_row_id_gap_free_with_copies(spark):
    rows = _rows_with_copies()
    df = spark.createDataFrame(rows, "seq long, user long, v string").repartition(7)
    for buckets in (1, 20):
        out = add_row_id(df, ["seq", "user"], "id", buckets=buckets).collect()
        assert sorted(r.id for r in out) == list(range(len(rows)))
        ordered = [(r.seq, r.user) for r in sorted(out, key=lambda r: r.id)]
        assert ordered == sorted((s, u) for s, u, _ in rows)


def test_add_row_id_same_after_repartition(spark):
    rows = _rows_with_copies()
    a = spark.createDataFrame(rows, "seq long, user long, v string")
    one = {(r.id, r.seq, r.user, r.v) for r in add_row_id(a, ["seq", "user"], buckets=9).collect()}
    two = {(r.id, r.seq, r.user, r.v) for r in add_row_id(a.repartition(3), ["seq", "user"], buckets=9).collect()}
    assert one == two


def test_prefix_sum_matches_running_total(spark):
    rnd = random.Random(5)
    rows = [(float(rnd.randint(0, 50)), rnd.randint(0, 9), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k double, w long, tag long")
    out = prefix_sum(df, ["k"], "w", "before", buckets=9).collect()
    expected = {}
    total = 0
    for k, w, tag in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        expected[tag] = total
        total += w
    assert {r.tag: r.before for r in out} == expected


def test_explode_copies_in_chunks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1), ("c", 12)], "k string, n long")
    out = explode_copies(df, "n", "i", chunk=4).collect()
    got = sorted((r.k, r.i) for r in out)
    assert got == sorted([("a", i) for i in range(5)] + [("b", 0)] + [("c", i) for i in range(12)])


def _users_example(spark):
    # rows 1..8 belong to users A, B, A, A, B, C, A, B
    users = ["A", "B", "A", "A", "B", "C", "A", "B"]
    return spark.createDataFrame([(i + 1, u) for i, u in enumerate(users)], "seq long, user string")


def _test_rows(df):
    return sorted(r.seq for r in df.filter(F.col("side") == "test").collect())


def test_per_user_holdout_examples(spark):
    df = _users_example(spark)
    assert _test_rows(per_user_holdout(df, "user", ["seq"], 1, 1, 0)) == [1, 2, 6]
    assert _test_rows(per_user_holdout(df, "user", ["seq"], 2, 3, 0)) == [3, 4, 5, 8]
    assert _test_rows(per_user_holdout(df, "user", ["seq"], 2, 3, 3)) == [3, 4, 5]
    assert per_user_holdout(df, "user", ["seq"], 2, 3, 3).count() == 8


def test_per_user_holdout_counts_copies(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (1, "A"), (2, "A"), (3, "B")], "seq long, user string")
    out = per_user_holdout(df, "user", ["seq"], 1, 2, 0).collect()
    sides = sorted((r.seq, r.side) for r in out)
    assert sides == [(1, "base"), (1, "test"), (1, "test"), (2, "base"), (3, "test")]


def test_kfold_blocks(spark):
    df = _users_example(spark)
    out = kfold_split(df, ["seq"], 4).collect()
    blocks = {}
    for r in out:
        blocks.setdefault(r.fold, set()).add(r.seq)
    assert blocks == {1: {1, 2}, 2: {3, 4}, 3: {5, 6}, 4: {7, 8}}
    sides = fold_sides(kfold_split(df, ["seq"], 4), 4)
    assert sides.count() == 32
    assert sides.filter("side = 'test'").count() == 8


def test_hot_first_key_and_hot_copies_are_spread_over_buckets(spark):
    hot_key = spark.range(0, 4000).select(F.lit(7).alias("seq"), F.col("id").alias("user"))
    copies = spark.range(0, 50_000).select(F.lit(8).alias("seq"), F.lit(1).cast("long").alias("user"))
    buckets = ordering.ordered_buckets(hot_key, ["seq", "user"], 8).groupBy("_lodestar_bucket").count().collect()
    assert len(buckets) == 8 and max(r["count"] for r in buckets) < 1000
    chunks = ordering.chunk_copies(ordering.collapse_copies(copies), "_lodestar_copies")
    assert chunks.count() == 50 and chunks.agg(F.sum("_lodestar_copies")).first()[0] == 50_000
    out = add_row_id(hot_key.union(copies), ["seq", "user"], "id", buckets=8)
    n = out.agg(F.count("id"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert tuple(n) == (54_000, 54_000, 0, 53_999)
    assert out.where("seq = 7 AND id <> user").count() == 0


def test_prefix_max_matches_running_maximum(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v long")
    out = {r.k: r.before for r in prefix_max(df, ["k"], "v", "before", buckets=9).collect()}
    best = None
    for k, v in rows:
        assert out[k] == best
        if v is not None:
            best = v if best is None else max(best, v)



def test_prefix_max_within_keys(spark):
    rnd = random.Random(13)
    rows = [(i, rnd.choice("abc"), rnd.choice([None, rnd.randint(0, 100)])) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, g string, v long")
    out = {r.k: r.before for r in prefix_max(df, ["k"], "v", "before", partition_by=["g"],
                                             buckets=9).collect()}
    best = {}
    for k, g, v in rows:
        assert out[k] == best.get(g)
        if v is not None:
            best[g] = v if best.get(g) is None else max(best[g], v)


def test_per_user_holdout_with_a_hot_user_and_hot_copies(spark):
    rows = [(i, "hot") for i in range(3000)] + [(5000 + i, f"u{i % 40}") for i in range(400)]
    rows += [(1, "hot")] * 500  # one row of the hot user delivered 500 more times
    df = spark.createDataFrame(rows, "seq long, user string").repartition(6)
    out = per_user_holdout(df, "user", ["seq"], 1, 10, 0).collect()
    assert len(out) == len(rows)
    hot_test = sorted(r.seq for r in out if r.user == "hot" and r.side == "test")
    # positions 1..10 of the hot user: seq 0, then nine of the 501 copies of seq 1
    assert hot_test == [0] + [1] * 9
    per_user = {}
    for r in out:
        if r.side == "test":
            per_user[r.user] = per_user.get(r.user, 0) + 1
    assert all(n == 10 for n in per_user.values())


def test_many_holdouts_from_one_numbering(spark):
    rows = [(i, f"u{i % 7}") for i in range(200)] + [(3, "u3")] * 4
    df = spark.createDataFrame(rows, "seq long, user string")
    ranges = {"a": (1, 3), "b": (4, 9), "c": (2, 2)}
    found = per_user_holdouts(df, "user", ["seq"], ranges, max_test=20).collect()
    assert len(found) == 3 * len(rows)
    for name, (lo, hi) in ranges.items():
        numbers, left, expected = {}, 20, []
        for seq, user in sorted(rows):
            numbers[user] = numbers.get(user, 0) + 1
            if lo <= numbers[user] <= hi and left:
                expected.append((seq, user))
                left -= 1
        assert sorted((r.seq, r.user) for r in found if r.holdout == name and r.side == "test") == expected


def test_one_row_with_very_many_copies_is_repeated_by_many_tasks(spark):
    df = spark.range(200_000).select(F.lit(1).cast("long").alias("seq"), F.lit("a").alias("user"))
    out = per_user_holdout(df, "user", ["seq"], 1, 10)
    tasks = out.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 200_000 and max(r["count"] for r in tasks) < 80_000
    assert out.where("side = 'test'").count() == 10
