"""Lists of unseen items, similar items and their evaluation against plain Python versions."""

import random
from collections import Counter, defaultdict

import pytest
from lodestar.plans.ratings import merge_ratings

RATINGS = "seq bigint, user_id bigint, movie_id bigint, rating int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    rows = [(u, m, rng.randint(1, 5)) for u in range(30) for m in rng.sample(range(40), rng.choice([1, 4, 12]))]
    rows += [(99, m, 1 + m % 5) for m in range(40)]  # has rated everything
    return [(i, *r) for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS).cache()


def _popular_lists(rows, seen, k=5):
    order = [m for m, _ in sorted(Counter(r[2] for r in rows).items(), key=lambda x: (-x[1], x[0]))]
    return {u: [m for m in order if m not in seen[u]][:k] for u in seen}


def _seen(rows):
    seen = defaultdict(set)
    for _, u, m, _ in rows:
        seen[u].add(m)
    return seen


def test_merging_the_same_lines_twice_changes_nothing(spark):
    stored = spark.createDataFrame([(1, 1, 3, 50), (1, 2, 3, None), (2, 1, 4, 70), (3, 3, 1, 10)], "user_id bigint, movie_id bigint, rating int, unix_ts bigint")
    lines = spark.createDataFrame([(1, 1, 1, 5, 50), (2, 1, 1, 2, 50), (3, 1, 2, 1, 0), (4, 2, 1, 1, 69), (5, 9, 9, 4, 1)],
                                  "line_no bigint, user_id int, movie_id int, rating int, unix_ts bigint")
    once = merge_ratings(stored, lines)
    assert {tuple(r) for r in once.collect()} == {(1, 1, 2, 50, "updated"), (1, 2, 1, 0, "updated"), (2, 1, 4, 70, "kept"), (3, 3, 1, 10, "kept"), (9, 9, 4, 1, "added")}
    twice = merge_ratings(once.drop("change"), lines.orderBy("rating"))
    assert {tuple(r)[:4] for r in twice.collect()} == {tuple(r)[:4] for r in once.collect()}
