"""Near-duplicate groups against all pairs of full shingle sets; all texts are made up for the test."""

import random
from collections import defaultdict

import pytest

from lodestar.llm.near_duplicates import group_near_duplicates


def _family(rng, words, size, changes):
    """Texts from one template, each with some words of its own: many pairs lie near the threshold."""
    base = rng.choices(words, k=120)
    out = []
    for _ in range(size):
        own = list(base)
        for at in rng.sample(range(120), rng.randint(0, changes)):
            own[at] = rng.choice(words)
        out.append(" ".join(own))
    return out


def _expected(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(set)
    for i, own in sets.items():
        for other in {j for shingle in own for j in holders[shingle]}:
            if 100 * len(own & sets[other]) >= 75 * len(own | sets[other]):
                a, b = sorted((root(i), root(other)))
                parent[b] = a
        for shingle in own:
            holders[shingle].add(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("partitions", ["4", "60"])
def test_crowded_regions_lose_no_pair(spark, partitions):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(4000)]
    texts = [t for changes in (3, 5, 8) for t in _family(rng, words, 150, changes)]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)] + [None, "", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        # Regions are far larger than the crowd limit.
        found = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), crowd=40).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _expected(rows)
