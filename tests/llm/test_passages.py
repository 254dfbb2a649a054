"""Repeated passages against a comparison of all pairs. All texts are made up for the tests."""

import random

from lodestar.llm.passages import remove_repeated_passages, repeated_passages

RNG = random.Random(8)


def _words(n):
    return [f"w{RNG.randrange(10 ** 6)}" for _ in range(n)]


def _shared_words(a, b):
    """Words of ``b`` that lie in a run of 50 words of which at least 46 * 6 / 7 five-word shingles are in ``a``."""
    held = {tuple(a[i:i + 5]) for i in range(len(a) - 4)}
    hits = [tuple(b[i:i + 5]) in held for i in range(len(b) - 4)]
    return {j for i in range(len(hits) - 45) if sum(hits[i:i + 46]) * 7 >= 46 * 6 for j in range(i, i + 50)}


def test_changed_passages_behind_a_common_line_are_found(spark):
    rows, cases = [], 80
    for i in range(cases):
        passage = _words(60)
        changed = [*passage]
        changed[RNG.randrange(60)] = "changed"
        # An earlier document holds no more than 40 of the words.
        rows += [(i, _words(60) + passage[:40] + _words(60)), (1000 + i, _words(70) + passage + _words(50)), (2000 + i, _words(30) + changed + _words(90))]
    texts = dict(rows)
    found = {(r.doc_id, r.source_id) for r in repeated_passages(spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id bigint, text string")).collect()}
    expected = {(2000 + i, 1000 + i) for i in range(cases) if _shared_words(texts[1000 + i], texts[2000 + i])}
    assert len(expected) > 60 and len(found & expected) >= 0.9 * len(expected)
    assert all(_shared_words(texts[s], texts[d]) for d, s in found)


def test_exact_passages_are_found_in_groups_of_any_size(spark):
    line, passage, other = _words(40), _words(60), _words(52)
    rows = [(i, _words(40) + line + _words(40)) for i in range(300)]
    rows += [(1000 + i, _words(i) + line + passage + _words(40)) for i in range(200)]
    rows += [(2000, _words(20) + line + other), (2001, line + other + _words(80)), (2002, other + _words(3))]
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id bigint, text string")
    found = {}
    for r in repeated_passages(documents).collect():
        found.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert set(found) == {*range(1001, 1200), 2001, 2002}
    assert all(set(range(i, i + 100)) <= found[1000 + i] for i in range(1, 200)) and set(range(92)) <= found[2001] and set(range(52)) <= found[2002]
    left = {r.doc_id: r.text.split() for r in remove_repeated_passages(documents).collect()}
    assert left[1100] == rows[400][1][:100] + rows[400][1][200:] and left[0] == rows[0][1]
