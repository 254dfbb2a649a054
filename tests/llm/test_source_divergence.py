"""Source divergence against plain Python sums; all texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodestar.llm.source_divergence import PatternTree, source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term int, value string"


def _expected(rows, least, top):
    low = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low(text))) for _, text, lang, source, *_ in rows]
    documents, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, words in found:
        documents[lang].update(set(words))
        counts[lang, source].update(words)
    for lang in {x[0] for x in found}:
        kept = sorted((t for t, n in documents[lang].items() if n >= least), key=str.encode)
        sources = sorted(s for x, s in counts if x == lang)

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1000000000 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_divergence_equals_plain_sums(spark, partitions):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcXYé", k=3)) for _ in range(60)]
    rows = [(i, " ".join(rng.choices(words[:rng.choice([5, 20, 60])], k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["a", "a", "a", "b", "ü", "c", None]), 1, "x") for i in range(400)]
    rows += [(1, None, "en", "silent", 1, None), (None, "12 !?", "fr", "numbers", None, "x"), (2, "", "fr", "other", 1, "x"), rows[0], rows[0]]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(partitions), least_documents=4, top_terms=6).collect()
    assert {tuple(r) for r in found} == _expected(rows, 4, 6)
    assert len(found) == len({tuple(r) for r in found})


def test_no_documents_and_long_texts(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(i, "word " * 300_000 + "x" * 100_000, "en", s, 1, "") for i, s in enumerate("ab")]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), least_documents=2).collect()
    assert {tuple(r) for r in found} == _expected(rows, 2, 50)


def test_rows_that_begin_alike_share_nodes():
    # Five terms are held by sources 1 and 2, two terms by sources 1 and 3.
    tree = PatternTree(*(np.array(x) for x in ([0, 2, 4], [1, 2, 1, 3], [9, 8, 9, 7], [2, 3, 2, 4], [5, 2])))
    assert tree.terms.tolist() == [0, 7, 5, 2]
    assert tree.parent.tolist() == [-1, 0, 1, 1]
    assert len(list(tree.corrections())) == 1
