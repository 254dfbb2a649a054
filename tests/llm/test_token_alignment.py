"""Token alignment against a byte-by-byte version; all texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lodestar.llm.token_alignment import BLOCK_BYTES, BYTE_TOKENIZER, PIECE_TOKENIZER, align, align_tokenizers

SCHEMA = "doc_id bigint, text string, block string, n_a int, pairs string"
PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]


def _tokens(text):
    """(id, bytes) of both tokenizers, without any of the tested code."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    whole = " " + text
    byte_of = {}
    extra = 0
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            byte_of[chr(byte)] = byte
        else:
            byte_of[chr(256 + extra)] = byte
            extra += 1
    first = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(whole, add_special_tokens=False).ids]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    second = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    same = b"".join(t for _, t in first) == b"".join(t for _, t in second) == whole.encode()
    return (first, second) if text and same else ([], [])


def _expected(rows):
    linked, parts = [], []
    for _, text, *_ in rows:
        sides = _tokens(text or "")
        spans = []
        for tokens in sides:
            at, own = 0, []
            for i, piece in tokens:
                own.append((at, at + len(piece), i))
                at += len(piece)
            spans.append(own)
        a, b = spans
        linked.append([(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]])
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append([[str(x[2]) for x in side if low <= x[0] < high] for side in (a, b)])
        digest = hashlib.sha256(";".join(",".join(x) + "|" + ",".join(y) for x, y in groups).encode()).hexdigest() if groups else ""
        parts.append((len(a), len(b), len(groups), len(linked[-1]), sum(len(x) * len(y) for x, y in groups), digest))
    count = Counter(pair for links in linked for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return Counter((row[0], *part, sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links)) for row, part, links in zip(rows, parts, linked))


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 500])
def test_alignment_equals_bytewise_version(spark, block_bytes):
    rng = random.Random(1)
    parts = ["the", "Straße", "  ", "\n\n", "\t", "don't", "😀😀", "12345", "naïve", "　", " x", "!!!", "<s>", "<|endoftext|>", "aaaaaaaaaaaaaaaaa", "é", "\r\n", "\x00", "internationalization"]
    texts = ["".join(rng.choice([" ", " ", ""]) + rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "  a", "a ", "a ▁b c", "▁", texts[0], texts[0], "word " * 3000, "x" * 5000]
    rows = [(i if i % 9 else None, t, "x", 7, None) for i, t in enumerate(texts)]
    found = align_tokenizers(spark.createDataFrame(rows, SCHEMA), *PATHS, block_bytes=block_bytes)
    assert found.columns[:2] == ["doc_id", "text"]
    assert Counter(tuple(r) for r in found.drop("text").collect()) == _expected(rows)


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *PATHS).count() == 0


def test_products_link_overlapping_tokens():
    found = align(np.array([2, 3, 1, 2]), np.array([1, 1, 2, 4]))
    assert np.diff(found.links.offsets).tolist() == [2, 2, 1, 1]
    assert found.links.columns.tolist() == [0, 1, 2, 3, 3, 3]
    assert found.links.values.tolist() == [1, 1, 2, 1, 1, 2]
    a, b = found.shared_groups()
    assert found.groups == 2
    assert np.diff(a.times(b).offsets).tolist() == a.product_size(b).tolist() == [2, 2, 2, 2]
