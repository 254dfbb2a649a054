"""Text quality by the votes of the most similar labelled documents.

A text's terms are its words, the marks between them, and how large a part of the words is in
capitals or repeated.  Weighted terms of a bounded sample of labelled texts are reduced to latent
dimensions by a randomised singular value decomposition.  The labelled vectors are broadcast;
every document is compared with all of them by blocked matrix products, and its nearest
neighbours vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.batches import add_columns
from lodestar.llm.ragged import distinct, offsets_of
from lodestar.llm.words import ALNUM, Words, mix, pieces, split_words
from lodestar.session import read_table

#: Labelled texts of each class that the classifier learns from, at most.
SAMPLE = 2000
BUCKET_BITS = 15
DIMENSIONS = 48
NEIGHBOURS = 15
#: A word is repeated soon if it occurred at most so many words before.
RECENT = 60
#: A text's shares of capitals and repeated words are terms too, cut into so many levels, with this weight.
LEVELS, PROFILE_WEIGHT = 8, 8
#: Documents that are compared with the labelled vectors at a time.
BLOCK = 2048
#: Terms whose vectors are added up at a time.
TERMS_AT_ONCE = 200_000


def _hashed(values: np.ndarray, kind: int) -> np.ndarray:
    return (mix(values.astype(np.uint64) + np.uint64(kind * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _distance(words: Words) -> np.ndarray:
    """How many words ago each word last occurred in its text; a large number if it is new."""
    code, _ = distinct(words.hashes)
    order = np.argsort(code, kind="stable")
    text = words.text_of()[order]
    same = (np.diff(code[order], prepend=-1) == 0) & (np.diff(text, prepend=-1) == 0)
    out = np.zeros(len(code), np.int64)
    out[order] = np.where(same, np.diff(order, prepend=0), 1 << 40)
    return out


def _profile(words: Words, data: np.ndarray) -> np.ndarray:
    """Levels from 0 to ``LEVELS`` for each text: words in capitals, repeated at once, repeated soon."""
    capitals = offsets_of((data >= 65) & (data <= 90))
    distance = _distance(words)
    marked = [capitals[words.ends] - capitals[words.starts] == words.ends - words.starts, distance == 1, distance <= RECENT]
    return np.stack([np.diff(offsets_of(m)[words.bounds]) * LEVELS // np.maximum(words.counts, 1) for m in marked], 1)


def weigh_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct term buckets of each text with their weights, and where each text's begin."""
    words, marks = split_words(data, offsets, ALNUM), split_words(data, offsets, ~ALNUM)
    levels = _profile(words, data)
    kinds = levels.shape[1]
    terms = np.concatenate([_hashed(words.hashes, 1), _hashed(marks.hashes, 2), _hashed((levels * kinds + np.arange(kinds)).ravel(), 3)])
    texts = np.concatenate([words.text_of(), marks.text_of(), np.repeat(np.arange(len(levels)), kinds)])
    key, where, count = np.unique(texts << BUCKET_BITS | terms, return_inverse=True, return_counts=True)
    weight = (1 + np.log(count)).astype(np.float32)
    weight[where[len(terms) - levels.size:]] = PROFILE_WEIGHT
    return key & ((1 << BUCKET_BITS) - 1), weight, np.searchsorted(key >> BUCKET_BITS, np.arange(len(offsets)))


def _sums(vectors: np.ndarray, index: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row of a sparse matrix, the weighted sum of the ``vectors`` that it names; zeros for an empty row."""
    out = np.zeros((len(bounds) - 1, vectors.shape[1]), np.float32)
    row = 0
    while row < len(out):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + TERMS_AT_ONCE, side="right")) - 1)
        full = row + np.flatnonzero(np.diff(bounds[row:end + 1]))
        if len(full):
            own = slice(bounds[row], bounds[end])
            out[full] = np.add.reduceat(vectors[index[own]] * weights[own, None], bounds[full] - bounds[row], 0)
        row = end
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Neighbourhood:
    """Latent vectors of labelled texts, and the vector of every term that leads there."""

    terms: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    usual: float

    def embed(self, buckets: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Unit vectors of texts given by their terms."""
        return _unit(_sums(self.terms, buckets, weights, bounds))

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighed by cosine; ``usual`` where none is alike."""
        out = np.full(len(vectors), self.usual)
        number = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(vectors) if number else 0, BLOCK):
            cosine = vectors[start:start + BLOCK] @ self.vectors.T
            near = np.argpartition(-cosine, number - 1, axis=1)[:, :number]
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) ** 4
            total = weight.sum(1)
            votes = (weight * self.labels[near]).sum(1)
            out[start:start + BLOCK] = np.where(total > 0, votes / np.maximum(total, 1e-12), self.usual)
        return np.clip(out, 0, 1)

    def scores(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Quality of each text from 0 to 1, piece by piece."""
        for _, _, data, offsets in pieces(column):
            yield self.vote(self.embed(*weigh_terms(data, offsets)))


def learn(buckets: np.ndarray, weights: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 11) -> Neighbourhood:
    """Reduce labelled texts to latent vectors by a randomised singular value decomposition of their terms."""
    texts, size = len(labels), 1 << BUCKET_BITS
    usual = float(labels.mean()) if texts else 0.5
    seen = np.bincount(buckets, minlength=size)
    rarity = np.log((texts + 1) / (seen + 1)).astype(np.float32) + 0.1
    rarity[seen < 2] = 0
    row = np.repeat(np.arange(texts), np.diff(bounds))
    values = weights * rarity[buckets]
    norm = np.sqrt(np.bincount(row, values * values, minlength=texts)).astype(np.float32)
    values = values / np.maximum(norm[row], 1e-12)
    by_bucket = np.argsort(buckets, kind="stable")
    bucket_bounds = offsets_of(seen)
    ahead = lambda matrix: _sums(matrix, buckets, values, bounds)
    back = lambda matrix: _sums(matrix, row[by_bucket], values[by_bucket], bucket_bounds)
    sketch = ahead(np.random.default_rng(seed).normal(size=(size, min(DIMENSIONS + 10, max(texts, 1)))).astype(np.float32))
    for _ in range(4):
        sketch = ahead(back(np.linalg.qr(sketch)[0]))
    basis = np.linalg.qr(sketch)[0]
    terms = np.linalg.svd(back(basis), full_matrices=False)[0][:, :DIMENSIONS]
    terms = (terms * rarity[:, None]).astype(np.float32)
    model = Neighbourhood(terms, np.zeros((0, terms.shape[1]), np.float32), labels.astype(np.float64), usual)
    model.vectors = model.embed(buckets, weights, bounds)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                sample: int = SAMPLE) -> Neighbourhood:
    """Learn from at most ``sample`` labelled texts of each class, chosen by a hash of their id.

    Null labels teach nothing.  The driver gets a text's distinct term buckets, of which there are
    at most 2 ** BUCKET_BITS, however long the text is.
    """
    ids = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(doc_id, F.col(label).cast("int").alias("label__")).distinct()
    known = documents.select(doc_id).join(ids, doc_id).distinct()
    chosen = [known.where(F.col("label__") == value).orderBy(F.xxhash64(doc_id), doc_id).limit(sample) for value in (0, 1)]

    def terms(column: pa.Array) -> list:
        buckets, weights = [], []
        for _, _, data, offsets in pieces(column):
            found, weight, bounds = weigh_terms(data, offsets)
            cut = list(zip(bounds, bounds[1:], strict=False))
            buckets += [found[a:b].astype(np.int32).tobytes() for a, b in cut]
            weights += [weight[a:b].tobytes() for a, b in cut]
        return [buckets, weights]

    # At most 2 * sample rows of ids, so the broadcast is bounded.
    picked = documents.select(doc_id, text).join(F.broadcast(chosen[0].union(chosen[1])), doc_id)
    rows = add_columns(picked, text, "buckets__ binary, weights__ binary", terms, ["label__", doc_id]).collect()
    rows.sort(key=lambda r: (r[doc_id], r.label__, bytes(r.buckets__), bytes(r.weights__)))
    buckets = np.frombuffer(b"".join(r.buckets__ for r in rows), np.int32).astype(np.int64)
    weights = np.frombuffer(b"".join(r.weights__ for r in rows), np.float32)
    return learn(buckets, weights, offsets_of(np.array([len(r.buckets__) // 4 for r in rows], np.int64)), np.array([r.label__ for r in rows], np.int64))


def score_quality(documents: DataFrame, model: Neighbourhood, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to every row, higher for better texts.

    The score depends on the whole text alone, so repeated rows score alike.  A null text counts
    as empty; texts that resemble no labelled one get the sample's share of good texts.  An input
    column named ``quality_score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents, text, "quality_score double", lambda column: [np.concatenate([np.zeros(0), *shared.value.scores(column)])], keep)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the fifth of all documents whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with the votes of the labelled ones that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_quality(documents.where(~held_out()), read_table(spark, tables_dir, "labels"))
    return score_quality(documents, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
