"""A convolutional text classifier for toxicity, trained in numpy and applied on every executor.

Words are hashed to small embeddings: how much more often the word, and its beginning, occur
in toxic than in clean training texts.  Filters over one, two and three neighbouring words
are pooled by their maximum and weighed to a score.  Thresholds are calibrated by language,
which is guessed from the text's own function words, and end up at a score of 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.batches import add_columns
from lodestar.llm.words import ALNUM, Words, each_piece, hash_beginnings, split_words
from lodestar.session import read_table

#: The classifier is fitted on at most this many labelled texts of each class.
SAMPLE = 3000
BUCKET_BITS = 18
WIDTHS, FILTERS = (1, 2, 3), 4
BEGINNING = 5
STEPS, BATCH, RATE = 80, 400, 0.05

FUNCTION_WORDS = {
    "de": "der die das und ist nicht ein eine mit von auf für sich den dem zu",
    "en": "the of and to is that with for was are this by it be on in",
    "es": "el los las y que del se por con para una su al es lo como",
    "fr": "le les des et du une pour dans qui est sur au par pas avec la",
}
_LANGUAGES = (*FUNCTION_WORDS, "other")


def _word_hashes(words: list[str]) -> np.ndarray:
    data = b" ".join(w.encode() for w in words)
    return split_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), ALNUM).hashes


_FUNCTION_HASHES = [_word_hashes(words.split()) for words in FUNCTION_WORDS.values()]


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word and of its first letters (n x 2), and each text's language number."""
    beginnings = hash_beginnings(words, BEGINNING)
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = np.stack([words.hashes >> shift, beginnings >> shift], 1).astype(np.int32)
    texts = words.text_of()
    hits = np.stack([np.bincount(texts[np.isin(words.hashes, own)], minlength=len(words.counts)) for own in _FUNCTION_HASHES], 1)
    return buckets, np.where(hits.max(1, initial=0) > 0, hits.argmax(1), len(_FUNCTION_HASHES))


@dataclass
class TextCnn:
    """Embeddings, filters, output weights and the threshold of each language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(_LANGUAGES)))

    def windows(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Every filter's response at every word; a text is followed by nothing."""
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(vectors))
        out = np.repeat(self.bias[None], len(vectors), 0)
        for i, kernel in enumerate(self.filters):
            part = out[:, i * FILTERS:(i + 1) * FILTERS]
            for step, matrix in enumerate(kernel):
                moved = vectors[step:] @ matrix
                part[:len(moved)] += moved * (left[:len(moved), None] > step)
        return out

    def pooled(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The highest response of each filter in each text, at least 0."""
        out = np.zeros((len(bounds) - 1, len(self.bias)), np.float32)
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            out[full] = np.maximum(np.maximum.reduceat(self.windows(vectors, bounds), bounds[full], 0), 0)
        return out

    def logits(self, vectors: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self.pooled(vectors, bounds) @ self.weights + self.offset

    def scores(self, words: Words) -> np.ndarray:
        """Toxicity of each text, from 0 to 1."""
        buckets, language = features(words)
        vectors = np.stack([self.embedding[buckets[:, i], i] for i in range(2)], 1)
        return 1 / (1 + np.exp(-np.clip(self.logits(vectors, words.bounds) - self.thresholds[language], -30, 30)))


def _contrast(buckets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log ratio of document rates in toxic and clean texts by bucket, drawn to 0 where there is little to go by."""
    size = 1 << BUCKET_BITS
    counts = np.zeros((2, size, 2))
    for own, label in zip(buckets, toxic, strict=True):
        for i in range(2):
            counts[int(label), np.unique(own[:, i]), i] += 1
    number = np.array([max((~toxic).sum(), 1), max(toxic.sum(), 1)])
    total = counts.sum(0)
    expected = total / number.sum()
    rates = (counts + expected) / (number[:, None, None] + 1)
    return (np.log(rates[1] + 1e-9) - np.log(rates[0] + 1e-9)).astype(np.float32) * (total / (total + 5)).astype(np.float32)


def train(buckets: list[np.ndarray], toxic: np.ndarray, language: np.ndarray, seed: int = 7) -> TextCnn:
    """Fit the classifier.

    Each half of the texts is embedded by what the other half taught, so that the filters learn
    from words as surprising as they will be in new texts.  With one class only, or no texts,
    every score is low.
    """
    rng = np.random.default_rng(seed)
    half = rng.permutation(len(toxic)) % 2 == 0
    if toxic.sum() < 2 or (~toxic).sum() < 2:
        filters = [np.zeros((w, 2, FILTERS), np.float32) for w in WIDTHS]
        return TextCnn(np.zeros((1 << BUCKET_BITS, 2), np.float32), filters, np.zeros(len(WIDTHS) * FILTERS, np.float32),
                       np.zeros(len(WIDTHS) * FILTERS, np.float32), -5.0)
    taught = [_contrast([b for b, h in zip(buckets, half, strict=True) if h == side], toxic[half == side]) for side in (False, True)]
    vectors = [np.stack([taught[int(not h)][b[:, i], i] for i in range(2)], 1) for b, h in zip(buckets, half, strict=True)]
    model = TextCnn(_contrast(buckets, toxic), [np.abs(rng.normal(0.3, 0.2, (w, 2, FILTERS)) / w).astype(np.float32) for w in WIDTHS],
                    np.full(len(WIDTHS) * FILTERS, -0.5, np.float32), np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -2.0)
    _descend(model, vectors, toxic, rng)
    logits = np.concatenate([model.logits(v, np.array([0, len(v)])) for v in vectors])
    general = _best_threshold(logits, toxic)
    for i in range(len(_LANGUAGES)):
        own = language == i
        known = min(toxic[own].sum(), (~toxic[own]).sum())
        cut = (20 * general + known * _best_threshold(logits[own], toxic[own])) / (20 + known) if known else general
        model.thresholds[i] = max(cut, 0.0)  # never below even odds
    return model


def _descend(model: TextCnn, vectors: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> None:
    """Adam on the logistic loss, both classes weighing the same."""
    share = toxic.mean()
    weight = np.where(toxic, 0.5 / share, 0.5 / (1 - share))
    parameters = [*model.filters, model.bias, model.weights, offset := np.array([model.offset], np.float32)]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, STEPS + 1):
        batch = [i for i in rng.choice(len(toxic), min(BATCH, len(toxic)), replace=False) if len(vectors[i])]
        if not batch:
            return
        bounds = np.concatenate([[0], np.cumsum([len(vectors[i]) for i in batch])])
        joined = np.concatenate([vectors[i] for i in batch])
        responses = model.windows(joined, bounds)
        top = np.stack([a + responses[a:b].argmax(0) for a, b in zip(bounds, bounds[1:], strict=False)])
        peak = np.take_along_axis(responses, top, 0)
        error = ((1 / (1 + np.exp(-np.clip(np.maximum(peak, 0) @ model.weights + offset[0], -30, 30)))) - toxic[batch]) * weight[batch] / len(batch)
        back = error[:, None] * model.weights * (peak > 0)
        gradients = []
        for i, kernel in enumerate(model.filters):
            at, own = top[:, i * FILTERS:(i + 1) * FILTERS], back[:, i * FILTERS:(i + 1) * FILTERS]
            gradient = np.zeros_like(kernel)
            for move in range(len(kernel)):
                inside = at + move < bounds[1:, None]
                seen = joined[np.minimum(at + move, len(joined) - 1)] * inside[..., None]
                gradient[move] = np.einsum("nf,nfd->df", own, seen)
            gradients.append(gradient)
        gradients += [back.sum(0), np.maximum(peak, 0).T @ error + 1e-4 * model.weights, np.array([error.sum()])]
        for p, g, m, v in zip(parameters, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(p.dtype)
        model.offset = float(offset[0])


def _best_threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the best F1, nearer to the toxic side: the final embeddings have learnt from all texts and answer louder."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(toxic[order])
    if not len(order) or not hits[-1]:
        return 0.0
    best = int(np.argmax(2 * hits / (np.arange(1, len(order) + 1) + hits[-1])))
    after = logits[order[best + 1]] if best + 1 < len(order) else logits[order[best]] - 1
    return float(0.8 * logits[order[best]] + 0.2 * after)


def fit_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> TextCnn:
    """Train on at most ``sample`` labelled texts of each class, chosen by a hash of their id.

    Null labels teach nothing.  Only ids are compared to choose the sample; whole texts are
    read for the chosen documents alone and reach the driver as word buckets.
    """
    ids = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(doc_id, F.col(label).cast("int").alias("toxic")).distinct()
    known = documents.select(doc_id).join(ids, doc_id).distinct()
    chosen = known.where("toxic = 1").orderBy(F.xxhash64(doc_id), doc_id).limit(sample).union(known.where("toxic = 0").orderBy(F.xxhash64(doc_id), doc_id).limit(sample))

    def cut(column: pa.Array) -> list:
        out, languages = [], []
        for _, _, words in each_piece(column, ALNUM):
            buckets, language = features(words)
            out += [buckets[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
            languages += language.tolist()
        return [out, languages]

    # At most 2 * sample rows of ids, so the broadcast is bounded.
    rows = add_columns(documents.select(doc_id, text).join(F.broadcast(chosen), doc_id), text, "buckets binary, language int", cut, ["toxic", doc_id]).collect()
    rows.sort(key=lambda r: (r[doc_id], r.toxic, bytes(r.buckets)))
    return train([np.frombuffer(r.buckets, np.int32).reshape(-1, 2) for r in rows], np.array([r.toxic == 1 for r in rows], bool), np.array([r.language for r in rows], int))


def score_toxicity(documents: DataFrame, model: TextCnn, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; 0.5 and more counts as toxic.

    The score depends on the text alone; a null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return add_columns(documents, text, "toxicity double",
                       lambda column: [np.concatenate([np.zeros(0), *(shared.value.scores(words) for _, _, words in each_piece(column, ALNUM))])], keep)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a classifier fitted on the labels that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(documents.where(~held_out()), read_table(spark, tables_dir, "labels"))
    return score_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
