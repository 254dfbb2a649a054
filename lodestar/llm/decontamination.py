"""Find and remove benchmark passages in training documents.

The windows of normalised words of all benchmark items form a hash set that is broadcast
to the scan of the documents.  A document word is hit if it lies in any occurrence of a
window; a hash match counts only after its words have been compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.batches import add_columns
from lodestar.llm.words import ALNUM, each_piece, ship_package
from lodestar.session import materialize, read_table

WINDOW = 13
#: Windows broadcast at a time (about 100 bytes each); a larger benchmark takes several scans.
BLOCK = 500_000
MARKS = "n_words bigint, n_hit bigint, hit_items array<string>, hit_spans array<struct<start: bigint, stop: bigint>>"


class WindowSet(NamedTuple):
    """Benchmark windows: sorted hashes by length in words, and what each hash stands for."""

    hashes: dict[int, np.ndarray]
    meaning: dict[tuple[int, int], list[tuple[bytes, list[str]]]]


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: size in words, hash, the words, and the items that hold them.

    An item of fewer than ``window`` words, but not none, is one window.  Items without
    an id can be hit but are not listed by name.
    """
    ship_package(benchmark.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, _, words in each_piece(batch.column(1), ALNUM):
                for size in np.unique(np.minimum(words.counts, window)):
                    if size == 0:
                        continue
                    first, hashes = words.windows(int(size))
                    texts = np.searchsorted(words.bounds, first, side="right") - 1
                    own = np.minimum(words.counts, window)[texts] == size
                    rows = [(ids[row + t], int(size), int(h), b" ".join(words.word(i) for i in range(f, f + size)))
                            for t, h, f in zip(texts[own], hashes[own].view(np.int64), first[own], strict=True)]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.int32(), pa.int64(), pa.binary()), strict=True)],
                            names=["item", "size", "hash", "words"])

    return (benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("string"))
            .mapInArrow(cut, "item string, size int, hash bigint, words binary")
            .groupBy("size", "hash", "words").agg(F.collect_set("item").alias("items")))


def _window_set(windows: DataFrame, part: int, parts: int) -> WindowSet:
    """Collect one of ``parts`` sets of windows, dealt by hash."""
    meaning, sizes = defaultdict(list), defaultdict(set)
    mine = windows if parts == 1 else windows.where(F.pmod("hash", F.lit(parts)) == part)
    for size, value, words, items in mine.collect():
        meaning[size, value].append((bytes(words), items))
        sizes[size].add(value)
    return WindowSet({s: np.sort(np.array(list(v), np.int64)) for s, v in sizes.items()}, dict(meaning))


def _find(column: pa.Array, wanted: WindowSet) -> list:
    n_words, n_hit, items, spans = [], [], [], []
    filters = {}
    for size, hashes in wanted.hashes.items():
        filters[size] = np.zeros(1 << 22, bool)
        filters[size][hashes & ((1 << 22) - 1)] = True
    for _, _, words in each_piece(column, ALNUM):
        found: dict[int, set[str]] = defaultdict(set)
        steps = np.zeros(len(words.starts) + 1, np.int32)
        for size, hashes in wanted.hashes.items():
            first, seen = words.windows(size)
            seen = seen.view(np.int64)
            likely = np.flatnonzero(filters[size][seen & ((1 << 22) - 1)])
            likely = likely[np.isin(seen[likely], hashes)]
            for at, value in zip(first[likely].tolist(), seen[likely].tolist(), strict=True):
                held = b" ".join(words.word(i) for i in range(at, at + size))
                for text, names in wanted.meaning[size, value]:
                    if text == held:
                        steps[at] += 1
                        steps[at + size] -= 1
                        found[int(np.searchsorted(words.bounds, at, side="right")) - 1].update(names)
        hit = np.cumsum(steps[:-1]) > 0
        totals = np.concatenate([[0], np.cumsum(hit)])
        n_words.append(words.counts)
        hits = totals[words.bounds[1:]] - totals[words.bounds[:-1]]
        n_hit.append(hits)
        for text, count in enumerate(hits.tolist()):
            items.append(sorted(found[text]) if count else [])
            spans.append([] if not count else _runs(hit[words.bounds[text]:words.bounds[text + 1]]))
    return [np.concatenate(n_words), np.concatenate(n_hit), items, spans]


def _runs(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [{"start": int(a), "stop": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def mark_benchmark_words(documents: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
                         window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_items`` and ``hit_spans`` (word numbers) to every document.

    Every row is judged on its own, repeated rows too.  A null or empty text has no
    words; an empty benchmark hits nothing.  Input columns of the added names are replaced.
    """
    windows = materialize(benchmark.sparkSession, benchmark_windows(benchmark, window=window), "benchmark-windows")
    parts = max(1, -(-windows.count() // block))
    if parts == 1:
        shared = documents.sparkSession.sparkContext.broadcast(_window_set(windows, 0, 1))
        return add_columns(documents, text, MARKS, lambda column: _find(column, shared.value), keep)
    kept = [c for c in (documents.columns if keep is None else keep) if c not in ("n_words", "n_hit", "hit_items", "hit_spans")]
    out = documents.select(*dict.fromkeys([*kept, text])).withColumns({"__spans": F.expr("array()").cast("array<struct<start: bigint, stop: bigint>>"), "__items": F.expr("array()").cast("array<string>")})
    for part in range(parts):  # only one set at a time is in the driver's memory
        shared = documents.sparkSession.sparkContext.broadcast(_window_set(windows, part, parts))
        out = add_columns(out, text, MARKS, lambda column, shared=shared: _find(column, shared.value))
        out = materialize(documents.sparkSession, out.withColumns({
            "__spans": F.concat("__spans", "hit_spans"), "__items": F.array_union("__items", "hit_items")}), "benchmark-hits")
        shared.unpersist()
    words = F.array_distinct(F.flatten(F.transform("__spans", lambda s: F.sequence(s.start, s.stop - 1))))
    return out.select(*kept, "n_words", F.size(words).cast("long").alias("n_hit"), F.array_sort("__items").alias("hit_items"),
                      F.array_sort("__spans").alias("hit_spans"))


def is_contaminated():
    """A document is contaminated if at least a twentieth of its words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return mark_benchmark_words(documents, benchmark, text).where(~is_contaminated()).select(documents.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its hit words and benchmark items and whether it is contaminated."""
    marked = mark_benchmark_words(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                  read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
