"""Passages of documents that repeat, exactly or nearly, in other documents.

For a hash function, every run of at least ``LENGTH`` shingles has a least shingle.  In the
Cartesian tree over the hashes, all runs with the same least shingle lie below one node, so
one interval, a compact window, stands for them; the nodes wide enough are the minima of
the sliding windows of that length.  Documents whose windows share a least shingle meet at
the first document that has it, and their passages are compared shingle by shingle.  That one may
hold no more than a common line, so where a window has further holders and lies in no passage
found so far, documents also meet at the first that has the same 25 words in a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.batches import add_columns, split_by_ids
from lodestar.llm.ragged import sorted_set
from lodestar.llm.words import SPACED, Words, each_piece, mix, ship_package
from lodestar.session import materialize, read_table

SHINGLE = 5
#: Shortest passage, in shingles: 50 words.
LENGTH = 46
#: Equal runs by which documents meet again, in shingles: 25 words, which a passage of 50 keeps when one word changes.
RUN = 21
HASHES = 3
SIMILARITY = 0.75


def compact_windows(words: Words, length: int = LENGTH, hashes: int = HASHES) -> tuple[np.ndarray, ...]:
    """Text number, least shingle's hash, and first and end shingle (within the text) of every compact window."""
    first, shingles = words.windows(SHINGLE)
    texts = np.searchsorted(words.bounds, first, side="right") - 1
    bounds = np.searchsorted(texts, np.arange(len(words.counts) + 1))
    stop = bounds[1:][texts] if len(texts) else texts
    runs = np.flatnonzero(np.arange(len(shingles)) + length <= stop)
    if not len(runs):
        return (np.zeros(0, np.int64),) * 4
    found = []
    for salt in range(1, hashes + 1):
        values = np.full(-(-(len(shingles) + length) // length) * length, np.iinfo(np.uint64).max)
        values[:len(shingles)] = mix(shingles + np.uint64(salt << 40))
        blocks = values.reshape(-1, length)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        least = np.minimum(behind[runs], ahead[runs + length - 1])
        new = np.append(True, (least[1:] != least[:-1]) | (texts[runs[1:]] != texts[runs[:-1]]))
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(runs)) - 1
        text = texts[runs[begin]]
        found.append((text, least[begin].view(np.int64), runs[begin] - bounds[text], runs[last] + length - bounds[text]))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _window_rows(documents: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, words in each_piece(batch.column(1), SPACED):
                text, least, start, stop = compact_windows(words)
                yield pa.RecordBatch.from_arrays([pa.array(least), batch.column(0).take(pa.array(text + row)), pa.array(start, pa.int32()), pa.array(stop, pa.int32())],
                                                 names=["key", "doc_id", "start", "stop"])

    ship_package(documents.sparkSession)
    return documents.mapInArrow(cut, "key bigint, doc_id bigint, start int, stop int")


def _run_rows(texts: DataFrame) -> DataFrame:
    """``run`` (hash), ``doc_id``, ``start`` and ``stop`` of every run of RUN shingles that lies in windows of ``spans``.

    ``texts`` has ``doc_id``, ``text`` and ``spans`` (start, stop).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in each_piece(batch.column(1), SPACED):
                spans = batch.column(2).slice(row, end - row)
                begin = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
                start, stop = (spans.flatten().field(i).to_numpy() for i in range(2))
                steps = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(steps, begin + start, 1)
                np.add.at(steps, begin + stop, -1)
                covered = np.append(0, np.cumsum(np.cumsum(steps) > 0))
                first, runs = words.windows(RUN + SHINGLE - 1)
                inside = covered[first + RUN] - covered[first] == RUN
                first, runs = first[inside], runs[inside]
                text = np.searchsorted(words.bounds, first, side="right") - 1
                at = first - words.bounds[text]
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), batch.column(0).take(pa.array(text + row)), pa.array(at, pa.int32()), pa.array(at + RUN, pa.int32())],
                                                 names=["key", "doc_id", "start", "stop"])

    return texts.mapInArrow(cut, "key bigint, doc_id bigint, start int, stop int")


def _with_first(rows: DataFrame) -> DataFrame:
    """Rows whose ``key`` several documents hold, with ``source_id``, the first of them, and ``n``, the rows of the key."""
    first = rows.groupBy("key").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("n")).where("source_id < last_id").drop("last_id")
    return rows.join(first, "key")


def _repeated(shingles: np.ndarray, source: np.ndarray, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Word spans around the given shingle spans where runs of LENGTH shingles are similar to ``source``, a sorted set.

    Two sets of equal size with a Jaccard similarity s share 2s / (1 + s) of their members.
    """
    inside = np.zeros(len(shingles) + 1, np.int8)
    for start, stop in spans:
        inside[start:stop] = 1
    shared = (np.searchsorted(source, shingles, side="right") > np.searchsorted(source, shingles)) & (inside[:-1] > 0)
    total = np.concatenate([[0], np.cumsum(shared)])
    alike = np.flatnonzero(total[LENGTH:] - total[:-LENGTH] >= LENGTH * 2 * SIMILARITY / (1 + SIMILARITY))
    if not len(alike):
        return
    for run in np.split(alike, np.flatnonzero(np.diff(alike) > LENGTH) + 1):
        own = np.flatnonzero(shared[run[0]:run[-1] + LENGTH]) + run[0]
        yield int(own[0]), int(own[-1]) + SHINGLE


def _each_text(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every different text of a column: the rows that hold it and its shingles, as 32-bit hashes."""
    coded = column.dictionary_encode()
    codes = coded.indices.to_numpy()
    holders = np.argsort(codes, kind="stable")
    bounds = np.searchsorted(codes[holders], np.arange(len(coded.dictionary) + 1))
    for row, _, words in each_piece(coded.dictionary, SPACED):
        at, hashes = words.windows(SHINGLE)
        for i, own in enumerate(np.split(hashes.astype(np.uint32), np.searchsorted(at, words.bounds[1:-1])), row):
            yield holders[bounds[i]:bounds[i + 1]], own


def _compare(rows: DataFrame, shared: DataFrame, margin: int = 0) -> DataFrame:
    """Passages that documents share with the first holder of their keys.

    Of the first holder only the shingles of the intervals with those keys are sent to the
    other document, widened by ``margin`` shingles on both sides like that one's own.
    """
    # A key that the first holder has several times stands for all that lies between.
    held = shared.where("doc_id = source_id").groupBy("key").agg(F.min("start").alias("source_start"), F.max("stop").alias("source_stop"))
    spans = lambda start, stop: F.collect_set(F.struct(F.greatest(F.col(start) - margin, F.lit(0)).alias("start"), (F.col(stop) + margin).alias("stop")))
    pairs = materialize(rows.sparkSession, shared.where("doc_id > source_id").join(held, "key").groupBy("doc_id", "source_id")
                        .agg(spans("start", "stop").alias("spans"), spans("source_start", "source_stop").alias("source_spans")), "passage-pairs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b""] * batch.num_rows
            for holders, source in _each_text(batch.column(4)):
                for i in holders:
                    found[i] = sorted_set(np.concatenate([source[s["start"]:s["stop"]] for s in batch.column(3)[i].as_py()])).tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())], names=["doc_id", "source_id", "spans", "source"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for holders, own in _each_text(batch.column(4)):
                for i in holders:
                    spans = [(s["start"], s["stop"]) for s in batch.column(2)[i].as_py()]
                    out += [(i, *span) for span in _repeated(own, np.frombuffer(batch.column(3)[i].as_py(), np.uint32), spans)]
            at = pa.array([x[0] for x in out], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array([x[1] for x in out], pa.int64()), pa.array([x[2] for x in out], pa.int64())],
                                             names=["doc_id", "source_id", "start_word", "end_word"])

    sources = split_by_ids(rows, "doc_id", pairs.select("source_id"))[0].withColumnRenamed("doc_id", "source_id")
    intervals = "array<struct<start: int, stop: int>>"
    sent = pairs.join(sources, "source_id").select("doc_id", "source_id", "spans", "source_spans", "text").mapInArrow(cut, f"doc_id bigint, source_id bigint, spans {intervals}, source binary")
    both = sent.join(split_by_ids(rows, "doc_id", pairs.select("doc_id"))[0], "doc_id").select("doc_id", "source_id", "spans", "source", "text")
    return both.mapInArrow(compare, "doc_id bigint, source_id bigint, start_word bigint, end_word bigint")


def repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of 50 and more words that an earlier document (one of smaller id) also holds.

    Returns ``doc_id``, ``source_id`` (the earlier document), ``start_word`` and ``end_word``.
    A null text or id takes no part, nor do repetitions inside one document or among rows that
    share an id.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    windows = materialize(spark, _window_rows(rows), "compact-windows")
    shared = materialize(spark, _with_first(windows), "shared-windows")
    found = materialize(spark, _compare(rows, shared), "first-passages")
    # Windows with further holders that the first did not explain: their documents meet again by equal runs.
    crowded = shared.where("n > 2")
    explained = found.select(F.col("doc_id").alias("found_id"), "start_word", "end_word")
    within = (F.col("doc_id") == F.col("found_id")) & (F.col("start_word") <= F.col("start")) & (F.col("stop") + SHINGLE - 1 <= F.col("end_word"))
    open_keys = crowded.where("doc_id > source_id").join(explained, within, "left_anti").select("key").distinct()
    # A document has no more windows than words, so its list is bounded by its length.
    spans = materialize(spark, crowded.join(open_keys, "key", "left_semi").groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "open-windows")
    texts = split_by_ids(rows, "doc_id", spans.select("doc_id"))[0].join(spans, "doc_id").select("doc_id", "text", "spans")
    runs = materialize(spark, _with_first(materialize(spark, _run_rows(texts), "passage-runs")), "shared-runs")
    return found.unionByName(_compare(rows, runs, LENGTH)).distinct()


def _without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    data = (text or "").encode()
    words = next(each_piece(pa.array([text], pa.string()), SPACED))[2]
    keep, at = [], 0
    for start, stop in sorted(spans):
        stop = min(stop, len(words.ends))
        if start < stop and words.ends[stop - 1] > at:
            keep.append(data[at:max(at, words.starts[start])])
            at = int(words.ends[stop - 1])
    return (b"".join(keep) + data[at:]).decode()


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the passages that an earlier document also holds; every row stays.

    A text that consists of such passages alone keeps only its white space.
    """
    passages = materialize(documents.sparkSession, repeated_passages(documents, doc_id, text), "passages")
    concerned, others = split_by_ids(documents, doc_id, passages.select("doc_id"))
    cuts = passages.groupBy(F.col("doc_id").alias("cut__id")).agg(F.to_json(F.collect_set(F.array("start_word", "end_word"))).alias("cut__spans"))
    marked = concerned.join(cuts, concerned[doc_id] == cuts["cut__id"], "left").drop("cut__id")
    both = marked.withColumn("cut__text", F.when(F.col("cut__spans").isNotNull(), F.to_json(F.array(F.col("cut__spans"), F.coalesce(F.col(text), F.lit(""))))))

    def cut(column: pa.Array) -> list:
        import json

        out = []
        for line in column.to_pylist():
            spans, whole = json.loads(line) if line is not None else ("[]", None)
            out.append(None if line is None else _without(whole, json.loads(spans)))
        return [out]

    return (add_columns(both, "cut__text", "cut__done string", cut, [*documents.columns])
            .withColumn(text, F.coalesce("cut__done", text)).select(documents.columns).unionByName(others))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
