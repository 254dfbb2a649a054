"""How the word use of sources differs: between the sources of a language, and from the whole language.

Terms are counted by language and source.  A source gives every term of the language a smoothed
share in parts of a billion, in whole numbers, and two sources differ by the sum of the absolute
differences of their shares.  Most terms occur in few sources, so that sum starts from what two
sources would differ by if neither held any term, and is corrected for the terms that they do
hold.  Corrections for terms that both sources hold come from frequent-pattern trees: each term
is a row of its sources in order, equal rows go in once with their number, and rows that begin
alike share a path, so that each node meets each of its ancestors once, however many terms pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.ragged import distinct, gather
from lodestar.llm.words import ship_package, split_words, text_buffer
from lodestar.session import materialize, read_table

#: Terms are runs of ASCII letters and of everything beyond ASCII.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LEAST_DOCUMENTS = 30
UNIT, SMOOTHING = 1_000_000_000, 5
TOP_TERMS = 50
#: Texts are counted in pieces of about this many bytes.
COUNTED_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _codes(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number rows by their values in all ``columns``; also the first row of each number."""
    out = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        codes = column.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        out = distinct(out * (len(out) + 1) + codes)[0]
    return distinct(out)


def _count_piece(lang: pa.Array, source: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    words = split_words(data, offsets, LETTERS)
    term, first = distinct(words.hashes)
    group, example = _codes(lang, source)
    terms = max(len(first), 1)
    in_text, count = np.unique(words.text_of() * terms + term, return_counts=True)
    key = group[in_text // terms] * terms + in_text % terms
    held, where, documents = np.unique(key, return_inverse=True, return_counts=True)
    total = np.zeros(len(held), np.int64)
    np.add.at(total, where, count)
    at = first[held % terms] if len(held) else held
    spelled, ends = _spelled(words.data, words.starts[at], words.ends[at])
    names = pa.LargeStringArray.from_buffers(len(held), pa.py_buffer(ends), pa.py_buffer(_LOWER[spelled])).cast(pa.string())
    rows = pa.array(example[held // terms])
    return pa.RecordBatch.from_arrays([lang.take(rows), names, source.take(rows), pa.array(total), pa.array(documents.astype(np.int64))],
                                      names=["lang", "term", "source", "count", "documents"])


def _spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given spans, one after another, with their offsets."""
    edges = np.append(np.stack([starts, ends], 1).ravel(), 0)
    return gather(data, edges, 2 * np.arange(len(starts)))


def count_terms(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Partial counts: (lang, term, source, count, documents), to be summed."""
    ship_package(documents.sparkSession)
    empty = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    rows = documents.select(empty(lang).alias("lang"), empty(source).alias("source"), empty(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_buffer(batch.column(2))
            row = 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(at, at[row] + COUNTED_BYTES, side="right")) - 1)
                yield _count_piece(batch.column(0)[row:end], batch.column(1)[row:end], data[at[row]:at[end]], at[row:end + 1] - at[row])
                row = end

    return rows.mapInArrow(run, "lang string, term string, source string, count bigint, documents bigint")


class PatternTree:
    """A frequent-pattern tree of term rows.

    Row ``i`` lists items ``bounds[i]:bounds[i + 1]``: the sources that hold its terms, in order,
    each with its share of such a term and the share that it gives to terms it lacks.  All rows
    go in together, one level of the tree after another.
    """

    def __init__(self, bounds: np.ndarray, source: np.ndarray, share: np.ndarray, absent: np.ndarray, terms: np.ndarray):
        item, first = distinct(source * (len(source) + 1) + distinct(share)[0])
        at, parents, items, passed, nodes = np.zeros(len(terms), np.int64), [np.array([-1])], [np.array([-1])], [np.zeros(1, np.int64)], 1
        row, depth = np.flatnonzero(np.diff(bounds)), 0
        while len(row):
            step = at[row] * len(first) + item[bounds[row] + depth]
            new, where = np.unique(step, return_inverse=True)
            count = np.zeros(len(new), np.int64)
            np.add.at(count, where, terms[row])
            parents.append(new // len(first))
            items.append(new % len(first))
            passed.append(count)
            at[row] = nodes + where
            nodes += len(new)
            depth += 1
            row = row[bounds[row] + depth < bounds[row + 1]]
        self.parent, node, self.terms = np.concatenate(parents), first[np.concatenate(items)], np.concatenate(passed)
        self.source, self.share, self.absent = source[node], share[node], absent[node]

    def corrections(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of sources and what the terms that both hold add to their difference, one step up the tree at a time."""
        node = np.flatnonzero(self.parent > 0)
        above = self.parent[node]
        while len(node):
            a, b, a0, b0 = self.share[node], self.share[above], self.absent[node], self.absent[above]
            yield self.source[above], self.source[node], self.terms[node] * (np.abs(a - b) - np.abs(a - b0) - np.abs(a0 - b) + np.abs(a0 - b0))
            above = self.parent[above]
            node, above = node[above > 0], above[above > 0]


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections by pair of sources from (lang, held, terms) rows, by one tree a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lang, held, terms = batch.columns
        bounds = held.offsets.to_numpy().astype(np.int64)
        flat = held.values.slice(bounds[0], bounds[-1] - bounds[0])
        bounds -= bounds[0]
        langs = lang.take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(bounds))))
        names, share, absent = flat.flatten()
        source, example = _codes(langs, names)
        tree = PatternTree(bounds, source, share.to_numpy(), absent.to_numpy(), terms.to_numpy())
        first, second, value = (np.concatenate(x) for x in zip(*([np.zeros(0, np.int64)] * 3, *tree.corrections()), strict=True))
        pairs, where = np.unique(first * len(example) + second, return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, where, value)
        one, other = (pa.array(example[x]) for x in (pairs // len(example), pairs % len(example)))
        yield pa.RecordBatch.from_arrays([langs.take(one), names.take(one), names.take(other), pa.array(total)], names=["lang", "source", "item", "value"])


def _share(count: str, total: str) -> F.Column:
    """1 + floor(UNIT * (count + SMOOTHING) / (total + SMOOTHING * terms)) in whole numbers of any size; null without terms."""
    return F.expr(f"1 + (cast({UNIT} as decimal(12,0)) * cast({count} + {SMOOTHING} as decimal(19,0))) "
                  f"div nullif(cast({total} + {SMOOTHING} * terms as decimal(19,0)), 0)")


def source_pairs(held: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each source is from every other one of its language.

    ``held`` has the terms of each source with their shares, ``groups`` every source with the
    share that it gives to terms it lacks.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    apart = F.abs(F.col("absent") - F.col("item_absent"))
    pairs = groups.join(other, "lang").where("source <> item")
    without = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * apart, F.lit(0)).cast("bigint").alias("value"))
    # Terms of one source by themselves: equal shares count once, with their number.
    alone = held.groupBy("lang", "source", "share", "absent").agg(F.count(F.lit(1)).alias("same")).join(other, "lang").where("source <> item")
    alone = alone.select("lang", "source", "item", (F.col("same") * (F.abs(F.col("share") - F.col("item_absent")) - apart)).alias("value"))
    rows = held.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "absent"))).alias("held"))
    both = rows.groupBy("lang", "held").agg(F.count(F.lit(1)).alias("terms")).mapInArrow(_tree_rows, "lang string, source string, item string, value bigint")
    turned = lambda df: df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return without.union(alone).union(turned(alone)).union(both).union(turned(both)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rank, for every (lang, source), the other sources by distance and its terms by surplus over the language.

    Returns (lang, source, part, item, value, rank).  In part 'pair' the items are all other
    sources of the language; in part 'term' the ``top_terms`` terms whose share in the source most
    exceeds their share in the language.  A language has the terms that occur in at least
    ``least_documents`` of its documents.

    A null text, language or source counts as ''.  A source without terms still has its pairs; in
    a language without terms they are 0.  Repeated rows count as documents of their own, ties
    rank by item, no documents give no rows, and further columns are not read.
    """
    spark = documents.sparkSession
    # Dealt by term once: summing over pieces and documents of the language needs no further shuffle.
    counted = (count_terms(documents, text, lang, source).repartition("lang", "term")
               .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    kept = (counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("held"))
            .where(F.col("documents") >= least_documents).select("lang", "term", F.inline("held")))
    kept = materialize(spark, kept, "source-terms")
    terms = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    empty = lambda name: F.coalesce(F.col(f"`{name}`").cast("string"), F.lit(""))
    groups = documents.select(empty(lang).alias("lang"), empty(source).alias("source")).distinct()
    groups = (groups.join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(terms, "lang", "left")
              .fillna(0, ["total", "terms", "lang_total"]).withColumn("absent", _share("0", "total")))
    groups = materialize(spark, groups, "source-sizes")
    held = kept.join(groups, ["lang", "source"]).withColumn("share", _share("count", "total"))
    whole = kept.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    surplus = held.join(whole, ["lang", "term"]).withColumn("value", F.col("share") - _share("lang_count", "lang_total")).where("value > 0")
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    top = surplus.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value").select("*", ranked).where(F.col("rank") <= top_terms)
    pairs = source_pairs(held.select("lang", "source", "term", "share", "absent"), groups)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").select("*", ranked).union(top)


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
