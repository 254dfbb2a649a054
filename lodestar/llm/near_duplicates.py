"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts with the same set of word shingles form a class and go on as one row.  Each class has
a signature of small hashes, and several trees each sort the classes by their own slice of it.
In a first search every class proposes its nearest neighbour and the most central ones of its
region, the classes that share a prefix; crowded regions are split by longer prefixes.  That joins most
groups.  The second search leaves nothing out: it keeps the short prefix and compares, by whole
signatures, all classes of a region that are still apart, crowded regions in pairs of blocks.
Both confirm their links on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.batches import add_columns, split_by_ids
from lodestar.llm.components import connected_components
from lodestar.llm.ragged import sorted_set
from lodestar.llm.words import SPACED, Words, each_piece, mix, ship_package
from lodestar.session import materialize, read_table

SHINGLE = 5
PERCENT = 75
TREES, DEPTH = 12, 8
#: Prefix that makes two classes neighbours, and the region size from which the first search makes it longer and the second deals blocks.
LEAST_DEPTH, CROWD = 3, 4096
#: Central classes of a region that all others are compared with first.
CENTRAL = 3
#: How far an estimated similarity may lie below the true one (about three standard errors).
SLACK = 0.14

_MULTIPLIERS = mix(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text (48 bits of their hash), in order, and each text's offset."""
    texts, hashes = words.shingles(size)
    keys = sorted_set(texts.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    return keys & np.uint64((1 << 48) - 1), np.searchsorted(keys, np.arange(len(words.counts) + 1, dtype=np.uint64) << np.uint64(48))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One byte for each hash function: what the text's least shingle hashes to."""
    out = np.zeros((len(bounds) - 1, TREES * DEPTH), np.uint8)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        scrambled = mix(shingles)
        high, low = (scrambled >> np.uint64(32)).astype(np.uint32), scrambled.astype(np.uint32)
        for i in range(TREES * DEPTH):
            least = np.minimum.reduceat(high * _MULTIPLIERS[2 * i] + low * _MULTIPLIERS[2 * i + 1], bounds[full])
            out[full, i] = least * np.uint32(2654435761) >> np.uint32(24)
    return out


def _describe(column: pa.Array) -> list:
    sizes, sets, sketches = [], [], []
    for _, _, words in each_piece(column, SPACED):
        shingles, bounds = shingle_sets(words)
        totals = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(salt)))]) for salt in (1, 1 << 50)]
        name = np.stack([t[bounds[1:]] - t[bounds[:-1]] for t in totals], 1)
        sizes.append(np.diff(bounds))
        sets += [row.tobytes() for row in name]
        sketches += [row.tobytes() for row in signatures(shingles, bounds)]
    return [np.concatenate(sizes), sets, sketches]


def _regions(keys: np.ndarray, start: int, stop: int, depth: int, crowd: int) -> Iterator[tuple[int, int]]:
    """Runs of sorted rows that share a prefix, as long as the region's crowd asks for."""
    edges = np.flatnonzero((keys[start + 1:stop, :depth] != keys[start:stop - 1, :depth]).any(1)) + start + 1
    for a, b in zip([start, *edges], [*edges, stop], strict=True):
        if b - a > crowd and depth < keys.shape[1]:
            yield from _regions(keys, a, b, depth + 1, crowd)
        elif b - a > 1:
            yield a, b


def _agreement(one: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """In how many hashes the signatures agree, some rows of ``one`` at a time."""
    step = max(1, (1 << 24) // (len(other) * other.shape[1]))
    for a in range(0, len(one), step):
        yield a, (one[a:a + step, None] == other[None]).sum(2, dtype=np.uint8 if other.shape[1] < 256 else np.int32).astype(np.int16)


def _nearest(ids: np.ndarray, sketches: np.ndarray, least: float) -> Iterator[np.ndarray]:
    """Pairs of ids in one region: every row with its nearest and with the region's central rows, where similar."""
    closeness = np.zeros(len(ids), np.int64)
    for a, same in _agreement(sketches, sketches):
        closeness += same.sum(0)
        same[np.arange(len(same)), a + np.arange(len(same))] = -1
        best = same.argmax(1)
        row = np.flatnonzero(same.max(1) >= least)
        yield np.stack([ids[a + row], ids[best[row]]], 1)
    central = np.argsort(-closeness, kind="stable")[:CENTRAL]
    for a, same in _agreement(sketches, sketches[central]):
        row, column = np.nonzero(same >= least)
        yield np.stack([ids[a + row], ids[central[column]]], 1)


def _pair_batch(parts: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *parts])
    pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], 1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _placed(classes: DataFrame, depth: int) -> DataFrame:
    """Every class once in each tree, with the first ``depth`` hashes that the tree sorts by."""
    trees = [F.struct(F.lit(t).alias("tree"), F.substring("sketch", t * DEPTH + 1, depth).alias("key")) for t in range(TREES)]
    return classes.select("rep", "component", "sketch", F.explode(F.array(*trees)).alias("at")).select("at.tree", "at.key", "rep", "component", "sketch")


def nearest_pairs(classes: DataFrame, percent: int = PERCENT, crowd: int = CROWD) -> DataFrame:
    """Likely pairs ``a < b`` of classes (``rep``, ``component``, ``sketch``) from every tree's sorted order."""
    ship_package(classes.sparkSession)
    ordered = _placed(classes, DEPTH).select("tree", "key", "rep", "sketch").repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "rep")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        if len(rows) < 2:
            return
        tree, ids = (rows.column(i).to_numpy() for i in (0, 2))
        keys = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint8).reshape(-1, DEPTH)
        keys = np.hstack([tree[:, None].astype(np.uint8), keys])
        sketches = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint8).reshape(-1, TREES * DEPTH)
        for a, b in _regions(keys, 0, len(keys), LEAST_DEPTH + 1, crowd):
            yield _pair_batch(list(_nearest(ids[a:b], sketches[a:b], (percent / 100 - SLACK) * sketches.shape[1])))

    return ordered.mapInArrow(scan, "a bigint, b bigint").distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows as tables that hold all rows of their groups (first column), each as soon as the next group begins."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column(0).to_numpy()
        cut = int(np.argmax(group == group[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != group[-1]):
            done = pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            if len(done):
                yield done
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _sides(rows: pa.Table) -> Iterator[tuple[int, int, int]]:
    """For each group: its first row, the first row of its second side, and its end."""
    group, side = rows.column(0).to_numpy(), rows.column(1).to_numpy()
    edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
    for a, b in zip(edges, edges[1:], strict=False):
        middle = int(a + np.searchsorted(side[a:b], 1))
        if a < middle < b:
            yield int(a), middle, int(b)


def parted_groups(classes: DataFrame, percent: int = PERCENT, crowd: int = CROWD) -> DataFrame:
    """Groups (group, side, rep, component) of classes to compare, one side with the other.

    Every two classes that may be similar, share a region in some tree and are in different
    components meet in a group.  In a region most classes are of one component by now.  Only the
    others are compared with the whole region; both sides are dealt in blocks of about
    ``crowd`` rows, and every pair of blocks is a group of its own, so that no task holds or
    compares a crowded region alone.  Classes whose signature resembles none of the other side are left out.
    """
    ship_package(classes.sparkSession)
    placed, region = _placed(classes, LEAST_DEPTH), ["tree", "key"]
    counts = placed.groupBy(*region, "component").agg(F.count(F.lit(1)).alias("n"))
    sizes = (counts.groupBy(*region).agg(F.sum("n").alias("rows"), F.max(F.struct("n", "component")).alias("main"))
             .select(*region, "rows", F.col("main.component").alias("main"), (F.col("rows") - F.col("main.n")).alias("others")).where("others > 0"))
    deal = lambda n: F.ceil(F.col(n) / F.lit(crowd)).cast("int")
    rows = placed.join(sizes, region).select(*region, "rep", "component", "sketch", (F.col("component") != F.col("main")).alias("apart"), deal("others").alias("i_all"), deal("rows").alias("j_all"))
    block = lambda n: F.pmod(F.xxhash64("rep"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    ours = rows.where("apart").select(*region, block("i_all").alias("i"), every("j_all").alias("j"), F.lit(0).alias("side"), "rep", "component", "sketch")
    all_rows = rows.select(*region, every("i_all").alias("i"), block("j_all").alias("j"), F.lit(1).alias("side"), "rep", "component", "sketch")
    dealt = (ours.unionByName(all_rows).select(F.xxhash64(*region, "i", "j").alias("group"), "side", "rep", "component", "sketch")
             .repartition("group").sortWithinPartitions("group", "side"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            component = table.column(3).to_numpy()
            sketches = np.frombuffer(b"".join(table.column(4).to_pylist()), np.uint8).reshape(-1, TREES * DEPTH)
            alike = np.zeros(len(table), bool)
            for a, middle, b in _sides(table):
                for start, same in _agreement(sketches[a:middle], sketches[middle:b]):
                    own = slice(a + start, a + start + len(same))
                    near = (same >= (percent / 100 - SLACK) * sketches.shape[1]) & (component[own, None] != component[None, middle:b])
                    alike[own] |= near.any(1)
                    alike[middle:b] |= near.any(0)
            yield from table.select(range(4)).filter(pa.array(alike)).to_batches()

    return dealt.mapInArrow(scan, "group bigint, side int, rep bigint, component bigint")


def _spanning(table: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links between classes whose full shingle sets are similar enough; none between components that other links join already."""
    ids, component = table.column(2).to_numpy(), table.column(3).to_numpy()
    parts, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, words in each_piece(table.column(4), SPACED):
        shingles, bounds = shingle_sets(words)
        parts.append(shingles)
        sizes.append(np.diff(bounds))
    shingles, sizes = np.concatenate(parts), np.concatenate(sizes)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    for a, middle, b in _sides(table):
        _, label = np.unique(component[a:b], return_inverse=True)
        others = shingles[ends[middle]:ends[b]]
        for row in range(a, middle):
            apart = label[middle - a:] != label[row - a]
            own = shingles[ends[row]:ends[row + 1]]
            # A row that shares its id with a class may have no words.
            if not len(own) or not apart.any():
                continue
            at = np.searchsorted(own, others)
            total = np.concatenate([[0], np.cumsum(own[np.minimum(at, len(own) - 1)] == others)])
            shared = np.diff(total[ends[middle:b + 1] - ends[middle]])
            for other in np.flatnonzero(apart & (100 * shared >= percent * (len(own) + sizes[middle:b] - shared))) + middle:
                if label[other - a] != label[row - a]:
                    yield int(ids[row]), int(ids[other])
                    label[label == label[other - a]] = label[row - a]


def parted_links(groups: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a``, ``b`` that join all similar classes of each group; ``texts`` has ``rep`` and ``text``.

    A group's texts meet in one task, each once, so the work grows with texts and not with pairs.
    """
    met = groups.join(texts, "rep").select("group", "side", "rep", "component", "text").repartition("group").sortWithinPartitions("group", "side", "rep")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            yield _pair_batch([np.array(list(_spanning(table, percent)), np.int64).reshape(-1, 2)])

    return met.mapInArrow(link, "a bigint, b bigint").distinct()


def confirm_pairs(pairs: DataFrame, texts: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs whose full shingle sets are similar enough; ``texts`` has ``rep`` and ``text``."""
    ship_package(pairs.sparkSession)
    joined = (pairs.join(texts.select(F.col("rep").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("rep").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b"))

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, words in each_piece(column, SPACED):
            shingles, bounds = shingle_sets(words)
            yield from np.split(shingles, bounds[1:-1])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True):
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(compare, "a bigint, b bigint")


def group_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT, crowd: int = CROWD) -> DataFrame:
    """For every row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``.

    Rows that share an id also share a group.  A text without words, or null, is linked with
    nothing; a row without an id belongs to no group, has a null component and is kept.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    described = materialize(spark, add_columns(rows, "text", "n_shingles bigint, set_id binary, sketch binary", _describe, ["doc_id"]), "shingle-sets")
    worded = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(spark, worded.groupBy("set_id").agg(F.min(F.struct("doc_id", "sketch")).alias("least")).select("set_id", F.col("least.doc_id").alias("rep"), F.col("least.sketch").alias("sketch")), "shingle-classes")
    def texts_of(ids: DataFrame) -> DataFrame:
        return split_by_ids(rows, "doc_id", ids)[0].select(F.col("doc_id").alias("rep"), "text")

    def components(links: DataFrame) -> tuple[DataFrame, DataFrame]:
        groups = connected_components(links)
        placed = classes.join(groups, classes.rep == groups.node, "left").select("rep", "sketch", F.coalesce("component", "rep").alias("component"))
        return groups, placed

    # Nearest and central partners join most of a group, which leaves little to the full search.
    pairs = materialize(spark, nearest_pairs(classes.withColumn("component", F.col("rep")), percent, crowd), "candidate-pairs")
    links = materialize(spark, confirm_pairs(pairs, texts_of(pairs.select(F.explode(F.array("a", "b")))), percent), "near-pairs")
    parted = materialize(spark, parted_groups(components(links)[1], percent, crowd), "parted-groups")
    links = links.union(materialize(spark, parted_links(parted, texts_of(parted.select("rep")), percent), "parted-links"))
    groups = components(links)[0]
    # Copies join their class by its representative, so a group of copies is never expanded.
    same = described.where("n_shingles > 0").join(classes.select("set_id", "rep"), "set_id", "left")
    placed = same.join(groups, same.rep == groups.node, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "rep")).alias("component_id"))
    out = placed.unionByName(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
