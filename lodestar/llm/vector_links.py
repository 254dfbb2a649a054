"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learnt on a sample turns vectors into balanced binary codes in which similar
vectors differ in few bits.  Every table indexes all vectors by some of these bits.  Vectors
that meet in a bucket are compared by their exact cosine; crowded buckets are cut into blocks,
and pairs are counted in the first table that brings them together, so none is ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.words import ship_package
from lodestar.session import materialize, read_table

COSINE = 0.93
#: The rotation is fitted on at most this many vectors.
SAMPLE = 5000
TABLES, TABLE_BITS = 16, 12
#: Rows of a bucket that are compared at a time.
BLOCK = 1000


def learn_rotation(sample: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """A rotation of centred unit vectors whose signs lose as little as possible."""
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(steps if len(sample) > 1 else 0):
        codes = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ sample)
        rotation = right.T @ left.T
    return rotation


class Codes:
    """Centre and rotations for vectors of one length; as many rotations as the tables need bits."""

    def __init__(self, sample: np.ndarray):
        self.centre = sample.mean(0) if len(sample) else np.zeros(sample.shape[1])
        rounds = -(-TABLES * TABLE_BITS // sample.shape[1])
        self.rotations = np.hstack([learn_rotation(sample - self.centre, seed) for seed in range(rounds)])

    def keys(self, units: np.ndarray) -> np.ndarray:
        """A bucket number in every table (n x TABLES)."""
        bits = ((units - self.centre) @ self.rotations >= 0)[:, :TABLES * TABLE_BITS].reshape(len(units), TABLES, TABLE_BITS)
        return (bits @ (1 << np.arange(TABLE_BITS))).astype(np.int16)


def _units(raw: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), "<f8").reshape(len(raw), -1)
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def _spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that keep together what a symmetric matrix of links holds together."""
    left = linked.any(1)
    while left.any():
        reached = np.array([int(np.argmax(left))])
        left[reached] = False
        while len(reached):
            new = np.flatnonzero(linked[reached].any(0) & left)
            yield from zip(reached[linked[np.ix_(reached, new)].argmax(0)].tolist(), new.tolist(), strict=True)
            left[new] = False
            reached = new


def _compare(rows: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Ids and link counts of one block pair's rows, and links that span its groups."""
    ids, copies, side = (rows.column(c).to_numpy() for c in ("rep", "copies", "side"))
    units, keys = _units(rows.column("vector").to_pylist()), np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.int16).reshape(-1, TABLES)
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if rows.column("cross")[0].as_py():  # rows of the same block meet elsewhere
        linked &= side[:, None] != side[None]
    counted = linked.copy()
    for table in range(rows.column("table")[0].as_py()):
        counted &= keys[:, None, table] != keys[None, :, table]
    return ids, counted @ copies, [(int(ids[a]), int(ids[b])) for a, b in _spanning_links(linked)]


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """For every row: ``vec_id``, ``n_links`` (other rows with the same label and a cosine of at least ``cosine``), ``component_id`` and ``kept``.

    A vector that is null, zero or not finite throughout, or has no label, is linked with
    nothing.  A row without an id is neither compared nor counted, and is kept.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("vector") > 0)
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    usable = rows.where(F.coalesce(sound, F.lit(False)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, "<f8").tobytes() for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], names=["vec_id", "label", "vector"])

    packed = materialize(spark, usable.mapInArrow(pack, "vec_id bigint, label string, vector binary"), "vectors")
    classes = packed.groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    sample = [bytes(r.vector) for r in packed.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE).collect()]
    sizes = [r.size for r in packed.select(F.length("vector").alias("size")).distinct().limit(100).collect()]
    shared = spark.sparkContext.broadcast({n: Codes(_units(own) if (own := [s for s in sample if len(s) == n]) else np.zeros((0, n // 8))) for n in sizes})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1).to_pylist()
            keys: list[bytes] = [b""] * len(raw)
            for n in set(map(len, raw)):
                own = [i for i, v in enumerate(raw) if len(v) == n]
                codes = shared.value.get(n) or Codes(np.zeros((0, n // 8)))
                for i, key in zip(own, codes.keys(_units([raw[i] for i in own])), strict=True):
                    keys[i] = key.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], names=["label", "vector", "rep", "copies", "keys"])

    indexed = materialize(spark, classes.mapInArrow(index, "label string, vector binary, rep bigint, copies bigint, keys binary"), "vector-codes")
    bucket = F.xxhash64("label", F.length("vector"), "table", F.substring("keys", F.col("table") * 2 + 1, F.lit(2)))
    placed = indexed.select("*", F.explode(F.sequence(F.lit(0), F.lit(TABLES - 1))).alias("table")).withColumn("bucket", bucket)
    # Buckets of one row have nothing to compare; crowded ones are dealt to blocks by id.
    crowds = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    dealt = (placed.join(crowds, "bucket").withColumn("side", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), (F.col("side") != F.col("other")).alias("cross"),
                     "side", "table", "rep", "copies", "vector", "keys"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        out: list[tuple] = []

        def finish(table: pa.Table) -> None:
            if len(table) > 1:
                ids, counts, links = _compare(table, cosine)
                out.extend((int(i), int(n), None) for i, n in zip(ids, counts, strict=True) if n)
                out.extend((a, 0, b) for a, b in links)

        def given() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [[], [], []]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "n_links", "b"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            place = np.stack([held.column(c).to_numpy().astype(np.int64) for c in ("bucket", "low", "high")])
            edges = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1
            for a, b in zip([0, *edges.tolist()], edges.tolist(), strict=False):
                if b - a > 1:
                    finish(held.slice(a, b - a))
            held = held.slice(int(edges[-1]) if len(edges) else 0).combine_chunks()
            yield given()
        if held is not None:
            finish(held)
            yield given()

    found = materialize(spark, dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                        .mapInArrow(compare, "a bigint, n_links bigint, b bigint"), "vector-links")
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n_links").alias("others"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    result = (indexed.select("label", "vector", "rep", "copies").join(counts, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
              .select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    linked = packed.join(result, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
