"""How two tokenizers cut the same text: which of their tokens overlap, and where both cut.

Tokens and the bytes that they cover are incidence matrices in compressed sparse rows.  The
row-by-row product of one tokenizer's matrix with the other's transpose links the tokens that
share bytes; the same product over the groups between common cuts links the tokens that share a
group.  Neither tokenizer joins anything across a space between words, so that a task aligns each
distinct word once.  How often a pair of ids is linked is counted over all documents, and every
block of documents gets the counts of the pairs that it holds.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodestar.llm.ragged import EncodedStrings, distinct, gather, offsets_of
from lodestar.llm.words import cut_at, ship_package, text_buffer
from lodestar.session import materialize, read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Documents are aligned and counted in blocks of about this many bytes (a longer text is one block).
BLOCK_BYTES = 4 << 20
SPACE = "▁"


@dataclass
class Csr:
    """A sparse matrix: row ``i`` has entries in ``columns[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    columns: np.ndarray
    width: int
    values: np.ndarray | None = None

    def transpose(self) -> Csr:
        """The same incidences by column."""
        rows = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        return Csr(offsets_of(np.bincount(self.columns, minlength=self.width)), rows[np.argsort(self.columns, kind="stable")], len(self.offsets) - 1)

    def times(self, other: Csr) -> Csr:
        """Gustavson's product of two incidence matrices.

        Row ``i`` adds up the rows of ``other`` that it names; values tell how many met.
        """
        columns, ends = gather(other.columns, other.offsets, self.columns)
        rows = np.repeat(np.arange(len(self.offsets) - 1), np.diff(ends[self.offsets]))
        key = rows * other.width + columns
        if len(key) and (key[1:] < key[:-1]).any():
            key.sort()
        first = np.flatnonzero(np.diff(key, prepend=-1))
        key, values = key[first], np.diff(np.append(first, len(key)))
        return Csr(np.searchsorted(key, np.arange(len(self.offsets)) * other.width), key % max(other.width, 1), other.width, values)

    def product_size(self, other: Csr) -> np.ndarray:
        """Entries that each row of the product has if no two terms of its sum meet."""
        return np.diff(offsets_of(np.diff(other.offsets)[self.columns])[self.offsets])


def incidence(ends: np.ndarray, width: int) -> Csr:
    """Tokens that cover ``width`` bytes one after another, the last byte of each before ``ends``."""
    return Csr(np.concatenate([[0], ends]), np.arange(width), width)


@dataclass
class Alignment:
    """Tokens of both tokenizers over the same bytes: their links and their groups between common cuts."""

    links: Csr
    group_a: np.ndarray
    group_b: np.ndarray
    groups: int

    def shared_groups(self) -> tuple[Csr, Csr]:
        """Token-group incidences, whose product links tokens that share a group."""
        a, b = (Csr(np.arange(len(g) + 1), g, self.groups) for g in (self.group_a, self.group_b))
        return a, b.transpose()


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align two rows of tokens, given by their sizes in bytes, that cover the same bytes."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    width = int(ends_a[-1]) if len(ends_a) else 0
    links = incidence(ends_a, width).times(incidence(ends_b, width).transpose())
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    return Alignment(links, np.searchsorted(common, ends_a), np.searchsorted(common, ends_b), len(common))


def _table(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(strings), np.uint8), offsets_of(np.fromiter(map(len, strings), np.int64, len(strings)))


def _byte_level() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32 and not 127 <= b <= 160 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentence-piece tokenizer (B) with their vocabularies in bytes."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a.encode_special_tokens = True
        code = _byte_level()
        size = max(self.a.get_vocab().values()) + 1
        tokens = [self.a.id_to_token(i) or "" for i in range(size)]
        self.bytes_a = _table([bytes(code[c] for c in t) if all(c in code for c in t) else t.encode() for t in tokens])
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.bytes_b = _table([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        # Words can be encoded one by one only if no piece goes on after a space.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.decimals = _table([b"%d," % i for i in range(max(size, len(pieces)))])
        self.known_a, self.known_b = EncodedStrings(400_000), EncodedStrings(400_000)

    def encode(self, words: list[bytes], hashes: np.ndarray) -> tuple[tuple, tuple]:
        """Ids and offsets of distinct texts that each begin with a space, by A and by B."""
        def by_a(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return self._ids([e.ids for e in self.a.encode_batch([words[i].decode() for i in new], add_special_tokens=False)])

        def by_b(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return self._ids(self.b.encode([words[i][1:].decode() for i in new], num_threads=1))

        order = np.argsort(hashes, kind="stable")
        back = np.argsort(order, kind="stable")
        words = [words[i] for i in order]
        return tuple(gather(*known.encode(hashes[order], by), back) for known, by in ((self.known_a, by_a), (self.known_b, by_b)))

    @staticmethod
    def _ids(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter((i for ids in found for i in ids), np.int64), offsets_of(np.fromiter(map(len, found), np.int64, len(found)))


def _fit(table: tuple[np.ndarray, np.ndarray], ids: np.ndarray, offsets: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the tokens of each text spell exactly its bytes."""
    spelled, ends = gather(*table, ids)
    fits = np.diff(ends[offsets]) == np.diff(at)
    if fits.all() and np.array_equal(spelled, data):
        return fits
    rows = np.flatnonzero(fits)
    ours, own = gather(spelled, ends[offsets], rows)
    wrong = offsets_of(ours != gather(data, at, rows)[0])
    fits[rows] = np.diff(wrong[own]) == 0
    return fits


def _groups_text(pair: TokenizerPair, found: Alignment, a: np.ndarray, b: np.ndarray, word_ends: np.ndarray) -> list[bytes]:
    """Each word's groups in the form ``a1,a2|b1;`` from the ids of all words."""
    counts_a, counts_b = np.bincount(found.group_a, minlength=found.groups), np.bincount(found.group_b, minlength=found.groups)
    before_a, before_b = offsets_of(counts_a), offsets_of(counts_b)
    ids = np.zeros(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + before_b[found.group_a]] = a
    ids[np.arange(len(b)) + before_a[found.group_b + 1]] = b
    text, ends = gather(*pair.decimals, ids)
    text = text.copy()
    text[ends[before_a[1:] + before_b[:-1]] - 1] = ord("|")
    text[ends[before_a[1:] + before_b[1:]] - 1] = ord(";")
    raw, cuts = text.tobytes(), ends[(before_a + before_b)[word_ends]].tolist()
    return [raw[i:j] for i, j in zip(cuts, cuts[1:], strict=False)]


DOCUMENT_SCHEMA = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_group_links bigint, groups_sha256 string, block bigint, "
                   "held array<int>, uses array<int>, pairs array<bigint>, documents array<int>")


def _align_block(pair: TokenizerPair, data: np.ndarray, at: np.ndarray, block: int) -> list[pa.Array]:
    """Columns of DOCUMENT_SCHEMA for the texts that ``at`` cuts out of ``data``.

    ``held`` and ``uses`` list a document's distinct linked pairs and their links, as places in the
    block's ``pairs``; the block's first document carries these and in how many documents each occurs.
    """
    rows = len(at) - 1
    full = np.diff(at) > 0
    data = np.insert(data, at[:-1][full], 32)
    at = at + offsets_of(full)
    begins = np.zeros(len(data), bool)
    if pair.by_word and len(data) > 2:
        after = data[2:]
        # White space beyond ASCII begins with one of four bytes.
        begins[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & (after > 32) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3))
    starts, ends, hashes, bounds = cut_at(data, at, begins)
    word, first = distinct(hashes)
    raw = data.tobytes()
    spelled = [raw[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    (a, at_a), (b, at_b) = pair.encode(spelled, hashes[first])
    text, cuts = _table(spelled)
    fits = _fit(pair.bytes_a, a, at_a, text, cuts) & _fit(pair.bytes_b, b, at_b, text, cuts)
    # A document with a word that doesn't fit has no tokens, so such a word needs no alignment.
    good = np.flatnonzero(fits)
    place = np.full(len(first), -1)
    place[good] = np.arange(len(good))
    (a, at_a), (b, at_b) = gather(a, at_a, good), gather(b, at_b, good)
    found = align(np.diff(pair.bytes_a[1])[a], np.diff(pair.bytes_b[1])[b])
    group_ends = np.append(0, found.group_a[at_a[1:] - 1] + 1) if len(good) else np.zeros(1, np.int64)
    texts = _groups_text(pair, found, a, b, group_ends)
    link_ends = found.links.offsets[at_a]
    codes = np.repeat(a.astype(np.int64), np.diff(found.links.offsets)) << 32 | b[found.links.columns]
    pairs, code = np.unique(codes, return_inverse=True)
    in_groups = offsets_of(Csr.product_size(*found.shared_groups()))

    aligned = np.diff(offsets_of(~fits[word])[bounds]) == 0
    own = place[word][np.repeat(aligned, np.diff(bounds))]
    bounds = offsets_of(np.where(aligned, np.diff(bounds), 0))
    total = lambda each: np.diff(offsets_of(each[own])[bounds])
    links, link_bounds = gather(code, link_ends, own)
    of_text = np.repeat(np.arange(rows), np.diff(link_bounds[bounds]))
    held, uses = np.unique(of_text * max(len(pairs), 1) + links, return_counts=True)
    text_of, held = held // max(len(pairs), 1), held % max(len(pairs), 1)
    lists = pa.array(np.searchsorted(text_of, np.arange(rows + 1)), pa.int32())
    number, cut = own.tolist(), bounds.tolist()
    digests = [hashlib.sha256(b"".join([texts[w] for w in number[i:j]])[:-1]).hexdigest() if j > i else "" for i, j in zip(cut, cut[1:], strict=False)]
    once = lambda values, kind: pa.array([values] + [None] * (rows - 1), pa.list_(kind))
    return [pa.array(total(np.diff(at_a))), pa.array(total(np.diff(at_b))), pa.array(total(np.diff(group_ends))), pa.array(total(np.diff(link_ends))),
            pa.array(total(np.diff(in_groups[at_a]))), pa.array(digests, pa.string()), pa.array(np.full(rows, block)),
            pa.ListArray.from_arrays(lists, pa.array(held, pa.int32())), pa.ListArray.from_arrays(lists, pa.array(uses, pa.int32())),
            once(pairs, pa.int64()), once(np.bincount(held, minlength=len(pairs)), pa.int32())]


_LOADED: dict[tuple[str, str], TokenizerPair] = {}


def load(byte_path: str, piece_path: str) -> TokenizerPair:
    """Both tokenizers, read once in each worker process."""
    if (byte_path, piece_path) not in _LOADED:
        _LOADED[byte_path, piece_path] = TokenizerPair(byte_path, piece_path)
    return _LOADED[byte_path, piece_path]


def _pair_sums(left: pa.Table, right: pa.Table, names: list[str]) -> pa.Table:
    """Add the pair counts of a block, (place, count, best), to its documents."""
    left, right = left.combine_chunks(), right.combine_chunks()
    count, best = np.zeros(right.num_rows, np.int64), np.zeros(right.num_rows, np.int64)
    count[right["place"].to_numpy()] = right["count"].to_numpy()
    best[right["place"].to_numpy()] = right["best"].to_numpy()
    held, uses = (left[c].combine_chunks() if isinstance(left[c], pa.ChunkedArray) else left[c] for c in ("held", "uses"))
    ends, at, times = held.offsets.to_numpy(), held.flatten().to_numpy(), uses.flatten().to_numpy().astype(np.int64)
    sums = [np.diff(offsets_of(times * of[at])[ends - ends[0]]) for of in (best, count)]
    return pa.table([*(left[c] for c in names), *map(pa.array, sums)], names=[*names, "n_best", "count_sum"])


def align_tokenizers(documents: DataFrame, byte_path: str, piece_path: str, text: str = "text", keep: list[str] | None = None,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align both tokenizers' tokens of every text and say how usual their links are.

    Adds n_a, n_b (tokens), n_groups (between cuts that both make), n_links (pairs of tokens that
    share bytes), n_group_links (pairs that share a group), groups_sha256, n_best (links whose pair
    of ids is linked in as many documents as any pair with the same A id) and count_sum (those
    numbers of documents over all links).  New columns replace input columns of the same names.

    Null and empty texts, and texts that either tokenizer doesn't keep byte by byte, have no
    tokens: all numbers are 0 and the digest is ''.  Repeated rows count as documents of their own.
    Both paths must be readable on every executor.
    """
    spark = documents.sparkSession
    ship_package(spark)
    new = StructType.fromDDL(DOCUMENT_SCHEMA + ", n_best bigint, count_sum bigint")
    added = {f.name.lower() for f in new}
    passed = [c for c in (documents.columns if keep is None else keep) if c.lower() not in added]
    # Input columns travel under numbers, so that their names can't clash with those used here.
    shown = documents.select(*[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(passed)], F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("in_text"))
    made = StructType.fromDDL(DOCUMENT_SCHEMA)
    names, types = [f.name for f in made], [f.type for f in to_arrow_schema(made)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = load(byte_path, piece_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            data, at = text_buffer(batch.column(batch.num_columns - 1))
            row = 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, side="right")) - 1)
                columns = _align_block(pair, data[at[row]:at[end]], at[row:end + 1] - at[row], block)
                yield pa.RecordBatch.from_arrays([c.slice(row, end - row) for c in batch.columns[:-1]] + [c.cast(t) for c, t in zip(columns, types, strict=True)],
                                                 names=batch.schema.names[:-1] + names)
                row, block = end, block + 1

    inputs = [f for f in shown.schema if f.name != "in_text"]
    aligned = materialize(spark, shown.mapInArrow(run, StructType(inputs + list(made))), "aligned-documents")
    places = aligned.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "of"))
    places = places.select("block", "place", F.col("of.pairs").alias("pair"), F.col("of.documents").alias("documents"))
    counts = materialize(spark, places.groupBy("pair").agg(F.sum("documents").alias("count")), "pair-counts")
    # One row for each id of the first tokenizer: a bounded broadcast.
    most = F.broadcast(counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("most")))
    counts = counts.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    known = places.join(counts, "pair").select(F.col("block").alias("of_block"), "place", "count", "best")
    results = [f.name for f in made][:6]
    kept = [f.name for f in inputs] + results
    out = StructType(inputs + [made[c] for c in results] + [new["n_best"], new["count_sum"]])
    summed = aligned.select("block", *kept, "held", "uses").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(lambda left, right: _pair_sums(left, right, kept), out)
    return summed.select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(passed)], *results, "n_best", "count_sum")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of all documents, by the tokenizer folder in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER), keep=["doc_id"])
