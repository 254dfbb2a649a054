"""Byte-level BPE: texts to token ids and back, with DuckDB inside each Spark task.

A task splits its texts into words by the tokenizer's pattern and encodes each distinct
word once, by a recursive query that joins neighbouring tokens with the merge table until
no pair is left to join.  The database lives as long as one batch of texts, so that an idle
worker process does not hold its memory.  Decoding joins the ids with the vocabulary and puts the pieces
together by an ordered aggregation.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.batches import add_columns
from lodestar.llm.ragged import EncodedStrings, distinct, gather, offsets_of
from lodestar.llm.words import cut_at, hash_strings, pieces
from lodestar.session import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
CONTRACT_PAIRS = files("lodestar.llm").joinpath("byte_bpe.sql").read_text()
#: Sorting all tokens once is much faster than sorting those of each text in the aggregate.
JOIN_PIECES = """SELECT text, string_agg(piece, '') AS whole
FROM (SELECT text, piece FROM tokens JOIN vocabulary USING (id) ORDER BY pos) GROUP BY text"""
#: Distinct words that one recursive query contracts.
WORDS_A_QUERY = 30_000
#: Texts are encoded in pieces of about this many bytes (a longer text is one piece).
ENCODED_BYTES = 1 << 20
#: Tokens that one aggregation decodes (a longer text is decoded alone).
TOKENS_A_QUERY = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _merges(ranks: dict[bytes, int]) -> list[tuple[int, int, int]]:
    """For each longer token, the two tokens that lower ranks leave of it."""
    out = []
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:], strict=False)]
            if (low := min(pairs)) >= rank:
                break
            at = pairs.index(low)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            out.append((ranks[parts[0]], ranks[parts[1]], rank))
    return out


def _lowest_by_byte(token: np.ndarray, byte: np.ndarray, made: np.ndarray) -> pa.Table:
    """The lowest rank that each token can get by joining any token with the given byte at the border."""
    order = np.lexsort((made, byte, token))
    key = token[order].astype(np.int64) * 256 + byte[order]
    first = order[np.diff(key, prepend=-1) != 0]
    return pa.table({"token": token[first], "byte": byte[first], "lowest": made[first]})


class ByteBpe:
    """A byte-level BPE vocabulary, given to an in-memory DuckDB database for each batch of texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.find = regex.compile(pattern).findall
        self.words, self.segments = EncodedStrings(700_000), EncodedStrings(700_000)
        a, b, made = (np.array(x, np.int32) for x in zip(*_merges(ranks), strict=True)) if len(ranks) > 256 else (np.zeros(0, np.int32),) * 3
        ends = np.zeros((2, max(ranks.values()) + 1), np.int32)
        for token, rank in ranks.items():
            ends[:, rank] = token[0], token[-1]
        self.tables = {
            "merges": pa.table({"a": a, "b": b, "made": made}),
            "joins_after": _lowest_by_byte(a, ends[0, b], made),
            "joins_before": _lowest_by_byte(b, ends[1, a], made),
            "vocabulary": pa.table({"id": pa.array(ranks.values(), pa.int32()), "piece": [token.decode("latin-1") for token in ranks]})}

    @contextmanager
    def _database(self, *names: str) -> Iterator[duckdb.DuckDBPyConnection]:
        """A database with the named tables, closed afterwards."""
        with duckdb.connect(config={"threads": 1, "memory_limit": "250MB"}) as db:
            for name in names:
                db.register("given", self.tables[name])
                db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
                db.unregister("given")
            yield db

    def _contract(self, db: duckdb.DuckDBPyConnection, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of distinct words."""
        ids, lengths = [np.zeros(0, np.int32)], np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_A_QUERY):
            part = words[start:start + WORDS_A_QUERY]
            size = np.fromiter(map(len, part), np.int64, len(part))
            data = np.frombuffer(b"".join(part), np.uint8)
            tokens = pa.table({
                "word": np.repeat(np.arange(len(part), dtype=np.int32), size),
                "pos": np.arange(size.sum(), dtype=np.int32), "id": self.byte_ids[data], "byte": data.astype(np.int32)})
            db.register("tokens", tokens)
            done = db.execute(CONTRACT_PAIRS).fetchnumpy()
            db.unregister("tokens")
            ids.append(np.asarray(done["id"], np.int32))
            lengths[start:start + len(part)] = np.bincount(done["word"], minlength=len(part))
        return np.concatenate(ids), offsets_of(lengths)

    def _encode_segments(self, db: duckdb.DuckDBPyConnection, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.find(s) for s in segments]
        numbers: dict[str, int] = {}
        codes = np.fromiter((numbers.setdefault(w, len(numbers)) for words in found for w in words), np.int64)
        words = [w.encode() for w in numbers]
        ids, offsets = self.words.encode(hash_strings(words), lambda new: self._contract(db, [words[i] for i in new]))
        flat, ends = gather(ids, offsets, codes)
        return flat, ends[offsets_of(np.fromiter(map(len, found), np.int64, len(found)))]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and each text's offset; null counts as empty."""
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        with self._database("merges", "joins_after", "joins_before") as db:
            for _, _, data, offsets in pieces(column, ENCODED_BYTES):
                found, ends = self._encode_piece(db, data, offsets)
                ids.append(found)
                lengths.append(np.diff(ends))
        return np.concatenate(ids), offsets_of(np.concatenate(lengths))

    def _encode_piece(self, db: duckdb.DuckDBPyConnection, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A single space before anything but white space always begins a word.
        space = np.zeros(len(data), bool)
        after = data[1:]
        space[:-1] = (data[:-1] == 32) & (after > 32) & (after != 0xC2) & (after != 0xE1) & (after != 0xE2) & (after != 0xE3)
        starts, ends, hashes, bounds = cut_at(data, offsets, space)
        codes, first = distinct(hashes)

        def strings(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw, at = data.tobytes(), first[new]
            return self._encode_segments(db, [raw[s:e].decode() for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])

        ids, at = self.segments.encode(hashes[first], strings)
        flat, stops = gather(ids, at, codes)
        return flat, stops[bounds]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each list of ids."""
        out: list[bytes] = []
        row, rows = 0, len(offsets) - 1
        with self._database("vocabulary") as db:
            while row < rows:
                end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + TOKENS_A_QUERY, side="right")) - 1)
                own = offsets[row:end + 1]
                tokens = pa.table({"text": np.repeat(np.arange(end - row, dtype=np.int32), np.diff(own)),
                                   "pos": np.arange(own[-1] - own[0], dtype=np.int32), "id": ids[own[0]:own[-1]]})
                db.register("tokens", tokens)
                done = db.execute(JOIN_PIECES).fetchall()
                db.unregister("tokens")
                wholes = dict(done)
                out += [wholes.get(i, "").encode("latin-1") for i in range(end - row)]
                row = end
        return out


_LOADED: dict[tuple[str, str], ByteBpe] = {}


def load(path: str, pattern: str = PATTERN) -> ByteBpe:
    """The vocabulary of a rank file, read once in each worker process."""
    if (path, pattern) not in _LOADED:
        _LOADED[path, pattern] = ByteBpe(read_ranks(path), pattern)
    return _LOADED[path, pattern]


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None, pattern: str = PATTERN) -> DataFrame:
    """Add ``token_ids``: the ids of the whole text; a null or empty text has none.

    ``ranks_path`` must be readable on every executor.  Repeated rows are encoded alike.
    """
    def run(column: pa.Array) -> list:
        ids, offsets = load(ranks_path, pattern).encode(column)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]

    return add_columns(df, text, "token_ids array<int>", run, keep)


def _digests(column: pa.Array, ranks_path: str) -> list:
    bpe = load(ranks_path)
    ids, offsets = bpe.encode(column)
    raw, at = memoryview(ids.astype("<u4").tobytes()), (4 * offsets).tolist()
    return [np.diff(offsets), [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(at, at[1:], strict=False)],
            [hashlib.sha256(text).hexdigest() for text in bpe.decode(ids, offsets)]]


def token_digests(df: DataFrame, ranks_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode every text: its number of tokens and digests of ids and decoded bytes."""
    return add_columns(df, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                       lambda column: _digests(column, ranks_path), keep)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, by the tokenizer folder in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return token_digests(read_table(spark, tables_dir, "documents"), path, keep=["doc_id"])
