"""Vectorised word splitting and hashing over Arrow string columns.

A column's UTF-8 bytes are split into words by a table that says which byte values
belong to words, and every word gets a 64-bit hash, all without a Python loop over
words.  Letters A-Z count as a-z.  Runs of consecutive words are hashed the same way,
so any window length costs a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

U64 = np.uint64
#: Texts are handled in pieces of about this many bytes (a longer text is one piece).
PIECE_BYTES = 1 << 21
PIECE_ROWS = 1 << 15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that every bit depends on every other."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def _word_bytes(excluded: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(excluded)] = False
    return table


#: Words end only at ASCII white space.
SPACED = _word_bytes(b" \t\n\v\f\r")
#: Words are ASCII letters and digits and everything beyond ASCII.
ALNUM = _word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))

_EXACT = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_VALUES = _EXACT.copy()
_VALUES[65:91] = _VALUES[97:123]

_BASES = {"byte": 0xD1342543DE82EF95, "word": 0xAEF17502108EF2D9}
_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base modulo 2**64 and of its inverse."""
    held = _POWERS.get(kind)
    if held is None or len(held[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        both = []
        for base in (_BASES[kind], pow(_BASES[kind], -1, 1 << 64)):
            steps = np.full(size, base, U64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        held = (both[0], both[1])
        if size <= 4 * PIECE_BYTES:  # a very long text's powers are not kept
            _POWERS[kind] = held
    return held[0][:n], held[1][:n]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: str) -> np.ndarray:
    """A hash of ``values[start:end]`` for every span."""
    power, inverse = _powers(kind, len(values) + 1)
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * power[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(U64))


@dataclass
class Words:
    """Words of several texts: ``bounds[i]:bounds[i+1]`` are the words of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        last = np.repeat(self.bounds[1:], self.counts) - size
        first = np.flatnonzero(np.arange(len(self.starts)) <= last)
        return first, _spans(self.hashes, first, first + size, "word")

    def whole(self) -> np.ndarray:
        """One hash for each text's whole word sequence."""
        return _spans(self.hashes, self.bounds[:-1], self.bounds[1:], "word")

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of every ``size``-word run; a shorter text is one run."""
        first, hashes = self.windows(size)
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        texts = np.searchsorted(self.bounds, first, side="right") - 1
        return np.concatenate([texts, short]), np.concatenate([hashes, self.whole()[short]])

    def word(self, i: int) -> bytes:
        """Word ``i`` in lower case, as UTF-8."""
        return self.data[self.starts[i]:self.ends[i]].tobytes().lower()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into row ranges of about ``size`` bytes: (first row, end row, bytes, offsets)."""
    data, at = text_buffer(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        end = min(max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1), row + PIECE_ROWS)
        yield row, end, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of the texts that ``offsets`` cuts out of ``data``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edge = offsets[1:-1]  # a word never runs on into the next text
    edge = edge[inside[edge] & inside[edge + 1]]
    begins[edge] = stops[edge] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, _spans(_VALUES[data], starts, ends, "byte"), np.searchsorted(starts, offsets))


def each_piece(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """Words of a column, piece by piece: (first row, end row, words)."""
    for row, end, data, offsets in pieces(column):
        yield row, end, split_words(data, offsets, word_bytes)


def hash_beginnings(words: Words, size: int) -> np.ndarray:
    """A hash of the first ``size`` bytes of every word."""
    return _spans(_VALUES[words.data], words.starts, np.minimum(words.ends, words.starts + size), "byte")


def hash_strings(strings: list[bytes]) -> np.ndarray:
    """Hashes that tell apart upper and lower case."""
    ends = np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)))
    return _spans(_EXACT[np.frombuffer(b"".join(strings), np.uint8)], np.concatenate([[0], ends[:-1]]).astype(np.int64), ends, "byte")


def cut_at(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts wherever ``begins`` is true: starts, ends, case-sensitive hashes, bounds by text."""
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return starts, ends, _spans(_EXACT[data], starts, ends, "byte"), np.searchsorted(starts, offsets)


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, wherever the session was started.

    A cluster job is usually submitted with the package in ``--py-files``; this does the
    same for sessions that were started without it.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_lodestar_shipped", False):
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="lodestar-code-"), "lodestar_code.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    sc._lodestar_shipped = True
