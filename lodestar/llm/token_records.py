"""Token ids in checked, length-delimited binary records with a separate offset index.

Each record is ``length (uint64) | masked CRC-32 of the length (uint32) | ids | masked
CRC-32 of the ids (uint32)``, all little-endian; ids take two bytes where the vocabulary
allows.  Records lie in ascending document order in shard files.  The index, a Parquet
table beside them, names each record's file, offset and place, so that a shuffled read
can fetch any subset.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.ragged import EncodedStrings, distinct, gather, offsets_of
from lodestar.llm.words import SPACED, each_piece, ship_package
from lodestar.session import read_table, work_path

TOKENIZER = "word_bpe_49k.json"
INDEX = "file string, shard int, place bigint, offset bigint, n_tokens bigint, start_in_shard bigint"
#: Neighbouring records are fetched together up to this many bytes.
READ_BYTES = 8 << 20
_HEAD, _TAIL = struct.Struct("<QI"), struct.Struct("<I")


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that the checksum of data with its own checksum is no constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return length + _TAIL.pack(masked_crc(length)) + payload + _TAIL.pack(masked_crc(payload))


def unframe(record: bytes | memoryview) -> bytes:
    """A record's content; raises ValueError if a length or checksum is wrong."""
    length, check = _HEAD.unpack_from(record)
    payload = bytes(record[_HEAD.size:_HEAD.size + length])
    if check != masked_crc(bytes(record[:8])) or len(record) != length + 16 or _TAIL.unpack_from(record, len(record) - 4)[0] != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


class WordTokenizer:
    """A tokenizer whose words end at white space and ignore case, so that each word is encoded once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_file(path), EncodedStrings()
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        offsets = offsets_of(np.fromiter(map(len, ids), np.int64, len(ids)))
        return np.fromiter((i for word in ids for i in word), np.int32, offsets[-1]), offsets

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and each text's offset; null counts as empty."""
        found = [words for _, _, words in each_piece(column, SPACED)]
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
        hashes, begin = np.concatenate([w.hashes for w in found]), offsets_of(np.array([len(w.hashes) for w in found]))
        codes, first = distinct(hashes)

        def strings(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at, out = first[new], []
            for i, words in enumerate(found):
                own = at[(at >= begin[i]) & (at < begin[i + 1])] - begin[i]
                raw = words.data.tobytes()
                out += [raw[s:e].decode() for s, e in zip(words.starts[own].tolist(), words.ends[own].tolist(), strict=True)]
            return self._encode(out)

        ids, offsets = self.known.encode(hashes[first], strings)
        flat, ends = gather(ids, offsets, codes)
        return flat, ends[offsets_of(np.concatenate([w.counts for w in found]))]


_LOADED: dict[str, WordTokenizer] = {}


def load(path: str) -> WordTokenizer:
    """A tokenizer file, read once in each worker process."""
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def write_records(df: DataFrame, folder: str, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 2) -> None:
    """Encode all texts, end each with ``end_id``, and write records and index under ``folder``.

    Records are ordered by ``doc_id`` (null first), repeated ids by their text's hash.  Each
    task writes a shard under a name of its own attempt, and the index lists only the files
    of attempts that finished, so a retried task leaves no record twice.
    """
    ship_package(df.sparkSession)
    ordered = (df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tokenizer = TaskContext.get().partitionId(), load(tokenizer_path)
        store, root = fs.FileSystem.from_uri(folder)
        name, out, offset, place, start = f"shard-{shard:05d}-{uuid.uuid4().hex}.records", None, 0, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            ids, bounds = tokenizer.encode(batch.column(1))
            ids, bounds = ids.astype(tokenizer.id_type), bounds.tolist()
            end = np.array([end_id], tokenizer.id_type).tobytes()
            sizes = []
            for a, b in zip(bounds, bounds[1:], strict=False):
                record = frame(ids[a:b].tobytes() + end)
                sizes.append(len(record))
                out.write(record)
            tokens, at = np.diff(bounds) + 1, offsets_of(np.array(sizes))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * n), pa.array([shard] * n, pa.int32()), pa.array(np.arange(place, place + n)),
                 pa.array(offset + at[:-1]), pa.array(tokens), pa.array(start + offsets_of(tokens)[:-1])],
                names=["doc_id", "file", "shard", "place", "offset", "n_tokens", "start_in_shard"])
            offset, place, start = offset + int(at[-1]), place + n, start + int(tokens.sum())
        if out is not None:
            out.close()

    ordered.mapInArrow(write, f"doc_id bigint, {INDEX}").write.parquet(f"{folder}/index")


def _records(folder: str, files: list[str], offsets: np.ndarray, stops: np.ndarray) -> Iterator[memoryview]:
    """The named records in the order asked for, neighbours read together."""
    store, root = fs.FileSystem.from_uri(folder)
    row, opened, source = 0, None, None
    while row < len(files):
        end = row + 1
        while end < len(files) and files[end] == files[row] and offsets[end] == stops[end - 1] and stops[end] - offsets[row] <= READ_BYTES:
            end += 1
        if opened != files[row]:
            opened, source = files[row], store.open_input_file(f"{root}/{files[row]}")
        data = memoryview(source.read_at(int(stops[end - 1] - offsets[row]), int(offsets[row])))
        for i in range(row, end):
            yield data[offsets[i] - offsets[row]:stops[i] - offsets[row]]
        row = end


def read_records(spark: SparkSession, folder: str, id_type: str = "<u2") -> DataFrame:
    """Read the records back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids`` (little-endian uint32).

    Every checksum is compared; a damaged record raises an error.
    """
    ship_package(spark)
    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each shard file, so its size is bounded by the number of write tasks.
    placed = index.join(F.broadcast(totals.select("shard", before.alias("shard_start"))), "shard")
    width = np.dtype(id_type).itemsize

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column(3).to_numpy()
            stops = offsets + batch.column(4).to_numpy() * width + 16
            ids, counts, held = [], [], 0
            done = 0
            for record in _records(folder, batch.column(2).to_pylist(), offsets, stops):
                own = np.frombuffer(unframe(record), id_type).astype("<u4")
                ids.append(own.tobytes())
                counts.append(len(own))
                held += len(ids[-1])
                if held > READ_BYTES or done + len(ids) == batch.num_rows:
                    part = batch.slice(done, len(ids))
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                                                     names=["doc_id", "start", "n_tokens", "token_ids"])
                    done, ids, counts, held = done + len(ids), [], [], 0

    return (placed.select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "file", "offset", "n_tokens")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"))


def recorded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records and report from the files: place, size and checksum of each."""
    folder = work_path(spark, "token-records")
    write_records(read_table(spark, tables_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
