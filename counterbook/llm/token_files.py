"""Token ids in seekable zstandard files.

A file holds one independent zstandard frame per document with its ids as
little-endian unsigned 32-bit integers, then a skippable frame with the documents'
ids, and at the end the seek table of the public "zstd seekable format": sizes and a
checksum of every frame. A reader finds a document in the tables and decompresses
nothing else. Any zstandard tool can also decompress the file as a whole.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterbook.llm.common import small_batches, stored, texts
from counterbook.llm.wordtable import token_ids
from counterbook.session import default_partitions, run_dir

# Numbers of the seekable format: kinds of skippable frames, the closing mark, and the
# descriptor's bit that says that entries carry checksums.
IDS_FRAME, SEEK_FRAME, SEEKABLE, CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_TAIL = 9
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def write_file(path: str, documents: Iterable[tuple[int | None, bytes]], level: int = 3) -> tuple[int, int]:
    """Write (document id, ids as bytes) in the given order; returns documents and ids written.

    A null document id is stored as the least 64-bit integer."""
    system, name = _open(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    compress = zstandard.ZstdCompressor(level=level).compress
    keys, entries = [], []
    with system.open_output_stream(name, compression=None) as out:
        for key, plain in documents:
            frame = compress(plain)
            out.write(frame)
            keys.append(-(1 << 63) if key is None else key)
            entries.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        ids = np.array(keys, "<i8").tobytes()
        out.write(struct.pack("<II", IDS_FRAME, len(ids)) + ids)
        table = np.array(entries, _ENTRY).tobytes()
        out.write(struct.pack("<II", SEEK_FRAME, len(table) + _TAIL) + table)
        out.write(struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE))
    return len(entries), sum(e[1] for e in entries) // 4


def read_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Document id, ids before it in the file, and its ids as bytes; only ``wanted``
    documents are read and decompressed. Raises ValueError if a frame is damaged."""
    system, name = _open(path)
    with system.open_input_file(name) as f:
        size = f.size()
        f.seek(size - _TAIL)
        n, _, mark = struct.unpack("<IBI", f.read(_TAIL))
        if mark != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        f.seek(size - _TAIL - n * _ENTRY.itemsize - 8 - 8 * n)
        keys = np.frombuffer(f.read(8 * n), "<i8").tolist()
        f.seek(size - _TAIL - n * _ENTRY.itemsize)
        table = np.frombuffer(f.read(n * _ENTRY.itemsize), _ENTRY)
        at = np.cumsum(table["packed"], dtype=np.int64) - table["packed"]
        before = (np.cumsum(table["plain"], dtype=np.int64) - table["plain"]) // 4
        decompress = zstandard.ZstdDecompressor().decompress
        for key, pos, start, (packed, _, checksum) in zip(keys, at.tolist(), before.tolist(), table.tolist()):
            if wanted is None or key in wanted:
                f.seek(pos)
                plain = decompress(f.read(packed))
                if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
                    raise ValueError(f"{path}: the frame of document {key} is damaged")
                yield None if key == -(1 << 63) else key, start, plain


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Tokenize whole documents into files in ascending ``doc_id`` order.

    Returns the manifest: ``part``, ``path``, ``documents``, ``ids`` and ``start``, the
    ids in all earlier files. Each attempt of a task writes a file of its own name and
    only files in the manifest count, so repeated tasks do no harm. Null texts are
    empty documents; rows with the same id follow each other; no rows give no files."""
    folder = folder or run_dir(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, path = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.ids.zst"

        def documents() -> Iterator[tuple[int, bytes]]:
            for batch in small_batches(batches):
                ids, counts = token_ids(tokenizer, batch.column("text").to_pylist(), end_id)
                raw, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
                for key, end, n in zip(batch.column("doc_id").to_pylist(), ends, counts.tolist()):
                    yield key, raw[end - 4 * n:end]

        n, ids = write_file(path, documents())
        if n:
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "documents": n, "ids": ids}])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    written = stored(texts(docs).repartitionByRange(default_partitions(docs.sparkSession), *order)
                     .sortWithinPartitions(*order)
                     .mapInArrow(write, "part bigint, path string, documents bigint, ids bigint"), "token-manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_tokens(manifest: DataFrame, wanted: set[int] | None = None, with_ids: bool = True) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` among the ids of all files,
    ``n_tokens``, ``ids_crc32`` of the ids' bytes and, if asked for, the ``ids``."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                for key, start, raw in read_file(row["path"], wanted):
                    found.append({"doc_id": key, "start": row["start"] + start, "n_tokens": len(raw) // 4,
                                  "ids_crc32": zlib.crc32(raw)} | ({"ids": np.frombuffer(raw, "<u4")} if with_ids else {}))
                    if len(found) == 1000:
                        yield _batch(found, with_ids)
                        found = []
                if found:
                    yield _batch(found, with_ids)

    files = manifest.select("path", "start").repartition(default_partitions(manifest.sparkSession), "path")
    return files.mapInArrow(read, schema)


def _batch(rows: list[dict], with_ids: bool) -> pa.RecordBatch:
    kinds = {k: pa.int64() for k in ("doc_id", "start", "n_tokens", "ids_crc32")} | ({"ids": pa.list_(pa.int64())} if with_ids else {})
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in kinds.items()], names=list(kinds))
