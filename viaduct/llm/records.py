"""Token-id output as length-delimited binary records with a separate offset index.

Documents are range-partitioned and sorted by id, so file after file holds them in ascending order.
Each file is a run of records; each record is framed as

    length of the payload   8 bytes
    masked checksum of it   4 bytes
    payload                 document id (8 bytes), then the token ids (2 or 4 bytes each)
    masked checksum of it   4 bytes

all little-endian. A checksum is CRC-32, masked (rotated right by 15 bits, plus a constant) so that
a payload that itself holds checksums stays protected. Ids take 2 bytes where the vocabulary has at
most 65,536 entries. The index file beside it has, per record, document id, byte offset and first
token's number in the file, so a reader can fetch records in any order.

Defined results: a NULL or empty text is the closing id alone; repeated document ids are separate
records side by side; an empty table gives no files. Files of failed or repeated task attempts are
never read, because only the files that finished tasks report are listed in the manifest.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viaduct.llm.chunks import ChunkMemo
from viaduct.llm.files import read_small_file, scratch_folder

MASK_DELTA = 0xA282EAD8
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("token", "<i8")])
MANIFEST = "part int, path string, width int, n_docs long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record: length, its checksum, payload, its checksum."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(data: memoryview | bytes, at: int) -> tuple[bytes, int]:
    """The payload of the record at byte ``at`` and where the next one starts; raises if it is damaged."""
    length = bytes(data[at : at + 8])
    if len(length) < 8 or struct.unpack("<I", data[at + 8 : at + 12])[0] != masked_crc(length):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + struct.unpack("<Q", length)[0]
    payload = bytes(data[at + 12 : end])
    if len(data) < end + 4 or struct.unpack("<I", data[end : end + 4])[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {at}")
    return payload, end + 4


#: Chunks that a worker remembers: about 150 MB. The library takes most of the time, and only for new ones.
REMEMBERED = 600_000


class TextEncoder:
    """Whole texts to ids with the ``tokenizers`` library, each distinct chunk encoded once."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
        self.memo = ChunkMemo(self._encode_chunks, REMEMBERED)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        kind = "H" if self.width == 2 else "I"
        return [array(kind, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return self.memo.encode_texts(texts)


@lru_cache(maxsize=2)
def _encoder_for(definition: bytes) -> TextEncoder:
    return TextEncoder(definition)


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_records(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes ``docs`` and writes record and index files; returns the manifest, one row per file.

    ``folder`` must be on storage that all executors share; by default it is a new folder under the
    cluster's checkpoint folder. ``end_id`` closes each document.
    """
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "records")
    definition = spark.sparkContext.broadcast(read_small_file(spark, tokenizer_path))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        encoder, part = _encoder_for(definition.value), TaskContext.get().partitionId()
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        end, index, at, tokens = np.array([end_id], f"<u{encoder.width}").tobytes(), [], 0, 0
        with store.open_output_stream(f"{root}/{name}.rec") as out:
            while first is not None:
                for i, code in zip(first.column(0).to_pylist(), encoder.encode(first.column(1).to_pylist()), strict=True):
                    record = frame(struct.pack("<q", i) + code + end)
                    index.append((i, at, tokens))
                    out.write(record)
                    at += len(record)
                    tokens += len(code) // encoder.width + 1
                first = next(batches, None)
        with store.open_output_stream(f"{root}/{name}.idx") as out:
            out.write(np.array(index, INDEX).tobytes())
        row = {"part": part, "path": f"{folder}/{name}", "width": encoder.width, "n_docs": len(index), "n_tokens": tokens}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("path", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = docs.select(F.col(doc_id).cast("long"), F.col(text)).repartitionByRange(parts, F.col(doc_id)).sortWithinPartitions(doc_id)
    written = ordered.mapInArrow(write, MANIFEST).collect()  # one small row per file
    return spark.createDataFrame(sorted(written), MANIFEST)


def read_records(manifest: DataFrame) -> DataFrame:
    """The documents in the files of a manifest: doc_id, start (ids of all documents before it), ids (binary, 32-bit little-endian)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                store, root = _filesystem(f["path"])
                with store.open_input_stream(f"{root}.idx") as stream:
                    index = np.frombuffer(stream.read(), INDEX)
                with store.open_input_file(f"{root}.rec") as stream:
                    ends = [*index["offset"][1:].tolist(), stream.size()]
                    for lot in range(0, len(index), 1000):
                        rows = index[lot : lot + 1000]
                        data = stream.read_at(ends[lot + len(rows) - 1] - int(rows["offset"][0]), int(rows["offset"][0]))
                        ids, base = [], int(rows["offset"][0])
                        for i, offset in zip(rows["doc_id"].tolist(), rows["offset"].tolist(), strict=True):
                            payload, _ = unframe(data, offset - base)
                            if struct.unpack("<q", payload[:8])[0] != i:
                                raise ValueError(f"the index and the records of {f['path']} differ at document {i}")
                            ids.append(np.frombuffer(payload, f"<u{f['width']}", offset=8).astype("<u4").tobytes())
                        yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"]), pa.array(rows["token"] + f["before"]), pa.array(ids, pa.binary())], schema=schema)

    spread = files.repartition(max(1, manifest.sparkSession.sparkContext.defaultParallelism * 4), "path")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
