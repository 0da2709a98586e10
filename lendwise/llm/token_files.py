"""Token ids of documents in seekable compressed files.

A file is a row of independent Zstandard frames, one for each document, then one
frame with the documents' ids (an Arrow stream) and a seek table in a skippable
frame.  The table holds both sizes and a checksum of every frame, so a reader
finds, decompresses and verifies just the documents it wants, and any Zstandard
tool can read the file from end to end.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.storage import written
from lendwise.llm.text_arrays import text_slices
from lendwise.llm.tokens import id_memory, tokenizer_path, with_end
from lendwise.session import scratch_path
from lendwise.sources.tables import read_table

# Numbers that the seekable Zstandard format fixes.
SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def checksum(data: bytes) -> int:
    """The low 32 bits of XXH64, as the seek table wants them."""
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class FrameWriter:
    """Writes frames to a stream and, at the end, their seek table."""

    def __init__(self, stream) -> None:
        import zstandard

        self.stream, self.entries = stream, []
        self.pack = zstandard.ZstdCompressor(level=1).compress

    def add(self, data: bytes) -> None:
        packed = self.pack(data)
        self.stream.write(packed)
        self.entries.append((len(packed), len(data), checksum(data)))

    def close(self) -> None:
        table = np.array(self.entries, dtype=ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), WITH_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.stream.close()


class FrameReader:
    """Reads single frames of a seekable file and verifies each."""

    def __init__(self, file) -> None:
        import zstandard

        self.file, self.unpack = file, zstandard.ZstdDecompressor().decompress
        end = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable Zstandard file")
        self.entries = np.frombuffer(file.read_at(count * ENTRY.itemsize, end - 9 - count * ENTRY.itemsize), dtype=ENTRY)
        self.starts = np.append(0, np.cumsum(self.entries["packed"], dtype=np.int64))

    def frame(self, i: int) -> bytes:
        _, size, want = self.entries[i].tolist()
        packed = self.file.read_at(int(self.entries["packed"][i]), int(self.starts[i]))
        data = self.unpack(packed, max_output_size=size) if size else b""
        if len(data) != size or checksum(data) != want:
            raise ValueError(f"frame {i} is damaged")
        return data

    def keys(self) -> pa.Array:
        """The ids of the file's documents, in the order of their frames."""
        return pa.ipc.open_stream(self.frame(len(self.entries) - 1)).read_all().column(0).combine_chunks()


def file_system(folder: str):
    """The file system of a folder (``file:``, ``hdfs:``, ``s3:`` or a plain path) and the path inside it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids as unsigned 32-bit numbers in ascending key order.

    Returns one row for each file: ``part`` (the files' order), ``file``,
    ``documents`` and ``ids``.  A task writes under a name of its own, and only
    finished tasks get a row, so repeated or lost tasks leave no file that
    counts.  A null text is empty (just the end id); null keys come first, and
    repeated keys are ordered by text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, writer, keys, total = id_memory(tokenizer), None, [], 0
        store, at = file_system(folder)
        name = f"{uuid.uuid4().hex}.zst"
        for batch in batches:
            if writer is None:
                store.create_dir(at, recursive=True)
                writer = FrameWriter(store.open_output_stream(f"{at}/{name}", compression=None))
            keys.append(batch.column(0))
            for _, _, data, offsets in text_slices(batch.column(1)):
                ids, bounds = with_end(*memory.of(data, offsets), end_id)
                raw, total = ids.tobytes(), total + len(ids)
                for a, b in zip((4 * bounds[:-1]).tolist(), (4 * bounds[1:]).tolist()):
                    writer.add(raw[a:b])
        if writer is not None:
            table = pa.table({"key": pa.chunked_array(keys)})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            writer.add(sink.getvalue().to_pybytes())
            writer.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "file": [name], "documents": [len(table)], "ids": [total]}
            )

    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    return written(ordered.mapInArrow(run, "part bigint, file string, documents bigint, ids bigint"), "token-file-list")


def read_token_files(files: DataFrame, folder: str, key_type: str = "bigint", key: str = "doc_id") -> DataFrame:
    """Read the documents of the listed files back: key, ``start`` (ids of all documents before it), ``n_tokens`` and the CRC-32 of its ids."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    listed = files.select("file", "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{at}/{row['file']}") as file:
                    reader = FrameReader(file)
                    keys = reader.keys()
                    counts = reader.entries["size"][:-1].astype(np.int64) // 4
                    sums = [zlib.crc32(reader.frame(i)) for i in range(len(keys))]
                starts = row["start"] + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["key", "start", "n_tokens", "ids_crc32"],
                )

    tasks = max(1, files.count())
    read = listed.repartition(tasks).mapInArrow(run, f"key {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint")
    return read.withColumnRenamed("key", key)


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "token-files")
    files = write_token_files(docs, folder, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(files, folder, docs.schema["doc_id"].dataType.simpleString())
