"""Tokenised documents in a framed binary format that training jobs read at random.

A data file is a sequence of records. Each is framed like this, little-endian:

    8 bytes   length of the data
    4 bytes   masked checksum of those 8 bytes
    data      8 bytes doc_id, then the ids as unsigned 16- or 32-bit numbers
    4 bytes   masked checksum of the data

A masked checksum is the CRC-32 rotated right by 15 bits plus 0xA282EAD8, so that
checksums of data that holds checksums stay strong. Beside each ``part-N.records``
lies ``part-N.index``: the offset of each record as unsigned 64-bit numbers, for
shuffled reads. Documents lie in rising ``doc_id`` order over the files in order.
"""

from __future__ import annotations

import struct
import uuid
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.text import as_bytes, id_and_text, slices
from gleaner.llm.word_tokens import WordEncoder, tokenizer_file
from gleaner.session import ship_package

END_ID = 1
NO_ID = -(1 << 63)  # stands for a null doc_id in a record
_BUFFER = 4 << 20


def masked_crc(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def read_record(stream) -> bytes | None:
    """The next record's data, or None at the end; a damaged record is a ValueError."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    data = stream.read(size + 4)
    if len(data) < size + 4 or struct.unpack("<I", data[size:])[0] != masked_crc(data[:size]):
        raise ValueError("damaged record data")
    return data[:size]


def open_storage(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a local path or URI (file, hdfs, s3, gs) and the path in it."""
    scheme, found, rest = path.partition(":/")
    if not found:
        return pafs.LocalFileSystem(), path
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + ":/" + rest)


def write_records(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID,
                  id_bytes: int = 2) -> DataFrame:
    """Write every document's ids, ended by ``end_id``, to ``folder``; one row per file.

    The rows hold ``file`` (its number; files are in ``doc_id`` order), ``name``,
    ``records`` and ``tokens``. ``id_bytes`` is 2 for vocabularies of up to 65,536
    ids, or 4. A null or empty text is its end id alone; a null ``doc_id`` comes first.
    A task writes under a name of its own and the rows name the files of the tasks
    that succeeded, so tasks that run twice leave no record twice.
    """
    ship_package(docs.sparkSession)
    path = tokenizer_file(tokenizer, "word_bpe_49k.json")
    kind = {2: "<u2", 4: "<u4"}[id_bytes]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        number, encoder = TaskContext.get().partitionId(), WordEncoder(path)
        storage, root = open_storage(folder)
        name = f"part-{number:06d}-{uuid.uuid4().hex[:8]}"
        storage.create_dir(root, recursive=True)
        offsets, at, tokens, waiting = [], 0, 0, bytearray()
        with storage.open_output_stream(f"{root}/{name}.records") as out:
            for part in slices(batches):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), as_bytes(part)):
                    ids = np.frombuffer(encoder.encode(text) + end, "<u4")
                    record = frame(struct.pack("<q", NO_ID if doc_id is None else doc_id)
                                   + ids.astype(kind).tobytes())
                    offsets.append(at)
                    at += len(record)
                    tokens += len(ids)
                    waiting += record
                    if len(waiting) > _BUFFER:
                        out.write(bytes(waiting))
                        waiting.clear()
            out.write(bytes(waiting))
        with storage.open_output_stream(f"{root}/{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"file": pa.array([number], pa.int64()), "name": [name],
                                          "records": pa.array([len(offsets)], pa.int64()),
                                          "tokens": pa.array([tokens], pa.int64())})

    return (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(run, "file bigint, name string, records bigint, tokens bigint"))


def read_records(spark: SparkSession, folder: str, files: DataFrame, id_bytes: int = 2) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of each record, read from the files.

    ``files`` holds what ``write_records`` returned. ``start`` counts the ids of all
    records before; ``ids_crc32`` is the checksum of the ids as 32-bit numbers.
    """
    ship_package(spark)
    kind = {2: "<u2", 4: "<u4"}[id_bytes]
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def run(batches):
        storage, root = open_storage(folder)
        for batch in batches:
            for x in batch.to_pylist():
                start, rows = x["before"], []
                with storage.open_input_stream(f"{root}/{x['name']}.records", buffer_size=_BUFFER) as stream:
                    while (data := read_record(stream)) is not None:
                        ids = np.frombuffer(data, kind, offset=8).astype("<u4")
                        doc_id = struct.unpack("<q", data[:8])[0]
                        rows.append((None if doc_id == NO_ID else doc_id, start, len(ids), crc32(ids)))
                        start += len(ids)
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in zip(*rows[at:at + 10_000])], schema=schema)

    # One small row per file: the running sum is over files, not documents.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", "name", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    rows = placed.collect()
    return (spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), placed.schema)
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def read_at(folder: str, name: str, positions: list[int], id_bytes: int = 2) -> list[tuple[int | None, np.ndarray]]:
    """The records at ``positions`` of one file, by its index: (doc_id, ids) each."""
    storage, root = open_storage(folder)
    with storage.open_input_stream(f"{root}/{name}.index") as stream:
        offsets = np.frombuffer(stream.read(), "<u8")
    found = []
    with storage.open_input_file(f"{root}/{name}.records") as data:
        for i in positions:
            data.seek(int(offsets[i]))
            record = read_record(data)
            doc_id = struct.unpack("<q", record[:8])[0]
            found.append((None if doc_id == NO_ID else doc_id,
                          np.frombuffer(record, {2: "<u2", 4: "<u4"}[id_bytes], offset=8)))
    return found
