"""Whole texts in Python tasks: Arrow batches cut by bytes, and the word rule.

A word is a run of characters other than ASCII white space (space, tab to
carriage return). ``bytes.split()`` splits UTF-8 text by exactly that rule, and
``bytes.lower()`` lowers exactly A-Z, so texts are handled as bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleaner.llm.store import stored

# Text that one slice of a batch holds; a slice with one longer text holds that text alone.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, on any storage that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, so that other columns can't clash with an operator's own."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))


def quoted(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def sample_classes(rows: DataFrame, column: str, size: int, least: int) -> DataFrame:
    """About ``size`` of the rows, but of each value of ``column`` about ``least``, or all if there are fewer.

    Rows are chosen by a hash of ``doc_id``. ``rate`` is the share taken of a row's class.
    """
    rows = stored(rows, "candidates")
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    rates = counts.select(column, F.least(F.lit(1.0), F.greatest(size / total, least / F.col("n"))).alias("rate"))
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    return rows.join(F.broadcast(rates), column).filter((F.col("rate") == 1) | (place < F.col("rate")))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in pieces of at most ``max_bytes`` of ``column``."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def as_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column as UTF-8 bytes; null is the empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch from columns named in ``schema``, given as arrays or lists."""
    return pa.RecordBatch.from_arrays(
        [x if isinstance(x := columns[f.name], pa.Array) else pa.array(x, f.type) for f in schema],
        schema=schema)


def keep_rows(docs: DataFrame, keep) -> DataFrame:
    """The rows of ``docs``, with all their columns, for which ``keep(texts)`` holds.

    ``keep`` gets UTF-8 texts (null: empty) in a task and returns a truth value for each.
    """
    def run(batches):
        for part in slices(batches):
            yield part.filter(pa.array(np.asarray(keep(as_bytes(part)), bool)))

    # Spark can't hand columns with dots in their names to Python.
    plain = docs.toDF(*[c if c == "text" else f"c{i}" for i, c in enumerate(docs.columns)])
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
