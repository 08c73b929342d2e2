"""The jobs table, stored as append-only Parquet datasets in one folder.

A listing's five fields never change once inserted, and a posting only ever replaces
the previous posting of its key. So the table is kept as

* ``listings``: one row per fingerprint, appended by ingest after an anti-join on the
  key, so a replayed batch finds its keys and adds nothing;
* ``postings``: posting versions ``(FingerPrint, Posting, PostingFingerPrint,
  has_posting)`` with a rank, appended by enrichment; the version with the highest
  rank (the enrichment run, then the request's offset and partition, then the page's
  fetch time and number) is the current one.

The table as users see it is ``listings`` left-joined to the current posting of each key.

Many small appends leave many small files and replaced postings. :meth:`JobsTable.compact`
writes the current rows to a new *version* of both datasets, laid out by key so that small
batches read few files, and then switches readers to it in one step:

* ``versions/<n>/``: the two datasets of version ``n``;
* ``current/<n>``: a file that appears when version ``n`` is complete; the highest counts;
* ``appends/<k>``: a file that appears when append ``k`` of listings is complete. Every
  listing keeps the number of its append in all versions, so streams of new listings go on
  where they were after a compaction.

Writers append new files and never rewrite old ones, so a batch that fails leaves no
partial rows behind and readers never see a file vanish. One writer per dataset at a
time is assumed, and none during a compaction.
"""

from __future__ import annotations

import math
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.errors import AnalysisException

from gleaner.schemas import (JOBS_COLUMNS, JOBS_SCHEMA, LISTING_COLUMNS, LISTINGS_SCHEMA,
                             POSTINGS_SCHEMA)
from gleaner.sources import files
from gleaner.sources.shelves import Shelves

VERSIONS, CURRENT, APPENDS = "versions", "current", "appends"
# A file of a compacted table holds about so many bytes of text, before compression.
FILE_BYTES = 512 << 20

# Rank of postings that were in a table before any request updated it.
SEED_RANK = {"rank_run": -1, "rank_offset": -1, "rank_partition": -1, "rank_fetched_us": -1,
             "rank_fetch_id": -1}
RANK = list(SEED_RANK)


class NotAJobsTable(Exception):
    """The path exists but does not hold a jobs table."""


class JobsTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: set[int] = set()  # versions that this object made

    # Opening and creating -------------------------------------------------

    @classmethod
    def open_or_create(cls, spark: SparkSession, path: str) -> "JobsTable":
        """Open the table at ``path``, creating an empty one when the path is absent.

        Raises :class:`NotAJobsTable`, writing nothing, when the path exists but
        holds something else or a table with other columns.
        """
        table = cls(spark, path)
        if not files.exists(spark, path):
            table._create(spark.createDataFrame([], JOBS_SCHEMA))
        else:
            table.check()
        return table

    @classmethod
    def create_from(cls, spark: SparkSession, path: str, jobs: DataFrame) -> "JobsTable":
        """A new table at ``path`` holding the rows of an existing 7-column jobs table.

        Fails, writing nothing, when the path exists.
        """
        if files.exists(spark, path):
            raise FileExistsError(path)
        table = cls(spark, path)
        table._create(jobs)
        return table

    def _create(self, jobs: DataFrame) -> None:
        files.make_folder(self.spark, os.path.join(self.path, VERSIONS))
        self._write_rows(jobs, 0)
        self._switch_to(0)

    def _switch_to(self, version: int) -> None:
        files.put(self.spark, os.path.join(self.path, CURRENT, str(version)), str(version))
        self._written.add(version)

    def check(self) -> None:
        """Raise :class:`NotAJobsTable` unless both datasets exist with the right columns."""
        if not is_jobs_table(self.spark, self.path):
            raise NotAJobsTable(f"{self.path} holds no jobs table")
        for dataset in self._datasets():
            if dataset.is_empty():
                continue
            try:
                found = self.spark.read.parquet(dataset.path).drop("shelf").schema
            except Exception as exc:
                raise NotAJobsTable(f"{dataset.path} is not readable as a table: {exc}") from exc
            if [(f.name, f.dataType) for f in found] != [(f.name, f.dataType) for f in dataset.schema]:
                raise NotAJobsTable(f"{dataset.path} has columns {found.simpleString()}")

    def _datasets(self, version: int | None = None) -> tuple[Shelves, Shelves]:
        """Listings and postings of one version, by default of the current one."""
        if version is None:
            version = files.numbers(self.spark, os.path.join(self.path, CURRENT))[-1]
        folder = self._folder(version)
        return (Shelves(self.spark, os.path.join(folder, "listings"), LISTINGS_SCHEMA, "FingerPrint"),
                Shelves(self.spark, os.path.join(folder, "postings"), POSTINGS_SCHEMA, "FingerPrint"))

    # Reading --------------------------------------------------------------

    def listings(self) -> DataFrame:
        return self._datasets()[0].read().select(*LISTING_COLUMNS)

    def postings(self) -> DataFrame:
        return self._datasets()[1].read()

    def current_postings(self) -> DataFrame:
        """The current posting per key: ``FingerPrint, Posting, PostingFingerPrint``."""
        return current_versions(self.postings()).select("FingerPrint", "Posting", "PostingFingerPrint")

    def next_run(self) -> int:
        """The number of a new enrichment run: one above all runs that stored postings."""
        last = self.postings().agg(F.max("rank_run")).first()[0]
        return max(0, -1 if last is None else last) + 1

    def keys_with_posting(self, keys: DataFrame | None = None) -> DataFrame:
        """Keys whose current posting is non-null, optionally only among ``keys``.

        Only narrow columns are aggregated: the posting itself is reduced to a flag
        before the shuffle, and the versions are first cut down to ``keys``.
        """
        if keys is None:
            versions = self.postings()
        else:
            versions = self._datasets()[1].near(keys).join(
                keys.select("FingerPrint").distinct(), "FingerPrint", "left_semi")
        current = (versions.groupBy("FingerPrint")
                   .agg(F.max(F.struct(*RANK, "has_posting"))
                        .alias("_v")))
        return current.filter(F.col("_v.has_posting")).select("FingerPrint")

    def read(self) -> DataFrame:
        """The jobs table: every listing with its current posting, or nulls."""
        listings, postings = self._datasets()
        current = current_versions(postings.read()).select("FingerPrint", "Posting", "PostingFingerPrint")
        return listings.read().join(current, "FingerPrint", "left").select(*JOBS_COLUMNS)

    def appends_stream(self) -> DataFrame:
        """The numbers of the appends of listings as a stream of column ``append``: those
        complete now first, later ones as they complete."""
        return (self.spark.readStream.text(os.path.join(self.path, APPENDS))
                .select(F.col("value").cast("bigint").alias("append")))

    def appended(self, appends: DataFrame) -> DataFrame:
        """The listings of the given appends (column ``append``)."""
        appends = appends.select("append").distinct()
        first = appends.agg(F.min("append")).first()[0]
        rows = self._datasets()[0].read()
        if first is None:
            return rows.filter("false").select(*LISTING_COLUMNS)
        # The bound lets the scan skip older files; the join picks the appends.
        return (rows.filter(F.col("append") >= first).join(appends, "append", "left_semi")
                .select(*LISTING_COLUMNS))

    # Writing --------------------------------------------------------------

    def _append_listings(self, listings: DataFrame, version: int | None = None) -> None:
        numbers = files.numbers(self.spark, os.path.join(self.path, APPENDS))
        number = numbers[-1] + 1 if numbers else 0
        self._datasets(version)[0].append(listings.withColumn("append", F.lit(number)))
        files.put(self.spark, os.path.join(self.path, APPENDS, str(number)), str(number))

    def insert_new(self, candidates: DataFrame) -> None:
        """Insert the candidates (one per key) whose key the table lacks, as pending.

        Only the files that may hold one of the keys are read.
        """
        known = self._datasets()[0].near(candidates).select("FingerPrint")
        self._append_listings(candidates.join(known, "FingerPrint", "left_anti"))

    def append_postings(self, updates: DataFrame, keys: DataFrame | None = None) -> None:
        """Append posting versions for keys the table holds; other keys are dropped.

        ``updates`` has ``FingerPrint, Posting, PostingFingerPrint`` and the columns of ``RANK``.
        ``keys`` holds their keys, if they are at hand without making the postings; only the
        files that may hold one of them are then read.
        """
        listings = self._datasets()[0]
        known = listings.read() if keys is None else listings.near(keys)
        self.append_known_postings(updates.join(known.select("FingerPrint"), "FingerPrint", "left_semi"))

    def append_known_postings(self, updates: DataFrame) -> None:
        """Append posting versions whose keys were all found in the table already."""
        self._datasets()[1].append(updates.withColumn("has_posting", F.col("Posting").isNotNull()))

    def import_rows(self, jobs: DataFrame) -> None:
        """Load the rows of an existing jobs table (7 columns) into this table as they are."""
        self._write_rows(jobs)

    def _write_rows(self, jobs: DataFrame, version: int | None = None) -> None:
        rows = jobs.select(*JOBS_COLUMNS)
        self._append_listings(rows, version)
        seeded = rows.filter(F.col("Posting").isNotNull() | F.col("PostingFingerPrint").isNotNull())
        self._datasets(version)[1].append(seeded.select(
            "FingerPrint", "Posting", "PostingFingerPrint", *[F.lit(x).alias(c) for c, x in SEED_RANK.items()],
            F.col("Posting").isNotNull().alias("has_posting")))

    # Compacting -----------------------------------------------------------

    def compact(self, file_bytes: int = FILE_BYTES) -> int:
        """Write the table anew without replaced postings, and switch readers to it; its version.

        The number of files follows from the text that the table holds now, about one for each
        ``file_bytes``, however it was written before. Readers see the old version until the new one is complete, also when
        the run breaks off; the next compaction then starts over in a folder of its own. Frames
        made before go on reading the old version, which stays until :meth:`remove_superseded`.

        Fails, changing nothing, when the table is written to meanwhile.
        """
        old = self._datasets()
        before = [dataset.appended_files() for dataset in old]
        version = max(files.numbers(self.spark, os.path.join(self.path, VERSIONS))) + 1
        rows = [old[0].read(), current_versions(old[1].read())]
        for target, content in zip(self._datasets(version), rows):
            target.lay_out(content, max(1, math.ceil(text_bytes(content) / file_bytes)))
        if before != [dataset.appended_files() for dataset in old]:
            raise RuntimeError(f"{self.path} was written to while it was compacted")
        self._switch_to(version)
        return version

    def superseded(self) -> list[str]:
        """The folders of older versions, and of compactions that broke off."""
        return [self._folder(n) for n in self._older()]

    def remove_superseded(self) -> None:
        """Free the storage of the older versions that this object wrote itself; nobody may read
        them any more. Those of earlier runs are left to whoever looks after the storage."""
        for version in self._older():
            if version in self._written:
                files.remove_folder(self.spark, self._folder(version))

    def _older(self) -> list[int]:
        current = files.numbers(self.spark, os.path.join(self.path, CURRENT))[-1]
        return [n for n in files.numbers(self.spark, os.path.join(self.path, VERSIONS)) if n != current]

    def _folder(self, version: int) -> str:
        return os.path.join(self.path, VERSIONS, str(version))


def current_versions(postings: DataFrame) -> DataFrame:
    """The highest-ranked posting version per key, with its rank.

    The version is chosen on narrow columns and its text joined in afterwards;
    versions of equal rank hold one request's page, and any of them will do.
    """
    rank = F.struct(*RANK, "PostingFingerPrint")
    best = postings.groupBy("FingerPrint").agg(F.max(rank).alias("_best"))
    return (postings.withColumn("_rank", rank).join(best, "FingerPrint")
            .filter(F.col("_rank").eqNullSafe(F.col("_best"))).drop("_rank", "_best")
            .dropDuplicates(["FingerPrint"]))


def text_bytes(rows: DataFrame) -> int:
    """The bytes of all string columns."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in rows.schema if f.dataType == StringType()]
    return rows.agg(F.sum(reduce(Column.__add__, texts).cast("bigint"))).first()[0] or 0


def is_jobs_table(spark: SparkSession, path: str) -> bool:
    return files.is_dir(spark, path) and {VERSIONS, CURRENT, APPENDS} <= set(files.child_names(spark, path))


def create_jobs_table(spark: SparkSession, path: str) -> DataFrame:
    """Open the jobs table at ``path`` (creating an empty one when absent) and read it.

    A plain Parquet table with the seven columns is returned unchanged. Fails, writing
    nothing, when the path holds something that is not a jobs table.
    """
    if files.exists(spark, path) and not is_jobs_table(spark, path):
        try:
            plain = spark.read.parquet(path)
        except AnalysisException as exc:
            raise NotAJobsTable(f"{path} holds no jobs table") from exc
        if [(f.name, f.dataType) for f in plain.schema] != [(f.name, f.dataType) for f in JOBS_SCHEMA]:
            raise NotAJobsTable(f"{path} has columns {plain.schema.simpleString()}")
        return plain
    table = JobsTable.open_or_create(spark, path)
    return table.read().select(
        *[F.col(f.name) for f in JOBS_SCHEMA.fields])
