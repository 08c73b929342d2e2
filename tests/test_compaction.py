"""Compacting the jobs table: same rows, fewer files, one-step switch, streams that go on."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff
from gleaner.plans import ingest
from gleaner.sources import jobs_table
from gleaner.sources.jobs_table import JobsTable
from gleaner.sources.shelves import Shelves
from gleaner.sources.tables import read_table
from gleaner.sources.topic import read_topic
from gleaner.streaming import jobs as streams


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(a, b):
    return diff(a, b) == ([], [])


def data_files(folder):
    return [os.path.join(d, n) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")]


def in_runs(messages, runs, work):
    """The messages in ascending offset order, in so many parts."""
    top = messages.agg(F.max("offset")).first()[0] + 1
    for i in range(runs):
        work(messages.filter((F.col("offset") >= top * i // runs) & (F.col("offset") < top * (i + 1) // runs)))


@pytest.fixture(scope="module")
def written(spark, odd, tmp_path_factory):
    """The folder of a table that several small runs have written."""
    table = ingest.seeded_table(spark, read_table(spark, odd, "jobs"), str(tmp_path_factory.mktemp("table") / "jobs"))
    in_runs(read_table(spark, odd, "listing_messages"), 3, lambda part: streams.ingest_batch(part, table, None))
    pages = read_table(spark, odd, "posting_pages")
    in_runs(read_table(spark, odd, "posting_requests"), 3, lambda part: streams.enrich_batch(part, table, pages, None))
    return table.path


@pytest.fixture
def fragmented(spark, written, tmp_path):
    return JobsTable(spark, shutil.copytree(written, str(tmp_path / "jobs")))


def test_rows_stay_and_files_follow_the_data(spark, fragmented):
    table = fragmented
    before, files_before = rows(table.read()), len(data_files(table.path))
    version = table.compact()
    assert same(before, rows(table.read()))
    compacted = data_files(os.path.join(table.path, "versions", str(version)))
    assert len(compacted) == 2 < files_before / 3
    postings = table.postings()
    assert postings.count() == postings.select("FingerPrint").distinct().count()
    # Again, over more and smaller files: the rows stay the same.
    version = table.compact(file_bytes=100_000)
    assert same(before, rows(table.read()))
    assert len(data_files(os.path.join(table.path, "versions", str(version), "listings"))) > 1


def test_old_versions_are_removed_only_by_the_one_who_wrote_them(spark, fragmented):
    table = fragmented
    before = rows(table.read())
    table.compact()
    table.compact()
    table.remove_superseded()
    left = table.superseded()
    assert [os.path.basename(x) for x in left] == ["0"] and os.path.exists(left[0])
    assert same(before, rows(table.read()))


def test_a_compaction_that_breaks_off_changes_nothing(spark, fragmented, monkeypatch):
    table = fragmented
    before = rows(table.read())

    def fail_on_postings(self, content, count, own=Shelves.lay_out):
        own(self, content, count)
        if self.path.endswith("postings"):
            raise OSError("broken off on purpose")

    with monkeypatch.context() as patched:
        patched.setattr(Shelves, "lay_out", fail_on_postings)
        with pytest.raises(OSError):
            table.compact()
    assert same(before, rows(JobsTable(spark, table.path).read()))
    table.compact()
    assert same(before, rows(table.read()))


def test_a_write_during_a_compaction_is_not_lost(spark, fragmented, odd, monkeypatch):
    table = fragmented
    listing = spark.createDataFrame([("t", "c", "l", "u", "made-up key")], jobs_table.LISTING_COLUMNS)

    def insert_meanwhile(self, content, count, own=Shelves.lay_out):
        own(self, content, count)
        if self.path.endswith("postings"):
            table.insert_new(listing)

    monkeypatch.setattr(Shelves, "lay_out", insert_meanwhile)
    with pytest.raises(RuntimeError):
        table.compact()
    assert table.read().filter("FingerPrint = 'made-up key'").count() == 1


def test_an_empty_table_can_be_compacted_and_opened(spark, tmp_path):
    path = str(tmp_path / "jobs")
    JobsTable.open_or_create(spark, path).compact()
    table = JobsTable.open_or_create(spark, path)
    assert table.read().count() == 0
    table.insert_new(spark.createDataFrame([("t", "c", "l", "u", "made-up key")], jobs_table.LISTING_COLUMNS))
    assert table.read().count() == 1


def test_runs_go_on_after_a_compaction(spark, odd, tmp_path):
    jobs, messages = (read_table(spark, odd, x) for x in ("jobs", "listing_messages"))
    requests, pages = (read_table(spark, odd, x) for x in ("posting_requests", "posting_pages"))
    plain = ingest.seeded_table(spark, jobs, str(tmp_path / "plain"))
    table = ingest.seeded_table(spark, jobs, str(tmp_path / "jobs"))
    topic, checkpoint = str(tmp_path / "requests"), str(tmp_path / "checkpoint")
    half = messages.agg(F.max("offset")).first()[0] // 2
    for own in (plain, table):
        streams.ingest_batch(messages.filter(F.col("offset") < half), own, None)
    streams.dispatch_stream(spark, table, topic, checkpoint)
    requested = read_topic(spark, topic).count()
    table.compact(file_bytes=50_000)
    streams.dispatch_stream(spark, table, topic, checkpoint)
    assert read_topic(spark, topic).count() == requested
    for own in (plain, table):
        streams.ingest_batch(messages, own, None)
        streams.enrich_batch(requests, own, pages, None)
    streams.dispatch_stream(spark, table, topic, checkpoint)
    keys = read_topic(spark, topic).select("key")
    assert keys.count() == keys.distinct().count() > requested
    assert same(rows(plain.read()), rows(table.read()))


def test_a_small_batch_reads_few_files(spark, sf001, tmp_path):
    table = ingest.seeded_table(spark, read_table(spark, sf001, "jobs"), str(tmp_path / "jobs"))
    table.compact(file_bytes=10_000)
    listings = table._datasets()[0]
    stored = len(listings.read().inputFiles())
    few = table.listings().limit(2)
    near = listings.near(few)
    assert stored > 8 and near.count() < table.listings().count() / 2
    assert near.join(few, "FingerPrint", "left_semi").count() == 2
