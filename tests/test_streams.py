"""The jobs table store and the streaming jobs that write it."""

import os
from datetime import datetime, timedelta
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff
from gleaner.functions import records as R
from gleaner.operators import merge, postings
from gleaner.operators.merge import listing_candidates
from gleaner.plans import ingest
from gleaner.schemas import JOBS_COLUMNS
from gleaner.sources.jobs_table import JobsTable, NotAJobsTable, create_jobs_table
from gleaner.sources.tables import read_table, table_path
from gleaner.schemas import JOBS_SCHEMA, MESSAGE_SCHEMA
from gleaner.sources.topic import append_to_topic, read_topic, read_topic_stream
from gleaner.streaming import jobs as streams


def rows(df):
    return [tuple(r) for r in df.select(*df.columns).collect()]


def assert_same(expected_df, actual_df):
    missing, extra = diff(rows(expected_df), rows(actual_df))
    assert not missing and not extra, (missing, extra)


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="gleaner-test-"), name)


def test_create_open_and_refuse(spark, sf001):
    path = fresh("jobs")
    empty = create_jobs_table(spark, path)
    assert empty.count() == 0 and empty.columns == JOBS_COLUMNS
    table = JobsTable(spark, path)
    table.import_rows(read_table(spark, sf001, "jobs"))
    assert_same(read_table(spark, sf001, "jobs"), create_jobs_table(spark, path))
    other = fresh("other")
    spark.range(3).write.parquet(other)
    with pytest.raises(NotAJobsTable):
        create_jobs_table(spark, other)
    assert not os.path.exists(os.path.join(other, "listings"))


def test_batch_ingest_is_idempotent_and_keeps_existing_rows(spark, odd):
    jobs = read_table(spark, odd, "jobs")
    messages = read_table(spark, odd, "listing_messages")
    table = ingest.seeded_table(spark, jobs, fresh("jobs"))
    streams.ingest_batch(messages, table, fresh("quarantine"))
    once = rows(table.read())
    streams.ingest_batch(messages, table, None)
    assert diff(once, rows(table.read())) == ([], [])
    expected = merge.merge_insert_new(jobs, merge.listing_candidates(messages))
    assert_same(expected, table.read())
    missing, _ = diff(rows(jobs), rows(table.read()))
    assert missing == []


def test_stream_ingest_resume_and_replay(spark, sf001):
    jobs = read_table(spark, sf001, "jobs")
    messages = read_table(spark, sf001, "listing_messages")
    work = fresh("work")
    arrival = os.path.join(work, "arrival")
    half = 1200
    messages.filter(F.col("offset") < half).write.parquet(arrival)
    table = ingest.seeded_table(spark, jobs, os.path.join(work, "jobs"))
    first = streams.ingest_stream(spark, read_topic_stream(spark, arrival), table,
                                  os.path.join(work, "ck"))
    assert first.rows_read == messages.filter(F.col("offset") < half).count()
    messages.filter(F.col("offset") >= half).write.mode("append").parquet(arrival)
    second = streams.ingest_stream(spark, read_topic_stream(spark, arrival), table,
                                   os.path.join(work, "ck"))
    assert second.rows_read == messages.filter(F.col("offset") >= half).count()
    again = streams.ingest_stream(spark, read_topic_stream(spark, arrival), table,
                                  os.path.join(work, "ck"))
    assert again.rows_read == 0
    expected = merge.merge_insert_new(jobs, merge.listing_candidates(messages))
    assert_same(expected, table.read())
    replay = streams.ingest_stream(spark, read_topic_stream(spark, arrival), table,
                                   os.path.join(work, "ck-replay"))
    assert replay.rows_read == messages.count()
    assert_same(expected, table.read())
    assert table.listings().count() == table.listings().select("FingerPrint").distinct().count()


def test_dispatch_requests_each_pending_job_once(spark, sf001):
    jobs = read_table(spark, sf001, "jobs")
    work = fresh("work")
    table = ingest.seeded_table(spark, jobs, os.path.join(work, "jobs"))
    topic = os.path.join(work, "requests")
    streams.dispatch_stream(spark, table, topic, os.path.join(work, "ck"))
    first = read_topic(spark, topic)
    assert_same(merge.pending_requests(jobs),
                first.selectExpr("CAST(key AS STRING) key", "CAST(value AS STRING) value"))
    streams.ingest_batch(read_table(spark, sf001, "listing_messages"), table, None)
    streams.dispatch_stream(spark, table, topic, os.path.join(work, "ck"))
    published = read_topic(spark, topic).selectExpr("CAST(key AS STRING) key",
                                                    "CAST(value AS STRING) value")
    assert published.count() == published.select("key").distinct().count()
    assert_same(merge.pending_requests(table.read()), published)
    offsets = read_topic(spark, topic).groupBy("partition", "offset").count()
    assert offsets.filter("count > 1").count() == 0


def test_enrich_stream_equals_batch_whatever_the_batches(spark, odd):
    jobs = read_table(spark, odd, "jobs")
    requests = read_table(spark, odd, "posting_requests")
    pages = read_table(spark, odd, "posting_pages")
    expected = postings.enrich_jobs(jobs, requests, pages)
    work = fresh("work")
    source = os.path.join(work, "requests")
    # Several files, taken one per micro-batch, in an order unrelated to offsets.
    for lo, hi in [(200, 300), (0, 100), (100, 200), (300, 10**9)]:
        requests.filter((F.col("offset") >= lo) & (F.col("offset") < hi)).write.mode(
            "append").parquet(source)
    table = ingest.seeded_table(spark, jobs, os.path.join(work, "jobs"))
    report = streams.enrich_stream(spark, read_topic_stream(spark, source, max_per_trigger=1),
                                   table, pages, os.path.join(work, "ck"),
                                   os.path.join(work, "failed"))
    assert report.batches >= 4
    assert_same(expected, table.read())
    failed = spark.read.parquet(os.path.join(work, "failed"))
    assert failed.count() == postings.failed_requests(requests, pages).count()


def test_topic_append_numbers_offsets(spark):
    path = fresh("topic")
    df = spark.createDataFrame([(None, "a"), (None, "b"), ("k", "c")], "key string, value string")
    append_to_topic(spark, df, path, "t")
    first = read_topic(spark, path).agg(F.max("offset")).first()[0]
    append_to_topic(spark, df, path, "t")
    msgs = read_topic(spark, path)
    assert msgs.count() == 6
    assert msgs.filter(F.col("offset") > first).count() == 3
    assert msgs.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    assert msgs.filter(F.col("key").isNull()).count() == 4


def test_stream_path_of_a_single_file_table(spark, sf001):
    path = table_path(sf001, "listing_messages")
    assert os.path.isfile(path)
    stream = read_topic_stream(spark, path)
    assert stream.isStreaming


def test_refuses_a_table_with_other_columns(spark):
    path = fresh("jobs")
    spark.range(2).write.parquet(os.path.join(path, "listings"))
    spark.range(2).write.parquet(os.path.join(path, "postings"))
    with pytest.raises(NotAJobsTable):
        create_jobs_table(spark, path)


def test_stream_ingest_from_a_published_topic(spark, sf001):
    messages = read_table(spark, sf001, "listing_messages")
    work = fresh("work")
    topic = os.path.join(work, "topic")
    values = messages.select(F.lit(None).cast("binary").alias("key"), "value")
    # Published in three appends, so the stream sees several files.
    for part in range(3):
        append_to_topic(spark, values.filter(F.col("offset") % 3 == part), topic, "job-listing")
    published = read_topic(spark, topic)
    assert published.count() == messages.count()
    table = ingest.seeded_table(spark, read_table(spark, sf001, "jobs"), os.path.join(work, "jobs"))
    report = streams.ingest_stream(spark, read_topic_stream(spark, topic, max_per_trigger=2),
                                   table, os.path.join(work, "ck"))
    assert report.rows_read == messages.count()
    expected = merge.merge_insert_new(read_table(spark, sf001, "jobs"),
                                      merge.listing_candidates(published))
    assert_same(expected, table.read())


def test_a_batch_run_twice_writes_its_side_outputs_once(spark, odd):
    messages = read_table(spark, odd, "listing_messages")
    work = fresh("work")
    table = ingest.seeded_table(spark, read_table(spark, odd, "jobs"), os.path.join(work, "jobs"))
    quarantine = os.path.join(work, "quarantine")
    marker = os.path.join(work, "ck", "quarantined", "0")
    for _ in range(2):
        streams.ingest_batch(messages, table, quarantine, marker)
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == messages.filter(
        F.col("value").isNull() | ~F.is_valid_utf8(F.col("value").cast("string"))
        | ~F.col("value").cast("string").rlike(R.LISTING_PATTERN)).count()
    assert rejected.count() == rejected.select("partition", "offset").distinct().count()


def test_rows_read_counts_more_batches_than_progress_keeps(spark):
    work = fresh("work")
    source = os.path.join(work, "rows")
    spark.range(70).repartition(7).write.parquet(source)
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        stream = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1).parquet(source)
        report = streams.drain(stream, lambda batch, number: None, os.path.join(work, "ck"))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert (report.rows_read, report.batches) == (70, 7)


def test_ordered_publishing_is_parallel_and_in_order(spark):
    path = fresh("topic")
    rows = spark.range(1000).repartition(5).selectExpr("CAST(NULL AS STRING) key", "CAST(id AS STRING) value", "id")
    append_to_topic(spark, rows, path, "t", order=[F.desc("id")])
    found = [int(r.value) for r in read_topic(spark, path).orderBy("offset").collect()]
    assert found == list(range(999, -1, -1))


def test_batches_are_capped_also_for_messages_that_arrive_later(spark, odd):
    requests = read_table(spark, odd, "posting_requests")
    source, checkpoint = os.path.join(work := fresh("work"), "requests"), os.path.join(work, "ck")
    for part in (requests.filter("offset % 2 = 0"), requests.filter("offset % 2 = 1")):
        part.write.mode("append").parquet(source)
        report = streams.drain(read_topic_stream(spark, source), lambda batch, number: None, checkpoint, most=50)
        assert report.rows_read == part.count()
        assert max(report.batch_rows) <= 50 < 4 * min(report.batch_rows[:-1])


def test_offset_ranges_hold_each_message_once(spark):
    # Made-up offsets: dense, far apart, and one offset in many topic partitions.
    offsets = [*range(40), *range(1 << 41, (1 << 41) + 35), *[7 << 50] * 25, (7 << 50) + 1]
    messages = spark.createDataFrame([(x,) for x in offsets], "offset bigint").persist()
    for buckets in (40, 1_000):
        ranges = list(streams.offset_ranges(messages, 10, buckets))
        held = [[x for x in offsets if low <= x < high] for low, high in ranges]
        assert sorted(sum(held, [])) == offsets and ranges == sorted(ranges)
        assert all(len(x) <= 10 or len(set(x)) == 1 for x in held)
    assert list(streams.offset_ranges(messages.filter("false"), 10)) == []


def test_a_later_run_replaces_postings_of_higher_offsets(spark):
    # Made-up job, requests and pages.
    job = [("t", "c", "l", "u", "f", None, None)]
    work = fresh("work")
    table = ingest.seeded_table(spark, spark.createDataFrame(job, JOBS_SCHEMA), os.path.join(work, "jobs"))
    columns = "fetch_id bigint, url string, fetched_at timestamp, http_status int, html string"
    old = (1, "u", datetime(2026, 1, 5), 200, "<p>old</p>")
    new = (2, "u", datetime(2026, 1, 6), 200, "<p>new</p>")
    for offset, pages in ((500, [old]), (0, [old, new])):
        request = [("t", 0, offset, datetime(2026, 1, 7), 0, b"f", b"u")]
        streams.enrich_batch(spark.createDataFrame(request, MESSAGE_SCHEMA), table,
                             spark.createDataFrame(pages, columns), None)
    assert "new" in table.read().first()["Posting"]


def test_opens_a_plain_table_of_the_seven_columns(spark, odd):
    path = fresh("plain")
    jobs = read_table(spark, odd, "jobs")
    jobs.write.parquet(path)
    assert_same(jobs, create_jobs_table(spark, path))


def test_a_newer_fetch_wins_when_one_request_is_read_again_in_a_run(spark):
    # Made-up job, request and pages.
    jobs = spark.createDataFrame([("t", "c", "l", "u", "k", None, None)], JOBS_SCHEMA)
    requests = spark.createDataFrame([("r", 0, 5, None, b"k", b"u")],
                                     "topic string, partition int, offset bigint, timestamp timestamp, "
                                     "key binary, value binary")
    page = lambda n: spark.createDataFrame([(n, "u", datetime(2025, 1, n), 200, f"<p>{n}</p>")],
                                           "fetch_id bigint, url string, fetched_at timestamp, "
                                           "http_status int, html string")
    table = ingest.seeded_table(spark, jobs, fresh("jobs"))
    for n in (2, 3, 1):
        streams.enrich_batch(requests, table, page(n), None, run=0)
    assert "3" in table.read().first().Posting


def test_parts_of_a_batch_look_their_pages_up_together(spark, tmp_path):
    jobs = spark.createDataFrame([("t", "c", "l", f"u{i}", f"k{i}", None, None) for i in range(40)], JOBS_SCHEMA)
    table = JobsTable.create_from(spark, str(tmp_path / "jobs"), jobs)
    at = datetime(2026, 1, 5)
    # Pages made up for the test; u0 has a later one, and every fifth URL has none.
    pages = [(i, f"u{i}", at, 200, f"<p>{i}</p>") for i in range(40) if i % 5 or not i]
    pages = spark.createDataFrame(pages + [(99, "u0", at + timedelta(1), 200, "<p>late</p>")],
                                  "fetch_id bigint, url string, fetched_at timestamp, http_status int, html string")
    # k1 is requested twice, last with another URL; "x" is no job.
    asked = [(f"k{i}", f"u{i}") for i in range(40)] + [("k1", "u2"), ("x", "u3")]
    messages = [("t", 0, i, at, 0, key.encode(), url.encode()) for i, (key, url) in enumerate(asked)]
    topic = str(tmp_path / "requests")
    spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.parquet(topic)
    tracker = []
    plain = streams.enrich_batch
    streams.enrich_batch = lambda *a, **k: tracker.append(1) or plain(*a, **k)
    try:
        report = streams.enrich_stream(spark, read_topic_stream(spark, topic), table, pages, str(tmp_path / "checkpoint"),
                                       str(tmp_path / "failed"), max_requests=10)
    finally:
        streams.enrich_batch = plain
    assert not tracker and report.rows_read == 42 and max(report.batch_rows) <= 10
    stored = {row["FingerPrint"]: row["Posting"] for row in table.read().collect()}
    text = lambda i: f"<p>\n {i}\n</p>"
    assert stored == {f"k{i}": text(i) if i % 5 else None for i in range(40)} | {"k0": text("late"), "k1": text(2)}
    failed = spark.read.parquet(str(tmp_path / "failed")).collect()
    assert sorted(row["url"] for row in failed) == sorted(f"u{i}" for i in range(5, 40, 5))
    assert not list((tmp_path / "checkpoint" / "parts").iterdir())


def test_messages_that_lie_in_one_file_are_dealt_out(spark, sf0001, tmp_path, monkeypatch):
    tasks = []

    def candidates(messages):
        tasks.append(messages.select(F.spark_partition_id()).distinct().count())
        return listing_candidates(messages)

    monkeypatch.setattr(streams, "listing_candidates", candidates)
    table = JobsTable.create_from(spark, str(tmp_path / "jobs"), read_table(spark, sf0001, "jobs"))
    streams.ingest_batch(read_table(spark, sf0001, "listing_messages").coalesce(1), table, None)
    assert tasks[0] > 1
