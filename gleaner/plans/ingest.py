"""Jobs that merge listings into the jobs table and move postings into it.

Jobs that write keep their output under a new run folder in the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.merge import listing_candidates, merge_insert_new, pending_requests
from gleaner.plans.archive import export_listing_files, publish_listing_files_from
from gleaner.sources.jobs_table import JobsTable
from gleaner.sources.page_store import PageStore
from gleaner.sources.tables import read_table, table_path
from gleaner.sources.topic import append_to_topic, read_topic, read_topic_stream
from gleaner.sources.workspace import run_folder
from gleaner.streaming import jobs as streams

# Requests that one micro-batch of enrichment reads at most.
MAX_REQUESTS = 10_000


def seeded_table(spark: SparkSession, jobs: DataFrame, folder: str) -> JobsTable:
    """A new jobs table at ``folder`` holding the rows of ``jobs`` as they are."""
    return JobsTable.create_from(spark, folder, jobs)


def ingest_listings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole listing topic into the jobs table in one batch.

    Rejected messages are written to a quarantine; unseen listings are appended
    as pending. Running it again over the same input inserts nothing.
    """
    work = run_folder(spark, "ingest_listings_batch")
    table = seeded_table(spark, read_table(spark, data_dir, "jobs"), os.path.join(work, "jobs"))
    streams.ingest_batch(read_table(spark, data_dir, "listing_messages"), table,
                         os.path.join(work, "quarantine"))
    return table.read()


def pending_posting_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings still waiting for their posting after the topic is merged into jobs."""
    jobs = read_table(spark, data_dir, "jobs")
    merged = merge_insert_new(jobs, listing_candidates(
        read_table(spark, data_dir, "listing_messages")))
    return pending_requests(merged)


def crawl_to_enriched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain from archived search pages to the enriched jobs table.

    Listing files are exported for the kept pages and their lines published on
    the listing topic; the topic is ingested into the jobs table (rejected lines
    quarantined); every pending job is requested on the request topic; and the
    requests are enriched from the stored posting pages.
    """
    work = run_folder(spark, "crawl_to_enriched_jobs")
    pages = read_table(spark, data_dir, "search_pages")
    files = os.path.join(work, "listing_files")
    listing_topic = os.path.join(work, "listing_topic")
    request_topic = os.path.join(work, "request_topic")
    export_listing_files(spark, pages, files)
    publish_listing_files_from(spark, files, listing_topic)
    table = seeded_table(spark, read_table(spark, data_dir, "jobs"), os.path.join(work, "jobs"))
    streams.ingest_batch(read_topic(spark, listing_topic), table,
                         os.path.join(work, "quarantine"))
    append_to_topic(spark, streams.pending_of(table.listings(), table), request_topic,
                    streams.POSTING_REQUEST_TOPIC)
    streams.enrich_batch(read_topic(spark, request_topic), table,
                         read_table(spark, data_dir, "posting_pages"),
                         os.path.join(work, "failed_fetches"))
    return table.read()


def ingest_listings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the listing topic into the jobs table and return the table."""
    work = run_folder(spark, "ingest_listings_stream")
    table = seeded_table(spark, read_table(spark, data_dir, "jobs"), os.path.join(work, "jobs"))
    source = read_topic_stream(spark, table_path(data_dir, "listing_messages"))
    streams.ingest_stream(spark, source, table, os.path.join(work, "checkpoint"),
                          os.path.join(work, "quarantine"))
    return table.read()


def ingest_replay_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the listing topic, then replay it from the earliest offset with a fresh
    checkpoint; nothing is deleted and the replay inserts no row."""
    work = run_folder(spark, "ingest_replay_from_start")
    table = seeded_table(spark, read_table(spark, data_dir, "jobs"), os.path.join(work, "jobs"))
    topic = table_path(data_dir, "listing_messages")
    streams.ingest_stream(spark, read_topic_stream(spark, topic), table,
                          os.path.join(work, "checkpoint-1"), os.path.join(work, "quarantine-1"))
    before = table.listings().count()
    replay = streams.ingest_stream(spark, read_topic_stream(spark, topic), table,
                                   os.path.join(work, "checkpoint-2"),
                                   os.path.join(work, "quarantine-2"))
    after = table.listings().count()
    if after != before or replay.rows_read == 0:
        raise RuntimeError(f"replay changed the table ({before} -> {after} rows) "
                           f"or read nothing ({replay.rows_read} messages)")
    return table.read()


def dispatch_posting_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the jobs table and publish a posting request per pending job."""
    work = run_folder(spark, "dispatch_posting_requests_stream")
    table = seeded_table(spark, read_table(spark, data_dir, "jobs"), os.path.join(work, "jobs"))
    topic = os.path.join(work, "request_topic")
    streams.dispatch_stream(spark, table, topic, os.path.join(work, "checkpoint"))
    return read_topic(spark, topic).select("topic", "key", "value")


def dispatch_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch, stop, ingest the listing topic, and dispatch again from the checkpoint.

    Returns every published request with the run that published it; the second
    run requests only the newly inserted jobs.
    """
    work = run_folder(spark, "dispatch_resume_after_stop")
    table = seeded_table(spark, read_table(spark, data_dir, "jobs"), os.path.join(work, "jobs"))
    topic = os.path.join(work, "request_topic")
    checkpoint = os.path.join(work, "checkpoint")
    streams.dispatch_stream(spark, table, topic, checkpoint)
    last = read_topic(spark, topic).agg(F.max("offset")).first()[0]
    streams.ingest_batch(read_table(spark, data_dir, "listing_messages"), table,
                         os.path.join(work, "quarantine"))
    streams.dispatch_stream(spark, table, topic, checkpoint)
    return read_topic(spark, topic).select(
        F.when(F.col("offset") <= F.lit(-1 if last is None else last), F.lit(1)).otherwise(F.lit(2)).alias("run"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def enrich_postings_stream(spark: SparkSession, data_dir: str,
                           max_requests: int = MAX_REQUESTS) -> DataFrame:
    """Stream posting requests, store each requested job's normalized page, return the table.

    At most ``max_requests`` requests are taken up at a time.
    """
    work = run_folder(spark, "enrich_postings_stream")
    table = seeded_table(spark, read_table(spark, data_dir, "jobs"), os.path.join(work, "jobs"))
    source = read_topic_stream(spark, table_path(data_dir, "posting_requests"))
    pages = PageStore.create(os.path.join(work, "pages"), read_table(spark, data_dir, "posting_pages"))
    streams.enrich_stream(spark, source, table, pages,
                          os.path.join(work, "checkpoint"), os.path.join(work, "failed_fetches"),
                          max_requests=max_requests)
    return table.read()
