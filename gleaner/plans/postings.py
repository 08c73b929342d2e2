"""Jobs over posting requests and stored posting pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import postings
from gleaner.sources.tables import read_table
from gleaner.sources.workspace import run_folder


def _inputs(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def fetch_posting_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested (key, url) with its stored page or an error."""
    requests, pages = _inputs(spark, data_dir, "posting_requests", "posting_pages")
    return postings.fetch_posting_pages(requests, pages)


def merge_update_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs table with the raw stored page of each requested job as its posting."""
    jobs, requests, pages = _inputs(spark, data_dir, "jobs", "posting_requests", "posting_pages")
    return postings.merge_raw_postings(jobs, requests, pages)


def enrich_postings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the jobs table in one batch; failed fetches are reported, the table written."""
    jobs, requests, pages = _inputs(spark, data_dir, "jobs", "posting_requests", "posting_pages")
    work = run_folder(spark, "enrich_postings_batch")
    log = postings.stored_fetch_log(pages)
    postings.failed_requests(requests, pages, log).write.parquet(os.path.join(work, "failed_fetches"))
    enriched = postings.enrich_jobs(jobs, requests, pages, log)
    enriched.write.parquet(os.path.join(work, "jobs"))
    return spark.read.parquet(os.path.join(work, "jobs"))


def normalize_posting_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalized posting and its hash for every successful stored posting page."""
    (pages,) = _inputs(spark, data_dir, "posting_pages")
    return postings.normalize_posting_pages(pages)


def posting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches whose content changed since the previous one of the URL."""
    (pages,) = _inputs(spark, data_dir, "posting_pages")
    return postings.posting_changes(pages)


def posting_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each posting request waited for a successful fetch of its URL."""
    requests, pages = _inputs(spark, data_dir, "posting_requests", "posting_pages")
    return postings.posting_request_latency(requests, pages)


def posting_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches and distinct URLs per day and outcome."""
    (pages,) = _inputs(spark, data_dir, "posting_pages")
    return postings.posting_fetch_outcomes(pages)


def expired_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose posting page answered 410 at its latest fetch."""
    jobs, pages = _inputs(spark, data_dir, "jobs", "posting_pages")
    return postings.expired_postings(jobs, pages)


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment backlog per request day."""
    requests, jobs, pages = _inputs(spark, data_dir, "posting_requests", "jobs", "posting_pages")
    return postings.enrichment_backlog(requests, jobs, pages)


def retry_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested pending jobs without a usable page, republished as requests."""
    from gleaner.sources.topic import append_to_topic, read_topic
    from gleaner.streaming.jobs import POSTING_REQUEST_TOPIC
    jobs, requests, pages = _inputs(spark, data_dir, "jobs", "posting_requests", "posting_pages")
    retries = postings.retry_failed_fetches(jobs, requests, pages)
    topic_path = os.path.join(run_folder(spark, "retry_failed_fetches"), "topic")
    append_to_topic(spark, retries, topic_path, POSTING_REQUEST_TOPIC)
    published = read_topic(spark, topic_path)
    return published.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
