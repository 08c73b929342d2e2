"""Single steps of the listing chain, each run on its own over the input tables.

The larger jobs compose these steps; running one alone shows what it does to
real rows and lets it be checked and timed by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions import records as R
from gleaner.operators import cards, crawl, merge, postings
from gleaner.plans.ingest import seeded_table
from gleaner.sources.tables import read_table, table_path
from gleaner.sources import files
from gleaner.sources import topic as topics
from gleaner.sources.workspace import run_folder
from gleaner.streaming.jobs import drain


def decode_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting-request messages as ``(key, value)`` text, other message columns dropped."""
    requests = read_table(spark, data_dir, "posting_requests")
    return requests.select(R.utf8_text(F.col("key")).alias("key"),
                           R.utf8_text(F.col("value")).alias("value"))


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs still waiting for their posting (null ``Posting``; an empty one counts as set)."""
    return read_table(spark, data_dir, "jobs").filter(F.col("Posting").isNull())


def posting_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending jobs of the table as posting requests: key = FingerPrint, value = Url."""
    return merge.pending_requests(read_table(spark, data_dir, "jobs"))


def attach_posting_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting request with the stored page at its URL (null when there is none)."""
    requests = read_table(spark, data_dir, "posting_requests")
    pages = read_table(spark, data_dir, "posting_pages")
    resolved = postings.request_pages(requests, pages)
    return resolved.select("key", F.col("url").alias("value"), F.col("html").alias("Posting"))


def dedup_within_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's listings, one per fingerprint per page (error rows left out)."""
    listings = crawl.crawl_extract_listings(read_table(spark, data_dir, "search_pages"))
    return listings.filter(F.col("error").isNull()).drop("error")


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing per fingerprint from the whole listing topic, lowest offset first."""
    return merge.listing_candidates(read_table(spark, data_dir, "listing_messages"))


def merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs table with the topic's unseen listings inserted as pending (no writes)."""
    jobs = read_table(spark, data_dir, "jobs")
    return merge.merge_insert_new(
        jobs, merge.listing_candidates(read_table(spark, data_dir, "listing_messages")))


def strip_title_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job card's raw title and its title without a leading ``new`` badge."""
    found = cards.extract_job_cards(read_table(spark, data_dir, "search_pages"))
    return (found.filter(F.col("error").isNull())
            .select("crawl_id", "page_start", "card_pos", "raw_title",
                    R.strip_title_badge(F.col("raw_title")).alias("JobTitle")))


def absolute_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job card's link and the absolute URL made from it."""
    found = cards.extract_job_cards(read_table(spark, data_dir, "search_pages"))
    return (found.filter(F.col("error").isNull())
            .select("crawl_id", "page_start", "card_pos", "href",
                    R.absolute_link(F.col("href")).alias("Url")))


def listing_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each jobs row's fingerprint recomputed from its four fields, next to the stored one."""
    jobs = read_table(spark, data_dir, "jobs")
    return jobs.select("FingerPrint", R.listing_fingerprint(
        F.col("JobTitle"), F.col("Company"), F.col("Location"), F.col("Url")).alias("computed"))


def posting_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored posting's hash recomputed, next to the stored one."""
    jobs = read_table(spark, data_dir, "jobs").filter(F.col("Posting").isNotNull())
    return jobs.select("FingerPrint", "PostingFingerPrint",
                       R.posting_fingerprint(F.col("Posting")).alias("computed"))


def normalize_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful stored posting page rewritten one node per line."""
    pages = read_table(spark, data_dir, "posting_pages")
    ok = pages.filter((F.col("http_status") == postings.OK_STATUS) & F.col("html").isNotNull())
    return ok.select("fetch_id", postings.normalize_html(F.col("html")).alias("Posting"))


def _stream_into(spark: SparkSession, source: DataFrame, name: str, most: int | None = None) -> DataFrame:
    """Drain a stream into a new Parquet folder and read back what it delivered."""
    work = run_folder(spark, name)
    out = os.path.join(work, "rows")

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(out)

    drain(source, append, os.path.join(work, "checkpoint"), most)
    if not files.exists(spark, out):
        return spark.createDataFrame([], source.schema)
    return spark.read.schema(source.schema).parquet(out)


def read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing topic read as a stream from its earliest message, every message once."""
    source = _topic_source(spark, data_dir, "listing_messages")
    return _stream_into(spark, source, "read_topic_stream")


def read_topic_throttled(spark: SparkSession, data_dir: str, max_messages: int = 10_000) -> DataFrame:
    """The request topic read as a stream, at most ``max_messages`` at a time."""
    return _stream_into(spark, _topic_source(spark, data_dir, "posting_requests"), "read_topic_throttled", max_messages)


def _topic_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return topics.read_topic_stream(spark, table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs table's listings read as a stream: existing rows first, later ones after.

    The stream carries the numbers of the appends; each batch looks up their listings.
    """
    work = run_folder(spark, "read_table_stream")
    table = seeded_table(spark, read_table(spark, data_dir, "jobs"), os.path.join(work, "jobs"))
    out = os.path.join(work, "rows")

    def append(batch: DataFrame, batch_id: int) -> None:
        table.appended(batch).write.mode("append").parquet(out)

    drain(table.appends_stream(), append, os.path.join(work, "checkpoint"))
    return spark.read.schema(table.listings().schema).parquet(out)
