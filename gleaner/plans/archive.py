"""Jobs over the search-page archive, each taking a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions import records as R
from gleaner.operators import cards, crawl, live_crawl, market, trace
from gleaner.sources.listing_files import (exported_pages, note_exported_pages, scan_listing_files,
                                           write_listing_files)
from gleaner.sources.tables import read_table
from gleaner.sources.topic import append_to_topic, read_topic
from gleaner.sources.workspace import run_folder

LISTING_TOPIC = "job-listing"


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "search_pages")


def search_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-page URLs a crawl of each saved search fetches."""
    return crawl.search_page_urls(read_table(spark, data_dir, "searches"))


def extract_job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job cards of each archived search page's chosen fetch, or an error row."""
    return cards.extract_job_cards(_pages(spark, data_dir))


def crawl_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprinted listings, one per fingerprint per page, with error rows."""
    return crawl.crawl_extract_listings(_pages(spark, data_dir))


def crawl_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages each crawl keeps before it would have stopped."""
    return crawl.crawl_cutoff(_pages(spark, data_dir))


def broken_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing search-page fetches, written to a quarantine folder and read back."""
    failing = crawl.broken_search_pages(_pages(spark, data_dir))
    quarantine = os.path.join(run_folder(spark, "broken_search_pages"), "quarantine")
    failing.write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def missing_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result pages a crawl should have stored but did not, with their URLs to refetch."""
    return crawl.missing_search_pages(_pages(spark, data_dir),
                                      read_table(spark, data_dir, "searches"))


def crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-crawl pages, kept pages, broken pages, listings and new listings."""
    return crawl.crawl_summary(_pages(spark, data_dir))


def listing_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where each listing was seen in the archive."""
    return crawl.listing_sightings(_pages(spark, data_dir))


def crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of each crawl's listings with the previous crawl of its search."""
    return crawl.crawl_overlap(_pages(spark, data_dir))


def crawl_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings added and dropped between consecutive crawls of each search."""
    return crawl.crawl_listing_changes(_pages(spark, data_dir))


def sponsored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings shown on at least half the readable pages of a crawl."""
    return crawl.sponsored_listings(_pages(spark, data_dir))


def listings_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and exclusive listings per saved search."""
    return crawl.listings_per_search(_pages(spark, data_dir),
                                     read_table(spark, data_dir, "searches"))


def listing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary each listing last showed on its search card."""
    return crawl.listing_salaries(_pages(spark, data_dir))


def trace_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each listing got from the search archive to its stored posting."""
    return trace.trace_listings(*[read_table(spark, data_dir, name) for name in (
        "search_pages", "listing_messages", "jobs", "posting_requests", "posting_pages")])


def pay_by_title_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """What listings pay by the words in their titles."""
    return market.pay_by_title_word(_pages(spark, data_dir))


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the listings of each search stay on display."""
    return market.listing_lifetimes(_pages(spark, data_dir))


def job_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per actual job, with description, pay and time on display."""
    return market.job_catalogue(*[read_table(spark, data_dir, x) for x in ("jobs", "search_pages", "posting_pages")])


def export_listing_files(spark: SparkSession, search_pages: DataFrame,
                         folder: str) -> DataFrame:
    """Write the kept pages' listing files into ``folder`` and return the written lines.

    The lines come from the checkpointed parse of the pages and are numbered by
    card position, so the files and the returned rows are the same lines.

    An export into the same folder replaces the files of earlier ones. A page of these crawls
    that an earlier export wrote and that is no longer kept gets an empty file, so that its
    listings aren't published again. Other files in the folder stay as they are.
    """
    lines, kept = crawl.export_lines(search_pages)
    lines = lines.select("crawl_id", "page_start", "line_no", "value")
    kept = kept.select("crawl_id", "page_start")
    earlier = exported_pages(spark, folder).join(search_pages.select("crawl_id").distinct(), "crawl_id", "left_semi")
    pages = kept.union(earlier).distinct()
    note_exported_pages(kept, folder)
    written = write_listing_files(spark, lines, pages, folder)
    written.agg(F.count(F.lit(1))).collect()
    return lines


def crawl_export_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing file per kept search page, lines in card order; returns the lines."""
    folder = os.path.join(run_folder(spark, "listing_files"), "files")
    return export_listing_files(spark, _pages(spark, data_dir), folder)


def publish_listing_files_from(spark: SparkSession, folder: str, topic_path: str,
                               topic: str = LISTING_TOPIC) -> DataFrame:
    """Publish every line of the ``*.csv`` files in ``folder`` as an unkeyed message.

    Messages follow the crawl and page numbers in the files' names, then the lines.
    """
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    number = lambda group: F.regexp_extract(name, r"^(\d+)-(\d+)", group).try_cast("bigint")
    lines = scan_listing_files(spark, folder).select(
        F.lit(None).cast("binary").alias("key"), "value", number(1).alias("crawl"),
        number(2).alias("page"), name.alias("file"), F.monotonically_increasing_id().alias("line"))
    append_to_topic(spark, lines, topic_path, topic,
                    order=[F.col(c) for c in ("crawl", "page", "file", "line")])
    return read_topic(spark, topic_path)


def publish_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive's listing files, then publish their lines on the listing topic."""
    work = run_folder(spark, "publish_listing_files")
    folder = os.path.join(work, "files")
    export_listing_files(spark, _pages(spark, data_dir), folder)
    topic = publish_listing_files_from(spark, folder, os.path.join(work, "topic"))
    return topic.select("topic", "key", "value")


def crawl_to_files(searches: DataFrame, make_fetcher, work: str, **options) -> DataFrame:
    """Crawl the active searches, write a listing file per readable page and report the rest.

    The files go to ``files`` in the folder ``work``, the pages that failed or hold no card
    list to ``broken_pages``. Returns the listings; ``options`` are those of the crawl.
    """
    spark = searches.sparkSession
    listings, pages = live_crawl.crawl_searches(searches, make_fetcher, **options)
    pages.filter("outcome != 'read'").write.parquet(os.path.join(work, "broken_pages"))
    line = R.encode_listing_record(*[F.col(c) for c in ("JobTitle", "Company", "Location", "Url", "FingerPrint")])
    written = write_listing_files(
        spark, listings.select(F.col("search_id").alias("crawl_id"), "page_start",
                               F.col("card_pos").alias("line_no"), line.alias("value")),
        pages.filter("outcome = 'read'").withColumnRenamed("search_id", "crawl_id"), os.path.join(work, "files"))
    written.agg(F.count(F.lit(1))).collect()
    return listings
