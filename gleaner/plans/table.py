"""Jobs over the jobs table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import identity, jobs, postings, search
from gleaner.sources.tables import read_table


def _jobs(spark, data_dir):
    return read_table(spark, data_dir, "jobs")


def encode_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job as a listing-file line."""
    return jobs.encode_listing_records(_jobs(spark, data_dir))


def verify_posting_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose posting columns break a rule."""
    return jobs.verify_posting_fingerprints(_jobs(spark, data_dir))


def jobs_table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the jobs table."""
    return jobs.jobs_table_health(_jobs(spark, data_dir))


def company_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, pending and enriched, per company."""
    return jobs.company_listing_counts(_jobs(spark, data_dir))


def location_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, pending and enriched, per location text."""
    return jobs.location_listing_counts(_jobs(spark, data_dir))


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names that differ only by surrounding white space or case."""
    return jobs.company_name_variants(_jobs(spark, data_dir))


def canonical_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs grouped into postings by shared job key or identical URL."""
    return identity.canonical_listing_groups(spark, _jobs(spark, data_dir))


def extract_posting_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heading, description and date note of each stored posting, as plain text."""
    return postings.extract_posting_details(_jobs(spark, data_dir))


def search_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs that each active saved search matches, scored by relevance."""
    return search.search_jobs(read_table(spark, data_dir, "searches"), _jobs(spark, data_dir))
