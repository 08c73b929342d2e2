"""Jobs over the listing and posting-request topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleaner.operators import identity, messages
from gleaner.sources.tables import read_table


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "listing_messages")


def parse_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five listing fields of every listing message."""
    return messages.parse_listing_records(_messages(spark, data_dir))


def quarantine_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing messages ingest rejects, with the reason."""
    return messages.quarantine_malformed_messages(_messages(spark, data_dir))


def verify_listing_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages whose stated fingerprint does not match their fields."""
    return messages.verify_listing_fingerprints(_messages(spark, data_dir))


def listing_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and over what span each fingerprint appears on the topic."""
    return messages.listing_message_counts(_messages(spark, data_dir))


def daily_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints first seen on the topic per day, and how many jobs already holds."""
    return messages.daily_new_listings(_messages(spark, data_dir),
                                       read_table(spark, data_dir, "jobs"))


def approx_distinct_listings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and estimated distinct fingerprints per day."""
    return messages.approx_distinct_listings_per_day(_messages(spark, data_dir))


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 companies with the most accepted listing messages."""
    return messages.approx_top_companies(_messages(spark, data_dir))


def duplicate_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition of message values per day."""
    return messages.duplicate_message_rate(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped earlier than a lower offset of their partition."""
    return messages.late_messages(_messages(spark, data_dir))


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints that stand for more than one field tuple."""
    return identity.fingerprint_collisions(_messages(spark, data_dir),
                                           read_table(spark, data_dir, "jobs"))


def unstable_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job keys that carry more than one fingerprint."""
    return identity.unstable_fingerprints(read_table(spark, data_dir, "jobs"),
                                          _messages(spark, data_dir))


def inspect_topic(spark: SparkSession, data_dir: str, table: str = "listing_messages",
                  start="earliest") -> DataFrame:
    """A topic's messages decoded as text, from the earliest offset or a saved position."""
    return messages.inspect_topic(read_table(spark, data_dir, table), start)


def topic_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset and message count per partition of both topics."""
    return messages.topic_end_offsets(_messages(spark, data_dir),
                                      read_table(spark, data_dir, "posting_requests"))
