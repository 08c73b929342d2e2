"""Operators over listing-topic messages: parsing, rejection and monitoring.

A message is *accepted* by ingest when its value is non-null, valid UTF-8 and
holds a listing record. All operators here are built-in expressions, scans and
partially aggregated group-bys; none gathers a topic partition into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions import records as R

MESSAGE_KEY = ["topic", "partition", "offset"]


def parse_listing_records(messages: DataFrame) -> DataFrame:
    """partition, offset and the five listing fields of every message.

    A null or non-UTF-8 value gives five nulls; a value without a record gives
    five empty strings.
    """
    text = R.utf8_text(F.col("value"))
    return messages.select("partition", "offset", *R.parse_listing_fields(text))


def quarantine_malformed_messages(messages: DataFrame) -> DataFrame:
    """Every message ingest rejects, with the first reason that applies."""
    return (messages
            .select("topic", "partition", "offset", "timestamp", "value",
                    R.rejection_reason(F.col("value")).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def accepted_listings(messages: DataFrame,
                      keep: tuple[str, ...] = ("topic", "partition", "offset", "timestamp")
                      ) -> DataFrame:
    """Accepted messages with the ``keep`` columns and their five parsed fields."""
    text = R.utf8_text(F.col("value"))
    return (messages
            .filter(F.col("value").isNotNull())
            .select(*keep, text.alias("_text"))
            .filter(F.col("_text").isNotNull() & R.has_listing_record(F.col("_text")))
            .select(*keep, *R.parse_listing_fields(F.col("_text"))))


def verify_listing_fingerprints(messages: DataFrame) -> DataFrame:
    """Accepted messages whose stated fingerprint differs from the recomputed one."""
    computed = R.listing_fingerprint(F.col("JobTitle"), F.col("Company"), F.col("Location"),
                                     F.col("Url"))
    return (accepted_listings(messages)
            .select("partition", "offset", "FingerPrint", computed.alias("computed"))
            .filter(F.col("FingerPrint") != F.col("computed")))


def listing_message_counts(messages: DataFrame) -> DataFrame:
    """Per fingerprint: messages, first and last timestamp, first offset, partitions."""
    return (accepted_listings(messages)
            .groupBy("FingerPrint")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"),
                 F.min("offset").alias("first_offset"),
                 F.countDistinct("partition").alias("partitions")))


def daily_new_listings(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per UTC day: fingerprints first seen on the topic that day, and how many jobs holds."""
    first = (accepted_listings(messages)
             .groupBy("FingerPrint")
             .agg(F.min("timestamp").alias("first_ts")))
    known = jobs.select("FingerPrint").distinct().withColumn("_known", F.lit(1))
    return (first.join(known, "FingerPrint", "left")
            .groupBy(R.utc_day(F.col("first_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("new_listings"),
                 F.count("_known").alias("already_in_jobs")))


def approx_distinct_listings_per_day(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: accepted messages and a HyperLogLog++ estimate of distinct fingerprints.

    The sketch merges register maxima, so the estimate does not depend on row
    order; ``rsd`` is its relative standard deviation.
    """
    return (accepted_listings(messages)
            .groupBy(R.utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("FingerPrint", rsd).cast("double")
                 .alias("distinct_estimate")))


def approx_top_companies(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the most accepted messages, with their counts.

    Counting per company is a partially aggregated group-by, so the shuffle is
    bounded by the number of companies per task, not by messages; the counts
    are exact, which meets any stated error bound. Ties at the k-th place are
    broken by company name.
    """
    return (accepted_listings(messages)
            .groupBy("Company")
            .agg(F.count(F.lit(1)).alias("est_messages"))
            .orderBy(F.col("est_messages").desc(), F.col("Company"))
            .limit(k))


def duplicate_message_rate(messages: DataFrame) -> DataFrame:
    """Per UTC day: messages, distinct raw values, the top value's count, repeated share."""
    per_value = (messages
                 .filter(F.col("value").isNotNull())
                 .groupBy(R.utc_day(F.col("timestamp")).alias("day"), "value")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_value
            .groupBy("day")
            .agg(F.sum("n").alias("messages"),
                 F.count(F.lit(1)).alias("distinct_values"),
                 F.max("n").alias("top_value_count"))
            .withColumn("repeat_share",
                        F.lit(1.0) - F.col("distinct_values") / F.col("messages")))


def late_messages(messages: DataFrame, offsets_per_block: int = 1 << 20) -> DataFrame:
    """Messages stamped earlier than some message with a lower offset in their partition.

    The running maximum of earlier timestamps is computed in offset blocks so
    that no topic partition is sorted in one task: a window inside each block
    gives the maximum within the block, and a small per-block summary gives the
    maximum of all earlier blocks.
    """
    msgs = (messages.select("topic", "partition", "offset", "timestamp")
            .dropDuplicates(["topic", "partition", "offset"])
            .withColumn("_block", F.floor(F.col("offset") / F.lit(offsets_per_block))))
    blocks = (msgs.groupBy("topic", "partition", "_block")
              .agg(F.max("timestamp").alias("_block_max")))
    earlier = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = blocks.select("topic", "partition", "_block",
                          F.max("_block_max").over(earlier).alias("_carry"))
    within = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1)
    prior = (msgs.withColumn("_within", F.max("timestamp").over(within))
             .join(carry, ["topic", "partition", "_block"], "left")
             .withColumn("prior_max", F.greatest("_within", "_carry")))
    return (prior.filter(F.col("timestamp") < F.col("prior_max"))
            .select("topic", "partition", "offset", "timestamp",
                    (F.unix_micros("prior_max") - F.unix_micros("timestamp"))
                    .alias("lateness_us")))


def inspect_topic(messages: DataFrame, start: dict[int, int] | str = "earliest") -> DataFrame:
    """Messages at or after ``start`` with key and value decoded as UTF-8.

    ``start`` is ``"earliest"`` or a saved next offset per partition; partitions
    missing from it are read from their beginning. Bytes that are not valid
    UTF-8 decode to null and set ``invalid_utf8``.
    """
    out = messages
    if start != "earliest":
        bound = F.lit(None).cast("bigint")
        for partition, offset in start.items():
            bound = F.when(F.col("partition") == partition, F.lit(offset)).otherwise(bound)
        out = out.filter(bound.isNull() | (F.col("offset") >= bound))
    return out.select(
        "topic", "partition", "offset", "timestamp",
        R.utf8_text(F.col("key")).alias("key"),
        R.utf8_text(F.col("value")).alias("value"),
        (R.is_invalid_utf8(F.col("key")) | R.is_invalid_utf8(F.col("value"))).alias("invalid_utf8"))


def topic_end_offsets(*topics: DataFrame) -> DataFrame:
    """Per topic partition: the next offset to read and the number of messages held."""
    union = None
    for t in topics:
        part = t.select("topic", "partition", "offset")
        union = part if union is None else union.unionByName(part)
    return (union.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset"),
                 F.count(F.lit(1)).alias("messages")))
