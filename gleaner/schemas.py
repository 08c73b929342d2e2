"""Schemas of the jobs table, topics and the other stored datasets."""

from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

LISTING_COLUMNS = ["JobTitle", "Company", "Location", "Url", "FingerPrint"]
POSTING_COLUMNS = ["Posting", "PostingFingerPrint"]
JOBS_COLUMNS = LISTING_COLUMNS + POSTING_COLUMNS

# The jobs table: five listing fields that never change once inserted, and the
# posting with its hash, null while the listing waits for its posting.
JOBS_SCHEMA = StructType(
    [StructField(c, StringType(), False) for c in LISTING_COLUMNS]
    + [StructField(c, StringType(), True) for c in POSTING_COLUMNS]
)

# Listings as the table stores them, each with the number of the append that brought it.
LISTINGS_SCHEMA = StructType([StructField(c, StringType(), False) for c in LISTING_COLUMNS]
                             + [StructField("append", LongType(), False)])

# Posting versions: one row per stored posting; the highest rank per key wins.
# ``has_posting`` repeats whether ``Posting`` is set, so that finding the pending
# keys never reads the postings themselves.
POSTINGS_SCHEMA = StructType([
    StructField("FingerPrint", StringType(), False),
    StructField("Posting", StringType(), True),
    StructField("PostingFingerPrint", StringType(), True),
    StructField("rank_run", LongType(), False),
    StructField("rank_offset", LongType(), False),
    StructField("rank_partition", IntegerType(), False),
    StructField("rank_fetched_us", LongType(), False),
    StructField("rank_fetch_id", LongType(), False),
    StructField("has_posting", BooleanType(), False),
])

# A topic's messages, with the columns a stream reader of a broker gets.
MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
])

QUARANTINE_SCHEMA = StructType([
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("value", BinaryType(), True),
    StructField("reason", StringType(), True),
])
