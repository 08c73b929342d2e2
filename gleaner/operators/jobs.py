"""Reports and checks over the jobs table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions import records as R
from gleaner.schemas import LISTING_COLUMNS

# Leading or trailing characters with the Unicode White_Space property.
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def encode_listing_records(jobs: DataFrame) -> DataFrame:
    """Each job rendered as a listing-file line (without its line end)."""
    return jobs.select("FingerPrint", R.encode_listing_record(
        *[F.col(c) for c in LISTING_COLUMNS]).alias("value"))


def verify_posting_fingerprints(jobs: DataFrame) -> DataFrame:
    """Jobs whose posting columns break a rule, with the rule broken."""
    posting, stored = F.col("Posting"), F.col("PostingFingerPrint")
    problem = (F.when(posting.isNull() & stored.isNotNull(), F.lit("hash_without_posting"))
               .when(posting.isNotNull() & stored.isNull(), F.lit("posting_without_hash"))
               .when(posting.isNotNull() & (stored != R.posting_fingerprint(posting)),
                     F.lit("hash_mismatch")))
    return jobs.select("FingerPrint", problem.alias("problem")).filter(
        F.col("problem").isNotNull())


def _status_counts():
    pending = F.col("Posting").isNull()
    return [F.count(F.lit(1)).alias("listings"),
            F.count(F.when(pending, 1)).alias("pending"),
            F.count(F.when(~pending, 1)).alias("enriched")]


def company_listing_counts(jobs: DataFrame) -> DataFrame:
    """Listings, pending and enriched, per exact Company value."""
    return jobs.groupBy("Company").agg(*_status_counts())


def location_listing_counts(jobs: DataFrame) -> DataFrame:
    """Listings, pending and enriched, per exact Location value."""
    return jobs.groupBy("Location").agg(*_status_counts())


def jobs_table_health(jobs: DataFrame) -> DataFrame:
    """One row: rows, pending, enriched, empty postings, junk rows, duplicated keys,
    distinct companies."""
    junk = F.lit(False)
    for c in LISTING_COLUMNS:
        junk = junk | (F.col(c) == "")
    per_key = (jobs.groupBy("FingerPrint")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.count(F.when(F.col("Posting").isNull(), 1)).alias("_pending"),
                    F.count(F.when(F.col("Posting").isNotNull(), 1)).alias("_enriched"),
                    F.count(F.when(F.col("Posting") == "", 1)).alias("_empty"),
                    F.count(F.when(junk, 1)).alias("_junk")))
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_pending"), F.lit(0)).cast("bigint").alias("pending"),
        F.coalesce(F.sum("_enriched"), F.lit(0)).cast("bigint").alias("enriched"),
        F.coalesce(F.sum("_empty"), F.lit(0)).cast("bigint").alias("empty_postings"),
        F.coalesce(F.sum("_junk"), F.lit(0)).cast("bigint").alias("junk"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_keys"))
    companies = jobs.agg(F.countDistinct("Company").alias("distinct_companies"))
    # Both sides are single-row aggregates; join them on a constant key.
    return (totals.withColumn("_one", F.lit(1))
            .join(companies.withColumn("_one", F.lit(1)), "_one")
            .drop("_one"))


def company_name_variants(jobs: DataFrame) -> DataFrame:
    """Company names that differ only by surrounding white space or letter case."""
    per_raw = jobs.groupBy("Company").agg(F.count(F.lit(1)).alias("_n"))
    norm = F.lower(F.regexp_replace(F.col("Company"), _EDGE_WHITE_SPACE, ""))
    return (per_raw.groupBy(norm.alias("norm"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("listings"))
            .filter(F.col("variants") > 1))
