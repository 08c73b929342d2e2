"""Merges into the jobs table, written as joins.

The jobs table is keyed by ``FingerPrint``. New listings are inserted with an
anti-join on the key (insert when not matched); posting updates replace both
posting columns of matched rows through a left join with a match flag (update
when matched). Neither merge touches the five listing columns of existing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions import records as R
from gleaner.operators.messages import accepted_listings
from gleaner.schemas import JOBS_COLUMNS, LISTING_COLUMNS

MESSAGE_ORDER = ("offset", "partition")


def listing_candidates(messages: DataFrame, order: tuple[str, ...] = MESSAGE_ORDER) -> DataFrame:
    """One listing per fingerprint: the accepted message with the lowest offset,
    then lowest partition, then smallest fields. ``order`` names the columns that
    place a message on the topic, most significant first.

    ``min`` over a struct is a partial aggregate, so a fingerprint repeated on a
    large share of the topic is reduced map-side before the shuffle.
    """
    fields = ["JobTitle", "Company", "Location", "Url"]
    best = (accepted_listings(messages, keep=order)
            .groupBy("FingerPrint")
            .agg(F.min(F.struct(*order, *fields)).alias("_best")))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in LISTING_COLUMNS[:4]],
                       "FingerPrint")


def merge_insert_new(jobs: DataFrame, listings: DataFrame) -> DataFrame:
    """``jobs`` plus the listings whose fingerprint it lacks, inserted as pending.

    ``listings`` must hold one row per fingerprint. Existing rows are untouched,
    so merging the same listings twice equals merging them once.
    """
    keys = jobs.select("FingerPrint")
    new = (listings.join(keys, "FingerPrint", "left_anti")
           .select(*LISTING_COLUMNS,
                   F.lit(None).cast("string").alias("Posting"),
                   F.lit(None).cast("string").alias("PostingFingerPrint")))
    return jobs.select(*JOBS_COLUMNS).unionByName(new)


def new_listings(jobs: DataFrame, listings: DataFrame) -> DataFrame:
    """The listings a merge would insert: those whose fingerprint ``jobs`` lacks."""
    return listings.join(jobs.select("FingerPrint"), "FingerPrint", "left_anti").select(
        *LISTING_COLUMNS)


def merge_update_postings(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite both posting columns of jobs whose key has an update.

    ``updates`` holds ``(key, Posting)`` with at most one row per key. Keys that
    are not in ``jobs`` are dropped; the posting hash is recomputed from the new
    posting. A match flag, not ``coalesce``, decides, so an update is applied
    even when it carries a null posting.
    """
    upd = updates.select(F.col("key").alias("FingerPrint"), F.col("Posting").alias("_new"),
                         F.lit(True).alias("_matched"))
    joined = jobs.join(upd, "FingerPrint", "left")
    matched = F.col("_matched").isNotNull()
    return joined.select(
        *LISTING_COLUMNS,
        F.when(matched, F.col("_new")).otherwise(F.col("Posting")).alias("Posting"),
        F.when(matched, R.posting_fingerprint(F.col("_new")))
        .otherwise(F.col("PostingFingerPrint")).alias("PostingFingerPrint"))


def pending_requests(jobs: DataFrame) -> DataFrame:
    """Posting requests for jobs without a posting: key = FingerPrint, value = Url."""
    return (jobs.filter(F.col("Posting").isNull())
            .select(F.col("FingerPrint").alias("key"), F.col("Url").alias("value")))
