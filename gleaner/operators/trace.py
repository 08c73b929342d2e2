"""How far each listing got on its way from a search page to a stored posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.operators.crawl import archive_listings
from gleaner.operators.messages import accepted_listings
from gleaner.operators.postings import OK_STATUS, decoded_requests

# The steps of a listing's way, in order.
STEPS = ["in_archive", "on_topic", "in_jobs", "requested", "fetched", "enriched"]


def trace_listings(search_pages: DataFrame, messages: DataFrame, jobs: DataFrame,
                   requests: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """``FingerPrint``, a flag for each step that the listing is found at, and ``furthest``,
    the last of them. Earlier flags may be false, as histories are truncated."""
    usable = (posting_pages.filter((F.col("http_status") == OK_STATUS) & F.col("html").isNotNull())
              .select(F.col("url").alias("Url")).distinct().withColumn("fetched", F.lit(True)))
    states = (jobs.select("FingerPrint", "Url", F.col("Posting").isNotNull().alias("enriched"))
              .join(usable, "Url", "left"))
    sightings = [
        archive_listings(search_pages).filter(F.col("error").isNull())
        .select("FingerPrint", F.lit(True).alias("in_archive")),
        accepted_listings(messages).select("FingerPrint", F.lit(True).alias("on_topic")),
        states.select("FingerPrint", F.lit(True).alias("in_jobs"), "fetched", "enriched"),
        decoded_requests(requests).select(F.col("key").alias("FingerPrint"), F.lit(True).alias("requested")),
    ]
    found = sightings[0]
    for more in sightings[1:]:
        found = found.unionByName(more, allowMissingColumns=True)
    flags = (found.filter(F.col("FingerPrint") != "").groupBy("FingerPrint")
             .agg(*[F.coalesce(F.bool_or(step), F.lit(False)).alias(step) for step in STEPS]))
    return flags.withColumn("furthest", F.coalesce(
        *[F.when(F.col(step), F.lit(step)) for step in reversed(STEPS)]))
