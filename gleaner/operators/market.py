"""What the collection says about the jobs themselves: their pay, how long they are on
display, and a catalogue of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions import records as R
from gleaner.operators.crawl import archive_listings, crawl_starts, listing_salaries, listing_sightings
from gleaner.operators.identity import canonical_listing_groups
from gleaner.operators.ordered import with_next_match
from gleaner.operators.postings import GONE_STATUS, extract_posting_details

# Letters, decimal digits and the signs of words like "c++", ".net" and "full-time".
WORD_PATTERN = r"[\p{L}\p{Nd}+#.\-]+"
DAY_US = 86_400_000_000


def title_words(listings: DataFrame) -> DataFrame:
    """The distinct words of each listing's titles: ``FingerPrint``, ``word``.

    Words are lower-cased and lose points and hyphens at their end; what then holds neither
    letter nor digit is no word.
    """
    found = F.explode(F.regexp_extract_all(F.lower("JobTitle"), F.lit(WORD_PATTERN), F.lit(0)))
    return (listings.select("FingerPrint", found.alias("word"))
            .select("FingerPrint", F.regexp_replace("word", r"[.\-]+$", "").alias("word"))
            .filter(F.col("word").rlike(r"[\p{L}\p{Nd}]")).distinct())


def pay_by_title_word(search_pages: DataFrame) -> DataFrame:
    """Per word of the archive's titles: ``word``, ``listings``, ``paid`` and ``median_pay``.

    A listing's pay is the middle of its yearly salary range, as last shown; ``paid`` counts
    the listings that have one, and the median over them is exact.
    """
    good = archive_listings(search_pages).filter(F.col("error").isNull())
    pay = (listing_salaries(search_pages).filter("period = 'year' AND low IS NOT NULL")
           .select("FingerPrint", ((F.col("low") + F.col("high")).cast("double") / 2).alias("pay")))
    return (title_words(good).join(pay, "FingerPrint", "left").groupBy("word")
            .agg(F.count(F.lit(1)).alias("listings"), F.count("pay").alias("paid"),
                 F.percentile("pay", F.lit(0.5)).alias("median_pay")))


def listing_lifetimes(search_pages: DataFrame) -> DataFrame:
    """Per search, the share of listings still on display after so many days (Kaplan-Meier).

    A listing starts with the first crawl that shows it and ends with the search's next crawl
    after the last one that does; without such a crawl it is still on display, and only known
    to have lasted until the search's last crawl. One row per ``search_id`` and number of full
    ``days`` at which a listing ended: ``at_risk`` listings lasted at least as long, ``ended``
    ended then, and ``survival`` is the share expected to last longer. Crawls without listings
    don't count.
    """
    shown = (archive_listings(search_pages).filter(F.col("error").isNull())
             .select("crawl_id", "FingerPrint").distinct())
    crawls = crawl_starts(search_pages).join(shown.select("crawl_id").distinct(), "crawl_id", "left_semi")
    crawls = with_next_match(crawls, ["search_id"], ["started_at", "crawl_id"], R.utc_day(F.col("started_at")),
                             F.lit(True), ["started_at"])
    spans = (shown.join(crawls, "crawl_id").groupBy("search_id", "FingerPrint")
             .agg(F.min("started_at").alias("start"),
                  F.max(F.struct("started_at", "crawl_id", "next_started_at")).alias("last"))
             .select("search_id", F.col("last.next_started_at").isNotNull().alias("over"),
                     F.floor((F.unix_micros(F.coalesce("last.next_started_at", "last.started_at"))
                              - F.unix_micros("start")) / DAY_US).cast("int").alias("days")))
    per_day = spans.groupBy("search_id", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("over").alias("ended"))
    # One row per search and day is left, so these windows stay small.
    longer = Window.partitionBy("search_id").orderBy(F.desc("days"))
    until = Window.partitionBy("search_id").orderBy("days")
    lasting = (per_day.withColumn("at_risk", F.sum("n").over(longer)).filter("ended > 0")
               .withColumn("stays", F.collect_list(1 - F.col("ended") / F.col("at_risk")).over(until)))
    return lasting.select("search_id", "days", "at_risk", "ended",
                          F.aggregate("stays", F.lit(1.0), lambda x, y: x * y).alias("survival"))


def job_catalogue(jobs: DataFrame, search_pages: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """One entry for each actual job, from all listings that denote it.

    The listing seen last gives the title, company, location and URL; the description and
    the pay come from the first listing in that order that has them. ``expired`` tells
    whether the latest fetch of any of the job's pages said that it is gone.
    """
    spark = jobs.sparkSession
    listings = jobs.filter("FingerPrint != ''").dropDuplicates(["FingerPrint"])
    groups = canonical_listing_groups(spark, listings)
    seen = listing_sightings(search_pages).select("FingerPrint", "first_seen", "last_seen")
    pay = listing_salaries(search_pages).filter("low IS NOT NULL").select(
        "FingerPrint", F.struct("low", "high", "period").alias("pay"))
    texts = extract_posting_details(listings).filter("description != ''").select("FingerPrint", "description")
    members = listings.drop("Posting", "PostingFingerPrint").join(groups, "FingerPrint")
    for more in (seen, pay, texts):
        members = members.join(more, "FingerPrint", "left")
    # Latest first, those never seen last, then by fingerprint.
    rank = F.struct(F.coalesce(-F.unix_micros("last_seen"), F.lit(2 ** 63 - 1)),
                    F.col("FingerPrint"))
    first = lambda value, has=F.lit(True): F.min_by(value, F.when(has, rank))
    entries = members.groupBy("group_id").agg(
        F.first("group_size").alias("listings"),
        first(F.struct("JobTitle", "Company", "Location", "Url")).alias("shown"),
        first(F.col("description"), F.col("description").isNotNull()).alias("description"),
        first(F.col("pay"), F.col("pay").isNotNull()).alias("pay"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    latest = (posting_pages.groupBy(F.col("url").alias("Url"))
              .agg(F.max(F.struct("fetched_at", "fetch_id", "http_status")).alias("fetch")))
    gone = (members.select("group_id", "Url").distinct().join(latest, "Url").groupBy("group_id")
            .agg((F.max("fetch").getField("http_status") == GONE_STATUS).alias("gone")))
    return entries.join(gone, "group_id", "left").select(
        "group_id", "listings", "shown.*", "description", "pay.*", "first_seen", "last_seen",
        F.coalesce("gone", F.lit(False)).alias("expired"))
