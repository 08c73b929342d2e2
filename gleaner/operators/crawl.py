"""Operators over the search-page archive: listings, crawl cutoffs and crawl reports.

A crawl is one run of one saved search; it fetches result pages at offsets
0, 10, ..., 890. Each ``(crawl_id, page_start)`` is read from one chosen fetch,
parsed into job cards once, and every report below is a join or a partially
aggregated group-by over those cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.functions import records as R
from gleaner.operators.cards import PAGE_KEY, has_cards_container, page_cards, salary_cards, spread
from gleaner.operators.ordered import with_previous
from gleaner.sources.workspace import checkpoint_frame

LISTING_OUT = ["crawl_id", "page_start", "card_pos", "JobTitle", "Company", "Location", "Url",
               "FingerPrint", "error"]

# Result offsets a crawl fetches: 0 to 890 in steps of 10.
FIRST_OFFSET, LAST_OFFSET, OFFSET_STEP = 0, 890, 10


# Dollar amounts with commas between thousands and up to two decimals.
AMOUNT_PATTERN = r"\$((?:\d{1,3}(?:,\d{3})+(?!\d)|\d+)(?:\.\d{1,2}(?!\d))?)"
# The last word of a text, behind "a" or "an".
PERIOD_PATTERN = r"(?U)(?:^|\s)an?\s+(\S+)\s*$"


def search_page_urls(searches: DataFrame) -> DataFrame:
    """Every result-page URL of every saved search, active or not."""
    expanded = searches.select(
        "search_id", "url",
        F.explode(F.sequence(F.lit(FIRST_OFFSET), F.lit(LAST_OFFSET), F.lit(OFFSET_STEP)))
        .alias("page_start"))
    return expanded.select(
        "search_id", F.col("page_start").cast("int").alias("page_start"),
        F.concat(F.col("url"), F.lit("&start="), F.col("page_start").cast("string")).alias("url"))


def archive_listings(search_pages: DataFrame, origin: str = R.SITE_ORIGIN) -> DataFrame:
    """Fingerprinted listings of the archive, one per fingerprint per page, plus error rows."""
    return parse_archive(search_pages, origin)[0]


def parse_archive(search_pages: DataFrame,
                  origin: str = R.SITE_ORIGIN) -> tuple[DataFrame, DataFrame]:
    """``(listings, parsed_pages)`` of the archive.

    ``listings`` has the columns of :func:`crawl_extract_listings` plus ``search_id`` and
    ``fetched_at`` of the page's chosen fetch. The fields of a fingerprint come
    from its last card on the page and ``card_pos`` from its first.
    ``parsed_pages`` holds ``(crawl_id, page_start)`` of every page with a stored
    html, that is every page that was parsed.

    Parsing is the costly step and its output is far smaller than the pages, so
    the cards are checkpointed at once: every report that reads the listings
    several times parses each page only once, and a lost executor's
    cards are read back rather than parsed again.
    """
    parsed = checkpoint_frame(search_pages.sparkSession, page_cards(search_pages))
    pages = parsed.filter(F.col("is_page")).select(*PAGE_KEY)
    cards = parsed.filter(~F.col("is_page"))
    listed = fingerprinted(cards.filter(F.col("error").isNull()), origin)
    per_page = (listed
                .groupBy("crawl_id", "page_start", "FingerPrint")
                .agg(F.min("card_pos").alias("card_pos"),
                     F.max_by(F.struct("JobTitle", "Company", "Location", "Url"), "card_pos")
                     .alias("_last"),
                     F.first("search_id").alias("search_id"),
                     F.first("fetched_at").alias("fetched_at")))
    listings = per_page.select(
        "crawl_id", "search_id", "page_start", "fetched_at", "card_pos",
        "_last.JobTitle", "_last.Company", "_last.Location", "_last.Url", "FingerPrint",
        F.lit(None).cast("string").alias("error"))
    errors = cards.filter(F.col("error").isNotNull()).select(
        "crawl_id", "search_id", "page_start", "fetched_at", "card_pos",
        *[F.lit(None).cast("string").alias(c)
          for c in ["JobTitle", "Company", "Location", "Url", "FingerPrint"]],
        "error")
    return listings.unionByName(errors), pages


def fingerprinted(cards: DataFrame, origin: str = R.SITE_ORIGIN) -> DataFrame:
    """Complete cards with the listing's title, URL and fingerprint."""
    return (cards.withColumn("JobTitle", R.strip_title_badge(F.col("raw_title")))
            .withColumn("Url", R.absolute_link(F.col("href"), origin))
            .withColumn("FingerPrint", R.listing_fingerprint(
                F.col("JobTitle"), F.col("Company"), F.col("Location"), F.col("Url"))))


def listing_salaries(search_pages: DataFrame, origin: str = R.SITE_ORIGIN) -> DataFrame:
    """The salary each listing last showed on a card: ``FingerPrint, shown_at, salary_text,
    low, high, period``.

    The latest card that states a salary counts; later cards without one don't
    clear it. ``low`` and ``high`` are the smallest and greatest dollar amounts of the
    text, and ``period`` is the word behind a final "a" or "an".
    """
    cards = fingerprinted(salary_cards(search_pages), origin)
    last = (cards.groupBy("FingerPrint")
            .agg(F.max(F.struct("fetched_at", "crawl_id", "page_start", "card_pos", "salary_text")).alias("last"))
            .select("FingerPrint", F.col("last.fetched_at").alias("shown_at"), "last.salary_text"))
    amounts = F.transform(F.regexp_extract_all("salary_text", F.lit(AMOUNT_PATTERN), 1),
                          lambda x: F.replace(x, F.lit(",")).try_cast("decimal(12,2)"))
    period = F.regexp_extract("salary_text", PERIOD_PATTERN, 1)
    return last.select("FingerPrint", "shown_at", "salary_text", F.array_min(amounts).alias("low"),
                       F.array_max(amounts).alias("high"), F.when(period != "", period).alias("period"))


def crawl_extract_listings(search_pages: DataFrame, origin: str = R.SITE_ORIGIN) -> DataFrame:
    """Fingerprinted listings per page, with a row for each unreadable page or card."""
    return archive_listings(search_pages, origin).select(*LISTING_OUT)


def _page_state(search_pages: DataFrame, listings: DataFrame, parsed_pages: DataFrame
                ) -> DataFrame:
    """Per stored ``(crawl_id, page_start)``: whether it is broken, and its search.

    A page is broken when it has no stored html (it was never parsed) or its
    chosen fetch lacks the card list. Only narrow columns of the stored pages
    are read here.
    """
    pages = search_pages.groupBy(*PAGE_KEY).agg(F.min("search_id").alias("search_id"))
    parsed = parsed_pages.withColumn("_parsed", F.lit(True))
    no_container = (listings.filter(F.col("error") == "no_container")
                    .select(*PAGE_KEY).withColumn("_no_container", F.lit(True)))
    return (pages.join(parsed, PAGE_KEY, "left").join(no_container, PAGE_KEY, "left")
            .withColumn("broken", F.col("_parsed").isNull() | F.col("_no_container").isNotNull())
            .drop("_no_container", "_parsed"))


def crawl_cutoff_pages(search_pages: DataFrame, listings: DataFrame,
                       parsed_pages: DataFrame) -> DataFrame:
    """Per stored page: ``n_new``, ``keep``, ``broken`` and page facts, from
    precomputed :func:`parse_archive` results."""
    good = listings.filter(F.col("error").isNull())
    first_page = (good.groupBy("crawl_id", "FingerPrint")
                  .agg(F.min("page_start").alias("page_start")))
    n_new = first_page.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).cast("int").alias("_n_new"))
    state = _page_state(search_pages, listings, parsed_pages).join(n_new, PAGE_KEY, "left")
    state = state.withColumn(
        "n_new", F.when(F.col("broken"), F.lit(0)).otherwise(F.coalesce("_n_new", F.lit(0))))
    # A crawl spans at most 90 result pages, so this window's groups are bounded.
    crawl = Window.partitionBy("crawl_id")
    stop = F.min(F.when(F.col("broken") | (F.col("n_new") == 0), F.col("page_start"))).over(crawl)
    state = state.withColumn("_stop", stop)
    keep = (F.col("_stop").isNull() | (F.col("page_start") < F.col("_stop"))
            | ((F.col("page_start") == F.col("_stop")) & ~F.col("broken")))
    return state.withColumn("keep", keep).drop("_stop", "_n_new")


def crawl_cutoff(search_pages: DataFrame) -> DataFrame:
    """Where each crawl would have stopped: pages up to the first page with no unseen
    fingerprint are kept; a broken stop page is not."""
    listings, parsed = parse_archive(search_pages)
    return crawl_cutoff_pages(search_pages, listings, parsed).select(*PAGE_KEY, "n_new", "keep")


def broken_search_pages(search_pages: DataFrame) -> DataFrame:
    """Distinct stored fetches that cannot yield cards, with the first failing reason.

    Only fetches with html and a 200 status are parsed, and only to look for the
    card list.
    """
    reason = (F.when(F.col("html").isNull(), F.lit("no_response"))
              .when(F.col("http_status").isNull() | (F.col("http_status") != 200),
                    F.lit("status"))
              .when(~has_cards_container(F.when(F.col("http_status") == 200, F.col("html"))),
                    F.lit("no_container")))
    columns = ["crawl_id", "page_start", "fetched_at", "http_status"]
    # Stored rows that are equal, html included, are one fetch.
    return (spread(search_pages.select(*columns, "html"))
            .select(*columns, F.xxhash64("html").alias("html_id"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()).distinct().drop("html_id"))


def missing_search_pages(search_pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Result pages up to each crawl's deepest stored page that have no stored html."""
    crawls = search_pages.groupBy("crawl_id").agg(
        F.max("page_start").alias("_depth"), F.min("search_id").alias("search_id"))
    expected = crawls.select(
        "crawl_id", "search_id",
        F.explode(F.sequence(F.lit(0), F.col("_depth"), F.lit(OFFSET_STEP))).alias("page_start"))
    stored = (search_pages.filter(F.col("html").isNotNull())
              .select(*PAGE_KEY).distinct())
    missing = expected.join(stored, PAGE_KEY, "left_anti")
    return (missing.join(searches.select("search_id", F.col("url").alias("_search_url")),
                         "search_id")
            .select("crawl_id", F.col("page_start").cast("int").alias("page_start"),
                    F.concat(F.col("_search_url"), F.lit("&start="),
                             F.col("page_start").cast("string")).alias("url")))


def crawl_starts(search_pages: DataFrame) -> DataFrame:
    """Per crawl its search and when its first page was fetched."""
    return search_pages.groupBy("crawl_id").agg(
        F.min("search_id").alias("search_id"), F.min("fetched_at").alias("started_at"))


def crawl_summary(search_pages: DataFrame) -> DataFrame:
    """Per crawl: pages stored, kept, broken, distinct listings and listings new to
    its search."""
    listings, parsed = parse_archive(search_pages)
    pages = crawl_cutoff_pages(search_pages, listings, parsed)
    per_crawl_pages = pages.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("keep"), 1)).alias("kept"),
        F.count(F.when(F.col("broken"), 1)).alias("broken"))
    starts = crawl_starts(search_pages)
    crawl_fps = (listings.filter(F.col("error").isNull())
                 .select("crawl_id", "FingerPrint").distinct())
    n_listings = crawl_fps.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("listings"))
    # The earliest crawl of a search that surfaced a fingerprint gets it as new.
    first_crawl = (crawl_fps.join(starts, "crawl_id")
                   .groupBy("search_id", "FingerPrint")
                   .agg(F.min(F.struct("started_at", "crawl_id")).alias("_first")))
    n_new = (first_crawl.groupBy(F.col("_first.crawl_id").alias("crawl_id"))
             .agg(F.count(F.lit(1)).alias("new_listings")))
    return (starts.join(per_crawl_pages, "crawl_id", "left")
            .join(n_listings, "crawl_id", "left")
            .join(n_new, "crawl_id", "left")
            .select("crawl_id", "search_id", "started_at",
                    F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
                    F.coalesce("broken", F.lit(0)).cast("bigint").alias("broken"),
                    F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                    F.coalesce("new_listings", F.lit(0)).cast("bigint").alias("new_listings")))


def listing_sightings(search_pages: DataFrame) -> DataFrame:
    """Per fingerprint: first and last sighting, crawls, pages and the first crawl."""
    good = archive_listings(search_pages).filter(F.col("error").isNull())
    return (good.groupBy("FingerPrint")
            .agg(F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"),
                 F.countDistinct("crawl_id").alias("crawls"),
                 F.countDistinct("crawl_id", "page_start").alias("pages"),
                 F.min(F.struct("fetched_at", "crawl_id")).alias("_first"))
            .select("FingerPrint", "first_seen", "last_seen", "crawls", "pages",
                    F.col("_first.crawl_id").alias("first_crawl_id")))


def _previous_crawls(search_pages: DataFrame) -> DataFrame:
    """``(crawl_id, prev_crawl_id)`` for each crawl with an earlier crawl of its search,
    crawls ordered by start time, then id, day by day within each search."""
    starts = crawl_starts(search_pages)
    return (with_previous(starts, ["search_id"], ["started_at", "crawl_id"],
                          R.utc_day(F.col("started_at")), ["crawl_id"])
            .filter(F.col("prev_crawl_id").isNotNull())
            .select("crawl_id", "prev_crawl_id"))


def crawl_listing_changes(search_pages: DataFrame) -> DataFrame:
    """Listings that appeared or disappeared between consecutive crawls of a search.

    One row per crawl with a previous crawl of its search and per fingerprint in
    exactly one of the two crawls' listing sets: ``change`` is ``added`` when only
    the later crawl shows it and ``dropped`` when only the earlier one did (the
    posting was likely filled or expired). Both sides are keyed by
    ``(crawl pair, fingerprint)``, so the set differences are anti-joins on
    unique keys.
    """
    good = archive_listings(search_pages).filter(F.col("error").isNull())
    crawl_fps = good.select("crawl_id", "FingerPrint").distinct()
    pairs = _previous_crawls(search_pages)
    later = pairs.join(crawl_fps, "crawl_id")
    earlier = pairs.join(crawl_fps.withColumnRenamed("crawl_id", "prev_crawl_id"),
                         "prev_crawl_id")
    key = ["crawl_id", "prev_crawl_id", "FingerPrint"]
    added = later.join(earlier, key, "left_anti").select(*key, F.lit("added").alias("change"))
    dropped = earlier.join(later, key, "left_anti").select(*key,
                                                           F.lit("dropped").alias("change"))
    return added.unionByName(dropped)


def crawl_overlap(search_pages: DataFrame) -> DataFrame:
    """Per crawl with a previous crawl of its search: shared listings and Jaccard index.

    The previous crawl is found on crawl metadata (one row per crawl), ordered
    day by day within each search; the set intersection is an equi-join on
    ``(crawl, fingerprint)``, whose keys are unique on both sides.
    """
    good = archive_listings(search_pages).filter(F.col("error").isNull())
    crawl_fps = good.select("crawl_id", "FingerPrint").distinct()
    sizes = crawl_fps.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("_size"))
    pairs = _previous_crawls(search_pages)
    prev_fps = crawl_fps.select(F.col("crawl_id").alias("prev_crawl_id"), "FingerPrint")
    shared = (pairs.join(crawl_fps, "crawl_id")
              .join(prev_fps, ["prev_crawl_id", "FingerPrint"])
              .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("_shared")))
    out = (pairs.join(shared, "crawl_id", "left")
           .join(sizes, "crawl_id", "left")
           .join(sizes.select(F.col("crawl_id").alias("prev_crawl_id"),
                              F.col("_size").alias("_prev_size")), "prev_crawl_id", "left")
           .select("crawl_id", "prev_crawl_id",
                   F.coalesce("_shared", F.lit(0)).cast("bigint").alias("shared"),
                   F.coalesce("_size", F.lit(0)).alias("_a"),
                   F.coalesce("_prev_size", F.lit(0)).alias("_b")))
    union = F.col("_a") + F.col("_b") - F.col("shared")
    return out.select("crawl_id", "prev_crawl_id", "shared",
                      F.when(union == 0, F.lit(0.0))
                      .otherwise(F.col("shared") / union).cast("double").alias("jaccard"))


def sponsored_listings(search_pages: DataFrame, min_share: float = 0.5,
                       min_pages: int = 4) -> DataFrame:
    """Fingerprints shown on at least ``min_share`` of the readable pages of a crawl
    with at least ``min_pages`` readable pages."""
    listings, parsed = parse_archive(search_pages)
    readable = _readable_pages(parsed, listings)
    shown = (listings.filter(F.col("error").isNull())
             .groupBy("crawl_id", "FingerPrint")
             .agg(F.countDistinct("page_start").alias("_shown")))
    shares = (shown.join(readable.filter(F.col("_readable") >= min_pages), "crawl_id")
              .withColumn("share", F.col("_shown") / F.col("_readable"))
              .filter(F.col("share") >= min_share))
    return shares.groupBy("FingerPrint").agg(
        F.count(F.lit(1)).alias("crawls_flagged"),
        F.max("share").cast("double").alias("max_share"))


def _readable_pages(parsed_pages: DataFrame, listings: DataFrame) -> DataFrame:
    """Per crawl: distinct pages whose chosen fetch has the card list."""
    no_container = listings.filter(F.col("error") == "no_container").select(*PAGE_KEY)
    return (parsed_pages.join(no_container, PAGE_KEY, "left_anti")
            .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("_readable")))


def listings_per_search(search_pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Per saved search: distinct listings its crawls surfaced, and those no other
    search surfaced."""
    good = archive_listings(search_pages).filter(F.col("error").isNull())
    search_fps = good.select("search_id", "FingerPrint").distinct()
    spread = search_fps.groupBy("FingerPrint").agg(F.count(F.lit(1)).alias("_searches"))
    per_search = (search_fps.join(spread, "FingerPrint")
                  .groupBy("search_id")
                  .agg(F.count(F.lit(1)).alias("listings"),
                       F.count(F.when(F.col("_searches") == 1, 1)).alias("exclusive")))
    return (searches.select("search_id", "query")
            .join(per_search, "search_id", "left")
            .select("search_id", "query",
                    F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
                    F.coalesce("exclusive", F.lit(0)).cast("bigint").alias("exclusive")))


def export_lines(search_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listing-file lines of the kept pages, and the kept pages themselves.

    Returns ``(lines, kept_pages)``: ``lines`` has one row per listing of a kept
    page with ``line_no`` its position by ``card_pos``; ``kept_pages`` lists every
    kept page, including those without listings (which get an empty file).
    """
    listings, parsed = parse_archive(search_pages)
    kept = (crawl_cutoff_pages(search_pages, listings, parsed)
            .filter(F.col("keep")).select(*PAGE_KEY))
    good = listings.filter(F.col("error").isNull()).join(kept, PAGE_KEY, "left_semi")
    # A page holds at most a few dozen cards, so numbering within a page is bounded.
    line_order = Window.partitionBy(*PAGE_KEY).orderBy("card_pos")
    lines = good.select(
        *PAGE_KEY, "card_pos",
        (F.row_number().over(line_order) - 1).cast("int").alias("line_no"),
        R.encode_listing_record(F.col("JobTitle"), F.col("Company"), F.col("Location"),
                                F.col("Url"), F.col("FingerPrint")).alias("value"))
    return lines, kept
