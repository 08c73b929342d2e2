"""Posting requests, stored posting pages and enrichment of the jobs table.

Posting pages stand in for live fetches: a request's page is the latest
successful stored fetch of its URL. Each distinct URL is resolved once, and the
page HTML is normalized once per chosen page, not once per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions import html as H
from gleaner.functions import records as R
from gleaner.operators.merge import merge_update_postings
from gleaner.operators.ordered import with_next_match, with_previous
from gleaner.session import page_function
from gleaner.sources.workspace import checkpoint_frame

OK_STATUS = 200
GONE_STATUS = 410


def _normalize(html: str | None) -> str | None:
    return None if html is None else H.normalize_html(html)


def normalize_html(html: Column) -> Column:
    """A page rewritten one node per line, indented by depth; a function of the html alone."""
    return page_function(_normalize, "string")(html)


def decoded_requests(requests: DataFrame) -> DataFrame:
    """Request messages with key and value decoded from UTF-8 (invalid bytes give null)."""
    return requests.select("topic", "partition", "offset", "timestamp",
                           R.utf8_text(F.col("key")).alias("key"),
                           R.utf8_text(F.col("value")).alias("url"))


def is_usable() -> Column:
    """Whether a stored fetch has a page (null where the status is unknown)."""
    return (F.col("http_status") == OK_STATUS) & F.col("html").isNotNull()


def fetch_log(posting_pages: DataFrame) -> DataFrame:
    """Every stored fetch without its page: ``url, fetch_id, fetched_at, usable``.

    Telling whether a page is null reads the html column. Pages that come with a column
    ``usable``, as a page store's do, spare that; otherwise a job that needs the log more
    than once should store it (see :func:`stored_fetch_log`).
    """
    usable = F.col("usable") if "usable" in posting_pages.columns else F.coalesce(is_usable(), F.lit(False))
    return posting_pages.select("url", "fetch_id", "fetched_at", usable.alias("usable"))


def stored_fetch_log(posting_pages: DataFrame) -> DataFrame:
    """The fetch log in the shared checkpoint folder, so that pages are read for it only once."""
    return checkpoint_frame(posting_pages.sparkSession, fetch_log(posting_pages))


def usable_pages(log: DataFrame) -> DataFrame:
    """The chosen fetch per URL of a fetch log: status 200 and html, latest ``fetched_at``,
    then highest ``fetch_id``, as ``(url, fetch_id, fetched_at)``.

    Only narrow columns are aggregated (partially, before the shuffle); the html
    of a chosen fetch is joined in by ``fetch_id`` where it is needed.
    """
    best = (log
            .filter("usable")
            .groupBy("url")
            .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_best")))
    return best.select("url", F.col("_best.fetch_id").alias("fetch_id"),
                       F.col("_best.fetched_at").alias("fetched_at"))


def resolve_urls(urls: DataFrame, posting_pages: DataFrame, with_html: bool = True,
                 log: DataFrame | None = None) -> DataFrame:
    """For distinct ``url`` values: the chosen fetch and its html, or an error.

    ``error`` is ``not_fetched`` when the URL was never fetched and ``failed`` when
    no fetch of it succeeded. The html is read only for the chosen fetches of
    the given URLs. ``log`` is the pages' fetch log, if it is at hand.
    """
    # Only fetches of the given URLs matter: cutting the page log down to them
    # first keeps a small batch of requests from aggregating the whole log.
    log = fetch_log(posting_pages) if log is None else log
    relevant = log.join(urls.select("url"), "url", "left_semi")
    fetched = relevant.select("url").distinct().withColumn("_fetched", F.lit(True))
    chosen = urls.join(usable_pages(relevant), "url", "left")
    if with_html:
        pages = posting_pages.select("fetch_id", "html")
        chosen = chosen.join(pages, "fetch_id", "left")
    else:
        chosen = chosen.withColumn("html", F.lit(None).cast("string"))
    return (chosen.join(fetched, "url", "left")
            .select("url", "fetch_id", "html", "fetched_at",
                    F.when(F.col("fetch_id").isNotNull(), F.lit(None).cast("string"))
                    .when(F.col("_fetched").isNull(), F.lit("not_fetched"))
                    .otherwise(F.lit("failed")).alias("error")))


def fetch_posting_pages(requests: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """Each distinct requested ``(key, url)`` with its page, or why there is none."""
    pairs = decoded_requests(requests).select("key", "url").distinct()
    urls = pairs.select("url").distinct()
    resolved = resolve_urls(urls, posting_pages)
    return pairs.join(resolved, "url", "left").select("key", "url", "html", "fetched_at",
                                                      _error_of_request())


def _error_of_request() -> Column:
    """A request's error; a URL that isn't valid text matches no page and was never fetched."""
    return F.when(F.col("url").isNull(), F.lit("not_fetched")).otherwise(F.col("error")).alias("error")


def request_pages(requests: DataFrame, posting_pages: DataFrame, with_html: bool = True,
                  log: DataFrame | None = None) -> DataFrame:
    """Every request message with the resolution of its URL.

    Columns: ``key, url, partition, offset, fetch_id, html, error``.
    """
    reqs = decoded_requests(requests)
    resolved = resolve_urls(reqs.select("url").distinct(), posting_pages, with_html, log)
    return reqs.join(resolved, "url", "left").select(
        "key", "url", "partition", "offset", "fetch_id", "html", _error_of_request())


def resolved_requests(requests: DataFrame, posting_pages: DataFrame,
                      log: DataFrame | None = None) -> DataFrame:
    """Every request message with the chosen fetch of its URL, without the page, or an error:
    ``key, url, partition, offset, fetch_id, fetched_at, error``."""
    reqs = decoded_requests(requests)
    resolved = resolve_urls(reqs.select("url").distinct(), posting_pages, False, log)
    return reqs.join(resolved, "url", "left").select(
        "key", "url", "partition", "offset", "fetch_id", "fetched_at", _error_of_request())


def winning_fetches(requests: DataFrame, posting_pages: DataFrame,
                    log: DataFrame | None = None) -> DataFrame:
    """Per requested key with a usable page: the fetch of its winning request, the one
    with the highest offset, then partition. Columns ``key, offset, partition, fetched_at,
    fetch_id``.

    Chosen on narrow columns only; pages are joined in afterwards by ``fetch_id``.
    """
    reqs = decoded_requests(requests)
    resolved = resolve_urls(reqs.select("url").distinct(), posting_pages, False, log)
    fetched = resolved.filter(F.col("error").isNull()).select("url", "fetched_at", "fetch_id")
    return (reqs.join(fetched, "url")
            .groupBy("key")
            .agg(F.max(F.struct("offset", "partition", "fetched_at", "fetch_id")).alias("_best"))
            .select("key", "_best.*"))


def raw_posting_updates(requests: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """One ``(key, Posting, offset, partition)`` per requested key with a page: the raw
    html of the winning request's page."""
    win = winning_fetches(requests, posting_pages)
    pages = posting_pages.select("fetch_id", F.col("html").alias("Posting"))
    return win.join(pages, "fetch_id").select("key", "Posting", "offset", "partition")


def merge_raw_postings(jobs: DataFrame, requests: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """The jobs table with each requested job's posting set to its raw stored page."""
    return merge_update_postings(jobs, raw_posting_updates(requests, posting_pages))


def normalized_updates(requests: DataFrame, posting_pages: DataFrame,
                       log: DataFrame | None = None) -> DataFrame:
    """One ``(key, Posting, offset, partition, fetched_at, fetch_id)`` per requested key with
    a page.

    The winning request of a key is chosen first, on narrow columns; only the
    pages of winning requests are then joined in and normalized, once per page.
    """
    win = winning_fetches(requests, posting_pages, log)
    pages = (posting_pages.join(win.select("fetch_id").distinct(), "fetch_id", "left_semi")
             .select("fetch_id", normalize_html(F.col("html")).alias("Posting")))
    return win.join(pages, "fetch_id").select("key", "Posting", "offset", "partition", "fetched_at",
                                              "fetch_id")


def enrich_jobs(jobs: DataFrame, requests: DataFrame, posting_pages: DataFrame,
                log: DataFrame | None = None) -> DataFrame:
    """The jobs table with every requested job that has a page given its normalized
    posting and hash, already enriched or not."""
    return merge_update_postings(jobs, normalized_updates(requests, posting_pages, log))


def normalize_posting_pages(posting_pages: DataFrame) -> DataFrame:
    """Every successful stored fetch with its normalized posting and the posting's hash:
    ``fetch_id, url, fetched_at, Posting, PostingFingerPrint``."""
    ok = posting_pages.filter((F.col("http_status") == OK_STATUS) & F.col("html").isNotNull())
    normalized = ok.select("fetch_id", "url", "fetched_at",
                           normalize_html(F.col("html")).alias("Posting"))
    return normalized.withColumn("PostingFingerPrint", R.posting_fingerprint(F.col("Posting")))


def _details(html: str | None) -> tuple:
    return (None,) * 3 if html is None else H.posting_details(html)


def posting_details(posting: Column) -> Column:
    """``heading``, ``description`` and ``posted`` of a posting as plain text, in a struct."""
    return page_function(_details, "heading string, description string, posted string")(posting)


def extract_posting_details(jobs: DataFrame) -> DataFrame:
    """The plain text of each stored posting: ``FingerPrint, heading, description, posted``."""
    return (jobs.filter(F.col("Posting").isNotNull())
            .select("FingerPrint", posting_details(F.col("Posting")).alias("details"))
            .select("FingerPrint", "details.*"))


def failed_requests(requests: DataFrame, posting_pages: DataFrame,
                    log: DataFrame | None = None) -> DataFrame:
    """Requests whose URL has no usable page: ``key, url, partition, offset, error``."""
    return (request_pages(requests, posting_pages, False, log)
            .filter(F.col("error").isNotNull())
            .select("key", "url", "partition", "offset", "error"))


def posting_changes(posting_pages: DataFrame) -> DataFrame:
    """Successful fetches whose html differs from the previous successful fetch of the URL.

    Pages are hashed where they are read, so only narrow rows are ordered; a
    URL's fetches are ordered day by day, so a URL fetched very often is not
    sorted in one task.
    """
    ok = (posting_pages
          .filter((F.col("http_status") == OK_STATUS) & F.col("html").isNotNull())
          .select("url", "fetch_id", "fetched_at",
                  R.posting_fingerprint(F.col("html")).alias("content_hash")))
    with_prev = with_previous(ok, ["url"], ["fetched_at", "fetch_id"],
                              R.utc_day(F.col("fetched_at")), ["fetch_id", "content_hash"])
    return (with_prev.filter(F.col("prev_fetch_id").isNotNull()
                             & (F.col("content_hash") != F.col("prev_content_hash")))
            .select("url", "fetch_id", "fetched_at", "prev_fetch_id", "content_hash",
                    "prev_content_hash"))


def posting_request_latency(requests: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """Per request message, the first successful fetch of its URL at or after the request.

    Columns: ``topic, partition, offset, key, url, requested_at, fetch_id, fetched_at,
    latency_us`` (the last three null while no such fetch exists). Requests and
    fetches are merged into one time line per URL and each request looks forward
    for the next successful fetch, day by day, so no request is paired with every
    fetch of its URL.
    """
    reqs = decoded_requests(requests).select(
        "url", F.col("timestamp").alias("_time"), F.lit(0).alias("_kind"),
        F.col("partition").cast("bigint").alias("_s1"), F.col("offset").alias("_s2"),
        "topic", "partition", "offset", "key", F.lit(None).cast("bigint").alias("fetch_id"))
    fetches = (posting_pages
               .filter((F.col("http_status") == OK_STATUS) & F.col("html").isNotNull())
               .select("url", F.col("fetched_at").alias("_time"), F.lit(1).alias("_kind"),
                       F.lit(0).cast("bigint").alias("_s1"), F.col("fetch_id").alias("_s2"),
                       F.lit(None).cast("string").alias("topic"),
                       F.lit(None).cast("int").alias("partition"),
                       F.lit(None).cast("bigint").alias("offset"),
                       F.lit(None).cast("string").alias("key"), "fetch_id"))
    events = reqs.unionByName(fetches)
    matched = with_next_match(events, ["url"], ["_time", "_kind", "_s1", "_s2"],
                              R.utc_day(F.col("_time")), F.col("_kind") == 1,
                              ["fetch_id", "_time"])
    return (matched.filter(F.col("_kind") == 0)
            .select("topic", "partition", "offset", "key", "url",
                    F.col("_time").alias("requested_at"),
                    F.col("next_fetch_id").alias("fetch_id"),
                    F.col("next__time").alias("fetched_at"),
                    (F.unix_micros("next__time") - F.unix_micros("_time")).alias("latency_us")))


def posting_fetch_outcomes(posting_pages: DataFrame) -> DataFrame:
    """Per UTC day and outcome: fetches and distinct URLs."""
    outcome = F.when(F.col("html").isNull(), F.lit("no_response")).otherwise(
        F.col("http_status").cast("string"))
    return (posting_pages
            .groupBy(R.utc_day(F.col("fetched_at")).alias("day"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("fetches"), F.countDistinct("url").alias("urls")))


def expired_postings(jobs: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """Jobs whose URL answered 410 at its latest fetch."""
    latest = (posting_pages.groupBy("url")
              .agg(F.max(F.struct("fetched_at", "fetch_id", "http_status")).alias("_last"))
              .filter(F.col("_last.http_status") == GONE_STATUS)
              .select(F.col("url").alias("Url"), F.col("_last.fetched_at").alias("expired_at")))
    return jobs.join(latest, "Url").select(
        "FingerPrint", "Url", "expired_at", F.col("Posting").isNotNull().alias("enriched"))


def enrichment_backlog(requests: DataFrame, jobs: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """Per request day: requests, distinct keys, keys known to jobs, still pending, and
    fetchable now."""
    reqs = decoded_requests(requests).withColumn("day", R.utc_day(F.col("timestamp")))
    per_day = reqs.groupBy("day").agg(F.count(F.lit(1)).alias("requests"))
    day_keys = reqs.select("day", "key").distinct()
    good_urls = (posting_pages
                 .filter((F.col("http_status") == OK_STATUS) & F.col("html").isNotNull())
                 .select(F.col("url").alias("Url")).distinct()
                 .withColumn("_good", F.lit(True)))
    job_state = (jobs.select(F.col("FingerPrint").alias("key"), "Url",
                             F.col("Posting").isNull().alias("_pending"))
                 .dropDuplicates(["key"])
                 .join(good_urls, "Url", "left")
                 .select("key", F.lit(True).alias("_known"), "_pending",
                         (F.col("_pending") & F.col("_good").isNotNull()).alias("_fetchable")))
    # (day, key) pairs are distinct and jobs has one row per key, so plain counts
    # of the joined rows are distinct-key counts.
    per_key = (day_keys.join(job_state, "key", "left")
               .groupBy("day")
               .agg(F.count(F.lit(1)).alias("distinct_keys"),
                    F.count(F.when(F.col("_known"), 1)).alias("known"),
                    F.count(F.when(F.col("_pending"), 1)).alias("pending"),
                    F.count(F.when(F.col("_fetchable"), 1)).alias("fetchable")))
    return per_day.join(per_key, "day").select("day", "requests", "distinct_keys", "known",
                                               "pending", "fetchable")


def retry_failed_fetches(jobs: DataFrame, requests: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """Pending jobs that were requested but whose URL has no usable page yet, as requests."""
    requested = decoded_requests(requests).select(F.col("key").alias("FingerPrint")).distinct()
    good_urls = (posting_pages
                 .filter((F.col("http_status") == OK_STATUS) & F.col("html").isNotNull())
                 .select(F.col("url").alias("Url")).distinct())
    return (jobs.filter(F.col("Posting").isNull())
            .join(requested, "FingerPrint", "left_semi")
            .join(good_urls, "Url", "left_anti")
            .select(F.col("FingerPrint").alias("key"), F.col("Url").alias("value"))
            .dropDuplicates(["key"]))
