"""Crawling saved searches anew with a caller's fetch function.

A crawl reads its result pages one after another, since each page decides whether
the next is fetched; different searches are crawled in parallel tasks. The cards
are checkpointed as soon as they are read, so using them again fetches nothing.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.functions import html as H
from gleaner.functions import records as R
from gleaner.operators.crawl import FIRST_OFFSET, LAST_OFFSET, OFFSET_STEP, fingerprinted
from gleaner.operators.fetch import Fetcher
from gleaner.session import ship_package
from gleaner.sources.workspace import checkpoint_frame

_COLUMNS = ["url", "page_start", "outcome", "card_pos", "raw_title", "Company", "Location", "href"]
_SCHEMA = ("url string, page_start int, outcome string, card_pos int, raw_title string, Company string, "
           "Location string, href string")


def _crawl(url: str, fetch: Fetcher, pause: tuple[float, float]) -> list[tuple]:
    """The pages of one search, each with its outcome, and their complete cards."""
    rows, seen = [], set()
    for start in range(FIRST_OFFSET, LAST_OFFSET + 1, OFFSET_STEP):
        if start > FIRST_OFFSET:
            time.sleep(random.uniform(*pause))
        try:
            status, html = fetch(f"{url}&start={start}")
        except Exception:  # whatever a fetch function raises is a failed page
            status, html = None, None
        failed = status != 200 or html is None
        error, cards = (None, []) if failed else H.extract_cards(html)
        outcome = "failed" if failed else "unreadable" if error else "read"
        rows.append((url, start, outcome) + (None,) * 5)
        cards = [card[:5] for card in cards if card[5] is None]
        rows += [(url, start, None) + card for card in cards]
        # Equal texts have equal fingerprints.
        shown = {title.removeprefix("new") + company + location + R.SITE_ORIGIN + href
                 for _, title, company, location, href in cards}
        if shown <= seen:
            break
        seen |= shown
    return rows


def crawl_searches(searches: DataFrame, make_fetcher: Callable[[], Fetcher],
                   pause: tuple[float, float] = (2.0, 5.0), partitions: int = 64
                   ) -> tuple[DataFrame, DataFrame]:
    """``(listings, pages)`` of a new crawl of every active search.

    A crawl ends with its first page that fails, lacks the card list or shows no
    unseen listing. ``listings`` has one row per listing and page; ``pages`` has
    ``search_id, page_start, outcome`` (``read``, ``failed`` or ``unreadable``) of each page that
    was fetched. ``make_fetcher`` is called once per task, and each task waits between
    ``pause[0]`` and ``pause[1]`` seconds between two pages of a search. Searches with
    the same URL share one crawl.
    """
    spark = searches.sparkSession
    ship_package(spark)
    active = searches.filter("active").select("search_id", "url").distinct()

    def run(batches):
        fetch = make_fetcher()
        for pdf in batches:
            for url in pdf["url"]:
                frame = pd.DataFrame(_crawl(url, fetch, pause), columns=_COLUMNS)
                yield frame.astype({"card_pos": "Int32"})

    crawled = checkpoint_frame(spark, active.select("url").distinct().repartition(partitions, "url")
                               .mapInPandas(run, _SCHEMA))
    crawled = active.join(crawled, "url")
    pages = crawled.filter("outcome IS NOT NULL").select("search_id", "page_start", "outcome")
    fields = ["JobTitle", "Company", "Location", "Url"]
    listings = (fingerprinted(crawled.filter("outcome IS NULL").drop("url"))
                .groupBy("search_id", "page_start", "FingerPrint")
                .agg(F.min("card_pos").alias("card_pos"), F.max_by(F.struct(*fields), "card_pos").alias("last"))
                .select("search_id", "page_start", "card_pos", "last.*", "FingerPrint"))
    return listings, pages
