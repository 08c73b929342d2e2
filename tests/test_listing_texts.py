"""Salaries, posting texts, search and tracing of listings, against plain Python versions.

The pages and jobs below are made up for the tests.
"""

import datetime as dt
import math
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gleaner.functions import html as H
from gleaner.operators.crawl import listing_salaries
from gleaner.operators.postings import extract_posting_details
from gleaner.operators.search import search_jobs
from gleaner.plans import archive, table
from gleaner.sources.tables import read_table


def results_page(*salaries):
    cards = "".join(
        f'<li><table class="{H.CARD_TABLE_CLASS}"><td class="resultContent"><h2 class="jobTitle">'
        f'<a href="/{name}">Cook</a></h2><span class="companyName">Inn</span><div class="companyLocation">Town</div>'
        + (f'<div class="x {H.SALARY_CLASS}"><b>{text}</b></div>' if text is not None else "") + "</td></table></li>"
        for name, text in salaries)
    return f'<div id="{H.CARDS_CONTAINER_ID}"><ul class="{H.RESULTS_LIST_CLASS}">{cards}</ul></div>'


def test_the_latest_stated_salary_counts(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    pages = spark.createDataFrame([
        (1, 1, 0, day(1), results_page(("a", "$50,000&ndash;$60,000.50 a year"), ("b", "$20 an hour"), ("c", None))),
        (1, 2, 0, day(2), results_page(("a", None), ("b", "$21"), ("b", "From $22.5 an hour "), ("d", "Great pay"))),
        (1, 3, 0, day(3), None), (1, 4, 0, day(3), "<p>challenge</p>"),
    ], "search_id bigint, crawl_id bigint, page_start int, fetched_at timestamp, html string")
    got = {(r.salary_text, r.shown_at.day, r.low, r.high, r.period) for r in listing_salaries(pages).collect()}
    assert got == {("$50,000–$60,000.50 a year", 1, Decimal("50000.00"), Decimal("60000.50"), "year"),
                   ("From $22.5 an hour ", 2, Decimal("22.50"), Decimal("22.50"), "hour"),
                   ("Great pay", 2, None, None, None)}
    assert listing_salaries(pages.limit(0)).count() == 0


def test_posting_texts(spark):
    posting = ('<h1>\n <b>Chef</b> &amp; baker\n</h1><div id="jobDescriptionText"><p> Bake  bread </p><!-- no -->'
               '<script>x()</script><ul><li>Nights</li></ul></div><span class="a date"></span>')
    jobs = spark.createDataFrame([("a", posting), ("b", ""), ("c", None), ("d", "<p>gone</p>")],
                                 "FingerPrint string, Posting string")
    got = {r[0]: tuple(r[1:]) for r in extract_posting_details(jobs).collect()}
    assert got == {"a": ("Chef\n& baker", "Bake  bread\nNights", ""), "b": (None,) * 3, "d": (None,) * 3}


def brute_search(searches, jobs):
    split = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text or "")]
    texts = [(j.FingerPrint, Counter(w for part in (
        j.JobTitle, j.Company, j.Location, H.posting_details(j.Posting or "")[1]) for w in split(part))) for j in jobs]
    mean = sum(sum(c.values()) for _, c in texts) / max(1, len(texts))
    found = {}
    for s in searches:
        query = set(split(s.query))
        for key, count in texts if s.active and query else ():
            if all(count[w] for w in query):
                holding = {w: sum(1 for _, c in texts if c[w]) for w in query}
                found[s.search_id, key] = sum(
                    math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * count[w]
                    / (count[w] + 0.3 + 0.9 * sum(count.values()) / mean) for w, n in holding.items())
    return found


def test_search_matches_a_plain_version(spark, sf001):
    jobs = read_table(spark, sf001, "jobs")
    searches = read_table(spark, sf001, "searches").select("search_id", "query", "active").unionByName(
        spark.createDataFrame([(901, "DÉVELOPPEUR, développeur!", True), (902, "...", True), (903, "nowhereword", True),
                               (904, "developer", False), (905, None, True)],
                              "search_id bigint, query string, active boolean"))
    got = {(r.search_id, r.FingerPrint): r.score for r in search_jobs(searches, jobs).collect()}
    expected = brute_search(searches.collect(), jobs.collect())
    assert expected and got == pytest.approx(expected)
    assert search_jobs(searches, jobs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_traces_agree_with_the_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = archive.trace_listings(spark, data_dir).collect()
    by_key = {r.FingerPrint: r for r in rows}
    assert len(by_key) == len(rows) and "" not in by_key and None not in by_key
    pages = {r.url for r in read_table(spark, data_dir, "posting_pages").collect()
             if r.http_status == 200 and r.html is not None}
    jobs = [r for r in read_table(spark, data_dir, "jobs").collect() if r.FingerPrint]
    keys = lambda flag: {k for k, r in by_key.items() if r[flag]}
    assert keys("in_jobs") == {r.FingerPrint for r in jobs}
    assert keys("fetched") == {r.FingerPrint for r in jobs if r.Url in pages}
    assert keys("enriched") == {r.FingerPrint for r in jobs if r.Posting is not None}
    assert keys("in_archive") == {r[0] for r in archive.crawl_extract_listings(spark, data_dir)
                                  .filter(F.col("error").isNull()).select("FingerPrint").collect()}
    steps = ["in_archive", "on_topic", "in_jobs", "requested", "fetched", "enriched"]
    assert all(r.furthest == [s for s in steps if r[s]][-1] for r in rows)


def test_salaries_and_details_of_the_tables(spark, sf001, odd):
    for data_dir in (sf001, odd):
        salaries = archive.listing_salaries(spark, data_dir)
        assert salaries.filter("low <= high AND period = 'year'").count() == salaries.count() > 0
        details = table.extract_posting_details(spark, data_dir)
        assert details.count() == read_table(spark, data_dir, "jobs").filter("Posting IS NOT NULL").count()
