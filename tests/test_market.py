"""Reports on jobs against plain versions, from the archive's extracted listings."""

import os
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gleaner.operators import crawl, identity, market, postings
from gleaner.plans import archive
from gleaner.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def listings(spark, data_dir):
    return [r for r in archive.crawl_extract_listings(spark, data_dir).collect() if r["error"] is None]


@pytest.fixture(scope="module")
def salaries(spark, data_dir):
    return {r["FingerPrint"]: r for r in archive.listing_salaries(spark, data_dir).collect()}


def words(title):
    found = ("".join(c if c.isalpha() or c.isdecimal() or c in "+#.-" else " " for c in title.lower())).split()
    return {w for w in (re.sub(r"[.\-]+$", "", x) for x in found) if any(c.isalnum() for c in w)}


def test_pay_by_title_word(spark, data_dir, listings, salaries):
    owners = defaultdict(set)
    for r in listings:
        for w in words(r["JobTitle"]):
            owners[w].add(r["FingerPrint"])
    pay = {k: float(r["low"] + r["high"]) / 2 for k, r in salaries.items() if r["period"] == "year" and r["low"] is not None}
    expected = {}
    for w, own in owners.items():
        paid = [pay[x] for x in own if x in pay]
        expected[w] = (len(own), len(paid), statistics.median(paid) if paid else None)
    got = {r["word"]: (r["listings"], r["paid"], r["median_pay"]) for r in archive.pay_by_title_word(spark, data_dir).collect()}
    assert got == expected


def test_words_of_titles(spark):
    titles = spark.createDataFrame([("f", "Sr. C++/.NET Développeur (H-F) - #1 -- ++")], "FingerPrint string, JobTitle string")
    assert {r["word"] for r in market.title_words(titles).collect()} == {"sr", "c++", ".net", "développeur", "h-f", "#1"}


def test_listing_lifetimes(spark, data_dir, listings):
    starts = {r["crawl_id"]: r for r in crawl.crawl_starts(read_table(spark, data_dir, "search_pages")).collect()}
    shown = defaultdict(set)
    for r in listings:
        shown[r["crawl_id"]].add(r["FingerPrint"])
    crawls = defaultdict(list)
    for c in shown:
        crawls[starts[c]["search_id"]].append((starts[c]["started_at"], c))
    expected = []
    for search, own in crawls.items():
        own.sort()
        days = []
        for f in set().union(*(shown[c] for _, c in own)):
            at = [i for i, (_, c) in enumerate(own) if f in shown[c]]
            over = at[-1] + 1 < len(own)
            days.append(((own[at[-1] + over][0] - own[at[0]][0]).days, over))
        survival = 1.0
        for d in sorted({d for d, over in days if over}):
            at_risk, ended = sum(x >= d for x, _ in days), sum(x == d and over for x, over in days)
            survival *= 1 - ended / at_risk
            expected.append((search, d, at_risk, ended, round(survival, 9)))
    got = [(*r[:4], round(r[4], 9)) for r in archive.listing_lifetimes(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_job_catalogue(spark, data_dir, salaries):
    jobs = read_table(spark, data_dir, "jobs").dropDuplicates(["FingerPrint"])
    group = {r["FingerPrint"]: r["group_id"] for r in identity.canonical_listing_groups(spark, jobs).collect()}
    seen = {r["FingerPrint"]: r for r in archive.listing_sightings(spark, data_dir).collect()}
    text = {r["FingerPrint"]: r["description"] for r in postings.extract_posting_details(jobs).collect()}
    status = {}
    for r in read_table(spark, data_dir, "posting_pages").drop("html").collect():
        status[r["url"]] = max(status.get(r["url"], (r["fetched_at"], -1)), (r["fetched_at"], r["fetch_id"], r["http_status"]))
    members = defaultdict(list)
    for r in jobs.collect():
        if r["FingerPrint"]:
            members[group[r["FingerPrint"]]].append(r)
    got = {r["group_id"]: r for r in archive.job_catalogue(spark, data_dir).collect()}
    assert got.keys() == members.keys()
    for g, own in members.items():
        own.sort(key=lambda r: r["FingerPrint"])
        own.sort(key=lambda r: seen[r["FingerPrint"]]["last_seen"].timestamp() if r["FingerPrint"] in seen else 0, reverse=True)
        texts = [t for r in own if (t := text.get(r["FingerPrint"]))]
        pays = [s for r in own if (s := salaries.get(r["FingerPrint"])) and s["low"] is not None]
        times = [seen[r["FingerPrint"]] for r in own if r["FingerPrint"] in seen]
        fetched = [status[r["Url"]] for r in own if r["Url"] in status]
        assert tuple(got[g]) == (
            g, len(own), *(own[0][c] for c in ("JobTitle", "Company", "Location", "Url")), texts[0] if texts else None,
            *((pays[0][c] for c in ("low", "high", "period")) if pays else (None,) * 3),
            min((t["first_seen"] for t in times), default=None), max((t["last_seen"] for t in times), default=None),
            bool(fetched) and max(fetched)[2] == 410)
