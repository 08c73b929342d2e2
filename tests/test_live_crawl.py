"""Crawling with a fetch function. The pages are made up for the test."""

import os

from gleaner.plans import archive
from test_listing_texts import results_page


def test_crawls_stop_and_fetch_each_page_once(spark, tmp_path):
    site = {"a&start=0": results_page(("x", None), ("y", None)), "a&start=10": results_page(("x", None), ("z", None)),
            "a&start=20": results_page(("z", None), ("z", None)), "a&start=30": results_page(("never", None)),
            "b&start=0": "<p>challenge</p>", "c&start=0": results_page(("x", None))}
    log = str(tmp_path / "fetched")

    def make_fetcher():
        def fetch(url):
            with open(log, "a") as out:
                out.write(url + "\n")
            return 200, site[url]
        return fetch

    searches = spark.createDataFrame([(1, "a", True), (2, "b", True), (3, "c", True), (4, "d", False), (5, "a", True)],
                                     "search_id bigint, url string, active boolean")
    work = str(tmp_path / "work")
    got = archive.crawl_to_files(searches, make_fetcher, work, pause=(0, 0)).collect()
    found = {(r.search_id, r.page_start, r.card_pos, r.Url.rsplit("/")[-1]) for r in got}
    crawl_a = [(0, 0, "x"), (0, 1, "y"), (10, 0, "x"), (10, 1, "z"), (20, 0, "z")]
    assert found == {(s, *r) for s in (1, 5) for r in crawl_a} | {(3, 0, 0, "x")} and len(got) == len(found)
    assert sorted(open(log).read().split()) == ["a&start=0", "a&start=10", "a&start=20", "b&start=0", "c&start=0",
                                                "c&start=10"]
    assert sorted(n for n in os.listdir(f"{work}/files") if n.endswith(".csv") and n[0] != ".") == [
        "1-0.csv", "1-10.csv", "1-20.csv", "3-0.csv", "5-0.csv", "5-10.csv", "5-20.csv"]
    broken = {tuple(r) for r in spark.read.parquet(f"{work}/broken_pages").collect()}
    assert broken == {(2, 0, "unreadable"), (3, 10, "failed")}
