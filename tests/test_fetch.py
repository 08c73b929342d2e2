"""Fetching with a caller's fetch function: each distinct URL once, failures reported."""

import time
from collections import Counter

from pyspark import TaskContext

from gleaner.operators.fetch import fetch_pages, fetched_pages

# Made-up pages standing in for a site.
SITE = {"https://s.test/a": (200, "<p>a</p>"), "https://s.test/b": (429, "slow down"),
        "https://s.test/c": (200, None), "https://s.test/empty": (200, "")}
REQUESTS = [("k1", "https://s.test/a"), ("k2", "https://s.test/a"), ("k3", "https://s.test/b"),
            ("k4", "https://s.test/c"), ("k5", "https://s.test/missing"), ("k6", "https://s.test/empty"), ("k7", ""), (None, None)]


def fetcher_counting(calls, last_url=None):
    """Answers from ``SITE``; ends the run at ``last_url``, as a lost machine would."""
    def make_fetcher():
        def fetch(url):
            calls.add(1)
            if url is not None and url == last_url:
                raise SystemExit("the process ends here")
            if url not in SITE:
                raise ConnectionError(url)
            return SITE[url]
        return fetch
    return make_fetcher


def by_key(result):
    return {r["key"]: (r["http_status"], r["html"], r["error"]) for r in result.collect()}


EXPECTED = {"k1": (200, "<p>a</p>", None), "k2": (200, "<p>a</p>", None), "k3": (429, None, "status 429"),
            "k4": (200, None, "status 200"), "k5": (None, None, "error: ConnectionError"), "k6": (200, "", None),
            "k7": (None, None, "error: ConnectionError"), None: (None, None, "error: ConnectionError")}


def test_each_url_is_fetched_once_also_by_a_second_start(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)
    requests = spark.createDataFrame(REQUESTS, "key string, url string")
    folder = str(tmp_path / "pages")
    for _ in range(2):
        result = fetch_pages(requests, fetcher_counting(calls), folder, tasks_per_host=3)
        assert result.count() == len(REQUESTS) and by_key(result) == EXPECTED
        assert calls.value == 7


def test_a_run_that_breaks_off_keeps_its_pages(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)
    requests = spark.createDataFrame(REQUESTS, "key string, url string")
    folder = str(tmp_path / "pages")
    try:
        fetch_pages(requests, fetcher_counting(calls, "https://s.test/b"), folder, tasks_per_host=1).count()
        raise AssertionError("the run should have broken off")
    except Exception as exc:
        assert not isinstance(exc, AssertionError)
    before = fetched_pages(spark, folder).count()
    again = spark.sparkContext.accumulator(0)
    assert by_key(fetch_pages(requests, fetcher_counting(again), folder)) == EXPECTED
    assert again.value == 7 - before


def test_pause_between_fetches_from_one_host(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)
    urls = [(str(i), f"https://{host}.test/{i}") for host in ("one", "two") for i in range(4)]
    requests = spark.createDataFrame(urls, "key string, url string")
    start = time.monotonic()
    fetch_pages(requests, fetcher_counting(calls), str(tmp_path / "pages"), pause=0.5, tasks_per_host=1)
    assert time.monotonic() - start > 1.5 and calls.value == 8


def test_a_host_is_shared_evenly_by_its_tasks(spark, tmp_path):
    requests = spark.range(1600).selectExpr("id AS key", "concat('https://one.test/', id) AS url")
    fetched = fetch_pages(requests, lambda: lambda url: (200, str(TaskContext.get().partitionId())), str(tmp_path / "pages"),
                          tasks_per_host=16)
    pages = Counter(r["html"] for r in fetched.collect())
    assert len(pages) == 16 and max(pages.values()) < 200
