"""Archive jobs on Spark against plain-Python versions written from their rules."""

import pytest

import brute_archive as B
from compare import diff
from gleaner.operators import crawl
from gleaner.plans import archive


def assert_same(expected, actual_df):
    actual = [tuple(r) for r in actual_df.collect()]
    missing, extra = diff(expected, actual)
    assert not missing and not extra, (missing, extra)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request, spark):
    data_dir = request.getfixturevalue(request.param)
    pages = B.load(data_dir, "search_pages")
    return data_dir, pages


def test_extract_job_cards(spark, data):
    data_dir, pages = data
    assert_same(B.cards(pages), archive.extract_job_cards(spark, data_dir))


def test_crawl_extract_listings(spark, data):
    data_dir, pages = data
    cols = crawl.LISTING_OUT
    expected = [tuple(r[c] for c in cols) for r in B.listings(pages)]
    assert_same(expected, archive.crawl_extract_listings(spark, data_dir))


def test_crawl_cutoff(spark, data):
    data_dir, pages = data
    expected = [(c, p, n, keep) for (c, p), (n, keep, _) in B.cutoff(pages).items()]
    assert_same(expected, archive.crawl_cutoff(spark, data_dir))


def test_crawl_summary(spark, data):
    data_dir, pages = data
    assert_same(B.crawl_summary(pages), archive.crawl_summary(spark, data_dir))


def test_listing_sightings(spark, data):
    data_dir, pages = data
    assert_same(B.sightings(pages), archive.listing_sightings(spark, data_dir))


def test_crawl_overlap(spark, data):
    data_dir, pages = data
    assert_same(B.overlap(pages), archive.crawl_overlap(spark, data_dir))


def test_crawl_listing_changes(spark, data):
    data_dir, pages = data
    assert_same(B.listing_changes(pages), archive.crawl_listing_changes(spark, data_dir))


def test_sponsored_listings(spark, data):
    data_dir, pages = data
    assert_same(B.sponsored(pages), archive.sponsored_listings(spark, data_dir))


def test_listings_per_search(spark, data):
    data_dir, pages = data
    searches = B.load(data_dir, "searches")
    assert_same(B.per_search(pages, searches), archive.listings_per_search(spark, data_dir))


def test_broken_search_pages(spark, data):
    data_dir, pages = data
    assert_same(B.broken_fetches(pages), archive.broken_search_pages(spark, data_dir))


def test_export_lines_and_files(spark, data):
    data_dir, pages = data
    assert_same(B.export_lines(pages), archive.crawl_export_listing_files(spark, data_dir))
