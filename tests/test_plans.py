"""Physical plans: filters and column pruning reach the scans, and html is read once."""

import re

from gleaner.plans import archive, ingest, postings, table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df):
    """The column lists of every Parquet scan in the plan."""
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(df))


def test_pending_requests_push_the_null_filter_and_prune_columns(spark, sf001):
    df = ingest.pending_posting_requests(spark, sf001)
    text = plan_text(df)
    assert "IsNull(Posting)" in text
    for schema in read_schemas(df):
        assert "timestampType" not in schema and "PostingFingerPrint" not in schema


def test_crawl_reports_read_html_only_to_parse(spark, sf001):
    for job in (archive.crawl_summary, archive.crawl_cutoff, archive.sponsored_listings):
        df = job(spark, sf001)
        assert all("html" not in s for s in read_schemas(df)), job.__name__


def test_jobs_reports_read_only_the_columns_they_use(spark, sf001):
    schemas = read_schemas(table.company_listing_counts(spark, sf001))
    assert schemas and all("JobTitle" not in s and "Url" not in s for s in schemas)


def test_posting_resolution_reads_html_only_for_chosen_fetches(spark, sf001):
    df = postings.fetch_posting_pages(spark, sf001)
    schemas = read_schemas(df)
    with_html = [s for s in schemas if "html" in s]
    assert len(with_html) >= 1
    assert any(s.startswith("fetch_id:bigint,html:string") for s in with_html)
