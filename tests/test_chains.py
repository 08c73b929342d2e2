"""Jobs that chain several steps, checked against the steps composed in one batch."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from compare import diff
from gleaner.operators import crawl, merge, postings
from gleaner.plans import ingest, table
from gleaner.sources.tables import read_table

# Characters with the Unicode White_Space property.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b))
               + "\u2028\u2029\u202f\u205f\u3000")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_crawl_to_enriched_jobs_equals_the_steps_composed(spark, sf001):
    pages = read_table(spark, sf001, "search_pages")
    jobs = read_table(spark, sf001, "jobs")
    posting_pages = read_table(spark, sf001, "posting_pages")
    lines, _ = crawl.export_lines(pages)
    messages = lines.select("crawl_id", "page_start", "line_no",
                            F.encode("value", "UTF-8").alias("value"))
    merged = merge.merge_insert_new(
        jobs, merge.listing_candidates(messages, ("crawl_id", "page_start", "line_no")))
    requests = merge.pending_requests(merged).select(
        F.lit("get-posting").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"),
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    expected = postings.enrich_jobs(merged, requests, posting_pages)
    got = ingest.crawl_to_enriched_jobs(spark, sf001)
    assert diff(rows(expected), rows(got)) == ([], [])
    before = {r["FingerPrint"]: r["Posting"] for r in jobs.collect()}
    good_urls = {r["url"] for r in posting_pages.filter("http_status = 200 AND html IS NOT NULL")
                 .select("url").collect()}
    for r in got.collect():
        had = before.get(r["FingerPrint"]) is not None
        assert (r["Posting"] is not None) == (had or r["Url"] in good_urls)
        if had:
            assert r["Posting"] == before[r["FingerPrint"]]


def test_company_name_variants(spark, odd):
    companies = Counter(r["Company"] for r in read_table(spark, odd, "jobs").collect())
    groups = defaultdict(list)
    for name, n in companies.items():
        groups[name.strip(WHITE_SPACE).lower()].append(n)
    expected = {(k, len(v), sum(v)) for k, v in groups.items() if len(v) > 1}
    got = {tuple(r) for r in table.company_name_variants(spark, odd).collect()}
    assert got == expected


def test_normalized_pages_match_the_page_helper(spark, odd):
    import hashlib

    from gleaner.functions import html as H
    from gleaner.plans import postings as P
    pages = {r["fetch_id"]: r["html"] for r in read_table(spark, odd, "posting_pages")
             .filter("http_status = 200 AND html IS NOT NULL").collect()}
    got = P.normalize_posting_pages(spark, odd).collect()
    assert len(got) == len(pages)
    for r in got:
        assert r["Posting"] == H.normalize_html(pages[r["fetch_id"]])
        assert r["PostingFingerPrint"] == hashlib.sha256(r["Posting"].encode()).hexdigest()


def test_posting_request_latency_against_a_scan(spark, odd):
    from gleaner.plans import postings as P
    requests = read_table(spark, odd, "posting_requests").collect()
    fetches = [r for r in read_table(spark, odd, "posting_pages").collect()
               if r["http_status"] == 200 and r["html"] is not None]
    by_url = defaultdict(list)
    for f in fetches:
        by_url[f["url"]].append((f["fetched_at"], f["fetch_id"]))
    expected = set()
    for r in requests:
        url = bytes(r["value"]).decode("utf-8")
        later = sorted(x for x in by_url.get(url, []) if x[0] >= r["timestamp"])
        first = later[0] if later else (None, None)
        expected.add((r["partition"], r["offset"], first[1], first[0]))
    got = {(r["partition"], r["offset"], r["fetch_id"], r["fetched_at"])
           for r in P.posting_request_latency(spark, odd).collect()}
    assert got == expected
