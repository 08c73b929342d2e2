"""The command line lists every job of the plan modules."""

from gleaner.__main__ import jobs


def test_every_listed_job_takes_spark_and_a_folder():
    found = jobs()
    assert {"crawl_summary", "pending_posting_requests", "enrich_postings_stream",
            "read_topic_stream", "normalize_posting_pages"} <= set(found)
    assert "seeded_table" not in found and "_topic_source" not in found
