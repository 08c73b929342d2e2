"""Stream-reading steps deliver every input row exactly once."""

from compare import diff
from gleaner.plans import steps
from gleaner.sources.tables import read_table


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_read_topic_stream_delivers_the_topic(spark, odd):
    expected = read_table(spark, odd, "listing_messages")
    assert diff(rows(expected), rows(steps.read_topic_stream(spark, odd))) == ([], [])


def test_read_topic_throttled_delivers_the_topic(spark, odd):
    expected = read_table(spark, odd, "posting_requests")
    assert diff(rows(expected), rows(steps.read_topic_throttled(spark, odd))) == ([], [])


def test_read_table_stream_delivers_every_listing(spark, odd):
    jobs = read_table(spark, odd, "jobs").select("JobTitle", "Company", "Location", "Url",
                                                 "FingerPrint")
    assert diff(rows(jobs), rows(steps.read_table_stream(spark, odd))) == ([], [])
