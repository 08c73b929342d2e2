"""Properties of ingest: batch boundaries and repetition do not change the table."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import diff
from gleaner.operators import merge
from gleaner.plans import ingest
from gleaner.streaming import jobs as streams
from pyspark.sql import functions as F

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
JOBS = ("JobTitle string, Company string, Location string, Url string, FingerPrint string, "
        "Posting string, PostingFingerPrint string")


def made_up_messages(listing_ids, junk):
    """Made-up listing lines: each id always renders to the same fields, plus junk lines."""
    values = []
    for i in listing_ids:
        fields = [f"Title {i}", f"Company {i % 3}", "Town, QC", f"https://s.test/viewjob?jk={i}"]
        fp = "fp" + str(i)
        values.append(('"' + '","'.join(fields + [fp]) + '"\n').encode())
    values += [b"not a record", None, b'"a","","c","d","e"'][:junk]
    return [("job-listing", 0, n, None, None, v) for n, v in enumerate(values)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=25), st.integers(0, 3),
       st.lists(st.integers(0, 24), max_size=3))
def test_batches_and_repeats_do_not_change_the_table(spark, ids, junk, cuts):
    rows = made_up_messages(ids, junk)
    messages = spark.createDataFrame(rows, SCHEMA)
    jobs = spark.createDataFrame(
        [("Title 0", "Company 0", "Town, QC", "https://s.test/viewjob?jk=0", "fp0", "<p>x</p>",
          None)], JOBS)
    expected = [tuple(r) for r in merge.merge_insert_new(
        jobs, merge.listing_candidates(messages)).collect()]
    table = ingest.seeded_table(spark, jobs, os.path.join(tempfile.mkdtemp(), "jobs"))
    bounds = sorted({0, len(rows), *[c for c in cuts if c < len(rows)]})
    for lo, hi in zip(bounds, bounds[1:]):
        batch = messages.filter((F.col("offset") >= lo) & (F.col("offset") < hi))
        streams.ingest_batch(batch, table, None)
    streams.ingest_batch(messages, table, None)
    got = [tuple(r) for r in table.read().collect()]
    assert diff(expected, got) == ([], [])
    keys = [r[4] for r in got]
    assert len(keys) == len(set(keys))
