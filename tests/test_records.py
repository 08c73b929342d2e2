"""Listing records: parsing, encoding, fingerprints and message rejection."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleaner.functions import records as R
from gleaner.operators import jobs as J
from gleaner.operators import messages as M

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def messages(spark, values):
    data = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, SCHEMA)


def parsed(spark, values):
    out = M.parse_listing_records(messages(spark, values)).orderBy("offset").collect()
    return [tuple(r)[2:] for r in out]


def test_parse_edge_cases(spark):
    # Lines made up for the test, including malformed ones.
    values = [
        b'"a, b","c","d","e","f"\n',
        b'"say "hi"","b","c","d","e"',
        b'"a","","c","d","e"',
        b'"a","b","c","d"',
        b"",
        b'"a","b","c","d","e","f"',
        None,
        '"Montréal","b","c","d","e"\r\n'.encode("utf-8"),
        b'"Montr\xe9al","b","c","d","e"',
        b'"a\nb","c","d","e","f"',
    ]
    got = parsed(spark, values)
    assert got[0] == ("a, b", "c", "d", "e", "f")
    assert got[1] == ('say "hi"', "b", "c", "d", "e")
    assert got[2] == ("",) * 5
    assert got[3] == ("",) * 5
    assert got[4] == ("",) * 5
    assert got[5] == ("a", "b", "c", "d", "e")
    assert got[6] == (None,) * 5
    assert got[7] == ("Montréal", "b", "c", "d", "e")
    assert got[8] == (None,) * 5
    assert got[9] == ("",) * 5
    reasons = dict((r["offset"], r["reason"]) for r in
                   M.quarantine_malformed_messages(messages(spark, values)).collect())
    assert reasons == {2: "no_record", 3: "no_record", 4: "no_record", 6: "null_value",
                       8: "invalid_utf8", 9: "no_record"}


def test_badge_link_and_fingerprint(spark):
    df = spark.createDataFrame([("newData Engineer",), ("newsroom editor",), ("New Grad",),
                                ("new",), ("newnew",)], "t string")
    got = [r[0] for r in df.select(R.strip_title_badge(F.col("t"))).collect()]
    assert got == ["Data Engineer", "sroom editor", "New Grad", "", "new"]
    fp = df.select(R.listing_fingerprint(F.lit("ab"), F.lit("c"), F.lit("x"), F.lit("y")),
                   R.listing_fingerprint(F.lit("a"), F.lit("bc"), F.lit("x"), F.lit("y"))).first()
    assert fp[0] == fp[1] == hashlib.sha256(b"abcxy").hexdigest()
    link = df.select(R.absolute_link(F.lit("https://x.test/a"))).first()[0]
    assert link == "https://jobs.example.testhttps://x.test/a"


field = st.text(alphabet=st.characters(blacklist_characters='"\n\r\x85  ',
                                       blacklist_categories=("Cs",)), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(field, field, field, field, field), min_size=1, max_size=8))
def test_parse_inverts_encode(spark, records):
    jobs = spark.createDataFrame(records, "JobTitle string, Company string, Location string, "
                                          "Url string, FingerPrint string")
    lines = J.encode_listing_records(jobs).select(F.encode("value", "UTF-8").alias("value"))
    msgs = lines.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"),
                        F.lit(None).cast("timestamp").alias("timestamp"),
                        F.lit(None).cast("binary").alias("key"), "value")
    back = [tuple(r)[2:] for r in M.parse_listing_records(msgs).collect()]
    assert sorted(back) == sorted(records)


def test_inspect_decodes_and_flags_invalid_bytes(spark):
    # Made-up messages: one with a Windows code page byte in its value.
    data = [("t", 0, 0, None, b"k", '"a","b","c","d","e"\r\n'.encode()),
            ("t", 0, 1, None, None, b"caf\xe9"),
            ("t", 1, 0, None, b"\xff", None)]
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r["partition"], r["offset"]): (r["key"], r["value"], r["invalid_utf8"])
           for r in M.inspect_topic(df).collect()}
    assert got[(0, 0)] == ("k", '"a","b","c","d","e"\r\n', False)
    assert got[(0, 1)] == (None, None, True)
    assert got[(1, 0)] == (None, None, True)
    later = M.inspect_topic(df, {0: 1}).collect()
    assert {(r["partition"], r["offset"]) for r in later} == {(0, 1), (1, 0)}


def test_end_offsets_count_messages_and_gaps(spark):
    data = [("t", 0, 5, None, None, b"x"), ("t", 0, 9, None, None, b"y"),
            ("u", 2, 0, None, None, b"z")]
    df = spark.createDataFrame(data, SCHEMA)
    got = {(r["topic"], r["partition"]): (r["next_offset"], r["messages"])
           for r in M.topic_end_offsets(df).collect()}
    assert got == {("t", 0): (10, 2), ("u", 2): (1, 1)}
