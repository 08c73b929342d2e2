"""Topic monitoring jobs against plain-Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gleaner.operators import messages as M
from gleaner.sources.tables import read_table, table_path


def test_late_messages_in_small_blocks(spark, sf001):
    msgs = read_table(spark, sf001, "listing_messages")
    rows = pq.read_table(table_path(sf001, "listing_messages")).to_pylist()
    by_part = defaultdict(list)
    for r in rows:
        by_part[(r["topic"], r["partition"])].append(r)
    expected = set()
    for part in by_part.values():
        part.sort(key=lambda r: r["offset"])
        prior = None
        for r in part:
            if prior is not None and r["timestamp"] < prior:
                lateness = (prior - r["timestamp"]) // dt.timedelta(microseconds=1)
                expected.add((r["offset"], lateness))
            prior = r["timestamp"] if prior is None else max(prior, r["timestamp"])
    for block in (7, 100, 1 << 20):
        got = {(r["offset"], r["lateness_us"]) for r in M.late_messages(msgs, block).collect()}
        assert got == expected


def test_inspect_from_saved_position(spark, sf001):
    msgs = read_table(spark, sf001, "listing_messages")
    out = M.inspect_topic(msgs, {0: 1000})
    assert out.agg(F.min("offset")).first()[0] == 1000
    assert out.count() == msgs.filter("offset >= 1000").count()
    assert M.inspect_topic(msgs).count() == msgs.count()


def test_approx_distinct_within_five_percent(spark, sf001):
    msgs = read_table(spark, sf001, "listing_messages")
    exact = (M.accepted_listings(msgs)
             .groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.countDistinct("FingerPrint").alias("n")).collect())
    exact = {r["day"]: r["n"] for r in exact}
    got = {r["day"]: r["distinct_estimate"]
           for r in M.approx_distinct_listings_per_day(msgs).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_top_companies_are_the_most_frequent(spark, sf001):
    msgs = read_table(spark, sf001, "listing_messages")
    counts = Counter(r["Company"] for r in M.accepted_listings(msgs).collect())
    got = M.approx_top_companies(msgs, 20).collect()
    assert len(got) == 20
    kth = sorted(counts.values(), reverse=True)[19]
    for r in got:
        assert counts[r["Company"]] == r["est_messages"] and r["est_messages"] >= kth


def test_previous_row_across_buckets(spark):
    from gleaner.operators.ordered import with_previous
    import random
    rng = random.Random(3)
    data = [(f"k{rng.randrange(3)}", t, rng.randrange(1000)) for t in rng.sample(range(500), 200)]
    df = spark.createDataFrame(data, "k string, t int, v int")
    for width in (1, 7, 1000):
        got = {(r["k"], r["t"]): r["prev_v"] for r in
               with_previous(df, ["k"], ["t"], (F.col("t") / width).cast("int"), ["v"]).collect()}
        expected = {}
        for key in {d[0] for d in data}:
            rows = sorted((t, v) for k, t, v in data if k == key)
            for i, (t, v) in enumerate(rows):
                expected[(key, t)] = rows[i - 1][1] if i else None
        assert got == expected


def test_next_match_across_buckets(spark):
    from gleaner.operators.ordered import with_next_match
    import random
    rng = random.Random(5)
    data = [(f"k{rng.randrange(3)}", t, rng.random() < 0.3, rng.randrange(1000))
            for t in rng.sample(range(400), 150)]
    df = spark.createDataFrame(data, "k string, t int, m boolean, v int")
    for width in (1, 9, 1000):
        out = with_next_match(df, ["k"], ["t"], (F.col("t") / width).cast("int"), F.col("m"),
                              ["v", "t"]).collect()
        got = {(r["k"], r["t"]): (r["next_v"], r["next_t"]) for r in out}
        expected = {}
        for k, t, _, _ in data:
            later = sorted((tt, v) for kk, tt, m, v in data if kk == k and tt > t and m)
            expected[(k, t)] = (later[0][1], later[0][0]) if later else (None, None)
        assert got == expected
