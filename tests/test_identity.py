"""Job keys, unstable fingerprints and groups of fingerprints per posting."""

import random

from pyspark.sql import functions as F

from gleaner.operators import identity as I
from gleaner.sources.tables import read_table


def test_job_key_rules(spark):
    urls = [
        ("https://s.test/rc/clk?jk=abc&fccid=1", "abc"),
        ("https://s.test/viewjob?from=x&jk=def&vjs=3", "def"),
        ("https://s.test/viewjob?xjk=1&jk=2", "2"),
        ("https://s.test/viewjob?jk=first&jk=second", "first"),
        ("https://s.test/company/a/jobs/dev-0123456789abcdef?fccid=1", "0123456789abcdef"),
        ("https://s.test/company/a/jobs/dev-0123456789ABCDEF", None),
        ("https://s.test/company/a/jobs/dev-0123456789abcde", None),
        ("https://s.test/pagead/clk?mo=r&ad=-6NYieO0KH0", None),
        ("", None),
    ]
    df = spark.createDataFrame([(u,) for u, _ in urls], "u string")
    got = [r[0] for r in df.select(I.job_key(F.col("u"))).collect()]
    assert got == [k for _, k in urls]


def union_find_groups(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in edges:
        find(node)
        if link in by_link:
            parent[find(node)] = find(by_link[link])
        else:
            by_link[link] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"n{rng.randrange(60):02d}", f"l{rng.randrange(45)}") for _ in range(80)]
    # A long chain, which label spreading alone would take a round per link to cross.
    edges += [(f"c{i:03d}", f"chain{i}") for i in range(120)]
    edges += [(f"c{i + 1:03d}", f"chain{i}") for i in range(120)]
    df = spark.createDataFrame(edges, "node string, link string")
    got = {r["node"]: r["component"] for r in I.connected_components(spark, df).collect()}
    expected = union_find_groups(edges)
    assert got == {n: g for n, (g, _) in expected.items()}


def test_canonical_groups_on_tables(spark, odd):
    jobs = read_table(spark, odd, "jobs")
    out = I.canonical_listing_groups(spark, jobs).collect()
    rows = jobs.filter(F.col("FingerPrint") != "").select("FingerPrint", "Url").collect()
    key_of = {r["FingerPrint"]: r["Url"] for r in rows}
    key_rows = jobs.select("FingerPrint", I.job_key(F.col("Url")).alias("k")).collect()
    edges = [(fp, "u:" + url) for fp, url in key_of.items()]
    edges += [(r["FingerPrint"], "k:" + r["k"]) for r in key_rows
              if r["k"] is not None and r["FingerPrint"] != ""]
    expected = union_find_groups(edges)
    assert {r["FingerPrint"]: (r["group_id"], r["group_size"]) for r in out} == expected
