"""Fill-in-the-middle examples against a plain version that walks through each text."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from gleaner.llm import fill_in_middle as fim

SCHEMA = "doc_id bigint, text string, form int"  # the last clashes with a result column


def plain(doc_id, text):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 50 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), form, len(p), len(m), out


def made_up_texts():
    r = random.Random(5)
    odd = ["", "\n", "\n\n\n", "a", "a\n", "a\nb", "é\n👍🏽\nx", "a <M> b\nc", "\r\n \n", "x" * 20_000]
    return odd + ["".join(r.choices("ab é👍\n", weights=[9, 9, 9, 9, 9, w], k=n)) for w in (1, 20) for n in (30, 3_000, 60_000)]


def test_examples_equal_the_plain_ones_and_restore(spark):
    rows = [(i, x, 0) for i, x in enumerate(made_up_texts() * 3)] + [(1, "a\nb", 0), (1, "a\nb", 0), (None, "a\nb", 0), (9, None, 0)]
    got = fim.restored_texts(fim.fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    expected = [(i, *plain(i, x or ""), x or "") for i, x, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert fim.restored_texts(fim.fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0


def test_every_line_end_is_found_in_small_blocks():
    for text in made_up_texts()[:-2]:
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        index = fim.LineIndex(text.encode(), block_bytes=7)
        assert index.n_units == len(units)
        for k in {0, 1, 2, len(units) // 3, len(units) // 2, len(units)}:
            k = min(k, len(units))
            start = "".join(units[:k])
            assert index.end_of(k) == (len(start.encode()), len(start))


def test_share_of_plain_texts_follows_the_setting(spark):
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r["form"]: r["count"] for r in fim.fill_in_middle(docs, fim_percent=50).groupBy("form").count().collect()}
    assert 900 < forms["plain"] < 1_100 and 400 < forms["spm"] < 600
