"""Operators against plain versions of their rules, on texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleaner.llm import language_id, line_quality, markov_score, repeated_units, simhash, toxicity
from gleaner.llm.text import keep_rows

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    r = random.Random(11)
    line = lambda: " ".join(r.choices(["the", "The", "a", "é", "x", "#", "|", "İx", "end."], k=r.randint(0, 9)))
    return [(i, "\n".join(line() for _ in range(r.randint(1, 25)))) for i in range(60)] + [
        (60, None), (61, ""), (62, " \t\n"), (63, "the the the the"), (0, "a b c")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)


def test_counts_behind_language_model_scores(docs, rows):
    tokens = lambda text: [*WORDS.findall(lowered(text)), None]
    counts = Counter(t for i, text in rows if i < 40 for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    model = markov_score.train_markov_model(docs.filter("doc_id < 40"), passes=1, first_documents=20, first_passes=2)
    assert model.n_tokens == total
    got = sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4))
                 for r in markov_score.score_texts(docs, model).collect())
    chance = lambda t: math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1)))
    assert got == sorted((i, len(own := tokens(text)), sum(t in counts for t in own), round(sum(map(chance, own)), 4))
                         for i, text in rows)


def test_markov_counts_cover_every_move_and_true_starts_only():
    r = np.random.default_rng(2)
    texts = [r.integers(0, 5, n).astype(np.int32) for n in (1, 2, 9, 10, 11, 57)]
    chain = markov_score.Markov(np.array([.6, .4]), np.array([[.7, .3], [.2, .8]]), r.dirichlet(np.ones(5), 2).T)
    for size in (4, 10, 1_000):
        counts = chain.expected_counts(*markov_score.windows(texts, size))
        emitted, moves, starts = counts[:5], counts[5:7], counts[7]
        assert np.allclose(emitted.sum(axis=1), np.bincount(np.concatenate(texts), minlength=5))
        assert np.isclose(moves.sum(), sum(len(x) - 1 for x in texts)) and np.isclose(starts.sum(), len(texts))


def test_counts_behind_quality_verdicts(docs, rows):
    def plain(text):
        text = text or ""
        words = WORDS.findall(text)
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        own = [" ".join(w) for w in zip(*(map(str, words[k:]) for k in range(3)))]
        again = Counter(own)
        repeated = {i + k for i, w in enumerate(own) if again[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))

    got = line_quality.judge_documents(docs, None).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert sorted(map(tuple, got)) == sorted((i, *plain(text)) for i, text in rows)


def test_whole_lines_that_repeat_are_cut_and_can_be_put_back(docs, rows):
    rows = [x for x in rows if x[0] > 0]
    docs = docs.filter("doc_id > 0")
    seen, expected = set(), {}
    for i, text in sorted(rows):
        left = text
        if text is not None:
            left = "\n".join("" if (key := " ".join(lowered(x).split())) in seen and len(key.split()) >= 3
                             else seen.add(key) or x for x in text.split("\n"))
        expected[i] = left
    got = repeated_units.cut_passages(docs, min_words=3, whole_lines=True).collect()
    assert {r["doc_id"]: r["text"] for r in got} == expected
    originals = dict(rows)
    for r in got:
        whole, at, left = (originals[r["doc_id"]] or "").encode(), 0, b""
        for x in r["removed"]:
            left, at = left + whole[at:x["start"]], x["stop"]
        assert left + whole[at:] == (r["text"] or "").encode()


def test_parts_of_a_long_text_have_the_subwords_of_the_whole():
    r = random.Random(4)
    for n in (0, 1, 2, 3, 50, 64, 65, 66, 67, 1_000):
        text = "".join(r.choices("ab é.1", k=n)).encode()
        parts = np.concatenate([*language_id.subword_parts(text, 64)])
        assert sorted(parts.tolist()) == sorted(language_id.subwords(text).tolist())


def test_a_language_with_few_documents_is_learned(spark):
    texts = [(i, "the cat sat on the mat and then the dog ran " * 3, "en") for i in range(40)]
    texts += [(100 + i, "żółw idzie przez łąkę więc ptak śpiewa głośno " * 3, "pl") for i in range(2)]
    model = language_id.train_language_model(spark.createDataFrame(texts, "doc_id bigint, text string, lang string"), epochs=20)
    assert model.languages == ["en", "pl"]
    assert model.chances(["ptak śpiewa przez łąkę"])[0].argmax() == 1


def test_words_of_very_few_toxic_documents_count(spark):
    r = random.Random(8)
    plain = lambda: " ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(30))
    texts = [(i, plain() + (" zzvile zzvile" if i < 3 else "")) for i in range(900)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 6).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels)
    calibrating = {x[0] for x in docs.filter("doc_id < 3 AND pmod(xxhash64(doc_id), 3) = 0").select("doc_id").collect()}
    assert len(calibrating) == 3 or model is None or any(k.startswith("zz") for k in model.odds)


def test_very_long_training_texts_are_left_out_not_fitted(spark):
    long = "\n".join(["menu home login"] * 200_000)
    texts = [(i, "A good line of text here.\n" * 9) for i in range(20)] + [(20 + i, "menu | home\n" * 9) for i in range(20)]
    docs = spark.createDataFrame(texts + [(99, long)], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 20).cast("int").alias("quality"))
    assert line_quality.train_line_field(docs, labels) is not None


def test_stages_keep_columns_of_any_name(docs):
    odd = docs.withColumns({"my col": F.lit(1), "n-chars": F.lit("x"), "a.b": F.col("doc_id"), "c`d": F.lit(None).cast("int"),
                            "rest": F.lit(2), "c0": F.lit(3)})
    kept = keep_rows(odd, lambda texts: [True] * len(texts))
    for result in (kept, simhash.without_near_duplicates(odd), repeated_units.without_repeated_passages(odd),
                   line_quality.kept_documents(odd, None), toxicity.without_toxic(odd, None)):
        assert result.columns == odd.columns
        assert all(r["a.b"] == r["doc_id"] and r["c0"] == 3 and r["rest"] == 2 for r in result.collect())
