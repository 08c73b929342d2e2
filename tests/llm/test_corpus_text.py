"""Operators on whole texts against plain versions, round trips and odd rows (all made up)."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gleaner.llm import (byte_tokens, hamming_search, language_id, line_quality, markov_score, packing,
                         repeated_units, simhash, token_records, toxicity)
from gleaner.llm.store import new_folder, stored

SCHEMA = "doc_id bigint, text string, score string, key int"  # the last two clash with operators' own


def words(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeéñ", k=r.randint(2, 7))) + r.choice(["", "", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    copy = words(300, 1)
    near = copy.split()
    near[150] = "other"
    passage = words(80, 2)
    texts = [copy, copy, " ".join(near), None, "", " \n\t", "One.", "日本語 👍🏽 don't  x y", words(30_000, 3),
             words(60, 4) + " " + passage + " " + words(60, 5), words(70, 6) + "\n" + passage, "x " * 500]
    return [(i, t, "s", 1) for i, t in enumerate(texts)] + [(0, copy, "s", 1), (None, "no id here", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_text(rows):
    return sorted((r[0] is not None, r[0] or 0, r[1] or "") for r in rows)


def test_byte_tokens_match_the_library_and_decode(docs, rows, nothing):
    encoding = byte_tokens.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    expected = []
    for i, text, *_ in rows:
        ids = np.array(encoding.encode_ordinary(text or ""), "<u4")
        expected.append((i, len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    for size, overlap in ((50_000, 1_000), (700, 60), (90, 3)):
        got = byte_tokens.encode_and_decode(docs, chunk_chars=size, overlap_chars=overlap).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert byte_tokens.encode_and_decode(nothing).count() == 0


def _ids(text, end):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    t.encode_special_tokens = True
    return np.array(t.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_token_records_round_trip(spark, docs, rows, nothing):
    folder = new_folder(spark, "records")
    files = stored(token_records.write_records(docs, folder), "files")
    got = sorted(map(tuple, token_records.read_records(spark, folder, files).collect()), key=lambda r: r[1])
    start, expected = 0, []
    for _, i, text in by_text(rows):
        ids = _ids(text, 1)
        expected.append((start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert [(r[1], r[2], r[3]) for r in got] == expected
    assert got[0][0] is None and [r[0] for r in got[1:]] == sorted(r[0] for r in rows if r[0] is not None)
    one = files.filter("records > 1").first()
    assert len(token_records.read_at(folder, one["name"], [one["records"] - 1, 0])) == 2
    empty = stored(token_records.write_records(nothing, folder), "files")
    assert token_records.read_records(spark, folder, empty).count() == 0


def test_damaged_records_are_found():
    import io
    data = bytearray(token_records.frame(b"some ids"))
    data[14] ^= 1
    with pytest.raises(ValueError):
        token_records.read_record(io.BytesIO(bytes(data)))


def test_packing_holds_every_token_once(docs, rows, nothing):
    got = packing.pack_documents(docs, sequence_tokens=512).collect()
    assert sum(r["length"] for r in got) == sum(len(_ids(t, 2)) for _, t, *_ in rows)
    for _, own in itertools.groupby(sorted(got, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        at = 0
        for r in own:
            assert r["offset"] == at
            at += r["length"]
        assert at <= 512
    ids = _ids(rows[8][1], 2)
    for r in got:
        if r["doc_id"] == 8:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    assert packing.pack_documents(nothing).count() == 0


def test_patterns_come_close_to_the_lower_bound():
    r = random.Random(5)
    counts = {s: r.randint(1, 900) for s in r.sample(range(1, 60), 40)}
    plan = packing.plan_sequences(counts, 128)
    used = {s: sum(p.get(s, 0) * n for p, n in plan) for s in counts}
    assert used == counts and all(sum(s * k for s, k in p.items()) <= 128 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.02 * sum(s * n for s, n in counts.items()) / 128


def test_near_duplicate_groups_match_brute_force(spark, docs, nothing):
    r = random.Random(9)
    own = [(i, " ".join(r.choice(["aa", "bb", "cc"]) for _ in range(r.randint(0, 6)))) for i in range(300)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(own, "doc_id bigint, text string")).collect()
    prints = {g["doc_id"]: int(g["fingerprint"], 16) for g in got}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    assert {g["doc_id"]: g["component_id"] for g in got} == group
    kept = {x["doc_id"] for x in simhash.without_near_duplicates(docs).collect()}
    assert 0 in kept and 1 not in kept and {3, None} <= kept
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_fingerprint_counts_bits_of_shingles():
    import xxhash
    text = "One two three FOUR five six"
    w = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 4)
    assert simhash.fingerprint(text.encode(), 3) == expected


def test_repeated_passages_go_from_later_documents(docs, rows, nothing):
    got = {r["doc_id"]: r for r in repeated_units.cut_passages(docs).collect() if r["doc_id"] is not None}
    assert got[0]["text"] == rows[0][1] and not got[1]["text"].strip()
    assert got[9]["text"] == rows[9][1]
    assert 60 <= got[10]["removed_words"] <= 80
    raw = rows[10][1].encode()
    for x in got[10]["removed"]:
        assert raw[x["start"]:x["stop"]].decode().strip() in rows[9][1]
    assert got[3]["text"] is None and got[8]["text"] == rows[8][1]
    assert repeated_units.without_repeated_passages(docs).columns == docs.columns
    assert repeated_units.cut_passages(nothing).count() == 0


@pytest.mark.parametrize("marks", [["", "", "", ".", ","], [""]])
def test_passages_of_twice_the_floor_are_cut_inside_a_line(spark, marks):
    r = random.Random(7)  # the texts are made up

    def prose(n):
        return ["".join(r.choices("abcdefghij", k=r.randint(3, 8))) + r.choice(marks) for _ in range(n)]

    texts, pasted = [], {}
    for i in range(300):
        source, around = prose(150), prose(60)
        at = r.randint(1, 99)
        passage = source[at:at + 50]
        texts += [(2 * i, " ".join(source)), (2 * i + 1, " ".join(around[:30] + passage + around[30:]))]
        pasted[2 * i + 1] = around, passage
    for row in repeated_units.cut_passages(spark.createDataFrame(texts, "doc_id bigint, text string")).collect():
        if row["doc_id"] not in pasted:
            assert not row["removed"]
            continue
        around, passage = pasted[row["doc_id"]]
        left = row["text"].split()
        assert 25 <= row["removed_words"] <= 50 and len(left) == 110 - row["removed_words"]
        assert left[:30] == around[:30] and left[-30:] == around[30:]
        assert set(left[30:-30]) <= set(passage)


@pytest.mark.parametrize("letters, n", [("天地玄黃宇宙洪荒日月盈昃", 60), ("กขคงจชซญดตถทนบ", 120)])
def test_repeated_paragraphs_without_spaces_are_cut(spark, letters, n):
    r = random.Random(8)  # made-up strings of letters, not real sentences
    long, short, *own = ("".join(r.choices(letters, k=k)) for k in (n, n // 3, n, n))
    texts = [(0, f"{own[0]}\n{long}\n{short}x"), (1, f"{long}\n{own[1]}\n{short}x")]
    got = dict(repeated_units.cut_passages(spark.createDataFrame(texts, "doc_id bigint, text string"))
               .select("doc_id", "text").collect())
    assert got == {0: texts[0][1], 1: f"\n{own[1]}\n{short}x"}


def test_words_of_clean_documents_outweigh_a_toxic_prefix(spark):
    # Made-up documents: "grumble" and what follows it are toxic, but for one plant's name.
    texts = [(i, words(30, i) + (" grumbler grumbled" if i % 10 == 0 else " grumblewort" if i % 100 == 1 else ""),
              int(i % 10 == 0)) for i in range(1_000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    plant, insult, unseen = model.word_scores(b"grumblewort grumbled grumbles")
    assert plant < 0 < min(insult, unseen)


def test_rare_classes_are_learned(spark):
    # Made-up documents; one in a hundred is toxic, bad and in another language.
    texts = [(i, "zukko vrazzik " * 40 if i % 100 == 0 else words(60, i), "xx" if i % 100 == 0 else "aa",
              int(i % 100 == 0), int(i % 100 != 0)) for i in range(3_000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string, toxic int, quality int")
    languages = language_id.train_language_model(docs, max_documents=20)
    assert languages.languages == ["aa", "xx"]
    assert languages.chances(["zukko vrazzik zukko"]).argmax() == 1
    assert line_quality.train_line_field(docs, docs, max_documents=20)
    model = toxicity.train_toxicity(docs, docs, max_documents=20)
    toxic, clean = (model.probability(model.passages(x)[1]) for x in (b"zukko vrazzik " * 40, words(60, 1).encode()))
    assert clean < 0.1 < toxic


def test_nearest_codes_match_brute_force(spark):
    r = random.Random(4)
    codes = [r.getrandbits(64) for _ in range(150)] + [7] * 40
    codes += [c ^ 1 << r.randrange(64) for c in codes[:60]]
    codes = [c - (1 << 64) if c >> 63 else c for c in codes]
    frame = spark.createDataFrame(list(enumerate(codes)), "id bigint, code bigint")
    got = hamming_search.nearest_codes(frame, frame.filter("id % 50 = 0"), k=5).collect()
    mask = (1 << 64) - 1
    for q in range(0, len(codes), 50):
        best = sorted((((codes[q] ^ c) & mask).bit_count(), i) for i, c in enumerate(codes) if i != q)[:5]
        own = sorted((g["rank"], g["distance"], g["id"]) for g in got if g["query_id"] == q)
        assert [(d, i) for _, d, i in own] == best


def test_markov_scores(docs, rows, nothing):
    model = markov_score.train_markov_model(docs, passes=1, first_passes=2)
    got = markov_score.score_texts(docs, model).collect()
    assert len(got) == len(rows) and all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in got)
    chain = markov_score.Markov(np.array([.6, .4]), np.array([[.7, .3], [.2, .8]]), np.array([[.5, .1], [.5, .9]]))
    symbols = [0, 1, 1, 0]
    total = sum(chain.start[p[0]] * np.prod([chain.emit[s, k] for s, k in zip(symbols, p)])
                * np.prod([chain.move[a, b] for a, b in zip(p, p[1:])]) for p in itertools.product((0, 1), repeat=4))
    found = chain.log10_likelihood(np.array(symbols + [1]), np.array([4, 1]))
    assert found == pytest.approx([np.log10(total), np.log10(.3 + .36)])
    assert markov_score.score_texts(nothing, model).count() == 0


def test_viterbi_finds_the_best_path():
    r = np.random.default_rng(1)
    field = line_quality.LineField(r.normal(size=(3, 2)), r.normal(size=(2, 2)))
    features, lengths = r.normal(size=(9, 3)), np.array([4, 0, 5])
    node, labels = features @ field.lines, field.decode(features, lengths).tolist()
    for own, at in (((0, 4), labels[:4]), ((4, 9), labels[4:])):
        score = lambda p: sum(node[own[0] + i, k] for i, k in enumerate(p)) + sum(field.chain[a, b] for a, b in zip(p, p[1:]))
        assert score(at) == pytest.approx(max(map(score, itertools.product((0, 1), repeat=own[1] - own[0]))))


def test_segments_match_all_intervals():
    r = np.random.default_rng(2)
    for _ in range(200):
        scores = r.integers(-5, 6, 12).astype(float)
        best = max(scores[a:b].sum() for a in range(12) for b in range(a + 1, 13))
        found = toxicity.segments(scores)
        assert max((s for *_, s in found), default=0.0) == max(0.0, best)
        assert all(a < b and scores[a:b].sum() == s for a, b, s in found)
        assert all(x[1] <= y[0] for x, y in zip(found, found[1:]))


def test_learned_operators_take_odd_rows_and_no_rows(docs, rows, nothing):
    assert line_quality.judge_documents(docs, None).count() == len(rows)
    assert toxicity.score_toxicity(docs, None).filter("score = 0").count() == len(rows)
    assert language_id.identify_language(docs, None).filter("lang_pred = 'und'").count() == len(rows)
    labels = nothing.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"), F.lit("x").alias("lang"))
    assert toxicity.train_toxicity(docs, labels) is None
    assert line_quality.train_line_field(docs, labels) is None
    assert language_id.train_language_model(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    for result in (line_quality.judge_documents(nothing, None), toxicity.score_toxicity(nothing, None)):
        assert result.count() == 0
