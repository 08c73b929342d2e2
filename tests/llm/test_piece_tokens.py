"""SentencePiece ids word by word against the library on whole texts."""

import hashlib
import os
import random

import sentencepiece

from gleaner.llm import piece_tokens

ODD = ["", " ", "  ", "a", " a", "a  b ", "a\tb\n c", "▁a", "a▁b ▁ c", "\x00a", "<s> </s>", "日本語 👍🏽 don't", "x" * 5_000,
       " " * 300 + "x", "a b　c ", "<0x0A> �"]
SCHEMA = "doc_id bigint, text string, n_tokens string"  # the last clashes with a result column


def made_up_texts():
    r = random.Random(3)
    return ODD + ["".join(r.choices(["a", "the", "é", " ", "  ", "▁", "\n", "123", "İ", "ß"], k=n)) for n in (5, 50, 500, 9_000)]


def test_ids_equal_the_library_for_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = made_up_texts()
    rows = [(i, x, "n") for i, x in enumerate(texts)] + [(0, "a", "n"), (0, "a", "n"), (None, None, None)]
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    expected = [(i, len(ids := model.encode(x or "")), digest(",".join(map(str, ids))), digest(model.decode(ids)))
                for i, x, _ in rows]
    got = piece_tokens.encode_and_decode(spark.createDataFrame(rows, SCHEMA).repartition(3), path).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert piece_tokens.encode_and_decode(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_small_table_gives_the_same_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    small, large = piece_tokens.WordTable(path, table_chars=200), piece_tokens.WordTable(path)
    for text in made_up_texts() * 2:
        assert small.encode(text) == large.encode(text)
