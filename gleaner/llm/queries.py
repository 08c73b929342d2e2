"""Ready-made jobs over a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Each takes ``(spark, data_dir)`` and covers its whole table. Where a model is trained,
a fixed share of the documents, chosen by the checksum of their id, is held out, and
the result says which, so that the model can be judged on texts it never saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import (byte_tokens, fill_in_middle, hamming_search, language_id, line_quality, markov_score, packing,
                         piece_tokens, repeated_units, simhash, token_records, toxicity)
from gleaner.llm.store import new_folder, stored
from gleaner.llm.text import fold, read_table


def _held_out(docs: DataFrame, folds: int, held: int):
    return fold(F.col("doc_id"), folds) == held


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is under a hidden Markov model and under word counts alone."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _held_out(docs, 5, 1)
    model = markov_score.train_markov_model(docs.filter(~held_out))
    return markov_score.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, by the share of content lines, with base counts."""
    docs = read_table(spark, data_dir, "documents")
    field = line_quality.train_line_field(docs, read_table(spark, data_dir, "labels"))
    return line_quality.judge_documents(docs, field)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, told from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _held_out(docs, 4, 2)
    model = language_id.train_language_model(docs.filter(~held_out))
    return language_id.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by bits of their sign codes, of every fiftieth vector."""
    codes = stored(hamming_search.sign_codes(read_table(spark, data_dir, "embeddings")), "sign-codes")
    return hamming_search.nearest_codes(codes, codes.filter("id % 50 = 0"), k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and its group of near duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as framed binary token records, and report what the files hold."""
    folder = new_folder(spark, "token-records")
    files = stored(token_records.write_records(read_table(spark, data_dir, "documents"), folder), "token-files")
    return token_records.read_records(spark, folder, files)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages that an earlier document holds, and what was cut."""
    return repeated_units.cut_passages(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, with its toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _held_out(docs, 3, 1)
    model = toxicity.train_toxicity(docs.filter(~held_out), read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"), "passages")


def byte_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes they decode to."""
    return byte_tokens.encode_and_decode(read_table(spark, data_dir, "documents"))


def piece_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    return piece_tokens.encode_and_decode(read_table(spark, data_dir, "documents"))


def middle_filling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle example: its form, its cuts, and digests of the
    example and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return fill_in_middle.restored_texts(examples).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
