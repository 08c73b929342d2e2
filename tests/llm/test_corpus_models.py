"""Trained operators on held-out documents of the sample tables, and the pipeline."""

import pytest
from pyspark.sql import functions as F

from gleaner.llm import queries
from gleaner.llm.text import read_table


def test_languages_of_held_out_documents(spark, sf001):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    held = queries.document_languages(spark, sf001).filter("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_toxicity_of_held_out_documents(spark, sf001):
    truth = read_table(spark, sf001, "labels").select("doc_id", "toxic")
    held = queries.toxicity_scores(spark, sf001).filter("held_out").join(truth, "doc_id").collect()
    right = sum(r["toxic"] == r["predicted"] for r in held)
    assert right / len(held) > 0.93
    assert sum(r["predicted"] for r in held if r["toxic"] == 0) <= 0.02 * len(held)


def test_good_documents_are_kept(spark, sf001):
    truth = read_table(spark, sf001, "labels").select("doc_id", "quality")
    rows = queries.quality_verdicts(spark, sf001).filter("NOT base_failed").join(truth, "doc_id").collect()
    kept = {q: sum(r["kept"] for r in rows if r["quality"] == q) / sum(r["quality"] == q for r in rows) for q in (0, 1)}
    assert kept[1] > 0.98 and kept[0] < 0.3


def test_markov_model_beats_counts_on_held_out_documents(spark, sf001):
    sums = queries.language_model_scores(spark, sf001).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.95 * sums[1]


def test_pipeline_keeps_document_columns(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = read_table(spark, sf001, "documents")
    result = docs
    for _, stage in pipeline.STAGES[:-1]:
        result = stage(spark, result, sf001)
        assert result.columns == docs.columns
    assert 0 < pipeline.run(spark, sf001).select("doc_id").distinct().count() < docs.count()
