"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import line_quality, packing, repeated_units, simhash, toxicity
from gleaner.llm.store import stored
from gleaner.llm.text import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    return toxicity.without_toxic(docs, toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels")))


def keep_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are mostly boilerplate, too short or too repetitive go."""
    field = line_quality.train_line_field(docs, read_table(spark, data_dir, "labels"))
    return line_quality.kept_documents(docs, field)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, one document stays."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut from later ones."""
    cut = repeated_units.without_repeated_passages(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.length("text").cast(kind))
    return cut


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents' tokens are laid out in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_content),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
