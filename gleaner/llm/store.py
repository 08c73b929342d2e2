"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gleaner.sources import files
from gleaner.sources.workspace import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that doesn't exist yet, under the session's checkpoint folder.

    It names its file system, so that code without Spark finds the same place on every machine.
    """
    return files.qualified(spark, f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    What follows reads files that every executor reaches, so nothing before the
    write runs again when an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
