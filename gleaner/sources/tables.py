"""Reading the project's input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` or a ``name`` directory."""
    single = os.path.join(folder, f"{name}.parquet")
    if "://" in folder or os.path.exists(single):
        return single
    return os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_path(path: str) -> str:
    """A path a file stream source accepts for a table stored as one file.

    File stream sources list a directory or a glob; a single file is turned into
    a glob that matches exactly that file.
    """
    if os.path.isfile(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path
