"""File-system checks through the cluster's Hadoop file system, so that paths on
shared storage (HDFS, object stores) behave like local ones."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly inside a folder (the folder's own metadata, not data)."""
    fs, hpath = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system it lies on, so that every process finds the same place."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (and its parent folders)."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()



def put(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that appears whole or not at all; False if ``path`` exists already.

    The text goes to a hidden file first, which is then renamed.
    """
    fs, target = _fs_path(spark, path)
    if fs.exists(target):
        return False
    make_folder(spark, os.path.dirname(path))
    _, hidden = _fs_path(spark, os.path.join(os.path.dirname(path), f"_{uuid.uuid4().hex}"))
    stream = fs.create(hidden, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    return bool(fs.rename(hidden, target))


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; False if it exists, also if another process was faster."""
    fs, target = _fs_path(spark, path)
    try:
        fs.create(target, False).close()
    except Py4JJavaError:
        if not fs.exists(target):
            raise
        return False
    return True


def numbers(spark: SparkSession, folder: str) -> list[int]:
    """The names in ``folder`` that are numbers, ascending."""
    if not exists(spark, folder):
        return []
    return sorted(int(name) for name in child_names(spark, folder) if name.isdigit())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself, with all that is in it."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
