"""A Spark session with the settings these jobs are written for."""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Adaptive execution re-plans joins and shuffle partitions from runtime sizes and
# splits skewed join partitions; UTC keeps timestamps readable as stored. Arrow
# batches sent to Python are capped at 64 MB: their rows are whole HTML pages,
# and a batch of 10,000 of them could hold hundreds of megabytes in one worker.
SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "gleaner",
                shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Python code that runs in tasks (HTML parsing, file writers) refers to this
    package by name. Where it is not installed on the workers, a zip of it is
    added to the session's Python files once per application, as ``--py-files``
    would.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIP_LOCK:
        if app not in _SHIPPED:
            _ship(sc)
            _SHIPPED.add(app)


def page_function(function: Callable, returns) -> Callable:
    """``function`` of a page's html as a function of a column, of type ``returns``.

    Pages go to Python a hundred at a time, whatever the session's settings for Arrow are: an
    Arrow batch holds 10,000 rows, which are hundreds of megabytes of html, and several times
    that as Python's objects. Parsing takes far longer than handing a page over.

    The function is marked non-deterministic, which keeps the optimizer from copying it into
    filters: these would parse every page twice.
    """
    ship_package()
    return F.udf(function, returns, useArrow=False).asNondeterministic()


def _ship(sc) -> None:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="gleaner-py-"), "gleaner.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
