"""Fetching pages on the executors with a caller's fetch function.

Live fetching is per-URL I/O, so it runs in ``mapInPandas``: each task builds
its fetcher once (a browser, an HTTP session) and fetches the URLs of its
partition, one after another. Each distinct URL is fetched once, however many requests
name it. A page is stored in a file of its own as soon as it is fetched, failures
included, so a task or a run that breaks off fetches nothing again that it had stored.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from gleaner.session import ship_package
from gleaner.sources import files
from gleaner.sources.listing_files import open_file_system

FETCHED_SCHEMA = StructType([
    StructField("url", StringType(), True),
    StructField("http_status", IntegerType(), True),
    StructField("html", StringType(), True),
    StructField("error", StringType(), True),
])
_FILE_SCHEMA = pa.schema([("url", pa.string()), ("http_status", pa.int32()), ("html", pa.string()), ("error", pa.string())])

# A fetch function takes a URL and returns (http_status, html).
Fetcher = Callable[[str], tuple]


def fetch_one(fetch: Fetcher, url: str | None) -> tuple:
    """``(url, http_status, html, error)``; whatever a fetch function raises is a failed fetch."""
    try:
        status, html = fetch(url)
    except Exception as exc:
        return url, None, None, f"error: {type(exc).__name__}"
    failed = status != 200 or html is None
    return url, status, None if failed else html, f"status {status}" if failed else None


def host_of(url: Column) -> Column:
    """The host of a URL; the URL itself where it has none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return F.when(host == "", url).otherwise(F.lower(host))


def _fetch_into(folder: str, make_fetcher: Callable[[], Fetcher], pause: float):
    """A task that stores each page of its URLs; it yields the number of fetches."""
    def run(batches):
        filesystem, base = open_file_system(folder)
        fetch, last = make_fetcher(), {}
        for pdf in batches:
            n = 0
            for url, host in zip(pdf["url"], pdf["host"]):
                name = hashlib.sha256(repr(url).encode()).hexdigest()
                target = f"{base.rstrip('/')}/{name}.parquet"
                # An earlier attempt of this task may have stored the page.
                if filesystem.get_file_info(target).type.name != "NotFound":
                    continue
                time.sleep(max(0.0, last.get(host, -pause) + pause - time.monotonic()))
                row = fetch_one(fetch, url)
                last[host] = time.monotonic()
                hidden = f"{base.rstrip('/')}/_{uuid.uuid4().hex}"
                with filesystem.open_output_stream(hidden) as stream:
                    pq.write_table(pa.Table.from_pylist([dict(zip(_FILE_SCHEMA.names, row))], _FILE_SCHEMA), stream)
                filesystem.move(hidden, target)
                n += 1
            yield pd.DataFrame({"fetches": [n]})
    return run


def fetched_pages(spark, folder: str) -> DataFrame:
    """The pages that a fetching run has stored in ``folder`` so far."""
    if not files.exists(spark, folder):
        return spark.createDataFrame([], FETCHED_SCHEMA)
    return spark.read.schema(FETCHED_SCHEMA).parquet(folder)


def fetch_pages(requests: DataFrame, make_fetcher: Callable[[], Fetcher], folder: str,
                pause: float = 0.0, tasks_per_host: int = 64) -> DataFrame:
    """Each ``(key, url)`` request with the fetched page: ``key, url, http_status, html, error``.

    ``folder`` belongs to one run: run again with the same folder, only URLs that it lacks are
    fetched. ``make_fetcher`` is called once per task on the executors. Up to
    ``tasks_per_host`` tasks fetch from one host at a time, and each waits ``pause`` seconds
    between two of its fetches there: set it to 1 to keep the pause for the host as a whole.
    ``error`` is null for a page with status 200, else it says what failed. Speculative
    execution must be off, or a slow page may be fetched twice.
    """
    spark = requests.sparkSession
    ship_package(spark)
    folder = files.qualified(spark, folder)
    files.make_folder(spark, folder)
    stored = fetched_pages(spark, folder).select(F.col("url").alias("stored"))
    lane = F.pmod(F.xxhash64("url"), F.lit(tasks_per_host))
    todo = (requests.select("url").distinct()
            .join(stored, F.col("url").eqNullSafe(F.col("stored")), "left_anti")
            .select("url", host_of(F.col("url")).alias("host"), lane.alias("lane")))
    # The lanes of a host go to a task each; dealt by their hash, several would meet in one.
    tasks = max(tasks_per_host, spark.sparkContext.defaultParallelism)
    todo = todo.repartitionById(tasks, (F.pmod(F.xxhash64("host"), F.lit(tasks)) + F.col("lane")).cast("int"))
    todo.mapInPandas(_fetch_into(folder, make_fetcher, pause), "fetches bigint").agg(F.sum("fetches")).collect()
    fetched = fetched_pages(spark, folder)
    return (requests.select("key", "url").alias("r")
            .join(fetched.alias("f"), F.col("r.url").eqNullSafe(F.col("f.url")), "left")
            .select("r.key", "r.url", "f.http_status", "f.html", "f.error"))
