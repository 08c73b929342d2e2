"""Listing files: scanning a folder, writing one file per page, publishing lines."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gleaner.plans import archive
from gleaner.sources.tables import read_table


def test_publish_sends_every_line_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="gleaner-publish-")
    folder = os.path.join(work, "files")
    lines = archive.export_listing_files(spark, read_table(spark, sf001, "search_pages"), folder)
    topic = archive.publish_listing_files_from(spark, folder, os.path.join(work, "topic"))
    published = Counter((r["topic"], r["key"], bytes(r["value"])) for r in topic.collect())
    file_lines = Counter()
    for name in os.listdir(folder):
        if name.endswith(".csv"):
            with open(os.path.join(folder, name), "rb") as fh:
                data = fh.read()
            for line in data.replace(b"\r\n", b"\n").replace(b"\r", b"\n").split(b"\n")[:-1]:
                file_lines[("job-listing", None, line)] += 1
    assert published == file_lines
    assert sum(file_lines.values()) >= lines.count()
    assert topic.groupBy("partition", "offset").count().filter(F.col("count") > 1).count() == 0


def contents(folder):
    return {name: open(os.path.join(folder, name), "rb").read() for name in os.listdir(folder) if name.endswith(".csv")}


def test_an_export_replaces_files_and_empties_those_of_pages_no_longer_kept(spark, sf001, tmp_path):
    folder = str(tmp_path / "files")
    pages = read_table(spark, sf001, "search_pages")
    archive.export_listing_files(spark, pages, folder)
    first = contents(folder)
    archive.export_listing_files(spark, pages, folder)
    assert contents(folder) == first
    # Without its later pages a crawl keeps fewer; another crawl isn't part of the second export.
    crawl = max(int(name.split("-")[0]) for name in first if name.endswith("-20.csv"))
    other = tmp_path / "files" / "notes.csv"
    other.write_text("not from an export\n")
    archive.export_listing_files(spark, pages.filter((F.col("crawl_id") == crawl) & (F.col("page_start") < 20)), folder)
    second = contents(folder)
    assert second.pop("notes.csv") == b"not from an export\n"
    assert second.keys() == first.keys()
    for name, content in first.items():
        number, start = map(int, name.removesuffix(".csv").split("-"))
        assert second[name] == (b"" if number == crawl and start >= 20 else content)


def test_two_publishing_runs_share_no_position(spark, sf001, tmp_path):
    folder, topic = str(tmp_path / "files"), str(tmp_path / "topic")
    archive.export_listing_files(spark, read_table(spark, sf001, "search_pages"), folder)
    first = archive.publish_listing_files_from(spark, folder, topic).select("partition", "offset").collect()
    saved = max(r["offset"] for r in first)
    both = archive.publish_listing_files_from(spark, folder, topic)
    assert both.select("partition", "offset").distinct().count() == both.count() == 2 * len(first)
    assert both.filter(F.col("offset") > saved).count() == len(first)
