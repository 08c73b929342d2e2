"""Job-card extraction from archived search-result pages.

Parsing HTML is the one step of the crawl that needs Python: it runs page by page, in the
tasks that read them (see :func:`gleaner.session.page_function`). A page that was fetched again
is parsed again, and the fetch that counts is chosen among the parsed cards, which are
far smaller: html is shuffled only for pages with different contents at one time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from gleaner.functions import html as H
from gleaner.session import page_function
from gleaner.sources.workspace import checkpoint_frame

CARD_SCHEMA = StructType([
    StructField("crawl_id", LongType(), True),
    StructField("page_start", IntegerType(), True),
    StructField("card_pos", IntegerType(), True),
    StructField("raw_title", StringType(), True),
    StructField("Company", StringType(), True),
    StructField("Location", StringType(), True),
    StructField("href", StringType(), True),
    StructField("error", StringType(), True),
])

CARD_COLUMNS = [f.name for f in CARD_SCHEMA.fields]

# The fetch that a row was parsed from; ``html_id`` is a hash of its html.
FETCH_FIELDS = [StructField("search_id", LongType(), True), StructField("fetched_at", TimestampType(), True),
                StructField("crawl_id", LongType(), True), StructField("page_start", IntegerType(), True),
                StructField("html_id", LongType(), True)]
FETCH_COLUMNS = [f.name for f in FETCH_FIELDS]
PAGE_KEY = ["crawl_id", "page_start"]

# Card rows with their fetch, plus one row per parsed page (``is_page``) so that later
# steps know which pages had html without reading it again.
PAGE_CARD_SCHEMA = StructType(
    FETCH_FIELDS + CARD_SCHEMA.fields[2:] + [StructField("is_page", BooleanType(), False)])


def task_partitions(spark) -> int:
    """Partitions for a Python-heavy stage: the session's shuffle partitions, and at
    least one per core so that parsing is never left to a few tasks."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def spread(pages: DataFrame) -> DataFrame:
    """``pages`` as they are read, or dealt out where a few tasks would hold most of them, so that
    costly work on them isn't left to a few.

    Counting tasks isn't enough: a file is split over many, but one of them reads all rows of a row
    group. The rows are counted by task instead, which reads no column.
    """
    spark = pages.sparkSession
    rows = pages.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    most, total = rows.agg(F.max("count"), F.sum("count")).first()
    uneven = total is None or most > 2 * total / spark.sparkContext.defaultParallelism
    return pages.repartition(task_partitions(spark)) if uneven else pages


def parse_chosen(search_pages: DataFrame, parse, schema: StructType) -> DataFrame:
    """What ``parse`` makes of one fetch per ``(crawl_id, page_start)``, checkpointed.

    The fetch with html and the latest ``fetched_at`` counts; of several at that time, the one
    with the smallest html. ``parse`` takes a page's html and gives rows of ``schema`` without
    ``FETCH_COLUMNS``, with which it starts; no two rows of a fetch may be equal.
    """
    spark = search_pages.sparkSession
    found = page_function(parse, ArrayType(StructType(schema.fields[len(FETCH_COLUMNS):])))
    with_id = lambda pages: pages.filter(F.col("html").isNotNull()).withColumn("html_id", F.xxhash64("html"))
    fetches = with_id(search_pages)
    parsed = checkpoint_frame(spark, with_id(spread(search_pages.select(*FETCH_COLUMNS[:-1], "html")))
                              .select(*FETCH_COLUMNS, found("html").alias("_found"))
                              .select(*FETCH_COLUMNS, F.inline("_found")))
    latest = F.max("fetched_at").alias("fetched_at")
    last = parsed.join(parsed.groupBy(*PAGE_KEY).agg(latest), [*PAGE_KEY, "fetched_at"], "left_semi")
    ids = last.groupBy(*PAGE_KEY).agg(F.min("html_id").alias("html_id"), F.max("html_id").alias("_other"))
    tied = checkpoint_frame(spark, ids.filter("html_id != _other").select(*PAGE_KEY))
    ids = ids.filter("html_id = _other").drop("_other")
    if not tied.isEmpty():
        smallest = (fetches.join(tied, PAGE_KEY, "left_semi")
                    .groupBy(*PAGE_KEY).agg(F.min(F.struct(-F.unix_micros("fetched_at"), "html")).alias("_best"))
                    .select(*PAGE_KEY, F.xxhash64("_best.html").alias("html_id")))
        ids = ids.unionByName(smallest)
    # A fetch that is stored twice gave its rows twice.
    return last.join(ids, [*PAGE_KEY, "html_id"], "left_semi").select(*schema.names).distinct()


def _card_rows(html: str) -> list[tuple]:
    error, cards = H.extract_cards(html)
    rows = [(None,) * 6 + (True,)]
    if error is not None:
        rows.append((None,) * 5 + (error, False))
    return rows + [(*card, False) for card in cards]


def page_cards(search_pages: DataFrame) -> DataFrame:
    """Cards of each page's chosen fetch, with the page's crawl, search and fetch time, and
    one row with ``is_page`` set for each page."""
    return parse_chosen(search_pages, _card_rows, PAGE_CARD_SCHEMA)


def extract_job_cards(search_pages: DataFrame) -> DataFrame:
    """One row per job card of each page's chosen fetch.

    A page without the card list gives one ``no_container`` row with null card
    columns; a card missing a part gives an ``incomplete_card`` row at its
    position. Text keeps its case and white space, entities decoded.
    """
    return page_cards(search_pages).filter(~F.col("is_page")).select(*CARD_COLUMNS)


SALARY_SCHEMA = StructType(FETCH_FIELDS + CARD_SCHEMA.fields[2:-1] + [StructField("salary_text", StringType())])


def _salary_rows(html: str) -> list[tuple]:
    # A page without such cards has a row of nulls, so that an older fetch doesn't count instead.
    return H.extract_salaries(html) or [(None,) * 6]


def salary_cards(search_pages: DataFrame) -> DataFrame:
    """The complete cards of each page's chosen fetch that state a salary, with its text."""
    return parse_chosen(search_pages, _salary_rows, SALARY_SCHEMA).filter("card_pos IS NOT NULL")


def _has_container(html: str | None) -> bool | None:
    return None if html is None else H.find_results_list(H.parse(html)) is not None


def has_cards_container(html: Column) -> Column:
    """Whether a page holds the card list (null for a null page)."""
    return page_function(_has_container, "boolean")(html)
