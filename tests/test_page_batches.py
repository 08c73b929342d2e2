"""Pages reach Python few at a time, however many a task reads."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gleaner.operators.cards import FETCH_FIELDS, has_cards_container, parse_chosen
from gleaner.operators.postings import normalize_html


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_holds_few_pages_in_memory(spark):
    def memory(html):
        with open("/proc/self/statm") as stat:
            return [(int(stat.read().split()[1]) * 4096,)]

    tasks = spark.sparkContext.defaultParallelism
    # 100 MB of made-up pages a task.
    pages = spark.range(0, 1000 * tasks, 1, tasks).select(
        F.col("id").alias("crawl_id"), F.lit(0).alias("page_start"), F.lit(1).cast("bigint").alias("search_id"),
        F.timestamp_seconds("id").alias("fetched_at"),
        F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 100_000)).alias("html"))
    parsed = parse_chosen(pages, memory, StructType([*FETCH_FIELDS, StructField("memory", LongType())]))
    count, least, most = parsed.agg(F.count("*"), F.min("memory"), F.max("memory")).first()
    assert count == 1000 * tasks
    assert most < 200 << 20, (least >> 20, most >> 20)


def test_normalizing_takes_few_pages_at_a_time(spark):
    pages = spark.createDataFrame([("<p>",)], "html string").select(normalize_html(F.col("html")))
    assert "BatchEvalPython" in plan_of(pages) and "Arrow" not in plan_of(pages)


def test_looking_for_the_card_list_takes_few_pages_at_a_time(spark):
    pages = spark.createDataFrame([("<p>",)], "html string").select(has_cards_container(F.col("html")))
    assert "BatchEvalPython" in plan_of(pages) and "Arrow" not in plan_of(pages)
