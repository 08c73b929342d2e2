"""Which fetch of a search page counts, with expected cards written by hand (made-up pages)."""

from datetime import datetime

from pyspark.sql import functions as F

from gleaner.operators import cards, crawl
from gleaner.sources.tables import read_table

SCHEMA = "crawl_id bigint, search_id bigint, page_start int, url string, fetched_at timestamp, http_status int, html string"


def page(*titles, salary=""):
    items = "".join(
        '<li><table class="jobCard_mainContent big6_visualChanges"><tr><td class="resultContent">'
        f'<h2 class="jobTitle"><a href="/{title}">{title}</a></h2><span class="companyName">C</span>'
        f'<div class="companyLocation">L</div>{salary}</td></tr></table></li>' for title in titles)
    return f'<div id="mosaic-provider-jobcards"><ul class="jobsearch-ResultsList">{items}</ul></div>'


PAY = '<div class="salary-snippet-container">$10 an hour</div>'
ROWS = [  # crawl, page, minute, html
    (1, 0, 1, page("old")), (1, 0, 2, page("new", "second")), (1, 0, 3, None),
    (1, 10, 5, page("stored-twice")), (1, 10, 5, page("stored-twice")),
    (1, 20, 7, page("b-is-larger")), (1, 20, 7, page("a-is-smaller")), (1, 20, 6, page("Z-is-earlier")),
    (2, 0, 1, page("had-cards", salary=PAY)), (2, 0, 2, "<p>challenge</p>"),
    (2, 10, 1, page("paid", salary=PAY)), (2, 10, 4, page("no-longer-paid")), (2, 20, 1, page("pays", salary=PAY)),
    (3, 0, 1, None), (3, 10, 1, page())]


def pages(spark):
    return spark.createDataFrame(
        [(c, 9, start, "u", datetime(2026, 1, 5, 0, minute), 200, html) for c, start, minute, html in ROWS], SCHEMA)


def test_cards_come_from_the_latest_fetch_with_html(spark):
    got = sorted(((r["crawl_id"], r["page_start"], r["card_pos"], r["raw_title"], r["error"])
                  for r in cards.extract_job_cards(pages(spark)).collect()), key=str)
    assert got == sorted([(1, 0, 0, "new", None), (1, 0, 1, "second", None), (1, 10, 0, "stored-twice", None),
                          (1, 20, 0, "a-is-smaller", None), (2, 0, None, None, "no_container"),
                          (2, 10, 0, "no-longer-paid", None), (2, 20, 0, "pays", None)], key=str)


def test_salaries_come_from_the_same_fetches(spark):
    assert [(r["raw_title"], r["salary_text"]) for r in cards.salary_cards(pages(spark)).collect()] == [("pays", "$10 an hour")]


def test_pages_are_parsed_where_they_are_read(spark, sf0001, tmp_path):
    stored = read_table(spark, sf0001, "search_pages")
    many = 2 * spark.sparkContext.defaultParallelism
    stored.repartition(many).write.parquet(str(tmp_path / "pages"))
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan(cards.spread(spark.read.parquet(str(tmp_path / "pages"))))
        assert crawl.broken_search_pages(stored).count() == crawl.broken_search_pages(
            spark.read.parquet(str(tmp_path / "pages"))).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)


def test_pages_of_one_row_group_are_dealt_out(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "search_pages").coalesce(1).write.parquet(str(tmp_path / "pages"))
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        stored = spark.read.parquet(str(tmp_path / "pages"))
        assert stored.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        tasks = cards.spread(stored).select(F.spark_partition_id()).distinct().count()
        assert tasks > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)
