"""Saved searches run over the collected jobs, with matches scored by relevance.

A job matches a search when it holds every word of the search's query. Matches
are scored with Okapi BM25, which weighs rare words higher and long texts lower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.operators.postings import posting_details
from gleaner.sources.workspace import checkpoint_frame

# How fast repeated words saturate, and how much a text's length counts.
K1, B = 1.2, 0.75


def words(text: Column) -> Column:
    """The runs of letters and decimal digits of a text, in lower case (null: none)."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.transform(found, F.lower)


def search_jobs(searches: DataFrame, jobs: DataFrame) -> DataFrame:
    """``search_id, FingerPrint, score`` for each active search and each job it matches.

    Only the words that some query holds are counted per job. A search is then
    matched through its rarest word, so a common word never pairs all searches
    with all jobs. A query without words matches nothing.
    """
    spark = jobs.sparkSession
    text = jobs.select("FingerPrint", "JobTitle", "Company", "Location",
                       posting_details(F.col("Posting"))["description"].alias("description"))
    texts = checkpoint_frame(spark, text.select(
        F.monotonically_increasing_id().alias("job"), "FingerPrint",
        F.concat(*[words(F.col(c)) for c in ("JobTitle", "Company", "Location", "description")]).alias("words")))
    n_jobs, mean_words = texts.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()

    queries = (searches.filter("active").select("search_id", F.array_distinct(words(F.col("query"))).alias("query"))
               .distinct())
    asked = queries.select("search_id", F.size("query").alias("asked"), F.explode("query").alias("word"))
    counts = checkpoint_frame(spark, texts.select(
        "job", "FingerPrint", F.size("words").alias("length"), F.explode("words").alias("word"))
        .join(asked.select("word").distinct(), "word", "left_semi")
        .groupBy("job", "FingerPrint", "length", "word").agg(F.count(F.lit(1)).alias("times")))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))

    terms = (asked.join(holding, "word").groupBy("search_id", "asked")
             .agg(F.sort_array(F.collect_list(F.struct("holding", "word"))).alias("terms"))
             .filter(F.size("terms") == F.col("asked"))
             .select("search_id", "terms", F.col("terms")[0]["word"].alias("rarest")))
    found = (counts.groupBy("job", "FingerPrint", "length")
             .agg(F.map_from_entries(F.collect_list(F.struct("word", "times"))).alias("times")))

    def weight(term: Column) -> Column:
        times = F.col("times")[term["word"]]
        rarity = F.log(1 + (n_jobs - term["holding"] + 0.5) / (term["holding"] + 0.5))
        return rarity * (K1 + 1) * times / (times + K1 * (1 - B) + K1 * B * F.col("length") / F.lit(mean_words))

    return (found.select("*", F.explode(F.map_keys("times")).alias("rarest")).join(terms, "rarest")
            .filter(F.forall("terms", lambda x: F.map_contains_key("times", x["word"])))
            .select("search_id", "FingerPrint",
                    F.aggregate("terms", F.lit(0.0), lambda total, x: total + weight(x)).alias("score")))
