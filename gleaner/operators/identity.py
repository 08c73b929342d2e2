"""Listing identity: job keys from URLs, unstable and colliding fingerprints, and
groups of fingerprints that denote one posting.

A fingerprint hashes a listing's text, so one posting can carry several
fingerprints (changed titles, tracking parameters in the URL) and, without a
separator in the hash, different texts can share one. The job key a site puts
in the URL is the other handle on a posting; these operators relate the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.operators.messages import accepted_listings
from gleaner.sources.workspace import checkpoint_frame

# The value of the first 'jk' query parameter (at the start of the query or after '&').
_JK_PARAMETER = r"^[^?#]*\?(?:[^&#]*&)*?jk=([^&]*)"
# Sixteen lower-case hex digits after the last '-' of the path's last segment.
_PATH_KEY = r"^[^?#]*/[^/?#]*-([0-9a-f]{16})(?:[?#].*)?$"


def job_key(url: Column) -> Column:
    """The job key of a listing URL, or null when it has none.

    The first ``jk`` query parameter wins; failing that, a path whose last
    segment ends in ``-`` and 16 lower-case hex digits gives those digits.
    """
    jk = F.regexp_extract(url, _JK_PARAMETER, 1)
    path_key = F.regexp_extract(url, _PATH_KEY, 1)
    return (F.when(url.rlike(_JK_PARAMETER) & (jk != ""), jk)
            .when(path_key != "", path_key))


def _listing_pairs(jobs: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct (FingerPrint, Url) pairs of jobs rows with a fingerprint and of
    accepted messages."""
    from_jobs = jobs.filter(F.col("FingerPrint") != "").select("FingerPrint", "Url")
    from_topic = accepted_listings(messages).select("FingerPrint", "Url")
    return from_jobs.unionByName(from_topic).distinct()


def unstable_fingerprints(jobs: DataFrame, messages: DataFrame) -> DataFrame:
    """Job keys that carry more than one fingerprint, with their fingerprint and URL counts."""
    pairs = _listing_pairs(jobs, messages).withColumn("job_key", job_key(F.col("Url")))
    return (pairs.filter(F.col("job_key").isNotNull())
            .groupBy("job_key")
            .agg(F.countDistinct("FingerPrint").alias("fingerprints"),
                 F.countDistinct("Url").alias("urls"))
            .filter(F.col("fingerprints") > 1))


def fingerprint_collisions(messages: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fingerprints that stand for more than one field tuple, with the number of tuples
    and of accepted messages carrying them."""
    fields = ["FingerPrint", "JobTitle", "Company", "Location", "Url"]
    from_topic = (accepted_listings(messages).groupBy(*fields)
                  .agg(F.count(F.lit(1)).alias("_messages")))
    from_jobs = (jobs.filter(F.col("FingerPrint") != "").select(*fields)
                 .withColumn("_messages", F.lit(0).cast("bigint")))
    tuples = from_topic.unionByName(from_jobs).groupBy(*fields).agg(
        F.sum("_messages").alias("_messages"))
    return (tuples.groupBy("FingerPrint")
            .agg(F.count(F.lit(1)).alias("tuples"),
                 F.sum("_messages").cast("bigint").alias("messages"))
            .filter(F.col("tuples") > 1))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of a graph given as ``(node, link)`` memberships.

    Nodes are strings; a link joins all nodes that share it. Every node gets the
    smallest node of its component as ``component``. Each round spreads the
    smallest label over links (a partially aggregated group-by per link, then
    per node) and then lets every node take its label's label (pointer
    jumping), which halves the remaining distance to the smallest node, so the
    number of rounds grows with the logarithm of a component's diameter. Rounds
    repeat until no label changes; labels only ever decrease, so this ends.
    Each round's labels are checkpointed to the shared checkpoint folder, which
    cuts the lineage and lets a lost executor's work be read back.
    """
    memberships = checkpoint_frame(spark, edges.select("node", "link").distinct())
    labels = memberships.select("node").distinct().withColumn("component", F.col("node"))
    while True:
        link_labels = (memberships.join(labels, "node")
                       .groupBy("link").agg(F.min("component").alias("_link_min")))
        spread = (memberships.join(link_labels, "link")
                  .groupBy("node").agg(F.min("_link_min").alias("_new")))
        stepped = (labels.join(spread, "node", "left")
                   .select("node", "component",
                           F.least("component", F.coalesce("_new", "component")).alias("_next")))
        parents = stepped.select(F.col("node").alias("_parent"), F.col("_next").alias("_jump"))
        jumped = (stepped.join(parents, stepped["_next"] == parents["_parent"], "left")
                  .select("node", "component",
                          F.least("_next", F.coalesce("_jump", "_next")).alias("_final")))
        updated = checkpoint_frame(spark, jumped.select(
            "node", F.col("_final").alias("component"),
            (F.col("_final") < F.col("component")).alias("_changed")))
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def canonical_listing_groups(spark: SparkSession, jobs: DataFrame) -> DataFrame:
    """Jobs grouped by posting: fingerprints linked, transitively, by a shared job key or
    an identical Url. ``group_id`` is the smallest fingerprint of the group."""
    nodes = jobs.filter(F.col("FingerPrint") != "").select("FingerPrint", "Url")
    by_url = nodes.select(F.col("FingerPrint").alias("node"),
                          F.concat(F.lit("u:"), F.col("Url")).alias("link"))
    by_key = (nodes.select(F.col("FingerPrint").alias("node"),
                           job_key(F.col("Url")).alias("_key"))
              .filter(F.col("_key").isNotNull())
              .select("node", F.concat(F.lit("k:"), F.col("_key")).alias("link")))
    components = connected_components(spark, by_url.unionByName(by_key))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("FingerPrint"), F.col("component").alias("group_id"), "group_size")
