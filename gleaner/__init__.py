"""Incremental, idempotent ingestion and enrichment of scraped job listings on Spark.

Search-result pages become fingerprinted listings, listings are merged into a
jobs table keyed by fingerprint, pending jobs are queued for their posting, and
postings are normalized and stored with their hash; the same DataFrame
operators run in batch jobs and in restartable Structured Streaming jobs.
"""
