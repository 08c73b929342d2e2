"""Ready-made jobs: functions of ``(spark, data_dir)`` over a folder of input tables.

``archive`` works on stored search pages, ``topic`` on the listing and request
topics, ``table`` on the jobs table, ``postings`` on requests and stored posting
pages, ``ingest`` merges and streams into the jobs table, and ``steps`` runs
single steps of the chain on their own. ``sql/`` holds DuckDB SQL stating what
some of them return.
"""
