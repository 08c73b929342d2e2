"""Restartable streaming jobs: ingest listings, dispatch posting requests, enrich postings.

Each job is a Structured Streaming query whose micro-batches are merged into
the jobs table in ``foreachBatch``. Progress is committed in a checkpoint, so a
restarted job resumes after its last committed batch, and a fresh checkpoint
replays the source from its earliest message. By default (``run=drain``) a job
works off the backlog present at its start, then stops; data arriving later waits for
the next run. With a :class:`Live` as ``run``, several jobs run at once on data that
keeps growing, until nothing new has come for a while.

Every batch merge is idempotent on the table (inserts anti-join on the key,
posting versions are ranked by their request), so a batch replayed after a
failure changes nothing it had already written. Side outputs (quarantined
messages, failed fetches, published requests) are marked per batch in the
checkpoint folder once written, so a replayed batch does not write them again;
only a failure between a write and its mark repeats it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleaner.functions import records as R
from gleaner.operators.cards import spread
from gleaner.operators.merge import listing_candidates
from gleaner.operators.messages import quarantine_malformed_messages
from gleaner.operators.postings import (decoded_requests, failed_requests, fetch_log, normalize_html,
                                        normalized_updates, resolved_requests, stored_fetch_log)
from gleaner.sources import files
from gleaner.sources.jobs_table import JobsTable
from gleaner.sources.page_store import PageStore
from gleaner.sources.topic import append_to_topic

POSTING_REQUEST_TOPIC = "get-posting"


@dataclass
class RunReport:
    """What one run of a streaming job did: its batches that held rows, and those rows."""
    batches: int = 0
    rows_read: int = 0
    batch_rows: list[int] = field(default_factory=list)


def _counted(handler, report: RunReport):
    """``handler`` for foreachBatch, with its batches and rows counted.

    Rows are counted as each batch is handled, since a query keeps the progress of
    its latest batches only.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id)
        if rows := batch.count():
            report.batches += 1
            report.rows_read += rows
            report.batch_rows.append(rows)
    return handle


def offset_ranges(messages: DataFrame, most: int, buckets: int = 1_000) -> Iterator[tuple[int, int]]:
    """Ranges of offsets, ascending, with at most ``most`` messages each.

    Offsets are counted in buckets, and buckets that hold too many are counted more finely, so
    that few numbers reach the Spark driver however many messages there are. Messages with one
    offset (of several topic partitions) stay together. The ranges depend on the messages alone.
    """
    ends = messages.agg(F.min("offset"), F.max("offset")).first()
    todo = [] if ends[0] is None else [(ends[0], ends[1] + 1)]
    start, held = None, 0  # the range that still grows
    while todo:
        low, high = todo.pop()
        width = max(1, -(-(high - low) // buckets))
        counts = dict(messages.filter((F.col("offset") >= low) & (F.col("offset") < high))
                      .groupBy(F.expr(f"(offset - {low}L) div {width}L")).count().collect())
        for i in sorted(counts):
            first, end, n = low + i * width, min(high, low + (i + 1) * width), counts[i]
            if held and held + n > most:
                yield start, first
                start, held = None, 0
            if n > most and end - first > 1:  # count this bucket more finely, then go on behind it
                todo += [(end, high), (first, end)] if end < high else [(first, end)]
                break
            start, held = first if start is None else start, held + n
    if held:
        yield start, ends[1] + 1


def _handled(handler, report: RunReport, most: int | None):
    """``handler`` for foreachBatch, called for parts of at most ``most`` messages.

    A handler with a method ``parts`` prepares all parts of a micro-batch together: it is a context
    that gives the handler of the parts.
    """
    if most is None:
        return _counted(handler, report)

    def in_parts(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ranges = list(offset_ranges(batch, most))
            with handler.parts(batch, ranges) if hasattr(handler, "parts") else nullcontext(handler) as handle_part:
                handle = _counted(handle_part, report)
                for low, high in ranges:
                    handle(batch.filter((F.col("offset") >= low) & (F.col("offset") < high)), f"{batch_id}-{low}")
        finally:
            batch.unpersist()
    return in_parts


def drain(source: DataFrame, handler, checkpoint: str, most: int | None = None) -> RunReport:
    """Work off the backlog of ``source`` batch by batch and stop.

    With ``most``, the handler gets at most so many messages at a time, also where a file of the
    topic, which is the least that Spark takes up in a micro-batch, holds more.
    """
    report = RunReport()
    (source.writeStream.foreachBatch(_handled(handler, report, most)).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return report


class Live:
    """Runs streaming jobs side by side until none of them has had new data for ``idle_seconds``.

    Pass it as ``run`` to the jobs, which then return at once with reports that fill up while
    their streams run, and call :meth:`wait` at the end.
    """

    def __init__(self, idle_seconds: float = 3.0):
        self.idle_seconds = idle_seconds
        self.queries: list[StreamingQuery] = []

    def __call__(self, source: DataFrame, handler, checkpoint: str, most: int | None = None) -> RunReport:
        report = RunReport()
        self.queries.append(source.writeStream.foreachBatch(_handled(handler, report, most))
                            .option("checkpointLocation", checkpoint).start())
        return report

    def wait(self) -> None:
        """Return when all streams are idle and stopped; raise what ended one of them early."""
        quiet_since = time.monotonic()
        try:
            while time.monotonic() - quiet_since < self.idle_seconds:
                time.sleep(min(0.1, self.idle_seconds))
                for query in self.queries:
                    if error := query.exception():
                        raise error
                    # A stream without new data only looks for some, which holds no trigger for long.
                    status = query.status
                    if status["isDataAvailable"] or status["message"].startswith(("Processing", "Initializing")):
                        quiet_since = time.monotonic()
        finally:
            for query in self.queries:
                query.stop()


# Ingest -------------------------------------------------------------------

def _once(spark: SparkSession, marker: str | None, write) -> None:
    """Run ``write`` unless ``marker`` shows it already ran, then leave the marker."""
    if marker is not None and files.exists(spark, marker):
        return
    write()
    if marker is not None:
        files.touch(spark, marker)


def _marker(checkpoint: str, output: str, batch_id: int | str) -> str:
    return f"{checkpoint.rstrip('/')}/{output}/{batch_id}"


def ingest_batch(messages: DataFrame, table: JobsTable, quarantine_path: str | None,
                 marker: str | None = None) -> None:
    """Merge one batch of listing messages into the table.

    Rejected messages go to the quarantine with their reason; of the accepted
    ones, the lowest-offset message per fingerprint is inserted as pending when
    the table lacks its key. The stated fingerprint is trusted. With a
    ``marker``, a batch run again does not quarantine its messages twice.

    Matching the messages is the costly part. A range of offsets lies in few files of its topic,
    so its messages are dealt out first.
    """
    spark = messages.sparkSession
    messages = spread(messages).persist()
    try:
        if quarantine_path is not None:
            _once(spark, marker, lambda: quarantine_malformed_messages(messages)
                  .write.mode("append").parquet(quarantine_path))
        table.insert_new(listing_candidates(messages))
    finally:
        messages.unpersist()


def ingest_stream(spark: SparkSession, messages: DataFrame, table: JobsTable, checkpoint: str,
                  quarantine_path: str | None = None, run=drain) -> RunReport:
    """Stream listing messages into the jobs table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, table, quarantine_path, _marker(checkpoint, "quarantined", batch_id))
    return run(messages, handle, checkpoint)


# Dispatch -----------------------------------------------------------------

def pending_of(listings: DataFrame, table: JobsTable) -> DataFrame:
    """The listings of a batch that have no posting in the table now, as requests."""
    with_posting = table.keys_with_posting(listings)
    return (listings.join(with_posting, "FingerPrint", "left_anti")
            .select(F.col("FingerPrint").alias("key"), F.col("Url").alias("value")))


def dispatch_stream(spark: SparkSession, table: JobsTable, requests_path: str, checkpoint: str,
                    topic: str = POSTING_REQUEST_TOPIC,
                    fmt: str = "parquet", run=drain, **options) -> RunReport:
    """Stream the table's appends of listings and publish one posting request per pending job.

    Each listing belongs to one append, which is streamed once, also after the table was
    compacted: a pending job is requested once, however its posting changes later.
    The report counts appends.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after it was published but before it was committed
        # finds its marker and publishes nothing again.
        _once(spark, _marker(checkpoint, "published", batch_id),
              lambda: append_to_topic(spark, pending_of(table.appended(batch), table), requests_path, topic,
                                      fmt=fmt, **options))
    return run(table.appends_stream(), handle, checkpoint)


# Enrich -------------------------------------------------------------------

def enrich_batch(requests: DataFrame, table: JobsTable, posting_pages: DataFrame | PageStore,
                 failures_path: str | None, marker: str | None = None,
                 run: int | None = None, log: DataFrame | None = None) -> None:
    """Store the normalized page and its hash on each requested job with a page.

    Requests whose URL has no usable page are written to ``failures_path``; their
    jobs keep their state. Each posting version is ranked by its enrichment run,
    then by its request's offset and partition, then by its page's fetch: a later run
    replaces earlier postings, and within a run the latest request of a key wins in any
    order of batches. ``run`` is the run's number; by default the batch is a run of its own.
    ``log`` is the pages' stored fetch log; by default it is made for the batch. From a
    page store, only the files that may hold a requested URL are read.
    With a ``marker``, a batch run again does not report its failures twice.
    """
    spark = requests.sparkSession
    requests = requests.persist()
    try:
        wanted = decoded_requests(requests).select(F.col("key").alias("FingerPrint"), "url")
        if isinstance(posting_pages, PageStore):
            posting_pages = posting_pages.near(wanted)
            log = fetch_log(posting_pages)
        elif log is None:
            log = stored_fetch_log(posting_pages)
        if failures_path is not None:
            _once(spark, marker, lambda: failed_requests(requests, posting_pages, log)
                  .write.mode("append").parquet(failures_path))
        updates = normalized_updates(requests, posting_pages, log)
        table.append_postings(_versions(updates, table.next_run() if run is None else run), wanted)
    finally:
        requests.unpersist()


def _versions(updates: DataFrame, run: int) -> DataFrame:
    """Normalized postings as ranked versions for the jobs table."""
    return updates.select(
        F.col("key").alias("FingerPrint"), "Posting",
        R.posting_fingerprint(F.col("Posting")).alias("PostingFingerPrint"),
        F.lit(run).cast("bigint").alias("rank_run"),
        F.col("offset").alias("rank_offset"), F.col("partition").alias("rank_partition"),
        F.unix_micros("fetched_at").alias("rank_fetched_us"),
        F.col("fetch_id").alias("rank_fetch_id"))


@dataclass
class Enrichment:
    """The handler of an enrichment stream: :func:`enrich_batch`, or the same work in parts.

    A micro-batch may hold many parts, each with requests for pages from all over the page store.
    So the pages are looked up for all of them together, in joins that read the store and the
    table's keys once, and laid out part by part. Each part then reads its own pages only,
    normalizes them and stores them; no part costs more because there are many.
    """
    table: JobsTable
    posting_pages: DataFrame | PageStore
    checkpoint: str
    failures_path: str | None
    run: int
    log: DataFrame | None

    def __call__(self, requests: DataFrame, batch_id: int | str) -> None:
        enrich_batch(requests, self.table, self.posting_pages, self.failures_path,
                     _marker(self.checkpoint, "failures", batch_id), self.run, self.log)

    @contextmanager
    def parts(self, requests: DataFrame, ranges: list[tuple[int, int]]):
        """Handle the requests of each range of offsets, in this order, by calling what this gives."""
        spark = self.table.spark
        work = f"{self.checkpoint.rstrip('/')}/parts/{uuid.uuid4().hex}"
        if ranges:
            self._lay_out(requests, [low for low, _ in ranges], work)
        numbers = iter(range(1, len(ranges) + 1))

        def handle(part: DataFrame, batch_id: str) -> None:
            number = next(numbers)
            failed, found = (_stored_part(spark, f"{work}/{name}", number, schema)
                             for name, schema in (("failed", _FAILED), ("found", _FOUND)))
            if failed is not None and self.failures_path is not None:
                _once(spark, _marker(self.checkpoint, "failures", batch_id),
                      lambda: failed.write.mode("append").parquet(self.failures_path))
            if found is not None:
                # A part's pages lie in few files; all cores share the work on them.
                pages = found.repartition(spark.sparkContext.defaultParallelism, "key")
                updates = pages.withColumn("Posting", normalize_html(F.col("html")))
                self.table.append_known_postings(_versions(updates, self.run))
        try:
            yield handle
        finally:
            files.remove_folder(spark, work)

    def _lay_out(self, requests: DataFrame, starts: list[int], work: str) -> None:
        """Store the failed requests, and the winning request of each key with its page, by part."""
        pages = self.posting_pages.read() if isinstance(self.posting_pages, PageStore) else self.posting_pages
        log = fetch_log(pages) if self.log is None else self.log
        part = F.size(F.filter(F.lit(starts), lambda start: start <= F.col("offset"))).alias("part")
        resolved_requests(requests, pages, log).select("*", part).write.parquet(f"{work}/resolved")
        resolved = self.table.spark.read.parquet(f"{work}/resolved")
        if self.failures_path is not None:
            (resolved.filter(F.col("error").isNotNull()).select("part", *_names(_FAILED)).hint("rebalance", "part")
             .write.partitionBy("part").parquet(f"{work}/failed"))
        won = (resolved.filter(F.col("error").isNull()).groupBy("part", "key")
               .agg(F.max(F.struct("offset", "partition", "fetched_at", "fetch_id")).alias("_best"))
               .select("part", "key", "_best.*"))
        known = self.table.listings().select(F.col("FingerPrint").alias("key"))
        (won.join(known, "key", "left_semi").join(pages.select("fetch_id", "html"), "fetch_id")
         .select("part", *_names(_FOUND)).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{work}/found"))


_FAILED = "key string, url string, partition int, offset bigint, error string"
_FOUND = "key string, html string, offset bigint, partition int, fetched_at timestamp, fetch_id bigint"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _stored_part(spark: SparkSession, path: str, number: int, schema: str) -> DataFrame | None:
    """The rows of one part, or None where it has none."""
    folder = f"{path}/part={number}"
    return spark.read.schema(schema).parquet(folder) if files.exists(spark, folder) else None


def _run_of(spark: SparkSession, table: JobsTable, checkpoint: str) -> int:
    """The number of the enrichment run that a checkpoint belongs to, noted beside it."""
    folder = f"{checkpoint.rstrip('/')}/enrichment-run"
    if not files.exists(spark, folder):
        files.touch(spark, f"{folder}/{table.next_run()}")
    return max(int(x) for x in files.child_names(spark, folder) if x.isdigit())


def enrich_stream(spark: SparkSession, requests: DataFrame, table: JobsTable,
                  posting_pages: DataFrame | PageStore, checkpoint: str,
                  failures_path: str | None = None, run=drain,
                  max_requests: int | None = None) -> RunReport:
    """Stream posting requests into the table, at most ``max_requests`` at a time.

    A checkpoint is one enrichment run, however often it is resumed. Every micro-batch looks
    its pages up, for all its parts at once: keep them in a page store where there are many batches.
    """
    number = _run_of(spark, table, checkpoint)
    log = None if isinstance(posting_pages, PageStore) else stored_fetch_log(posting_pages)
    handler = Enrichment(table, posting_pages, checkpoint, failures_path, number, log)
    return run(requests, handler, checkpoint, max_requests)
