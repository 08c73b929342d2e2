"""Topics: message logs with a broker's columns, kept as Parquet folders.

A topic folder holds messages with ``topic, partition, offset, timestamp,
timestampType, key, value``. Writers append new files, readers read the folder
in batch or as a file stream (new files become new micro-batches). With
``fmt="kafka"`` the same calls go to Spark's Kafka connector instead, with the
options passed through.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.schemas import MESSAGE_SCHEMA
from gleaner.sources import files
from gleaner.sources.tables import stream_path

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# An offset is made of the number of its append to the topic, the task that wrote the message
# (in ordered appends) and the message's number in the task, in so many bits: room for
# 8 million appends of 4,096 tasks.
_TASK_BITS = 12
_ROW_BITS = 28
# Files in this folder of a topic are named by the appends whose numbers are taken.
_APPENDS = "_appends"


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """All messages of a topic, from the earliest offset."""
    if fmt == "kafka":
        return (spark.read.format("kafka").option("startingOffsets", "earliest")
                .options(**options).load())
    if not files.exists(spark, path):
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_per_trigger: int | None = None,
                      fmt: str = "parquet", **options) -> DataFrame:
    """A topic as a stream starting at its earliest message.

    ``max_per_trigger`` caps each micro-batch: messages for a broker topic,
    files for a topic folder. A restarted query resumes from its checkpoint.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.options(**options).load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(stream_path(path))


def _claim_append(spark: SparkSession, path: str) -> int:
    """A number for a new append to a topic, above those of all earlier ones."""
    folder = os.path.join(path, _APPENDS)
    taken = files.numbers(spark, folder)
    if taken:
        number = taken[-1] + 1
    else:  # a topic may hold messages of another origin
        last = read_topic(spark, path).agg(F.max("offset")).first()[0]
        number = 0 if last is None else (last >> (_TASK_BITS + _ROW_BITS)) + 1
        files.make_folder(spark, folder)
    while not files.claim(spark, os.path.join(folder, str(number))):
        number += 1
    return number


def _fits(number: Column, bits: int, what: str) -> Column:
    """``number``, or an error where it needs more bits than there are."""
    return F.when(number < (1 << bits), number).otherwise(
        F.raise_error(F.lit(f"an append to a topic has room for {1 << bits} {what}")).cast("bigint"))


def append_to_topic(spark: SparkSession, messages: DataFrame, path: str, topic: str,
                    order: list[Column] | None = None,
                    fmt: str = "parquet", **options) -> None:
    """Publish ``(key, value)`` rows (binary or string) as messages on ``topic``.

    The tasks that hold the rows write them, each its own topic partition, whose
    offsets rise. Every append takes a number of its own, whoever makes it, so its
    offsets are above those of all earlier appends and none is used twice. With ``order``
    the messages are sorted by it and lie in one topic partition, still written in
    parallel. Delivery is at least once: a retried write may publish a batch again, at
    new offsets.
    """
    if order:
        wide = int(spark.conf.get("spark.sql.shuffle.partitions")) > 1 << _TASK_BITS
        messages = (messages.repartitionByRange(1 << _TASK_BITS, *order) if wide
                    else messages.repartitionByRange(*order)).sortWithinPartitions(*order)
    msgs = messages.select(F.col("key").cast("binary").alias("key"),
                           F.col("value").cast("binary").alias("value"))
    if fmt == "kafka":
        (msgs.write.format("kafka").option("topic", topic).options(**options).save())
        return
    # monotonically_increasing_id() numbers the rows of a task in its lowest 33 bits.
    row = _fits(F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)), _ROW_BITS, "messages a task")
    task = _fits(F.spark_partition_id().cast("bigint"), _TASK_BITS, "tasks") if order else F.lit(0)
    start = _claim_append(spark, path) << (_TASK_BITS + _ROW_BITS)
    offset = F.lit(start) + task * (1 << _ROW_BITS) + row
    partition = F.lit(0) if order else F.spark_partition_id()
    (msgs.select(F.lit(topic).alias("topic"), partition.alias("partition"),
                 offset.cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp"),
                 F.lit(0).alias("timestampType"), "key", "value")
     .write.mode("append").parquet(path))
