"""Datasets laid out by a key, so that a few keys open few files.

The rows lie in folders ("shelves") by the hash of their key. Whoever looks for a small set
of keys reads the shelves of those keys only; Spark prunes the other folders by their
names. Appended rows go on a shelf of their own, which every reader reads, until the
dataset is laid out anew.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gleaner.sources import files

SHELF = "shelf"
NEW = "new"


def _shelf(key: Column, count: int) -> Column:
    return F.concat(F.pmod(F.xxhash64(key), F.lit(count)).cast("string"), F.lit(f"of{count}"))


class Shelves:
    """The rows of ``schema`` at ``path``, laid out by column ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key

    def lay_out(self, rows: DataFrame, count: int) -> None:
        """Write all rows, on ``count`` shelves. Fails when the dataset exists.

        A shelf is a file, unless its rows are far more than those of others, as when one
        key holds many: adaptive execution then splits them over several tasks.
        """
        (self._typed(rows).withColumn(SHELF, _shelf(F.col(self.key), count)).hint("rebalance", SHELF)
         .write.mode("errorifexists").partitionBy(SHELF).parquet(self.path))

    def append(self, rows: DataFrame) -> None:
        self._typed(rows).write.mode("append").parquet(os.path.join(self.path, f"{SHELF}={NEW}"))

    def read(self) -> DataFrame:
        return self._stored().drop(SHELF)

    def near(self, keys: DataFrame) -> DataFrame:
        """All rows on the shelves of ``keys`` (a frame with the key column), and all appended ones.

        The names of the shelves pass through the driver, at most one for each shelf.
        """
        counts = {name.partition("of")[2] for name in files.child_names(self.spark, self.path)
                  if name.startswith(SHELF) and not name.endswith(NEW)}
        if not counts or counts == {"1"}:
            return self.read()
        wanted = [row[0] for row in keys.select(_shelf(F.col(self.key), int(*counts))).distinct().collect()]
        return self._stored().filter(F.col(SHELF).isin(NEW, *wanted)).drop(SHELF)

    def is_empty(self) -> bool:
        """Whether nothing was ever written; files without rows count as written."""
        return not any(name.startswith(SHELF) for name in files.child_names(self.spark, self.path))

    def appended_files(self) -> list[str]:
        """The names of the files appended since the dataset was laid out."""
        folder = os.path.join(self.path, f"{SHELF}={NEW}")
        names = files.child_names(self.spark, folder) if files.exists(self.spark, folder) else []
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def _stored(self) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField(SHELF, StringType())])
        return self.spark.read.schema(schema).parquet(self.path)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])
