"""Order-dependent steps that must not sort a whole key group in one task.

A window partitioned by a key sorts every row of that key in one task, so a key
holding a large share of the rows (a hot URL, a search with most of the crawls)
becomes one huge task. Here each key's rows are cut into buckets (for example
by day): the window runs within ``(key, bucket)``, and a small per-bucket
summary, one row per key and bucket, carries the last row of earlier buckets
forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  payload: list[str], prefix: str = "prev_") -> DataFrame:
    """``df`` with, for each row, the ``payload`` columns of the previous row of its key.

    Rows of a key are ordered by ``order`` (which must be unique within a key);
    ``bucket`` must not decrease along that order (a day or an hour of a time
    column, say). The first row of a key gets nulls.
    """
    parts = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    lagged = parts.select(
        "*", *[F.lag(c).over(within).alias(f"_in_{c}") for c in payload],
        F.row_number().over(within).alias("_pos"))
    last = (parts.groupBy(*keys, "_bucket")
            .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                                *[F.col(c).alias(f"_p_{c}") for c in payload])).alias("_last")))
    earlier = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket",
                        F.lag("_last").over(earlier).alias("_carry"))
    joined = lagged.join(carry, [*keys, "_bucket"], "left")
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_pos") == 1, F.col(f"_carry._p_{c}")).otherwise(F.col(f"_in_{c}"))
          .alias(f"{prefix}{c}") for c in payload])
    return out


def with_next_match(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                    is_match: Column, payload: list[str], prefix: str = "next_") -> DataFrame:
    """``df`` with, for each row, the ``payload`` of the first later row of its key for
    which ``is_match`` holds (a forward as-of lookup).

    "Later" follows ``order``, which must be unique within a key; ``bucket`` must
    not decrease along it. Rows of two kinds (say requests and fetches) can be
    put in one frame, with the kind in ``order`` deciding which comes first at
    equal times. No pairs of rows are formed: a window finds the match within
    each ``(key, bucket)``, and a per-bucket summary finds it in later buckets.
    """
    parts = df.withColumn("_bucket", bucket).withColumn("_match", is_match)
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)] + [
        F.col(c).alias(f"_p_{c}") for c in payload]
    candidate = F.when(F.col("_match"), F.struct(*fields))
    following = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        1, Window.unboundedFollowing)
    within = parts.withColumn("_within", F.first(candidate, ignorenulls=True).over(following))
    # One summary row per key and bucket, null where the bucket holds no match.
    first_per_bucket = (parts.groupBy(*keys, "_bucket")
                        .agg(F.min(candidate).alias("_first")))
    later = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        1, Window.unboundedFollowing)
    carry = first_per_bucket.select(*keys, "_bucket",
                                    F.first("_first", ignorenulls=True).over(later)
                                    .alias("_carry"))
    joined = within.join(carry, [*keys, "_bucket"], "left")
    best = F.coalesce(F.col("_within"), F.col("_carry"))
    return joined.select(*df.columns, *[best.getField(f"_p_{c}").alias(f"{prefix}{c}")
                                        for c in payload])
