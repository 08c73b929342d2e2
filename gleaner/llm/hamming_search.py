"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, and an index lists the codes by the value of each
segment. The search looks up every value within a radius of the query's segments and
grows that radius step by step. A code that no segment has shown within radius r
differs in more than r bits in each of m segments, so it is at least m (r + 1) bits
away: as soon as the k-th verified distance is below that, the answer is complete.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.store import stored
from gleaner.session import ship_package

BITS = 64


def sign_codes(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
               seed: int = 11) -> DataFrame:
    """``id`` and a 64-bit ``code``: on which side of 64 random planes a vector lies.

    Rows with a null id or vector, or a vector that holds nulls or nothing, have no code and
    are left out. All vectors of a length see the same planes.
    """
    ship_package(vectors.sparkSession)

    def run(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, codes = [], []
            for i, x in zip(batch.column("id").to_pylist(), batch.column("vector")):
                v = x.values.to_numpy(zero_copy_only=False)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng(seed).normal(size=(len(v), BITS))
                ids.append(i)
                codes.append(np.packbits(v @ planes[len(v)] > 0, bitorder="little").view("<i8")[0])
            yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "code": pa.array(codes, pa.int64())})

    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    whole = F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    return rows.filter(whole).mapInArrow(run, "id bigint, code bigint")


def _segment(code: Column, number: int, width: int) -> Column:
    return F.shiftrightunsigned(code, number * width).bitwiseAND(F.lit((1 << width) - 1))


def _top(rows: DataFrame, keys: list[str], order: list[str], k: int) -> DataFrame:
    return (rows.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .filter(F.col("place") <= k).drop("place"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries``, the row itself left out.

    Both hold ``id`` and ``code``. Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``distance`` in bits; equal distances rank by id. Rows that repeat an id and code count
    once. Queries get fewer rows only where there are no more codes. Equal codes
    are one entry of the index with their k + 1 smallest ids, which is all that any
    query can need, and equal queries are searched once.
    """
    codes, queries = codes.distinct(), queries.distinct()
    entries = stored(_top(codes, ["code"], ["id"], k + 1)
                     .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), "codes")
    size = entries.count()
    # Segments of about log2(size) bits hold about one code for each value.
    parts = min((1, 2, 4, 8), key=lambda m: abs(BITS / m - math.log2(max(2, size))))
    width = BITS // parts
    numbers = range(parts)
    index = stored(entries.select("code", "ids", F.posexplode(F.array(*[
        _segment(F.col("code"), j, width) for j in numbers])).alias("segment", "value")), "segments")
    open_queries = stored(queries.select(F.col("code").alias("query")).distinct()
                          .withColumn("bound", F.lit(BITS)), "queries")
    found = None
    answers = []
    for radius in range(width + 1):
        masks = [sum(1 << b for b in bits) for bits in itertools.combinations(range(width), radius)]
        probes = (open_queries
                  .select("query", "bound", F.posexplode(F.array(*[_segment(F.col("query"), j, width) for j in numbers]))
                          .alias("segment", "own"))
                  .withColumn("mask", F.explode(F.lit(np.array(masks, np.int64))))
                  .select("query", "bound", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("value")))
        differ = F.col("query").bitwiseXOR(F.col("code"))
        apart = [F.bit_count(_segment(differ, j, width)) for j in numbers]
        # A code shows in every segment within the radius; the first of the nearest ones reports it.
        first = F.array_position(F.array(*apart), F.array_min(F.array(*apart))) - 1
        # Spark takes the probes for as small as the queries they come from; they must not be broadcast.
        new = (probes.hint("merge").join(index, ["segment", "value"])
               .filter((F.bit_count(differ) <= F.col("bound"))
                       & (F.array_min(F.array(*apart)) == radius) & (F.col("segment") == first))
               .select("query", F.bit_count(differ).alias("distance"), F.explode("ids").alias("id")))
        found = stored(_top(found.union(new) if found else new, ["query"], ["distance", "id"], k + 1), "nearest")
        covered = parts * (radius + 1) - 1
        done = (found.filter(F.col("distance") <= covered).groupBy("query").count()
                .filter(F.col("count") > k).select("query"))
        if radius == width or size <= k and covered >= BITS:
            answers.append(found)
            break
        answers.append(found.join(done, "query", "left_semi"))
        # With enough codes found, only those as near as the last of them can still matter.
        bounds = (found.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("last"))
                  .filter(F.col("n") > k).select("query", "last"))
        open_queries = stored(open_queries.join(done, "query", "left_anti").join(bounds, "query", "left")
                              .select("query", F.coalesce("last", F.lit(BITS)).alias("bound")), "queries")
        if open_queries.isEmpty():
            break
        found = found.join(done, "query", "left_anti")
    nearest = answers[0]
    for more in answers[1:]:
        nearest = nearest.union(more)
    pairs = (queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(nearest, "query")
             .filter("id != query_id"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return (pairs.withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", F.col("distance").cast("int").alias("distance")))
