"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full sequences and a rest. The rests are
packed as a cutting-stock problem on the histogram of their lengths, whose size
does not depend on the corpus. Column generation solves its linear program: a
simplex step prices each length, a knapsack dynamic program finds the pattern of
lengths worth most at those prices, and the pattern joins the program until none
improves it. Pattern counts are rounded down, the few pieces left over are packed
best-fit, and the pieces of each length, ranked in a fixed order, take the patterns'
places.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.store import stored
from gleaner.llm.text import as_bytes, id_and_text, record_batch, slices
from gleaner.llm.word_tokens import WordEncoder, tokenizer_file
from gleaner.session import ship_package

SEQUENCE_TOKENS = 4096
END_ID = 2
# Lengths are rounded up to so many tokens in the linear program.
LENGTH_STEP = 16
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())])


def pieces(docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
           end_id: int = END_ID) -> DataFrame:
    """Each document's ids, ended by ``end_id``, cut into full sequences and a rest."""
    ship_package(docs.sparkSession)
    path = tokenizer_file(tokenizer, "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder = WordEncoder(path)
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), as_bytes(part)):
                ids = memoryview(encoder.encode(text) + end)
                total = len(ids) // 4
                for start in range(0, total, sequence_tokens):
                    own = ids[4 * start:4 * (start + sequence_tokens)]
                    rows.append((doc_id, start, len(own) // 4, crc32(own), total))
            yield record_batch(_PIECES, **dict(zip(_PIECES.names, map(list, zip(*rows)))))

    return id_and_text(docs).mapInArrow(
        run, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The unbounded knapsack: how often to take each size so that the prices add up to most."""
    best = np.zeros(capacity + 1)
    take = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, side="right"))
        best[room] = best[room - 1]
        if fits:
            worth = prices[:fits] + best[room - sizes[:fits]]
            k = int(worth.argmax())
            if worth[k] > best[room]:
                best[room], take[room] = worth[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if take[room] < 0:
            room -= 1
        else:
            pattern[take[room]] += 1
            room -= int(sizes[take[room]])
    return float(best[capacity]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                   tolerance: float = 5e-4) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, within ``tolerance`` of the fewest sequences.

    ``sizes`` rise; patterns meet ``demand`` exactly.
    """
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    for step in range(1, 50 * len(sizes) + 1):
        used = np.maximum(inverse @ demand, 0.0)
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(sizes, prices, capacity)
        # prices / worth is feasible in the dual, which bounds the optimum from below.
        if worth <= 1 + 1e-9 or used.sum() <= (1 + tolerance) * (prices @ demand) / worth:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = pattern
        if step % 200 == 0:
            inverse = np.linalg.inv(columns)
        else:
            inverse[out] /= change[out]
            others = np.arange(len(sizes)) != out
            inverse[others] -= np.outer(change[others], inverse[out])
    return [(columns[:, j], float(x)) for j, x in enumerate(used) if x > 0]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (size: how many) with whole counts that use up every piece of ``counts``."""
    if not counts:
        return []
    sizes = np.array(sorted(counts))
    left = np.array([counts[s] for s in sizes.tolist()], np.int64)
    plan = []
    for pattern, times in solve_patterns(sizes, left.astype(float), capacity):
        taken = pattern.astype(np.int64)
        whole = int(min(math.floor(times + 1e-6), *(left[taken > 0] // taken[taken > 0])))
        if whole:
            left -= whole * taken
            plan.append(({int(s): int(n) for s, n in zip(sizes, taken) if n}, whole))
    by_room: dict[int, list[dict[int, int]]] = {}
    for size, n in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(n):  # best fit: the fullest sequence with room
            room = min((r for r in by_room if r >= size), default=capacity)
            own = by_room[room].pop() if room in by_room else {}
            if room in by_room and not by_room[room]:
                del by_room[room]
            own[size] = own.get(size, 0) + 1
            by_room.setdefault(room - size, []).append(own)
    return plan + [(own, 1) for some in by_room.values() for own in some]


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size, by rising rank: the first rank, pieces per sequence and first sequence."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    first = 0
    for pattern, times in plan:
        for size, n in pattern.items():
            rows.setdefault(size, []).append((ranks.get(size, 0), n, first))
            ranks[size] = ranks.get(size, 0) + n * times
        first += times
    return {size: tuple(np.array(x, np.int64) for x in zip(*own)) for size, own in rows.items()}


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID) -> DataFrame:
    """Every document's tokens in sequences of at most ``sequence_tokens``, one row per piece.

    ``start`` and ``length`` say which ids of the document (``doc_tokens`` in all, with
    the end id) the piece holds, ``ids_crc32`` is their checksum, and the piece lies
    at ``offset`` of sequence ``sequence_id``. A null or empty text is its end id
    alone. Rows that repeat are packed as often as they stand there; a null
    ``doc_id`` is kept; other columns are ignored; no rows give no sequences.
    """
    spark = docs.sparkSession
    step = max(1, min(LENGTH_STEP, sequence_tokens // 16))
    capacity = sequence_tokens // step
    cut = stored(pieces(docs, tokenizer, sequence_tokens, end_id), "pieces")
    # A piece of a full sequence fills it even where the length isn't a multiple of the step.
    sized = cut.withColumn("size", F.least(F.ceil(F.col("length") / step), F.lit(capacity)).cast("int"))
    counts = {r["size"]: r["count"] for r in sized.groupBy("size").count().collect()}
    places = spark.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    # Ranks within a size: sizes are dealt into parts, ranked in each, and shifted by the parts before.
    parts = math.isqrt(sum(counts.values())) + 1
    dealt = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy("size", "part").count()
              .select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    order = Window.partitionBy("size", "part").orderBy("doc_id", "start", "length", "ids_crc32")
    ranked = (dealt.withColumn("within", F.row_number().over(order) - 1).join(shifts, ["size", "part"])
              .select(*_PIECES.names, "size", (F.col("within") + F.col("shift")).alias("rank")))

    def place(batches):
        for part in batches:
            size = part.column("size").to_numpy()
            rank = part.column("rank").to_numpy()
            sequence = np.empty(len(size), np.int64)
            for s in np.unique(size).tolist():
                own, (ranks, per, first) = size == s, places.value[s]
                k = np.searchsorted(ranks, rank[own], side="right") - 1
                sequence[own] = first[k] + (rank[own] - ranks[k]) // per[k]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sequence)],
                                             names=[*part.schema.names, "sequence_id"])

    placed = ranked.mapInArrow(place, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                                      "doc_tokens bigint, size int, rank bigint, sequence_id bigint")
    within = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(*_PIECES.names, "sequence_id",
                         F.coalesce(F.sum("length").over(within), F.lit(0)).alias("offset"))
