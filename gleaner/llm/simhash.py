"""SimHash fingerprints, and near-duplicate groups of documents by bit distance.

A document's fingerprint has a bit set where over half of its word shingles'
64-bit hashes have it set. Documents link when their fingerprints differ in at
most three bits; a group is everything reachable over links.

Candidate links come from a segment-popcount embedding. A fingerprint is cut into
32 segments of two bits, and each segment is mapped to the number of its set bits,
a point in 32 dimensions with coordinates 0 to 2. One differing bit moves one
coordinate by one, so the Manhattan distance of two points is a lower bound of the
bit distance. The points are joined on a grid, filtered by that bound, and the
remaining pairs are verified on the fingerprints themselves.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.components import components
from gleaner.llm.store import stored
from gleaner.llm.text import as_bytes, id_and_text, quoted, record_batch, slices
from gleaner.session import ship_package

HASH_SEED = 42
_FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("fp", pa.int64())])


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return hashed(joined, HASH_SEED)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = (ends - lengths + 1)[:len(words) - shingle_words + 1].tolist()
    hashes = np.array([hashed(joined[a:b], HASH_SEED)
                       for a, b in zip(starts, ends[shingle_words - 1:].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a signed long) of every document.

    A text with fewer words than a shingle is one shingle; a text without words,
    or a null text, has fingerprint zero.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for part in slices(batches):
            found = [fingerprint(x, shingle_words) for x in as_bytes(part)]
            yield record_batch(_FINGERPRINTS, doc_id=part.column("doc_id"),
                               fp=pa.array(np.array(found, np.uint64).view(np.int64)))

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, fp bigint")


def _groups_of_segments() -> list[int]:
    """Six masks of neighbouring segments (six, six and four times five of the 32)."""
    masks, at = [], 0
    for segments in (6, 6, 5, 5, 5, 5):
        masks.append(((1 << 2 * segments) - 1) << at)
        at += 2 * segments
    return masks


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _embedded(fp):
    """The segments' bit counts in one long: 0, 1 and 2 are written 00, 01 and 11, so the
    Manhattan distance of two points is the number of differing bits."""
    ones = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(fp, 1)
    some = fp.bitwiseOR(high).bitwiseAND(ones)
    full = fp.bitwiseAND(high).bitwiseAND(ones)
    return some.bitwiseOR(F.shiftleft(full, 1))


def near_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes whose fingerprints differ in at most ``max_bits`` bits (0 to 3).

    ``prints`` holds one row per distinct fingerprint: ``node`` and ``fp``. At most
    three of six groups of coordinates can differ between two near points, so near
    points agree exactly on some three groups: those are the grid's cells, 20 for
    each point. A pair may come from several cells.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    masks = _groups_of_segments()
    cells = [_signed(a | b | c) for a, b, c in itertools.combinations(masks, 3)]
    placed = (prints.withColumn("point", _embedded(F.col("fp")))
              .select("node", "fp", "point",
                      F.posexplode(F.array(*[F.col("point").bitwiseAND(F.lit(x)) for x in cells]))
                      .alias("grid", "cell")))
    left, right = placed.alias("x"), placed.alias("y")
    differ = lambda c: F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}")))
    return left.join(right, (F.col("x.grid") == F.col("y.grid")) & (F.col("x.cell") == F.col("y.cell"))
                     & (F.col("x.node") < F.col("y.node")) & (differ("point") <= max_bits)
                     & (differ("fp") <= max_bits)).select(F.col("x.node").alias("a"),
                                                          F.col("y.node").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document itself
    included. Equal fingerprints are one node, so copies are never paired. Texts
    without words share fingerprint zero and so one group. Rows that repeat stay
    repeated; a null ``doc_id`` keeps a row and gets the group of its fingerprint, which is
    null if no document of the group has an id. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.filter("doc_id IS NOT NULL").groupBy("fp")
                   .agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = components(near_pairs(nodes, max_bits))
    groups = nodes.join(found, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fp", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents, with all their columns, without near duplicates.

    Of each group the document with the smallest id stays. Rows that share an id are
    one document and stay or go together; rows without an id stay.
    """
    gone = (near_duplicate_groups(docs, shingle_words, max_bits)
            .filter("doc_id > component_id").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*map(quoted, docs.columns))
