"""Byte-level BPE ids of whole texts, with long texts encoded in parallel.

A long text is cut into chunks that overlap. Each chunk is split into pre-tokens by
itself. A pre-token depends only on where it starts and on the text that follows, so
once two neighbouring chunks have a boundary in the same place of their overlap,
they agree on all text behind it. There the text is cut into pieces, the pieces are
encoded in parallel, and their ids join to those of the whole text. Where an
overlap has no common boundary the two pieces stay one. Decoding joins the ids'
bytes.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.text import id_and_text, slices
from gleaner.llm.word_tokens import tokenizer_file
from gleaner.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000
# The split pattern looks at most so many characters beyond a pre-token's end.
_LOOK_AHEAD = 4


def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return np.array(encoding.encode_ordinary(text), "<u4")


def boundaries(chunk: str, pattern: regex.Pattern, last: bool) -> list[int]:
    """Where the pre-tokens of a chunk start, without those that its cut end may have moved."""
    found = [m.start() for m in pattern.finditer(chunk)
             if last or m.end() + _LOOK_AHEAD <= len(chunk)]
    return found


def _whole_texts(docs: DataFrame, path: str, pattern: str, schema: str) -> DataFrame:
    def run(batches):
        encoding = load_encoding(path, pattern)
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                ids = _ids(encoding, text or "")
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(encoding.decode_bytes(ids.tolist())).hexdigest()))
            n, coded, decoded = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(coded),
                                              pa.array(decoded)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(run, schema)


def text_pieces(docs: DataFrame, pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS,
                overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Long texts in pieces that can be encoded apart: ``row``, ``doc_id``, ``piece``, ``text``.

    ``docs`` has ``row`` besides ``doc_id`` and ``text``, a number for each row.
    """
    ship_package(docs.sparkSession)

    def cut(batches):
        for part in slices(batches):
            for row, doc_id, text in zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
                text = text or ""
                for at in range(0, max(1, len(text)), chunk_chars):
                    yield pa.RecordBatch.from_pydict({
                        "row": pa.array([row], pa.int64()), "doc_id": pa.array([doc_id], pa.int64()),
                        "chars": pa.array([len(text)], pa.int32()), "at": pa.array([at], pa.int32()),
                        "text": [text[at:at + chunk_chars + overlap_chars]]})

    chunks = (docs.select("row", "doc_id", "text")
              .mapInArrow(cut, "row bigint, doc_id bigint, chars int, at int, text string").repartition("row", "at"))

    def split(batches):
        compiled = regex.compile(pattern)
        for part in slices(batches):
            heads, tails = [], []
            for at, chars, text in zip(*(part.column(c).to_pylist() for c in ("at", "chars", "text"))):
                found = [at + x for x in boundaries(text, compiled, at + len(text) >= chars)]
                heads.append([x for x in found if x < at + overlap_chars])
                tails.append([x for x in found if x >= at + chunk_chars])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                names=[*part.schema.names, "heads", "tails"])

    by_text = Window.partitionBy("row").orderBy("at")
    # A chunk's piece starts where it first agrees with the chunk before; null: nowhere.
    begin = F.when(F.col("at") == 0, F.lit(0)).otherwise(
        F.array_min(F.array_intersect("heads", F.lag("tails").over(by_text))))
    cut = (chunks.mapInArrow(split, "row bigint, doc_id bigint, chars int, at int, text string, "
                                    "heads array<int>, tails array<int>")
           .withColumn("begin", begin)
           .withColumn("end", F.lead("begin").over(by_text))
           .withColumn("after", F.lead("at").over(by_text))
           # Up to the next piece; up to the next chunk where that has no start of its own.
           .withColumn("from", F.coalesce("begin", "at"))
           .withColumn("to", F.coalesce("end", "after", "chars"))
           .withColumn("piece", F.count("begin").over(by_text)))
    own = F.expr("substring(text, from - at + 1, to - from)")
    return (cut.groupBy("row", "doc_id", "piece")
            .agg(F.array_sort(F.collect_list(F.struct("at", own.alias("text")))).alias("parts"))
            .select("row", "doc_id", "piece", F.array_join(F.col("parts.text"), "").alias("text")))


def encode_and_decode(docs: DataFrame, ranks: str | None = None, pattern: str = SPLIT_PATTERN,
                      chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of each text's ids and of the bytes they decode to.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit numbers. A null or
    empty text has no ids. Texts of up to ``chunk_chars`` characters are one chunk.
    Every row gives a row, repeated or not; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    path = tokenizer_file(ranks, "byte_bpe_multi_50k.tiktoken")
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    texts = id_and_text(docs)
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short_ones = _whole_texts(texts.filter(~long), path, pattern, schema)
    # Rows are told apart by id and text, and equal ones counted.
    numbered = (texts.filter(long).withColumn("row", F.xxhash64("doc_id", "text"))
                .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"),
                                    F.count(F.lit(1)).alias("copies")))
    pieces = text_pieces(numbered, pattern, chunk_chars, overlap_chars)

    def encode(batches):
        encoding = load_encoding(path, pattern)
        for part in slices(batches):
            ids = [_ids(encoding, x) for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), part.column("piece"),
                 pa.array([x.tobytes() for x in ids], pa.binary()),
                 pa.array([encoding.decode_bytes(x.tolist()) for x in ids], pa.binary())],
                names=["row", "doc_id", "piece", "ids", "decoded"])

    joined = lambda c: F.expr(f"array_join(transform(array_sort(parts), x -> hex(x.{c})), '')")
    coded = (pieces.mapInArrow(encode, "row bigint, doc_id bigint, piece bigint, ids binary, decoded binary")
             .groupBy("row", "doc_id").agg(F.collect_list(F.struct("piece", "ids", "decoded")).alias("parts"))
             .select("row", "doc_id", F.unhex(joined("ids")).alias("ids"), F.unhex(joined("decoded")).alias("decoded"))
             .join(numbered.select("row", "copies"), "row")
             .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                     F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
                     F.explode(F.expr("sequence(1L, copies)"))).drop("col"))
    return short_ones.unionByName(coded)
