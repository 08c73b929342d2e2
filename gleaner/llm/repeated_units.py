"""Removal of passages that repeat across documents, by hashing their sentences.

Texts are cut into units: lines, and inside lines the sentences that end in a
full stop, question or exclamation mark. Sentences of many words are cut further,
behind words that their own checksum picks, so that the same words are cut in the
same places wherever they stand. Units are normalised (ASCII letters
lowered, white space runs to one space) and hashed. Over the whole corpus, the
first occurrence of each digest by document id and position is the original; every
later one is a repeat. Short sentences repeat by chance, so a repeat is cut only
where neighbouring repeats make a passage of at least ``min_words`` words, or of as
much text in a script written without spaces.

The units at both ends of a passage that was pasted into other text take in words
around it, so they don't match, and the whole ones between may be too short. Hence
windows of ``min_words`` words are hashed as well. Their places depend on the words
alone: of any ``min_words + 1`` neighbouring windows, the one whose first word has
the least checksum is taken. A repeated passage of ``2 * min_words`` words or more
so shares at least one window with its original, wherever it stands.

With ``whole_lines`` the units are lines alone, and every repeated line of at least
``min_words`` words is cut, whatever stands around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gleaner.llm.store import stored
from gleaner.llm.text import as_bytes, id_and_text, quoted, record_batch, slices
from gleaner.session import ship_package

# A unit: up to and with the marks that end a sentence before white space, or the line's end.
_UNIT = re.compile(rb"[^\n]*?[.?!]+(?=[\x20\x09-\x0d])|[^\n]+")
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")
# Scripts written without spaces (Han and kana; Thai to Myanmar, Khmer), and how many
# of their characters stand for a word.
_UNSPACED = ((re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"), 2),
             (re.compile("[\u0e00-\u109f\u1780-\u17ff]"), 4))
# Sentences of more words are cut further.
LONG_SENTENCE = 12
_UNITS = pa.schema([("digest", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64())])
_SPANS = "array<struct<start:int,stop:int,words:int>>"


def _spans(text: bytes) -> Iterator[tuple[int, int, list[bytes]]]:
    """Start, stop and lowered words of each unit with a word."""
    for unit in _UNIT.finditer(text):
        words = unit.group().lower().split()
        if len(words) <= LONG_SENTENCE:
            if words:
                yield unit.start(), unit.end(), words
            continue
        start, own = unit.start(), []
        for word, place in zip(words, _WORD.finditer(text, unit.start(), unit.end())):
            own.append(word)
            if crc32(word) % 8 == 0:
                yield start, place.end(), own
                start, own = place.end(), []
        if own:
            yield start, unit.end(), own


def _lines(text: bytes, min_words: int) -> Iterator[tuple[int, int, list[bytes]]]:
    """Start, stop and lowered words of each line of at least ``min_words`` words (and one)."""
    for line in re.finditer(rb"[^\n]+", text):
        words = line.group().lower().split()
        if words and len(words) >= min_words:
            yield line.start(), line.end(), words


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    change = np.diff(inside)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def _windows(text: bytes, size: int) -> Iterator[tuple[int, list[bytes]]]:
    """Start and lowered words of the windows that the words' checksums pick.

    Windows of one repeated word are left out.
    """
    words = text.lower().split()
    if len(words) < 2 * size:
        return
    n = len(words) - size + 1
    # Checksum, then place: the least value of a group names its window, the first one of equals.
    least = np.fromiter(map(crc32, words), np.int64, n) << 31 | np.arange(n)
    width = 1
    while width <= size:
        step = min(width, size + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    picked = least[np.flatnonzero(np.diff(least, prepend=-1))] & 0x7FFFFFFF
    for at, start in zip(picked.tolist(), _word_bounds(text)[0][picked].tolist()):
        own = words[at:at + size]
        if own.count(own[0]) < size:
            yield start, own


def unit_table(docs: DataFrame, min_words: int, whole_lines: bool = False) -> DataFrame:
    """``digest``, ``doc_id`` and ``place`` of each unit and window of every document with an id.

    ``place`` is twice the start in bytes, plus one for a window.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for part in slices(batches, max_bytes=2 << 20):
            digests, ids, places = [], [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), as_bytes(part)):
                for start, _, words in _lines(text, min_words) if whole_lines else _spans(text):
                    digests.append(xxhash.xxh3_64_intdigest(b" ".join(words)))
                    places.append(2 * start)
                for start, words in () if whole_lines else _windows(text, min_words):
                    # Seeded apart, as a window may hold the words of a whole unit at the same place.
                    digests.append(xxhash.xxh3_64_intdigest(b" ".join(words), 1))
                    places.append(2 * start + 1)
                ids += [doc_id] * (len(places) - len(ids))
            yield record_batch(_UNITS, digest=pa.array(np.array(digests, np.uint64).view(np.int64)),
                               doc_id=ids, place=places)

    return id_and_text(docs).filter("doc_id IS NOT NULL").mapInArrow(
        run, "digest bigint, doc_id bigint, place bigint")


def repeated_units(docs: DataFrame, min_words: int, whole_lines: bool = False) -> DataFrame:
    """``doc_id`` and ``repeats``: the places of its units and windows that repeat an earlier one.

    Documents without such a unit have no row. Units with the same 64-bit digest
    count as equal. The units are written out, so texts are hashed only once; so are the
    first occurrences before the join, so that Spark can split the rows of a unit that very
    many documents hold.
    """
    all_units = stored(unit_table(docs, min_words, whole_lines), "units")
    firsts = stored(all_units.groupBy("digest")
                    .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("times"))
                    .filter("times > 1").select("digest", "first"), "first-units")
    return (all_units.join(firsts, "digest").filter(F.struct("doc_id", "place") > F.col("first"))
            .groupBy("doc_id").agg(F.collect_set("place").alias("repeats")))


def _unspaced_words(text: bytes) -> int:
    """About how many words the characters of scripts without spaces make."""
    if text.isascii():
        return 0
    decoded = text.decode("utf-8", "replace")
    return sum(len(script.findall(decoded)) // n for script, n in _UNSPACED)


def _with_spaces(text: bytes, stop: int) -> int:
    """``stop`` moved behind the spaces that follow there."""
    return stop + len(text) - stop - len(text[stop:].lstrip(b" "))


def repeated_lines(text: bytes, repeats: set[int], min_words: int) -> list[dict[str, int]]:
    """The lines that start at one of the places ``repeats``."""
    return [{"start": start, "stop": stop, "words": len(words)} for start, stop, words in _lines(text, min_words)
            if 2 * start in repeats]


def passages(text: bytes, repeats: set[int], min_words: int) -> list[dict[str, int]]:
    """Neighbouring repeated units and windows joined; those as long as ``min_words`` words.

    A passage takes the spaces behind it along.
    """
    starts, stops = _word_bounds(text)
    found, at = [], 0  # first word and end of each repeat
    for start, _, words in _spans(text):
        if 2 * start in repeats:
            found.append((at, at + len(words)))
        at += len(words)
    windows = np.searchsorted(starts, [x >> 1 for x in repeats if x & 1]).tolist()
    runs: list[list[int]] = []
    for first, end in sorted(found + [(x, x + min_words) for x in windows]):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    return [{"start": int(starts[first]), "stop": _with_spaces(text, int(stops[end - 1])), "words": end - first}
            for first, end in runs
            if end - first >= min_words or _unspaced_words(text[starts[first]:stops[end - 1]]) >= min_words]


def cut_passages(docs: DataFrame, min_words: int = 25, whole_lines: bool = False) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``removed`` and ``removed_words``.

    ``removed`` keeps each cut passage's byte offsets in the original UTF-8 text, which is the
    remaining text with the bytes between these offsets put back. Of
    equal passages the one with the smallest (``doc_id``, offset) stays. A null text
    stays null; a text of repeats alone becomes empty. Rows without an id are
    returned unchanged and never count as originals; rows that repeat an id and a
    text are treated alike. Other columns are ignored.
    """
    return _cut(id_and_text(docs), min_words, whole_lines).drop("rest")


def without_repeated_passages(docs: DataFrame, min_words: int = 25, whole_lines: bool = False) -> DataFrame:
    """The documents, with all their columns, whose texts have lost their repeated passages."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    whole = docs.select("doc_id", "text", F.struct(*map(quoted, rest)).alias("rest")) if rest else docs
    cut = _cut(whole, min_words, whole_lines)
    return cut.select(*[F.col("rest").getField(c).alias(c) if c in rest else F.col(c) for c in docs.columns])


def _cut(docs: DataFrame, min_words: int, whole_lines: bool) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, maybe ``rest``) after the cut, with what was removed."""
    ship_package(docs.sparkSession)
    if "rest" not in docs.columns:
        docs = docs.withColumn("rest", F.lit(None).cast("int"))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("words", pa.int32())]))

    find = repeated_lines if whole_lines else passages

    def cut(batches):
        for part in slices(batches):
            texts, removed = part.column("text").cast(pa.binary()).to_pylist(), []
            for i, repeats in enumerate(part.column("repeats").to_pylist()):
                gone = find(texts[i], set(repeats), min_words) if repeats and texts[i] else []
                for x in reversed(gone):
                    texts[i] = texts[i][:x["start"]] + texts[i][x["stop"]:]
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(removed, spans),
                 pa.array([sum(x["words"] for x in y) for y in removed], pa.int64()), part.column("rest")],
                names=["doc_id", "text", "removed", "removed_words", "rest"])

    plain = docs.sparkSession.createDataFrame([], f"doc_id bigint, text string, removed {_SPANS}, removed_words bigint")
    schema = StructType([*plain.schema, StructField("rest", docs.schema["rest"].dataType)])
    return docs.join(repeated_units(docs, min_words, whole_lines), "doc_id", "left").mapInArrow(cut, schema)
