"""Fill-in-the-middle examples: a text's middle part is moved behind its other parts.

A text is cut between units (lines). So that a cut is found without walking through
the text, the text is seen as blocks of fixed length, and a Fenwick tree over them
holds how many units end in each block and how many code points start there. Binary
lifting goes down the tree to the block that holds a cut; only that block is searched
for the line end itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from gleaner.llm.text import as_bytes, id_and_text, slices
from gleaner.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 7
FIM_PERCENT = 100  # of the texts that can be transformed
SPM_PERCENT = 50  # of those, with the suffix first
BLOCK_BYTES = 4_096
_LINE_END = 10


def _fenwick(counts: np.ndarray) -> np.ndarray:
    """The Fenwick tree of ``counts``: entry i holds the sum of the ``i & -i`` items up to item i."""
    sums = np.concatenate([[0], np.cumsum(counts)])
    i = np.arange(len(sums))
    return sums - sums[i - (i & -i)]


class LineIndex:
    """Finds line ends in a UTF-8 text by number, with the code points in front of them."""

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES):
        self.text, self.size = text, block_bytes
        data = np.frombuffer(text, np.uint8)
        starts = np.arange(0, len(data), block_bytes)
        add = lambda found: np.add.reduceat(found.astype(np.int64), starts) if len(data) else np.zeros(0, np.int64)
        ends, points = add(data == _LINE_END), add((data & 0xC0) != 0x80)
        self.n_units = int(ends.sum()) + bool(text and text[-1] != _LINE_END)
        self.n_points = int(points.sum())
        # Plain lists: binary lifting reads single items.
        self._ends, self._points = _fenwick(ends).tolist(), _fenwick(points).tolist()

    def end_of(self, units: int) -> tuple[int, int]:
        """How many bytes and code points the first ``units`` units have."""
        if units <= 0:
            return 0, 0
        if units >= self.n_units:
            return len(self.text), self.n_points
        block, left, points = 0, units, 0
        step = 1 << (len(self._ends) - 1).bit_length()
        while step := step >> 1:  # as far as fewer than ``units`` units end
            if block + step < len(self._ends) and self._ends[block + step] < left:
                block += step
                left -= self._ends[block]
                points += self._points[block]
        start = at = block * self.size
        for _ in range(left):
            at = self.text.index(b"\n", at) + 1
        inside = np.frombuffer(self.text, np.uint8, at - start, start)
        return at, points + int(np.count_nonzero((inside & 0xC0) != 0x80))


def transform(doc_id: int, text: bytes, seed: int = SEED, fim_percent: int = FIM_PERCENT,
              spm_percent: int = SPM_PERCENT) -> tuple[int, str, int | None, int | None, bytes]:
    """``(units, form, prefix_chars, middle_chars, output)`` of a text.

    The cuts and the form follow from ``seed`` and ``doc_id`` alone. A text stays plain if it is
    empty, holds one of the markers, or isn't among the chosen percentage.
    """
    index = LineIndex(text)
    n = index.n_units
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= fim_percent:
        return n, "plain", None, None, text
    low, high = sorted((first % (n + 1), second % (n + 1)))
    (a, prefix_chars), (b, chars) = index.end_of(low), index.end_of(high)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm_percent:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return n, form, prefix_chars, chars - prefix_chars, output


def restore(form: str, output: bytes) -> bytes:
    """The text that an output was made from."""
    if form == "plain":
        return output
    rest, middle = output.split(MIDDLE)
    if form == "spm":
        suffix, prefix = rest.removeprefix(SUFFIX).split(PREFIX)
    else:
        prefix, suffix = rest.removeprefix(PREFIX).split(SUFFIX)
    return prefix + middle + suffix


def fill_in_middle(docs: DataFrame, seed: int = SEED, fim_percent: int = FIM_PERCENT,
                   spm_percent: int = SPM_PERCENT) -> DataFrame:
    """Each text's example: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` is the text's number of lines; ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first) or ``plain`` (not transformed; the two lengths are then null). A null text is
    the empty text. Every row gives a row, repeated or not; other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for part in slices(batches):
            rows = [transform(i, text, seed, fim_percent, spm_percent)
                    for i, text in zip(part.column("doc_id").to_pylist(), as_bytes(part))]
            n, form, before, middle, output = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return id_and_text(docs).mapInArrow(
        run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restored_texts(examples: DataFrame) -> DataFrame:
    """``examples`` with ``restored``, the text rebuilt from each ``output`` and its ``form``."""
    ship_package(examples.sparkSession)
    schema = StructType([*examples.schema.fields, StructField("restored", StringType())])

    def run(batches):
        for part in slices(batches, "output"):
            texts = [restore(form, x) for form, x in zip(part.column("form").to_pylist(), as_bytes(part, "output"))]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=[*part.schema.names, "restored"])

    return examples.mapInArrow(run, schema)
