"""SentencePiece ids of whole texts, with each distinct word segmented once.

SentencePiece writes spaces as markers and puts one in front of a text. Where no piece
holds a marker behind another character, no piece reaches over the start of a marked
word (one or more markers with what follows them), so a text's ids are those of its
words, one behind the other. A task keeps the words it has met in a table, segments
only the others, and joins the ids back by position.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from gleaner.llm.text import id_and_text, slices
from gleaner.llm.word_tokens import tokenizer_file
from gleaner.session import ship_package

MARKER = "▁"
_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
# Characters of the words and of their ids that a task's table may hold, in two halves.
TABLE_CHARS = 60_000_000


class WordTable:
    """The ids of marked words, as decimal numbers with a comma behind each."""

    def __init__(self, path: str, table_chars: int = TABLE_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if (any(MARKER in piece.lstrip(MARKER) for piece in pieces)
                or "".join(self.model.encode(" a  b", out_type=str)) != " a  b".replace(" ", MARKER).join([MARKER, ""])):
            raise ValueError(f"{path}: pieces may cross words, or white space isn't kept")
        self._known: dict[str, str] = {}
        self._older: dict[str, str] = {}
        self._size, self._most = 0, table_chars // 2

    def _learn(self, words: list[str]) -> None:
        """Segment words that the table lacks. The model puts a word's first marker in front itself."""
        for word, ids in zip(words, self.model.encode([w[1:] for w in words], num_threads=1)):
            ids = ids or [self.model.piece_to_id(MARKER)]  # a lone marker: no marker is put before an empty text
            self._known[word] = own = "".join([f"{i}," for i in ids])
            self._size += len(word) + len(own)

    def encode(self, text: str) -> str:
        """The ids of a text, each with a comma behind it."""
        if self._size > self._most:  # the words in use come back from the older half
            self._known, self._older, self._size = {}, self._known, 0
        words = _WORD.findall(" " + text) if text else []
        known, older = self._known, self._older
        new = [w for w in set(words) if w not in known]
        for word in [w for w in new if w in older]:
            known[word] = older[word]
            self._size += len(word) + len(older[word])
        if missing := [w for w in new if w not in known]:
            self._learn(missing)
        return "".join([known[w] for w in words])

    def decode(self, ids: str) -> str:
        return self.model.decode(list(map(int, ids.split(",")[:-1])))


def encode_and_decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of each text's ids and of the text they decode to.

    ``ids_sha256`` is over the ids as decimal numbers joined by commas, ``decoded_sha256`` over
    UTF-8. Neither a start nor an end id is added. A null or empty text has no ids. Every row
    gives a row, repeated or not; other columns are ignored. ``model`` is the path of a
    SentencePiece model on every machine.
    """
    ship_package(docs.sparkSession)
    path = tokenizer_file(model, "piece_bpe_32k.model")

    def run(batches):
        table = WordTable(path)
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                ids = table.encode(text or "")
                rows.append((ids.count(","), hashlib.sha256(ids[:-1].encode()).hexdigest(),
                             hashlib.sha256(table.decode(ids).encode()).hexdigest()))
            n, coded, decoded = map(list, zip(*rows))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n, pa.int64()), pa.array(coded),
                                              pa.array(decoded)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
