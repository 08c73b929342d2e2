"""Which documents to keep, by labelling their lines as content or boilerplate.

A linear-chain conditional random field labels the lines of a text: each line's
features (symbols, capitals, digits, repetition, length) speak for one label, and
neighbouring lines tend to share theirs. Viterbi decoding finds the best labels of
the whole text, and the share of words on content lines decides whether the text
stays. The field learns from documents marked good or bad. Only whole documents are
marked, so lines start with their document's mark; after a first fit, lines of bad
documents that decode as content become content, and the field is fitted again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.sequences import steps
from gleaner.llm.text import as_bytes, id_and_text, keep_rows, record_batch, sample_classes, slices
from gleaner.session import ship_package

CONTENT, BOILERPLATE = 0, 1
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
FEATURES = ("always", "symbols", "exclamations", "capitals", "digits", "length", "earlier line",
            "distinct words", "sentence end", "word length", "repeated windows", "short", "bare tokens")
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))


def _share(line: bytes, of: bytes) -> float:
    return 1 - len(line.translate(None, of)) / len(line)


def repeated_words(words: list[bytes], window: int = 3) -> np.ndarray:
    """Which words stand in a window of ``window`` words that the text holds twice or more."""
    marked = np.zeros(len(words), bool)
    n = len(words) - window + 1
    if n < 2:
        return marked
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    key = ids[:n]
    for k in range(1, window):
        # Renumbered after each word, so keys never overflow.
        key = np.unique(key * len(numbers) + ids[k:k + n], return_inverse=True)[1]
    twice = np.bincount(key)[key] > 1
    for k in range(window):
        marked[k:k + n] |= twice
    return marked


def describe(text: bytes) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """A text's base counts, and for each line with a word its features and its words."""
    lines = [(line, words) for line in text.split(b"\n") if (words := line.split())]
    all_words = [w for _, words in lines for w in words]
    repeated = repeated_words(all_words)
    rows, sizes, seen, at, dup_lines = [], [], set(), 0, 0
    for line, words in lines:
        n, letters = len(words), sum(map(len, words))
        earlier = line in seen
        seen.add(line)
        dup_lines += earlier
        rows.append((1.0, min(1.0, 4 * _share(line, SYMBOLS)), min(1.0, 8 * _share(line, b"!")),
                     _share(line, _UPPER), _share(line, _DIGITS), np.log1p(n) / 5, float(earlier),
                     len(set(words)) / n, float(words[-1][-1:] in b".?!"), min(2.0, letters / n / 10),
                     float(repeated[at:at + n].mean()), float(n < 4),
                     sum(len(w) == 1 for w in words) / n))
        sizes.append(n)
        at += n
    counts = {"n_words": len(all_words),
              "word_chars": len(b"".join(all_words).decode("utf-8", "replace")),
              "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
              "n_dup_lines": dup_lines, "n_repeat_words": int(repeated.sum())}
    return counts, np.array(rows, np.float64).reshape(-1, len(FEATURES)), np.array(sizes, np.int64)


@dataclass
class LineField:
    """The field's weights: ``lines`` (features by label) and ``chain`` (label by next label)."""

    lines: np.ndarray
    chain: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi: the labels of the best path of each sequence of lines."""
        node = features @ self.lines
        labels = np.zeros(len(node), np.int8)
        order, at = steps(lengths)
        best, back = None, []
        for t, here in enumerate(at):
            if t == 0:
                best = node[here].copy()
                continue
            paths = best[:len(here), :, None] + self.chain
            back.append(paths.argmax(axis=1))
            best[:len(here)] = paths.max(axis=1) + node[here]
        last = best.argmax(axis=1) if at else None
        for t in range(len(at) - 1, -1, -1):
            labels[at[t]] = last[:len(at[t])]
            if t:
                n = len(at[t])
                last[:n] = back[t - 1][np.arange(n), last[:n]]
        return labels


def fit_lines(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, rounds: int = 150,
              penalty: float = 1e-3) -> LineField:
    """The field of greatest conditional likelihood, by gradient steps over all sequences."""
    weights = np.zeros((features.shape[1] + 2, 2))  # the last two rows are the chain
    first, second, (_, at) = np.zeros_like(weights), np.zeros_like(weights), steps(lengths)
    given = np.eye(2)[labels]
    seen_chain = sum((given[a[:len(b)]].T @ given[b] for a, b in zip(at, at[1:])), np.zeros((2, 2)))
    for step in range(1, rounds + 1):
        chain = np.exp(weights[-2:])
        score = features @ weights[:-2]
        node = np.exp(score - score.max(axis=1, keepdims=True))
        forward, backward = np.empty_like(node), np.ones_like(node)
        for t, here in enumerate(at):
            x = node[here] * (forward[at[t - 1][:len(here)]] @ chain if t else 1.0)
            forward[here] = x / x.sum(axis=1, keepdims=True)
        expected_chain = np.zeros((2, 2))
        for here, after in zip(at[-2::-1], at[:0:-1]):
            own = here[:len(after)]
            ahead = node[after] * backward[after]
            x = ahead @ chain.T
            backward[own] = x / x.sum(axis=1, keepdims=True)
            joint = forward[own][:, :, None] * chain * ahead[:, None, :]
            expected_chain += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        chance = forward * backward
        chance /= chance.sum(axis=1, keepdims=True)
        gradient = np.vstack([features.T @ (chance - given), expected_chain - seen_chain]) / len(features)
        gradient += penalty * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.2 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return LineField(weights[:-2], weights[-2:])


def train_line_field(docs: DataFrame, labels: DataFrame, max_documents: int = 3_000,
                     min_per_class: int = 500, max_lines: int = 1_000) -> LineField | None:
    """A field from documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks bad or good.

    About ``max_documents`` marked documents are read, chosen by a hash of their id, and
    of a rarer kind ``min_per_class``, or all if there are fewer. Those of more than ``max_lines``
    lines are left out, since the field is fitted line by line on the Spark driver. None if
    either kind is missing.
    """
    ship_package(docs.sparkSession)
    marked = (labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .join(docs.filter("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi"))
    chosen = sample_classes(marked, "quality", max_documents, min_per_class).select("doc_id", "quality")
    chosen = docs.sparkSession.createDataFrame(chosen.collect(), chosen.schema)

    def run(batches):
        for part in slices(batches):
            found = [b"" if x.count(b"\n") >= max_lines else describe(x)[1].astype(np.float32).tobytes()
                     for x in as_bytes(part)]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "quality": part.column("quality"),
                                              "features": pa.array(found, pa.binary())})

    rows = (id_and_text(docs).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(run, "doc_id bigint, quality int, features binary").collect())
    rows = sorted((r for r in rows if r["features"]), key=lambda r: r["doc_id"])
    if len({r["quality"] for r in rows}) < 2:
        return None
    each = [np.frombuffer(r["features"], np.float32).reshape(-1, len(FEATURES)) for r in rows]
    features = np.vstack(each).astype(np.float64)
    lengths = np.array([len(x) for x in each])
    bad = np.repeat([r["quality"] == 0 for r in rows], lengths)
    first = fit_lines(features, lengths, np.where(bad, BOILERPLATE, CONTENT))
    again = np.where(bad, first.decode(features, lengths), CONTENT)
    return fit_lines(features, lengths, again) if again.any() else first


COLUMNS = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
           "n_repeat_words bigint, base_failed boolean, content_share double, kept boolean")


def verdicts(texts: list[bytes], field: LineField | None, min_content: float) -> dict[str, np.ndarray]:
    """The columns of ``judge_documents`` besides ``doc_id``, for some texts."""
    found = [describe(x) for x in texts]
    lengths = np.array([len(x[2]) for x in found])
    words = np.concatenate([x[2] for x in found])
    content = np.ones(len(words))
    if field and len(words):
        content = field.decode(np.vstack([x[1] for x in found]), lengths) == CONTENT
    owner = np.repeat(np.arange(len(found)), lengths)
    counts = {k: np.array([x[0][k] for x in found], np.int64) for k in found[0][0]}
    good = np.bincount(owner, weights=words * content, minlength=len(found))
    share = good / np.maximum(1, counts["n_words"])
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    return counts | {"base_failed": failed, "content_share": share, "kept": ~failed & (share >= min_content)}


def judge_documents(docs: DataFrame, field: LineField | None, min_content: float = 0.5) -> DataFrame:
    """The base counts of every row, the share of its words on content lines, and ``kept``.

    ``base_failed`` holds for texts under 50 words and for texts over half of whose
    words stand in repeated windows of three words; such texts are never kept. The
    others are kept if their content share is at least ``min_content``; without a
    field every line counts as content. A null text has no words. Repeated rows get
    the same verdict; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, COLUMNS.split(", "))])
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches):
        for part in slices(batches, max_bytes=2 << 20):
            yield record_batch(schema, doc_id=part.column("doc_id"),
                               **verdicts(as_bytes(part), shared.value, min_content))

    return id_and_text(docs).mapInArrow(run, COLUMNS)


def kept_documents(docs: DataFrame, field: LineField | None, min_content: float = 0.5) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    return keep_rows(docs, lambda texts: verdicts(texts, shared.value, min_content)["kept"])
