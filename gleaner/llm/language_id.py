"""Language of whole texts from averaged subword embeddings.

Every run of three and of four bytes of the lower-cased text (digits, signs and white
space read as one space) is hashed to a row of an embedding table. A text is the
average of its rows, and a linear softmax over it gives the languages' chances.
Embeddings and softmax are trained together by stochastic gradient descent. The
softmax is calibrated on documents kept apart: a temperature makes its chances
match how often they are right, and the rejection threshold is the lowest chance
above which it is right often enough.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.text import id_and_text, record_batch, sample_classes, slices
from gleaner.session import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 15
DIMENSIONS = 16
_LETTER = regex.compile(r"\p{L}")
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32
PART_BYTES = 1 << 20


def subwords(text: bytes) -> np.ndarray:
    """The bucket of every run of three and of four bytes that isn't all blank."""
    return np.concatenate([*subword_parts(text, len(text) + 2)])


def subword_parts(text: bytes, size: int = PART_BYTES) -> Iterator[np.ndarray]:
    """The buckets of ``subwords`` in parts, those of runs that start in the same ``size`` bytes
    together, so that long texts take little memory."""
    text = b" " + text + b" "
    if len(text) < 4:
        yield np.zeros(0, np.uint32)
        return
    for at in range(0, len(text) - 2, size):
        yield _buckets(_PLAIN[np.frombuffer(text[at:at + size + 3], np.uint8)], size)


def _buckets(b: np.ndarray, size: int) -> np.ndarray:
    three = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    three, four = three[:size], (three[:-1] << 8 | b[3:])[:size]
    mixed = np.concatenate([three[three != 0x202020] * np.uint32(2654435761),
                            (four[four != 0x20202020] ^ np.uint32(0x5bd1e995)) * np.uint32(2246822519)])
    return mixed >> np.uint32(32 - 15)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``logits``: each bucket's embedding times the softmax weights, which is all that
    averaging and scoring need."""

    languages: list[str]
    logits: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def chances(self, texts: list[str]) -> np.ndarray:
        means = np.zeros((len(texts), len(self.languages)))
        for i, text in enumerate(texts):
            lower = text.lower().encode("utf-8", "replace")
            total, n = np.zeros(len(self.languages)), 0
            for found in subword_parts(lower):
                counts = np.bincount(found, minlength=BUCKETS) if len(found) > BUCKETS else None
                total += counts @ self.logits if counts is not None else self.logits[found].sum(axis=0)
                n += len(found)
            means[i] = total / max(1, n)
        return _softmax(means / self.temperature)


def _fit(bags: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, n_languages: int, epochs: int,
         rate: float, seed: int = 7) -> np.ndarray:
    """Stochastic gradient descent over documents given as (buckets, shares)."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, n_languages)).astype(np.float32)
    balance = len(target) / (n_languages * np.maximum(1, np.bincount(target, minlength=n_languages)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(bags)):
            buckets, shares = bags[i]
            rows = embeddings[buckets]
            hidden = shares @ rows
            gap = _softmax((hidden @ weights)[None])[0]
            gap[target[i]] -= 1
            gap *= np.float32(min(3.0, balance[target[i]]))
            back = weights @ gap
            weights -= step * np.outer(hidden, gap)
            # Shares are small, so embeddings take a longer step.
            embeddings[buckets] = rows - step * 20 * np.outer(shares, back)
    return (embeddings @ weights).astype(np.float32)


def _calibrate(model: LanguageModel, means: np.ndarray, target: np.ndarray, precision: float) -> None:
    candidates = np.geomspace(0.02, 5, 60)
    loss = [-np.log(_softmax(means / t)[np.arange(len(target)), target] + 1e-9).mean() for t in candidates]
    model.temperature = float(candidates[int(np.argmin(loss))])
    chance = _softmax(means / model.temperature)
    best, right = chance.max(axis=1), chance.argmax(axis=1) == target
    order = np.argsort(-best)
    share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(share >= precision)
    model.threshold = float(best[order[enough[-1]]]) if len(enough) else 1.0


def train_language_model(docs: DataFrame, max_documents: int = 4_000, epochs: int = 4, rate: float = 0.5,
                         precision: float = 0.99, min_per_language: int = 200,
                         max_languages: int = 200) -> LanguageModel | None:
    """A model from ``text`` and ``lang`` of documents; None if none has both.

    About ``max_documents`` are read, chosen by a hash of ``doc_id``, and of each rarer
    language ``min_per_language``, or all if it has fewer; a fifth of each language's
    calibrates. ``precision`` is how often accepted predictions must be right there. Only the
    ``max_languages`` languages with the most documents are learned, which bounds the sample
    where the column holds noise.
    """
    ship_package(docs.sparkSession)
    usable = docs.filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    common = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)
    usable = usable.join(F.broadcast(common.select("lang")), "lang")
    chosen = (sample_classes(usable, "lang", max_documents, min_per_language)
              .select("doc_id", "lang").orderBy("doc_id", "lang"))
    chosen = docs.sparkSession.createDataFrame(chosen.collect(), chosen.schema).dropDuplicates(["doc_id"])

    def run(batches):
        for part in slices(batches):
            bags = [np.unique(subwords((x or "").lower().encode("utf-8", "replace")), return_counts=True)
                    for x in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"),
                 pa.array([b.astype("<u2").tobytes() for b, _ in bags], pa.binary()),
                 pa.array([(n / max(1, n.sum())).astype("<f4").tobytes() for _, n in bags], pa.binary())],
                names=["doc_id", "lang", "buckets", "shares"])

    rows = (id_and_text(docs).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(run, "doc_id bigint, lang string, buckets binary, shares binary").collect())
    rows = sorted((r for r in rows if r["buckets"]), key=lambda r: r["doc_id"])
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    bags = [(np.frombuffer(r["buckets"], "<u2").astype(np.int64), np.frombuffer(r["shares"], "<f4")) for r in rows]
    target = np.array([languages.index(r["lang"]) for r in rows])
    seen: Counter = Counter()
    apart = np.zeros(len(rows), bool)
    for i, language in enumerate(target.tolist()):  # every fifth document of each language
        seen[language] += 1
        apart[i] = seen[language] % 5 == 0
    model = LanguageModel(languages, _fit([b for b, x in zip(bags, apart) if not x], target[~apart],
                                          len(languages), epochs, rate))
    if apart.any():
        means = np.array([s @ model.logits[b] for (b, s), x in zip(bags, apart) if x])
        _calibrate(model, means, target[apart], precision)
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, its chance ``score``, and whether it is ``accepted``, of every row.

    A null text and a text without a letter are ``und`` with score 0, as is everything
    without a model. ``accepted`` is false where the chance is under the model's
    rejection threshold. Repeated rows get the same answer; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                        ("accepted", pa.bool_())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = shared.value
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            known = np.array([bool(own and x and _LETTER.search(x)) for x in texts])
            score, names = np.zeros(len(texts)), [UNDETERMINED] * len(texts)
            if known.any():
                chances = own.chances([x for x, k in zip(texts, known) if k])
                score[known] = chances.max(axis=1)
                for i, best in zip(np.flatnonzero(known).tolist(), chances.argmax(axis=1).tolist()):
                    names[i] = own.languages[best]
            yield record_batch(schema, doc_id=part.column("doc_id"), lang_pred=names, score=score,
                               accepted=known & (score >= (own.threshold if own else 1.0)))

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, lang_pred string, score double, accepted boolean")
