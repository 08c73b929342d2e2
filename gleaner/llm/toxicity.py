"""Toxicity of whole texts by maximum-scoring segments of token log-odds.

Training reads labelled documents. Each word's chance to stand in a toxic document
is estimated along its prefixes: the estimate of a prefix is the Dirichlet prior of
the next longer one, up to the whole word, so an unseen word takes the evidence of
the longest prefix seen. A word's score is its log-odds against the corpus, less a
fixed cost, so ordinary words score below zero and toxic words above.

A text's toxic passages are its maximal scoring segments, found in one pass. A
segment's score is calibrated by extreme-value theory: in clean text the best of n
words' segments follows a Gumbel law, whose scale and place are fitted on clean
documents the lexicon didn't see. The passages' surprise against that law goes
through a logistic fit to give the chance that a reader marks the text toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.store import stored
from gleaner.llm.text import as_bytes, id_and_text, keep_rows, record_batch, sample_classes, slices
from gleaner.session import ship_package

# A text that scores so much is toxic.
TOXIC_SCORE = 0.7
WORD_COST = 3.0
PRIOR_DOCUMENTS = 4.0
# A word that already stood within so many words is no new evidence.
REPEAT_WORDS = 20
PREFIXES = range(2, 13)
_CACHED_WORDS = 200_000
_EDGES = b".,;:!?\"'()[]#*$%&|<>"


def _keys(word: str) -> list[str]:
    """A word's prefixes from short to long, then the whole word (ended by a space)."""
    return [word[:n] for n in PREFIXES if n < len(word)] + [word + " "]


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


@dataclass
class ToxicityModel:
    """``odds``: log-odds of prefixes and words; the rest is the calibration."""

    odds: dict[str, float]
    scale: float = 1.0
    place: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        self._cache: dict[bytes, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"_cache": {}}

    def _score(self, word: bytes) -> float:
        bare = word.strip(_EDGES).decode("utf-8", "replace").lower()
        for key in reversed(_keys(bare)):
            if key in self.odds:
                return self.odds[key] - WORD_COST
        return -WORD_COST

    def word_scores(self, text: bytes) -> np.ndarray:
        words = _words(text)
        cache = self._cache
        if len(cache) > _CACHED_WORDS:
            cache.clear()
        found = list(map(cache.get, words))
        if None in found:
            for i, x in enumerate(found):
                if x is None:
                    found[i] = cache[words[i]] = self._score(words[i])
        scores = np.array(found, np.float64)
        last: dict[bytes, int] = {}
        for i in np.flatnonzero(scores > 0).tolist():
            if i - last.get(words[i], -REPEAT_WORDS) < REPEAT_WORDS:
                scores[i] = -WORD_COST
            last[words[i]] = i
        return scores

    def surprise(self, best: float, n_words: int) -> float:
        """-log10 of the chance that clean text of this length has a segment this good."""
        expected = math.exp(min(50.0, -self.scale * best + self.place)) * max(1, n_words)
        return -math.log10(max(-math.expm1(-expected), 1e-30))

    def passages(self, text: bytes) -> tuple[int, list[tuple[int, int, float, float]]]:
        """The number of words, and each segment (first word, end, score, surprise)."""
        scores = self.word_scores(text)
        return len(scores), [(*s, self.surprise(s[2], len(scores))) for s in segments(scores)]

    def probability(self, passages: list[tuple[int, int, float, float]]) -> float:
        x = self.slope * min(60.0, sum(p[3] for p in passages)) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in linear time.

    A segment can't be extended or cut to score more, and segments don't touch.
    Each candidate keeps the sum before its start and up to its end; a new one is
    merged with the last earlier candidate that started lower and ended lower.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum at end, link
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = i, i + 1, totals[i], totals[i + 1]
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= high:
                kept.append((start, end, low, high, j))
                break
            start, low = kept[j][0], kept[j][2]
            del kept[j:]
    return [(s, e, float(high - low)) for s, e, low, high, _ in kept]


def _lexicon(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Log-odds of every key that says more than the key before it.

    ``counts``: in how many toxic and clean documents a key stands.
    """
    base = toxic / (toxic + clean)
    chance: dict[str, float] = {}
    odds: dict[str, float] = {}
    for key in sorted(counts, key=lambda k: (len(k), k)):
        bare = key.rstrip(" ")
        above = next((bare[:n] for n in range(len(bare) - (key == bare), 1, -1) if bare[:n] in chance), None)
        prior = chance[above] if above else base
        t, c = counts[key]
        chance[key] = p = min(0.9999, (t + PRIOR_DOCUMENTS * prior) / (t + c + PRIOR_DOCUMENTS))
        odds[key] = math.log(p / (1 - p) * (1 - base) / base)
    return odds


def _fit_calibration(model: ToxicityModel, best: np.ndarray, n_words: np.ndarray,
                     total: list[list[tuple[int, int, float, float]]], toxic: np.ndarray) -> None:
    """Fit the Gumbel law on the clean documents and the logistic curve on all."""
    clean = best[toxic == 0]
    lengths = np.maximum(1, n_words[toxic == 0])
    some = clean > 0
    # The excess over zero of clean documents' best segments is exponential in the tail.
    model.scale = 1 / max(0.25, float(clean[some].mean()) if some.any() else 1.0)
    model.place = math.log(max(0.5, some.sum()) / lengths.sum())
    x = np.array([min(60.0, sum(model.surprise(p[2], int(n)) for p in ps))
                  for ps, n in zip(total, n_words)])
    slope, offset = 1.0, -2.0
    for _ in range(50):  # Newton steps of a regularised logistic regression
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w, gap = p * (1 - p) + 1e-9, p - toxic
        gradient = np.array([(gap * x).sum() + 0.1 * slope, gap.sum() + 0.01 * offset])
        hessian = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.01]])
        step = np.linalg.solve(hessian, gradient)
        size = max(1.0, float(np.abs(step).max()))
        slope, offset = slope - step[0] / size, offset - step[1] / size
    model.slope, model.offset = max(0.0, float(slope)), float(offset)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000,
                   min_per_class: int = 600) -> ToxicityModel | None:
    """A model from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    About ``max_documents`` labelled documents are read, chosen by a hash of their id,
    and of a rarer class ``min_per_class``, or all if there are fewer; two thirds build
    the lexicon and the rest calibrates. Chances are those at the classes' true shares.
    Without documents of both classes there is nothing to learn and the result is None.
    """
    ship_package(docs.sparkSession)
    labelled = (labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
                .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
                .join(docs.filter("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi"))
    chosen = (sample_classes(labelled, "toxic", max_documents, min_per_class)
              .select("doc_id", "toxic", "rate", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("calibrates")))
    sample = chosen.collect()
    rates = {r["toxic"]: r["rate"] for r in sample}
    chosen = docs.sparkSession.createDataFrame(sample, chosen.schema).drop("rate")
    marked = id_and_text(docs).join(F.broadcast(chosen), "doc_id")

    def count(batches):
        toxic, clean, n = Counter(), Counter(), Counter()
        for part in slices(batches):
            for text, label in zip(as_bytes(part), part.column("toxic").to_pylist()):
                keys = {k for w in set(_words(text)) if (b := w.strip(_EDGES).decode("utf-8", "replace").lower())
                        for k in _keys(b)}
                (toxic if label else clean).update(keys)
                n[label] += 1
        keys = [*toxic, *(clean.keys() - toxic.keys())]
        for at in range(0, len(keys), 50_000):
            own = keys[at:at + 50_000]
            yield pa.RecordBatch.from_pydict({"key": own, "toxic": [toxic[k] for k in own],
                                              "clean": [clean[k] for k in own]})
        yield pa.RecordBatch.from_pydict({"key": [""], "toxic": [n[1]], "clean": [n[0]]})

    counted = stored(marked.filter("NOT calibrates").mapInArrow(count, "key string, toxic bigint, clean bigint")
                     .groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "word-counts")
    toxic, clean = (counted.filter("key = ''").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("toxic", "clean")])).first()
    if not toxic or not clean:
        return None
    # In fewer toxic documents, a word without a telling prefix costs more than it adds.
    least = PRIOR_DOCUMENTS * toxic / (toxic + clean) * (math.exp(WORD_COST) - 1)
    often = f"key != '' AND toxic > {min(2.0, least)}"
    counts = {r["key"]: (r["toxic"], r["clean"]) for r in counted.filter(often).toLocalIterator()}
    # Rarer keys matter where they would else take a toxic prefix's score.
    suspect = {k for k, odds in _lexicon(counts, toxic, clean).items() if odds > WORD_COST}

    def below_suspects(batches):
        for part in batches:
            yield part.filter(pa.array([any(k[:n] in suspect for n in PREFIXES)
                                        for k in part.column("key").to_pylist()], pa.bool_()))

    rarer = counted.filter(f"key != '' AND NOT ({often})").mapInArrow(below_suspects, counted.schema)
    counts |= {r["key"]: (r["toxic"], r["clean"]) for r in rarer.toLocalIterator()}
    model = ToxicityModel(_lexicon(counts, toxic, clean))

    def score(batches):
        for part in slices(batches):
            rows = [model.passages(x) for x in as_bytes(part)]
            yield pa.RecordBatch.from_pydict({
                "toxic": part.column("toxic"), "n_words": pa.array([n for n, _ in rows], pa.int64()),
                "scores": pa.array([[p[2] for p in ps] for _, ps in rows], pa.list_(pa.float64()))})

    rows = (marked.filter("calibrates")
            .mapInArrow(score, "toxic int, n_words bigint, scores array<double>").collect())
    if len({r["toxic"] for r in rows}) < 2:
        return None
    _fit_calibration(model, np.array([max(r["scores"], default=0.0) for r in rows]),
                     np.array([r["n_words"] for r in rows]),
                     [[(0, 0, s, 0.0) for s in r["scores"]] for r in rows],
                     np.array([r["toxic"] for r in rows]))
    model.offset -= math.log(rates[1] / rates[0])  # the rarer class is taken more often than it occurs
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, min_surprise: float = 2.0) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``passages`` of every row.

    ``passages`` holds the significant toxic passages: first word, end, score and
    surprise (-log10 of the chance in clean text), at least ``min_surprise``. A null
    or empty text has none and gets the score of a text without evidence; without a
    model every score is 0. Repeated rows are scored alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    passage = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64()),
                         ("surprise", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("passages", pa.list_(passage))])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = shared.value
        for part in slices(batches):
            found = [own.passages(x)[1] if own else [] for x in as_bytes(part)]
            yield record_batch(schema, doc_id=part.column("doc_id"),
                               score=[own.probability(x) if own else 0.0 for x in found],
                               passages=[[dict(zip(("start", "stop", "score", "surprise"), p))
                                          for p in x if p[3] >= min_surprise] for x in found])

    return id_and_text(docs).mapInArrow(
        run, "doc_id bigint, score double, "
             "passages array<struct<start:int,stop:int,score:double,surprise:double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = TOXIC_SCORE) -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(texts):
        own = shared.value
        return [not own or own.probability(own.passages(x)[1]) < threshold for x in texts]

    return keep_rows(docs, clean)
