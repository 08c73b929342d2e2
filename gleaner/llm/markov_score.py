"""Scores of whole texts under a hidden Markov language model of words.

A text is the sequence of its lower-cased words and an end. A chain of latent states
produces it: the state produces either one of the most frequent words or a class of
the other words (by their last letters), and a class produces its words, unseen
ones too, by their smoothed counts. Baum-Welch trains the states: every task computes
the expected counts of its texts, Spark adds them up, and the next model is read off
the sums. The scaled forward recursion gives the exact likelihood of a whole text.

Only tables of a fixed size are sent to all tasks: the model and the counts of the
``HEAD_WORDS`` most frequent words. The counts of all other words stay a distributed
table, which the texts' rarer words are joined with.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.sequences import chunks, steps
from gleaner.llm.store import stored
from gleaner.llm.text import as_bytes, id_and_text, slices
from gleaner.session import ship_package

STATES = 8
SYMBOL_WORDS = 4_096
HEAD_WORDS = 100_000
CLASSES = 256
END = b""
# Baum-Welch reads texts in windows of so many moves from token to token; a window starts with
# the last token of the one before. Scoring doesn't cut texts.
WINDOW = 256
_CHUNK_TOKENS = 400_000
_FLUSH_WORDS = 200_000


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def word_class(word: bytes) -> int:
    return crc32(word[-3:]) % CLASSES


@dataclass
class Markov:
    """``start``, ``move`` (state by next state) and ``emit`` (symbol by state) chances."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log10_likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The exact log10 chance of each sequence, by the scaled forward recursion."""
        total = np.zeros(len(lengths))
        order, at = steps(lengths)
        state = np.tile(self.start, (len(lengths), 1))
        for t, here in enumerate(at):
            n = len(here)
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[symbols[here]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[order[:n]] += np.log10(scale)
        return total

    def usual_state(self) -> np.ndarray:
        """The chances of the states far from a text's start."""
        state = self.start
        for _ in range(50):
            state = state @ self.move
        return state / state.sum()

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """One Baum-Welch pass: rows for every symbol, for each state's moves, and for the start.

        ``opens`` tells which sequences are the start of a text. The first token of the others
        was counted at the end of the sequence before; it only leads to the next one.
        """
        order, at = steps(lengths)
        opens = opens[order]
        before = np.where(opens[:, None], self.start, self.usual_state()).astype(self.start.dtype)
        seen = self.emit[symbols]
        forward, backward = np.empty_like(seen), np.ones_like(seen)
        for t, here in enumerate(at):
            x = seen[here] * (forward[at[t - 1][:len(here)]] @ self.move if t else before)
            forward[here] = x / x.sum(axis=1, keepdims=True)
        moves = np.zeros_like(self.move)
        for here, after in zip(at[-2::-1], at[:0:-1]):
            own = here[:len(after)]
            ahead = seen[after] * backward[after]
            x = ahead @ self.move.T
            # Each pair's chances add up to one after this division.
            ahead /= (forward[own] * x).sum(axis=1, keepdims=True)
            moves += forward[own].T @ ahead
            backward[own] = x / x.sum(axis=1, keepdims=True)
        chance = forward * backward
        chance /= chance.sum(axis=1, keepdims=True)
        if at:
            chance[at[0][~opens]] = 0
        emitted = np.stack([np.bincount(symbols, chance[:, k], len(self.emit)) for k in range(len(self.start))], 1)
        return np.vstack([emitted, moves * self.move, chance[at[0]].sum(axis=0)]) if at else \
            np.vstack([emitted, moves, self.start * 0])

    @staticmethod
    def from_counts(counts: np.ndarray, shares: np.ndarray) -> Markov:
        """The model of these expected counts, smoothed by the symbols' overall ``shares``."""
        states = counts.shape[1]
        emit = counts[:len(shares)] + 100 * shares[:, None]
        move = counts[len(shares):-1] + 1
        start = counts[-1] + 1
        return Markov((start / start.sum()).astype(np.float32),
                      (move / move.sum(axis=1, keepdims=True)).astype(np.float32).reshape(states, states),
                      (emit / emit.sum(axis=0)).astype(np.float32))


def windows(found: list[np.ndarray], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all windows, their lengths, and which ones start a text."""
    cut = [(x[i:i + size + 1], i == 0) for x in found for i in range(0, max(1, len(x) - 1), size)]
    return np.concatenate([x for x, _ in cut]), np.array([len(x) for x, _ in cut]), np.array([x for _, x in cut])


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``kind`` (its class) and ``n``: how often the texts hold each token."""
    def run(batches):
        counts = Counter()

        def rows():
            words = list(counts)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([word_class(w) for w in words], pa.int32()),
                 pa.array(list(counts.values()), pa.int64())], names=["word", "kind", "n"])

        for part in slices(batches):
            for text in as_bytes(part):
                counts.update(tokens(text))
                if len(counts) > _FLUSH_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return (id_and_text(docs).mapInArrow(run, "word binary, kind int, n bigint")
            .groupBy("word", "kind").agg(F.sum("n").alias("n")))


@dataclass
class LanguageModel:
    """The chain with what turns words into symbols and counts. ``counts`` is a distributed table."""

    counts: DataFrame | None
    head: dict[bytes, tuple[int, float]]  # symbol, log10 of the count and a half
    class_size: np.ndarray  # smoothed tokens of each class
    n_tokens: int
    n_words: int
    chain: Markov | None = None

    def __getstate__(self):
        return self.__dict__ | {"counts": None}

    def symbol(self, word: bytes) -> int:
        known = self.head.get(word)
        return known[0] if known else SYMBOL_WORDS + word_class(word)

    def symbols(self, text: bytes) -> np.ndarray:
        words = tokens(text)
        found = list(map(self.head.get, words))
        return np.array([x[0] if x else SYMBOL_WORDS + word_class(w) for x, w in zip(found, words)], np.int32)


def train_markov_model(docs: DataFrame, passes: int = 2, first_documents: int = 1_000,
                       first_passes: int = 15, seed: int = 3, first_tokens: int = 20_000) -> LanguageModel:
    """Train on all texts of ``docs``; null texts are empty.

    ``first_documents`` texts, chosen by a hash of their id, give the states a start on the
    Spark driver, but for those of more than ``first_tokens`` tokens; then ``passes`` Baum-Welch passes go over all texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = stored(count_words(docs), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    words, n = top.column("word").to_pylist(), top.column("n").to_numpy()
    if END in words:  # the end is always a symbol of its own
        i = words.index(END)
        words.insert(0, words.pop(i))
        n = np.concatenate([n[i:i + 1], n[:i], n[i + 1:]])
    sizes = np.zeros(CLASSES)
    kinds = np.zeros(CLASSES)
    for r in counts.groupBy("kind").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[r[0]], kinds[r[0]] = r[1], r[2]
    for w, c in zip(words[:SYMBOL_WORDS], n.tolist()):
        sizes[word_class(w)] -= c
        kinds[word_class(w)] -= 1
    head = {w: (i if i < SYMBOL_WORDS else SYMBOL_WORDS + word_class(w), float(x))
            for i, (w, x) in enumerate(zip(words, np.log10(n + 0.5).tolist()))}
    model = LanguageModel(counts, head, sizes + 0.5 * (kinds + 1), int(total[0]), int(total[1]))

    shares = np.zeros(SYMBOL_WORDS + CLASSES)
    shares[:min(len(n), SYMBOL_WORDS)] = n[:SYMBOL_WORDS]
    shares[SYMBOL_WORDS:] = sizes
    shares = (shares + 0.5) / (shares + 0.5).sum()
    random = np.random.default_rng(seed)
    emit = shares[:, None] * np.exp(random.normal(0, 0.5, (len(shares), STATES)))
    chain = Markov(np.full(STATES, 1 / STATES, np.float32),
                   (0.8 * np.eye(STATES) + 0.2 / STATES).astype(np.float32),
                   (emit / emit.sum(axis=0)).astype(np.float32))
    texts = id_and_text(docs)
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(first_documents).collect()
    chosen = spark.createDataFrame(chosen, "doc_id bigint").distinct()
    shared = spark.sparkContext.broadcast(model)

    def encode(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([shared.value.symbols(x).astype("<u2").tobytes() for x in as_bytes(part)
                           if len(x) <= 2 * first_tokens or len(tokens(x)) <= first_tokens], pa.binary())],
                names=["symbols"])

    first = [np.frombuffer(r[0], "<u2").astype(np.int32) for r in
             texts.join(F.broadcast(chosen), "doc_id").mapInArrow(encode, "symbols binary").collect()]
    for _ in range(first_passes if first else 0):
        chain = Markov.from_counts(
            sum(chain.expected_counts(*windows(own)) for own in chunks(first, list(map(len, first)), _CHUNK_TOKENS)),
            shares)

    names = [f"s{k}" for k in range(STATES)]
    for _ in range(passes):
        now = spark.sparkContext.broadcast(chain)

        def expect(batches, now=now):
            sums = np.zeros((len(shares) + STATES + 1, STATES))
            for part in slices(batches):
                found = [shared.value.symbols(x) for x in as_bytes(part)]
                for own in chunks(found, list(map(len, found)), _CHUNK_TOKENS):
                    sums += now.value.expected_counts(*windows(own))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)),
                                              *(pa.array(np.ascontiguousarray(c)) for c in sums.T)],
                                             names=["row", *names])

        added = (texts.mapInArrow(expect, "row int, " + ", ".join(f"{s} double" for s in names))
                 .groupBy("row").agg(*[F.sum(s).alias(s) for s in names]).toArrow())
        sums = np.zeros((len(shares) + STATES + 1, STATES))
        if added.num_rows:
            sums[added.column("row").to_numpy()] = np.stack([added.column(s).to_numpy() for s in names], 1)
        chain = Markov.from_counts(sums, shares)
    model.chain = chain
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row.

    ``score`` is the log10 probability of the whole text under the chain, and
    ``base_score`` that under smoothed counts alone: log10((c + 0.5) / (N + 0.5 (V + 1)))
    for each token. A null text is empty: its end alone. Rows that repeat are
    scored alike; a null ``doc_id`` is kept; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    all_tokens = np.log10(model.n_tokens + 0.5 * (model.n_words + 1))
    class_size = np.log10(model.class_size)

    def run(batches):
        own = shared.value
        for part in slices(batches):
            texts, ids = as_bytes(part), part.column("doc_id").to_pylist()
            keys, found, base, extra, known, rare = [], [], [], [], [], ([], [], [])
            for doc_id, text in zip(ids, texts):
                words = tokens(text)
                heads = list(map(own.head.get, words))
                others = Counter([w for w, x in zip(words, heads) if x is None])
                symbols = np.array([x[0] if x else SYMBOL_WORDS + word_class(w) for x, w in zip(heads, words)], np.int32)
                counted = np.array([x[1] if x else 0.0 for x in heads])
                classed = symbols >= SYMBOL_WORDS
                keys.append(xxhash.xxh3_64_intdigest(text, seed=(doc_id or 0) & 0xFFFFFFFF) >> 1)
                found.append(symbols)
                base.append(float(counted.sum()) - len(words) * all_tokens)
                extra.append(float(counted[classed].sum() - class_size[symbols[classed] - SYMBOL_WORDS].sum()))
                known.append(len(words) - others.total())
                rare[0].extend([keys[-1]] * len(others))
                rare[1].extend(others)
                rare[2].extend(others.values())
            lengths = np.array(list(map(len, found)))
            score = own.chain.log10_likelihood(np.concatenate(found), lengths) + extra
            texts_, rare_ = [None] * len(ids), [None] * len(rare[0])
            columns = [(ids, rare_, pa.int64()), (keys, rare[0], pa.int64()), (texts_, rare[1], pa.binary()),
                       (lengths.tolist(), rare[2], pa.int64()), (known, rare_, pa.int64()),
                       (base, rare_, pa.float64()), (score.tolist(), rare_, pa.float64())]
            for side in (0, 1):
                yield pa.RecordBatch.from_arrays([pa.array(c[side], c[2]) for c in columns],
                                                 names=["doc_id", "key", "word", "n", "known", "base", "score"])

    # Rows without a word are the texts; the others are the texts' words outside the head.
    both = stored(id_and_text(docs).mapInArrow(
        run, "doc_id bigint, key bigint, word binary, n bigint, known bigint, base double, score double"), "scores")
    rare = (both.filter("word IS NOT NULL").select("key", "word", "n")
            .join(model.counts.select("word", F.col("n").alias("c")), "word", "left")
            .groupBy("key").agg(F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare"),
                                F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known")))
    # Copies of a row share a key, so their words were added up once for each copy.
    texts = both.filter("word IS NULL").drop("word")
    copies = texts.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    rare = rare.join(copies, "key").select("key", (F.col("rare") / F.col("copies")).alias("rare"),
                                           (F.col("rare_known") / F.col("copies")).cast("bigint").alias("rare_known"))
    more = F.coalesce("rare", F.lit(0.0))
    return texts.join(rare, "key", "left").select(
        "doc_id", F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"))
