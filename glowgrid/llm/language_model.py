"""Text scores by a log-bilinear language model.

A word's score after two others is the product of its own vector with the sum
of two context vectors, plus a bias.  Frequent words have vectors of their own;
all others share those of a class made from their first letters and last
sign, within which they are told apart by their counts.  So every word has a
probability, seen or not, and the probabilities sum to one.

Training is noise-contrastive: the model learns to tell each next word from
words drawn by frequency.  All training texts take part, each task goes through
its own from common starting values, and the results are averaged by the
number of words.  For scoring, the normaliser of every pair of context words
comes out of one matrix product, because the exponential of a sum is a product:
``Z[a, b] = sum_w exp(s1[a, w]) * exp(s2[b, w] + bias[w])``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.tables import prepare, stored, with_columns
from glowgrid.llm.text import Words, mix, pieces
from glowgrid.llm.toxicity import held_out
from glowgrid.sources.tables import table

OWN_VECTORS = 768
CLASSES = 768
SYMBOLS = OWN_VECTORS + CLASSES
VECTOR_SIZE = 20
NOISE_WORDS = 192
STEP_WORDS = 4096
RATE = 0.008
#: Counts of so many most frequent words are sent to every task; those of all others are joined.
SENT_COUNTS = 1 << 18
#: Distinct words that a task holds before it hands its counts on.
HELD_WORDS = 1 << 21
#: Training texts that give the common starting values.
WARM_TEXTS = 1000
END = np.uint64(0)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, an end after each text, and where each text begins."""
    words = Words(data, offsets)
    whole, lead = words.hashes(3)
    last = words.data[words.ends - 1].astype(np.uint64)
    sign = np.where((last >= 97) | (last == 0), np.uint64(0), last)
    kind = (mix(lead * np.uint64(31) + sign) % np.uint64(CLASSES)).astype(np.int16)
    at = words.bounds[1:]
    return np.insert(mix(whole), at, END), np.insert(kind, at, 0), words.bounds + np.arange(len(words.bounds))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``kind`` and count ``n`` over all texts, ends included."""
    prepare(docs.sparkSession)

    def count(batches):
        held: list[np.ndarray] = []

        def merged() -> np.ndarray:
            word, kind, n = (np.concatenate([h[k] for h in held]) for k in range(3))
            order = np.argsort(word, kind="stable")
            word, kind, n = word[order], kind[order], n[order]
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            return word[first], kind[first], np.add.reduceat(n, first)

        def out():
            word, kind, n = merged()
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(kind, pa.int32()), pa.array(n)], names=["word", "kind", "n"])

        for batch in batches:
            for data, offsets in pieces(batch.column(0)):
                word, kind, _ = tokens(data, offsets)
                held.append((word, kind, np.ones(len(word), np.int64)))
                if sum(len(h[0]) for h in held) > HELD_WORDS:
                    held[:] = [merged()]
                    if len(held[0][0]) > HELD_WORDS // 2:
                        yield out()
                        held.clear()
        if held:
            yield out()

    rows = docs.select("text").mapInArrow(count, "word long, kind int, n long")
    return rows.groupBy("word", "kind").agg(F.sum("n").alias("n"))


class Model:
    """Vectors, and what the counts say of each word and class."""

    def __init__(self, often: np.ndarray, counts: np.ndarray, own: np.ndarray, class_tokens: np.ndarray, class_words: np.ndarray):
        order = np.argsort(often)
        self.often, self.counts = often[order], counts[order]
        rank = np.empty(len(often), np.int64)
        rank[np.arange(len(often))] = order
        self.symbol = np.where(rank < own, rank, -1).astype(np.int16)  # the most frequent words have their own
        self.class_tokens, self.class_words = class_tokens, class_words
        noise = np.concatenate([np.pad(counts[:own], (0, OWN_VECTORS - own)), class_tokens]) + 0.5
        self.noise = noise / noise.sum()
        draw = np.random.default_rng(5)
        self.weights = [draw.normal(0, 0.1, (SYMBOLS, VECTOR_SIZE)).astype(np.float32) for _ in range(3)]
        self.weights.append(np.log(self.noise).astype(np.float32))

    def symbols(self, word: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each token, and its count if that is known here, else -1."""
        at = np.minimum(np.searchsorted(self.often, word), len(self.often) - 1)
        known = self.often[at] == word
        own = np.where(known, self.symbol[at], -1)
        return np.where(own >= 0, own, OWN_VECTORS + kind).astype(np.int64), np.where(known, self.counts[at], -1)


def _gathered(at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows that go to each symbol."""
    out = np.zeros((SYMBOLS, *rows.shape[1:]), np.float32)
    order = np.argsort(at, kind="stable")
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    out[at[order][first]] = np.add.reduceat(rows[order], first)
    return out


def contrast(weights: list[np.ndarray], noise: np.ndarray, symbols: np.ndarray, seed: int, rate: float = RATE) -> None:
    """One pass of noise-contrastive steps over a row of symbols.

    The step of a symbol shrinks with the square root of how often it is met,
    and is the same for real and drawn words, which keeps both in balance.
    """
    one, two, out, bias = weights
    draw = np.random.default_rng(seed)
    offset = np.log(noise * NOISE_WORDS).astype(np.float32)
    pace = (rate / np.sqrt(1 + STEP_WORDS * noise)).astype(np.float32)
    for start in range(2, len(symbols), STEP_WORDS):
        word = symbols[start:start + STEP_WORDS]
        a, b = symbols[start - 1:start - 1 + len(word)], symbols[start - 2:start - 2 + len(word)]
        context = one[a] + two[b]
        fake = np.searchsorted(np.cumsum(noise), draw.random(NOISE_WORDS)).clip(max=SYMBOLS - 1)
        odds = np.einsum("ij,ij->i", context, out[word]) + bias[word] - offset[word]
        missed = 1 / (1 + np.exp(np.clip(odds, -30, 30)))  # share of doubt about a real word
        fooled = 1 / (1 + np.exp(-np.clip(context @ out[fake].T + bias[fake] - offset[fake], -30, 30)))
        push = missed[:, None] * out[word] - fooled @ out[fake]
        gain = _gathered(word, missed[:, None] * context)
        lift = _gathered(word, missed)
        np.subtract.at(gain, fake, fooled.T @ context)
        np.subtract.at(lift, fake, fooled.sum(0))
        for weight, step in zip(weights, (_gathered(a, push), _gathered(b, push), gain, lift)):
            weight += np.clip((pace[:, None] if step.ndim == 2 else pace) * step, -0.5, 0.5)


def train(docs: DataFrame, model: Model) -> None:
    """Fit the model's vectors to all texts of ``docs``."""
    spark = docs.sparkSession
    prepare(spark)
    warm = [r.text or "" for r in docs.select("text", F.xxhash64("text").alias("turn")).orderBy("turn", "text").limit(WARM_TEXTS).toLocalIterator()]
    for turn in range(3):
        for data, offsets in pieces(pa.array(warm, pa.string())):
            word, kind, _ = tokens(data, offsets)
            contrast(model.weights, model.noise, model.symbols(word, kind)[0], turn)
    sent = spark.sparkContext.broadcast(model)

    def run(batches):
        own, seen, part = None, 0, TaskContext.get().partitionId()
        for batch in batches:
            for data, offsets in pieces(batch.column(0)):
                own = own or [w.copy() for w in sent.value.weights]
                word, kind, _ = tokens(data, offsets)
                contrast(own, sent.value.noise, sent.value.symbols(word, kind)[0], part, RATE / 2)
                seen += len(word)
        if seen:
            yield summed(part, seen, np.concatenate([w.ravel() for w in own]).astype(np.float64) * seen)

    def summed(part: int, seen: int, total: np.ndarray):
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([seen], pa.int64()), pa.array([total.astype(np.float32).tobytes()], pa.binary())],
                                          names=["part", "seen", "total"])

    def add(batches):
        part, seen, total = 0, 0, 0.0
        for batch in batches:
            for p, s, t in zip(*(batch.column(k) for k in range(3))):
                part, seen, total = p.as_py(), seen + s.as_py(), total + np.frombuffer(t.as_buffer(), np.float32)
        if seen:
            yield summed(part, seen, total)

    # tasks' sums meet in ever fewer tasks, the last few here
    sums = docs.select("text").mapInArrow(run, "part long, seen long, total binary")
    sums = sums.repartition(64, "part").mapInArrow(add, "part long, seen long, total binary")
    seen, total = 0, 0.0
    for row in sums.toLocalIterator():
        seen, total = seen + row.seen, total + np.frombuffer(row.total, np.float32).astype(np.float64)
    if seen:
        flat, cut = (total / seen).astype(np.float32), SYMBOLS * VECTOR_SIZE
        model.weights = [flat[k * cut:(k + 1) * cut].reshape(SYMBOLS, VECTOR_SIZE) for k in range(3)] + [flat[3 * cut:]]


def log_tables(weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores by first and by second context word, and the log normaliser of each pair."""
    one, two, out, bias = weights
    first, second = one @ out.T, two @ out.T + bias
    high, top = first.max(1, keepdims=True), second.max(1, keepdims=True)
    return first, second, np.log(np.exp(first - high) @ np.exp(second - top).T) + high + top.T


def score(docs: DataFrame, counts: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to rows with ``text``.

    ``counts`` comes from :func:`word_counts` over ``training``.  Null counts as
    an empty text, which has one token, the end.
    """
    spark = docs.sparkSession
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counts.orderBy(F.desc("n"), "word").limit(SENT_COUNTS).toPandas()
    if not len(often):
        often.loc[0] = [0, 0, 0]
    own = min(OWN_VECTORS, len(often))
    kinds = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    class_tokens[kinds["kind"]], class_words[kinds["kind"]] = kinds["n"], kinds["words"]
    np.subtract.at(class_tokens, often["kind"][:own], often["n"][:own])
    np.subtract.at(class_words, often["kind"][:own], 1)
    model = Model(often["word"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64), own, class_tokens, class_words)
    train(training, model)
    sent = spark.sparkContext.broadcast((model, log_tables(model.weights)))

    def make(batch: pa.RecordBatch) -> list:
        model, (first, second, norm) = sent.value
        parts: list[tuple] = []
        rare, ends = [], []
        for data, offsets in pieces(batch.column("text")):
            word, kind, starts = tokens(data, offsets)
            symbol, count = model.symbols(word, kind)
            a, b = np.insert(symbol[:-1], 0, 0), np.insert(symbol[:-2], 0, [0, 0])[:len(symbol)]
            end = int(model.symbols(np.array([END]), np.zeros(1, np.int16))[0][0])
            a[starts[:-1]] = b[starts[:-1]] = end
            second_word = (starts[:-1] + 1)[np.diff(starts) > 1]
            b[second_word] = end
            value = (first[a, symbol] + second[b, symbol] - norm[a, b]).astype(np.float64) / np.log(10)
            shared = symbol >= OWN_VECTORS
            value -= np.where(shared, np.log10(model.class_tokens[kind] + model.class_words[kind] + 1), 0)
            known = count >= 0
            log = np.log10(np.maximum(count, 0) + 1)
            value += np.where(shared & known, log, 0)
            parts.append((np.diff(starts), np.add.reduceat(known.astype(np.int64), starts[:-1]),
                          np.add.reduceat(np.where(known, log, 0), starts[:-1]), np.add.reduceat(value, starts[:-1])))
            rare.append(word[~known].view(np.int64))
            ends.append(np.add.reduceat((~known).astype(np.int64), starts[:-1]))
        joined = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in range(4)]
        ends = np.cumsum(np.concatenate([[0], *ends]))
        return [pa.array(joined[0], pa.int64()), pa.array(joined[1], pa.int64()), pa.array(joined[2], pa.float64()), pa.array(joined[3], pa.float64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare) if rare else [], pa.int64()))]

    own_columns = [c for c in docs.columns if c != "text"]
    found = with_columns(docs, "n_tokens long, n_often long, log_often double, value double, rare array<long>", make, drop=("text",))
    found = stored(found.withColumn("row_", F.monotonically_increasing_id()), "scores")
    # the counts of all other words are joined, once for each text and word
    words = found.select("row_", F.explode("rare").alias("word")).groupBy("row_", "word").agg(F.count("*").alias("times"))
    logs = words.join(counts.select("word", "n"), "word").groupBy("row_").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_rare"))
    both = found.join(logs, "row_", "left").fillna(0, ["n_rare", "log_rare"])
    return both.select(
        *own_columns, "n_tokens", (F.col("n_often") + F.col("n_rare")).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("log_often") + F.col("log_rare") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("value") + F.col("log_rare")).alias("score"))


def model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model score and word-frequency score of every document; a seventh of them is kept from training."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    kept: Column = held_out("doc_id", 7, 2)
    training = docs.where(~kept)
    counts = stored(word_counts(training), "counts")
    found = score(docs.withColumn("held_out", kept), counts, training)
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
