"""Toxicity scores from a sparse linear model over hashed words and word pairs.

A text's features are its words, the beginnings of its words, its pairs of
neighbouring words and its pairs with one word between them, each hashed to
one of ``2 ** FEATURE_BITS`` places.  Logistic regression is trained with
FTRL-proximal: every feature has its own learning rate, and the L1 term keeps
the weights of uninformative features at exactly zero.  The few weights that
remain are broadcast, and every whole text is scored where it lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.tables import prepare, unused, with_columns
from glowgrid.llm.text import ALPHANUMERIC, Words, distinct, joined, mix, pieces
from glowgrid.sources.tables import table

FEATURE_BITS = 22
#: At most so many labelled texts are used for training, those with the lowest hash of their id.
TRAINING_TEXTS = 12_000
REJECT_FROM = 0.7
#: Bytes of a word's beginning that count as features of their own.
BEGINNINGS = (4, 6, 8)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed place of every feature, with repeats."""
    words = Words(data, offsets, ALPHANUMERIC)
    whole, *leading = words.hashes(*BEGINNINGS)
    owner = words.owners()
    owners, places = [owner], [mix(whole)]
    for n, part in zip(BEGINNINGS, leading):
        longer = words.ends - words.starts > n
        owners.append(owner[longer])
        places.append(mix(part[longer] + np.uint64(n)))
    for step in (1, 2):
        same = owner[step:] == owner[:-step]
        owners.append(owner[step:][same])
        places.append(joined(whole, 2, step)[same])
    return np.concatenate(owners), (np.concatenate(places) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def fit(examples: list[tuple[np.ndarray, int]], alpha: float = 0.5, beta: float = 1.0, l1: float = 5.0,
        l2: float = 0.0, passes: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on (distinct feature places, label) pairs; returns places, weights and bias."""
    z = np.zeros(1 << FEATURE_BITS)
    n = np.zeros(1 << FEATURE_BITS)
    order = np.random.default_rng(7)
    share = np.clip(np.mean([y for _, y in examples] or [0]), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    squares = 1.0

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for k in order.permutation(len(examples)):
            at, label = examples[k]
            own, seen = z[at], n[at]
            w = weights(own, seen)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            z[at] = own + error - (np.sqrt(seen + error * error) - np.sqrt(seen)) / alpha * w
            n[at] = seen + error * error
            squares += error * error
            bias -= alpha * error / np.sqrt(squares)
    at = np.flatnonzero(np.abs(z) > l1)
    return at, weights(z[at], n[at]).astype(np.float32), bias


def train(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
          most: int = TRAINING_TEXTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model on at most ``most`` rows of ``labelled`` (rows without label are left out)."""
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"),
                                                         F.xxhash64(key).alias("turn"))
    sample = rows.orderBy("turn", "text", "label").limit(most)

    def learn(batches):  # the sample is one partition, in its order
        examples = []
        for batch in batches:
            labels, done = batch.column("label").to_pylist(), 0
            for data, offsets in pieces(batch.column("text")):
                owner, place = features(data, offsets)
                both = distinct(owner << FEATURE_BITS | place)
                cuts = np.searchsorted(both >> FEATURE_BITS, np.arange(1, len(offsets) - 1))
                own = np.split((both & (1 << FEATURE_BITS) - 1).astype(np.int32), cuts)
                examples += zip(own, labels[done:done + len(own)])
                done += len(own)
        at, weight, bias = fit(examples)
        yield pa.RecordBatch.from_arrays([pa.array([at.astype("<i8").tobytes()]), pa.array([weight.astype("<f4").tobytes()]),
                                          pa.array([bias])], names=["places", "weights", "bias"])

    prepare(labelled.sparkSession)
    found = sample.select("text", "label").coalesce(1).mapInArrow(learn, "places binary, weights binary, bias double").collect()
    if not found:  # an empty table has no partition
        return fit([])
    return np.frombuffer(found[0].places, "<i8"), np.frombuffer(found[0].weights, "<f4"), found[0].bias


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a text is toxic; null and empty texts get that of no features."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    name = unused(docs, name)

    def scores(batch: pa.RecordBatch) -> list:
        at, weight, bias = sent.value
        known = np.zeros(1 << FEATURE_BITS, bool)
        known[at] = True
        out = []
        for data, offsets in pieces(batch.column(text)):
            owner, place = features(data, offsets)
            hit = known[place]
            both = distinct(owner[hit] << FEATURE_BITS | place[hit])
            gain = weight[np.searchsorted(at, both & (1 << FEATURE_BITS) - 1)] if len(both) else np.zeros(0)
            total = np.bincount(both >> FEATURE_BITS, gain, len(offsets) - 1) + bias
            out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
        return [pa.array(np.concatenate(out) if out else [], pa.float64())]

    return with_columns(docs, f"`{name}` double", scores)


def held_out(key: str, of: int, remainder: int) -> Column:
    """Whether a row is kept from training, by the checksum of its key as text; never null."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % of == remainder, F.lit(False))


def train_from_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """The model learnt from ``labels.toxic``, without the third of the documents that is held out."""
    marks = labels.select(F.col("doc_id").alias("marked"), F.col("toxic").alias("label")).where("label is not null")
    marks = marks.where(~held_out("marked", 3, 1)).orderBy(F.xxhash64("marked"), "label").limit(TRAINING_TEXTS)
    return train(docs.select("doc_id", "text").join(F.broadcast(marks), F.col("doc_id") == F.col("marked")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_from_labels(docs, table(spark, base_dir, "labels"))
    scored = score(docs, model)
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """The documents scored below ``REJECT_FROM``."""
    name = unused(docs, "score")
    return score(docs, model).where(F.col(name) < REJECT_FROM).select(*docs.columns)
