"""Finding benchmark passages in documents by multi-pattern search.

The patterns are windows of consecutive words of the benchmark items.  The
search moves over a text like Wu and Manber's: a table over blocks of two
words says how far the next possible end of a window lies, so most words are
never looked at; where the shift is zero, the window's hash selects the
patterns of its bucket, and comparing the words themselves confirms a match.
One cursor runs for every stretch of text that a window can't jump over, and
numpy moves all cursors of a batch together.

The patterns are sent to every task in blocks of bounded size; a larger
benchmark takes several blocks, each of which searches all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.tables import stored, unused, with_columns
from glowgrid.llm.text import ALPHANUMERIC, Words, joined, pieces
from glowgrid.sources.tables import table

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
TABLE_SIZE = 1 << 18


class Patterns:
    """Search tables for windows of one length."""

    def __init__(self, length: int, windows: dict[bytes, set[str]]):
        self.length, self.block = length, min(2, length)
        self.texts = list(windows)
        self.items = [sorted(windows[t]) for t in self.texts]
        text = np.frombuffer(b"".join(self.texts), np.uint8)
        ends = np.cumsum([0] + [len(t) for t in self.texts])
        hashes = Words(text, ends, ALPHANUMERIC).hashes()[0]
        keys = joined(hashes, length)[::length]
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.shift = np.full(TABLE_SIZE, length - self.block + 1, np.int64)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, self.blocks(hashes, np.arange(end, len(hashes), length)), length - 1 - end)

    def blocks(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        x = hashes[at]
        if self.block == 2:
            x = x + hashes[at - 1] * np.uint64(0x9E3779B97F4A7C15)
        return (x * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)).astype(np.int64)

    def ends(self, hashes: np.ndarray) -> np.ndarray:
        """Word positions at which a window may end."""
        step = self.length - self.block + 1
        at = np.arange(self.length - 1, len(hashes), step)
        stop = np.minimum(at + step, len(hashes))
        found = []
        while len(at):
            shift = self.shift[self.blocks(hashes, at)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def matches(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a window's first word and the pattern's number."""
        first = self.ends(hashes) - self.length + 1
        if not len(first):
            return
        runs = joined(hashes[first[:, None] + np.arange(self.length)].ravel(), self.length)[::self.length]
        bucket = np.searchsorted(self.keys, runs)
        hit = (bucket < len(self.keys)) & (self.keys[np.minimum(bucket, len(self.keys) - 1)] == runs)
        for start, k, key in zip(first[hit].tolist(), bucket[hit].tolist(), runs[hit]):
            text = b"".join(words.data[a:b].tobytes() + b" " for a, b in zip(
                words.starts[start:start + self.length], words.ends[start:start + self.length]))
            while k < len(self.keys) and self.keys[k] == key:
                if self.texts[self.order[k]] == text:
                    yield start, int(self.order[k])
                k += 1


def _windows(text: str, size: int) -> list[bytes]:
    data = np.frombuffer(text.encode(), np.uint8)
    words = Words(data, np.array([0, len(data)]), ALPHANUMERIC)
    each = [words.data[a:b].tobytes() + b" " for a, b in zip(words.starts, words.ends)]
    return [b"".join(each[i:i + size]) for i in range(max(1, len(each) - size + 1))] if each else []


def pattern_blocks(benchmark: DataFrame, size: int = WINDOW_WORDS) -> Iterator[list[Patterns]]:
    """Search tables of the benchmark, at most about ``BLOCK_BYTES`` of window text at a time."""
    groups: dict[int, dict[bytes, set[str]]] = {}
    held = 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        for window in _windows(text, size):
            groups.setdefault(window.count(b" "), {}).setdefault(window, set()).add(item)
            held += len(window) + len(item)
        if held > BLOCK_BYTES:
            yield [Patterns(n, w) for n, w in groups.items()]
            groups, held = {}, 0
    yield [Patterns(n, w) for n, w in groups.items()]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions inside any benchmark window) and ``item_ids``.

    Every row of ``docs`` stays, also repeated ones, with all its columns; the
    three names get underscores if ``docs`` has them already.  Null text has
    no words.  Items without words or id are left out; an id that occurs twice
    counts once.
    """
    spark = docs.sparkSession
    count, hits, items = (unused(docs, c) for c in ("n_words", "hit_words", "item_ids"))
    out = docs.withColumns({count: F.lit(0).cast("long"), hits: F.array().cast("array<int>"),
                            items: F.array().cast("array<string>")})
    fields = f"`{count}` long, `{hits}` array<int>, `{items}` array<string>"
    for number, block in enumerate(pattern_blocks(benchmark)):
        if number:
            out = stored(out, "passages")  # one block's tables at a time in a worker
        sent = spark.sparkContext.broadcast(block)

        def search(batch: pa.RecordBatch, sent=sent) -> list:
            n_words, places, found = [], [], []
            for data, offsets in pieces(batch.column(text)):
                words = Words(data, offsets, ALPHANUMERIC)
                # one empty word after each text keeps windows inside it
                hashes = np.insert(words.hashes()[0], words.bounds[1:], 0)
                gaps = np.arange(1, len(offsets))
                starts, ends = (np.insert(x, words.bounds[1:], 0) for x in (words.starts, words.ends))
                base = words.bounds[:-1] + gaps - 1
                words.starts, words.ends = starts, ends
                here: dict[int, tuple[set, set]] = {}
                for patterns in sent.value:
                    for start, k in patterns.matches(words, hashes):
                        doc = int(np.searchsorted(base, start, "right")) - 1
                        own = here.setdefault(doc, (set(), set()))
                        own[0].update(range(start - base[doc], start - base[doc] + patterns.length))
                        own[1].update(patterns.items[k])
                n_words.append(words.counts())
                for doc in range(len(offsets) - 1):
                    own = here.get(doc, ((), ()))
                    places.append(own[0])
                    found.append(own[1])
            before = zip(batch.column(hits).to_pylist(), batch.column(items).to_pylist())
            both = [(sorted({*a, *x}), sorted({*b, *y})) for (a, b), x, y in zip(before, places, found)]
            return [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                    pa.array([b[0] for b in both], pa.list_(pa.int32())),
                    pa.array([b[1] for b in both], pa.list_(pa.string()))]

        # the new columns replace those of the block before
        out = with_columns(out, fields, search, drop=(count, hits, items))
    return out


def passages_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("item_ids"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window."""
    hits = unused(docs, "hit_words")
    return find_passages(docs, benchmark).where(F.size(hits) == 0).select(*docs.columns)
