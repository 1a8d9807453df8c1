"""Byte-pair encoding and decoding with numpy.

Texts are split into words as the vocabulary's pattern does, and the symbols of
all words that are new to a worker lie in one flat array.  A round finds the
lowest-ranked pair of every word by binary search over the sorted pair keys and
merges it wherever it stands; words without a known pair leave the array.  Ids
of words seen before come from a bounded cache.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.tables import unused, with_columns
from glowgrid.llm.text import KINDS, IdCache, Words, odd_texts, pieces
from glowgrid.sources.tables import table

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED_UNITS = 1_000_000
UNKNOWN = np.iinfo(np.int64).max


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


BYTE_LETTERS = {byte: letter for letter, byte in _byte_letters().items()}


class BytePairs:
    """A byte-level vocabulary with its merges, read from a tokenizer file's JSON text."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters, vocab = {c: b for b, c in BYTE_LETTERS.items()}, spec["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.special.values()])
        pieces = [b""] * size
        for token, k in vocab.items():
            pieces[k] = bytes(letters[c] for c in token)
        for token, k in self.special.items():
            pieces[k] = token.encode()
        self.ends = np.cumsum([0] + [len(p) for p in pieces])
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.made = np.array([vocab[a + b] for a, b in pairs])
        self.cache: dict[str, bytes] = {}
        self.words = IdCache(CACHED_UNITS)
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbols), UNKNOWN)
            rank[:-1] = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], UNKNOWN)
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            over = best == UNKNOWN
            done.append((owner[over], symbols[over]))
            hits = np.flatnonzero((rank == best) & ~over)
            # of overlapping pairs like "aaa", every second one counts
            fresh = np.concatenate([[True], np.diff(hits) != 1])[:len(hits)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.made[rank[hits]]
            stay = ~over
            stay[hits + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        owner = np.concatenate([d[0] for d in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([d[1] for d in done]) if done else owner
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def learn(self, units: set[str]) -> None:
        """Put the ids of new units in the cache."""
        if len(self.cache) > CACHED_UNITS:
            self.cache.clear()
        new = list(units - self.cache.keys())
        parts = [[unit] if unit in self.special else WORDS.findall(unit) for unit in new]
        words = list(set().union(*parts))
        ids, sizes = self.merge([w.encode() for w in words])
        ends = (np.cumsum(sizes) * 4).tolist()
        flat = ids.astype("<u4").tobytes()
        known = {w: flat[a:b] for w, a, b in zip(words, [0, *ends], ends)}
        self.cache.update((u, b"".join(map(known.__getitem__, own))) for u, own in zip(new, parts))
        self.cache.update((s, np.array([k], "<u4").tobytes()) for s, k in self.special.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        units = []
        for text in texts:
            if self.split and self.split.search(text):
                units.append([u for part in self.split.split(text)
                              for u in ([part] if part in self.special else UNITS.findall(part))])
            else:
                units.append(UNITS.findall(text))
        self.learn(set().union(*units) if units else set())
        return [b"".join(map(self.cache.__getitem__, own)) for own in units]

    def encode_plain(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Like :meth:`encode`, with the texts' bytes in one array.

        Plain texts are split without their pattern: a blank before a word
        belongs to it, other white space before a word stands alone, and what
        white space is left goes together.
        """
        kinds = KINDS[data]
        last = np.zeros(len(data), bool)
        last[offsets[1:][np.diff(offsets) > 0] - 1] = True
        before = np.zeros(len(data), bool)
        before[:-1] = (kinds[:-1] == 0) & (kinds[1:] != 0)
        before &= ~last
        leads = before & (data == 32)
        change = np.ones(len(data) + 1, bool)
        change[1:-1] = (kinds[1:] != kinds[:-1]) | before[1:]
        change[1:-1] &= ~leads[:-1]
        change[offsets] = True
        odd = odd_texts(data, offsets)
        inside = ~np.repeat(odd, np.diff(offsets))
        words = Words.of_runs(data, offsets, np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside) + 1, inside)
        found = [x.astype("<u4").tobytes() for x in self.words.ids(words, self.merge)]
        rest = np.flatnonzero(odd).tolist()
        for k, ids in zip(rest, self.encode([data[offsets[k]:offsets[k + 1]].tobytes().decode() for k in rest])):
            found[k] = ids
        return found

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; bytes that aren't UTF-8 become replacement characters."""
        at = np.frombuffer(ids, "<u4").astype(np.int64)
        start, length = self.ends[at], self.ends[at + 1] - self.ends[at]
        place = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
        return self.bytes[place].tobytes().decode("utf-8", "replace")


_loaded: dict[int, BytePairs] = {}


def _vocabulary(content: str) -> BytePairs:
    """The vocabulary, built once in each worker."""
    key = hash(content)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(content)
    return _loaded[key]


def vocabulary_text(path: str | None, name: str) -> str:
    """The content of a vocabulary file: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """Add the ids of every whole text as little-endian 32-bit integers; null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make(batch: pa.RecordBatch) -> list:
        pairs = _vocabulary(sent.value)
        return [pa.array([ids for own in pieces(batch.column(text)) for ids in pairs.encode_plain(*own)], pa.binary())]

    return with_columns(docs, f"`{unused(docs, name)}` binary", make)


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; null ids give an empty text."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make(batch: pa.RecordBatch) -> list:
        pairs = _vocabulary(sent.value)
        return [pa.array([pairs.decode(x or b"") for x in batch.column(ids).to_pylist()], pa.string())]

    return with_columns(docs, f"`{unused(docs, name)}` string", make)


def token_digests(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary_text(vocabulary_path, "byte_bpe_50k.json")
    docs = encode(table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return decode(docs, vocabulary).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
