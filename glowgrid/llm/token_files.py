"""Token ids of whole corpora in files with keyed access.

The corpus is ordered by key and cut into blocks.  A row of the written table
is one block: the raw ids of its documents one after the other, where each
document ends, and an index by key.  The index is a minimal perfect hash: a
displacement for each bucket of keys sends every key of the block to a place of
its own, where a fingerprint of the key and the number of its first document
are stored.  A lookup costs one hash, one displacement and one comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glowgrid.llm.byte_pairs import BYTE_LETTERS, vocabulary_text
from glowgrid.llm.tables import prepare, stored
from glowgrid.llm.text import KINDS, LOWER, IdCache, Words, mix, odd_texts, pieces
from glowgrid.sources.tables import table

BLOCK_TOKENS = 2 << 20
BLOCK_DOCUMENTS = 1 << 16
CACHED_WORDS = 1_200_000
#: Displacements of an index bucket that are tried at once.
TRIALS = 128
END_ID = 2

BLOCK_FIELDS = ("part int, block int, low long, high long, n_tokens long, keys array<long>, ends array<long>, "
                "shifts array<int>, prints array<int>, firsts array<int>, width int, ids binary")


def _hash(keys: np.ndarray, seed) -> np.ndarray:
    return mix(keys.astype(np.int64).view(np.uint64) ^ mix(np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Displacements, fingerprints and places in ``keys`` (all different) of a minimal perfect hash."""
    n = len(keys)
    shifts = np.zeros(n // 4 + 1, np.int32)
    taken, firsts = np.zeros(n, bool), np.zeros(n, np.int32)
    bucket = (_hash(keys, 0) % np.uint64(len(shifts))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(len(shifts) + 1))
    free = None
    for b in np.argsort(-np.diff(cuts), kind="stable"):
        own = order[cuts[b]:cuts[b + 1]]
        if len(own) == 0:
            break
        if len(own) == 1:  # what is free now goes to single keys, one by one
            free = iter(np.flatnonzero(~taken)) if free is None else free
            place = np.array([next(free)])
            shifts[b] = -int(place[0]) - 1
        else:
            shift = 1
            while True:  # many displacements at once: the last buckets need thousands of trials
                tried = (_hash(keys[own], np.arange(shift, shift + TRIALS)[:, None]) % np.uint64(n)).astype(np.int64)
                fits = ~taken[tried].any(1) & (np.diff(np.sort(tried, 1), axis=1) != 0).all(1)
                if fits.any():
                    break
                shift += TRIALS
            shift += int(fits.argmax())
            place = tried[fits.argmax()]
            shifts[b] = shift
        taken[place] = True
        firsts[place] = own
    prints = np.zeros(n, np.int32)
    if n:
        prints = (_hash(keys[firsts], 1 << 40) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return shifts, prints, firsts


def look_up(keys: np.ndarray, shifts: np.ndarray, prints: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The stored number for each key, or -1 for a key whose fingerprint isn't there."""
    if not len(prints):
        return np.full(len(keys), -1)
    shift = shifts[(_hash(keys, 0) % np.uint64(len(shifts))).astype(np.int64)].astype(np.int64)
    place = np.where(shift < 0, -shift - 1, (_hash(keys, np.maximum(shift, 0)) % np.uint64(len(prints))).astype(np.int64))
    known = prints[place] == (_hash(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return np.where(known, firsts[place], -1)


class WordIds:
    """Ids of texts by the tokenizer's model, which is asked once for each new word.

    The vocabulary must drop white space and split letters, single digits and
    other signs from each other.  Texts of plain signs and Latin-1 letters are
    split here; all others go through the whole tokenizer.
    """

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.cache = IdCache(CACHED_WORDS)

    def learn(self, words: list[bytes]) -> tuple[list[int], np.ndarray]:
        ids, sizes = [], []
        for word in words:
            text = word.decode("latin-1")
            tokens = self.model.tokenize(text if word.isascii() else text.translate(BYTE_LETTERS))
            ids += [t.id for t in tokens]
            sizes.append(len(tokens))
        return ids, np.array(sizes, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        low = LOWER[data]
        low[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
        kinds = KINDS[low]
        inside = kinds != 0
        change = np.ones(len(low) + 1, bool)
        change[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)
        change[offsets] = True
        words = Words.of_runs(low, offsets, np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside) + 1, inside)
        odd = odd_texts(data, offsets)
        # words of odd texts aren't looked up
        usable = ~np.repeat(odd, words.counts())
        if odd.any():
            inside = inside & ~np.repeat(odd, np.diff(offsets))
            words = Words.of_runs(low, offsets, words.starts[usable], words.ends[usable], inside)
        found = [x.astype(self.kind).tobytes() for x in self.cache.ids(words, self.learn)]
        for k in np.flatnonzero(odd).tolist():
            text = data[offsets[k]:offsets[k + 1]].tobytes().decode()
            found[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        return found


_loaded: dict[int, WordIds] = {}


def _words(content: str) -> WordIds:
    """The cache of a worker, kept from task to task."""
    if hash(content) not in _loaded:
        _loaded.clear()
        _loaded[hash(content)] = WordIds(content)
    return _loaded[hash(content)]


def write_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write the ids of every whole text in ascending order of ``key``; returns the written table of blocks.

    Each text is followed by ``end_id``; null counts as empty.  Rows with equal
    keys stand side by side, rows without key first; the latter aren't in the
    index.  Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    sent = spark.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    digest = F.xxhash64("text")
    rows = rows.repartitionByRange("key", digest).sortWithinPartitions("key", digest)

    def pack(batches):
        words, part = _words(sent.value), TaskContext.get().partitionId()
        end = np.array([end_id], words.kind).tobytes()
        keys, ids, held, block = [], [], 0, 0

        def out():
            size = words.kind.itemsize
            own = np.array([k for k in keys if k is not None], np.int64)
            fresh = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else own
            shifts, prints, firsts = build_index(own[fresh])
            firsts = (fresh[firsts] + len(keys) - len(own)).astype(np.int32) if len(own) else firsts
            ends = np.cumsum([len(x) // size for x in ids])
            low, high = (int(own[0]), int(own[-1])) if len(own) else (None, None)
            values = [part, block, low, high, int(ends[-1]), keys, ends, shifts, prints, firsts, size, b"".join(ids)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.binary()]
            names = [f.strip().split(" ")[0] for f in BLOCK_FIELDS.split(",")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            own_keys, done = batch.column(0).to_pylist(), 0
            for data, offsets in pieces(batch.column(1)):
                for found in words.encode(data, offsets):
                    keys.append(own_keys[done])
                    done += 1
                    ids.append(found + end)
                    held += len(ids[-1]) // words.kind.itemsize
                    if held >= BLOCK_TOKENS or len(keys) >= BLOCK_DOCUMENTS:
                        yield out()
                        keys, ids, held, block = [], [], 0, block + 1
        if keys:
            yield out()

    return stored(rows.mapInArrow(pack, BLOCK_FIELDS), "tokens")


def read_tokens(blocks: DataFrame, keys: list[int] | None = None) -> DataFrame:
    """Documents from written blocks: all of them, or those with the given keys, found by the index.

    Returns ``part``, ``block``, ``key``, ``place`` (ids before the document in
    its block) and ``ids`` (little-endian 32-bit).
    """
    prepare(blocks.sparkSession)
    if keys is not None:
        keys = sorted(set(keys))
        blocks = blocks.where(F.exists(F.array(*map(F.lit, keys)).cast("array<long>"), lambda k: k.between(F.col("low"), F.col("high"))))

    def unpack(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                col = {name: batch.column(k)[row] for k, name in enumerate(batch.schema.names)}
                own = col["keys"].values
                ends = col["ends"].values.to_numpy()
                index = [col[name].values.to_numpy() for name in ("shifts", "prints", "firsts")]
                absent = own.is_null().to_numpy(zero_copy_only=False)
                held = own.fill_null(0).to_numpy()
                asked = np.array(keys, np.int64) if keys is not None else held[~absent]
                first = look_up(asked, *index)
                first = first[(first >= 0)]
                if keys is None:  # equal keys: the first is found, the others follow it
                    again = np.concatenate([[False], asked[1:] == asked[:-1]])[:len(asked)]
                    first = np.concatenate([np.flatnonzero(absent), first + _since(again)])
                else:
                    first = first[np.isin(held[first], asked)]
                    first = np.concatenate([np.arange(f, f + np.count_nonzero((held == held[f]) & ~absent)) for f in first] or [first])
                first = first.astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])[first]
                payload = np.frombuffer(col["ids"].as_buffer(), f"<u{col['width'].as_py()}")
                ids = [payload[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends[first])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([col["part"].as_py()] * len(first), pa.int32()), pa.array([col["block"].as_py()] * len(first), pa.int32()),
                    own.take(pa.array(first)), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                    names=["part", "block", "key", "place", "ids"])

    return blocks.mapInArrow(unpack, "part int, block int, key long, place long, ids binary")


def _since(again: np.ndarray) -> np.ndarray:
    """How many steps each entry lies after the last one that isn't marked."""
    at = np.arange(len(again))
    return at - np.maximum.accumulate(np.where(again, 0, at)) if len(again) else at


def token_file_report(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Write the token files of all documents and report what is read back: place, length and checksum of each."""
    vocabulary = vocabulary_text(vocabulary_path, "word_bpe_49k.json")
    blocks = write_tokens(table(spark, base_dir, "documents"), vocabulary)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    found = read_tokens(blocks).select("part", "block", F.col("key").alias("doc_id"), "place",
                                       (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return found.join(starts, ["part", "block"]).select("doc_id", (F.col("before") + F.col("place")).alias("start"),
                                                        "n_tokens", "ids_crc32")
