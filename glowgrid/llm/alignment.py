"""How the tokens of two vocabularies lie over each other in the same texts.

A byte-level vocabulary (A) and a piece vocabulary with byte fallback (B) both
encode a text with a blank before it.  Where tokens of both end at the same byte,
a group ends; tokens that share bytes are linked.  How often two ids are linked
in the whole corpus tells how well they stand for each other.

Equal texts are grouped first, by their full text, and each different text is
encoded and aligned once; its links count as often as the text occurs.  Many
texts are aligned together: between two neighbouring token ends of either
vocabulary lies exactly one pair of linked tokens.

Links are scored where the texts lie, with the counts of the most frequent pairs
at hand (at most ``HEAD_PAIRS`` of them); the rare rest goes through a join.

Null and empty texts have no tokens, nor have texts that a vocabulary doesn't
give back byte by byte (B writes U+2581 as a blank).  Repeated rows stay and
count each; other columns than key and text are ignored.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowgrid.llm.byte_pairs import BytePairs, vocabulary_text
from glowgrid.llm.tables import prepare, stored, with_columns
from glowgrid.llm.text import IdCache, pieces
from glowgrid.sources.tables import table

BLANK = "\u2581"
HEAD_PAIRS = 1 << 20
B_BITS = 32
#: Bytes of text that are aligned together, and words whose A ids a worker keeps.
ALIGNED_BYTES = 1 << 19
CACHED_WORDS = 400_000


def _pick(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of some stretches, one stretch after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Aligner:
    """Both vocabularies: how they encode texts, and the bytes of every token."""

    def __init__(self, a_content: str, b_content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = BytePairs(a_content)
        self.a.special, self.a.split = {}, None  # their strings are plain text here
        self.a.words = IdCache(CACHED_WORDS)
        self.b = SentencePieceProcessor(model_proto=b_content)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        tokens = [bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace(BLANK, " ").encode() for k, name in enumerate(names)]
        self.b_ends = np.cumsum([0] + [len(t) for t in tokens])
        self.b_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        most = max(len(self.a.ends), len(tokens))
        self.digits = np.char.str_len(np.arange(most).astype("S"))
        self.decimal = np.arange(most).astype("S8").view(np.uint8).reshape(most, 8)

    def encode(self, data: np.ndarray, offsets: np.ndarray):
        """Tokens of both vocabularies, how many of them each text has, and each text's bytes; nothing for texts not given back."""
        lead, bounds = np.insert(data, offsets[:-1], 32), offsets + np.arange(len(offsets))
        raw, cuts = data.tobytes(), offsets.tolist()
        firsts = self.a.encode_plain(lead, bounds)
        seconds = self.b.encode([raw[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])], num_threads=1)
        a, n_a = np.frombuffer(b"".join(firsts), "<u4").astype(np.int64), np.array([len(x) // 4 for x in firsts], np.int64)
        n_b = np.array([len(x) for x in seconds], np.int64)
        b, size = np.fromiter(chain.from_iterable(seconds), np.int64, n_b.sum()), np.diff(bounds)
        good = size > 1
        for ids, n, ends in ((a, n_a, self.a.ends), (b, n_b, self.b_ends)):
            done = np.concatenate([[0], np.cumsum(ends[ids + 1] - ends[ids])])
            good &= np.diff(done[np.concatenate([[0], np.cumsum(n)])]) == size
        for _ in range(2):  # first by length alone, then byte by byte
            a, b, lead = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)], lead[np.repeat(good, size)]
            n_a, n_b, size = n_a * good, n_b * good, size * good
            wrong = np.zeros(len(lead), bool)
            for ids, ends, spelled in ((a, self.a.ends, self.a.bytes), (b, self.b_ends, self.b_bytes)):
                wrong |= spelled[_pick(ends[ids], ends[ids + 1] - ends[ids])] != lead
            good = np.ones(len(size), bool)
            good[np.searchsorted(np.cumsum(size), np.flatnonzero(wrong), "right")] = False
            if good.all():
                break
        return a, b, n_a, n_b, size

    def align(self, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        """Groups as text, linked pairs, and the numbers of A tokens, B tokens and groups of each text."""
        a, b, n_a, n_b, size = self.encode(data, offsets)
        ends_a = np.cumsum(self.a.ends[a + 1] - self.a.ends[a])
        ends_b = np.cumsum(self.b_ends[b + 1] - self.b_ends[b])
        at_a, at_b = np.zeros(size.sum() + 1, bool), np.zeros(size.sum() + 1, bool)
        at_a[ends_a] = at_b[ends_b] = True
        ends = np.flatnonzero(at_a | at_b)
        links = a[np.cumsum(at_a[ends]) - at_a[ends]] << B_BITS | b[np.cumsum(at_b[ends]) - at_b[ends]]
        texts = np.concatenate([[0], np.cumsum(size)])
        link_cuts = np.searchsorted(ends, texts, "right")

        last_a, last_b = at_b[ends_a], at_a[ends_b]  # the last tokens of their groups
        done_a, done_b = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        place_a = np.arange(len(a)) + done_b[group_a]
        place_b = np.arange(len(b)) + done_a[1:][group_b]
        ids, signs = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
        ids[place_a], ids[place_b] = a, b
        signs[place_a], signs[place_b] = np.where(last_a, ord("|"), ord(",")), np.where(last_b, ord(";"), ord(","))
        width = self.digits[ids] + 1
        text = self.decimal.ravel()[_pick(ids * 8, width)]
        stops = np.cumsum(width)
        text[stops - 1] = signs
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)])
        full = cuts[1:] > cuts[:-1]
        keep = np.ones(len(text), bool)
        keep[stops[cuts[1:][full] - 1] - 1] = False  # no sign behind a text's last group
        string_cuts = np.append(0, stops)[cuts] - np.append(0, np.cumsum(full))

        def column(kind, cuts, values):
            return pa.Array.from_buffers(kind, len(size), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(values)])

        groups = np.searchsorted(ends_a[last_a], texts, "right")
        return [column(pa.string(), string_cuts, text[keep]), column(pa.binary(), link_cuts * 8, links),
                pa.array(n_a), pa.array(n_b), pa.array(np.diff(groups))]


_loaded: dict[int, Aligner] = {}


def _aligner(content: tuple[str, bytes]) -> Aligner:
    """The vocabularies, loaded once in each worker."""
    key = hash(content)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Aligner(*content)
    return _loaded[key]


def align(texts: DataFrame, a_content: str, b_content: bytes, text: str = "text") -> DataFrame:
    """Replace the text by its alignment.

    ``groups`` are A ids and B ids of each group, as in ``"7,8|9;1|2,3"``;
    ``links`` are the linked pairs as 64-bit integers, the A id in the upper half.
    """
    spark = texts.sparkSession
    prepare(spark)
    sent = spark.sparkContext.broadcast((a_content, b_content))
    kept = [c for c in texts.columns if c != text]
    schema = T.StructType([texts.schema[c] for c in kept] + T.StructType.fromDDL(
        "groups string, links binary, n_a long, n_b long, n_groups long").fields)

    def run(batches):
        for batch in batches:
            row = 0
            for data, offsets in pieces(batch.column(text), ALIGNED_BYTES):  # one piece at a time: its alignment is several times as large
                own = batch.slice(row, len(offsets) - 1)
                row += len(own)
                yield pa.RecordBatch.from_arrays([own.column(c) for c in kept] + _aligner(sent.value).align(data, offsets),
                                                 names=[f.name for f in schema])

    return texts.mapInArrow(run, schema)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch in one array, and where each text's links end."""
    column = column.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]] if len(column) else np.zeros(0, np.uint8)
    return data.view("<i8"), (ends - ends[0]) // 8 if len(column) else np.zeros(1, np.int64)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often two ids are linked in all texts (``copies`` of each), and whether none is linked to the B id more often."""

    def count(batches):
        for batch in batches:
            links, ends = _flat(batch.column(0))
            times = np.repeat(batch.column(1).to_numpy(), np.diff(ends))
            order = np.argsort(links)
            links = links[order]
            first = np.flatnonzero(np.concatenate([[True], links[1:] != links[:-1]])[:len(links)])
            total = np.add.reduceat(times[order], first) if len(first) else times
            yield pa.RecordBatch.from_arrays([pa.array(links[first]), pa.array(total)], names=["pair", "n"])

    found = aligned.select("links", "copies").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = stored(found.withColumn("b", F.col("pair").bitwiseAND((1 << B_BITS) - 1)), "pairs")
    # one row for each B id, so never more than the vocabulary has
    most = found.groupBy("b").agg(F.max("n").alias("most"))
    return stored(found.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")


def most_frequent(pairs: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """At most ``most`` pairs: those whose count has more than the returned number of binary digits."""
    digits = F.length(F.bin("n"))
    held, least = 0, 64
    for row in sorted(pairs.groupBy(digits.alias("digits")).count().collect(), key=lambda r: -r.digits):
        if held + row["count"] > most:
            break
        held, least = held + row["count"], row.digits - 1
    head = pairs.where(digits > least).toArrow()
    pair, n, best = (head.column(name).to_numpy() for name in ("pair", "n", "best"))
    order = np.argsort(pair)
    return least, pair[order], n[order].astype(np.int64), best[order].astype(np.int64)


def link_scores(aligned: DataFrame, pairs: DataFrame, key: str, most: int = HEAD_PAIRS) -> DataFrame:
    """For each text (``key``): links, links that are the best of their B id, and the sum of all links' counts."""
    least, *head = most_frequent(pairs, most)
    sent = aligned.sparkSession.sparkContext.broadcast(head)

    def score(batch: pa.RecordBatch) -> list:
        pair, n, best = sent.value
        links, ends = _flat(batch.column("links"))
        at = np.minimum(np.searchsorted(pair, links), max(len(pair) - 1, 0))
        found = pair[at] == links if len(pair) else np.zeros(len(links), bool)
        sums = []
        for values in (best, n):
            done = np.zeros(len(links) + 1, np.int64)
            done[1:][found] = values[at[found]]
            done = np.cumsum(done)
            sums.append(done[ends[1:]] - done[ends[:-1]])
        rest = np.concatenate([[0], np.cumsum(~found)])[ends]
        return [np.diff(ends), *sums, pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(links[~found]))]

    scored = stored(with_columns(aligned, "n_links long, n_best long, count_sum long, rare array<long>", score, drop=("links",)), "scores")
    rare = scored.select(key, F.explode("rare").alias("pair")).join(pairs.where(F.length(F.bin("n")) <= least), "pair")
    rare = rare.groupBy(key).agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more"))
    scored = scored.join(rare, key, "left")
    return scored.withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                               "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))}).drop("rare", "more_best", "more")


def alignments(docs: DataFrame, a_content: str, b_content: bytes, key: str = "doc_id", text: str = "text",
               most: int = HEAD_PAIRS) -> DataFrame:
    """Size and quality of the alignment of every document's text, with a digest of its groups."""
    digest = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    texts = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies")).withColumn("digest", digest)
    aligned = align(texts, a_content, b_content)
    aligned = stored(aligned.select(
        "digest", "copies", "links", "n_a", "n_b", "n_groups",
        F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256")), "aligned")
    scored = link_scores(aligned, pair_counts(aligned), "digest", most)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return docs.select("key", digest.alias("digest")).join(scored, "digest", "left").select(
        F.col("key").alias(key), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def alignment_report(spark: SparkSession, base_dir: str, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """The alignment of every document between the byte-level and the piece vocabulary."""
    with open(b_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        b_content = file.read()
    return alignments(table(spark, base_dir, "documents"), vocabulary_text(a_path, "byte_bpe_50k.json"), b_content)
