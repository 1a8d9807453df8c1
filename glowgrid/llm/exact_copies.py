"""Exact copies of texts, found in an index of everything seen before.

Texts are equal when they are the same without ASCII white space; each is known
by the SHA-256 digest of what is then left.  The digests seen so far are the
history.  They are dealt to shards of bounded size, and a minimal perfect hash
gives every digest of a shard a slot of its own.  A slot holds the whole digest,
the row that stays, and how many rows share the text.  New rows are looked up:
if the slot's digest is theirs, byte for byte, they repeat a text of the history;
all others are grouped among themselves and become history too.

Of equal texts the longest one stays (in code points, white space included),
then the one with the smallest key; a missing key comes last.  Rows equal in all
of that are told apart by their place in the input, so exactly one stays.  Null
counts as empty, and all texts without other signs than white space are equal.

A shard that many rows ask for is copied, so that no task looks up more than
about ``LOOKED_UP`` rows, however often one text occurs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.tables import prepare, stored
from glowgrid.llm.text import mix
from glowgrid.sources.tables import table

SHARD_DIGESTS = 1 << 15
LOOKED_UP = 1 << 17
BLANKS = " \t\n\x0b\f\r"


@dataclass
class History:
    """Groups of equal texts, and the index over their digests in ``shards`` rows."""

    groups: DataFrame
    index: DataFrame
    shards: int


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each digest (four 64-bit numbers), another one on every level."""
    state = np.full(len(digests), mix(np.array([level + 1], np.uint64))[0])
    for part in digests.T:
        state = mix(state ^ part) + np.uint64(0x9E3779B97F4A7C15)
    return (state % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the levels, and which of their places are taken.

    On each level the digests that have a place to themselves take it; the others
    go on to the next one.  A digest's slot is the number of taken places before
    its own, so there are as many slots as digests, which must all be different.
    """
    sizes, taken = [], [np.zeros(0, bool)]
    while len(digests):
        sizes.append(2 * len(digests))
        place = _places(digests, len(sizes), sizes[-1])
        alone = np.bincount(place, minlength=sizes[-1]) == 1
        taken.append(alone)
        digests = digests[~alone[place]]
    return np.array(sizes, np.int64), np.concatenate(taken)


def slots(digests: np.ndarray, sizes: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """The slot of each digest; one that isn't in the index gets any slot, or -1."""
    rank = np.cumsum(taken) - 1
    found, left, begin = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, size in enumerate(sizes.tolist()):
        place = begin + _places(digests[left], level + 1, size)
        hit = taken[place]
        found[left[hit]] = rank[place[hit]]
        left, begin = left[~hit], begin + size
    return found


def _numbers(column: pa.Array) -> np.ndarray:
    """Digests as rows of four numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: ``key``, ``digest``, the text's length, and a row number; written once, so that the numbers stay."""
    whole = F.coalesce(text, F.lit(""))
    bare = reduce(lambda x, blank: F.replace(x, F.lit(blank), F.lit("")), BLANKS, whole)
    return stored(docs.select(F.col(key).alias("key"), F.unhex(F.sha2(bare.cast("binary"), 256)).alias("digest"),
                              F.length(whole).cast("long").alias("chars"), F.monotonically_increasing_id().alias("row")), "digests")


def grouped(rows: DataFrame) -> DataFrame:
    """One row for each digest: the best row, and how many there are."""
    best = F.struct((-F.col("chars")).alias("order"), F.col("key").isNull().alias("absent"), "key", "row")
    return rows.groupBy("digest").agg(F.min(best).alias("best"), F.count("*").alias("copies"))


def indexed(groups: DataFrame) -> History:
    """The history made of some groups with different digests."""
    groups = stored(groups, "groups")
    shards = groups.count() // SHARD_DIGESTS + 1
    prepare(groups.sparkSession)

    def build(own: pa.Table) -> pa.Table:
        own = own.combine_chunks()
        digests = _numbers(own.column("digest"))
        sizes, taken = perfect_hash(digests)
        order = np.empty(len(digests), np.int64)
        order[slots(digests, sizes, taken)] = np.arange(len(digests))
        own = own.take(pa.array(order))
        lists = [pa.array([own.column(c).combine_chunks().to_pylist()], pa.list_(own.schema.field(c).type)) for c in ("key", "row", "copies")]
        return pa.table([own.column("shard").slice(0, 1), pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([np.packbits(taken).tobytes()]),
                         pa.array([b"".join(own.column("digest").to_pylist())]), *lists],
                        names=["shard", "sizes", "taken", "digests", "keys", "rows", "counts"])

    kind = groups.schema["best"].dataType["key"].dataType.simpleString()
    flat = groups.select(_shard(shards), "digest", "best.key", "best.row", "copies")
    index = flat.groupBy("shard").applyInArrow(
        build, f"shard long, sizes array<long>, taken binary, digests binary, keys array<{kind}>, rows array<long>, counts array<long>")
    return History(groups, stored(index, "index"), shards)


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")


def look_up(rows: DataFrame, history: History) -> DataFrame:
    """Add to each row the key and row number of the text that stays and the number of copies; null if it's new."""
    prepare(rows.sparkSession)
    rows = rows.select("*", _shard(history.shards))
    asked = rows.groupBy("shard").agg(F.ceil(F.count("*") / LOOKED_UP).alias("parts"))
    rows = rows.join(asked, "shard").withColumn("part", F.pmod(F.xxhash64("row"), "parts")).drop("parts")
    index = history.index.join(asked, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    names = [c for c in rows.columns if c not in ("shard", "part")]

    def find(mine: pa.Table, shard: pa.Table) -> pa.Table:
        mine, shard = mine.select(names).combine_chunks(), shard.combine_chunks()
        at = np.full(len(mine), -1)
        values = [pa.nulls(1, t) for t in (mine.schema.field("key").type, pa.int64(), pa.int64())]
        if len(shard) and len(mine):
            sizes = shard.column("sizes")[0].values.to_numpy()
            taken = np.unpackbits(np.frombuffer(shard.column("taken")[0].as_buffer(), np.uint8), count=int(sizes.sum())).astype(bool)
            held = np.frombuffer(shard.column("digests")[0].as_buffer(), np.uint64).reshape(-1, 4)
            asked = _numbers(mine.column("digest"))
            at = slots(asked, sizes, taken)
            at[(held[at] != asked).any(1)] = -1
            values = [shard.column(c)[0].values for c in ("keys", "rows", "counts")]
        at = pc.if_else(pa.array(at >= 0), pa.array(at), None)
        for name, column in zip(("keep", "keep_row", "copies"), values):
            mine = mine.append_column(name, column.take(at))
        return mine

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in names)
    kind = rows.schema["key"].dataType.simpleString()
    return rows.groupBy("shard", "part").cogroup(index.groupBy("shard", "part")).applyInArrow(
        find, f"{fields}, keep {kind}, keep_row long, copies long")


def extended(history: History, rows: DataFrame) -> History:
    """The history with more rows: repeats are added to the groups they repeat, the others grouped among themselves."""
    found = stored(look_up(rows, history).withColumn("known", F.col("copies").isNotNull()).drop("keep", "keep_row", "copies"), "found")
    repeats = grouped(found.where("known")).select("digest", F.col("best").alias("better"), F.col("copies").alias("more"))
    groups = history.groups.join(repeats, "digest", "left").select(
        "digest", F.least("best", F.coalesce("better", "best")).alias("best"), (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))
    return indexed(groups.unionByName(grouped(found.where("not known"))))


def decisions(rows: DataFrame, history: History) -> DataFrame:
    """For rows of the history: which key stays, how many copies there are, and whether this row is the one that stays."""
    return look_up(rows, history).withColumn("kept", F.col("keep_row") == F.col("row"))


def copies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The decision on every document.

    Documents get rising ids as they come in: the lower half makes the history in
    which the upper half is looked up.
    """
    rows = text_digests(table(spark, base_dir, "documents"))
    middle = rows.agg(F.percentile_approx("key", 0.5)).first()[0]
    early = F.coalesce(F.col("key") <= F.lit(middle), F.lit(False))
    history = extended(indexed(grouped(rows.where(early))), rows.where(~early))
    return decisions(rows, history).select(
        F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"), "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))
