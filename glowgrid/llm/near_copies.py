"""Exact join of near copies: texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same shingles are one point.  The join works in the metric
space of Jaccard distance:

1. *Pivots and regions.*  Linked points must share one of their rarest
   shingles: if all shingles are put in one order, the first that both have
   comes among the first ``n - ceil(0.8 n) + 1`` of either.  Points that share
   such a shingle meet in the region of a pivot, the lowest point among them,
   so each point lies in the region of every pivot near which it could have a
   partner.  Frequent shingles come last in the order, so that a passage which
   many unrelated texts quote makes no region.
2. *Windows.*  Inside a region, distances to the pivot are computed once.
   Points within 0.2 of it are linked through it and need no comparison with
   each other.  Each point further out becomes a pivot in its turn and is
   compared only with points whose distance to the first pivot differs by at
   most 0.2: by the triangle inequality no other can be linked.
3. *Sketches.*  Before any shingles are fetched, points that can have no
   partner leave their region: the shingles of each point are counted in 256
   bins, and the bins of linked points differ by no more than their sets do.
4. *Large regions* are dealt into tiles of bounded size, and every pair of
   tiles is joined by a task of its own.

The links make components; no pair of copies is ever written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.llm.components import connected
from glowgrid.llm.tables import prepare, stored, unused, with_columns
from glowgrid.llm.text import Words, distinct, joined, mix, pieces
from glowgrid.sources.tables import table

SHINGLE_WORDS = 5
PERCENT = 80
#: A shingle that starts more texts than this is put at the end of the order ...
FREQUENT = 2
#: ... as long as it is among so many most frequent ones.  Results don't depend on either.
MOST_FREQUENT = 1 << 20
#: Points and shingles in a tile of a large region.
TILE_POINTS = 2048
TILE_SHINGLES = 2 << 20
BINS = 256


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, ascending; a shorter text is one shingle as a whole."""
    for data, offsets in pieces(column):
        words = Words(data, offsets)
        hashes = words.hashes()[0]
        runs = joined(hashes, SHINGLE_WORDS)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            if end - start >= SHINGLE_WORDS:
                yield distinct(runs[start:end - SHINGLE_WORDS + 1])
            elif end > start:
                yield mix(joined(hashes[start:end], end - start) + np.uint64(end - start))
            else:
                yield runs[:0]


def _first_shingles(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key``, the ``point`` of each text (a digest of its shingles), their number, their ``sketch``, and the first in the common order."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def make(batch: pa.RecordBatch) -> list:
        often, counts = sent.value
        points, sizes, sketches, firsts = [], [], [], []
        for own in shingle_sets(batch.column("text")):
            size = len(own)
            bins = np.bincount((own & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS)
            sketches.append(np.minimum(bins, 255).astype(np.uint8).tobytes())
            points.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if size else None)
            take = size - (size * PERCENT + 99) // 100 + 1 if size else 0
            if len(often) and size:
                at = np.minimum(np.searchsorted(often, own), len(often) - 1)
                rank = np.where(often[at] == own, counts[at], 0)
                if rank[:take].any():
                    own = own[np.lexsort((own, rank))]
            sizes.append(size)
            firsts.append(own[:take].view(np.int64))
        ends = np.cumsum([0] + [len(x) for x in firsts])
        return [pa.array(points, pa.binary()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(firsts) if firsts else [], pa.int64()))]

    return with_columns(docs, "point binary, size long, sketch binary, firsts array<long>", make, drop=("text",))


def _linked(inter: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    return 100 * inter >= PERCENT * (size + sizes - inter)


def may_have_partner(sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Which points could be linked to another one, as far as sizes and sketches tell."""
    found = np.zeros(len(sizes), bool)
    sketches = sketches.astype(np.int16)
    for k in range(len(sizes)):
        if not found[k]:
            differ = np.abs(sketches - sketches[k]).sum(1, dtype=np.int64)
            # sets of a and b shingles that are linked differ by at most (a + b) * (100 - p) / (100 + p)
            near = differ * (100 + PERCENT) <= (sizes + sizes[k]) * (100 - PERCENT)
            near[k] = False
            if near.any():
                found[near] = found[k] = True
    return found


def links_in_region(points: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect all linked points of one region."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    flat = np.concatenate(sets)
    place = np.searchsorted(distinct(flat), flat)
    marked = np.zeros(place.max() + 1, bool)
    group = np.arange(len(points))

    def overlap(k: int) -> np.ndarray:
        own = place[starts[k]:starts[k] + sizes[k]]
        marked[own] = True
        inter = np.add.reduceat(marked[place].astype(np.int32), starts)
        marked[own] = False
        return inter

    first = 0
    inter = overlap(first)
    far = 1 - inter / (sizes[first] + sizes - inter)
    near = _linked(inter, sizes[first], sizes)
    group[near] = first
    for k in np.flatnonzero(~near):
        window = (np.abs(far - far[k]) <= 1 - PERCENT / 100 + 1e-9) & (group != group[k])
        window &= (100 * sizes >= PERCENT * sizes[k]) & (100 * sizes[k] >= PERCENT * sizes)
        if window.any():
            met = window & _linked(overlap(k), sizes[k], sizes)
            if met.any():
                group[np.isin(group, np.append(group[met], group[k]))] = group[k]
    return [(int(a), int(b)) for a, b in zip(points, points[group]) if a != b]


def _tiled(members: DataFrame, weight: Column, most: int) -> DataFrame:
    """``members`` with ``low`` and ``high``: a region of more than ``most`` weight has a group for each pair of its tiles."""
    tiles = members.groupBy("pivot").agg(F.ceil(F.sum(weight) / most).cast("int").alias("tiles"))
    dealt = members.join(tiles, "pivot").withColumn("tile", F.pmod(F.xxhash64("point"), "tiles").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, "tile").alias("low"), F.greatest(t, "tile").alias("high")))
    return dealt.withColumn("pair", F.explode(pairs)).select(*members.columns, "pair.low", "pair.high")


def _with_partners(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (pivot, point, size, sketch) that could be linked within their region."""

    def prune(group: pa.Table) -> pa.Table:
        sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
        keep = may_have_partner(group.column("size").to_numpy(), sketches)
        return group.select(["pivot", "point", "size"]).filter(pa.array(keep))

    tiled = _tiled(members, F.lit(1), TILE_POINTS)
    return tiled.groupBy("pivot", "low", "high").applyInArrow(prune, "pivot long, point long, size long").distinct()


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges between points from ``members`` (pivot, point, size) and ``sets`` (point, shingles)."""

    def join(group: pa.Table) -> pa.Table:
        own = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        found = links_in_region(group.column("point").to_numpy(), own)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    whole = _tiled(members, F.col("size"), TILE_SHINGLES).select("pivot", "low", "high", "point").join(sets, "point")
    return whole.groupBy("pivot", "low", "high").applyInArrow(join, "a long, b long")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: ``key``, ``n_shingles`` and ``group``, the smallest key it is linked to in any number of steps.

    Null and empty texts have no shingles and form no group but their own.
    Rows with equal texts are one group whatever their keys; null keys are
    passed over in looking for the smallest.  Other columns are ignored.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = stored(_first_shingles(docs, none).drop("sketch"), "shingles")
    often = (rows.select(F.explode("firsts").alias("shingle")).groupBy("shingle").count().where(F.col("count") > FREQUENT)
             .orderBy(F.desc("count"), "shingle").limit(MOST_FREQUENT).toPandas())
    hashes = often["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    ordered = _first_shingles(docs, (hashes[order], often["count"].to_numpy(np.int64)[order]))
    points = stored(ordered.where("point is not null").dropDuplicates(["point"])
                    .withColumnRenamed("point", "digest").withColumn("point", F.monotonically_increasing_id()), "points")

    firsts = points.select("point", F.explode("firsts").alias("shingle"))
    shared = firsts.groupBy("shingle").count().where("count > 1").select("shingle")
    meeting = stored(firsts.join(shared, "shingle"), "meeting")
    pivots = meeting.groupBy("shingle").agg(F.min("point").alias("pivot"))
    members = meeting.join(pivots, "shingle").select("pivot", "point").distinct()
    members = stored(_with_partners(members.join(points.select("point", "size", "sketch"), "point")), "regions")

    # the shingles themselves are made again, for the points in regions only
    wanted = points.join(members.select("point").distinct(), "point").select("point", "digest", F.col("key").alias("own"))
    texts = docs.join(wanted, F.col("key").eqNullSafe(F.col("own"))).select("text", "point", "digest")

    def make(batch: pa.RecordBatch) -> list:
        # another text under the same key gives nothing
        own = [x.tobytes() for x in shingle_sets(batch.column("text"))]
        right = [hashlib.blake2b(x, digest_size=16).digest() == y for x, y in zip(own, batch.column("digest").to_pylist())]
        return [pa.array([x if ok else None for x, ok in zip(own, right)], pa.binary())]

    sets = with_columns(texts, "shingles binary", make, drop=("text", "digest")).where("shingles is not null")
    roots = connected(_links(members, sets))

    named = points.select(F.col("digest").alias("point"), F.col("point").alias("node")).join(roots, "node", "left")
    named = named.select("point", F.coalesce("root", "node").alias("root"))
    rows = rows.select("key", "point", F.col("size").alias("n_shingles")).join(named, "point", "left")
    least = rows.where("root is not null").groupBy("root").agg(F.min("key").alias("least"))
    return rows.join(least, "root", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("least")).alias("group"))


def near_copies_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and group of every document."""
    found = near_copy_groups(table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_shingles", F.col("group").alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies: that with the lowest ``doc_id``, and of those the lowest text digest."""
    name = unused(docs, "row_key")
    keyed = docs.withColumn(name, F.struct(F.col("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256)))
    kept = near_copy_groups(keyed, name).where(F.col(name) == F.col("group")).select(name).distinct()
    return keyed.join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)
