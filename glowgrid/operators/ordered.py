"""Ordered scans per key that stay parallel when one key is hot.

A running value per key in a total order (running sum, minimum so far, the
previous row's value, ...) is usually written as a window partitioned by the
key.  That sends every row of a key to one task, and a key that holds a third
of the data then decides the run time.  ``ordered_scan`` cuts each key's rows
into ordered *buckets* (for instance minutes of the ordering time):

1. summarise every (key, bucket) with a partial-aggregating ``groupBy``;
2. carry the summaries of earlier buckets forward with a window over the
   small summary table;
3. union one carry row per bucket in front of the bucket's rows and run the
   window partitioned by (key, bucket).

The result is exact; the only wide exchange of the data is by (key, bucket),
so a hot key is spread over as many tasks as it has buckets.

``sequential_fold`` is the tool for true recurrences (a state that cannot be
combined associatively): rows are hash-partitioned by key, sorted inside the
partition and folded by a streaming ``mapInPandas`` that holds one key's
state at a time, so memory stays bounded however large a key grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowgrid.session import ship_package

KINDS = ("sum", "count", "min", "max", "any", "first", "prev", "last_nonnull")
_SENTINEL = -(2 ** 62)


@dataclass(frozen=True)
class Running:
    """One running value: ``kind`` over ``expr``, including the current row or not."""

    name: str
    kind: str
    expr: Column
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running kind {self.kind!r}")
        if self.kind == "prev" and self.inclusive:
            object.__setattr__(self, "inclusive", False)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of an instant: whole ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def millis_bucket(ms: Column, millis: int) -> Column:
    """Bucket number of epoch milliseconds."""
    return F.floor(ms / F.lit(millis)).cast("bigint")


def _value(spec: Running) -> Column:
    if spec.kind == "count":
        return F.when(spec.expr.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return spec.expr


def _summary(spec: Running, v: Column, order: Column) -> Column:
    kind = spec.kind
    if kind in ("sum", "count"):
        return F.sum(v)
    if kind == "min":
        return F.min(v)
    if kind == "max":
        return F.max(v)
    if kind == "any":
        return F.bool_or(v)
    if kind == "first":
        return F.min_by(v, order)
    if kind == "prev":
        return F.max_by(v, order)
    return F.max_by(v, F.when(v.isNotNull(), order))


def _carry(spec: Running, s: Column, by_bucket) -> Column:
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    kind = spec.kind
    if kind in ("sum", "count"):
        return F.sum(s).over(before)
    if kind == "min":
        return F.min(s).over(before)
    if kind == "max":
        return F.max(s).over(before)
    if kind == "any":
        return F.bool_or(s).over(before)
    if kind == "first":
        return F.first(s).over(before)
    if kind == "prev":
        return F.lag(s, 1).over(by_bucket)
    return F.last(s, ignorenulls=True).over(before)


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                 specs: list[Running], range_order: str | None = None) -> DataFrame:
    """Add one column per ``Running`` spec to ``df``.

    ``order`` must be a total order within a key and ``bucket`` a function of
    the leading order column that never decreases along it.  With
    ``range_order`` (a single numeric column) the frame is a RANGE frame up to
    the current row's value, so rows with equal values share a result; only
    sum, count, min and max are allowed then.
    """
    if range_order is not None and any(s.kind not in ("sum", "count", "min", "max") for s in specs):
        raise ValueError("range frames support sum, count, min and max only")
    order_struct = F.struct(*[F.col(c) for c in order])
    vals = {f"_v{i}": _value(s) for i, s in enumerate(specs)}
    data = df.withColumns({"_b": bucket, "_src": F.lit(1), **vals})

    summary = data.groupBy(*keys, "_b").agg(
        *[_summary(s, F.col(f"_v{i}"), order_struct).alias(f"_v{i}") for i, s in enumerate(specs)])
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    carry = (summary
             .select(*keys, "_b",
                     (F.row_number().over(by_bucket) > 1).alias("_has_prev"),
                     *[_carry(s, F.col(f"_v{i}"), by_bucket).alias(f"_v{i}") for i, s in enumerate(specs)])
             .where("_has_prev").drop("_has_prev")
             .withColumn("_src", F.lit(0)))
    if range_order is not None:
        carry = carry.withColumn(range_order, F.lit(_SENTINEL).cast(df.schema[range_order].dataType))

    stacked = data.unionByName(carry, allowMissingColumns=True)
    part = Window.partitionBy(*keys, "_b")
    if range_order is not None:
        frame = part.orderBy(range_order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        upto = {True: frame}
    else:
        ordered = part.orderBy("_src", *order)
        upto = {True: ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow),
                False: ordered.rowsBetween(Window.unboundedPreceding, -1)}
    out = {}
    for i, s in enumerate(specs):
        v = F.col(f"_v{i}")
        if s.kind in ("sum", "count"):
            col = F.sum(v).over(upto[s.inclusive])
            if s.kind == "count":
                col = F.coalesce(col, F.lit(0)).cast("bigint")
        elif s.kind == "min":
            col = F.min(v).over(upto[s.inclusive])
        elif s.kind == "max":
            col = F.max(v).over(upto[s.inclusive])
        elif s.kind == "any":
            col = F.coalesce(F.bool_or(v).over(upto[s.inclusive]), F.lit(False))
        elif s.kind == "first":
            col = F.first(v).over(upto[True])
        elif s.kind == "prev":
            col = F.lag(v, 1).over(ordered)
        else:
            col = F.last(v, ignorenulls=True).over(upto[s.inclusive])
        out[s.name] = col
    result = stacked.withColumns(out).where(F.col("_src") == 1)
    return result.drop("_b", "_src", *vals.keys())


def global_position(df: DataFrame, order: list[str], bucket: Column, name: str = "position") -> DataFrame:
    """1-based position of every row in a total order, computed without one big partition."""
    return ordered_scan(df, [], order, bucket, [Running(name, "count", F.lit(1))])


def sequential_fold(df: DataFrame, keys: list[str], order: list[str],
                    fold: Callable[[pd.DataFrame, object], tuple[pd.DataFrame, object]],
                    schema: T.StructType | str,
                    finish: Callable[[tuple, object], pd.DataFrame | None] | None = None) -> DataFrame:
    """Fold each key's rows in ``order`` with a stateful Python step.

    ``fold(chunk, state)`` receives consecutive rows of one key (a pandas
    frame, in order) and the state left by the previous chunk of that key
    (``None`` at the key's first chunk); it returns output rows and the new
    state.  ``finish(key, state)`` may add rows when a key's rows end.  Rows
    are hash-partitioned by key and sorted inside partitions, and the fold
    streams Arrow batches, so no key is ever held in memory whole.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, state = None, None
        for batch in batches:
            if batch.empty:
                continue
            key_rows = list(zip(*[batch[k].tolist() for k in keys]))
            outputs, start = [], 0
            for i in range(1, len(batch) + 1):
                if i < len(batch) and key_rows[i] == key_rows[i - 1]:
                    continue
                key = key_rows[start]
                if key != current_key:
                    if finish is not None and current_key is not None:
                        tail = finish(current_key, state)
                        if tail is not None and len(tail):
                            outputs.append(tail)
                    current_key, state = key, None
                out, state = fold(batch.iloc[start:i].reset_index(drop=True), state)
                if out is not None and len(out):
                    outputs.append(out)
                start = i
            if outputs:
                yield pd.concat(outputs, ignore_index=True)
        if finish is not None and current_key is not None:
            tail = finish(current_key, state)
            if tail is not None and len(tail):
                yield tail

    ship_package(df.sparkSession)
    spread = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    return spread.mapInPandas(run, schema)
