"""Time windows over keyed readings: tumbling, sliding, session and count windows.

Event-time windows are built-in ``window`` group-bys (partial aggregation per
key and window, so a busy key is combined map-side).  Sessions and count
windows need the order of a key's rows; they use bucketed ordered scans so a
busy key is not sorted by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.operators.ordered import Running, millis_bucket, ordered_scan


def window_aggregate(df: DataFrame, key: str, time_col: str, size: str, aggs: dict,
                     slide: str | None = None) -> DataFrame:
    """``aggs`` (name to aggregate) per key and event-time window aligned to the epoch.

    Output: key, window_start, window_end and the named aggregates.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (df.groupBy(key, w.alias("w")).agg(*[a.alias(n) for n, a in aggs.items()])
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs))


def sessions(df: DataFrame, key: str, time_ms: str, gap_ms: int, tiebreak: str,
             bucket_ms: int = 60_000) -> DataFrame:
    """Number each key's sessions: a new one starts when the gap to the previous row exceeds ``gap_ms``.

    Adds ``session_start`` (epoch ms of the session's first row).  A gap of
    exactly ``gap_ms`` stays in the session.
    """
    bucket = millis_bucket(F.col(time_ms), bucket_ms)
    order = [time_ms, tiebreak]
    prev = ordered_scan(df, [key], order, bucket, [Running("_prev", "prev", F.col(time_ms))])
    starts = prev.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col(time_ms) - F.col("_prev") > gap_ms),
                                              F.col(time_ms)))
    marked = ordered_scan(starts, [key], order, bucket, [Running("session_start", "max", F.col("_start"))])
    return marked.drop("_prev", "_start")


def row_numbers(df: DataFrame, key: str, order: list[str], bucket, name: str = "rn") -> DataFrame:
    """1-based row number per key in ``order``, computed with bucketed scans."""
    return ordered_scan(df, [key], order, bucket, [Running(name, "count", F.lit(1))])


def late_status(event_ms, watermark_ms, size_ms: int, lateness_ms: int):
    """On time, late update or too late for the window containing ``event_ms``.

    The window ends at the first multiple of ``size_ms`` strictly after the
    event.  A reading is on time while the watermark is before that end, a
    late update until the watermark reaches end + lateness, too late after.
    """
    end = (F.floor(event_ms / size_ms) + 1) * size_ms
    status = (F.when(watermark_ms.isNull() | (watermark_ms < end), "on_time")
              .when(watermark_ms < end + lateness_ms, "late_update")
              .otherwise("too_late"))
    return end, status
