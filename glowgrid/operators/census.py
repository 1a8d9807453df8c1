"""Per-road daily device census.

Per road and UTC day there are three sets: ``N`` (devices with any healthy
reading that day), ``E`` (devices whose latest reading is a fault) and ``T``
(device types seen).  A fault adds the device to ``E``; any other reading
removes it from ``E`` and adds it to ``N``.

* ``daily_census`` gives the sets' sizes as they stand after the day's last
  reading, from per-device flags (two partial-aggregating group-bys).
* ``census_per_message`` gives the sizes after every reading.  Each reading's
  effect is a change of its device's flags, so the counts are running sums
  of those changes, computed with bucketed ordered scans (no road-day is ever
  held by one task, only a single device's day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowgrid.operators.ordered import Running, ordered_scan, time_bucket

ROAD_DAY = ["road_id", "dt"]
ORDER = ["t", "msg_offset"]


def device_flags(readings: DataFrame) -> DataFrame:
    """Per road, day and device: ``in_n`` (ever healthy) and ``in_e`` (last reading faulty)."""
    last_code = F.max_by("error_code", F.struct(*ORDER))
    return (readings.groupBy(*ROAD_DAY, "device_id")
            .agg(F.bool_or(F.col("error_code") != 1).alias("in_n"), (last_code == 1).alias("in_e")))


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def daily_census(readings: DataFrame) -> DataFrame:
    """Final counts per road and day.

    Columns: road_id, dt, normal_count, abnormal_count, device_total (devices
    in exactly one of N and E), device_distinct (|N ∪ E|), type_count,
    readings.
    """
    flags = device_flags(readings)
    devices = flags.groupBy(*ROAD_DAY).agg(
        _count(F.col("in_n")).alias("normal_count"),
        _count(F.col("in_e")).alias("abnormal_count"),
        _count(F.col("in_n") != F.col("in_e")).alias("device_total"),
        _count(F.col("in_n") | F.col("in_e")).alias("device_distinct"))
    types = (readings.groupBy(*ROAD_DAY, "type_id").agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("last_t"))
             .groupBy(*ROAD_DAY).agg(F.count(F.lit(1)).cast("bigint").alias("type_count"),
                                     F.sum("n").cast("bigint").alias("readings"),
                                     F.max("last_t").alias("last_time")))
    return devices.join(types, ROAD_DAY)


def device_set_sizes(readings: DataFrame) -> DataFrame:
    """Per road and day: sizes of N ∪ E, N ∩ E, N − E and E − N."""
    flags = device_flags(readings)
    return flags.groupBy(*ROAD_DAY).agg(
        _count(F.col("in_n") | F.col("in_e")).alias("union_size"),
        _count(F.col("in_n") & F.col("in_e")).alias("intersection_size"),
        _count(F.col("in_n") & ~F.col("in_e")).alias("normal_only"),
        _count(F.col("in_e") & ~F.col("in_n")).alias("faulty_only"))


def census_per_message(readings: DataFrame, bucket_seconds: int = 300,
                       state: dict[str, DataFrame] | None = None) -> DataFrame:
    """The census after every reading, in (t, msg_offset) order per road and day.

    Input columns: msg_offset, t, dt, road_id, device_id, type_id,
    error_code.  Adds normal_count, abnormal_count, device_total,
    device_distinct, type_count, new_device and new_type.

    ``state`` continues a census from earlier readings (the micro-batch
    form): ``devices`` (road_id, dt, device_id, in_n, last_code), ``types``
    (road_id, dt, type_id) and ``counts`` (road_id, dt and the five counts).
    """
    bucket = time_bucket(F.col("t"), bucket_seconds)
    healthy = F.col("error_code") != 1
    # a device's day is short, so it needs no buckets, whose summaries would be nearly as many as the readings
    device_day = Window.partitionBy(*ROAD_DAY, "device_id").orderBy(*ORDER)
    before = device_day.rowsBetween(Window.unboundedPreceding, -1)
    dev = readings.withColumns({"_was_n": F.coalesce(F.bool_or(healthy).over(before), F.lit(False)),
                                "_prev_code": F.lag("error_code").over(device_day)})
    if state is not None:
        prior = state["devices"].select(*ROAD_DAY, "device_id", F.col("in_n").alias("_s_n"),
                                        F.col("last_code").alias("_s_code"))
        dev = (dev.join(prior, [*ROAD_DAY, "device_id"], "left")
               .withColumns({"_was_n": F.col("_was_n") | F.coalesce(F.col("_s_n"), F.lit(False)),
                             "_prev_code": F.coalesce(F.col("_prev_code"), F.col("_s_code"))})
               .drop("_s_n", "_s_code"))
    old_n = F.col("_was_n")
    old_e = F.coalesce(F.col("_prev_code") == 1, F.lit(False))
    new_n = old_n | healthy
    new_e = F.col("error_code") == 1

    def delta(new: Column, old: Column) -> Column:
        return new.cast("int") - old.cast("int")

    dev = dev.withColumns({
        "_dn": delta(new_n, old_n),
        "_de": delta(new_e, old_e),
        "_dt": delta(new_n != new_e, old_n != old_e),
        "_dd": delta(new_n | new_e, old_n | old_e),
    }).drop("_was_n", "_prev_code")
    # a count, where a flag would do, lets the summary share the shuffled readings
    typ = ordered_scan(dev, [*ROAD_DAY, "type_id"], ORDER, bucket, [
        Running("_type_seen", "count", F.lit(1), inclusive=False)]).withColumn("_type_seen", F.col("_type_seen") > 0)
    if state is not None:
        known = state["types"].select(*ROAD_DAY, "type_id", F.lit(True).alias("_s_type"))
        typ = (typ.join(known, [*ROAD_DAY, "type_id"], "left")
               .withColumn("_type_seen", F.col("_type_seen") | F.coalesce(F.col("_s_type"), F.lit(False)))
               .drop("_s_type"))
    typ = typ.withColumn("new_type", (~F.col("_type_seen")).cast("int")).drop("_type_seen")
    road = ordered_scan(typ, ROAD_DAY, ORDER, bucket, [
        Running("normal_count", "sum", F.col("_dn")),
        Running("abnormal_count", "sum", F.col("_de")),
        Running("device_total", "sum", F.col("_dt")),
        Running("device_distinct", "sum", F.col("_dd")),
        Running("type_count", "sum", F.col("new_type")),
    ])
    counts = ["normal_count", "abnormal_count", "device_total", "device_distinct", "type_count"]
    if state is not None:
        base = state["counts"].select(*ROAD_DAY, *[F.col(c).alias(f"_s_{c}") for c in counts])
        road = (road.join(base, ROAD_DAY, "left")
                .withColumns({c: F.col(c) + F.coalesce(F.col(f"_s_{c}"), F.lit(0)) for c in counts})
                .drop(*[f"_s_{c}" for c in counts]))
    return (road.withColumns({c: F.col(c).cast("bigint") for c in counts})
            .withColumn("new_device", F.col("_dn"))
            .drop("_dn", "_de", "_dt", "_dd"))


def census_state(readings: DataFrame, snapshots: DataFrame, state: dict[str, DataFrame] | None) -> dict[str, DataFrame]:
    """The census state after ``readings`` (whose per-message ``snapshots`` were computed from ``state``)."""
    last = readings.groupBy(*ROAD_DAY, "device_id").agg(
        F.bool_or(F.col("error_code") != 1).alias("in_n"),
        F.max_by("error_code", F.struct(*ORDER)).alias("last_code"))
    types = readings.select(*ROAD_DAY, "type_id").distinct()
    counts = latest_per_key(snapshots.select(*ROAD_DAY, *ORDER, "normal_count", "abnormal_count", "device_total",
                                             "device_distinct", "type_count"), ROAD_DAY, ORDER).drop(*ORDER)
    if state is None:
        return {"devices": last, "types": types, "counts": counts}
    devices = (state["devices"].select(*ROAD_DAY, "device_id", "in_n")
               .unionByName(last.select(*ROAD_DAY, "device_id", "in_n"))
               .groupBy(*ROAD_DAY, "device_id").agg(F.bool_or("in_n").alias("in_n")))
    newest_code = (last.select(*ROAD_DAY, "device_id", F.col("last_code").alias("_new"))
                   .join(state["devices"].select(*ROAD_DAY, "device_id", F.col("last_code").alias("_old")),
                         [*ROAD_DAY, "device_id"], "full")
                   .select(*ROAD_DAY, "device_id", F.coalesce("_new", "_old").alias("last_code")))
    devices = devices.join(newest_code, [*ROAD_DAY, "device_id"])
    all_types = state["types"].unionByName(types).distinct()
    merged_counts = state["counts"].join(counts.select(*ROAD_DAY), ROAD_DAY, "left_anti").unionByName(counts)
    return {"devices": devices, "types": all_types, "counts": merged_counts}


def latest_per_key(df: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """The newest row per key by ``version`` (a replacing-merge view of a table)."""
    cols = [c for c in df.columns if c not in keys]
    newest = F.max_by(F.struct(*cols), F.struct(*version))
    return df.groupBy(*keys).agg(newest.alias("_r")).select(*keys, "_r.*")
