"""Device-level jobs: status tables, latest fields, fault follow-ups, notifications, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.functions.json import decimal_or_null
from glowgrid.operators import alerts as A
from glowgrid.operators import dimensions as D
from glowgrid.operators.census import latest_per_key
from glowgrid.operators.devices import repair_notices, status_rows
from glowgrid.operators.joins import range_join
from glowgrid.operators.ordered import Running, ordered_scan, time_bucket
from glowgrid.plans import common as P
from glowgrid.sources import messages as M

ORDER = ["t", "msg_offset"]


def device_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current status row per device: the fields of its last reading.

    :func:`glowgrid.streaming.tables.update_status` keeps the same table as readings arrive.
    """
    rd = P.readings(spark, base_dir, ["msg_offset", "t", "device_id", "road_id", "type_id", "error_code", "ts_s"], once=False)
    return latest_per_key(status_rows(rd), ["device_id"], ["updated_at", "msg_offset"])


def device_field_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and numeric sensor field, the last counting value (a keyed hash of fields)."""
    df = P.parsed(spark, base_dir).where(F.col("is_object") & F.col("device_id").isNotNull())
    df = M.sensor_values(df.select("msg_offset", "t", "device_id", "values_json"), M.MEASURES, prefix="_f_")
    values = {m: decimal_or_null(F.col(f"_f_{m}")) for m in M.MEASURES}
    df = df.select("msg_offset", "t", "device_id", *[v.alias(m) for m, v in values.items()])
    # one row a reading is sorted, not one for each field
    last = {m: F.max_by(F.struct(F.col(m).alias("value"), "msg_offset"), F.when(F.col(m).isNotNull(), F.struct(*ORDER))) for m in M.MEASURES}
    devices = df.groupBy("device_id").agg(*[c.alias(m) for m, c in last.items()])
    fields = F.inline(F.array(*[F.struct(F.lit(m).alias("field"), F.col(m).alias("l")) for m in M.MEASURES]))
    return devices.select("device_id", fields).where("l is not null").select("device_id", "field", "l.value", "l.msg_offset")


def known_road_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per road id seen in payloads: whether the road dimension knows it, and how many readings."""
    rd = P.payloads_with(spark, base_dir, ["road_id"], ["msg_offset", "road_id"])
    counts = rd.groupBy("road_id").agg(F.count(F.lit(1)).cast("bigint").alias("readings"))
    roads = P.dims(spark, base_dir)["base_road"].select(F.col("id").cast("int").alias("road_id"),
                                                       F.lit(True).alias("known")).distinct()
    return (counts.join(D.bounded_broadcast(roads), "road_id", "left")
            .select("road_id", F.coalesce("known", F.lit(False)).alias("known"), "readings"))


def road_stream_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with a known road, emitted with road name, city and province id."""
    rd = P.payloads_with(spark, base_dir, ["device_id", "road_id"], ["msg_offset", "device_id", "road_id"])
    roads = P.dims(spark, base_dir)["base_road"].select(
        F.col("id").alias("road_id"), F.col("name").alias("road_name"), "city_name", "province_id")
    return rd.join(D.bounded_broadcast(roads), "road_id").select(
        "msg_offset", "device_id", "road_id", "road_name", "city_name", "province_id")


def suppress_faults(spark: SparkSession, base_dir: str, bucket_seconds: int = 300) -> DataFrame:
    """Healthy readings passed on, each marked when its device type has already faulted."""
    rd = P.payloads_with(spark, base_dir, ["device_id", "type_id", "error_code"],
                         ["msg_offset", "t", "device_id", "type_id", "error_code"])
    marked = ordered_scan(rd, ["type_id"], ORDER, time_bucket(F.col("t"), bucket_seconds), [
        Running("type_faulted", "any", F.col("error_code") == 1, inclusive=False)])
    return marked.where(F.col("error_code") != 1).select("msg_offset", "type_id", "device_id", "type_faulted")


def type_deadband_alerts(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    """Alert when a lamp's temperature moves ``threshold`` from its type's last alerted temperature."""
    df = P.parsed(spark, base_dir).where(F.col("is_object") & F.col("device_id").isNotNull()
                                         & F.col("type_id").isNotNull())
    df = M.sensor_values(df.select("msg_offset", "t", "device_id", "type_id", "values_json"), ["temperature"])
    df = df.withColumn("temperature", decimal_or_null(F.col("temperature"))).where(F.col("temperature").isNotNull())
    df = df.drop("values_json").dropDuplicates(["msg_offset"])  # comparing whole rows would turn -0.0 into 0.0
    out = A.deadband(df, "type_id", ORDER, "temperature", threshold, ["msg_offset", "type_id", "device_id"],
                     only_alerts=True)
    return out.select("msg_offset", "type_id", "device_id", F.col("baseline").alias("previous"), "current")


def fault_followups(spark: SparkSession, base_dir: str, within_ms: int = 5_000) -> DataFrame:
    """Each fault left-joined to the same device's other messages arriving within the next five seconds."""
    rd = P.payloads_with(spark, base_dir, ["device_id", "error_code"], ["msg_offset", "device_id", "t", "error_code"])
    left = rd.where(F.col("error_code") == 1).select(F.col("msg_offset").alias("left_offset"), "device_id", "t")
    right = rd.select(F.col("msg_offset").alias("right_offset"), "device_id", F.col("t").alias("wt"),
                      F.col("error_code").alias("right_error_code"))
    pairs = range_join(left, right, "device_id", F.unix_micros("t"), F.unix_micros("wt"), 0, within_ms * 1000)
    matches = (pairs.where(F.col("left_offset") != F.col("right_offset"))
               .select("left_offset", left["device_id"], "t", "right_offset", "wt", "right_error_code"))
    lonely = left.join(matches.select("left_offset"), "left_offset", "left_anti").select(
        "left_offset", "device_id", "t", F.lit(None).cast("bigint").alias("right_offset"),
        F.lit(None).cast("timestamp").alias("wt"), F.lit(None).cast("int").alias("right_error_code"))
    return matches.unionByName(lonely)


def fault_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each faulty reading on a road with a valid manager as a message addressed to that manager.

    :func:`glowgrid.streaming.tables.notify_faults` appends the same messages to an outbox, each once.
    """
    faults = P.readings(spark, base_dir, ["msg_offset", "dt", "device_id", "road_id", "error_code", "ts_s"], where=F.col("error_code") == 1)
    d = P.dims(spark, base_dir)
    return repair_notices(faults, d["base_road"], d["base_management"]).drop("dt")


def daily_device_sketches(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Mergeable distinct-device sketches per road and day (union them for longer spans).

    Distinct counting is idempotent, so repeated log positions need no
    deduplication shuffle; the sketch aggregate is combined map-side.  A
    sketch of up to ``2 ** lg_k`` devices counts them exactly.
    """
    df = P.parsed(spark, base_dir).where("is_reading")
    return df.groupBy("road_id", "dt").agg(F.theta_sketch_agg("device_id", lg_k).alias("sketch"))


def road_daily_devices_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct reporting devices per road and day."""
    return daily_device_sketches(spark, base_dir).select(
        "road_id", "dt", F.theta_sketch_estimate("sketch").cast("bigint").alias("devices"))
