"""Ingest jobs over the device message log: archive, quarantine, detail and routing.

Each function reads ``lamp_messages`` under ``base_dir`` and returns the rows
its table or topic receives.  The streaming forms in
``glowgrid.streaming.ingest`` write the same rows incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.functions.json import described, json_object, keep_written, raw_member, written
from glowgrid.session import use_utc
from glowgrid.sources import messages as M
from glowgrid.sources.tables import table

DETAIL_TEXT = ["reason", "device_id", "longitude", "latitude"]
SERVING_TAIL = ["reason", "longitude", "latitude"] + M.VALUE_FIELDS


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, base_dir, "lamp_messages")


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed device-topic rows (copies not yet removed)."""
    return M.parsed_records(_messages(spark, base_dir))


def dirty_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every device record once, flagged dirty or usable, with its raw text."""
    df = records(spark, base_dir).select("msg_offset", (~F.col("is_reading")).alias("dirty"),
                                         F.col("v").alias("raw"))
    return M.dedup(df)


def quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dirty records alone: log position, record time and raw text."""
    df = records(spark, base_dir).where(~F.col("is_reading")).select("msg_offset", "t", F.col("v").alias("raw"))
    return M.dedup(df)


def detail_rows(parsed: DataFrame) -> DataFrame:
    """Flat detail rows from parsed readings: sensor values lifted to text columns."""
    df = M.test_array(M.sensor_values(parsed))
    return df.select(
        "msg_offset", F.col("reason_text").alias("reason"), "device_id", "type_id",
        F.col("ts_s").alias("timestamp"), "error_code", F.col("longitude_text").alias("longitude"),
        F.col("latitude_text").alias("latitude"), "test", *M.VALUE_FIELDS, "dt", "road_id")


def detail_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flat detail row per usable reading."""
    parsed = records(spark, base_dir).where("is_reading")
    return M.dedup(detail_rows(parsed))


def raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw archive rows: every non-null device record once with its day and road."""
    df = (records(spark, base_dir).where(F.col("v").isNotNull())
          .select("msg_offset", "dt", "road_id", F.col("v").alias("lines")))
    return M.dedup(df)


def typed_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level fields as text, device time rendered, sensor values kept as JSON text."""
    df = records(spark, base_dir).where("is_object")
    rendered = F.date_format(F.timestamp_seconds(F.col("ts_s")), "yyyy-MM-dd HH:mm:ss")
    out = df.select(
        "msg_offset",
        *[F.col(f"{n}_text").alias(n) for n in ["reason", "device_id", "type_id", "error_code",
                                                "longitude", "latitude"]],
        written(F.col("values_json")).alias("values"),
        rendered.alias("timestamp"),
        F.date_format(F.col("dt"), "yyyy-MM-dd").alias("dt"),
        F.col("road_id_text").alias("road_id"))
    return M.dedup(out)


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-null device record once with its time and day; the text isn't parsed."""
    raw = M.device_records(_messages(spark, base_dir)).where(F.col("v").isNotNull())
    return M.dedup(raw.select("msg_offset", "t", M.utc_date(F.col("t")).alias("dt"), F.col("v").alias("lines")))


def message_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single row: records, usable readings, faulty readings and dirty records."""
    df = M.dedup(records(spark, base_dir).select("msg_offset", "is_reading", "error_code"))
    return (df.agg(F.count(F.lit(1)).alias("records"),
                   F.count(F.when(F.col("is_reading"), 1)).alias("readings"),
                   F.count(F.when(F.col("is_reading") & (F.col("error_code") == 1), 1)).alias("faulty"))
            .withColumn("dirty", F.col("records") - F.col("readings"))
            .select(*[F.col(c).cast("bigint") for c in ["records", "readings", "faulty", "dirty"]]))


def route_column() -> F.Column:
    """Topic of a reading: faults to the error topic, every other code to the normal topic."""
    return F.when(F.col("error_code") == 1, F.lit(M.FAULT_TOPIC)).otherwise(F.lit(M.NORMAL_TOPIC))


def route_to_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading as a keyed message for the normal or the fault topic."""
    df = records(spark, base_dir).where("is_reading").select(
        "msg_offset", route_column().alias("topic"), F.col("device_id").alias("key"), F.col("v").alias("value"))
    return M.dedup(df)


def ingest_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each device record goes: quarantine, normal or fault detail."""
    df = records(spark, base_dir).where(F.col("v").isNotNull()).select(
        "msg_offset", "dt",
        F.when(~F.col("is_reading"), F.lit("dirty")).otherwise(route_column()).alias("route"),
        F.when(F.col("is_reading"), F.col("device_id")).alias("device_id"),
        F.when(F.col("is_reading"), F.col("road_id")).alias("road_id"))
    return M.dedup(df)


def _serving(parsed: DataFrame) -> DataFrame:
    return M.sensor_values(parsed).select(
        "msg_offset", "device_id", "road_id", "type_id", "error_code", F.col("ts_s").alias("timestamp"),
        *[F.col(f"{n}_text").alias(n) for n in ["reason", "longitude", "latitude"]], *M.VALUE_FIELDS)


def normal_detail_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving rows of non-faulty readings, with the payload's UTC day."""
    parsed = records(spark, base_dir).where(F.col("is_reading") & (F.col("error_code") != 1))
    df = _serving(parsed).withColumn("day", M.utc_date(F.timestamp_seconds(F.col("timestamp"))))
    cols = ["msg_offset", "device_id", "road_id", "type_id", "error_code", "timestamp", "day", *SERVING_TAIL]
    return M.dedup(df.select(*cols))


def error_detail_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving rows of faulty readings; each expires five minutes after its device time."""
    parsed = records(spark, base_dir).where(F.col("is_reading") & (F.col("error_code") == 1))
    df = _serving(parsed).withColumn(
        "expires_at", F.timestamp_seconds(F.col("timestamp")) + F.expr("INTERVAL 5 MINUTES"))
    cols = ["msg_offset", "device_id", "road_id", "type_id", "error_code", "timestamp", "expires_at", *SERVING_TAIL]
    return M.dedup(df.select(*cols))


def readings_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading as one compact JSON line; null members are left out."""
    df = M.measure_values(records(spark, base_dir).where("is_reading"))
    doc = F.struct("device_id", "road_id", "type_id", "error_code", F.col("ts_s").alias("timestamp"),
                   "temperature", F.date_format("dt", "yyyy-MM-dd").alias("dt"))
    return M.dedup(df.select("msg_offset", F.to_json(doc).alias("json")))


def bridge_unwrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The device message carried in each gateway webhook body."""
    body = json_object(keep_written(F.col("v")), "payload string")
    df = (M.device_records(_messages(spark, base_dir), M.BRIDGE_TOPIC)
          .withColumn("_b", body)
          .where(F.col("_b.payload").isNotNull())
          .select("msg_offset", "t", written(F.col("_b.payload")).alias("payload")))
    return M.dedup(df)


def json_array_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payload's mixed ``test`` array as a list of strings."""
    df = M.test_array(records(spark, base_dir).where("is_object"))
    return M.dedup(df.select("msg_offset", "test"))


def time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timestamp, day text, date, day key and formatted time from payload epoch seconds."""
    df = records(spark, base_dir).where("is_object")
    ts = F.timestamp_seconds(F.col("ts_s"))
    out = df.select(
        "msg_offset", ts.alias("ts"),
        F.date_format(ts, "yyyy-MM-dd").alias("day"),
        M.utc_date(ts).alias("dt"),
        F.date_format(ts, "yyyyMMdd").try_cast("int").alias("day_key"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("formatted"),
        F.col("dt").alias("record_day"))
    return M.dedup(out)


def dynamic_field(spark: SparkSession, base_dir: str, name: str = "road_id") -> DataFrame:
    """Value and runtime JSON type of the top-level member ``name`` of every payload."""
    df = M.device_records(_messages(spark, base_dir)).select("msg_offset", "v")
    found = M.parse_once(df, raw_member(F.col("v"), name), "_raw").where(F.col("_raw").isNotNull())
    return M.dedup(M.parse_once(found, described(F.col("_raw.member")), "_f").select("msg_offset", "_f.value", "_f.kind"))
