"""Device message log: records, payload parsing and usable readings.

A *record* is a row of the device topic; copies of a log position (replays)
are one record.  A *reading* is a record whose payload is a JSON object with a
non-null ``device_id`` and integer ``road_id``, ``type_id`` and ``error_code``
(JSON integers or strings holding one).  Everything else is dirty.

Parsing is one ``from_json`` pass into text fields; ``values`` and ``test`` are
kept as JSON text and parsed again only when a job needs them (a type clash
inside them must not make the whole record unreadable).  Deduplication by log
position runs after the rows are narrowed to the columns a job needs, so the
shuffle never carries the payload text unless the job outputs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowgrid.functions.json import (JSON_OPTIONS, MAYBE_REWRITTEN, MAYBE_REWRITTEN_INSIDE, decimal_or_null, int_or_null,
                                     json_object, keep_written, written)

DEVICE_TOPIC = "ods_lamp_log"
BRIDGE_TOPIC = "ods_lamp_bridge"
NORMAL_TOPIC = "dwd_normal_device"
FAULT_TOPIC = "dwd_error_device"

# Top-level members of a device message, in the order of the detail table.
TOP_FIELDS = ["reason", "device_id", "type_id", "timestamp", "error_code",
              "road_id", "longitude", "latitude"]
# Numeric sensor members of ``values``.
MEASURES = ["voltage", "temperature", "humidity", "lighting", "PM2_5", "CO_2"]
# All members of ``values`` lifted into the detail table (weather, wind direction, wind force last).
VALUE_FIELDS = MEASURES + ["info", "direct", "power"]

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TOP_FIELDS]
    + [T.StructField("values", T.StringType()),
       T.StructField("test", T.StringType())])

VALUES_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in VALUE_FIELDS])

# Columns that ``typed_records`` can add, with the member each is read from and the type of integers.
TYPED_COLUMNS = {"device_id": ("device_id", None), "road_id": ("road_id", "int"), "type_id": ("type_id", "int"),
                 "error_code": ("error_code", "int"), "ts_s": ("timestamp", "bigint"), "values_json": ("values", None)}

MESSAGE_COLUMNS = ["msg_offset", "topic", "kafka_partition", "msg_key", "v", "t"]
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("v", T.StringType()),
    T.StructField("t", T.TimestampType()),
])


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated exactly once per row.

    Filters on fields of a parsed column are normally pushed below the
    projection that parses, which copies the parse into every predicate.
    Producing the column from a one-element generator keeps a single parse:
    predicates cannot move below a generator's output.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def device_records(messages: DataFrame, topic: str = DEVICE_TOPIC) -> DataFrame:
    """Rows of one topic (null payloads included), not yet deduplicated."""
    return messages.where(F.col("topic") == topic)


def parse_payload(records: DataFrame, payload: str = "v") -> DataFrame:
    """Add the parsed payload columns to message rows.

    Added columns: ``is_object`` (payload is a JSON object), the top-level
    members as text (``*_text``), typed ``device_id``, ``road_id``,
    ``type_id``, ``error_code`` and ``ts_s`` (epoch seconds), ``values_json`` and
    ``test_json`` (numbers in them are marked, see ``written``), ``is_reading`` and ``dt`` (UTC date of the record time).
    """
    df = parse_once(records, json_object(keep_written(F.col(payload)), PAYLOAD_SCHEMA, F.col(payload)), "_j")
    is_object = F.col("_j").isNotNull()
    cols = {"is_object": F.coalesce(is_object, F.lit(False))}
    for name in TOP_FIELDS:
        cols[f"{name}_text"] = F.when(is_object, written(F.col(f"_j.{name}")))
    df = df.withColumns(cols)
    df = df.withColumns({
        "device_id": F.col("device_id_text"),
        "road_id": int_or_null(F.col("road_id_text")),
        "type_id": int_or_null(F.col("type_id_text")),
        "error_code": int_or_null(F.col("error_code_text")),
        "ts_s": int_or_null(F.col("timestamp_text"), "bigint"),
        "values_json": F.when(is_object, F.col("_j.values")),
        "test_json": F.when(is_object, F.col("_j.test")),
        "dt": utc_date(F.col("t")),
    })
    reading = (F.col("is_object") & F.col("device_id").isNotNull() & F.col("road_id").isNotNull()
               & F.col("type_id").isNotNull() & F.col("error_code").isNotNull())
    return df.withColumn("is_reading", reading).drop("_j")


def typed_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``is_object``, ``dt`` and the named ``TYPED_COLUMNS`` to message rows, as ``parse_payload`` gives them.

    Only the members behind ``columns`` are read, and each is typed once a row.
    An integer is the same however a parser writes it; so a payload is searched for
    numbers to keep as written only when its device id or values may hold one.
    """
    text, members = F.col("v"), [TYPED_COLUMNS[c][0] for c in columns]
    schema = T.StructType([T.StructField(m, T.StringType()) for m in members])
    df = parse_once(records, json_object(text, schema), "_plain")
    again = F.col("_plain").isNull()
    if "device_id" in members:
        again = again | F.col("_plain.device_id").rlike(MAYBE_REWRITTEN)
    if "values" in members:
        again = again | F.col("_plain.values").rlike(MAYBE_REWRITTEN_INSIDE)
    df = parse_once(df, F.when(again, json_object(keep_written(text), schema, text)).otherwise(F.col("_plain")), "_j")
    typed = [F.col("_j").isNotNull().alias("is_object")]
    for name in columns:
        member, kind = TYPED_COLUMNS[name]
        value = F.col(f"_j.{member}")
        typed.append((value if name == "values_json" else int_or_null(written(value), kind) if kind else written(value)).alias(name))
    return df.select(*records.columns, utc_date(F.col("t")).alias("dt"), F.inline(F.array(F.struct(*typed))))


def sensor_values(df: DataFrame, fields: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Lift members of ``values`` to text columns (null when missing)."""
    fields = fields or VALUE_FIELDS
    vals = F.from_json(F.col("values_json"), VALUES_SCHEMA, JSON_OPTIONS)
    df = df.withColumn("_vals", vals)
    return df.withColumns({f"{prefix}{f}": written(F.col(f"_vals.{f}")) for f in fields}).drop("_vals")


def measure_values(df: DataFrame) -> DataFrame:
    """Numeric measures from ``values`` as doubles (finite decimal numbers only).

    Output names are lower case: voltage, temperature, humidity, lighting,
    pm2_5, co_2.
    """
    vals = F.from_json(F.col("values_json"), VALUES_SCHEMA, JSON_OPTIONS)
    df = df.withColumn("_vals", vals)
    return df.withColumns({m.lower(): decimal_or_null(written(F.col(f"_vals.{m}"))) for m in MEASURES}).drop("_vals")


def has_bad_measure(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether any measure in ``values`` isn't a finite decimal number; the values are parsed once a row."""
    schema = T.StructType([T.StructField(m, T.StringType()) for m in MEASURES])
    df = parse_once(df, F.from_json(F.col("values_json"), schema, JSON_OPTIONS), "_vals")
    good = F.forall(F.array(*[F.col(f"_vals.{m}") for m in MEASURES]), lambda x: decimal_or_null(written(x)).isNotNull())
    return parse_once(df, ~F.coalesce(good, F.lit(False)), name).drop("_vals", "values_json")


def test_array(df: DataFrame) -> DataFrame:
    """The payload's ``test`` member as ``array<string>``; null unless an array."""
    arr = F.from_json(F.col("test_json"), T.ArrayType(T.StringType()), JSON_OPTIONS)
    is_array = F.substring(F.ltrim(F.col("test_json")), 1, 1) == "["
    return df.withColumn("test", F.when(is_array, F.transform(arr, written)))


def dedup(df: DataFrame) -> DataFrame:
    """One row per log position, for rows that carry ``msg_offset``.

    Copies are equal in every column.  Comparing whole rows hashes where
    picking a row per position would sort, and keeps all columns in the
    shuffle, so that several uses of the same readings share it.
    """
    return df.distinct()


def parsed_records(messages: DataFrame) -> DataFrame:
    """Device-topic rows with parsed payload columns (not deduplicated)."""
    return parse_payload(device_records(messages))


def readings(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated readings narrowed to ``columns`` (msg_offset always kept)."""
    df = parsed_records(messages).where(F.col("is_reading"))
    if columns is not None:
        keep = ["msg_offset"] + [c for c in columns if c != "msg_offset"]
        df = df.select(*keep)
    return dedup(df)
