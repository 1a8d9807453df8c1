"""Temperature sensor text streams.

``sensor_lines`` values are ``"<sensor id> <temperature> <event time ms>"``.
A line is clean when splitting on the single space character gives exactly
three pieces: a non-empty id, a finite decimal temperature and an integer of
epoch milliseconds.  ``sensor_names`` values are ``"<sensor id>,<name>"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.functions.json import DECIMAL_TEXT, INT_TEXT


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``clean``, ``sensor_id``, ``temperature``, ``event_ms``, ``event_time``."""
    parts = F.split(F.col("value"), " ", -1)
    id_p, temp_p, time_p = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    clean = (F.col("value").isNotNull() & (F.size(parts) == 3) & (F.length(id_p) > 0)
             & F.regexp_like(temp_p, F.lit(DECIMAL_TEXT)) & F.regexp_like(time_p, F.lit(INT_TEXT)))
    event_ms = F.when(clean, time_p.try_cast("bigint"))
    clean = F.coalesce(clean & event_ms.isNotNull(), F.lit(False))
    return lines.withColumns({
        "clean": clean,
        "sensor_id": F.when(clean, id_p),
        "temperature": F.when(clean, temp_p.try_cast("double")),
        "event_ms": F.when(clean, event_ms),
    }).withColumn("event_time", F.timestamp_millis(F.col("event_ms")))


def sensor_readings(lines: DataFrame) -> DataFrame:
    """Clean readings, one per line number.

    Columns: line_no, sensor_id, temperature, event_ms, event_time, t (arrival).
    """
    df = (parse_lines(lines).where("clean")
          .select("line_no", "sensor_id", "temperature", "event_ms", "event_time", "t"))
    return df.dropDuplicates(["line_no"])


def sensor_names(names: DataFrame) -> DataFrame:
    """Naming rows split at the first comma; empty names are skipped.

    Columns: line_no, sensor_id, name, t.
    """
    pos = F.instr(F.col("value"), ",")
    df = names.where(pos > 0).select(
        "line_no", "t",
        F.substring_index(F.col("value"), ",", 1).alias("sensor_id"),
        F.expr("substr(value, instr(value, ',') + 1)").alias("name"))
    return df.where(F.length("name") > 0).dropDuplicates(["line_no"])
