"""Keyed alert streams whose state lives in Spark's state store (survives restarts).

Sensor lines are parsed as they arrive, dirty lines go to a side table, and
each sensor's readings of a micro-batch are folded in arrival order with the
same step functions as the batch jobs, continuing from the stored state.
Lines count however late they arrive; the numbers of lines seen are kept in the
state store, so that one delivered twice counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from glowgrid.operators.alerts import deadband_step
from glowgrid.session import ship_package, use_utc
from glowgrid.sources import sensors as S

LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType()),
                            T.StructField("t", T.TimestampType())])
ALERT_SCHEMA = "line_no long, sensor_id string, baseline double, current double"


def _deadband_group(threshold: float, start: float = 0.0):
    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(["t", "line_no"])
        baseline = state.get[0] if state.exists else start
        before, alerts, baseline = deadband_step(rows["temperature"].astype(float).tolist(), baseline, threshold)
        state.update((baseline,))
        out = pd.DataFrame({"line_no": rows["line_no"].values, "sensor_id": key[0],
                            "baseline": before, "current": rows["temperature"].astype(float).values})
        yield out[pd.Series(alerts, dtype=bool).values]
    return step


def sensor_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return S.parse_lines(reader.parquet(source_dir))


def start_deadband_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          threshold: float = 1.0, available_now: bool = False,
                          interval: str = "5 seconds") -> list[StreamingQuery]:
    """Start the dead-band alert stream and its dirty-line side output.

    Returns the two queries: alerts appended to ``out_dir/alerts`` and dirty
    lines to ``out_dir/dirty``, each with its own checkpoint under ``checkpoint``.
    """
    use_utc(spark)
    ship_package(spark)
    lines = sensor_stream(spark, source_dir)
    readings = (lines.where("clean").select("line_no", "sensor_id", "temperature", "t")
                .dropDuplicates(["line_no"]))
    alerts = readings.groupBy("sensor_id").applyInPandasWithState(
        _deadband_group(threshold), ALERT_SCHEMA, "baseline double", "append", GroupStateTimeout.NoTimeout)
    dirty = lines.where(~F.col("clean")).select("line_no", "value", "t")
    queries = []
    for name, df in (("alerts", alerts), ("dirty", dirty)):
        w = (df.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
             .option("checkpointLocation", f"{checkpoint}/{name}").outputMode("append"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
        queries.append(w.start())
    return queries
