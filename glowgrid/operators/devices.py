"""Rows about single devices made from readings: their status, and repair messages for their faults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowgrid.operators.dimensions import bounded_broadcast

# Repair message template parts, in order: "Road: <road>, lamp number <device> is faulty, <manager> please go and check".
NOTICE_ROAD = "道路："
NOTICE_DEVICE = "，编号为"
NOTICE_FAULT = "路灯故障，"
NOTICE_CHECK = "请去检查"


def status_rows(readings: DataFrame) -> DataFrame:
    """The status that each reading gives its device."""
    return readings.select(
        "device_id", "msg_offset", "road_id", "type_id", "error_code", F.col("ts_s").alias("timestamp"),
        F.when(F.col("error_code") == 1, "fault").otherwise("normal").alias("status"), F.col("t").alias("updated_at"))


def repair_notices(faults: DataFrame, roads: DataFrame, managers: DataFrame) -> DataFrame:
    """One message per faulty reading to the manager of its road at the time of the fault; none without a manager."""
    roads = roads.select(F.col("id").alias("road_id"), F.col("name").alias("road_name"))
    faults = faults.where(F.col("ts_s").isNotNull()).join(bounded_broadcast(roads), "road_id").withColumn(
        "fault_time", F.timestamp_seconds("ts_s"))
    managers = managers.select("road_name", F.col("id").alias("manager_id"), F.col("name").alias("manager"), "start_time", "end_time")
    at = F.col("fault_time").cast("timestamp_ntz")
    valid = faults.join(bounded_broadcast(managers), "road_name").where((F.col("start_time") <= at) & (at < F.col("end_time")))
    best = valid.groupBy("msg_offset").agg(F.max_by(
        F.struct("dt", "device_id", "road_name", "manager_id", "manager", "fault_time"),
        F.struct("start_time", "manager_id")).alias("b")).select("msg_offset", "b.*")
    body = F.concat(F.lit(NOTICE_ROAD), F.col("road_name"), F.lit(NOTICE_DEVICE), F.col("device_id"),
                    F.lit(NOTICE_FAULT), F.col("manager"), F.lit(NOTICE_CHECK))
    return best.where(F.length("manager") > 0).withColumn("body", body)
