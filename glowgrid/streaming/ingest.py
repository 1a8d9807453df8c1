"""The restartable ingest job: one read of the message log feeds every output.

Each micro-batch (``foreachBatch``) is parsed once and cached, then written to

* ``raw_archive``            raw text, partitioned by record day and road;
* ``quarantine``             dirty records with their raw text;
* ``dwd_normal_device``      healthy detail rows with ``test`` (the lake), by record day and road;
* ``serving_normal_device``  the same rows without ``test``, by payload day, sorted by device and road;
* ``serving_error_device``   faulty rows without ``test``, expiring five minutes after device time;
* ``topics``                 readings keyed by device under their topic, and census snapshots;
* ``dwd_device_count``       the census after every reading.

The lake table is published in single steps (:mod:`glowgrid.sinks.published`).  Every
other table has a ``batch_id`` partition level written with dynamic partition
overwrite, so a batch that is re-run after a failure replaces its own files.
Records count however late they arrive.  Copies of a log position share their
record time, so a batch looks for positions seen before in the archive's
partitions of its own days only.  The census state (device flags, types and
counts of each road) is kept by day as well: a batch reads the newest state of
the days it touches and writes the state of those days anew, so a late reading
continues the counts of its day as they stood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glowgrid.operators import census as C
from glowgrid.plans.ingest import detail_rows, route_column
from glowgrid.session import use_utc
from glowgrid.sinks.files import _fs, write_batch
from glowgrid.sinks.published import ROAD_BUCKETS, PublishedTable
from glowgrid.sources import messages as M

READING_COLUMNS = ["msg_offset", "t", "dt", "road_id", "device_id", "type_id", "error_code"]
STATE_PARTS = ["devices", "types", "counts"]


def earlier(spark: SparkSession, path: str, days: list, batch_id: int) -> DataFrame | None:
    """Rows of a batch table on the given days from batches before ``batch_id`` (None if there is no table yet)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return None
    return spark.read.parquet(path).where(F.col("dt").isin(days) & (F.col("batch_id") < batch_id))


def read_state(spark: SparkSession, out_root: str, days: list, batch_id: int) -> dict[str, DataFrame] | None:
    """The census state of each of the given days, as the latest batch before ``batch_id`` left it."""
    state = {}
    for part in STATE_PARTS:
        rows = earlier(spark, f"{out_root}/_census_state/{part}", days, batch_id)
        if rows is None:
            return None
        newest = rows.groupBy("dt").agg(F.max("batch_id").alias("batch_id"))
        state[part] = rows.join(newest, ["dt", "batch_id"], "left_semi").drop("batch_id")
    return state


def lake_table(spark: SparkSession, out_root: str) -> PublishedTable:
    """The table of healthy readings; it can be compacted and backfilled while the stream goes on."""
    return PublishedTable(spark, f"{out_root}/dwd_normal_device", ["dt", "road_id"], {"road_id": ROAD_BUCKETS})


def process_batch(batch: DataFrame, batch_id: int, out_root: str, bucket_seconds: int = 300) -> None:
    """Write one micro-batch of raw messages to every output (idempotent per batch id)."""
    spark = batch.sparkSession
    use_utc(spark)
    records = M.device_records(batch).where(F.col("v").isNotNull()).dropDuplicates(["msg_offset"])
    days = [row.dt for row in records.select(M.utc_date(F.col("t")).alias("dt")).distinct().collect()]
    seen = earlier(spark, f"{out_root}/raw_archive", days, batch_id)
    if seen is not None:
        records = records.join(seen.select("msg_offset"), "msg_offset", "left_anti")
    parsed = M.parse_payload(records).persist()
    try:
        write_batch(parsed.select("msg_offset", "dt", "road_id", F.col("v").alias("lines")),
                    f"{out_root}/raw_archive", ["dt", "road_id"], batch_id)
        write_batch(parsed.where(~F.col("is_reading")).select("msg_offset", "t", F.col("v").alias("raw")),
                    f"{out_root}/quarantine", [], batch_id)
        readings = parsed.where("is_reading")
        detail = detail_rows(readings)
        normal = detail.where(F.col("error_code") != 1)
        lake_table(spark, out_root).append(normal, "ingest", batch_id)
        serving = normal.drop("test", "dt").withColumn("day", M.utc_date(F.timestamp_seconds("timestamp")))
        write_batch(serving, f"{out_root}/serving_normal_device", ["day"], batch_id,
                    sort_within=["device_id", "road_id"])
        faulty = detail.where(F.col("error_code") == 1).drop("test").withColumn(
            "expires_at", F.timestamp_seconds("timestamp") + F.expr("INTERVAL 5 MINUTES"))
        write_batch(faulty, f"{out_root}/serving_error_device", [], batch_id)
        routed = readings.select("msg_offset", route_column().alias("topic"), F.col("device_id").alias("key"),
                                 F.col("v").alias("value"))

        state = read_state(spark, out_root, days, batch_id)
        rows = readings.select(*READING_COLUMNS)
        snaps = C.census_per_message(rows, bucket_seconds, state).persist()
        write_batch(snaps.select("msg_offset", "road_id", "dt", "device_id", "normal_count", "abnormal_count",
                                 "device_total", "device_distinct", "type_count", "new_device", "new_type",
                                 F.col("t").alias("create_time")),
                    f"{out_root}/dwd_device_count", ["dt"], batch_id)
        census_msgs = snaps.select("msg_offset", F.lit("dwd_device_count").alias("topic"),
                                   F.col("road_id").cast("string").alias("key"),
                                   F.to_json(F.struct("road_id", "dt", "normal_count", "abnormal_count",
                                                      "device_total", "type_count", F.col("t").alias("create_time")))
                                   .alias("value"))
        write_batch(routed.unionByName(census_msgs), f"{out_root}/topics", ["topic"], batch_id)

        new_state = C.census_state(rows, snaps, state)
        for part in STATE_PARTS:
            write_batch(new_state[part], f"{out_root}/_census_state/{part}", ["dt"], batch_id)
        snaps.unpersist()
    finally:
        parsed.unpersist()


def start_ingest(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                 available_now: bool = False, interval: str = "5 seconds",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest query over a folder of message-log Parquet files.

    The checkpoint keeps source offsets, so a stopped query resumes where it left
    off; batch outputs are idempotent per batch id.
    """
    use_utc(spark)
    reader = spark.readStream.schema(M.MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """An output table of the ingest job (without its batch_id column)."""
    if name == "dwd_normal_device":
        return lake_table(spark, out_root).read()
    return spark.read.parquet(f"{out_root}/{name}").drop("batch_id")
