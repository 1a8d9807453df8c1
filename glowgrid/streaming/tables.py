"""Stored tables that follow a stream batch by batch: device status, outbox, managers and their matches.

Each function takes one micro-batch of raw rows and its number, as
``foreachBatch`` gives them, and publishes the change to its table in one step
(:mod:`glowgrid.sinks.published`).  A batch that comes again after a restart, or
a replay of old rows under a new batch number, leaves every table as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glowgrid.operators import changes as CH
from glowgrid.operators.census import latest_per_key
from glowgrid.operators.devices import repair_notices, status_rows
from glowgrid.operators.dimensions import bounded_broadcast
from glowgrid.session import use_utc
from glowgrid.sinks.published import PublishedTable
from glowgrid.sources import changes as SC
from glowgrid.sources import messages as M

#: Parts of a keyed table; a batch rewrites those that hold its keys.
BUCKETS = 64
WRITER = "stream"


def bucket_of(key: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def upsert(table: PublishedTable, rows: DataFrame, key: str, order: list[str], batch: int, buckets: int = BUCKETS) -> None:
    """Keep the row with the highest ``order`` of each key, reading and writing the touched buckets alone.

    ``table`` is partitioned by ``bucket``.
    """
    if table.is_done(WRITER, batch):
        return
    rows = latest_per_key(rows, [key], order).withColumn("bucket", bucket_of(key, buckets)).persist()
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    old = table.read(touched)
    merged = rows if old is None else latest_per_key(old.unionByName(rows), [key], order)
    table.replace(merged, touched, WRITER, batch)
    rows.unpersist()


def append_new(table: PublishedTable, rows: DataFrame, key: str, batch: int) -> None:
    """Append the rows whose ``key`` isn't in the table yet; copies of a key share their ``dt``, by which it is partitioned."""
    if table.is_done(WRITER, batch):
        return
    rows = rows.persist()
    old = table.read([r.dt for r in rows.select("dt").distinct().collect()])
    table.append(rows if old is None else rows.join(old.select(key), key, "left_anti").select(*rows.columns), WRITER, batch)
    rows.unpersist()


def update_status(table: PublishedTable, messages: DataFrame, batch: int) -> None:
    """Keep one status row per device; ``table`` is partitioned by ``bucket``."""
    readings = M.parsed_records(messages).where("is_reading")
    upsert(table, status_rows(readings), "device_id", ["updated_at", "msg_offset"], batch)


def notify_faults(outbox: PublishedTable, messages: DataFrame, roads: DataFrame, people: DataFrame, batch: int) -> None:
    """Append a repair message for every fault that has none in the outbox yet; ``outbox`` is partitioned by ``dt``.

    ``dt`` is the day of the reading's record time, which copies share.
    """
    faults = M.parsed_records(messages).where("is_reading and error_code = 1")
    append_new(outbox, repair_notices(faults, roads, people), "msg_offset", batch)


def apply_manager_changes(table: PublishedTable, messages: DataFrame, batch: int) -> None:
    """Publish the manager table after some captured changes, with the log position that each row stands for.

    Deleted managers stay as marks, so that an old event can't bring them back;
    :func:`managers` leaves them out.
    """
    rows = CH.latest_images(SC.parse_events(messages))
    upsert(table, rows, "id", ["log_pos"], batch, 1)


def managers(table: PublishedTable) -> DataFrame:
    """The published manager table."""
    return table.read().where("not deleted").select(*SC.MANAGER_COLUMNS)


def join_batch(out: PublishedTable, readings: PublishedTable, people: PublishedTable, new_readings: DataFrame,
               messages: DataFrame, batch: int) -> None:
    """Revise the matches of readings and managers by road name for new rows on either side.

    ``out`` gets a row with ``change`` 1 for every match that appears and -1 for
    every one that no longer holds; summed, they are today's matches.  The tables
    ``readings`` (``msg_offset``, ``device_id``, ``road_name``, ``dt``) and ``people``
    keep both sides.  ``out`` is published before them, so that a batch cut off in
    between is computed anew from the same sides and then not added twice.
    """
    stored, before = readings.read(), people.read()
    known = new_readings.limit(0) if stored is None else stored
    fresh = new_readings.dropDuplicates(["msg_offset"]).join(known.select("msg_offset"), "msg_offset", "left_anti")
    changed = CH.latest_images(SC.parse_events(messages)).withColumn("bucket", F.lit(0))
    old = changed.limit(0) if before is None else before
    new = latest_per_key(old.unionByName(changed), ["id"], ["log_pos"])
    columns = ["road_name", F.col("id").alias("manager_id"), F.col("name").alias("manager")]
    old, new = (x.where("not deleted and road_name is not null").select(*columns) for x in (old, new))
    sides = old.withColumn("change", F.lit(-1)).unionByName(new.withColumn("change", F.lit(1)))
    revised = sides.groupBy("road_name", "manager_id", "manager").agg(F.sum("change").cast("int").alias("change")).where("change != 0")
    for_old = known.join(bounded_broadcast(revised), "road_name")
    for_new = fresh.join(bounded_broadcast(new.withColumn("change", F.lit(1))), "road_name")
    result = ["msg_offset", "device_id", "road_name", "manager_id", "manager", "change"]
    out.append(for_old.select(*result).unionByName(for_new.select(*result)), WRITER, batch)
    apply_manager_changes(people, messages, batch)
    append_new(readings, new_readings.dropDuplicates(["msg_offset"]), "msg_offset", batch)


def follow(spark: SparkSession, source_dir: str, schema, checkpoint: str, each: Callable[[DataFrame, int], None],
           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run ``each`` on all rows that a folder has got since the last run, in numbered batches, then stop."""
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source_dir).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
