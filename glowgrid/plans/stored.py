"""Jobs that keep stored tables: backfill, compaction, archives and the table behind the regional reports.

Each job works in a new folder below the cluster's shared checkpoint folder and
returns the table as a reader sees it afterwards.  The functions that change a
table take it as an argument and serve standing tables as well.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glowgrid.operators import dimensions as D
from glowgrid.plans import common as P
from glowgrid.plans import ingest
from glowgrid.session import checkpoint_dir
from glowgrid.sinks.published import ROAD_BUCKETS, PublishedTable
from glowgrid.sources import messages as M

DETAIL = ["msg_offset", "dt", "road_id", "device_id", "type_id", "error_code"]
LEVELS = ["country", "region", "province", "city", "road"]
PLACES = ["region_name", "province_name", "city_name", "road_name"]


def new_table(spark: SparkSession, name: str, partition_by: list[str]) -> PublishedTable:
    buckets = {"road_id": ROAD_BUCKETS} if "road_id" in partition_by else None
    return PublishedTable(spark, f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}", partition_by, buckets)


def days_between(first: str, last: str) -> list[dt.date]:
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]


def backfill(archive: PublishedTable, detail: PublishedTable, days: list[dt.date], build: int) -> None:
    """Derive some days of the detail table again from the archived text and put them in place in one step."""
    raw = archive.read(days)
    readings = M.dedup(M.parse_payload(raw.drop("dt"), "lines").where("is_reading").select(*DETAIL))
    detail.replace(readings.withColumn("build", F.lit(build)), days)


def detail_backfill(spark: SparkSession, base_dir: str, first_day: str = "2026-03-10", last_day: str = "2026-03-12") -> DataFrame:
    """The detail table after some of its days were built again from the raw archive."""
    archive, detail = new_table(spark, "archive", ["dt"]), new_table(spark, "detail", ["dt"])
    archive.append(ingest.raw_lines(spark, base_dir))
    detail.append(P.readings(spark, base_dir, DETAIL).withColumn("build", F.lit(1)))
    backfill(archive, detail, days_between(first_day, last_day), 2)
    return detail.read()


def detail_compaction(spark: SparkSession, base_dir: str, batches: int = 3) -> DataFrame:
    """The lake table of healthy readings, written in batches and compacted between them.

    An early batch is delivered again after a compaction and adds nothing.
    """
    lake = new_table(spark, "lake", ["dt", "road_id"])
    healthy = P.readings(spark, base_dir, DETAIL, where=F.col("error_code") != 1)
    step = healthy.agg(F.ceil((F.max("msg_offset") + 1) / batches)).first()[0] or 1
    for batch in [*range(batches), 0]:
        part = healthy.where(F.floor(F.col("msg_offset") / step) == batch)
        lake.append(part, "ingest", batch)
        if batch:
            lake.compact()
    return lake.read()


def typed_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed archive as a table partitioned by day and road."""
    archive = new_table(spark, "typed_archive", ["dt", "road_id"])
    archive.append(ingest.typed_archive(spark, base_dir))
    return archive.read()


def write_json_lines(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Write every reading as one line of JSON to text files in a new folder."""
    ingest.readings_to_json(spark, base_dir).select(F.col("json").alias("value")).write.text(folder)


def regional_figures(readings: DataFrame, geography: DataFrame) -> DataFrame:
    """Readings, faults, devices and faulty devices of every place on every level, per day.

    A device counts once in a place however many of its roads it reports from:
    rows are first combined per device and road, then per device and place.
    """
    devices = readings.groupBy("dt", "road_id", "device_id").agg(
        F.count("*").alias("readings"), F.count_if(F.col("error_code") == 1).alias("faulty"))
    rows = D.with_geography(devices, geography)
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[(F.col(c) if k < at else F.lit(None).cast("string")).alias(c)
                                                               for k, c in enumerate(PLACES)]) for at, level in enumerate(LEVELS)])
    rows = rows.select("dt", "device_id", "readings", "faulty", F.inline(levels))
    rows = rows.groupBy("dt", "level", *PLACES, "device_id").agg(F.sum("readings").alias("readings"), F.sum("faulty").alias("faulty"))
    return rows.groupBy("dt", "level", *PLACES).agg(
        F.sum("readings").alias("readings"), F.sum("faulty").alias("faulty"), F.count("*").alias("devices"),
        F.count_if(F.col("faulty") > 0).alias("faulty_devices"))


def regional_report_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report table of all levels, partitioned by day, so that a day can be built again alone."""
    report = new_table(spark, "regional_report", ["dt"])
    report.append(regional_figures(P.readings(spark, base_dir, ["msg_offset", "dt", "road_id", "device_id", "error_code"]),
                                   P.geography(spark, base_dir)))
    return report.read()


def restate(published: PublishedTable, readings: DataFrame, run: dt.date) -> DataFrame | None:
    """Add one night's newly arrived readings (``road_id``, ``day``, ``error_code``) to the published figures.

    Only the days that they belong to are read and written.  Returns the new
    figures beside the old ones, or None if the night was already taken in.
    ``published`` is partitioned by ``day``.
    """
    if published.is_done("nightly", run.toordinal()):
        return None
    new = readings.groupBy("road_id", "day").agg(F.count("*").alias("more"), F.count_if(F.col("error_code") == 1).alias("more_faulty")).persist()
    days = [r.day for r in new.select("day").distinct().collect()]
    old = published.read(days)
    if old is None:
        old = new.select("road_id", "day", F.col("more").alias("readings"), F.col("more_faulty").alias("faulty")).limit(0)
    both = old.join(new, ["road_id", "day"], "full").persist()
    total = [(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).alias(a) for a, b in (("readings", "more"), ("faulty", "more_faulty"))]
    restated = both.where("more is not null").select("road_id", "day", F.lit(run).alias("run"), *total, F.col("readings").alias("old_readings"),
                                                     F.col("faulty").alias("old_faulty"))
    published.replace(both.select("road_id", "day", *total), days, "nightly", run.toordinal())
    new.unpersist()
    return restated


def report_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each night's run publishes for the days of which readings arrived, beside the figures before.

    The history of all nights at once; :func:`restate` does one night on the published table.
    """
    rows = P.readings(spark, base_dir, ["msg_offset", "dt", "road_id", "error_code", "ts_s"], where=F.col("ts_s").between(0, 253402300799))
    day = M.utc_date(F.timestamp_seconds("ts_s"))
    runs = rows.groupBy("road_id", day.alias("day"), F.col("dt").alias("run")).agg(
        F.count("*").alias("n"), F.count_if(F.col("error_code") == 1).alias("bad"))
    so_far = Window.partitionBy("road_id", "day").orderBy("run")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("road_id", "day", "run", F.sum("n").over(so_far).alias("readings"), F.sum("bad").over(so_far).alias("faulty"),
                       F.sum("n").over(before).alias("old_readings"), F.sum("bad").over(before).alias("old_faulty"))
