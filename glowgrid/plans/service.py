"""Service reports for the people who maintain the lamps: outages, silence, availability, faults and data quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.operators import changes as CH
from glowgrid.operators import dimensions as D
from glowgrid.operators.ordered import Running, ordered_scan, time_bucket
from glowgrid.plans import common as P
from glowgrid.plans.changes import events
from glowgrid.plans.devices import daily_device_sketches
from glowgrid.sources import messages as M

ORDER = ["t", "msg_offset"]
BUCKET_SECONDS = 6 * 3600
DAY = 86_400_000_000
READING = ["msg_offset", "t", "device_id", "road_id", "error_code"]
#: The repair notifier asks for new faults at every multiple of so many seconds; a fault is kept for so many.
POLL_SECONDS, FAULT_SECONDS = 180, 300


def with_next_time(readings: DataFrame) -> DataFrame:
    """Add ``next_t``, the time of the same device's next reading (null for its last one).

    It is the previous row's time in falling order, so a busy device is spread over time buckets.
    """
    back = readings.withColumns({"_t": -F.unix_micros("t"), "_o": -F.col("msg_offset")})
    bucket = F.floor(F.col("_t") / F.lit(BUCKET_SECONDS * 1_000_000)).cast("bigint")
    return ordered_scan(back, ["device_id"], ["_t", "_o"], bucket, [Running("next_t", "prev", F.col("t"))]).drop("_t", "_o")


def device_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unbroken run of faulty readings of a device, from its first reading to the next healthy one."""
    rows = P.readings(spark, base_dir, READING)
    bucket = time_bucket(F.col("t"), BUCKET_SECONDS)
    rows = ordered_scan(rows, ["device_id"], ORDER, bucket, [Running("before", "prev", F.col("error_code"))])
    faulty, after_fault = F.col("error_code") == 1, F.coalesce(F.col("before") == 1, F.lit(False))
    rows = ordered_scan(rows, ["device_id"], ORDER, bucket, [Running("outage", "count", F.when(faulty & ~after_fault, 1))])
    first = F.min(F.when(faulty, F.struct("t", "msg_offset", "road_id")))
    found = rows.where(faulty | after_fault).groupBy("device_id", "outage").agg(
        first.alias("first"), F.max(F.when(~faulty, F.col("t"))).alias("ended_at"), F.count(F.when(faulty, 1)).alias("faults"))
    seconds = (F.unix_micros("ended_at") - F.unix_micros("first.t")) / 1_000_000
    return found.select(F.col("first.msg_offset").alias("start_offset"), "device_id", "first.road_id", F.col("first.t").alias("started_at"),
                        "ended_at", "faults", seconds.alias("duration_s"))


def device_silence_alarms(spark: SparkSession, base_dir: str, hours: int = 24) -> DataFrame:
    """An alarm for every device that sends nothing for ``hours``, up to the time of the latest reading."""
    rows = P.readings(spark, base_dir, READING)
    due = F.timestamp_micros(F.unix_micros("t") + hours * 3_600_000_000)
    rows = with_next_time(rows).withColumn("raised_at", due)
    latest = P.readings(spark, base_dir, ["t"], once=False).agg(F.max("t")).scalar()
    silent = rows.where((F.col("raised_at") <= latest) & (F.col("next_t").isNull() | (F.col("next_t") > F.col("raised_at"))))
    return silent.select(F.col("msg_offset").alias("last_offset"), "device_id", "road_id", F.col("t").alias("last_seen"),
                         "raised_at", F.col("next_t").alias("back_at"))


def road_availability_daily(spark: SparkSession, base_dir: str, hours: int = 24) -> DataFrame:
    """Seconds per road and day in which its lamps were healthy, faulty or silent.

    A reading speaks for its device until the next one, but for ``hours`` at most; then the device is silent.
    """
    readings = P.readings(spark, base_dir, READING)
    # unlike max, max_by leaves the removal of copies in the plan, so both uses share one parse of the log
    latest = readings.agg(F.max_by(F.unix_micros("t"), F.col("t"))).scalar()
    rows = with_next_time(readings)
    start, end = F.unix_micros("t"), F.coalesce(F.unix_micros("next_t"), latest)
    rows = rows.select("road_id", "error_code", start.alias("start"), end.alias("end"),
                       F.least(end, start + hours * 3_600_000_000).alias("heard")).where("end > start")
    day = F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))).alias("day")
    rows = rows.select("*", day)
    low, high = F.col("day") * DAY, (F.col("day") + 1) * DAY

    def within(start: Column, end: Column) -> Column:
        return F.greatest(F.least(end, high) - F.greatest(start, low), F.lit(0))

    heard, silent = within(F.col("start"), F.col("heard")), within(F.col("heard"), F.col("end"))
    parts = {"healthy_s": F.when(F.col("error_code") != 1, heard), "faulty_s": F.when(F.col("error_code") == 1, heard), "silent_s": silent}
    daily = rows.groupBy("road_id", F.date_from_unix_date(F.col("day").cast("int")).alias("dt")).agg(
        *[(F.coalesce(F.sum(c), F.lit(0)) / 1_000_000).alias(name) for name, c in parts.items()])
    return daily.withColumn("availability", F.col("healthy_s") / (F.col("healthy_s") + F.col("faulty_s") + F.col("silent_s")))


def data_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's records fail each check; a record can fail several."""
    d = P.dims(spark, base_dir)
    rows = M.has_bad_measure(P.records_with(spark, base_dir, ["v", *M.TYPED_COLUMNS]), "bad_measure")
    known = [D.bounded_broadcast(d[name].select(F.col("id").cast("int").alias(key), F.lit(True).alias(f"known_{key}")).distinct())
             for name, key in (("base_road", "road_id"), ("base_device_type", "type_id"))]
    ahead = F.col("ts_s").cast("double") * 1e6 - F.unix_micros("t")
    fields = ["road_id", "type_id", "error_code"]
    checks = {"device_id": F.col("device_id").isNull(), **{c: F.col(c).isNull() for c in fields}, "timestamp": F.col("ts_s").isNull(),
              "measures": F.col("bad_measure"), "late": ahead < -60e6, "clock_ahead": ahead > 0}
    rows = rows.select("msg_offset", "t", "dt", "is_object", F.unhex(F.sha2(F.col("v").cast("binary"), 256)).alias("digest"), "road_id", "type_id",
                       *[(F.col("is_object") & F.coalesce(c, F.lit(False))).alias(f"bad_{name}") for name, c in checks.items()])
    once = M.dedup(rows)
    rows = once.join(known[0], "road_id", "left").join(known[1], "type_id", "left")
    failed = {"payload": ~F.col("is_object"), **{name: F.col(f"bad_{name}") for name in checks}}
    for name, key in (("unknown_road", "road_id"), ("unknown_type", "type_id")):
        failed[name] = F.col("is_object") & F.col(key).isNotNull() & F.col(f"known_{key}").isNull()
    days = rows.groupBy("dt").agg(F.count("*").alias("records"), F.count_if("is_object").alias("objects"),
                                  *[F.count_if(c).alias(name) for name, c in failed.items()])
    # all copies of a payload but the first are repeats; counting objects, where a filter would do, lets both uses of the records share one parse
    first = once.groupBy("digest").agg(F.min("dt").alias("dt"), F.count_if("is_object").alias("n"))
    first = first.where("n > 0").groupBy("dt").agg(F.count("*").alias("new"))
    days = days.join(first, "dt", "left").withColumn("repeated", F.col("objects") - F.coalesce("new", F.lit(0)))
    return days.unpivot(["dt", "records"], [*failed, "repeated"], "check", "failed").select("dt", "check", "records", "failed")


def road_fault_rate_daily(spark: SparkSession, base_dir: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Readings, faults and their share per road and day, with the road's geography and manager."""
    daily = P.readings(spark, base_dir, ["msg_offset", "dt", "road_id", "error_code"]).groupBy("road_id", "dt").agg(
        F.count("*").alias("readings"), F.count_if(F.col("error_code") == 1).alias("faulty"))
    return D.with_geography(daily, P.road_view(spark, base_dir, as_of)).select(
        F.col("road_id").cast("int").alias("road_id"), "dt", "road_name", "city_name", "province_name", "region_name", "manager",
        "readings", "faulty", (F.col("faulty") / F.col("readings")).alias("fault_rate"))


def fault_repeat_devices(spark: SparkSession, base_dir: str, least_days: int = 3) -> DataFrame:
    """Devices with faults on ``least_days`` or more days of a month, per road."""
    faults = P.readings(spark, base_dir, ["msg_offset", "t", "dt", "road_id", "device_id"], where=F.col("error_code") == 1)
    month = F.trunc("dt", "month").alias("month")
    days = faults.groupBy("road_id", month, "device_id", "dt").agg(F.count("*").alias("n"), F.max("t").alias("last"))
    return days.groupBy("road_id", "month", "device_id").agg(
        F.count("*").alias("fault_days"), F.sum("n").alias("faults"), F.max("last").alias("last_fault")).where(F.col("fault_days") >= least_days)


def weekly_road_devices_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct devices per road and week, from the sketches of its days."""
    week = F.date_trunc("week", F.col("dt")).cast("date").alias("week_start")
    weekly = daily_device_sketches(spark, base_dir).groupBy("road_id", week).agg(F.theta_union_agg("sketch", 14).alias("sketch"))
    return weekly.select("road_id", "week_start", F.theta_sketch_estimate("sketch").cast("bigint").alias("devices"))


def faults_at(faults: DataFrame, at: Column) -> DataFrame:
    """The rows of the fault table (``t``, ``expires_at``) that a reader sees at a time: those that came and haven't expired."""
    return faults.where((F.col("t") <= at) & (at < F.col("expires_at")))


def live_fault_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fault, how many polls of the repair notifier see it before it expires, and the first of them.

    The polls in the life of a fault are counted, not tried: of all multiples of
    ``POLL_SECONDS``, those for which :func:`faults_at` returns it.
    """
    faults = P.readings(spark, base_dir, ["msg_offset", "t", "device_id", "road_id", "ts_s"], where=F.col("error_code") == 1)
    first = F.ceil(F.unix_micros("t") / (POLL_SECONDS * 1_000_000))
    behind = F.ceil(F.try_add("ts_s", F.lit(FAULT_SECONDS)) / POLL_SECONDS)
    polls = F.greatest(F.coalesce(behind - first, F.lit(0)), F.lit(0)).cast("bigint")
    return faults.withColumn("polls", polls).select(
        "msg_offset", "device_id", "road_id", F.when(F.col("polls") > 0, F.timestamp_seconds(first * POLL_SECONDS)).alias("first_poll"), "polls")


def _covered(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each version of a manager was responsible for a road: ``road_name``, ``manager_id``, ``begin`` and ``end``."""
    held = CH.versions(events(spark, base_dir))
    begin = F.greatest(F.col("valid_from"), F.col("start_time").cast("timestamp"))
    end = F.least("valid_to", F.col("end_time").cast("timestamp"))  # an open version leaves out its null
    known = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    return held.where(known).select("road_name", F.col("id").alias("manager_id"), begin.alias("begin"), end.alias("end")).where("begin < end")


def _on_days(spans: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row for each day that a span touches between two dates."""
    days = F.sequence(F.greatest(F.to_date("begin"), first), F.least(F.to_date("end"), last))
    touching = spans.where((F.to_date("begin") <= last) & (F.to_date("end") >= first))
    return touching.select("*", F.explode(days).alias("dt"))


def manager_fault_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faults and faulty devices per manager and week, on the roads they were responsible for at the time."""
    faults = P.readings(spark, base_dir, ["msg_offset", "t", "dt", "device_id", "road_id"], where=F.col("error_code") == 1)
    roads = P.dims(spark, base_dir)["base_road"].select(F.col("id").alias("road_id"), F.col("name").alias("road_name"))
    span = P.readings(spark, base_dir, ["dt"], once=False)
    covered = _on_days(_covered(spark, base_dir), span.agg(F.min("dt")).scalar(), span.agg(F.max("dt")).scalar())
    found = faults.join(D.bounded_broadcast(roads), "road_id").join(covered, ["road_name", "dt"]).where(
        (F.col("begin") <= F.col("t")) & (F.col("t") < F.col("end")))
    # a fault counts once for a manager, also when base_road has its id twice
    weekly = found.groupBy("manager_id", F.date_trunc("week", F.col("dt")).cast("date").alias("week_start")).agg(
        F.count_distinct("msg_offset").alias("faults"), F.count_distinct("device_id").alias("devices"))
    named = CH.versions(events(spark, base_dir)).groupBy(F.col("id").alias("manager_id")).agg(F.max_by("name", "log_pos").alias("manager"))
    return weekly.join(named, "manager_id").select("manager_id", "week_start", "manager", "faults", "devices")


def unattended_roads(spark: SparkSession, base_dir: str, start: str = "2026-03-01", end: str = "2026-04-01") -> DataFrame:
    """Stretches of a period in which a road had no valid manager, with the faults reported in them."""
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    roads = P.dims(spark, base_dir)["base_road"].select(F.col("id").alias("road_id"), F.col("name").alias("road_name"))
    spans = _covered(spark, base_dir).where((F.col("begin") < last) & (F.col("end") > first)).select(
        "road_name", F.greatest("begin", first).alias("begin"), F.least("end", last).alias("end"))
    # spans in order of their begin, then the end of the period: a gap lies before each one that begins after all others have ended
    close = F.array(F.struct(last.alias("begin"), last.alias("end")))
    held = roads.join(spans.groupBy("road_name").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("held")), "road_name", "left")
    step = F.aggregate(F.concat(F.coalesce("held", F.array().cast("array<struct<begin:timestamp,end:timestamp>>")), close),
                       F.struct(first.alias("reach"), F.array().cast("array<struct<gap_start:timestamp,gap_end:timestamp>>").alias("gaps")),
                       lambda s, x: F.struct(F.greatest(s["reach"], x["end"]).alias("reach"), F.when(
                           x["begin"] > s["reach"], F.concat(s["gaps"], F.array(F.struct(s["reach"].alias("gap_start"), x["begin"].alias("gap_end")))))
                           .otherwise(s["gaps"]).alias("gaps")), lambda s: s["gaps"])
    gaps = held.select("road_id", "road_name", F.inline(step))
    faults = P.payloads_with(spark, base_dir, ["device_id", "road_id", "type_id"], ["msg_offset", "t", "dt", "road_id", "error_code"]).where("error_code = 1")
    daily = gaps.select("road_id", "gap_start", "gap_end", F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end"))).alias("dt"))
    found = faults.join(daily, ["road_id", "dt"]).where((F.col("gap_start") <= F.col("t")) & (F.col("t") < F.col("gap_end")))
    counts = found.groupBy("road_id", "gap_start").agg(F.count("*").alias("faults"))
    return gaps.join(counts, ["road_id", "gap_start"], "left").select(
        "road_id", "road_name", "gap_start", "gap_end", F.coalesce("faults", F.lit(0)).alias("faults"))
