"""Sensor stream analytics: parsing, windows, running values, alerts and joins.

Readings come from ``sensor_lines`` (``"<id> <temperature> <event ms>"``),
names from ``sensor_names``.  Arrival order is (t, line_no); event order is
(event time, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glowgrid.functions.hashing import double_bits, double_hash_code, scaled_hash, string_hash_code
from glowgrid.functions.registry import event_time_view, register_functions
from glowgrid.functions.text import split_dropping_trailing, utf16_length
from glowgrid.operators import alerts as A
from glowgrid.operators import windows as W
from glowgrid.operators.joins import asof_lookup, range_join
from glowgrid.operators.ordered import Running, millis_bucket, ordered_scan, time_bucket
from glowgrid.session import ship_package, use_utc
from glowgrid.sources import sensors as S
from glowgrid.sources.tables import table

ARRIVAL = ["t", "line_no"]
EVENT = ["event_ms", "line_no"]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return table(spark, base_dir, "sensor_lines")


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sensor readings, one per line number."""
    return S.sensor_readings(_lines(spark, base_dir))


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return S.sensor_names(table(spark, base_dir, "sensor_names"))


def _arrival_bucket(seconds: int = 10):
    return time_bucket(F.col("t"), seconds)


def _event_bucket(millis: int = 10_000):
    return millis_bucket(F.col("event_ms"), millis)


def sensor_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line once: typed reading when clean, raw text when dirty."""
    df = S.parse_lines(_lines(spark, base_dir)).select(
        "line_no", (~F.col("clean")).alias("dirty"), "sensor_id", "temperature", "event_time",
        F.when(F.col("clean"), F.col("t")).alias("arrival"),
        F.when(~F.col("clean"), F.col("value")).alias("raw"))
    return df.dropDuplicates(["line_no"])


def sensor_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (sensor, temperature, event time), from its first arrival."""
    first = F.min_by(F.struct("line_no", F.col("t").alias("arrival")), F.struct(*ARRIVAL))
    return (readings(spark, base_dir).groupBy("sensor_id", "temperature", "event_time")
            .agg(first.alias("f")).select("sensor_id", "temperature", "event_time", "f.line_no", "f.arrival"))


def cumulative_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count and mean per sensor up to each event time; equal times share a result."""
    df = ordered_scan(readings(spark, base_dir), ["sensor_id"], EVENT, _event_bucket(), [
        Running("cnt", "count", F.col("temperature")),
        Running("_sum", "sum", F.col("temperature")),
    ], range_order="event_ms")
    return df.select("line_no", "sensor_id", "event_time", "cnt", (F.col("_sum") / F.col("cnt")).alias("avg_temp"))


def trailing_rows(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Count and mean over each reading and the ``n`` readings before it (event order).

    Rows are numbered per sensor with a bucketed scan; each reading then
    contributes to its own frame and the next ``n`` frames, and frames are
    summed by (sensor, row number) with partial aggregation.
    """
    numbered = W.row_numbers(readings(spark, base_dir), "sensor_id", EVENT, _event_bucket())
    spread = numbered.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n))))
    frames = (spread.groupBy("sensor_id", (F.col("rn") + F.col("_k")).alias("target"))
              .agg(F.max(F.when(F.col("_k") == 0, F.col("line_no"))).alias("line_no"),
                   F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")))
    return frames.where(F.col("line_no").isNotNull()).select("line_no", "sensor_id", "cnt", "avg_temp")


def trailing_range(spark: SparkSession, base_dir: str, span_ms: int = 60_000) -> DataFrame:
    """Count, mean and maximum over the preceding ``span_ms`` of event time (both ends included).

    Readings are cut into buckets of ``span_ms``; each bucket also receives
    the previous bucket's readings as context, so the range window runs
    partitioned by (sensor, bucket) and is exact.
    """
    df = readings(spark, base_dir).withColumn("_b", millis_bucket(F.col("event_ms"), span_ms))
    own = df.withColumn("_own", F.lit(True))
    ctx = df.withColumns({"_b": F.col("_b") + 1, "_own": F.lit(False)})
    w = (Window.partitionBy("sensor_id", "_b").orderBy("event_ms")
         .rangeBetween(-span_ms, Window.currentRow))
    both = own.unionByName(ctx).select(
        "line_no", "sensor_id", "_own",
        F.count("temperature").over(w).alias("cnt"), F.avg("temperature").over(w).alias("avg_temp"),
        F.max("temperature").over(w).alias("max_temp"))
    return both.where("_own").drop("_own")


def top_k_per_key(spark: SparkSession, base_dir: str, k: int = 2, salts: int = 32) -> DataFrame:
    """The ``k`` largest temperatures per sensor with ranks; equal values take separate ranks.

    Candidates are first cut per (sensor, salt) so a busy sensor is ranked by
    many tasks; the final ranking sees at most ``k * salts`` rows per sensor.
    """
    df = readings(spark, base_dir).withColumn("_salt", F.pmod(F.xxhash64("line_no"), F.lit(salts)))
    order = [F.col("temperature").desc(), F.col("line_no")]
    local = df.withColumn("_r", F.row_number().over(Window.partitionBy("sensor_id", "_salt").orderBy(*order)))
    cands = local.where(F.col("_r") <= k)
    ranked = cands.withColumn("rank", F.row_number().over(Window.partitionBy("sensor_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("sensor_id", F.col("rank").cast("int"), "temperature")


def weighted_average(df: DataFrame, key: str, value: str, weight: str, retract: str | None = None) -> DataFrame:
    """``sum(value * weight) / sum(weight)`` per key, 0.0 when the weights sum to 0.

    A native aggregate, so partial results merge map-side.  With ``retract``
    (a boolean column) a retracted row removes its term.
    """
    sign = F.when(F.col(retract), F.lit(-1.0)).otherwise(F.lit(1.0)) if retract else F.lit(1.0)
    w = F.col(weight) * sign
    sums = df.groupBy(key).agg(F.sum(F.col(value) * w).alias("_vw"), F.sum(w).alias("_w"))
    return sums.select(key, F.when(F.col("_w") == 0, F.lit(0.0)).otherwise(F.col("_vw") / F.col("_w")).alias("avg_temp"))


def weighted_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor weighted average temperature with weight 1 per reading."""
    df = readings(spark, base_dir).withColumn("weight", F.lit(1))
    return weighted_average(df, "sensor_id", "temperature", "weight")


#: Average temperature and id hash per sensor and ten seconds of event time.
SENSOR_REPORT = """
SELECT sensor_id, window.end AS window_end, id_hash(sensor_id) AS id_hash, weighted_avg(temperature, 1) AS avg_temp
FROM sensor_readings
GROUP BY sensor_id, window(event_time, '10 seconds')
"""


def sql_sensor_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sensor report as SQL text over a named view, with the library's functions called by name."""
    register_functions(spark)
    event_time_view(readings(spark, base_dir), "sensor_readings")
    return spark.sql(SENSOR_REPORT)


def threshold_tagging(spark: SparkSession, base_dir: str, bound: float = 20.0) -> DataFrame:
    """Readings split at ``bound`` into warnings and healthy records, merged into one tagged stream."""
    df = readings(spark, base_dir)
    high = df.where(F.col("temperature") > bound).select("line_no", "sensor_id", "temperature",
                                                         F.lit("warning").alias("status"))
    low = df.where(~(F.col("temperature") > bound)).select("line_no", "sensor_id", F.lit("healthy").alias("status"))
    return high.unionByName(low, allowMissingColumns=True).select("line_no", "sensor_id", "temperature", "status")


def split_words(spark: SparkSession, base_dir: str, sep: str = "_") -> DataFrame:
    """Sensor id pieces around ``sep`` with their positions and UTF-16 lengths."""
    df = readings(spark, base_dir).select("line_no", F.posexplode(split_dropping_trailing(F.col("sensor_id"), sep)))
    return df.select("line_no", (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("word"),
                     utf16_length(F.col("col")).alias("length"))


def string_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct sensor id: the JVM string hash times 12 minus 10000 (32-bit)."""
    ids = S.parse_lines(_lines(spark, base_dir)).where("clean").select("sensor_id").distinct()
    return ids.select("sensor_id", scaled_hash(string_hash_code(F.col("sensor_id"))).alias("hash"))


def double_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct temperature bit pattern: the JVM double hash times 12 minus 10000."""
    ship_package(spark)
    temps = S.parse_lines(_lines(spark, base_dir)).where("clean").select("temperature")
    bits = temps.withColumn("_bits", double_bits(F.col("temperature"))).dropDuplicates(["_bits"])
    return bits.select("temperature", scaled_hash(double_hash_code(F.col("_bits"))).alias("hash"))


def jump_alert(spark: SparkSession, base_dir: str, threshold: float = 1.0) -> DataFrame:
    """Alert when a reading differs from the sensor's previous reading by at least ``threshold``."""
    df = ordered_scan(readings(spark, base_dir), ["sensor_id"], ARRIVAL, _arrival_bucket(), [
        Running("previous", "prev", F.col("temperature"))])
    hit = F.col("previous").isNotNull() & (F.abs(F.col("temperature") - F.col("previous")) >= threshold)
    return df.where(hit).select("line_no", "sensor_id", "previous", F.col("temperature").alias("current"))


def deadband_alert(spark: SparkSession, base_dir: str, threshold: float = 1.0) -> DataFrame:
    """Alert when a reading moves ``threshold`` away from the sensor's last alerted value."""
    df = A.deadband(readings(spark, base_dir), "sensor_id", ARRIVAL, "temperature", threshold,
                    ["line_no", "sensor_id"], only_alerts=True)
    return df.select("line_no", "sensor_id", "baseline", "current")


def deadband_trace(spark: SparkSession, base_dir: str, threshold: float = 1.0) -> DataFrame:
    """For every reading, the baseline it was compared against under the dead-band rule."""
    df = A.deadband(readings(spark, base_dir), "sensor_id", ARRIVAL, "temperature", threshold,
                    ["line_no", "sensor_id"], only_alerts=False)
    return df.select("line_no", "sensor_id", "baseline", "current")


def rising_alert(spark: SparkSession, base_dir: str, interval_ms: int = 10_000) -> DataFrame:
    """Alert when a sensor's temperature rises and does not fall again within the interval."""
    df = A.rising(readings(spark, base_dir), "sensor_id", "event_ms", "line_no", "temperature", interval_ms)
    return df.select("sensor_id", F.timestamp_millis("armed_ms").alias("armed_at"),
                     F.timestamp_millis(F.col("armed_ms") + interval_ms).alias("fired_at"))


def keyed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: last temperature by arrival, reading count, minimum and latest event time."""
    return readings(spark, base_dir).groupBy("sensor_id").agg(
        F.max_by("temperature", F.struct(*ARRIVAL)).alias("last_temp"),
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temp"),
        F.max("event_time").alias("max_event_time"))


def event_timer(spark: SparkSession, base_dir: str, after: str = "10 seconds") -> DataFrame:
    """One timer per sensor and distinct event time, firing ``after`` it."""
    df = readings(spark, base_dir).select("sensor_id", "event_time").distinct()
    return df.withColumn("fire_at", F.col("event_time") + F.expr(f"INTERVAL {after}"))


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading: the sensor's temperature sum so far and its first reading's event time."""
    df = ordered_scan(readings(spark, base_dir), ["sensor_id"], ARRIVAL, _arrival_bucket(), [
        Running("running_sum", "sum", F.col("temperature")),
        Running("first_event_time", "first", F.col("event_time"))])
    return df.select("line_no", "sensor_id", "first_event_time", "running_sum")


def running_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reading: its event time and the sensor's minimum temperature so far."""
    df = ordered_scan(readings(spark, base_dir), ["sensor_id"], ARRIVAL, _arrival_bucket(), [
        Running("min_so_far", "min", F.col("temperature"))])
    return df.select("line_no", "sensor_id", "event_time", "min_so_far")


def interval_join(spark: SparkSession, base_dir: str, lower_ms: int = -2000, upper_ms: int = 1000) -> DataFrame:
    """Readings joined to naming rows of the same sensor that arrived near the event time."""
    r = readings(spark, base_dir).select("line_no", "sensor_id", "event_ms")
    n = _names(spark, base_dir).select(F.col("line_no").alias("name_line_no"), "sensor_id", "name", "t")
    pairs = range_join(r, n, "sensor_id", F.col("event_ms"), F.unix_millis(F.col("t")), lower_ms, upper_ms)
    return pairs.select("line_no", "name_line_no", r["sensor_id"], "name")


def lookup_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the sensor's name as known when the reading arrived."""
    r = readings(spark, base_dir).select("line_no", "sensor_id", "t")
    n = _names(spark, base_dir).select("line_no", "sensor_id", "name", "t")
    return asof_lookup(r, n, "sensor_id", "t", "line_no", "name").select("line_no", "sensor_id", "name")


def tumbling_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 15 s event-time window: minimum and the last-arrived reading's event time."""
    return W.window_aggregate(readings(spark, base_dir), "sensor_id", "event_time", "15 seconds", {
        "min_temp": F.min("temperature"),
        "last_event_time": F.max_by("event_time", F.struct(*ARRIVAL))})


def arrival_window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 15 s arrival-time window: minimum temperature."""
    return W.window_aggregate(readings(spark, base_dir), "sensor_id", "t", "15 seconds",
                              {"min_temp": F.min("temperature")})


def tumbling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and 10 s event-time window: count, mean and window end."""
    df = W.window_aggregate(readings(spark, base_dir), "sensor_id", "event_time", "10 seconds",
                            {"cnt": F.count(F.lit(1)), "avg_temp": F.avg("temperature")})
    return df.select("sensor_id", "window_end", "cnt", "avg_temp")


def sliding_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: minimum over 14 s event-time windows starting every 5 s."""
    return W.window_aggregate(readings(spark, base_dir), "sensor_id", "event_time", "14 seconds",
                              {"min_temp": F.min("temperature")}, slide="5 seconds")


def sliding_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings in 5 s event-time windows starting every 2 s."""
    return W.window_aggregate(readings(spark, base_dir), "sensor_id", "event_time", "5 seconds",
                              {"cnt": F.count(F.lit(1))}, slide="2 seconds")


def session_min(spark: SparkSession, base_dir: str, gap_ms: int = 14_000) -> DataFrame:
    """Per sensor activity session (closing after ``gap_ms`` without readings): span, count, minimum."""
    df = W.sessions(readings(spark, base_dir), "sensor_id", "event_ms", gap_ms, "line_no")
    return (df.groupBy("sensor_id", "session_start")
            .agg(F.max("event_ms").alias("_last"), F.count(F.lit(1)).alias("readings"),
                 F.min("temperature").alias("min_temp"))
            .select("sensor_id", F.timestamp_millis("session_start").alias("session_start"),
                    F.timestamp_millis(F.col("_last") + gap_ms).alias("session_end"), "readings", "min_temp"))


def count_window_min(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """Per sensor: minimum of each full group of ``n`` consecutive readings in arrival order."""
    df = W.row_numbers(readings(spark, base_dir), "sensor_id", ARRIVAL, _arrival_bucket())
    groups = (df.groupBy("sensor_id", (F.floor((F.col("rn") - 1) / n) + 1).cast("bigint").alias("group_no"))
              .agg(F.min("temperature").alias("min_temp"), F.count(F.lit(1)).alias("_n")))
    return groups.where(F.col("_n") == n).drop("_n")


def late_split(spark: SparkSession, base_dir: str, size_ms: int = 15_000, delay_ms: int = 5,
               lateness_ms: int = 1_000) -> DataFrame:
    """Each reading on time, a late update or too late for its window, given the watermark so far."""
    df = ordered_scan(readings(spark, base_dir), [], ARRIVAL, _arrival_bucket(), [
        Running("_max_before", "max", F.col("event_ms"), inclusive=False)])
    end, status = W.late_status(F.col("event_ms"), F.col("_max_before") - delay_ms, size_ms, lateness_ms)
    return df.select("line_no", "sensor_id", "event_time", F.timestamp_millis(end).alias("window_end"),
                     status.alias("status"))
