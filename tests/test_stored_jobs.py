"""Jobs that keep stored tables, and functions called by name in SQL."""

import datetime as dt
from collections import Counter

from compare import diff, duck
from pyspark.sql import functions as F

from glowgrid.functions.registry import register_functions
from glowgrid.plans import archive, common, ingest, sensors, stored
from glowgrid.plans import sql as S
from glowgrid.sinks import files
from glowgrid.sources import messages as M

READINGS = S._MESSAGES + "SELECT msg_offset, dt, road_id, device_id, type_id, error_code"


def test_backfill_replaces_its_days_alone(spark, odd_dir):
    expected = duck(odd_dir).execute(READINGS + ", CASE WHEN dt BETWEEN '2026-03-10' AND '2026-03-12' THEN 2 ELSE 1 END FROM r").fetchall()
    assert diff(stored.detail_backfill(spark, odd_dir), expected) == ""


def test_compaction_between_batches_keeps_every_row_once(spark, odd_dir):
    expected = duck(odd_dir).execute(READINGS + " FROM r WHERE error_code <> 1").fetchall()
    assert diff(stored.detail_compaction(spark, odd_dir), expected) == ""


def test_typed_archive_is_written_whole(spark, odd_dir):
    assert diff(stored.typed_archive(spark, odd_dir), ingest.typed_archive(spark, odd_dir).collect()) == ""


def folders(spark, path):
    """The lowest folders of a table, with the number of data files in each."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return Counter(r.path.rpartition("/")[0] for r in found.select("path").collect())


def road_days(spark, roads):
    return spark.range(2 * roads).selectExpr("id AS msg_offset", "date_add(DATE'2026-03-01', int(id % 2)) AS dt", "int(id / 2) AS road_id", "string(id) AS lines")


def test_folders_of_a_table_by_day_and_road_do_not_grow_with_the_roads(spark):
    table = stored.new_table(spark, "roads", ["dt", "road_id"])
    rows = road_days(spark, 60).unionByName(spark.sql("SELECT 500L AS msg_offset, DATE'2026-03-01' AS dt, INT(NULL) AS road_id, 'x' AS lines"))
    table.append(rows)
    assert len(folders(spark, f"{table.root}/data")) <= 2 * stored.ROAD_BUCKETS + 1
    assert diff(table.read(), rows.collect()) == ""
    one = table.read(road_id=7)
    assert sorted(r.msg_offset for r in one.collect()) == [14, 15]


def test_archive_partitions_hold_fewer_files_after_compaction(spark, scratch_dir):
    rows = road_days(spark, 400)
    before = folders(spark, archive.write_loose(rows, f"{scratch_dir}/a"))
    after = folders(spark, files.compact(spark, f"{scratch_dir}/a", archive.ARCHIVE_PARTITIONS))
    assert len(before) == len(after) <= 2 * stored.ROAD_BUCKETS
    assert sum(after.values()) < sum(before.values())
    assert diff(files.read_current(spark, f"{scratch_dir}/a").select(*rows.columns), rows.collect()) == ""


def test_json_lines_are_written_as_text(spark, odd_dir, scratch_dir):
    stored.write_json_lines(spark, odd_dir, f"{scratch_dir}/lines")
    expected = [(r.json,) for r in ingest.readings_to_json(spark, odd_dir).collect()]
    assert diff(spark.read.text(f"{scratch_dir}/lines"), expected) == ""


def test_regional_report_counts_devices_once_per_place(spark, odd_dir):
    places = ["region_name", "province_name", "city_name", "road_name"]
    parts = []
    for k, level in enumerate(stored.LEVELS):
        names = ", ".join(c if i < k else f"NULL AS {c}" for i, c in enumerate(places))
        parts.append(f"SELECT dt, '{level}' AS level, {names}, count(*), count(*) FILTER (WHERE error_code = 1), count(DISTINCT device_id), "
                     f"count(DISTINCT device_id) FILTER (WHERE error_code = 1) FROM r JOIN geo ON geo.road_id = r.road_id GROUP BY ALL")
    expected = duck(odd_dir).execute(S._MESSAGES + S._GEOGRAPHY + " UNION ALL ".join(parts)).fetchall()
    assert diff(stored.regional_report_build(spark, odd_dir), expected) == ""


def test_nightly_runs_equal_the_history_of_all_nights(spark, odd_dir, scratch_dir):
    expected = stored.report_restatements(spark, odd_dir).where("run <= '2026-03-03'").collect()
    rows = common.readings(spark, odd_dir, ["msg_offset", "dt", "road_id", "error_code", "ts_s"], where=F.col("ts_s").between(0, 253402300799))
    rows = rows.withColumn("day", M.utc_date(F.timestamp_seconds("ts_s")))
    table, got = stored.PublishedTable(spark, f"{scratch_dir}/figures", ["day"]), []
    for k in (1, 2, 3):
        run = dt.date(2026, 3, k)
        got += [tuple(r) for r in stored.restate(table, rows.where(F.col("dt") == run), run).collect()]
        assert stored.restate(table, rows.where(F.col("dt") == run), run) is None
    assert sorted(got) == sorted(map(tuple, expected)) or diff(spark.createDataFrame(expected), got) == ""
    current = rows.where("dt <= '2026-03-03'").groupBy("road_id", "day").agg(F.count("*"), F.count_if(F.col("error_code") == 1))
    assert diff(table.read(), current.collect()) == ""


def test_sql_report_and_functions(spark, odd_dir):
    hashes = {r.sensor_id: r.hash for r in sensors.string_hash(spark, odd_dir).collect()}
    stats = {(r.sensor_id, r.window_end): r.avg_temp for r in sensors.tumbling_stats(spark, odd_dir).collect()}
    found = sensors.sql_sensor_report(spark, odd_dir).collect()
    assert len(found) == len(stats) > 0
    assert all(r.id_hash == hashes[r.sensor_id] and abs(r.avg_temp - stats[r.sensor_id, r.window_end]) < 1e-9 for r in found)
    register_functions(spark)
    row = spark.sql("SELECT id_hash('flink_1') AS a, id_hash('') AS b, json_strings('[1,\"x\",null]') AS c").first()
    assert tuple(row) == (-669325880, -10000, ["1", "x", None])
    words = spark.sql("SELECT s, w.word, w.length FROM VALUES ('a__bc_'), ('__') AS t(s), LATERAL split_words(s) AS w").collect()
    assert sorted(map(tuple, words)) == [("a__bc_", "", 0), ("a__bc_", "a", 1), ("a__bc_", "bc", 2)]
