"""Jobs on small tables written by the tests (search, forms, compaction, plan shape)."""

import datetime as dt

import pytest
from compare import diff
from pyspark.sql import functions as F

from glowgrid.operators.forms import add_roads, append_assignments
from glowgrid.plans import documents, reports
from glowgrid.sinks import files


@pytest.fixture()
def movie_dir(spark, scratch_dir):
    # Invented documents made up for the test: a re-indexed id, null score, padded title, lower-cased actor.
    t0, t1 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    rows = [
        (1, "Red Sea", 9.0, [(1, "Ann"), (2, "Bo")], t0),
        (1, "Blue Lake", 9.5, [(1, "Ann")], t1),
        (2, " red  NIGHT ", None, [(1, "Ann")], t0),
        (3, "Night Train", 7.0, [(2, "Bo"), (1, "ann")], t0),
        (4, "Sea Breeze", 8.0, [(1, "Ann"), (2, "Bo")], t0),
        (5, "Quiet", 5.0, None, t0),
    ]
    df = spark.createDataFrame(rows, "id long, name string, score float, actor_list array<struct<id:long,name:string>>, indexed_at timestamp")
    df.write.parquet(f"{scratch_dir}/movie_docs.parquet")
    return scratch_dir


def test_search_uses_latest_version_and_exact_actor(spark, movie_dir):
    got = documents.search_documents(spark, movie_dir, match="red sea night", actor="Ann")
    assert diff(got, [(1, 4, "Sea Breeze", 8.0), (2, 2, " red  NIGHT ", None)]) == ""
    default_actor = documents.search_documents(spark, movie_dir)
    assert [r["id"] for r in default_actor.collect()] == [4, 2]


def test_highlight_titles(spark, movie_dir):
    got = documents.highlight_titles(spark, movie_dir, match="red night")
    assert diff(got, [(2, " <em>red</em>  <em>NIGHT</em> "), (3, "<em>Night</em> Train")]) == ""


def test_add_roads_rejects_present_empty_and_unknown(spark):
    roads = spark.createDataFrame([(1, "Main", "A", 1)], "id long, name string, city_name string, province_id long")
    provinces = spark.createDataFrame([(1, "P1"), (2, "P2")], "id long, name string")
    cands = spark.createDataFrame([(1, "Main", "A", "P1"), (2, "Main", "A", "P2"), (3, "Side", "", "P1"),
                                   (4, "Side", "A", "Nowhere"), (5, "Main", "A", "P2")],
                                  "seq long, name string, city_name string, province string")
    got = add_roads(roads, provinces, cands)
    assert diff(got, [(1, "Main", "A", 1), (2, "Main", "A", 2)]) == ""


def test_append_assignments_defaults(spark):
    # Invented managers and submissions made up for the test (names, phones and e-mails are not real).
    mgr = spark.createDataFrame(
        [(7, "Ann", "F", 30, "1", "a@x", "c1", "Main", dt.datetime(2025, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59))],
        "id long, name string, sex string, age int, phone string, email string, card_id string, road_name string, "
        "start_time timestamp_ntz, end_time timestamp_ntz")
    subs = spark.createDataFrame([(1, "Bo", "M", None, "2", "b@x", "c2", "Main", None),
                                  (2, "Cy", "F", 41, "3", "c@x", "c3", "Side", "2026-04-01T09:30:00.5+08:00")],
                                 "seq long, name string, sex string, age int, phone string, email string, card_id string, "
                                 "road_name string, start string")
    got = append_assignments(mgr, subs, "2026-03-15 00:00:00").where("id > 7").select("id", "name", "age", "start_time")
    assert diff(got, [(8, "Bo", 0, dt.datetime(2026, 3, 15)), (9, "Cy", 41, dt.datetime(2026, 4, 1, 9, 30))]) == ""


def test_compaction_keeps_rows_and_reduces_files(spark, scratch_dir):
    df = spark.range(0, 2000).select(F.col("id").alias("msg_offset"), (F.col("id") % 3).alias("dt"),
                                     (F.col("id") % 5).alias("road_id"), F.col("id").cast("string").alias("lines"))
    root = f"{scratch_dir}/archive"
    first = files.write_version(df.repartition(40), root, ["dt", "road_id"])
    before = files.count_files(spark, first)
    second = files.compact(spark, root, ["dt", "road_id"])
    assert files.count_files(spark, second) < before
    assert diff(files.read_current(spark, root).select("msg_offset", "dt", "road_id", "lines"), df.collect()) == ""


def test_report_plans_push_filters_and_broadcast_dimensions(spark, sf_small):
    plan = reports.sensor_daily_avg(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "lamp_messages.parquet" in line][0]
    assert "EqualTo(topic,ods_lamp_log)" in scan and "kafka_partition" not in scan and "msg_key" not in scan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
