"""Jobs over the message log drop rows and parses early."""

import pytest

from glowgrid.operators.census import census_per_message
from glowgrid.plans import common, devices, ingest, reports, service
from glowgrid.sources import messages as M


@pytest.fixture()
def small_log(spark, scratch_dir):
    """Messages made up for these tests, with one road."""
    values = '"values":{"voltage":"%s","humidity":%s}'
    rows = [(k, f'{{"device_id":"a","road_id":1,"type_id":1,"error_code":{k % 2},' + values % v + "}") for k, v in enumerate([("1.5", "7"), ("N/A", "8"), ("2.5", "null")])]
    rows.append((3, '{"road_id":1, 2 :3.5}'))
    tables = {
        "lamp_messages": spark.createDataFrame(rows, "msg_offset long, v string").selectExpr("*", "'ods_lamp_log' AS topic", "timestamp_seconds(1772400000 + msg_offset) AS t"),
        "base_road": spark.sql("SELECT 1L AS id, 'r' AS name, 'c' AS city_name, 1L AS province_id"),
        "base_province": spark.sql("SELECT 1L AS id, 'p' AS name, '1' AS area_code, 'p' AS iso_code, '1' AS region_id"),
        "base_region": spark.sql("SELECT 1L AS id, 'g' AS region_name"),
        "base_device_type": spark.sql("SELECT 1L AS id, 't' AS name"),
        "base_management": spark.sql("SELECT 1L AS id, 'm' AS name, 'r' AS road_name, TIMESTAMP_NTZ'2026-01-01' AS start_time, TIMESTAMP_NTZ'2027-01-01' AS end_time"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_member_is_found_with_one_parse(spark, small_log):
    found = ingest.dynamic_field(spark, small_log)
    assert plan(found).count("from_json") == 1
    assert sorted(map(tuple, found.collect())) == [(k, "1", "integer") for k in range(3)]


def test_faults_are_picked_before_copies_are_removed(spark, small_log):
    found = reports.error_wide(spark, small_log)
    assert "= 1)" in plan(found).split("Aggregate [msg_offset")[1]
    assert [(r.msg_offset, r.voltage, r.humidity) for r in found.collect()] == [(1, None, 8.0)]


def test_latest_fields_aggregate_one_row_a_reading(spark, small_log):
    found = devices.device_field_latest(spark, small_log)
    assert plan(found).index("Generate inline") < plan(found).index("Aggregate")
    assert sorted(map(tuple, found.collect())) == [("a", "humidity", 8.0, 1), ("a", "voltage", 2.5, 2)]


def test_only_the_members_that_a_job_needs_are_read(spark, small_log):
    found = common.payloads_with(spark, small_log, ["device_id", "road_id"], ["msg_offset", "device_id", "road_id"])
    assert "StructField(device_id" in plan(found) and "StructField(reason" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [(k, "a", 1) for k in range(3)]


def test_lean_parsing_gives_what_full_parsing_gives(spark):
    # payloads made up for this test: numbers that a parser rewrites, nested ids, text behind the object
    ids = ["1.50", "1e2", "-0", "0", "12", '"x"', '"1.50"', '{"a":1.50}', "[-0]", "1e999", "true", "null"]
    payloads = [f'{{"device_id":{i},"road_id":{r},"type_id":"3","error_code":1,"timestamp":7,"values":{{"voltage":{i}}}}}'
                for i in ids for r in ("1", "1.0", "-0", '"4"', '" 4"')] + ["{}", "null", "[1]", '{"road_id":1} x', '{"road_id":1', None]
    rows = spark.createDataFrame(list(enumerate(payloads)), "msg_offset long, v string").selectExpr("*", "timestamp_seconds(0) AS t")
    names = ["msg_offset", "dt", "is_object", "device_id", "road_id", "type_id", "error_code", "ts_s", "voltage"]
    lean, full = [sorted(map(str, M.measure_values(df).select(names).collect()))
                  for df in (M.typed_records(rows, list(M.TYPED_COLUMNS)), M.parse_payload(rows))]
    assert lean == full


def test_the_quality_report_parses_the_log_once(spark, small_log):
    found = service.data_quality_daily(spark, small_log)
    failed = {r.check: r.failed for r in found.collect()}
    assert (failed["payload"], failed["measures"], failed["repeated"]) == (1, 3, 0)
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_the_census_keeps_no_summaries_of_single_devices(spark, small_log):
    readings = common.readings(spark, small_log, once=False)
    found = census_per_message(readings)
    assert not [x for x in plan(found).splitlines() if "Aggregate [" in x and "device_id" in x]
    assert [(r.normal_count, r.abnormal_count, r.new_device, r.new_type) for r in found.orderBy("msg_offset").collect()] == [
        (1, 0, 1, 1), (1, 1, 0, 0), (1, 0, 0, 0)]
