"""Jobs without a SQL statement, checked against plain-Python models on the odd tables."""

import datetime as dt
from collections import defaultdict

import models as M
import pytest
from compare import diff

from glowgrid.plans import devices, ingest, reports, sensors

EPOCH = dt.datetime(1970, 1, 1)


def ms_time(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


@pytest.fixture(scope="module")
def odd_readings(odd_dir):
    return M.readings(odd_dir)


@pytest.fixture(scope="module")
def odd_sensors(odd_dir):
    return M.sensor_readings(odd_dir)


def test_census_after_every_reading(spark, odd_dir, odd_readings):
    model = M.census_stream(odd_readings)
    expected = [(off, *vals) for off, vals in model.items()]
    got = reports.device_census_stream(spark, odd_dir).select(
        "msg_offset", "normal_count", "abnormal_count", "device_total", "device_distinct", "type_count",
        "new_device", "new_type")
    assert diff(got, expected) == ""


def test_census_with_small_buckets_matches(spark, odd_dir, odd_readings):
    model = M.census_stream(odd_readings)
    expected = [(off, v[0], v[1]) for off, v in model.items()]
    got = reports.device_census_stream(spark, odd_dir, bucket_seconds=7).select(
        "msg_offset", "normal_count", "abnormal_count")
    assert diff(got, expected) == ""


def test_daily_census_equals_last_snapshot(spark, odd_dir, odd_readings):
    model = M.census_stream(odd_readings)
    last = {}
    for r in sorted(odd_readings, key=lambda r: (r["t"], r["msg_offset"])):
        last[(r["road_id"], r["dt"])] = model[r["msg_offset"]]
    expected = [(k[0], k[1], v[0], v[1], v[2], v[3], v[4]) for k, v in last.items()]
    got = reports.device_census_daily(spark, odd_dir).select(
        "road_id", "dt", "normal_count", "abnormal_count", "device_total", "device_distinct", "type_count")
    assert diff(got, expected) == ""


def test_daily_counts_of_a_city_and_a_province(spark, odd_dir, odd_readings):
    roads, provinces, regions = (M.load(odd_dir, f"base_{name}") for name in ("road", "province", "region"))
    places = [(r["id"], r["city_name"], p["name"]) for r in roads for p in provinces for g in regions
              if r["province_id"] is not None and r["province_id"] == p["id"] and M.as_int(p["region_id"]) == g["id"]]
    model, last = M.census_stream(odd_readings), {}
    for r in sorted(odd_readings, key=lambda r: (r["t"], r["msg_offset"])):
        last[(r["road_id"], r["dt"])] = model[r["msg_offset"]]
    sums = defaultdict(lambda: [0.0] * 6)
    for (road, day), (normal, abnormal, total, _, types, *_) in last.items():
        for _, city, province in (p for p in places if p[0] == road):
            own = sums[province, city, day]
            own[:] = [a + b for a, b in zip(own, (normal, types, normal, abnormal, total, types))]
    for report, column, name in ((reports.city_daily_counts, 1, places[0][1]), (reports.province_daily_counts, 0, places[0][2])):
        expected = [(*key, *own) for key, own in sums.items() if key[column] == name]
        assert expected and diff(report(spark, odd_dir, name), expected) == ""


def test_deadband_alert_and_trace(spark, odd_dir, odd_sensors):
    model = M.deadband(odd_sensors, "sensor_id", ["t", "line_no"], 1.0)
    alerts = [(r["line_no"], r["sensor_id"], b, r["temperature"]) for r, b, hit in model if hit]
    trace = [(r["line_no"], r["sensor_id"], b, r["temperature"]) for r, b, hit in model]
    assert diff(sensors.deadband_alert(spark, odd_dir), alerts) == ""
    assert diff(sensors.deadband_trace(spark, odd_dir), trace) == ""


def test_type_deadband_alerts(spark, odd_dir):
    rows = []
    for r in M.messages(odd_dir):
        o = r["obj"]
        if o is None or o.get("device_id") is None or M.as_int(o.get("type_id")) is None:
            continue
        vals = o.get("values") if isinstance(o.get("values"), dict) else {}
        temp = vals.get("temperature")
        text = temp if isinstance(temp, str) else (repr(temp) if isinstance(temp, (int, float)) and not isinstance(temp, bool) else None)
        if text is None or not M.DEC.fullmatch(text):
            continue
        rows.append(dict(r, type_id=M.as_int(o["type_id"]), device_id=o["device_id"], temperature=float(text)))
    model = M.deadband(rows, "type_id", ["t", "msg_offset"], 10.0)
    expected = [(r["msg_offset"], r["type_id"], r["device_id"], b, r["temperature"]) for r, b, hit in model if hit]
    assert diff(devices.type_deadband_alerts(spark, odd_dir), expected) == ""


def test_rising_alert(spark, odd_dir, odd_sensors):
    expected = [(k, ms_time(a), ms_time(a + 10_000)) for k, a in M.rising(odd_sensors)]
    assert diff(sensors.rising_alert(spark, odd_dir), expected) == ""


def test_session_min(spark, odd_dir, odd_sensors):
    expected = [(k, ms_time(s), ms_time(e), n, m) for k, s, e, n, m in M.sessions(odd_sensors)]
    assert diff(sensors.session_min(spark, odd_dir), expected) == ""


def test_sliding_min(spark, odd_dir, odd_sensors):
    acc = {}
    for r in odd_sensors:
        e = r["event_ms"]
        s = (e // 5000) * 5000
        while s > e - 14_000:
            key = (r["sensor_id"], s)
            acc[key] = min(acc.get(key, float("inf")), r["temperature"])
            s -= 5000
    expected = [(k, ms_time(s), ms_time(s + 14_000), m) for (k, s), m in acc.items()]
    assert diff(sensors.sliding_min(spark, odd_dir), expected) == ""


def test_tumbling_min(spark, odd_dir, odd_sensors):
    groups = defaultdict(list)
    for r in odd_sensors:
        groups[(r["sensor_id"], r["event_ms"] // 15000)].append(r)
    expected = []
    for (k, w), rs in groups.items():
        last = max(rs, key=lambda r: (r["t"], r["line_no"]))
        expected.append((k, ms_time(w * 15000), ms_time(w * 15000 + 15000), min(r["temperature"] for r in rs),
                         ms_time(last["event_ms"])))
    assert diff(sensors.tumbling_min(spark, odd_dir), expected) == ""


def test_trailing_range(spark, odd_dir, odd_sensors):
    per = defaultdict(list)
    for r in odd_sensors:
        per[r["sensor_id"]].append(r)
    expected = []
    for r in odd_sensors:
        frame = [x["temperature"] for x in per[r["sensor_id"]] if r["event_ms"] - 60_000 <= x["event_ms"] <= r["event_ms"]]
        expected.append((r["line_no"], r["sensor_id"], len(frame), sum(frame) / len(frame), max(frame)))
    assert diff(sensors.trailing_range(spark, odd_dir), expected) == ""


def test_top_k_per_key(spark, odd_dir, odd_sensors):
    per = defaultdict(list)
    for r in odd_sensors:
        per[r["sensor_id"]].append(r["temperature"])
    expected = [(k, i + 1, v) for k, vs in per.items() for i, v in enumerate(sorted(vs, reverse=True)[:2])]
    assert diff(sensors.top_k_per_key(spark, odd_dir), expected) == ""


def test_interval_join(spark, odd_dir, odd_sensors):
    names = M.sensor_names(odd_dir)
    expected = []
    for r in odd_sensors:
        e = ms_time(r["event_ms"])
        for n in names:
            if n["sensor_id"] == r["sensor_id"] and e - dt.timedelta(seconds=2) <= n["t"] <= e + dt.timedelta(seconds=1):
                expected.append((r["line_no"], n["line_no"], r["sensor_id"], n["name"]))
    assert diff(sensors.interval_join(spark, odd_dir), expected) == ""


def test_lookup_join(spark, odd_dir, odd_sensors):
    names = M.sensor_names(odd_dir)
    expected = []
    for r in odd_sensors:
        known = [n for n in names if n["sensor_id"] == r["sensor_id"] and n["t"] <= r["t"]]
        best = max(known, key=lambda n: (n["t"], n["line_no"]))["name"] if known else None
        expected.append((r["line_no"], r["sensor_id"], best))
    assert diff(sensors.lookup_join(spark, odd_dir), expected) == ""


def test_late_split(spark, odd_dir, odd_sensors):
    expected, top = [], None
    for r in sorted(odd_sensors, key=lambda r: (r["t"], r["line_no"])):
        wm = None if top is None else top - 5
        end = (r["event_ms"] // 15000 + 1) * 15000
        status = "on_time" if wm is None or wm < end else ("late_update" if wm < end + 1000 else "too_late")
        expected.append((r["line_no"], r["sensor_id"], ms_time(r["event_ms"]), ms_time(end), status))
        top = r["event_ms"] if top is None else max(top, r["event_ms"])
    assert diff(sensors.late_split(spark, odd_dir), expected) == ""


def test_suppress_faults(spark, odd_dir):
    rows = []
    for r in M.messages(odd_dir):
        o = r["obj"]
        if o is None or o.get("device_id") is None:
            continue
        typ, code = M.as_int(o.get("type_id")), M.as_int(o.get("error_code"))
        if typ is None or code is None:
            continue
        rows.append((r["t"], r["msg_offset"], typ, o["device_id"], code))
    faulted, expected = set(), []
    for t, off, typ, dev, code in sorted(rows):
        if code != 1:
            expected.append((off, typ, dev, typ in faulted))
        else:
            faulted.add(typ)
    assert diff(devices.suppress_faults(spark, odd_dir), expected) == ""


def test_fault_followups(spark, odd_dir):
    rows = []
    for r in M.messages(odd_dir):
        o = r["obj"]
        if o is None or o.get("device_id") is None or M.as_int(o.get("error_code")) is None:
            continue
        rows.append((r["msg_offset"], o["device_id"], r["t"], M.as_int(o["error_code"])))
    per = defaultdict(list)
    for row in rows:
        per[row[1]].append(row)
    expected = []
    for off, dev, t, code in rows:
        if code != 1:
            continue
        hits = [x for x in per[dev] if x[0] != off and t <= x[2] <= t + dt.timedelta(seconds=5)]
        expected += [(off, dev, t, x[0], x[2], x[3]) for x in hits] or [(off, dev, t, None, None, None)]
    assert diff(devices.fault_followups(spark, odd_dir), expected) == ""


def test_detail_flatten(spark, odd_dir, odd_readings):
    def text(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return None
        return v if isinstance(v, str) else repr(v)

    fields = ["voltage", "temperature", "humidity", "lighting", "PM2_5", "CO_2", "info", "direct", "power"]
    expected = []
    for r in odd_readings:
        o = r["obj"]
        vals = o.get("values") if isinstance(o.get("values"), dict) else {}
        expected.append((r["msg_offset"], o.get("reason"), r["device_id"], r["road_id"], M.as_int(o.get("timestamp")),
                         *[text(vals.get(f)) for f in fields]))
    got = ingest.detail_flatten(spark, odd_dir).select(
        "msg_offset", "reason", "device_id", "road_id", "timestamp", *fields)
    assert diff(got, expected) == ""
