"""Plain-Python models of the jobs, written independently of the Spark plans."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
UTC = dt.timezone.utc


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def once(rows: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and INT.fullmatch(v):
        return int(v)
    return None


def naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def messages(base: str) -> list[dict]:
    """Device records once per offset with a parsed payload (``obj`` is None unless a JSON object)."""
    out = []
    for r in once([r for r in load(base, "lamp_messages") if r["topic"] == "ods_lamp_log"], "msg_offset"):
        obj = None
        if r["v"] is not None:
            try:
                o = json.loads(r["v"])
                obj = o if isinstance(o, dict) else None
            except ValueError:
                obj = None
        r = dict(r, obj=obj, t=naive(r["t"]))
        r["dt"] = r["t"].date()
        out.append(r)
    return out


def readings(base: str) -> list[dict]:
    out = []
    for r in messages(base):
        o = r["obj"]
        if o is None or o.get("device_id") is None:
            continue
        road, typ, code = as_int(o.get("road_id")), as_int(o.get("type_id")), as_int(o.get("error_code"))
        if None in (road, typ, code):
            continue
        out.append(dict(r, device_id=o["device_id"], road_id=road, type_id=typ, error_code=code))
    return out


def census_stream(rows: list[dict]) -> dict[int, tuple]:
    """Sets N, E, T per road and day, processed in (t, offset) order."""
    state = defaultdict(lambda: (set(), set(), set()))
    out = {}
    for r in sorted(rows, key=lambda r: (r["t"], r["msg_offset"])):
        n, e, types = state[(r["road_id"], r["dt"])]
        d = r["device_id"]
        added = 0
        if r["error_code"] == 1:
            e.add(d)
        else:
            e.discard(d)
            added = int(d not in n)
            n.add(d)
        new_type = int(r["type_id"] not in types)
        types.add(r["type_id"])
        out[r["msg_offset"]] = (len(n), len(e), len(n | e) - len(n & e), len(n | e), len(types), added, new_type)
    return out


def sensor_readings(base: str) -> list[dict]:
    out = []
    for r in once(load(base, "sensor_lines"), "line_no"):
        parts = r["value"].split(" ") if r["value"] is not None else []
        if len(parts) != 3 or not parts[0] or not DEC.fullmatch(parts[1]) or not INT.fullmatch(parts[2]):
            continue
        out.append({"line_no": r["line_no"], "sensor_id": parts[0], "temperature": float(parts[1]),
                    "event_ms": int(parts[2]), "t": naive(r["t"])})
    return out


def by_key(rows, key, order):
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    for k in groups:
        groups[k].sort(key=lambda r: tuple(r[o] for o in order))
    return groups


def deadband(rows, key, order, threshold):
    out = []
    for k, rs in by_key(rows, key, order).items():
        base = 0.0
        for r in rs:
            hit = abs(r["temperature"] - base) >= threshold
            out.append((r, base, hit))
            if hit:
                base = r["temperature"]
    return out


def rising(rows, interval_ms=10_000):
    out = []
    for k, rs in by_key(rows, "sensor_id", ["event_ms", "line_no"]).items():
        last, armed = 0.0, None
        for r in rs:
            e, x = r["event_ms"], r["temperature"]
            if armed is not None and armed + interval_ms < e:
                out.append((k, armed))
                armed = None
            if x > last and armed is None:
                armed = e
            elif x < last:
                armed = None
            last = x
        if armed is not None:
            out.append((k, armed))
    return out


def sessions(rows, gap_ms=14_000):
    out = []
    for k, rs in by_key(rows, "sensor_id", ["event_ms", "line_no"]).items():
        cur = []
        for r in rs:
            if cur and r["event_ms"] - cur[-1]["event_ms"] > gap_ms:
                out.append((k, cur[0]["event_ms"], cur[-1]["event_ms"] + gap_ms, len(cur), min(c["temperature"] for c in cur)))
                cur = []
            cur.append(r)
        if cur:
            out.append((k, cur[0]["event_ms"], cur[-1]["event_ms"] + gap_ms, len(cur), min(c["temperature"] for c in cur)))
    return out


def sensor_names(base: str) -> list[dict]:
    out = []
    for r in once(load(base, "sensor_names"), "line_no"):
        v = r["value"]
        if v is None or "," not in v:
            continue
        sid, name = v.split(",", 1)
        if name:
            out.append({"line_no": r["line_no"], "sensor_id": sid, "name": name, "t": naive(r["t"])})
    return out
