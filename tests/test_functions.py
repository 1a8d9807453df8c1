"""Column functions and operators on small rows built by the tests, including odd rows."""

import datetime as dt

from compare import diff
from pyspark.sql import functions as F

from glowgrid.functions.hashing import double_bits, double_hash_code, scaled_hash, string_hash_code
from glowgrid.functions.json import json_object
from glowgrid.functions.text import highlight, split_dropping_trailing, utf16_length
from glowgrid.operators import jsonwalk as J
from glowgrid.operators.ordered import Running, ordered_scan
from glowgrid.plans import ingest


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def wrap(x: int) -> int:
    x &= 0xFFFFFFFF
    return x - (1 << 32) if x >= (1 << 31) else x


def test_string_hash_matches_the_jvm(spark):
    ids = ["flink_1", "sensor_0", "", "传感器_7", "a\U0001F600b"]
    df = spark.createDataFrame([(i,) for i in ids], "s string")
    got = df.select("s", scaled_hash(string_hash_code(F.col("s"))).alias("h"))
    assert diff(got, [(i, wrap(java_hash(i) * 12 - 10000)) for i in ids]) == ""
    assert got.where("s = 'flink_1'").first()["h"] == -669325880


def test_double_hash_keeps_signed_zero_apart(spark):
    import struct
    vals = [0.0, -0.0, 21.5, -3.25, 1e300]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select(double_hash_code(double_bits(F.col("x"))).alias("h")).collect()

    def jvm(v):
        bits = struct.unpack(">q", struct.pack(">d", v))[0] & 0xFFFFFFFFFFFFFFFF
        return wrap((bits >> 32) ^ (bits & 0xFFFFFFFF))

    assert [r["h"] for r in got] == [jvm(v) for v in vals]
    assert got[0]["h"] != got[1]["h"]


def test_split_words_like_the_jvm(spark):
    df = spark.createDataFrame([("a__bc_",), ("___",), ("x",), ("é_\U0001F600",)], "s string")
    got = df.select("s", F.posexplode(split_dropping_trailing(F.col("s"), "_"))).select(
        "s", "pos", "col", utf16_length(F.col("col")))
    assert diff(got, [("a__bc_", 0, "a", 1), ("a__bc_", 1, "", 0), ("a__bc_", 2, "bc", 2), ("x", 0, "x", 1),
                      ("é_\U0001F600", 0, "é", 1), ("é_\U0001F600", 1, "\U0001F600", 2)]) == ""


def test_highlight_keeps_case_and_spacing(spark):
    df = spark.createDataFrame([("  Red Sea  night-x RED",)], "s string")
    out = df.select(highlight(F.col("s"), ["red", "sea", "night"])).first()[0]
    assert out == "  <em>Red</em> <em>Sea</em>  night-x <em>RED</em>"


def test_flatten_example_and_repeated_keys():
    doc = J.loads('{"a":{"b":1},"t":["x",2,{"k":"v"}],"r":{"k":"1","k":"2"},"n":null,"f":2.50}')
    flat = J.flatten(doc)
    assert flat["a_b"] == "1" and flat["t"] == '["x","2"]' and flat["t_k"] == "v"
    assert flat["r_k"] == "2" and flat["n"] is None and flat["f"] == "2.50"


def test_schema_paths_count_every_occurrence(spark):
    # Invented payloads made up for the test, with a repeated key and mixed arrays.
    rows = [('{"a":1,"v":{"k":"x","k":2.5},"t":[1,"s",{"q":true}]}',), ('{"a":"1","t":[]}',), ('[1]',)]
    df = spark.createDataFrame(rows, "v string")
    occ = J.path_occurrences(df).groupBy("path", "kind").count()
    expected = [("a", "integer", 1), ("a", "string", 1), ("v", "object", 1), ("v.k", "string", 1),
                ("v.k", "number", 1), ("t", "array", 2), ("t[]", "integer", 1), ("t[]", "string", 1),
                ("t[]", "object", 1), ("t[].q", "boolean", 1)]
    assert diff(occ, expected) == ""


def test_ordered_scan_with_a_hot_key_equals_plain_running_values(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 5)}"
        value = None if rnd.random() < 0.05 else rnd.randint(-50, 50)
        rows.append((key, rnd.randint(0, 400), i, value))
    df = spark.createDataFrame(rows, "k string, ts long, seq long, v long")
    got = ordered_scan(df, ["k"], ["ts", "seq"], F.floor(F.col("ts") / 37), [
        Running("s", "sum", F.col("v")), Running("c", "count", F.col("v")), Running("mn", "min", F.col("v")),
        Running("p", "prev", F.col("v")), Running("f", "first", F.col("v")),
        Running("ln", "last_nonnull", F.col("v"), inclusive=False),
        Running("neg", "any", F.col("v") < 0, inclusive=False)]).select("seq", "s", "c", "mn", "p", "f", "ln", "neg")
    expected = []
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        seen = []
        for r in rs:
            vals = [x[3] for x in seen + [r] if x[3] is not None]
            before = [x[3] for x in seen if x[3] is not None]
            expected.append((r[2], sum(vals) if vals else None, len(vals), min(vals) if vals else None,
                             seen[-1][3] if seen else None, (seen + [r])[0][3], before[-1] if before else None,
                             any(x < 0 for x in before)))
            seen.append(r)
    assert diff(got, expected) == ""


def test_range_scan_shares_results_for_equal_times(spark):
    rows = [("a", 10, 1, 1.0), ("a", 10, 2, 3.0), ("a", 25, 3, 5.0), ("a", 70, 4, 7.0), ("b", 10, 5, 2.0)]
    df = spark.createDataFrame(rows, "k string, ms long, seq long, v double")
    got = ordered_scan(df, ["k"], ["ms", "seq"], F.floor(F.col("ms") / 20), [
        Running("c", "count", F.col("v")), Running("s", "sum", F.col("v"))], range_order="ms").select("seq", "c", "s")
    assert diff(got, [(1, 2, 4.0), (2, 2, 4.0), (3, 3, 9.0), (4, 4, 16.0), (5, 1, 2.0)]) == ""


def test_parse_form_time(spark):
    from glowgrid.operators.forms import parse_form_time
    df = spark.createDataFrame([("2026-03-15T08:00:00.123+08:00",), ("2026-03-15 08:00:00Z",), ("junk",)], "s string")
    got = [r[0] for r in df.select(parse_form_time(F.col("s"))).collect()]
    assert got == [dt.datetime(2026, 3, 15, 8, 0), dt.datetime(2026, 3, 15, 8, 0), None]


def test_only_a_single_json_object_is_parsed(spark):
    # made-up payloads
    texts = ['{"a": "x"}', ' {"a": "x", "a": "y"} ', '{}', '{"a": "x"} trailing', '{"a": "x"}{"a": "y"}', '{"a": NaN}', '{"a": "x"', '[{"a": "x"}]',
             '"x"', "null", "", None, '{"a": "x"}, {"a": "y"}']
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, v string")
    parsed = rows.select("n", json_object(F.col("v"), "a string").isNotNull().alias("ok")).collect()
    assert sorted(r.n for r in parsed if r.ok) == [0, 1, 2]


def test_text_behind_an_object_makes_it_dirty(spark):
    good = ['{"a":"1"}', ' {"a":{"b":[1,2]}} ', '{"a":"}]"}', "{}"]
    bad = ['{"a":1}]', '{"a":1}] text', '{"a":1}],[', '{"a":1}],[{"a":1}', '{"a":1},{"_end":"x"}', '{"a":1}{"a":1}', "[]", "1", "", None, '{"a":NaN}']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "n int, v string")
    found = {r.n for r in rows.where(json_object(F.col("v"), "a string").isNotNull()).collect()}
    assert found == set(range(len(good)))


def test_numbers_stay_as_written(spark, scratch_dir):
    """Made-up messages whose numbers a parser would write in another way."""
    import datetime

    base = '"device_id":"d","road_id":3,"type_id":"1","error_code":0,"timestamp":1772323200'
    payloads = [
        '{%s,"longitude":2.50,"reason":"1.50, 2.50 \\\\"3.0\\\\"","values":{"temperature":21.50,"power":"2.50"},"test":[1e2,2,"3.0",null,true,{"a":1.0}],"x":3.0}' % base,
        '{%s,"longitude":"2.50","values":null,"test":[],"x":1e2}' % base, '{%s,"x":"3.0"}' % base, '{%s,"x":-0}' % base,
        '{%s,"x":{"b":1.50,"b":"t\\\\n","c":[true,null]}}' % base, '{%s,"x":null}' % base, "{%s}" % base, '{%s,"x":false}' % base, '{"x":1.0}]']
    at = datetime.datetime(2026, 3, 1)
    rows = [(i, "ods_lamp_log", 0, "d", v.replace("\\\\", "\\"), at) for i, v in enumerate(payloads)]
    spark.createDataFrame(rows, "msg_offset long, topic string, kafka_partition int, msg_key string, v string, t timestamp").write.parquet(
        f"{scratch_dir}/lamp_messages.parquet")
    fields = {r.msg_offset: (r.value, r.kind) for r in ingest.dynamic_field(spark, scratch_dir, "x").collect()}
    assert fields == {0: ("3.0", "number"), 1: ("1e2", "number"), 2: ("3.0", "string"), 3: ("-0", "integer"),
                      4: ('{"b":1.50,"b":"t\\n","c":[true,null]}', "object"), 5: (None, "null"), 6: (None, None), 7: ("false", "boolean")}
    tests = {r.msg_offset: r.test for r in ingest.json_array_test(spark, scratch_dir).collect()}
    assert tests[0] == ["1e2", "2", "3.0", None, "true", '{"a":1.0}'] and tests[1] == [] and tests[2] is None
    detail = {r.msg_offset: r for r in ingest.detail_flatten(spark, scratch_dir).collect()}
    assert (detail[0].longitude, detail[0].temperature, detail[0].power, detail[0].reason) == ("2.50", "21.50", "2.50", '1.50, 2.50 "3.0"')
    typed = {r.msg_offset: r for r in ingest.typed_archive(spark, scratch_dir).collect()}
    assert typed[0]["values"] == '{"temperature":21.50,"power":"2.50"}' and typed[0].longitude == typed[1].longitude == "2.50"
    assert len(detail) == 8
