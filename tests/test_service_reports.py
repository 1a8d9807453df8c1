"""Each service report equals the SQL statement that states its result; gaps of roads equal a plain sweep."""

import datetime as dt

import pytest
from compare import diff, duck
from pyspark.sql import functions as F

from glowgrid.plans import service
from glowgrid.plans import service_sql as S


def test_roads_without_manager(spark, odd_dir):
    """Every second hour of every road: in a gap exactly if no manager covers it."""
    con = duck(odd_dir)
    held = con.execute(S._VERSIONS + "SELECT road_name, valid_from, valid_to, start_time, end_time FROM ver").fetchall()
    gaps = service.unattended_roads(spark, odd_dir).collect()
    roads = con.execute("SELECT id, name FROM base_road").fetchall()
    start, end = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)
    for road, name in roads:
        spans = [(max(a.replace(tzinfo=None), c), min(b.replace(tzinfo=None) if b else d, d)) for n, a, b, c, d in held if n == name]
        own = [(g.gap_start, g.gap_end) for g in gaps if g.road_id == road]
        for k in range(0, 31 * 24, 2):
            at = start + dt.timedelta(hours=k, minutes=13)
            assert any(a <= at < b for a, b in spans) != any(a <= at < b for a, b in own)
        assert all(start <= a < b <= end for a, b in own)
    faults = con.execute(S.OUTAGES.split(", s AS (")[0] + "SELECT road_id, t FROM r WHERE error_code = 1").fetchall()
    counted = [(g.road_id, g.gap_start, sum(r == g.road_id and g.gap_start <= t.replace(tzinfo=None) < g.gap_end for r, t in faults)) for g in gaps]
    assert sorted(counted) == sorted((g.road_id, g.gap_start, g.faults) for g in gaps)


def test_a_reader_sees_faults_that_live(spark):
    rows = spark.createDataFrame([(1, 0, 300), (2, 100, 101), (3, 200, 500)], "n int, a long, b long").select(
        "n", F.timestamp_seconds("a").alias("t"), F.timestamp_seconds("b").alias("expires_at"))
    for at, expected in ((0, {1}), (100, {1, 2}), (101, {1}), (299, {1, 3}), (300, {3}), (500, set())):
        assert {r.n for r in service.faults_at(rows, F.timestamp_seconds(F.lit(at))).collect()} == expected
