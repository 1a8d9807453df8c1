"""The dead-band alert stream keeps its state across a restart and equals the batch job."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from compare import diff

from glowgrid.plans import sensors
from glowgrid.streaming.alerts import start_deadband_alerts


def test_alerts_survive_restart(spark, odd_dir, scratch_dir):
    table = pq.read_table(f"{odd_dir}/sensor_lines.parquet").sort_by([("t", "ascending"), ("line_no", "ascending")])
    t_cut = table.column("t")[table.num_rows // 2]
    os.makedirs(f"{scratch_dir}/lines")
    pq.write_table(table.filter(pc.less(table.column("t"), t_cut)), f"{scratch_dir}/lines/part-0.parquet")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for q in start_deadband_alerts(spark, f"{scratch_dir}/lines", out, ckpt, available_now=True):
        q.awaitTermination()
    pq.write_table(table.filter(pc.greater_equal(table.column("t"), t_cut)), f"{scratch_dir}/lines/part-1.parquet")
    for q in start_deadband_alerts(spark, f"{scratch_dir}/lines", out, ckpt, available_now=True):
        q.awaitTermination()
    got = spark.read.parquet(f"{out}/alerts").dropDuplicates(["line_no"])
    assert spark.read.parquet(f"{out}/alerts").count() == got.count()
    assert diff(got.select("line_no", "sensor_id", "baseline", "current"),
                sensors.deadband_alert(spark, odd_dir).collect()) == ""
    dirty = spark.read.parquet(f"{out}/dirty").select("line_no").distinct().count()
    assert dirty == sensors.sensor_parse(spark, odd_dir).where("dirty").count()
