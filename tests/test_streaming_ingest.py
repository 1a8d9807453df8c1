"""The streaming ingest job: outputs equal the batch jobs, across a stop and restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from compare import diff

from glowgrid.plans import ingest, reports
from glowgrid.streaming.ingest import process_batch, read_output, start_ingest


def _split_log(odd_dir, folder):
    """Write the odd message log as two files, the second holding the later half by record time."""
    table = pq.read_table(f"{odd_dir}/lamp_messages.parquet")
    table = table.sort_by([("t", "ascending"), ("msg_offset", "ascending")])
    cut = table.num_rows // 2
    t_cut = table.column("t")[cut]
    first = table.filter(pc.less(table.column("t"), t_cut))
    second = table.filter(pc.greater_equal(table.column("t"), t_cut))
    os.makedirs(f"{folder}/log", exist_ok=True)
    pq.write_table(first, f"{folder}/log/part-0.parquet")
    return second


def test_restart_keeps_every_output_exact(spark, odd_dir, scratch_dir):
    second = _split_log(odd_dir, scratch_dir)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    start_ingest(spark, f"{scratch_dir}/log", out, ckpt, available_now=True).awaitTermination()
    pq.write_table(second, f"{scratch_dir}/log/part-1.parquet")
    start_ingest(spark, f"{scratch_dir}/log", out, ckpt, available_now=True).awaitTermination()

    archive = read_output(spark, out, "raw_archive").select("msg_offset", "dt", "road_id", "lines")
    assert diff(archive, ingest.raw_archive(spark, odd_dir).collect()) == ""
    snaps = read_output(spark, out, "dwd_device_count").select(
        "msg_offset", "normal_count", "abnormal_count", "device_total", "type_count")
    batch = reports.device_census_stream(spark, odd_dir).select(
        "msg_offset", "normal_count", "abnormal_count", "device_total", "type_count")
    assert diff(snaps, batch.collect()) == ""
    dirty = read_output(spark, out, "quarantine").select("msg_offset")
    expected = ingest.ingest_routes(spark, odd_dir).where("route = 'dirty'").select("msg_offset")
    assert diff(dirty, expected.collect()) == ""


def test_rerun_of_a_batch_adds_nothing(spark, sf_small, scratch_dir):
    out = f"{scratch_dir}/out"
    batch = spark.read.parquet(f"{sf_small}/lamp_messages.parquet")
    process_batch(batch, 0, out)
    process_batch(batch, 0, out)
    archive = read_output(spark, out, "raw_archive")
    assert archive.count() == ingest.raw_archive(spark, sf_small).count()
    assert read_output(spark, out, "dwd_device_count").count() == reports.device_census_stream(spark, sf_small).count()


def test_late_records_are_kept_once(spark, odd_dir, scratch_dir):
    """The newer half of two days' log comes first, the older half after a restart, then all of it again."""
    table = pq.read_table(f"{odd_dir}/lamp_messages.parquet").sort_by([("t", "ascending"), ("msg_offset", "ascending")])
    start = pc.min(table.column("t")).as_py()
    table = table.filter(pc.less(table.column("t"), pa.scalar(start + dt.timedelta(days=2), table.column("t").type)))
    pq.write_table(table, f"{scratch_dir}/lamp_messages.parquet")
    cut = table.num_rows // 2
    os.makedirs(f"{scratch_dir}/log")
    out = f"{scratch_dir}/out"
    for number, part in enumerate((table.slice(cut), table.slice(0, cut), table)):
        pq.write_table(part, f"{scratch_dir}/log/part-{number}.parquet")
        start_ingest(spark, f"{scratch_dir}/log", out, f"{scratch_dir}/ckpt", available_now=True).awaitTermination()

    archive = read_output(spark, out, "raw_archive").select("msg_offset", "dt", "road_id", "lines")
    assert diff(archive, ingest.raw_archive(spark, scratch_dir).collect()) == ""
    routes = ingest.ingest_routes(spark, scratch_dir)
    dirty = read_output(spark, out, "quarantine").select("msg_offset")
    assert diff(dirty, routes.where("route = 'dirty'").select("msg_offset").collect()) == ""
    counted = read_output(spark, out, "dwd_device_count").select("msg_offset")
    assert diff(counted, routes.where("route != 'dirty'").select("msg_offset").collect()) == ""
