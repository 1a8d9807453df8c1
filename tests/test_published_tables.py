"""Stored tables that follow a stream: stops, restarts and replays leave them as one pass over the log would."""

import pyarrow.parquet as pq
from compare import diff
from pyspark.sql import functions as F

from glowgrid.plans import devices
from glowgrid.plans.common import dims
from glowgrid.sinks.published import Conflict, PublishedTable
from glowgrid.sources import messages as M
from glowgrid.streaming import tables


def cut(base_dir, name, scratch_dir, parts):
    """The log as files, to be put under ``scratch_dir`` one by one."""
    rows = pq.read_table(f"{base_dir}/{name}.parquet")
    size = len(rows) // parts + 1
    return [rows.slice(k * size, size) for k in range(parts)]


def test_status_and_outbox_survive_stops_and_replays(spark, odd_dir, scratch_dir):
    status = PublishedTable(spark, f"{scratch_dir}/status", ["bucket"])
    outbox = PublishedTable(spark, f"{scratch_dir}/outbox", ["dt"])
    d = dims(spark, odd_dir)
    parts = cut(odd_dir, "lamp_messages", scratch_dir, 2)
    (spark.sparkContext._jvm.java.io.File(f"{scratch_dir}/log")).mkdirs()

    def each(batch, number):
        tables.update_status(status, batch, number)
        tables.notify_faults(outbox, batch, d["base_road"], d["base_management"], number)

    for number, part in enumerate([parts[1], parts[0], parts[1]]):  # the newer half first, and once more at the end
        pq.write_table(part, f"{scratch_dir}/log/part-{number}.parquet")
        tables.follow(spark, f"{scratch_dir}/log", M.MESSAGE_SCHEMA, f"{scratch_dir}/checkpoint", each).awaitTermination()
    expected = devices.device_status_upsert(spark, odd_dir)
    assert diff(status.read().select(*expected.columns), expected.collect()) == ""
    expected = devices.fault_notifications(spark, odd_dir)
    assert expected.count() > 0
    assert diff(outbox.read().select(*expected.columns), expected.collect()) == ""
    before = status.state()
    tables.update_status(status, spark.read.schema(M.MESSAGE_SCHEMA).parquet(f"{odd_dir}/lamp_messages.parquet").limit(5), 1)
    assert status.state() == before


def test_days_are_replaced_and_compacted_while_others_append(spark, scratch_dir):
    table = PublishedTable(spark, f"{scratch_dir}/t", ["day"])
    assert table.read() is None

    def rows(day, *values):
        return spark.createDataFrame([(day, v) for v in values], "day int, v string")

    table.append(rows(1, "a", "b"), "stream", 0)
    table.append(rows(1, "a", "b"), "stream", 0)
    table.append(rows(1, "c").union(rows(2, "d")), "stream", 1)
    old = table.read()
    table.compact()
    assert len(table.state()["live"]) == 2
    table.append(rows(1, "a", "b"), "stream", 0)  # a replayed batch adds nothing after compaction either
    table.replace(rows(2, "x", ""), [2])
    assert sorted(r.v for r in table.read().collect()) == ["", "a", "b", "c", "x"]
    assert sorted(r.v for r in old.collect()) == ["a", "b", "c", "d"]
    table.append(rows(1, "e"))
    write = table.put

    def slow(df):  # a day is replaced, then another appended to, while it's being compacted
        added = write(df)
        table.put = write
        changing.pop()()
        return added

    changing, table.put = [lambda: table.replace(rows(1, "new"), [1])], slow
    try:
        table.compact()
        raise AssertionError("the conflict wasn't noticed")
    except Conflict:
        pass
    table.append(rows(1, "f"))
    changing, table.put = [lambda: table.append(rows(1, "g"))], slow
    table.compact([1])
    assert sorted(r.v for r in table.read([1]).collect()) == ["f", "g", "new"]
