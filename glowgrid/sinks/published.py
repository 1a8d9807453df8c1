"""Stored tables that change in single visible steps.

Every write goes to a folder of its own.  What a table consists of is said by
its list: which partitions of which writes are live, and how far each writer has
come.  A change writes its data first and then publishes a new list, so readers
see a table before or after a change, never in between, and a step that failed
half-way has changed nothing.  A list is only published as the successor of the
one it was made from; if another writer was faster, the change is applied to the
newer list.  So a stream can append while days are rebuilt or compacted.

Writers with numbered batches name themselves: a batch that was already
published, or an older one, adds nothing.

A column with many values, such as the road, divides a table into a fixed number
of buckets.  All rows of a value lie in one bucket, in order, so a reader of one
road opens few files, while the number of files grows with the data and not with
the number of roads times days.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowgrid.sinks.files import _fs

PARTITION = "part_"
#: Tables by day and road keep a day's roads in so many buckets.
ROAD_BUCKETS = 8


def bucket_of(value: Column, buckets: int) -> Column:
    """The bucket, from 0, in which a value lies; null for null."""
    return F.crc32(value.cast("string").cast("binary")) % buckets


class Conflict(RuntimeError):
    """Another writer changed the same partitions meanwhile."""


class PublishedTable:
    """The table in folder ``root``, partitioned by copies of some columns; the first one is the unit of replacement.

    ``buckets`` gives the number of buckets of those columns that divide the table by buckets of their values.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: list[str] | None = None, buckets: dict[str, int] | None = None):
        self.spark, self.root, self.partition_by, self.buckets = spark, root.rstrip("/"), partition_by or [], buckets or {}

    def _part(self, column: str, value: Column) -> Column:
        return bucket_of(value, self.buckets[column]) if column in self.buckets else value

    def state(self) -> dict:
        """The newest list: its number, the live partitions, the schema and the last batch of each writer."""
        fs, folder = _fs(self.spark, f"{self.root}/list")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return {"number": 0, "live": [], "schema": None, "done": {}}
        return json.loads(self.spark.read.text(f"{self.root}/list/{number}", wholetext=True).first()[0])

    def publish(self, change: Callable[[dict], dict]) -> None:
        """Publish ``change`` of the newest list as the next one; tried again when another writer was faster."""
        while True:
            state = self.state()
            state = {**change(state), "number": state["number"] + 1}
            fs, target = _fs(self.spark, f"{self.root}/list/{state['number']}")
            _, draft = _fs(self.spark, f"{self.root}/list/draft-{uuid.uuid4().hex}")
            out = fs.create(draft, False)
            out.write(json.dumps(state).encode())
            out.close()
            if not fs.exists(target) and fs.rename(draft, target):
                return

    def put(self, df: DataFrame) -> tuple[list[list[str]], str]:
        """Write rows to a folder of their own; returns its partitions and the schema, for :meth:`publish`."""
        write = uuid.uuid4().hex
        parts = [PARTITION + c for c in self.partition_by]
        out = df.withColumns({PARTITION + c: self._part(c, F.col(c)) for c in self.partition_by})
        if self.partition_by:
            out = out.hint("rebalance", *parts)
        if self.buckets:
            out = out.sortWithinPartitions(*parts, *self.buckets)
        path = f"{self.root}/data/write={write}"
        out.write.partitionBy(*parts).parquet(path)
        fs, folder = _fs(self.spark, path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        names = [n for n in names if n.startswith(PARTITION)] if self.partition_by else [""]
        return [[n, write] for n in sorted(names)], df.schema.json()

    def is_done(self, writer: str | None, batch: int) -> bool:
        return writer is not None and self.state()["done"].get(writer, -1) >= batch

    def append(self, df: DataFrame, writer: str | None = None, batch: int = 0) -> None:
        """Add rows; nothing happens if ``writer`` has published this batch or a later one."""
        self._change(df, lambda live: live, writer, batch)

    def replace(self, df: DataFrame, parts: list, writer: str | None = None, batch: int = 0) -> None:
        """Put ``df`` in the place of the partitions with the given values of the first partition column."""
        names = {self.part_name(p) for p in parts}
        self._change(df, lambda live: [x for x in live if x[0] not in names], writer, batch)

    def _change(self, df: DataFrame, rest: Callable[[list], list], writer: str | None, batch: int) -> None:
        if self.is_done(writer, batch):
            return
        added, schema = self.put(df)

        def change(state: dict) -> dict:
            if writer is not None and state["done"].get(writer, -1) >= batch:
                return state
            done = state["done"] if writer is None else {**state["done"], writer: batch}
            return {"live": rest(state["live"]) + added, "schema": schema, "done": done}

        self.publish(change)

    def compact(self, parts: list | None = None) -> None:
        """Rewrite partitions that consist of several writes as one; what is appended meanwhile stays beside it."""
        live = self.state()["live"]
        names = {x[0] for x in live} if parts is None else {self.part_name(p) for p in parts}
        old = [x for x in live if x[0] in names and sum(y[0] == x[0] for y in live) > 1]
        if not old:
            return
        added, _ = self.put(self._read(old))

        def change(state: dict) -> dict:
            if any(x not in state["live"] for x in old):
                raise Conflict("the partitions were replaced while they were being compacted")
            return {**state, "live": [x for x in state["live"] if x not in old] + added}

        self.publish(change)

    def part_name(self, value) -> str:
        """The folder of a value; only numbers, dates and plain words are values of a first partition column."""
        return f"{PARTITION}{self.partition_by[0]}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    def _read(self, live: list[list[str]], **values) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(self.state()["schema"]))
        if not live:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/data/write={write}/{name}" for name, write in live]
        rows = self.spark.read.option("basePath", f"{self.root}/data").schema(schema).parquet(*paths)
        for column, value in values.items():
            rows = rows.where((F.col(PARTITION + column) == self._part(column, F.lit(value))) & (F.col(column) == value))
        return rows.select(*schema.names)

    def read(self, parts: list | None = None, **values) -> DataFrame | None:
        """The table as it is now, or some partitions of it; None before the first write.

        ``values`` of partition columns, as in ``road_id=5``, keep their rows alone and open only the files that can hold them.
        """
        state = self.state()
        if state["schema"] is None:
            return None
        names = None if parts is None else {self.part_name(p) for p in parts}
        return self._read([x for x in state["live"] if names is None or x[0] in names], **values)
