"""Shared storage and Arrow batches for the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from glowgrid.session import checkpoint_dir, ship_package

BATCH_BYTES = str(16 << 20)


def prepare(spark: SparkSession) -> None:
    """Let workers import this package, and bound the bytes of an Arrow batch."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared checkpoint folder and read it back.

    Later steps then start from the files, also after executors are lost.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("parquet.block.size", 32 << 20).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_columns(df: DataFrame, fields: str, make: Callable[[pa.RecordBatch], list], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns declared in ``fields``, which ``make`` returns for each Arrow batch of ``df``.

    Columns named in ``drop`` are given to ``make`` and then left out.
    """
    prepare(df.sparkSession)
    kept = [i for i, c in enumerate(df.columns) if c not in drop]
    new = T.StructType.fromDDL(fields).fields
    schema = T.StructType([df.schema.fields[i] for i in kept] + new)
    names = [f.name for f in schema.fields]

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [
                x if isinstance(x, pa.Array) else pa.array(x) for x in make(batch)], names=names)

    return df.mapInArrow(run, schema)
