"""Partitioned Parquet tables written idempotently and compacted without exposing partial states.

Tables written by streaming micro-batches carry a ``batch_id`` partition
level below their business partitions, and each batch is written with
dynamic partition overwrite: re-running a batch replaces exactly the files
that batch wrote, so a restart neither loses nor repeats rows.

Compaction writes a complete new *version* of a table beside the old one and
readers always open the newest version whose write has committed (Spark's
``_SUCCESS`` marker), so a reader sees either the old or the new files, never
a mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_batch(df: DataFrame, path: str, partition_by: list[str], batch_id: int,
                sort_within: list[str] | None = None) -> None:
    """Write one micro-batch under ``path``; re-running the same batch id replaces its own files.

    Rows are gathered by partition first, so that a batch leaves few files.
    """
    from pyspark.sql import functions as F
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a versioned table, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names, key=lambda n: int(n[len(VERSION_PREFIX):]))


def write_version(df: DataFrame, root: str, partition_by: list[str]) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns the version path."""
    versions = committed_versions(df.sparkSession, root)
    fs, p = _fs(df.sparkSession, root)
    taken = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    numbers = [int(n[len(VERSION_PREFIX):]) for n in taken if n.startswith(VERSION_PREFIX)] + \
              [int(n[len(VERSION_PREFIX):]) for n in versions]
    target = f"{root.rstrip('/')}/{VERSION_PREFIX}{max(numbers, default=0) + 1}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return target


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of a versioned table."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    path = f"{root.rstrip('/')}/{versions[-1]}"
    return spark.read.option("basePath", path).parquet(path)


def compact(spark: SparkSession, root: str, partition_by: list[str]) -> str:
    """Rewrite the current version into fewer, larger files as a new version.

    Rows are rebalanced by the partition columns, so each partition gets few
    files while adaptive execution splits a very large partition into files
    of the advisory size instead of one huge task.
    """
    current = read_current(spark, root)
    cols = [c for c in current.columns]
    rebalanced = current.select(*cols).hint("rebalance", *partition_by)
    return write_version(rebalanced, root, partition_by)


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files below ``path``."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet"):
            n += 1
    return n
