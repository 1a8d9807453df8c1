"""Archive maintenance: compaction of the raw archive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.plans.ingest import raw_archive
from glowgrid.session import checkpoint_dir
from glowgrid.sinks import files
from glowgrid.sinks.published import ROAD_BUCKETS, bucket_of

#: A day's roads are kept in buckets, so that the number of folders doesn't grow with the number of roads.
ARCHIVE_PARTITIONS = ["dt", "road_bucket"]
#: About so many files make up a partition before it is compacted.
LOOSE_FILES = 4


def write_loose(archive: DataFrame, root: str) -> str:
    """Write archive rows by day and road in several small files a partition, as an ingest leaves them."""
    rows = archive.withColumn("road_bucket", bucket_of(F.col("road_id"), ROAD_BUCKETS))
    tasks = int(archive.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.write_version(rows.repartition(tasks, "dt", F.col("msg_offset") % LOOSE_FILES), root, ARCHIVE_PARTITIONS)


def archive_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the raw archive in small files, compact it, and return the compacted rows.

    The work folder is a fresh folder under the cluster's shared checkpoint
    folder.  The returned rows equal the archive before compaction.
    """
    root = f"{checkpoint_dir(spark).rstrip('/')}/raw_archive-{uuid.uuid4().hex}"
    write_loose(raw_archive(spark, base_dir), root)
    files.compact(spark, root, ARCHIVE_PARTITIONS)
    return files.read_current(spark, root).select("msg_offset", "dt", "road_id", "lines")
