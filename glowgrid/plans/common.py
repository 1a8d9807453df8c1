"""Shared inputs of the jobs: parsed readings and dimensions under a base folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.operators import dimensions as D
from glowgrid.session import use_utc
from glowgrid.sources import messages as M
from glowgrid.sources.tables import table

READING_COLUMNS = ["msg_offset", "t", "dt", "road_id", "device_id", "type_id", "error_code"]
# A record is a reading when its payload is an object that has all of these.
READING_IDS = ["device_id", "road_id", "type_id", "error_code"]

# Marks a parameter left at its default, which is resolved from the dimensions.
DEFAULT = object()


def parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return M.parsed_records(table(spark, base_dir, "lamp_messages"))


def records_with(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Records with ``columns`` and ``is_object``; only the payload members that these need are read, where that is possible."""
    use_utc(spark)
    records = M.device_records(table(spark, base_dir, "lamp_messages"))
    if set(columns) <= {*records.columns, "dt", *M.TYPED_COLUMNS}:
        return M.typed_records(records, [c for c in M.TYPED_COLUMNS if c in columns])
    return M.parse_payload(records)


def readings(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
             where: Column | None = None, roads: DataFrame | None = None, once: bool = True) -> DataFrame:
    """Usable readings, narrowed to ``columns``; ``where`` can use these and the columns of ``READING_COLUMNS``.

    ``roads`` keeps the readings of its ``road_id`` values alone, before
    anything is shuffled.  ``once=False`` leaves copies of a log position in,
    for results that equal rows can't change: distinct counts, latest values.
    """
    columns = columns or READING_COLUMNS
    df = records_with(spark, base_dir, [*columns, *READING_IDS]).where(" and ".join(f"{c} is not null" for c in READING_IDS))
    if where is not None:
        df = df.where(where)
    if roads is not None:
        df = df.join(D.bounded_broadcast(roads.select("road_id")), "road_id", "left_semi")
    df = df.select(*columns)
    return M.dedup(df) if once else df


def payloads_with(spark: SparkSession, base_dir: str, required: list[str], columns: list[str]) -> DataFrame:
    """Deduplicated JSON-object payloads whose ``required`` typed members are non-null."""
    df = records_with(spark, base_dir, [*required, *columns]).where("is_object")
    for name in required:
        df = df.where(F.col(name).isNotNull())
    return M.dedup(df.select(*columns))


def dims(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    names = ["base_road", "base_province", "base_region", "base_management", "base_device_type"]
    return {n: table(spark, base_dir, n) for n in names}


def geography(spark: SparkSession, base_dir: str) -> DataFrame:
    d = dims(spark, base_dir)
    return D.road_geography(d["base_road"], d["base_province"], d["base_region"])


def road_view(spark: SparkSession, base_dir: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    d = dims(spark, base_dir)
    return D.road_view(d["base_road"], d["base_province"], d["base_region"], d["base_management"], as_of)


def province_name_of(spark: SparkSession, base_dir: str, province_id: int = 1) -> Column:
    """Name of a province as a scalar subquery (evaluated by Spark, not the caller)."""
    p = dims(spark, base_dir)["base_province"]
    return p.where(F.col("id") == province_id).select(F.max("name")).scalar()


def road_field_of(spark: SparkSession, base_dir: str, field: str, road_id: int = 1) -> Column:
    """A field of one road as a scalar subquery."""
    r = dims(spark, base_dir)["base_road"]
    return r.where(F.col("id") == road_id).select(F.max(field)).scalar()


def page_of(df: DataFrame, order: list[Column], page: int, size: int) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of ``df`` in ``order`` with a 1-based ``position``.

    Each task keeps only its best ``page*size`` rows (a bounded top-k), so the
    page never needs one partition holding all rows.
    """
    skip = (page - 1) * size
    rows = df.orderBy(*order).offset(skip).limit(size) if skip else df.orderBy(*order).limit(size)
    from pyspark.sql import Window
    return rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("bigint"))
