"""Dimension joins: road geography, the manager valid at a time, road views.

Dimensions are joined to facts with ``bounded_broadcast``: a dimension is
broadcast only if the files of its tables are small, which the planner knows
from listing them.  Beyond the bound the join is left to the planner, which
shuffles both sides (and adaptive execution may still switch to a broadcast
once it has measured the real sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES_CONF = "glowgrid.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
OPEN_END = "9999-12-31 23:59:59"
DEFAULT_AS_OF = "2026-03-15 00:00:00"


def bounded_broadcast(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``broadcast(df)`` when the tables it is made from hold at most ``max_bytes`` together, else ``df``.

    For dimensions only, whose joins and filters never give more rows than
    their largest table.  (The planner's own estimate multiplies the sizes of
    joined tables, and so takes a join of three small ones for a huge one.)
    """
    if df.isStreaming:
        return df
    if max_bytes is None:
        max_bytes = int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
    tables, size = df._jdf.queryExecution().optimizedPlan().collectLeaves().iterator(), 0
    while tables.hasNext():
        size += int(tables.next().stats().sizeInBytes())
    return F.broadcast(df) if size <= max_bytes else df


def province_region(province: DataFrame, region: DataFrame) -> DataFrame:
    """Provinces with their region; the region id is stored as text and read as an integer."""
    p = province.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"),
                        "area_code", "iso_code",
                        F.col("region_id").try_cast("bigint").alias("region_id"))
    r = region.select(F.col("id").alias("region_id"), "region_name")
    return p.join(bounded_broadcast(r), "region_id")


def road_geography(road: DataFrame, province: DataFrame, region: DataFrame) -> DataFrame:
    """Every road with its city, province and region (inner joins).

    Roads whose province is null or unknown, or whose province has no usable
    region, drop out.  Names are kept as stored.
    """
    r = road.select(F.col("id").alias("road_id"), F.col("name").alias("road_name"),
                    "city_name", "province_id")
    return (r.join(bounded_broadcast(province_region(province, region)), "province_id")
            .select("road_id", "road_name", "city_name", "province_id", "province_name",
                    "area_code", "iso_code", "region_id", "region_name"))


def managers_valid_at(management: DataFrame, at) -> DataFrame:
    """The one manager per road name valid at ``at``: latest start, then highest id.

    ``at`` is a literal time (``timestamp_ntz``) or a column of the caller.
    Valid means ``start_time <= at < end_time``.
    """
    at_col = F.lit(at).cast("timestamp_ntz") if isinstance(at, str) else at
    valid = management.where((F.col("start_time") <= at_col) & (at_col < F.col("end_time")))
    best = F.max_by(F.struct(F.col("id").alias("manager_id"), F.col("name").alias("manager"),
                             "start_time", "end_time"),
                    F.struct("start_time", "id"))
    return valid.groupBy("road_name").agg(best.alias("m")).select("road_name", "m.*")


def road_view(road: DataFrame, province: DataFrame, region: DataFrame, management: DataFrame,
              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Road geography with the manager valid at ``as_of`` (null when none)."""
    geo = road_geography(road, province, region)
    mgr = managers_valid_at(management, as_of)
    return geo.join(bounded_broadcast(mgr), "road_name", "left")


def with_geography(facts: DataFrame, geography: DataFrame, key: str = "road_id") -> DataFrame:
    """Inner join of facts to a road-level dimension on ``key``."""
    return facts.join(bounded_broadcast(geography), key)


def region_filter(road: str | None = None, city: str | None = None, province: str | None = None):
    """The first given of road, city and province names as a predicate.

    The text ``'null'`` counts as absent.  Returns ``None`` when none is given.
    """
    for column, value in (("road_name", road), ("city_name", city), ("province_name", province)):
        if value is not None and not (isinstance(value, str) and value == "null"):
            return F.col(column) == (value if not isinstance(value, str) else F.lit(value))
    return None
