"""Census and regional reports over the readings and the geography dimensions.

Reports take their region as road, city or province names; the first one given
wins and the text ``'null'`` counts as absent.  Defaults refer to the first
road and province of the dimensions and are resolved by Spark as scalar
subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.operators import census as C
from glowgrid.operators import dimensions as D
from glowgrid.operators.ordered import global_position, time_bucket
from glowgrid.plans import common as P
from glowgrid.sources import messages as M

COUNTERS = ["new_device_count", "new_type_count", "normal_count", "abnormal_count", "device_total", "type_count"]


def device_census_stream(spark: SparkSession, base_dir: str, bucket_seconds: int = 300) -> DataFrame:
    """The road-day census after every reading."""
    snaps = C.census_per_message(P.readings(spark, base_dir), bucket_seconds)
    return snaps.select("msg_offset", "road_id", "dt", "device_id", "normal_count", "abnormal_count",
                        "device_total", "device_distinct", "type_count", "new_device", "new_type",
                        F.col("t").alias("create_time"))


def device_census_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final census per road and day."""
    return C.daily_census(P.readings(spark, base_dir)).drop("last_time")


def device_set_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the healthy and faulty device sets and their combinations per road and day."""
    return C.device_set_sizes(P.readings(spark, base_dir, once=False))


def _normal(spark: SparkSession, base_dir: str, columns: list[str], roads: DataFrame | None = None,
            once: bool = True) -> DataFrame:
    return P.readings(spark, base_dir, columns, F.col("error_code") != 1, roads, once)


def _roads(spark: SparkSession, base_dir: str, chosen: Column | None = None) -> DataFrame:
    """The names of all roads, or of those that ``chosen`` picks."""
    geo = P.geography(spark, base_dir).select("road_id", "road_name", "city_name", "province_name")
    return geo if chosen is None else geo.where(chosen)


def national_device_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct devices with a healthy reading on a road with full geography."""
    devices = _normal(spark, base_dir, ["device_id"], _roads(spark, base_dir), once=False).distinct()
    return devices.agg(F.count(F.lit(1)).cast("bigint").alias("devices"))


def _normal_measures(spark: SparkSession, base_dir: str, roads: DataFrame) -> DataFrame:
    normal = _normal(spark, base_dir, ["msg_offset", "dt", "road_id", "values_json"], roads, once=False)
    return M.dedup(M.measure_values(normal).drop("values_json"))


MEASURE_COLUMNS = ["voltage", "temperature", "humidity", "lighting", "pm2_5", "co_2"]


def road_avg_enriched(spark: SparkSession, base_dir: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """All-time average sensor values per road with geography and current manager."""
    normal = _normal_measures(spark, base_dir, _roads(spark, base_dir))
    avgs = normal.groupBy("road_id").agg(*[F.avg(m).alias(m) for m in MEASURE_COLUMNS])
    view = P.road_view(spark, base_dir, as_of).select("road_id", "road_name", "city_name", "province_name",
                                                      "region_name", "manager")
    return D.with_geography(avgs, view).select("road_id", "road_name", "city_name", "province_name",
                                               "region_name", "manager", *MEASURE_COLUMNS)


def list_road_counts(spark: SparkSession, base_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Every census snapshot with road geography, ranked by snapshot time."""
    snaps = C.census_per_message(P.readings(spark, base_dir))
    geo = P.geography(spark, base_dir).select("road_id", "road_name", "city_name", "province_name")
    joined = D.with_geography(snaps, geo)
    ranked = global_position(joined, ["t", "msg_offset"], time_bucket(F.col("t"), bucket_seconds))
    return ranked.select("position", "msg_offset", "road_id", "road_name", "city_name", "province_name",
                         "normal_count", "abnormal_count", "device_total", "type_count",
                         F.col("t").alias("create_time")).orderBy("position")


def _region_predicate(spark, base_dir, road, city, province):
    if province is P.DEFAULT:
        province = P.province_name_of(spark, base_dir)
    return D.region_filter(road, city, province)


def list_devices_page(spark: SparkSession, base_dir: str, road=None, city=None, province=P.DEFAULT,
                      page: int = 2, size: int = 100) -> DataFrame:
    """One page of healthy readings of a region, ordered by road then log position."""
    roads = _roads(spark, base_dir, _region_predicate(spark, base_dir, road, city, province))
    rows = D.with_geography(_normal(spark, base_dir, ["msg_offset", "road_id", "device_id"], roads), roads)
    total = rows.agg(F.count(F.lit(1))).scalar()
    paged = P.page_of(rows, [F.col("road_id"), F.col("msg_offset")], page, size)
    return paged.select("position", "msg_offset", "device_id", "road_id", "road_name", "city_name",
                        "province_name", total.cast("bigint").alias("total"))


def list_roads_page(spark: SparkSession, base_dir: str, page: int = 1, size: int = 10, sort: str = "id",
                    road_id: int | None = None, province_id: int | None = None) -> DataFrame:
    """One page of the road geography list with the filtered total."""
    geo = P.geography(spark, base_dir)
    if province_id is not None:
        geo = geo.where(F.col("province_id") == province_id)
    elif road_id is not None:
        geo = geo.where(F.col("road_id") == road_id)
    order = F.col("road_id").desc() if sort == "-id" else F.col("road_id").asc()
    total = geo.agg(F.count(F.lit(1))).scalar()
    paged = P.page_of(geo, [order], page, size)
    return paged.select("position", "road_id", "road_name", "city_name", "province_name", "region_name",
                        total.cast("bigint").alias("total"))


def road_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each road with its city, province and region."""
    return P.geography(spark, base_dir)


def road_geography_for(spark: SparkSession, base_dir: str, road_id: int | None = None,
                       province=P.DEFAULT) -> DataFrame:
    """Road geography for one province (by name) or else one road id."""
    geo = P.geography(spark, base_dir)
    if province is P.DEFAULT:
        province = P.province_name_of(spark, base_dir)
    if province is not None:
        geo = geo.where(F.col("province_name") == province)
    elif road_id is not None:
        geo = geo.where(F.col("road_id") == road_id)
    return geo.select("road_id", "road_name", "city_name", "province_id", "province_name", "region_name")


def road_manager_view(spark: SparkSession, base_dir: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Every road with geography and the one manager valid at ``as_of``."""
    return P.road_view(spark, base_dir, as_of).select(
        "road_id", "road_name", "city_name", "manager", "manager_id", "start_time", "end_time",
        "province_name", "area_code", "iso_code", "region_name")


def device_wide(spark: SparkSession, base_dir: str, as_of: str = D.DEFAULT_AS_OF, where: Column | None = None) -> DataFrame:
    """Every usable reading, or those that ``where`` picks, with typed measures, road geography and the road's manager."""
    parsed = P.parsed(spark, base_dir).where("is_reading")
    if where is not None:  # before the measures are read and copies removed
        parsed = parsed.where(where)
    df = M.measure_values(parsed.select(*P.READING_COLUMNS, "values_json")).drop("values_json")
    df = df.dropDuplicates(["msg_offset"])  # comparing whole rows would turn -0.0 into 0.0
    view = P.road_view(spark, base_dir, as_of).select("road_id", "road_name", "city_name", "province_name",
                                                      "region_name", "manager")
    return D.with_geography(df, view).select(
        "msg_offset", "device_id", "type_id", "error_code", (F.col("error_code") == 1).alias("faulty"), "dt",
        "road_id", "road_name", "city_name", "province_name", "region_name", "manager", *MEASURE_COLUMNS)


def normal_wide(spark: SparkSession, base_dir: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """The healthy half of the wide reading view."""
    return device_wide(spark, base_dir, as_of, F.col("error_code") != 1)


def error_wide(spark: SparkSession, base_dir: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """The faulty half of the wide reading view."""
    return device_wide(spark, base_dir, as_of, F.col("error_code") == 1)


def road_wide(spark: SparkSession, base_dir: str, as_of: str = D.DEFAULT_AS_OF) -> DataFrame:
    """Final daily census per road joined to geography and manager."""
    daily = C.daily_census(P.readings(spark, base_dir, once=False))
    view = P.road_view(spark, base_dir, as_of).select("road_id", "road_name", "city_name", "province_name",
                                                      "region_name", "manager")
    return D.with_geography(daily, view).select(
        "road_id", "dt", "normal_count", "abnormal_count", "device_total", "type_count",
        "road_name", "city_name", "province_name", "region_name", "manager")


def _daily_with_geography(spark: SparkSession, base_dir: str, chosen: Column) -> DataFrame:
    roads = _roads(spark, base_dir, chosen)
    daily = C.daily_census(P.readings(spark, base_dir, roads=roads, once=False)).withColumns(
        {"new_device_count": F.col("normal_count"), "new_type_count": F.col("type_count")})
    return D.with_geography(daily, roads)


def _sum_counters(df: DataFrame, group: list[str]) -> DataFrame:
    sums = [F.round(F.sum(c).cast("double"), 2).alias(c) for c in COUNTERS]
    return df.groupBy(*group).agg(*sums).orderBy(*group)


def road_daily_counts(spark: SparkSession, base_dir: str, road=P.DEFAULT) -> DataFrame:
    """Daily census totals for one road name."""
    if road is P.DEFAULT:
        road = P.road_field_of(spark, base_dir, "name")
    df = _daily_with_geography(spark, base_dir, F.col("road_name") == road)
    return _sum_counters(df, ["province_name", "city_name", "road_name", "dt"])


def city_daily_counts(spark: SparkSession, base_dir: str, city=P.DEFAULT) -> DataFrame:
    """Daily census totals for one city."""
    if city is P.DEFAULT:
        city = P.road_field_of(spark, base_dir, "city_name")
    df = _daily_with_geography(spark, base_dir, F.col("city_name") == city)
    return _sum_counters(df, ["province_name", "city_name", "dt"])


def province_daily_counts(spark: SparkSession, base_dir: str, province=P.DEFAULT) -> DataFrame:
    """Daily census totals for one province, grouped by its cities."""
    if province is P.DEFAULT:
        province = P.province_name_of(spark, base_dir)
    df = _daily_with_geography(spark, base_dir, F.col("province_name") == province)
    return _sum_counters(df, ["province_name", "city_name", "dt"])


def sensor_daily_avg(spark: SparkSession, base_dir: str, road=None, city=None, province=P.DEFAULT) -> DataFrame:
    """Daily mean sensor values per road of the chosen region (no region: no rows)."""
    pred = _region_predicate(spark, base_dir, road, city, province)
    roads = _roads(spark, base_dir, F.lit(False) if pred is None else pred)
    df = D.with_geography(_normal_measures(spark, base_dir, roads), roads)
    keys = ["province_name", "city_name", "road_name", "dt"]
    return df.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in MEASURE_COLUMNS]).orderBy("dt", *keys[:3])


# Label for a device type without a dimension row: the id followed by this suffix ("undefined").
UNDEFINED_TYPE_SUFFIX = ":未定义"


def province_type_count(spark: SparkSession, base_dir: str, province=P.DEFAULT) -> DataFrame:
    """Healthy readings per device type in one province, labelled with the type name."""
    if province is P.DEFAULT:
        province = P.province_name_of(spark, base_dir)
    roads = _roads(spark, base_dir, F.col("province_name") == province)
    normal = _normal(spark, base_dir, ["msg_offset", "road_id", "type_id"], roads)
    counts = (D.with_geography(normal, roads)
              .groupBy("province_name", "type_id")
              .agg(F.count(F.lit(1)).cast("bigint").alias("readings")))
    types = P.dims(spark, base_dir)["base_device_type"].select(
        F.col("id").cast("int").alias("type_id"), F.col("name").alias("type_name"))
    label = F.coalesce(F.col("type_name"), F.concat(F.col("type_id").cast("string"), F.lit(UNDEFINED_TYPE_SUFFIX)))
    return (counts.join(D.bounded_broadcast(types), "type_id", "left")
            .select("province_name", "type_id", label.alias("type_name"), "readings"))


def latest_road_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each road's census as it stands after its last reading, with the road name."""
    daily = C.daily_census(P.readings(spark, base_dir, once=False))
    latest = C.latest_per_key(daily, ["road_id"], ["dt"])
    roads = P.dims(spark, base_dir)["base_road"].select(F.col("id").alias("road_id"), F.col("name").alias("road_name"))
    return (latest.join(D.bounded_broadcast(roads), "road_id", "left")
            .select("road_id", "road_name", "dt", "normal_count", "abnormal_count", "device_total",
                    "type_count", F.col("last_time").alias("create_time")))
