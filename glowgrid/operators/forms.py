"""Dimension maintenance from submitted forms: manager assignments and new roads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowgrid.operators.dimensions import OPEN_END, bounded_broadcast
from glowgrid.operators.ordered import global_position

MANAGER_COLUMNS = ["id", "name", "sex", "age", "phone", "email", "card_id", "road_name", "start_time", "end_time"]


def parse_form_time(text: Column) -> Column:
    """ISO-like form time to ``timestamp_ntz``: 'T' read as a space, fraction and zone dropped."""
    s = F.regexp_replace(F.trim(text), "T", " ")
    s = F.regexp_replace(s, r"(Z|[+-]\d{2}:?\d{2})$", "")
    s = F.substring_index(s, ".", 1)
    return F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def _next_ids(existing: DataFrame, rows: DataFrame, order: list[str], seq: str) -> DataFrame:
    """Give ``rows`` ids after the largest existing id, in ``order`` (``seq`` numeric, leading)."""
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    bucket = F.floor(F.col(seq) / F.lit(1_000_000)).cast("bigint")
    ranked = global_position(rows, order, bucket, "_pos")
    return ranked.withColumn("id", (top + F.col("_pos")).cast("bigint")).drop("_pos")


def append_assignments(managers: DataFrame, submissions: DataFrame, as_of: str) -> DataFrame:
    """The manager table with submitted assignments appended.

    ``submissions``: seq (numeric submission order), name, sex, age, phone,
    email, card_id, road_name, start (form text or null).  Each new row is
    valid from its parsed start, or ``as_of`` when absent or unreadable, until
    9999-12-31 23:59:59; a missing age becomes 0.  Earlier rows are not closed.
    """
    start = F.coalesce(parse_form_time(F.col("start")), F.lit(as_of).cast("timestamp_ntz"))
    rows = submissions.select(
        "seq", "name", "sex", F.coalesce(F.col("age").cast("int"), F.lit(0)).alias("age"), "phone", "email",
        "card_id", "road_name", start.alias("start_time"), F.lit(OPEN_END).cast("timestamp_ntz").alias("end_time"))
    new = _next_ids(managers, rows, ["seq"], "seq").select(*MANAGER_COLUMNS)
    return managers.select(*MANAGER_COLUMNS).unionByName(new)


def add_roads(roads: DataFrame, provinces: DataFrame, candidates: DataFrame) -> DataFrame:
    """The road table with accepted candidates inserted.

    ``candidates``: seq, name, city_name, province (a province name).  A
    candidate is accepted when all three are given and non-empty, the
    province name resolves, and (name, city, province id) is not yet present
    (nor repeated among the candidates).
    """
    given = candidates.where(
        F.length(F.trim("name")).cast("int") > 0).where(F.length(F.trim("city_name")) > 0).where(
        F.length(F.trim("province")) > 0)
    prov = provinces.select(F.col("name").alias("province"), F.col("id").alias("province_id"))
    resolved = given.join(bounded_broadcast(prov), "province")
    fresh = (resolved.join(roads.select("name", "city_name", "province_id"), ["name", "city_name", "province_id"],
                           "left_anti")
             .groupBy("name", "city_name", "province_id").agg(F.min("seq").alias("seq")))
    new = _next_ids(roads, fresh, ["seq"], "seq").select("id", "name", "city_name", "province_id")
    return roads.select("id", "name", "city_name", "province_id").unionByName(new)
