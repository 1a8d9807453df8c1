"""Schema discovery and generic flattening of device payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowgrid.functions.json import JSON_OPTIONS
from glowgrid.operators import jsonwalk as J
from glowgrid.plans import common as P
from glowgrid.sources import messages as M


def _objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.dedup(P.parsed(spark, base_dir).where("is_object").select("msg_offset", "v"))


def json_schema_infer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field path of the payloads with the JSON types seen there and its occurrences."""
    occ = J.path_occurrences(_objects(spark, base_dir))
    per_kind = occ.groupBy("path", "kind").agg(F.count(F.lit(1)).alias("n"))
    return per_kind.groupBy("path").agg(F.array_sort(F.collect_list("kind")).alias("types"),
                                        F.sum("n").cast("bigint").alias("occurrences"))


def flatten_prefixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payload flattened to prefixed key-value pairs."""
    return J.flatten_prefixed(_objects(spark, base_dir))


def _leaf_columns(schema: T.StructType, parent: str = "") -> list[tuple[str, str, T.DataType]]:
    """(leaf name, path, type) for every leaf; nested structs are walked, arrays are leaves."""
    out = []
    for f in schema.fields:
        path = f"{parent}.`{f.name}`" if parent else f"`{f.name}`"
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaf_columns(f.dataType, path))
        else:
            out.append((f.name, path, f.dataType))
    return out


def sample_schema_flatten(spark: SparkSession, base_dir: str, drop: tuple[str, ...] = ("test",)) -> DataFrame:
    """Flatten every reading to the column set derived from one sample reading.

    The sample is the reading at the smallest log position; its schema is
    inferred with ``schema_of_json`` once, leaf names become columns (objects
    are walked, arrays kept as ``array<string>``), and ``dt`` and ``road_id``
    come last.  Leaf-name collisions are rejected.
    """
    readings = P.parsed(spark, base_dir).where("is_reading")
    sample = readings.orderBy("msg_offset").select("v").first()
    if sample is None:
        schema = T.StructType([])
    else:
        ddl = spark.range(1).select(F.schema_of_json(F.lit(sample["v"])).alias("s")).first()["s"]
        schema = T.StructType.fromDDL(ddl)
    text_schema = _as_text(schema)
    leaves = [leaf for leaf in _leaf_columns(text_schema) if leaf[0] not in drop]
    names = [name for name, _, _ in leaves]
    if len(set(names)) != len(names):
        raise ValueError(f"sample message has repeated leaf names: {names}")
    parsed = readings.withColumn("_d", F.from_json("v", text_schema, JSON_OPTIONS))
    cols = [F.col(f"_d.{path}").alias(name) for name, path, _ in leaves if name != "road_id"]
    return M.dedup(parsed.select("msg_offset", *cols, "dt", "road_id"))


def _as_text(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(T.StringType())
    return T.StringType()
