"""The library's own functions under names for SQL text, and sensor readings as a view with event time.

``id_hash(text)``, ``json_strings(text)`` and the table function
``split_words(text)`` are SQL functions, which the optimizer sees through;
``weighted_avg(value, weight)`` is an aggregate over Arrow columns, so the rows
of one group must fit in a task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowgrid.session import ship_package

FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION id_hash(text STRING) RETURNS INT
    COMMENT 'The JVM hash code of a text, times 12 minus 10000, in 32 bits'
    RETURN CAST(pmod(12 * aggregate(
        slice(sequence(0, octet_length(encode(text, 'UTF-16BE')) DIV 2), 1, CAST(octet_length(encode(text, 'UTF-16BE')) DIV 2 AS INT)), 0L,
        (h, i) -> pmod(31 * h + CAST(conv(hex(substr(encode(text, 'UTF-16BE'), CAST(2 * i + 1 AS INT), 2)), 16, 10) AS BIGINT), 4294967296L))
        - 10000 + 2147483648L, 4294967296L) - 2147483648L AS INT)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION json_strings(text STRING) RETURNS ARRAY<STRING>
    COMMENT 'The elements of a JSON array as text'
    RETURN from_json(text, 'array<string>')""",
    """CREATE OR REPLACE TEMPORARY FUNCTION split_words(text STRING) RETURNS TABLE (word STRING, length INT)
    COMMENT 'The parts of a text between underscores, without empty ones at its end'
    RETURN SELECT w, length(w) FROM (SELECT explode(split(regexp_replace(text, '_+$', ''), '_', -1)) AS w) WHERE text RLIKE '[^_]'""",
]


@F.pandas_udf(T.DoubleType())
def weighted_avg(value: pd.Series, weight: pd.Series) -> float:
    """Average weighted by ``weight``; 0.0 when the weights sum to 0."""
    known = value.notna() & weight.notna()
    total = weight[known].sum()
    return float((value[known] * weight[known]).sum() / total) if total else 0.0


def register_functions(spark: SparkSession) -> None:
    """Make the functions callable by name in this session."""
    ship_package(spark)
    for statement in FUNCTIONS:
        spark.sql(statement)
    spark.udf.register("weighted_avg", weighted_avg)


def event_time_view(rows: DataFrame, name: str, millis: str = "event_ms") -> None:
    """Name rows for SQL, with ``event_time`` made of their epoch milliseconds."""
    rows.withColumn("event_time", F.timestamp_millis(millis)).createOrReplaceTempView(name)
