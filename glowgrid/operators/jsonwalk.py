"""Walking JSON documents of any depth: field paths with types, prefixed flattening.

Spark's JSON readers collapse repeated keys, and both jobs must see every
occurrence, so each payload is walked by a small Python step inside
``mapInPandas`` (Arrow batches); the counting and grouping around it are
Spark aggregates.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from glowgrid.session import ship_package


class _Int(str):
    """Integer text exactly as written."""


class _Num(str):
    """Non-integer number text exactly as written."""


def _pairs(items):
    return ("obj", items)


def loads(text: str):
    """Parse JSON keeping repeated keys (objects become ("obj", pairs)) and number text."""
    return json.loads(text, object_pairs_hook=_pairs, parse_int=_Int, parse_float=_Num,
                      parse_constant=_Num)


def is_object(value) -> bool:
    return isinstance(value, tuple) and len(value) == 2 and value[0] == "obj"


def kind(value) -> str:
    if value is None:
        return "null"
    if value is True or value is False:
        return "boolean"
    if isinstance(value, _Int):
        return "integer"
    if isinstance(value, _Num):
        return "number"
    if isinstance(value, str):
        return "string"
    if is_object(value):
        return "object"
    return "array"


def paths(value, prefix: str = ""):
    """Yield (path, kind) for every value below the root object."""
    if is_object(value):
        for key, child in value[1]:
            path = f"{prefix}.{key}" if prefix else key
            yield path, kind(child)
            yield from paths(child, path)
    elif isinstance(value, list):
        for child in value:
            path = f"{prefix}[]"
            yield path, kind(child)
            yield from paths(child, path)


def scalar_text(value):
    """Text of a scalar: strings unquoted, numbers as written, true/false, None for null."""
    if value is None:
        return None
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, list) or is_object(value):
        return to_text(value)
    return str(value)


def to_text(value) -> str:
    """Compact JSON text of a parsed value (number text kept)."""
    if value is None:
        return "null"
    if value is True or value is False:
        return "true" if value else "false"
    if isinstance(value, (_Int, _Num)):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if is_object(value):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + to_text(v) for k, v in value[1]) + "}"
    return "[" + ",".join(to_text(v) for v in value) + "]"


def flatten(value, prefix: str = "", out: dict | None = None, sep: str = "_") -> dict:
    """Prefixed flat key-value pairs; objects in arrays are lifted, later keys win."""
    out = {} if out is None else out
    for key, child in value[1]:
        name = f"{prefix}{sep}{key}" if prefix else key
        if is_object(child):
            flatten(child, name, out, sep)
        elif isinstance(child, list):
            scalars = []
            for item in child:
                if is_object(item):
                    flatten(item, name, out, sep)
                else:
                    scalars.append(None if item is None else scalar_text(item))
            out.pop(name, None)
            out[name] = json.dumps(scalars, ensure_ascii=False, separators=(",", ":"))
        else:
            out.pop(name, None)
            out[name] = scalar_text(child)
    return out


def _path_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out_path, out_kind = [], []
        for text in batch["v"]:
            try:
                doc = loads(text)
            except (ValueError, TypeError):
                continue
            if not is_object(doc):
                continue
            for path, k in paths(doc):
                out_path.append(path)
                out_kind.append(k)
        if out_path:
            yield pd.DataFrame({"path": out_path, "kind": out_kind})


def path_occurrences(payloads: DataFrame) -> DataFrame:
    """One row per value occurrence: (path, kind), from a column ``v`` of JSON object text."""
    ship_package(payloads.sparkSession)
    return payloads.select("v").mapInPandas(_path_rows, "path string, kind string")


def _flat_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        offs, keys, vals = [], [], []
        for off, text in zip(batch["msg_offset"], batch["v"]):
            try:
                doc = loads(text)
            except (ValueError, TypeError):
                continue
            if not is_object(doc):
                continue
            for k, val in flatten(doc).items():
                offs.append(off)
                keys.append(k)
                vals.append(val)
        if offs:
            yield pd.DataFrame({"msg_offset": pd.Series(offs, dtype="int64"), "key": keys, "value": vals})


def flatten_prefixed(payloads: DataFrame) -> DataFrame:
    """(msg_offset, key, value) for every flattened member of each payload."""
    ship_package(payloads.sparkSession)
    return payloads.select("msg_offset", "v").mapInPandas(_flat_rows, "msg_offset long, key string, value string")
