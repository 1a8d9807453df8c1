"""Hashes that must equal the JVM's ``hashCode`` of strings and doubles.

The string hash is a native expression: a fold ``h = 31 * h + u`` over the
UTF-16 code units, kept in 32 bits with ``pmod``.  The double hash needs the
IEEE 754 bit pattern, which no built-in function exposes, so it is an
Arrow-batched pandas UDF over a numpy view.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TWO32 = 4294967296


def to_int32(x: Column) -> Column:
    """Wrap a long into the signed 32-bit range."""
    m = F.pmod(x, F.lit(_TWO32))
    return F.when(m >= 2147483648, m - _TWO32).otherwise(m).cast("int")


def string_hash_code(s: Column) -> Column:
    """The JVM ``String.hashCode`` of ``s`` as a signed int."""
    units = F.hex(F.encode(s, "UTF-16BE"))
    n = (F.length(units) / 4).cast("int")
    h = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0).cast("bigint"),
        lambda acc, i: F.pmod(acc * 31 + F.conv(F.substring(units, i * 4 + 1, 4), 16, 10).cast("bigint"),
                              F.lit(_TWO32)))
    return F.when(n == 0, F.lit(0)).otherwise(to_int32(h))


def scaled_hash(h: Column, factor: int = 12, offset: int = -10000) -> Column:
    """``h * factor + offset`` wrapped to 32 bits."""
    return to_int32(h.cast("bigint") * factor + offset)


@F.pandas_udf(T.LongType())
def double_bits(x: pd.Series) -> pd.Series:
    """IEEE 754 bit pattern of doubles (as signed longs)."""
    return pd.Series(np.asarray(x, dtype="float64").view("int64"))


def double_hash_code(bits: Column) -> Column:
    """The JVM ``Double.hashCode`` from the bit pattern: high word XOR low word."""
    high = F.shiftrightunsigned(bits, 32)
    low = bits.bitwiseAND(F.lit(0xFFFFFFFF))
    return to_int32(high.bitwiseXOR(low))
