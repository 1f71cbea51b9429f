"""Row fingerprint stored in the fingerprint audit column of versioned tables.

Each business column is encoded, in table order, as ``<length>:<text>``, or ``~`` when NULL; the
parts are joined with ``|`` and hashed with MD5 (32 lower-case hex digits of the UTF-8 bytes).
The length prefix keeps ``('a', NULL)`` apart from ``(NULL, 'a')`` and ``('a|b', 'c')`` apart
from ``('a', 'b|c')``. Text forms: integers as digits, decimals with their scale, dates as
``yyyy-MM-dd``, timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC whatever the session's time zone,
floating values in Spark's shortest round-trip form, binary as hex, nested values as JSON,
maps as their entries in key order.

The fingerprint is a record of the version's content; loads never decide on it (they compare
values), so a hash collision cannot hide a change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.functions.compare import ordered_entries

NULL_MARK = "~"
SEPARATOR = "|"


def _time_text(col: Column, dtype: T.DataType) -> Column:
    """A time with six decimals; one with a time zone is first moved to UTC."""
    if isinstance(dtype, T.TimestampType):
        col = F.timestamp_add("MICROSECOND", F.unix_micros(col), F.lit("1970-01-01").cast("timestamp_ntz"))
    text = col.cast("string")
    whole, decimals = (F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2))
    return F.concat(whole, F.lit("."), F.rpad(decimals, 6, "0"))


def value_text(col: Column, dtype: T.DataType) -> Column:
    """Canonical text of one value for fingerprinting."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return _time_text(col, dtype)
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(col))
    if isinstance(dtype, T.MapType):
        return F.to_json(ordered_entries(col), {"timeZone": "UTC"})
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.to_json(col, {"timeZone": "UTC"})
    return col.cast("string")


def encode_value(col: Column, dtype: T.DataType) -> Column:
    text = value_text(col, dtype)
    return F.when(col.isNull(), F.lit(NULL_MARK)).otherwise(
        F.concat(F.char_length(text).cast("string"), F.lit(":"), text))


def fingerprint_of(fields: list[T.StructField]) -> Column:
    """Fingerprint expression over the given fields (by name), in the given order."""
    parts = [encode_value(F.col(f"`{f.name}`"), f.dataType) for f in fields]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def row_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """Fingerprint of ``columns`` of ``df``, in the order given."""
    by_name = {f.name.lower(): f for f in df.schema.fields}
    return fingerprint_of([by_name[c.lower()] for c in columns])
