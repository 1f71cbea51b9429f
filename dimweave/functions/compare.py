"""Null-safe comparisons of keys and rows, the building blocks of change detection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def resolve(df: DataFrame, names: list[str]) -> list[str]:
    """Map names to the frame's own column names, ignoring case; raise on a missing one."""
    by_name = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in by_name]
    if missing:
        raise ValueError(f"columns {missing} not found among {df.columns}")
    return [by_name[n.lower()] for n in names]


def key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality of the key columns of two frames (NULL matches NULL)."""
    lk, rk = resolve(left, keys), resolve(right, keys)
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in zip(lk, rk)])


def values_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Null-safe equality of every listed column; text compares exactly."""
    lc, rc = resolve(left, columns), resolve(right, columns)
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in zip(lc, rc)])


def row_struct(columns: list[str]) -> Column:
    """A struct of the listed columns, for comparing whole rows in one expression."""
    return F.struct(*[F.col(f"`{c}`") for c in columns])


def ordered_entries(col: Column) -> Column:
    """A map as an array of its entries in key order: equal for equal maps, however they were built.

    Spark neither compares nor groups maps themselves. A NULL map stays NULL.
    """
    return F.sort_array(F.map_entries(col))


def map_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.MapType)]


def with_entries(df: DataFrame, maps: list[str]) -> DataFrame:
    """``df`` with the maps named as their ordered entries, which can be compared and grouped."""
    return df.withColumns({n: ordered_entries(F.col(f"`{n}`")) for n in maps}) if maps else df


def with_maps(df: DataFrame, maps: list[str]) -> DataFrame:
    """The reverse of ``with_entries``."""
    return df.withColumns({n: F.map_from_entries(F.col(f"`{n}`")) for n in maps}) if maps else df
