"""Change detection between an incoming batch and the current versions of a dimension.

All joins here are semi- or anti-joins on null-safe keys: Spark plans them as hash or
sort-merge joins (or broadcasts a side whose size it has measured) and never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.functions.compare import key_match, resolve, values_match


def _distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    # Deduplicating the keys first lets map-side aggregation collapse hot repeated keys
    # before they are shuffled.
    return df.select(*[F.col(f"`{k}`") for k in resolve(df, keys)]).distinct()


def matched_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key occurs in the batch, each returned once."""
    probe = _distinct_keys(batch, keys)
    return target.join(probe, key_match(target, probe, keys), "left_semi")


def untouched_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key occurs in no batch row."""
    probe = _distinct_keys(batch, keys)
    return target.join(probe, key_match(target, probe, keys), "left_anti")


def unchanged_rows(batch: DataFrame, current: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Batch rows equal, in every listed column, to a current row of their key (null-safe)."""
    probe = current.select(*[F.col(f"`{c}`") for c in resolve(current, columns)]).distinct()
    cond = key_match(batch, probe, keys) & values_match(batch, probe, columns)
    return batch.join(probe, cond, "left_semi")


def changed_rows(batch: DataFrame, current: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Batch rows that are new or differ from every current row of their key."""
    probe = current.select(*[F.col(f"`{c}`") for c in resolve(current, columns)]).distinct()
    cond = key_match(batch, probe, keys) & values_match(batch, probe, columns)
    return batch.join(probe, cond, "left_anti")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULL equals NULL and text compares exactly."""
    return df.distinct()


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring in more than one row, with ``copies`` (rows) and ``versions`` (distinct rows).

    ``versions > 1`` is a conflict that a Type 2 merge refuses; ``versions = 1`` means exact
    repeats. Aggregating distinct rows first keeps a hot repeated row to one partial count.
    """
    keys = resolve(df, keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("__copies").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("versions"))
            .filter(F.col("copies") > 1))
