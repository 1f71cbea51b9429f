"""Periodic snapshots of postings: turnover and balance of every account at the end of each period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.context import AuditColumns, timestamp_lit
from dimweave.functions.compare import resolve

PERIOD_END = "period_end"


def period_balances(postings: DataFrame, keys: list[str], at: str, amount: str, periods: list[datetime]) -> DataFrame:
    """One row for each group of ``keys`` and each period, from the first one that ends after a posting of the group.

    ``periods`` are the instants, in order, that bound the periods. ``postings`` and ``turnover`` count and add up what
    lies in a period, ``balance`` adds up everything before its end ``period_end``. Postings without a time count
    nowhere. All periods are summed in one pass, which combines rows before they are sent, so an account with
    very many postings burdens no single task.
    """
    keys, time, value = resolve(postings, keys), F.col(f"`{at}`"), F.col(f"`{amount}`")
    none = F.lit(0).cast(postings.select(F.sum(value)).schema[0].dataType)
    sums = []
    for start, end in zip(map(timestamp_lit, periods), map(timestamp_lit, periods[1:])):
        inside, before = (time >= start) & (time < end), time < end
        sums.append(F.struct(
            end.alias(PERIOD_END), F.count(F.when(inside, 1)).alias("postings"),
            F.coalesce(F.sum(F.when(inside, value)), none).alias("turnover"),
            F.coalesce(F.sum(F.when(before, value)), none).alias("balance"), F.count(F.when(before, 1)).alias("__before")))
    found = postings.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.array(*sums).alias("__periods"))
    return found.select(*[F.col(f"`{k}`") for k in keys], F.inline("__periods")).where("__before > 0").drop("__before")


def values_at(history: DataFrame, keys: list[str], value: str, moments: list[datetime], audit: AuditColumns | None = None) -> DataFrame:
    """``(keys, period_end, value)``: what was valid just before each moment; of several versions the latest wins."""
    a = audit or AuditColumns()
    start, end = F.col(f"`{a.start}`"), F.col(f"`{a.end}`")
    valid = F.filter(F.array(*map(timestamp_lit, moments)), lambda m: (start < m) & (m <= end))
    rows = history.select(*[F.col(f"`{k}`") for k in keys], F.struct(start, end, F.col(f"`{value}`")).alias("__v"),
                          F.explode(valid).alias(PERIOD_END))
    return (rows.groupBy(*[F.col(f"`{k}`") for k in keys], PERIOD_END).agg(F.max("__v").alias("__v"))
            .select(*[F.col(f"`{k}`") for k in keys], PERIOD_END, F.col("__v").getField(value).alias(value)))
