"""A dimension with full history from a series of dated full snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.context import CURRENT_FLAG, HISTORY_FLAG, OPEN_END, AuditColumns, timestamp_lit
from dimweave.functions.compare import map_columns, resolve, with_entries, with_maps
from dimweave.functions.fingerprint import fingerprint_of
from dimweave.operators.scd import guard


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def history_from_snapshots(snapshots: DataFrame, keys: list[str], taken: str, calendar: list[datetime],
                           audit: AuditColumns | None = None, batch_format: str = "yyyyMMdd",
                           open_end: datetime = OPEN_END) -> DataFrame:
    """One version for each longest run of consecutive snapshots that hold the same row for a key.

    ``taken`` names the column with the time of a row's snapshot, ``calendar`` lists the times of all
    snapshots, those without rows too. The result equals loading the snapshots in order as full
    Type 2 merges into an empty dimension, but in one pass: rows are combined into the list of snapshots
    that hold them before anything is shuffled, so its length, not the number of copies, sets the cost.

    A version starts with its run's first snapshot and ends with the first one after the run; one that
    reaches the last snapshot is current. Its batch id is its start in ``batch_format``. Repeated rows
    count once. Two different rows for a key in one snapshot, and a time outside the calendar, fail the job.
    """
    a = audit or AuditColumns()
    keys = resolve(snapshots, keys)
    taken = resolve(snapshots, [taken])[0]
    names = [c for c in snapshots.columns if c != taken]
    maps = map_columns(snapshots.schema)
    times = F.array(*[timestamp_lit(moment) for moment in sorted(set(calendar))])
    place = F.array_position(times, _c(taken).cast("timestamp")).cast("int")
    unknown = F.raise_error(F.concat(F.lit("no snapshot was taken at "), F.coalesce(_c(taken).cast("string"), F.lit("NULL"))))
    place = F.when(place > 0, place).otherwise(unknown.cast("int"))

    held = (with_entries(snapshots, maps).groupBy(*[_c(n) for n in names])
            .agg(F.sort_array(F.collect_set(place)).alias("__in")))
    begins = F.filter("__in", lambda x, i: F.coalesce(F.get("__in", i - 1) < x - 1, F.lit(True)))
    ends = F.filter("__in", lambda x, i: F.coalesce(F.get("__in", i + 1) > x + 1, F.lit(True)))
    runs = held.select(*[_c(n) for n in names], F.inline(F.arrays_zip(begins.alias("__from"), ends.alias("__to"))))

    before = Window.partitionBy(*[_c(k) for k in keys]).orderBy("__from").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__clash", F.coalesce(F.max("__to").over(before) >= F.col("__from"), F.lit(False)))
    runs = runs.where(guard(F.col("__clash"), "different rows in one snapshot for key", keys))
    start, end = F.get(times, F.col("__from") - 1), F.get(times, F.col("__to"))
    versions = runs.select(
        *[_c(n) for n in names],
        fingerprint_of([runs.schema[n] for n in names]).alias(a.fingerprint),
        F.date_format(start, batch_format).alias(a.batch),
        F.when(end.isNull(), F.lit(CURRENT_FLAG)).otherwise(F.lit(HISTORY_FLAG)).alias(a.flag),
        start.alias(a.start), F.coalesce(end, timestamp_lit(open_end)).alias(a.end), F.coalesce(end, start).alias(a.updated))
    return with_maps(versions, maps)
