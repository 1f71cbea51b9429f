"""Splitting hot keys of ordered per-key passes over several tasks.

A window partitioned by key sends every row of a key to one task. When one key holds a large
share of a batch (a suspense account, a bot user, a default value) that task does that share of
the work alone. The helpers here find such keys and cut each into ranges of its order columns,
of any type that can be sorted, so that an ordered pass can run per (key, range). What a row at a
range's edge needs of its neighbours comes from per-range summaries, or from rows that the range
borrows of those beside it (``with_borrowed``).

A key is hot when it holds more than ``1 / (2 * partitions)`` of the rows and more than
``min_rows`` rows (below that a single task orders it in seconds, in a few hundred MB of memory,
and splitting only adds jobs). At most
``2 * partitions`` keys can be hot: the list of hot keys has a proven size bound and is safe to
collect and broadcast. Each hot key is cut into about ``2 * share * partitions`` ranges, between
evenly spaced rows of a sorted sample; rows equal in all order columns always share a range.
The sample only sets where the cuts lie, never the result.

Large batches count as having at least one partition for each ``ROWS_PER_TASK`` rows, whatever the session's
number of shuffle partitions is, and ``deal`` gives their ordered passes that many tasks. What a task
holds then does not grow with the batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.functions.compare import resolve
from dimweave.sources.warehouse import durable

BOUNDS = "__bounds"
BUCKET = "__bucket"
BORROWED = "__borrowed"
MIN_HOT_ROWS = 250_000
MAX_RANGES = 4_096
#: Rows that a task of an ordered pass gets on average, about 60 MB of its memory.
ROWS_PER_TASK = 100_000
#: Sampled rows for each range of a hot key, and characters kept of a text that bounds a range.
SAMPLED = 20
BOUND_TEXT = 64


@dataclass(frozen=True)
class HotKeys:
    """Hot keys with the range bounds of each (``__bounds``), as a small broadcastable frame."""

    bounds: DataFrame
    keys: list[str]

    def bucket(self, *order: Column) -> Column:
        """The range a row falls into: the number of bounds at or below its order columns."""
        return F.coalesce(F.size(F.filter(F.col(BOUNDS), lambda b: b <= _order_row(order))), F.lit(0))


def _order_row(order) -> Column:
    return F.struct(*[column.alias(f"o{i}") for i, column in enumerate(order)])


def key_condition(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    cond = None
    for n in names:
        eq = left[n].eqNullSafe(right[n])
        cond = eq if cond is None else cond & eq
    return cond


def attach(rows: DataFrame, summary: DataFrame, on: list[str], columns: list[str], how: str = "left") -> DataFrame:
    """``rows`` with ``columns`` of the ``summary`` row matching on ``on`` (null-safe).

    The summary's key columns are renamed first, so summaries derived from ``rows`` itself
    join back without ambiguity.
    """
    renamed = summary.select(*[F.col(f"`{k}`").alias(f"__on{i}") for i, k in enumerate(on)],
                             *[F.col(f"`{c}`") for c in columns])
    cond = None
    for i, k in enumerate(on):
        eq = F.col(f"`{k}`").eqNullSafe(F.col(f"__on{i}"))
        cond = eq if cond is None else cond & eq
    joined = rows.join(F.broadcast(renamed), cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__on{i}" for i in range(len(on))])


@dataclass(frozen=True)
class KeyProfile:
    """How a batch's rows spread over its keys, measured in one aggregation."""

    rows: int
    keys: int
    largest: int
    key_bytes: int


def _key_text(keys: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(f"`{k}`").cast("string"), F.lit("")) for k in keys])


def key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(
        F.count(F.lit(1)).alias("__n"), F.max(F.octet_length(_key_text(keys))).alias("__bytes"))


def key_profile(rows: DataFrame, keys: list[str]) -> KeyProfile:
    """Rows, distinct keys, rows of the largest key and bytes of the distinct keys of ``rows``.

    The bytes count each key's text plus 16 bytes per key column, at least what a broadcast
    hash relation of the keys takes.
    """
    keys = resolve(rows, keys)
    total, distinct, largest, size = key_counts(rows, keys).agg(
        F.sum("__n"), F.count(F.lit(1)), F.max("__n"), F.sum(F.col("__bytes") + 16 * len(keys))).first()
    return KeyProfile(rows=total or 0, keys=distinct or 0, largest=largest or 0, key_bytes=size or 0)


def find_hot_keys(rows: DataFrame, keys: list[str], order_by: list[str], partitions: int | None = None,
                  min_rows: int = MIN_HOT_ROWS, profile: KeyProfile | None = None) -> HotKeys | None:
    """Keys holding more than a fair share of ``rows``, with ranges of ``order_by`` to split them by.

    Returns None when no key is hot. A ``profile`` already measured for ``rows`` saves the first
    aggregation.
    """
    keys, order_by = resolve(rows, keys), resolve(rows, order_by)
    partitions = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    profile = profile or key_profile(rows, keys)
    total, largest = profile.rows, profile.largest
    partitions = max(partitions, ceil(total / ROWS_PER_TASK))
    threshold = max(min_rows, total / (2 * partitions))
    if largest <= threshold:
        return None
    # At most 2 * partitions keys can pass the threshold. Each gets ranges in proportion to its share,
    # so all keys together get at most 2 * partitions + (number of hot keys) ranges.
    ranges = F.least(F.lit(MAX_RANGES), F.greatest(F.lit(2), F.ceil(F.col("__n") * 2 * partitions / total)))
    hot = key_counts(rows, keys).where(F.col("__n") > threshold)
    hot = hot.withColumn("__share", ranges * SAMPLED / F.col("__n"))
    # Any value may bound a range, so long texts are cut: the bounds stay small enough to broadcast.
    bounds = [F.left(F.col(f"`{c}`"), F.lit(BOUND_TEXT)) if isinstance(rows.schema[c].dataType, T.StringType)
              else F.col(f"`{c}`") for c in order_by]
    sample = attach(rows, hot, keys, ["__share"], "inner").where(F.rand() < F.col("__share"))
    ordered = sample.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.sort_array(F.collect_list(_order_row(bounds))).alias(BOUNDS))
    spaced = F.array_distinct(F.filter(BOUNDS, lambda _, i: (i + 1) % SAMPLED == 0))
    # Written once, so that every use sees the same cuts.
    return HotKeys(bounds=durable(ordered.withColumn(BOUNDS, spaced)), keys=keys)


def deal(rows: DataFrame, tasks: int | None, columns: list[str]) -> DataFrame:
    """``rows`` dealt by ``columns`` to so many tasks, which Spark does not merge; None leaves it to the session."""
    return rows if tasks is None else rows.repartition(tasks, *[F.col(f"`{c}`") for c in columns])


def in_ranges(rows: DataFrame, hot: HotKeys | None, *order: Column) -> DataFrame:
    """``rows`` with the range ``__bucket`` of each row of a hot key, and -1 for all others."""
    if hot is None:
        return rows.withColumn(BUCKET, F.lit(-1))
    placed = attach(rows, hot.bounds, hot.keys, [BOUNDS])
    return placed.withColumn(BUCKET, F.when(F.col(BOUNDS).isNull(), -1).otherwise(hot.bucket(*order))).drop(BOUNDS)


def with_borrowed(rows: DataFrame, hot: HotKeys | None, order_by: list[str], wanted: Column | None = None) -> DataFrame:
    """``rows`` of ``in_ranges``, each range with the row before it and the row after it.

    In the result ``lag`` and ``lead`` over (key, ``__bucket``), ordered by ``order_by``, are those of
    the whole key; with ``wanted``, the nearest rows for which it holds are. Drop the rows flagged
    ``__borrowed`` after that. ``order_by`` must tell all different rows apart and begin with the
    columns that the ranges are cut by.
    """
    if hot is None:
        return rows.withColumn(BORROWED, F.lit(False))
    # Only rows of hot keys are read twice, so only they are stored.
    others, rows = rows.where(F.col(BUCKET) < 0), durable(rows.where(F.col(BUCKET) >= 0))
    row, order = F.struct(*[F.col(f"`{c}`") for c in rows.columns]), F.struct(*[F.col(f"`{c}`") for c in order_by])
    keys = [F.col(f"`{k}`") for k in hot.keys]
    order = order if wanted is None else F.when(wanted, order)
    edges = (rows.groupBy(*keys, BUCKET)
             .agg(F.min_by(row, order).alias("__first"), F.max_by(row, order).alias("__last")))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    beside = F.array(F.last("__last", ignorenulls=True).over(before), F.last("__first", ignorenulls=True).over(after))
    borrowed = (edges.select(F.col(BUCKET).alias("__own"), beside.alias("__beside"))
                .select("__own", F.explode("__beside").alias("__row")).where("__row IS NOT NULL")
                .select(*[F.col("__own").alias(c) if c == BUCKET else F.col("__row").getField(c).alias(c) for c in rows.columns]))
    return others.unionByName(rows).withColumn(BORROWED, F.lit(False)).unionByName(borrowed.withColumn(BORROWED, F.lit(True)))


def split_rows(rows: DataFrame, hot: HotKeys) -> tuple[DataFrame, DataFrame]:
    """(rows of cold keys, rows of hot keys with their bounds)."""
    cold = attach(rows, hot.bounds, hot.keys, [], "left_anti")
    warm = attach(rows, hot.bounds, hot.keys, [BOUNDS], "inner")
    return cold, warm


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (``spark.sql.autoBroadcastJoinThreshold``)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(text[: -len(suffix)]) * units[suffix]
    return int(text)


def measured_keys(rows: DataFrame, keys: list[str], raw: DataFrame | None = None,
                  profile: KeyProfile | None = None) -> DataFrame | None:
    """The distinct keys of ``rows`` when they provably fit the broadcast threshold, else None.

    The size is measured, not estimated. Without a ``profile``, the rows of ``raw`` (the batch as
    landed) are counted first, one number for each task, which rules a large batch out; then one
    aggregation measures the keys' bytes.
    """
    limit = broadcast_limit(rows.sparkSession)
    if limit <= 0:
        return None
    keys = resolve(rows, keys)
    if profile is None:
        # A key costs at least 16 bytes per column and 8 per row in a broadcast hash relation.
        most = limit // (16 * len(keys) + 8)
        probe = raw if raw is not None else rows
        if probe.count() > most:
            return None
        profile = key_profile(rows, keys)
    if profile.key_bytes + 8 * profile.keys > limit:
        return None
    return rows.select(*[F.col(f"`{k}`") for k in keys]).distinct()
