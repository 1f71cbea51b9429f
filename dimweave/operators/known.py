"""History with two time axes: what was valid when, as it was known at any other moment."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.context import OPEN_END, epoch_micros
from dimweave.functions.compare import resolve
from dimweave.operators import skew
from dimweave.sources.warehouse import durable

PERIODS = ["valid_from", "valid_to", "known_from", "known_to"]
START, KNOWN, LAST, BEFORE, LOWS = "__start", "__known", "__last", "__before", "__lows"
_PERIOD = ["valid_to", "known_from", "known_to"]
_PERIOD_TYPE = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in _PERIOD]))


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def history_as_known(events: DataFrame, keys: list[str], order_by: list[str], effective: str, known: str,
                     open_end: datetime = OPEN_END, split_hot_keys: bool = True,
                     hot_key_rows: int = skew.MIN_HOT_ROWS) -> DataFrame:
    """``events`` with ``valid_from, valid_to, known_from, known_to``, which replace columns of those names.

    An event is known from its ``known`` time on. At any moment the known events of a key (null-safe),
    ordered by ``order_by``, follow each other: each is valid from its ``effective`` time to that of the
    next, the last one to ``open_end``. An event that arrives late so ends the one before it earlier than
    was thought until then. The result has one row for each event and longest time in which its
    ``valid_to`` was thought to be the same; times are half-open, and empty ones are left out. For each key,
    each time and each moment of knowing it, at most one row holds.

    An arrival changes only what was known of the event before it, so there are at most two rows for each
    event. ``order_by`` must begin with ``effective`` and tell the events of a key apart. An event without
    one of both times fails the job. Keys with more than ``hot_key_rows`` events and a large share of all
    are handled in ranges of ``order_by``.
    """
    keys, order_by = resolve(events, keys), resolve(events, order_by)
    effective, known = resolve(events, [effective, known])
    kept = [c for c in events.columns if c.lower() not in PERIODS]
    timed = events.withColumns({START: _micros(effective), KNOWN: _micros(known)})
    hot = skew.find_hot_keys(events, keys, order_by, min_rows=hot_key_rows) if split_hot_keys else None
    dealt = skew.in_ranges(timed, hot, *[_c(c) for c in order_by])
    dealt = dealt.withColumn(skew.BORROWED, F.lit(False)) if hot is None else _with_later(dealt, hot, order_by)

    last_first = Window.partitionBy(*[_c(k) for k in keys], skew.BUCKET).orderBy(*[_c(c).desc() for c in order_by])
    lined_up = dealt.select(*[_c(c) for c in kept], skew.BORROWED, START, KNOWN, (F.row_number().over(last_first) == 1).alias(LAST))
    schema = T.StructType([*lined_up.schema.fields, T.StructField("__periods", _PERIOD_TYPE)])
    found = lined_up.mapInArrow(_periods(epoch_micros(open_end)), schema).where(~F.col(skew.BORROWED))
    return (found.select(*[_c(c) for c in kept], START, F.explode("__periods").alias("__period"))
            .select(*[_c(c) for c in kept], F.timestamp_micros(START).alias("valid_from"),
                    *[F.timestamp_micros(f"__period.{n}").alias(n) for n in _PERIOD]))


def _micros(name: str) -> Column:
    missing = F.raise_error(F.lit(f"{name} is NULL in an event")).cast("bigint")
    return F.coalesce(F.unix_micros(_c(name).cast(T.TimestampType())), missing)


def _with_later(rows: DataFrame, hot: skew.HotKeys, order_by: list[str]) -> DataFrame:
    """``rows`` of ``in_ranges``, each range with the events of later ranges that ever followed one of its own.

    Such an event was known before all events between it and the range's end, and those were all known
    after the range's first known one. Over all ranges of a key there are no more of them than events that
    were known before the rest of their range so far, plus two for each range.
    """
    rows = durable(rows)
    keys, at = [_c(k) for k in hot.keys], F.col(KNOWN)
    split = rows.where(F.col(skew.BUCKET) >= 0)
    so_far = (Window.partitionBy(*keys, skew.BUCKET).orderBy(*[_c(c) for c in order_by])
              .rowsBetween(Window.unboundedPreceding, -1))
    never = F.lit((1 << 63) - 1)
    leading = split.withColumn(BEFORE, F.coalesce(F.min(KNOWN).over(so_far), never)).where(at < F.col(BEFORE))
    # One number for each range of a hot key, the latest range first.
    lows = (split.groupBy(*keys, skew.BUCKET).agg(F.min(KNOWN).alias("low")).groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(skew.BUCKET).alias("bucket"), "low")), asc=False).alias(LOWS)))

    def look_back(seen: Column, earlier: Column) -> Column:
        follows = (at < seen["low"]) & (earlier["low"] < seen["low"])
        return F.struct(F.least(seen["low"], earlier["low"]).alias("low"),
                        F.when(follows, F.array_append(seen["buckets"], earlier["bucket"])).otherwise(seen["buckets"]).alias("buckets"))

    nothing = F.struct(F.col(BEFORE).alias("low"), F.array().cast("array<int>").alias("buckets"))
    borrowers = F.aggregate(F.filter(LOWS, lambda r: r["bucket"] < F.col(skew.BUCKET)), nothing, look_back, lambda s: s["buckets"])
    lent = skew.attach(leading, lows, hot.keys, [LOWS]).withColumn("__to", F.explode(borrowers))
    lent = lent.select(*[F.col("__to").alias(c) if c == skew.BUCKET else _c(c) for c in rows.columns])
    return rows.withColumn(skew.BORROWED, F.lit(False)).unionByName(lent.withColumn(skew.BORROWED, F.lit(True)))


def _periods(end: int):
    """Adds to each event, the latest of a key first, its periods of knowledge."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Later events, each known before all those between it and the event at hand; the nearest is on top.
        later: list[tuple[int, int]] = []
        for batch in batches:
            offsets, valid_to, known_from, known_to = [0], [], [], []
            for last, start, known in zip(*[batch.column(n).to_pylist() for n in (LAST, START, KNOWN)]):
                if last:
                    later.clear()
                until = end
                while until > known:
                    since, closes = later[-1] if later else (known, end)
                    if since >= known and later:
                        later.pop()
                    since = max(since, known)
                    if len(valid_to) > offsets[-1] and valid_to[-1] == closes:
                        known_from[-1] = since
                    elif closes > start:
                        valid_to.append(closes)
                        known_from.append(since)
                        known_to.append(until)
                    until = since
                if known < end:
                    later.append((known, start))
                offsets.append(len(valid_to))
            periods = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (valid_to, known_from, known_to)], _PERIOD)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), periods)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "__periods"])

    return add
