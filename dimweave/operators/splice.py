"""Entering dated changes into history where they happened, late ones included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.context import CURRENT_FLAG, HISTORY_FLAG, LoadContext
from dimweave.functions.compare import map_columns, resolve, row_struct, with_entries, with_maps
from dimweave.functions.conform import conform
from dimweave.functions.fingerprint import fingerprint_of
from dimweave.operators import skew
from dimweave.operators.versions import business_schema

AT, IS_CHANGE, ORDER = "__at", "__is_change", "__order"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def splice_changes(target: DataFrame, changes: DataFrame, keys: list[str], order_by: list[str], effective: str,
                   ctx: LoadContext, formats: dict[str, str] | None = None, split_hot_keys: bool = True,
                   hot_key_rows: int = skew.MIN_HOT_ROWS) -> DataFrame:
    """``target`` with every change entered as a version at its ``effective`` time; returns the whole table.

    Unlike the transactional load, which only continues a key's current version, this one also opens
    versions between and before those that exist. Per key (null-safe), all versions by start and the
    changes by ``effective`` and ``order_by`` form one timeline. A change dated exactly at the start
    of a version is taken as already loaded, so loading a batch twice changes nothing. A change equal
    in all business columns (NULL equals NULL, text exact) to the row before it is dropped. Each other
    one opens a version that lasts until the next row of the timeline, and the last one stays open
    and current. A version directly followed by a change closes there at the latest and is history
    from then on; repeated versions close alike. All others stay as they are.

    Exact repeats of a change count once. A change without an ``effective`` time fails the job. Keys that
    the batch does not touch are not shuffled if its keys fit a broadcast. Keys with more than
    ``hot_key_rows`` rows and a large share of the batch are handled in ranges of time.
    """
    a = ctx.audit
    keys = resolve(target, keys)
    maps = map_columns(business_schema(target, a))
    dated, *order_cols = resolve(changes, [effective, *[c for c in order_by if c.lower() != effective.lower()]])
    names = [f.name for f in business_schema(target, a).fields]
    carried = changes.withColumns({AT: _c(dated).cast(T.TimestampType()), ORDER: row_struct(order_cols or [dated])})
    incoming = conform(carried, business_schema(target, a), formats, ctx.window_start, keep=[AT, ORDER])
    undated = F.raise_error(F.lit(f"{dated} is NULL in a change")).cast("boolean")
    # Keys are measured before repeats go, which takes no shuffle of whole changes.
    raw = incoming.where(F.when(F.col(AT).isNull(), undated).otherwise(True))
    incoming = with_entries(raw, maps)

    profile = skew.key_profile(raw, keys)
    touched = skew.measured_keys(raw, keys, profile=profile)
    untouched, versions = None, target
    if touched is not None:
        untouched = skew.attach(target, touched, keys, [], "left_anti")
        versions = skew.attach(target, touched, keys, [], "left_semi")
    versions = with_entries(versions, maps)
    biz = business_schema(versions, a)

    def timeline(versions: DataFrame, changes: DataFrame) -> DataFrame:
        # Versions come before changes of the same time, so that those already loaded see them.
        return versions.withColumns({AT: _c(a.start), IS_CHANGE: F.lit(False)}).unionByName(
            changes.withColumn(IS_CHANGE, F.lit(True)), allowMissingColumns=True)

    order = [AT, IS_CHANGE, a.end, ORDER, *[n for n in names if n not in keys], a.fingerprint, a.batch, a.flag, a.updated]
    hot = skew.find_hot_keys(raw, keys, [AT], min_rows=hot_key_rows, profile=profile) if split_hot_keys else None
    in_order = Window.partitionBy(*[_c(k) for k in keys], F.col(skew.BUCKET)).orderBy(*[_c(c) for c in order])
    seen = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A frame that reaches back in reverse order is cheaper than one that reaches ahead.
    in_reverse = in_order.orderBy(*[_c(c).desc() for c in order])
    ahead = in_reverse.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_change, row = F.col(IS_CHANGE), row_struct(names)

    def spliced(part: DataFrame, ranges: skew.HotKeys | None) -> DataFrame:
        # Rows of one time share a range, so a range holds all that the first step looks at.
        dealt = skew.in_ranges(part, ranges, F.col(AT))
        started = F.last(F.when(~is_change, F.col(AT)), ignorenulls=True).over(seen)
        new = dealt.withColumn("__started", started).where(~is_change | ~F.col(AT).eqNullSafe(F.col("__started"))).drop("__started")

        beside = skew.with_borrowed(new, ranges, order).withColumn("__repeats", row.eqNullSafe(F.lag(row).over(in_order)))
        kept = beside.where(~F.col(skew.BORROWED) & ~(is_change & F.col("__repeats"))).drop("__repeats", skew.BORROWED)

        # Repeated versions stand side by side; all take what follows the last of them.
        whole = row_struct([*names, *a.names(), IS_CHANGE])
        ends_group = ~whole.eqNullSafe(F.lag(whole).over(in_reverse))
        follower = F.struct(F.lag(AT).over(in_reverse).alias("at"), F.lag(IS_CHANGE).over(in_reverse).alias("is_change"))
        closed = (skew.with_borrowed(kept, ranges, order)
                  .withColumn("__follower", F.when(is_change | ends_group, follower))
                  .withColumn("__next", F.last("__follower", ignorenulls=True).over(ahead)).where(~F.col(skew.BORROWED)))
        next_at = F.col("__next.at")
        moved = ~is_change & F.coalesce(F.col("__next.is_change"), F.lit(False))
        flag = F.when(is_change & next_at.isNull(), F.lit(CURRENT_FLAG)).when(is_change | moved, F.lit(HISTORY_FLAG))
        audit = {
            a.fingerprint: F.when(is_change, fingerprint_of(biz.fields)).otherwise(_c(a.fingerprint)),
            a.batch: F.when(is_change, F.lit(ctx.batch_id)).otherwise(_c(a.batch)),
            a.flag: flag.otherwise(_c(a.flag)),
            a.start: F.col(AT),
            a.end: F.when(is_change, F.coalesce(next_at, ctx.open_end_lit())).when(moved, F.least(_c(a.end), next_at)).otherwise(_c(a.end)),
            a.updated: F.when(is_change | moved, ctx.as_of_lit()).otherwise(_c(a.updated)),
        }
        return closed.select(*[_c(n) for n in names], *[value.alias(n) for n, value in audit.items()])

    # Copies of a change stand side by side, where all but the first are dropped as repeats. Only hot keys can have
    # very many; theirs are combined before they are shuffled.
    if not split_hot_keys:
        out = spliced(timeline(versions, incoming.distinct()), None)
    elif hot is None:
        out = spliced(timeline(versions, incoming), None)
    else:  # apart, so that the steps on rows of other keys share one shuffle
        (cold, cold_in), (warm, warm_in) = ([skew.attach(part, hot.bounds, keys, [], how) for part in (versions, incoming)]
                                            for how in ("left_anti", "left_semi"))
        out = spliced(timeline(cold, cold_in), None).unionByName(spliced(timeline(warm, warm_in.distinct()), hot))
    out = with_maps(out, maps).select(*[_c(c) for c in target.columns])
    return out if untouched is None else untouched.unionByName(out)
