"""Taking a load back out of a versioned table that later loads built on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.context import CURRENT_FLAG, LoadContext
from dimweave.functions.compare import resolve
from dimweave.operators import skew


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def undo_batch(dim: DataFrame, keys: list[str], batch_id: str, ctx: LoadContext, split_hot_keys: bool = True,
               hot_key_rows: int = skew.MIN_HOT_ROWS) -> DataFrame:
    """``dim`` without the versions that ``batch_id`` wrote, and with the holes they leave closed.

    A remaining version that ends where a removed one of its key started was closed by that load. It now
    lasts until the next other remaining version of its key starts, or stays open and current if there
    is none. Its update time becomes ``as_of``. All other remaining rows stay as they are, repeated ones
    too, and neighbours left equal are not merged. Undoing a batch that wrote nothing changes nothing.

    Only the starts of versions of keys that the batch wrote to are shuffled and ordered.
    """
    a = ctx.audit
    keys = resolve(dim, keys)
    is_removed = _c(a.batch).eqNullSafe(F.lit(batch_id))
    remaining = dim.where(~is_removed)
    touched = dim.where(is_removed).select(*[_c(k).alias(f"__k{i}") for i, k in enumerate(keys)]).distinct()
    of_touched = [_c(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    # One row for each start in those keys: how many remaining versions have it, and whether a removed one has.
    starts = (dim.join(touched, of_touched, "left_semi").groupBy(*[_c(k) for k in keys], _c(a.start).alias("__at"))
              .agg(F.count(F.when(~is_removed, 1)).alias("__others"), F.max(is_removed).alias("__removed")))
    hot = skew.find_hot_keys(starts, keys, ["__at"], min_rows=hot_key_rows) if split_hot_keys else None
    later = (Window.partitionBy(*[_c(k) for k in keys], F.col(skew.BUCKET)).orderBy(F.col("__at").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    has_others = F.col("__others") > 0
    holes = (skew.with_borrowed(skew.in_ranges(starts, hot, F.col("__at")), hot, ["__at"], wanted=has_others)
             .withColumn("__later", F.last(F.when(has_others, F.col("__at")), ignorenulls=True).over(later))
             .where(F.col("__removed") & ~F.col(skew.BORROWED)))
    holes = holes.select(*[_c(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__at", "__others", "__later")

    joined = remaining.join(holes, [*of_touched, _c(a.end) == F.col("__at")], "left")
    was_closed = F.col("__at").isNotNull()
    # A version that ends where it starts is no successor of its own.
    own = (_c(a.start) == _c(a.end)).cast("int")
    end = F.when(F.col("__others") > own, F.col("__at")).otherwise(F.col("__later"))
    changed = {
        a.end: F.when(was_closed, F.coalesce(end, ctx.open_end_lit())).otherwise(_c(a.end)),
        a.flag: F.when(was_closed & end.isNull(), F.lit(CURRENT_FLAG)).otherwise(_c(a.flag)),
        a.updated: F.when(was_closed, ctx.as_of_lit()).otherwise(_c(a.updated)),
    }
    return joined.select(*[changed.get(c, _c(c)).alias(c) for c in dim.columns])
