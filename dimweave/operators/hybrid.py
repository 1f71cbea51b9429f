"""Dimension types 3 to 6 (after Kimball and Ross, The Data Warehouse Toolkit, ch. 5).

* Type 3 keeps one row per key and moves the old value of a column to ``prev_<column>``.
* Type 4 moves volatile columns into a mini-dimension of distinct profiles.
* Type 5 is Type 4 with the current profile key kept on the base row by Type 1.
* Type 6 is Type 2 with a column's current value repeated on every version of the key.

Batches are deduplicated with a hash aggregate and checked for conflicting rows per key, as in
the Type 2 merge; joins are null-safe equi-joins on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimweave.context import LoadContext
from dimweave.functions.compare import key_match, resolve
from dimweave.functions.fingerprint import fingerprint_of
from dimweave.operators.scd import guard, scd2
from dimweave.operators.versions import is_current


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def unique_batch(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct batch rows, failing the job when a key has two different rows."""
    keys = resolve(batch, keys)
    rows = batch.distinct()
    per_key = Window.partitionBy(*[_c(k) for k in keys])
    counted = rows.withColumn("__rows", F.count(F.lit(1)).over(per_key))
    return counted.filter(guard(F.col("__rows") > 1, "conflicting batch rows for key", keys)).drop("__rows")


def scd3(target: DataFrame, batch: DataFrame, keys: list[str], column: str,
         previous: str | None = None) -> DataFrame:
    """Type 3: one row per key; a change of ``column`` moves its old value to ``previous``.

    Keys only in the target stay as they are; new keys get ``previous`` NULL; keys in both take
    the batch's values, with ``previous`` = the target's ``column`` when it differs (null-safe,
    text exact), else the target's ``previous``. Applying a batch twice equals applying it once.
    """
    previous = previous or f"prev_{column}"
    keys = resolve(target, keys)
    column = resolve(target, [column])[0]
    names = [c for c in target.columns if c != previous]
    incoming = unique_batch(batch.select(*[_c(c).alias(n) for c, n in zip(resolve(batch, names), names)]), keys)
    t = target.withColumn("__in_target", F.lit(True)).alias("t")
    b = incoming.withColumn("__in_batch", F.lit(True)).alias("b")
    cond = None
    for k in keys:
        eq = F.col(f"t.`{k}`").eqNullSafe(F.col(f"b.`{k}`"))
        cond = eq if cond is None else cond & eq
    joined = t.join(b, cond, "full_outer")
    in_batch = F.col("b.__in_batch").isNotNull()
    in_target = F.col("t.__in_target").isNotNull()
    changed = ~F.col(f"t.`{column}`").eqNullSafe(F.col(f"b.`{column}`"))
    prev = (F.when(~in_batch, F.col(f"t.`{previous}`"))
            .when(~in_target, F.lit(None))
            .when(changed, F.col(f"t.`{column}`"))
            .otherwise(F.col(f"t.`{previous}`")))
    return joined.select(
        *[F.when(in_batch, F.col(f"b.`{n}`")).otherwise(F.col(f"t.`{n}`")).alias(n) for n in names],
        prev.cast(target.schema[previous].dataType).alias(previous))


def profiles(rows: DataFrame, volatile: list[str], key_name: str = "profile_key") -> DataFrame:
    """Distinct combinations of the volatile columns, keyed by their fingerprint."""
    cols = resolve(rows, volatile)
    distinct = rows.select(*[_c(c) for c in cols]).distinct()
    return distinct.select(fingerprint_of([distinct.schema[c] for c in cols]).alias(key_name), *[_c(c) for c in cols])


def scd4(current: DataFrame, batch: DataFrame, keys: list[str], volatile: list[str],
         key_name: str = "profile_key") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Type 4 split of current rows and a batch.

    Returns (mini-dimension, base rows, key map): the mini-dimension holds one row per distinct
    volatile combination occurring in either input, keyed by its fingerprint; base rows are the
    Type 1 result without the volatile columns; the key map assigns each key the profile of its
    batch row if present, else of its current row.
    """
    keys = resolve(current, keys)
    incoming = unique_batch(batch, keys)
    vol = resolve(current, volatile)
    mini = profiles(current.select(*[_c(c) for c in vol]).unionByName(incoming.select(*[_c(c) for c in vol])),
                    vol, key_name)
    merged = type1_latest(current, incoming, keys)
    key_of = fingerprint_of([merged.schema[c] for c in vol])
    base = merged.select(*[_c(c) for c in merged.columns if c not in vol])
    key_map = merged.select(*[_c(k) for k in keys], key_of.alias(key_name))
    return mini, base, key_map


def type1_latest(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the batch row when the key is in the batch, else the current row."""
    names = current.columns
    probe = incoming.select(*[_c(k) for k in resolve(incoming, keys)]).distinct()
    kept = current.join(probe, key_match(current, probe, keys), "left_anti")
    return kept.unionByName(incoming.select(*[_c(c).alias(n) for c, n in zip(resolve(incoming, names), names)]))


def scd5(current: DataFrame, batch: DataFrame, keys: list[str], volatile: list[str],
         key_name: str = "current_profile_key") -> tuple[DataFrame, DataFrame]:
    """Type 5: the Type 4 split with the current profile key kept on each base row.

    Returns (mini-dimension, base rows with ``key_name``).
    """
    keys = resolve(current, keys)
    incoming = unique_batch(batch, keys)
    vol = resolve(current, volatile)
    mini = profiles(current.select(*[_c(c) for c in vol]).unionByName(incoming.select(*[_c(c) for c in vol])), vol)
    merged = type1_latest(current, incoming, keys)
    key_of = fingerprint_of([merged.schema[c] for c in vol])
    base = merged.select(*[_c(c) for c in merged.columns if c not in vol], key_of.alias(key_name))
    return mini, base


def scd6(target: DataFrame, batch: DataFrame, keys: list[str], column: str, ctx: LoadContext,
         current_name: str | None = None, **scd2_options) -> DataFrame:
    """Type 6: the Type 2 merge plus ``current_<column>`` on every version of a key.

    ``current_<column>`` is the value of ``column`` on the key's current version in the result,
    NULL when the key has none.
    """
    current_name = current_name or f"current_{column}"
    merged = scd2(target, batch, keys, ctx, **scd2_options)
    keys = resolve(merged, keys)
    per_key = Window.partitionBy(*[_c(k) for k in keys])
    col = resolve(merged, [column])[0]
    return merged.withColumn(current_name, F.max(F.when(is_current(ctx.audit), _c(col))).over(per_key))
