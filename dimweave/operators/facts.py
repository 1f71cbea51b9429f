"""Facts that point to versions of a dimension by lasting surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimweave.context import CURRENT_FLAG, AuditColumns, LoadContext, timestamp_lit, utc
from dimweave.functions.compare import resolve, row_struct
from dimweave.operators.reports import as_of_join
from dimweave.sources.warehouse import durable

#: Flags a placeholder: a member that facts name but the dimension does not have yet.
INFERRED = "inferred"
#: Before all versions: facts without a time are looked up here, where only placeholders are valid.
NEVER = utc(1)
FOREVER = datetime(9999, 12, 31, 23, 59, 59, 999_999)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _same(names: list[str]) -> list[Column]:
    return [_c(n).eqNullSafe(F.col(f"__on{i}")) for i, n in enumerate(names)]


def _named(df: DataFrame, names: list[str], *more: str) -> DataFrame:
    return df.select(*[_c(n).alias(f"__on{i}") for i, n in enumerate(names)], *more)


def number_members(members: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """``members``, distinct rows, with a whole number ``key`` for each that never changes.

    Members in ``known``, which has their columns and ``key``, keep their number. The others get the
    numbers after the largest one: each task numbers its own rows, and only the tasks' counts meet.
    """
    names, new = members.columns, members
    if known is not None:
        known = known.select(*[_c(n) for n in names], _c(key)).distinct()
        new = members.join(_named(known, names), _same(names), "left_anti")
    last = 0 if known is None else known.agg(F.max(key)).first()[0] or 0
    number = F.monotonically_increasing_id()  # the task's number, then 33 bits for the row's within it
    new = durable(new.withColumn("__id", number)).withColumn("__task", F.shiftright("__id", 33))
    tasks = sorted((row["__task"], row["count"]) for row in new.groupBy("__task").count().collect())
    offsets = []
    for task, count in tasks:
        offsets.append((task, last + 1))
        last += count
    first = members.sparkSession.createDataFrame(offsets, "__task bigint, __first bigint")
    within = F.col("__id") - F.shiftleft("__task", 33)
    numbered = new.join(F.broadcast(first), "__task").select(*[_c(n) for n in names], (F.col("__first") + within).alias(key))
    if known is None:
        return numbered
    kept = known.join(_named(members, names), _same(names), "left_semi")
    return kept.unionByName(numbered)


def key_dimension(history: DataFrame, facts: DataFrame, keys: list[str], known: DataFrame | None, ctx: LoadContext,
                  key: str = "version_key") -> DataFrame:
    """The versions of ``history`` with a lasting ``key``, and a placeholder for each member only facts know.

    Rows share a key exactly when they agree in ``keys`` and start. ``known`` is an earlier result: its
    keys are kept, and so are its placeholders until their member gets a version. A placeholder has the
    flag ``inferred``, no start and no values besides its keys.
    """
    a = ctx.audit
    keys = resolve(history, keys)
    members = history.select(*[_c(k) for k in keys]).distinct()
    named = facts.select(*[_c(c).alias(k) for c, k in zip(resolve(facts, keys), keys)]).distinct()
    if known is not None:
        named = named.union(known.where(INFERRED).select(*[_c(k) for k in keys])).distinct()
    unknown = named.join(_named(members, keys), _same(keys), "left_anti")
    none = F.lit(None).cast("timestamp").alias(a.start)
    versions = history.select(*[_c(k) for k in keys], _c(a.start)).distinct()
    numbers = number_members(versions.unionByName(unknown.select("*", none)), known, key)
    # Placeholders are the only numbered members without a start.
    numbers = _named(durable(numbers), [*keys, a.start], key)
    keyed = history.join(numbers, _same([*keys, a.start])).select(*[_c(c) for c in history.columns], _c(key), F.lit(False).alias(INFERRED))
    placed = {a.batch: F.lit(ctx.batch_id), a.flag: F.lit(CURRENT_FLAG), a.updated: ctx.as_of_lit()}
    placed |= {k: F.col(f"__on{i}") for i, k in enumerate(keys)}
    placeholders = numbers.where(F.col(f"__on{len(keys)}").isNull()).select(
        *[placed.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in history.schema.fields],
        _c(key), F.lit(True).alias(INFERRED))
    return keyed.unionByName(placeholders)


def point_facts(facts: DataFrame, dimension: DataFrame, ids: list[str], keys: list[str], at: str,
                key: str = "version_key", audit: AuditColumns | None = None, **options) -> DataFrame:
    """Each fact once, with the ``key`` and start (``version_start``) of the version valid at its time ``at``.

    ``dimension`` is a result of ``key_dimension``. Facts equal in ``ids`` are copies. Of several valid versions
    the one with the greatest start and end wins. A fact of a placeholder has its key, is ``inferred`` and
    has no ``version_start``, whatever its time; a fact that no version covers has neither. ``options``
    are those of ``as_of_join``, which keeps accounts with very many facts from landing in one task.
    """
    a = audit or AuditColumns()
    keys, ids = resolve(facts, keys), resolve(facts, ids)
    # Dealt by member once, for the copies here and for the order by time that follows.
    versions = dimension.select(
        *[_c(c).alias(k) for c, k in zip(resolve(dimension, keys), keys)], _c(key), INFERRED,
        F.when(F.col(INFERRED), timestamp_lit(NEVER)).otherwise(_c(a.start)).alias(a.start),
        F.when(F.col(INFERRED), timestamp_lit(FOREVER)).otherwise(_c(a.end)).alias(a.end)).repartition(*[_c(k) for k in keys]).distinct()
    dated = facts.withColumn("__time", F.coalesce(_c(at).cast("timestamp"), timestamp_lit(NEVER)))
    found = as_of_join(dated, versions, keys, "__time", [key, INFERRED, a.start, a.end], a, **options)
    others = [c for c in facts.columns if c not in ids]
    # Copies and overlapping versions meet in one aggregation.
    best = found.groupBy(*[_c(i) for i in ids]).agg(
        F.max_by(row_struct([*others, key, INFERRED, a.start]), row_struct([a.start, a.end])).alias("__best"))
    inferred = F.coalesce(F.col("__best").getField(INFERRED), F.lit(False))
    return best.select(*[_c(i) for i in ids], *[F.col("__best").getField(c).alias(c) for c in [*others, key]],
                       F.when(~inferred, F.col("__best").getField(a.start)).alias("version_start"), inferred.alias(INFERRED))
