"""Operators on the versions of a Type 2 dimension: split, expire, open, sequence and combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.context import CURRENT_FLAG, HISTORY_FLAG, AuditColumns, LoadContext
from dimweave.functions.compare import resolve
from dimweave.functions.fingerprint import fingerprint_of
from dimweave.operators import skew
from dimweave.sources.warehouse import durable


def business_names(df: DataFrame, audit: AuditColumns) -> list[str]:
    """Names of the business columns of a versioned table, in table order."""
    audit_names = audit.lowered()
    return [c for c in df.columns if c.lower() not in audit_names]


def business_schema(df: DataFrame, audit: AuditColumns) -> T.StructType:
    audit_names = audit.lowered()
    return T.StructType([f for f in df.schema.fields if f.name.lower() not in audit_names])


def business_columns(df: DataFrame, audit: AuditColumns | None = None) -> DataFrame:
    """The table without its six audit columns."""
    audit = audit or AuditColumns()
    return df.select(*[F.col(f"`{c}`") for c in business_names(df, audit)])


def is_current(audit: AuditColumns):
    """Current versions carry exactly the flag ``Y``; NULL, ``y`` and anything else are history."""
    return F.col(f"`{audit.flag}`").eqNullSafe(F.lit(CURRENT_FLAG))


def current_rows(df: DataFrame, audit: AuditColumns | None = None) -> DataFrame:
    audit = audit or AuditColumns()
    return df.filter(is_current(audit))


def history_rows(df: DataFrame, audit: AuditColumns | None = None) -> DataFrame:
    """Every version not flagged exactly ``Y``: carried forward untouched by every load."""
    audit = audit or AuditColumns()
    return df.filter(~is_current(audit))


def expire_versions(df: DataFrame, ctx: LoadContext) -> DataFrame:
    """Close versions at the load time: flag ``N``, end and update time ``as_of``."""
    a = ctx.audit
    return df.withColumns({
        a.flag: F.lit(HISTORY_FLAG),
        a.end: ctx.as_of_lit(),
        a.updated: ctx.as_of_lit(),
    })


def open_versions(df: DataFrame, ctx: LoadContext, with_fingerprint: bool = False) -> DataFrame:
    """Turn business rows into open versions carrying the load's audit values."""
    a = ctx.audit
    audit = {}
    if with_fingerprint:
        audit[a.fingerprint] = fingerprint_of(df.schema.fields)
    audit.update({
        a.batch: F.lit(ctx.batch_id),
        a.flag: F.lit(CURRENT_FLAG),
        a.start: ctx.as_of_lit(),
        a.end: ctx.open_end_lit(),
        a.updated: ctx.as_of_lit(),
    })
    return df.select("*", *[v.alias(k) for k, v in audit.items()])


def combine(*parts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Union of version sets, columns matched by name ignoring case, in the first part's order.

    A part lacking one of the columns raises; columns a part has beyond them are not kept.
    """
    if not parts:
        raise ValueError("nothing to combine")
    names = columns or parts[0].columns
    aligned = []
    for part in parts:
        cols = resolve(part, names)
        aligned.append(part.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(cols, names)]))
    result = aligned[0]
    for part in aligned[1:]:
        result = result.unionByName(part)
    return result


def sequence_versions(df: DataFrame, keys: list[str], order_by: list[str], ctx: LoadContext,
                      effective: str | None = None, split_hot_keys: bool = True,
                      hot_key_rows: int | None = None) -> DataFrame:
    """Chain the rows of each key into versions: each closed by its successor, the last open.

    Exact repeat rows count once. Rows are ordered per key by ``order_by`` (which should make
    the order unique); ``startdate`` is the row's ``effective`` value, or the load time when
    none is given; ``enddate`` is the next row's start, or the open end for the last row,
    which alone is flagged current. No row is dropped.

    Keys holding more than a fair share of the rows are cut into ranges of the order
    columns (see ``operators.skew``); the last row of a range is closed by the first row of the
    next range, taken from a per-range summary.
    """
    a = ctx.audit
    keys, order_by = resolve(df, keys), resolve(df, order_by)
    rows = df.distinct()
    eff = resolve(df, [effective])[0] if effective else None
    start = F.col(f"`{eff}`").cast(T.TimestampType()) if eff else ctx.as_of_lit()
    order_row = F.struct(*[F.col(f"`{c}`") for c in order_by])

    def chained(part: DataFrame, extra_partition: list[str]) -> DataFrame:
        w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys + extra_partition]).orderBy(
            *[F.col(f"`{c}`") for c in order_by])
        return part.withColumns({"__start": start, "__next": F.lead(start).over(w)})

    hot = None
    if split_hot_keys:
        hot = skew.find_hot_keys(df, keys, order_by, min_rows=hot_key_rows or skew.MIN_HOT_ROWS)
    if hot is None:
        linked = chained(rows, [])
    else:
        cold, warm = skew.split_rows(rows, hot)
        # The hot keys' rows are read twice below (ranges and their summary): materialize once.
        warm = durable(warm)
        warm = warm.withColumn(skew.BUCKET, hot.bucket(*[F.col(f"`{c}`") for c in order_by]))
        warm = chained(warm, [skew.BUCKET])
        by_range = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(skew.BUCKET)
        firsts = (warm.groupBy(*keys, skew.BUCKET).agg(F.min_by("__start", order_row).alias("__first"))
                  .withColumn("__next_range", F.lead("__first").over(by_range)))
        warm = skew.attach(warm, firsts, keys + [skew.BUCKET], ["__next_range"])
        warm = warm.withColumn("__next", F.coalesce("__next", "__next_range"))
        linked = chained(cold, []).unionByName(warm.select(*rows.columns, "__start", "__next"))
    is_last = F.col("__next").isNull()
    return linked.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.when(is_last, F.lit(CURRENT_FLAG)).otherwise(F.lit(HISTORY_FLAG)).alias(a.flag),
        F.col("__start").alias(a.start),
        F.when(is_last, ctx.open_end_lit()).otherwise(F.col("__next")).alias(a.end),
    )
