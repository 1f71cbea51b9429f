"""Control-table loads that set bad source rows aside instead of failing on them.

A source row is bad if a value of it is no valid number of the target's type, or would become NULL as
a date or time; in a Type 2 load also if good rows of its key differ. Bad rows are kept whole, with
all their problems, in a quarantine table for each source; all other rows are loaded by the rules of
``plans.loads``. A rerun skips what an earlier run finished.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.context import LoadContext
from dimweave.functions.compare import map_columns, resolve, with_entries
from dimweave.functions.conform import conform, conversion_problems, convert, problem, to_text
from dimweave.plans.loads import LoadSpec, apply_spec, check_all, finished_loads, load_id
from dimweave.sources.warehouse import Warehouse, durable, split_name

PROBLEMS, LOAD = "load_problems", "load_id"


def quarantine_name(source: str) -> str:
    return f"quarantine.{'__'.join(split_name(source))}"


def checked_rows(source: DataFrame, schema: T.StructType, spec: LoadSpec, ctx: LoadContext) -> DataFrame:
    """The source's rows with all their problems in ``load_problems``; good rows have none.

    ``schema`` holds the target's business columns. A source row of a Type 2 load whose key has
    different good rows has one problem, in the (first) key column.
    """
    rows = source.withColumn(PROBLEMS, conversion_problems(source, schema, spec.formats, ctx.window_start))
    if spec.strategy != "Type2":
        return rows
    is_good = F.size(PROBLEMS) == 0
    good = conform(rows.where(is_good), schema, spec.formats, ctx.window_start)
    keys = resolve(good, list(spec.keys))
    # Equal rows are combined first, so a key with very many copies costs no more than any other.
    clashing = (with_entries(good, map_columns(schema)).distinct().groupBy(*[F.col(f"`{k}`") for k in keys]).count()
                .where("count > 1").select(*[F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(keys)], F.lit(True).alias("__clash")))
    own = resolve(source, keys)
    same_key = [F.when(is_good, convert(F.col(f"`{c}`"), source.schema[c].dataType, good.schema[k].dataType, k,
                                        spec.formats.get(k.lower()), ctx.window_start)).eqNullSafe(F.col(f"__k{i}"))
                for i, (c, k) in enumerate(zip(own, keys))]
    clash = F.array(problem(keys[0], F.col(f"`{own[0]}`"), source.schema[own[0]].dataType))
    joined = rows.join(clashing, reduce(lambda a, b: a & b, [*same_key, is_good]), "left")
    return joined.select(*[F.col(f"`{c}`") for c in source.columns],
                         F.when(F.col("__clash"), clash).otherwise(F.col(PROBLEMS)).alias(PROBLEMS))


def run_with_quarantine(wh: Warehouse, specs: list[LoadSpec], ctx: LoadContext) -> DataFrame:
    """Validate every spec, then load each source's good rows in ``seq`` order.

    Returns one row for each bad source row and problem: ``seq``, ``source``, ``row_key`` (the source's
    first column as text), ``column_name`` and ``value``.
    """
    check_all(wh, specs, ctx)
    done = finished_loads(wh, specs, ctx)
    reports = []
    for spec in sorted(specs, key=lambda s: s.seq):
        source, target, load = wh.read(spec.source), wh.read(spec.target), load_id(spec, ctx)
        table = quarantine_name(spec.source)
        if spec.seq not in done:
            schema = T.StructType([f for f in target.schema.fields if f.name.lower() not in ctx.audit.lowered()])
            rows = durable(checked_rows(source, schema, spec, ctx))
            bad = rows.where(F.size(PROBLEMS) > 0).withColumn(LOAD, F.lit(load))
            wh.create(table, bad.schema)
            wh.append_once(table, bad, load, "Quarantine")
            apply_spec(wh, spec, ctx, rows.where(F.size(PROBLEMS) == 0).drop(PROBLEMS))
        if wh.exists(table):
            first = source.schema.fields[0]
            reports.append(wh.read(table).where(F.col(LOAD) == load).select(
                F.lit(spec.seq).cast("bigint").alias("seq"), F.lit(spec.source).alias("source"),
                to_text(F.col(f"`{first.name}`"), first.dataType).alias("row_key"), F.inline(PROBLEMS)))
    return reduce(DataFrame.unionByName, reports)
