"""Load strategies for dimension tables: Type 1 upsert, Type 2 merge and transactional Type 2.

Plan shape. A merge needs, per key, the current versions and the batch rows side by side.
Rather than a chain of joins and set differences, both merges here union the current
versions with the (deduplicated) batch and evaluate window functions partitioned by the key:
one shuffle of the current rows and the batch, one sort, and every decision per row. History
versions are never shuffled; they are filtered from the target and unioned back unchanged.
Batch deduplication is a hash aggregate, so map-side partial aggregation collapses repeated
rows before they reach the shuffle. Conflicts (two different batch rows for one key, or for
one key and order in a transactional batch) are raised lazily with ``raise_error`` inside an
output column, so column pruning cannot drop the check.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.context import CURRENT_FLAG, HISTORY_FLAG, LoadContext
from dimweave.functions.compare import (
    key_match, map_columns, ordered_entries, resolve, row_struct, with_entries, with_maps,
)
from dimweave.functions.conform import conform
from dimweave.functions.fingerprint import fingerprint_of
from dimweave.operators.skew import (
    BOUNDS, BUCKET, MIN_HOT_ROWS, ROWS_PER_TASK, attach, deal, find_hot_keys, key_profile, measured_keys, split_rows,
)
from dimweave.operators.versions import business_schema, current_rows, expire_versions, history_rows
from dimweave.sources.warehouse import durable

ROLE = "__role"          # 0: a current version of the target, 1: a batch row
EXISTING, INCOMING = 0, 1


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def scd1(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Type 1 upsert: target rows whose key is absent from the batch, plus every batch row.

    No history and no audit columns; repeated batch rows are all kept. The batch is converted
    to the target's schema first.
    """
    batch = conform(batch, target.schema)
    keys = resolve(target, keys)
    probe = batch.select(*[_c(k) for k in keys]).distinct()
    kept = target.join(probe, key_match(target, probe, keys), "left_anti")
    return kept.unionByName(batch)


def _typed_nulls(schema: T.StructType, names: list[str]) -> list[Column]:
    by_name = {f.name: f.dataType for f in schema.fields}
    return [F.lit(None).cast(by_name[n]).alias(n) for n in names]


def _conflict(message: str, keys: list[str]) -> Column:
    key_text = F.concat_ws(", ", *[F.coalesce(_c(k).cast("string"), F.lit("NULL")) for k in keys])
    return F.raise_error(F.concat(F.lit(message + ": "), key_text))


def guard(bad: Column, message: str, keys: list[str]) -> Column:
    """A filter condition that fails the job on rows where ``bad`` holds and keeps the rest.

    Being part of a filter, the check survives column pruning (a projected check would be
    dropped by, for example, a count of the result).
    """
    return F.when(bad, _conflict(message, keys)).otherwise(F.lit(True))


def scd2(target: DataFrame, batch: DataFrame, keys: list[str], ctx: LoadContext,
         tracked: list[str] | None = None, full: bool = False,
         formats: dict[str, str] | None = None, split_untouched: bool = True) -> DataFrame:
    """Type 2 merge of a batch into a versioned target; returns the whole new table.

    Per key of the batch (null-safe): if a current version equals the batch row in every
    business column (NULL equals NULL, text exact), nothing changes; otherwise the current
    versions are expired at ``as_of`` and the batch row opens a new version. History,
    unchanged and absent keys pass unchanged. Exact repeat batch rows count once; two
    different rows for one key fail the job.

    ``tracked``: only changes in these columns open a version; a change in other columns
    overwrites the current version in place (new values, fingerprint and update time).
    ``full``: the batch is the complete set of live keys, so current versions of absent keys
    are expired too.

    MAP columns (not as keys, and without maps inside) are equal when they hold the same entries
    in any order.

    ``split_untouched``: when the batch's distinct keys provably fit the session's broadcast
    threshold, current versions are split by a broadcast semi/anti-join on those keys first,
    and only the touched ones are shuffled; a small daily batch then never moves the dimension.
    """
    a = ctx.audit
    biz = business_schema(target, a)
    names = [f.name for f in biz.fields]
    keys = resolve(target, keys)
    values = [n for n in names if n not in keys]
    tracked_values = [n for n in resolve(target, tracked) if n not in keys] if tracked else None
    audit_names = a.names()
    all_names = target.columns

    # Maps are compared as ordered entries and become maps again in the result.
    maps = {f.name for f in biz.fields if isinstance(f.dataType, T.MapType)}
    incoming = conform(batch, biz, formats, ctx.window_start)
    incoming = incoming.withColumns({n: ordered_entries(_c(n)) for n in maps}).distinct()
    existing = current_rows(target, a)
    history = history_rows(target, a)
    passed = None
    if split_untouched:
        # Current versions of keys the batch does not touch need no shuffle: they pass as they
        # are (or close, for a full snapshot) beside a map-side anti-join with the batch keys.
        batch_keys = measured_keys(incoming, keys, raw=batch)
        if batch_keys is not None:
            untouched = attach(existing, batch_keys, keys, [], "left_anti")
            existing = attach(existing, batch_keys, keys, [], "left_semi")
            passed = expire_versions(untouched, ctx) if full else untouched
            history = history.unionByName(passed.select(*[_c(n) for n in all_names]))

    existing = existing.withColumns({n: ordered_entries(_c(n)) for n in maps})
    both = (existing.select(*[_c(n) for n in all_names], F.lit(EXISTING).alias(ROLE))
            .unionByName(incoming.select(*[_c(n) for n in names],
                                         *_typed_nulls(target.schema, audit_names),
                                         F.lit(INCOMING).alias(ROLE))))

    per_key = Window.partitionBy(*[_c(k) for k in keys])
    is_existing = F.col(ROLE) == EXISTING
    row = row_struct(values)
    both = both.withColumns({
        "__incoming_rows": F.sum(F.col(ROLE)).over(per_key),
        "__incoming": F.max(F.when(~is_existing, row)).over(per_key),
    })
    same = is_existing & row.eqNullSafe(F.col("__incoming"))
    both = both.withColumn("__any_same", F.max(same.cast("int")).over(per_key))
    if tracked_values is not None:
        tracked_row = row_struct(tracked_values)
        incoming_tracked = F.struct(*[F.col("__incoming").getField(v).alias(v) for v in tracked_values])
        tsame = is_existing & tracked_row.eqNullSafe(incoming_tracked)
        both = both.withColumns({"__tsame": tsame, "__any_tsame": F.max(tsame.cast("int")).over(per_key)})
    else:
        both = both.withColumns({"__tsame": F.lit(False), "__any_tsame": F.lit(0)})

    has_incoming = F.col("__incoming_rows") > 0
    unchanged = F.col("__any_same") == 1
    update_in_place = is_existing & has_incoming & ~unchanged & F.col("__tsame")
    expire = is_existing & ((has_incoming & ~unchanged & ~F.col("__tsame")) | (F.lit(full) & ~has_incoming))
    open_new = ~is_existing & ~unchanged & (F.col("__any_tsame") == 0)
    keep = is_existing & ~update_in_place & ~expire

    conflict = guard(F.col("__incoming_rows") > 1, "conflicting batch rows for key", keys)
    both = both.filter(conflict & (keep | update_in_place | expire | open_new)).select(
        *[F.when(update_in_place, F.col("__incoming").getField(n)).otherwise(_c(n)).alias(n) if n in values
          else _c(n) for n in names],
        *[_c(n) for n in audit_names],
        expire.alias("__expire"), open_new.alias("__open"), update_in_place.alias("__update"))

    # The fingerprint is computed after the projection above, so updated rows hash new values.
    expire_c, open_c, update_c = F.col("__expire"), F.col("__open"), F.col("__update")
    fingerprint = fingerprint_of([both.schema[n] for n in names])
    merged = both.select(
        *[F.map_from_entries(_c(n)).alias(n) if n in maps else _c(n) for n in names],
        F.when(open_c | update_c, fingerprint).otherwise(_c(a.fingerprint)).alias(a.fingerprint),
        F.when(open_c, F.lit(ctx.batch_id)).otherwise(_c(a.batch)).alias(a.batch),
        F.when(open_c, F.lit(CURRENT_FLAG)).when(expire_c, F.lit(HISTORY_FLAG)).otherwise(_c(a.flag)).alias(a.flag),
        F.when(open_c, ctx.as_of_lit()).otherwise(_c(a.start)).alias(a.start),
        F.when(open_c, ctx.open_end_lit()).when(expire_c, ctx.as_of_lit()).otherwise(_c(a.end)).alias(a.end),
        F.when(open_c | expire_c | update_c, ctx.as_of_lit()).otherwise(_c(a.updated)).alias(a.updated),
    )
    return history.select(*[_c(n) for n in all_names]).unionByName(merged.select(*[_c(n) for n in all_names]))


def scd2_transactional(target: DataFrame, batch: DataFrame, keys: list[str], order_by: list[str],
                       ctx: LoadContext, effective: str | None = None,
                       tracked: list[str] | None = None, formats: dict[str, str] | None = None,
                       split_hot_keys: bool = True, hot_key_rows: int = MIN_HOT_ROWS,
                       split_untouched: bool = True) -> DataFrame:
    """Type 2 load of a batch holding several changes per key, in ``order_by`` order.

    Per key, the current version comes first, then the batch rows in order. With
    ``effective``, batch rows dated at or before the current version's start are ignored
    (so replaying a loaded batch changes nothing) and versions start at their effective
    value; without it every version opened by the run starts at ``as_of``. A row equal in all
    business columns to the row before it is dropped. If rows survive, the current version
    closes where the first survivor starts, each survivor opens a version closed by the next,
    and the last stays open and current. Exact repeat rows count once; two different rows for
    one key and order fail the job. Order and effective columns are not stored. MAP columns are
    equal when they hold the same entries in any order.

    ``tracked``: consecutive survivors equal in the tracked columns form one version, which
    takes the values of its last row; a run that continues the current version updates it in
    place, keeping its start and batch id.

    ``split_hot_keys``: keys holding more than a fair share of the batch are cut into ranges of
    the order columns and sequenced range by range (see ``operators.skew``), so that no
    single task orders a hot key's rows alone; ``hot_key_rows`` is the least row count that
    makes a key hot.

    ``split_untouched``: as in ``scd2``, current versions of keys absent from a batch whose keys
    fit the broadcast threshold pass through without a shuffle.
    """
    a = ctx.audit
    biz = business_schema(target, a)
    names = [f.name for f in biz.fields]
    keys = resolve(target, keys)
    values = [n for n in names if n not in keys]
    source_order = resolve(batch, order_by)
    source_effective = resolve(batch, [effective])[0] if effective else None
    extra = [c for c in source_order + ([source_effective] if source_effective else []) if c.lower() not in {n.lower() for n in names}]
    extra = list(dict.fromkeys(extra))
    maps = map_columns(biz)
    raw = conform(batch, biz, formats, ctx.window_start, keep=extra)
    incoming = with_entries(raw, maps)
    lower_to_incoming = {c.lower(): c for c in incoming.columns}
    order_cols = [lower_to_incoming[c.lower()] for c in source_order]
    eff_col = lower_to_incoming[source_effective.lower()] if source_effective else None
    if eff_col:
        key_text = F.concat_ws(", ", *[_c(k).cast("string") for k in keys])
        undated = F.raise_error(F.concat(F.lit(f"{eff_col} is NULL in a change of key "), key_text)).cast("boolean")
        incoming = incoming.filter(F.when(_c(eff_col).isNull(), undated).otherwise(True))

    existing = current_rows(target, a)
    history = history_rows(target, a)
    all_names = target.columns
    # One aggregation over the batch's keys decides both the untouched split and the hot keys.
    profile = key_profile(raw, keys) if split_untouched or split_hot_keys else None
    batch_keys = None
    if split_untouched:
        batch_keys = measured_keys(incoming, keys, profile=profile)
        if batch_keys is not None:
            history = history.unionByName(attach(existing, batch_keys, keys, [], "left_anti"))
            existing = attach(existing, batch_keys, keys, [], "left_semi")
    tasks = None
    if profile is not None and profile.rows > ROWS_PER_TASK:
        touched = existing.count() if batch_keys is None else profile.keys
        tasks = ceil((profile.rows + touched) / ROWS_PER_TASK)
    existing = with_entries(existing, maps)
    biz = business_schema(existing, a)
    plan = _Sequence(target=target, biz=biz, keys=keys, values=values, order_cols=order_cols, eff_col=eff_col,
                     ctx=ctx, tracked=resolve(target, tracked) if tracked else None, tasks=tasks)
    hot = None
    if split_hot_keys:
        hot = find_hot_keys(raw, keys, order_cols, min_rows=hot_key_rows, profile=profile)
    if not split_hot_keys:
        # Any key may have very many copies of a row: they are combined before they are shuffled.
        incoming = incoming.distinct()
    if hot is None:
        out = _sequence(plan, existing, incoming)
    else:
        # The ordered pass drops copies itself; only hot keys can have many.
        cold_in, hot_in = split_rows(incoming, hot)
        hot_in = hot_in.drop(BOUNDS).distinct()
        hot_in = attach(hot_in, hot.bounds, keys, [BOUNDS], "inner")
        # The hot keys' rows feed several summaries below: materialize them once, with their range instead of all bounds.
        hot_in = durable(hot_in.withColumn(BUCKET, hot.bucket(*[_c(c) for c in order_cols])).drop(BOUNDS))
        cold_ex = attach(existing, hot.bounds, keys, [], "left_anti")
        hot_ex = attach(existing, hot.bounds, keys, [], "left_semi")
        out = _sequence(plan, cold_ex, cold_in).unionByName(_sequence_hot(plan, hot_ex, hot_in))
    out = with_maps(out.select(*[_c(n) for n in all_names]), maps)
    return history.select(*[_c(n) for n in all_names]).unionByName(out)


@dataclass(frozen=True)
class _Sequence:
    """What the ordered passes of a transactional load need to know about it."""

    target: DataFrame
    biz: T.StructType
    keys: list[str]
    values: list[str]
    order_cols: list[str]
    eff_col: str | None
    ctx: LoadContext
    tracked: list[str] | None
    tasks: int | None = None

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.biz.fields]

    def start_of(self) -> Column:
        return F.col("__eff") if self.eff_col else self.ctx.as_of_lit()

    def new_versions(self, rows: DataFrame, next_start: Column) -> DataFrame:
        """Survivors as versions: closed by ``next_start``, open and current when it is NULL."""
        a, ctx = self.ctx.audit, self.ctx
        is_last = next_start.isNull()
        return rows.select(
            *[_c(n) for n in self.names],
            fingerprint_of(self.biz.fields).alias(a.fingerprint),
            F.lit(ctx.batch_id).alias(a.batch),
            F.when(is_last, F.lit(CURRENT_FLAG)).otherwise(F.lit(HISTORY_FLAG)).alias(a.flag),
            self.start_of().alias(a.start),
            F.coalesce(next_start, ctx.open_end_lit()).alias(a.end),
            ctx.as_of_lit().alias(a.updated))

    def closed_current(self, rows: DataFrame, survivors: Column, first_start: Column) -> DataFrame:
        """Current versions: unchanged without survivors, else closed where the first one starts."""
        a, ctx = self.ctx.audit, self.ctx
        moved = survivors > 0
        fingerprint = _c(a.fingerprint)
        if self.tracked:  # every run of tracked values is fingerprinted anew once the batch touches its key
            fingerprint = F.when(moved, fingerprint_of(self.biz.fields)).otherwise(fingerprint)
        return rows.select(
            *[_c(n) for n in self.names], fingerprint.alias(a.fingerprint), _c(a.batch),
            F.when(moved, F.lit(HISTORY_FLAG)).otherwise(_c(a.flag)).alias(a.flag),
            _c(a.start),
            F.when(moved, first_start).otherwise(_c(a.end)).alias(a.end),
            F.when(moved, ctx.as_of_lit()).otherwise(_c(a.updated)).alias(a.updated))


def _sequence(plan: _Sequence, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """One ordered pass per key over the current versions and the batch rows."""
    a, ctx, keys, values = plan.ctx.audit, plan.ctx, plan.keys, plan.values
    target, names = plan.target, plan.names
    audit_names = a.names()
    all_names = target.columns
    order_cols, eff_col = plan.order_cols, plan.eff_col
    ord_alias = [f"__o{i}" for i in range(len(order_cols))]
    order_types = {f.name: f.dataType for f in incoming.schema.fields}

    existing_t = existing.select(
        *[_c(n) for n in all_names],
        *[F.lit(None).cast(order_types[c]).alias(o) for c, o in zip(order_cols, ord_alias)],
        F.lit(None).cast(T.TimestampType()).alias("__eff"),
        F.lit(EXISTING).alias(ROLE))
    incoming_t = incoming.select(
        *[_c(n) for n in names], *_typed_nulls(target.schema, audit_names),
        *[_c(c).alias(o) for c, o in zip(order_cols, ord_alias)],
        (_c(eff_col).cast(T.TimestampType()) if eff_col else F.lit(None).cast(T.TimestampType())).alias("__eff"),
        F.lit(INCOMING).alias(ROLE))
    both = deal(existing_t.unionByName(incoming_t), plan.tasks, keys)

    key_cols = [_c(k) for k in keys]
    per_key = Window.partitionBy(*key_cols)
    ordered = per_key.orderBy(F.col(ROLE), _c(a.start), *[F.col(o) for o in ord_alias])
    is_existing = F.col(ROLE) == EXISTING

    if eff_col:
        current_start = F.max(F.when(is_existing, _c(a.start))).over(per_key)
        both = both.withColumn("__late", ~is_existing & current_start.isNotNull() & (F.col("__eff") <= current_start))
        both = both.filter(~F.col("__late"))

    row = row_struct(values)
    order_row = F.struct(*[F.col(o) for o in ord_alias])
    both = both.withColumns({
        "__prev_row": F.lag(row).over(ordered),
        "__prev_order": F.lag(order_row).over(ordered),
        "__prev_eff": F.lag(F.col("__eff")).over(ordered),
        "__prev_role": F.lag(F.col(ROLE)).over(ordered),
    })
    repeat = ~is_existing & row.eqNullSafe(F.col("__prev_row"))
    copy = repeat & F.col("__eff").eqNullSafe(F.col("__prev_eff"))
    clash = ~is_existing & (F.col("__prev_role") == INCOMING) & order_row.eqNullSafe(F.col("__prev_order")) & ~copy
    both = both.withColumn("__clash", clash).filter(~repeat | F.col("__clash"))

    start_of = plan.start_of()
    both = both.filter(guard(F.col("__clash"), "two different batch rows share key and order", keys))
    both = both.withColumns({
        "__survivors": F.sum(F.col(ROLE)).over(per_key),
        "__first_start": F.min(F.when(~is_existing, start_of)).over(per_key),
    })

    if plan.tracked:
        return _transactional_tracked(both, target, plan.biz, keys, values, plan.tracked, ordered, start_of, ctx)

    # One projection emits both the closed current versions and the new ones, so the sorted,
    # windowed rows are computed once.
    next_start = F.lead(start_of).over(ordered)
    moved = F.col("__survivors") > 0
    is_last = next_start.isNull()
    return both.select(
        *[_c(n) for n in names],
        F.when(is_existing, _c(a.fingerprint)).otherwise(fingerprint_of(plan.biz.fields)).alias(a.fingerprint),
        F.when(is_existing, _c(a.batch)).otherwise(F.lit(ctx.batch_id)).alias(a.batch),
        F.when(is_existing, F.when(moved, F.lit(HISTORY_FLAG)).otherwise(_c(a.flag)))
        .when(is_last, F.lit(CURRENT_FLAG)).otherwise(F.lit(HISTORY_FLAG)).alias(a.flag),
        F.when(is_existing, _c(a.start)).otherwise(start_of).alias(a.start),
        F.when(is_existing, F.when(moved, F.col("__first_start")).otherwise(_c(a.end)))
        .otherwise(F.coalesce(next_start, ctx.open_end_lit())).alias(a.end),
        F.when(is_existing & ~moved, _c(a.updated)).otherwise(ctx.as_of_lit()).alias(a.updated),
    )


def _sequence_hot(plan: _Sequence, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ordered pass for hot keys, each cut into ranges (``__bucket``) of its order columns.

    Within a (key, range) partition, ``lag`` and ``lead`` are exact except at the range edges.
    The first row of a range takes as its predecessor the last row of the previous range (or the
    key's current version); the last survivor of a range is closed by the first survivor of
    the next range that has one. Both come from per-range summaries, at most a few thousand
    rows per hot key, broadcast back to the rows.
    """
    a, keys, values = plan.ctx.audit, plan.keys, plan.values
    row = row_struct(values)
    order_row = F.struct(*[_c(c) for c in plan.order_cols])
    eff = _c(plan.eff_col).cast(T.TimestampType()) if plan.eff_col else F.lit(None).cast(T.TimestampType())
    current = (existing.groupBy(*[_c(k) for k in keys])
               .agg(F.max(_c(a.start)).alias("__cur_start"), F.max_by(row, _c(a.start)).alias("__cur_row"),
                    F.max_by(_c(a.batch), _c(a.start)).alias("__cur_batch")))
    rows = deal(incoming.withColumn("__eff", eff), plan.tasks, [*keys, BUCKET])
    rows = attach(rows, current, keys, ["__cur_start", "__cur_row", "__cur_batch"])
    if plan.eff_col:
        rows = rows.filter(F.col("__cur_start").isNull() | (F.col("__eff") > F.col("__cur_start")))

    in_range = Window.partitionBy(*[_c(k) for k in keys], F.col(BUCKET)).orderBy(*[_c(c) for c in plan.order_cols])
    by_range = Window.partitionBy(*[_c(k) for k in keys]).orderBy(BUCKET)
    rows = rows.withColumns({
        "__rn": F.row_number().over(in_range),
        "__prev_row": F.lag(row).over(in_range),
        "__prev_order": F.lag(order_row).over(in_range),
    })
    lasts = (rows.groupBy(*[_c(k) for k in keys], F.col(BUCKET)).agg(F.max_by(row, order_row).alias("__last"))
             .withColumn("__carry", F.lag("__last").over(by_range)).drop("__last"))
    rows = attach(rows, lasts, keys + [BUCKET], ["__carry"])
    previous = F.when(F.col("__rn") == 1, F.coalesce(F.col("__carry"), F.col("__cur_row"))).otherwise(F.col("__prev_row"))
    clash = (F.col("__rn") > 1) & order_row.eqNullSafe(F.col("__prev_order"))
    survivors = durable(rows.filter(guard(clash, "two different batch rows share key and order", keys)
                                    & ~row.eqNullSafe(previous)))
    survivors = deal(survivors, plan.tasks, [*keys, BUCKET])
    if plan.tracked:
        return _tracked_hot(plan, existing, survivors, in_range, by_range)

    start_of = plan.start_of()
    survivors = survivors.withColumn("__next", F.lead(start_of).over(in_range))
    firsts = (survivors.groupBy(*[_c(k) for k in keys], F.col(BUCKET))
              .agg(F.min_by(start_of, order_row).alias("__first"), F.count(F.lit(1)).alias("__n"))
              .withColumn("__next_range", F.lead("__first").over(by_range)))
    survivors = attach(survivors, firsts, keys + [BUCKET], ["__next_range"])
    opened = plan.new_versions(survivors, F.coalesce(F.col("__next"), F.col("__next_range")))

    per_key = (firsts.groupBy(*[_c(k) for k in keys])
               .agg(F.min_by("__first", BUCKET).alias("__first_start"), F.sum("__n").alias("__survivors")))
    closed = attach(existing, per_key, keys, ["__first_start", "__survivors"])
    current_out = plan.closed_current(closed, F.coalesce(F.col("__survivors"), F.lit(0)), F.col("__first_start"))
    return current_out.unionByName(opened)


def _tracked_hot(plan: _Sequence, existing: DataFrame, survivors: DataFrame, in_range: Window,
                 by_range: Window) -> DataFrame:
    """Tracked runs for hot keys whose survivors are sequenced per (key, range).

    A run of survivors equal in the tracked columns may span ranges. Each range learns from the
    ranges before it, through per-range summaries, the tracked values its first survivor
    continues (else the current version's) and where a run still open at its start began; it
    learns from the range after it whether that range's first survivor begins a run. A run that
    began at the current version updates it in place, keeping its start and batch id.
    """
    a, ctx, keys = plan.ctx.audit, plan.ctx, plan.keys
    key_cols = [_c(k) for k in keys]
    tracked_values = [t for t in plan.tracked if t in plan.values]
    tracked_row = row_struct(tracked_values)
    order_row = F.struct(*[_c(c) for c in plan.order_cols])
    start_of = plan.start_of()
    current_tracked = F.when(F.col("__cur_row").isNotNull(),
                             F.struct(*[F.col("__cur_row").getField(v).alias(v) for v in tracked_values]))

    lasts = (survivors.groupBy(*key_cols, F.col(BUCKET)).agg(F.max_by(tracked_row, order_row).alias("__last_t"))
             .withColumn("__carry_t", F.lag("__last_t").over(by_range)).drop("__last_t"))
    rows = attach(survivors, lasts, keys + [BUCKET], ["__carry_t"])
    rows = rows.withColumns({"__srn": F.row_number().over(in_range), "__prev_t": F.lag(tracked_row).over(in_range)})
    before = F.when(F.col("__srn") == 1, F.coalesce(F.col("__carry_t"), current_tracked)).otherwise(F.col("__prev_t"))
    rows = rows.withColumn("__begins", ~tracked_row.eqNullSafe(before))
    running = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = durable(rows.withColumn("__run_start",
                                   F.last(F.when(F.col("__begins"), start_of), ignorenulls=True).over(running)))

    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(*key_cols, F.col(BUCKET))
              .agg(F.max_by("__run_start", order_row).alias("__open_start"),
                   F.min_by("__begins", order_row).alias("__first_begins"),
                   F.min_by(start_of, order_row).alias("__first"), F.count(F.lit(1)).alias("__n"))
              .withColumns({"__carry_start": F.last("__open_start", ignorenulls=True).over(earlier),
                            "__next_begins": F.lead("__first_begins").over(by_range),
                            "__next_range": F.lead("__first").over(by_range)}))
    rows = attach(rows, ranges, keys + [BUCKET], ["__carry_start", "__next_begins", "__next_range"])
    run_start = F.coalesce(F.col("__run_start"), F.col("__carry_start"))
    rows = rows.withColumns({
        "__run_ends": F.coalesce(F.lead("__begins").over(in_range), F.col("__next_begins"), F.lit(True)),
        "__next": F.coalesce(F.lead(start_of).over(in_range), F.col("__next_range")),
        "__from_current": run_start.isNull(),
        "__start": F.coalesce(run_start, F.col("__cur_start")),
    })
    ends = rows.filter(F.col("__run_ends"))
    next_start, from_current = F.col("__next"), F.col("__from_current")
    opened = ends.select(
        *[_c(n) for n in plan.names],
        fingerprint_of(plan.biz.fields).alias(a.fingerprint),
        F.when(from_current, F.col("__cur_batch")).otherwise(F.lit(ctx.batch_id)).alias(a.batch),
        F.when(next_start.isNull(), F.lit(CURRENT_FLAG)).otherwise(F.lit(HISTORY_FLAG)).alias(a.flag),
        F.col("__start").alias(a.start),
        F.coalesce(next_start, ctx.open_end_lit()).alias(a.end),
        ctx.as_of_lit().alias(a.updated))

    per_key = (ranges.groupBy(*key_cols)
               .agg(F.min_by("__first", BUCKET).alias("__first_start"),
                    F.min_by("__first_begins", BUCKET).alias("__first_begins"), F.sum("__n").alias("__survivors")))
    closed = attach(existing, per_key, keys, ["__first_start", "__first_begins", "__survivors"])
    # A current version whose run the batch continues is replaced by that run's last row.
    closed = closed.filter(F.coalesce(F.col("__first_begins"), F.lit(True)))
    current_out = plan.closed_current(closed, F.coalesce(F.col("__survivors"), F.lit(0)), F.col("__first_start"))
    return current_out.unionByName(opened)


def _transactional_tracked(both: DataFrame, target: DataFrame, biz: T.StructType,
                           keys: list[str], values: list[str], tracked: list[str], ordered: Window,
                           start_of: Column, ctx: LoadContext) -> DataFrame:
    """Runs of survivors equal in the tracked columns collapse into one version each."""
    a = ctx.audit
    names = [f.name for f in biz.fields]
    all_names = target.columns
    is_existing = F.col(ROLE) == EXISTING
    tracked_values = [t for t in tracked if t in values]
    tracked_row = row_struct(tracked_values)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("__prev_tracked", F.lag(tracked_row).over(ordered))
    begins = is_existing | ~tracked_row.eqNullSafe(F.col("__prev_tracked"))
    both = both.withColumn("__begins", begins)
    both = both.withColumns({
        "__run_start": F.last(F.when(F.col("__begins"), F.when(is_existing, _c(a.start)).otherwise(start_of)),
                              ignorenulls=True).over(running),
        "__run_existing": F.last(F.when(F.col("__begins"), is_existing), ignorenulls=True).over(running),
        "__run_batch": F.last(F.when(F.col("__begins"), F.when(is_existing, _c(a.batch))), ignorenulls=True).over(running),
        "__run_fp": F.last(F.when(F.col("__begins"), F.when(is_existing, _c(a.fingerprint))), ignorenulls=True).over(running),
        "__run_flag": F.last(F.when(F.col("__begins"), F.when(is_existing, _c(a.flag))), ignorenulls=True).over(running),
        "__run_end": F.last(F.when(F.col("__begins"), F.when(is_existing, _c(a.end))), ignorenulls=True).over(running),
        "__run_updated": F.last(F.when(F.col("__begins"), F.when(is_existing, _c(a.updated))), ignorenulls=True).over(running),
        "__run_ends": F.coalesce(F.lead(F.col("__begins")).over(ordered), F.lit(True)),
    })
    runs = both.filter(F.col("__run_ends"))
    has_survivors = F.col("__survivors") > 0
    next_start = F.lead(F.col("__run_start")).over(ordered)
    is_last = next_start.isNull()
    untouched = F.col("__run_existing") & ~has_survivors
    fingerprint = fingerprint_of(biz.fields)
    out = runs.select(
        *[_c(n) for n in names],
        F.when(untouched, F.col("__run_fp")).otherwise(fingerprint).alias(a.fingerprint),
        F.when(F.col("__run_existing"), F.col("__run_batch")).otherwise(F.lit(ctx.batch_id)).alias(a.batch),
        F.when(untouched, F.col("__run_flag"))
        .when(is_last, F.lit(CURRENT_FLAG)).otherwise(F.lit(HISTORY_FLAG)).alias(a.flag),
        F.col("__run_start").alias(a.start),
        F.when(untouched, F.col("__run_end"))
        .when(is_last, ctx.open_end_lit()).otherwise(next_start).alias(a.end),
        F.when(untouched, F.col("__run_updated")).otherwise(ctx.as_of_lit()).alias(a.updated),
    )
    return out.select(*[_c(n) for n in all_names])
