"""Control-table driven loads: specs, validation, and running every load in order.

A control table holds one load job per row: ``seq`` (run order), ``source`` and ``target``
(``db.table``), ``keys`` (key columns joined by ``|``; double quotes and edge blanks are
stripped), ``tracked`` (``ALL`` or columns joined by ``|``), ``strategy`` (``Type1``,
``Type2``, ``TransactionWithType2``, ``Append`` or ``TruncateLoad``, case-sensitive),
``load_type`` (``Incremental``, or ``Full`` to expire keys missing from a Type 2 batch),
``formats`` (``col="pattern"|...``), ``order_by`` and ``effective`` (transactional loads).

Specs are independent and immutable: nothing carries over from one row to the next. All specs
are validated before anything is written; one invalid spec fails the whole run. Each merge
result is staged durably before it replaces the table it was read from, and each finished load
is recorded in the load log, so a rerun after a failure skips the loads that finished.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

from dimweave.context import LoadContext
from dimweave.functions.conform import ConformError, conform, parse_formats
from dimweave.operators.scd import scd1, scd2, scd2_transactional
from dimweave.sources.warehouse import Warehouse

STRATEGIES = ("Type1", "Type2", "TransactionWithType2", "Append", "TruncateLoad")
KEYED = ("Type1", "Type2", "TransactionWithType2")
VERSIONED = ("Type2", "TransactionWithType2")

REPORT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("skipped", T.BooleanType()),
])

VALIDATION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("problems", T.ArrayType(T.StringType())),
])


def split_list(text: str | None) -> list[str]:
    """``a|"b"| c`` -> ['a', 'b', 'c']; empty parts are dropped."""
    if text is None:
        return []
    return [p for p in (part.replace('"', "").strip() for part in text.split("|")) if p]


@dataclass(frozen=True)
class LoadSpec:
    seq: int
    source: str
    target: str
    strategy: str
    keys: tuple[str, ...] = ()
    tracked: tuple[str, ...] | None = None
    load_type: str = "Incremental"
    formats_text: str | None = None
    order_by: tuple[str, ...] = ()
    effective: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @classmethod
    def from_row(cls, row: Row) -> "LoadSpec":
        d = row.asDict()
        tracked = d.get("tracked")
        tracked_cols = None if tracked is None or tracked.strip().upper() == "ALL" else tuple(split_list(tracked))
        effective = (d.get("effective") or "").strip() or None
        return cls(seq=int(d["seq"]), source=d["source"], target=d["target"], strategy=d["strategy"],
                   keys=tuple(split_list(d.get("keys"))), tracked=tracked_cols,
                   load_type=d.get("load_type") or "Incremental", formats_text=d.get("formats"),
                   order_by=tuple(split_list(d.get("order_by"))), effective=effective)

    @property
    def formats(self) -> dict[str, str]:
        return parse_formats(self.formats_text)


def read_specs(control: DataFrame) -> list[LoadSpec]:
    """Specs of a control table, in ``seq`` order (the table is a handful of job rows)."""
    return sorted((LoadSpec.from_row(r) for r in control.collect()), key=lambda s: s.seq)


def problems(wh: Warehouse, spec: LoadSpec, audit_names: set[str]) -> list[str]:
    """Every rule the spec breaks, as short texts; empty when it can run."""
    found: list[str] = []
    if spec.strategy not in STRATEGIES:
        found.append(f"unknown strategy {spec.strategy!r}")
    source = target = None
    try:
        source = wh.schema(spec.source)
    except ValueError:
        found.append(f"source {spec.source} does not resolve")
    try:
        target = wh.schema(spec.target)
    except ValueError:
        found.append(f"target {spec.target} does not resolve")
    src_cols = {f.name.lower(): f for f in source.fields} if source else {}
    tgt_biz = [f for f in target.fields if f.name.lower() not in audit_names] if target else []
    tgt_cols = {f.name.lower(): f for f in tgt_biz}
    if spec.strategy in KEYED:
        if not spec.keys:
            found.append("keys are empty")
        for k in spec.keys:
            if source is not None and k.lower() not in src_cols:
                found.append(f"key {k} missing from source")
            if target is not None and k.lower() not in tgt_cols:
                found.append(f"key {k} missing from target")
    if spec.tracked is not None and target is not None:
        for c in spec.tracked:
            if c.lower() not in tgt_cols:
                found.append(f"tracked column {c} is not a target business column")
    try:
        formats = spec.formats
    except ConformError as err:
        formats = {}
        found.append(str(err))
    for col in formats:
        if target is None:
            break
        f = tgt_cols.get(col)
        if f is None or not isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            found.append(f"format for {col} names no date or timestamp target column")
    if source is not None and target is not None:
        for name, f in tgt_cols.items():
            if name not in src_cols:
                found.append(f"target column {f.name} missing from source")
    if spec.strategy == "TransactionWithType2":
        if not spec.order_by:
            found.append("order_by is empty")
        for c in spec.order_by:
            if source is not None and c.lower() not in src_cols:
                found.append(f"order column {c} missing from source")
        if spec.effective and source is not None:
            f = src_cols.get(spec.effective.lower())
            if f is None or not isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
                found.append(f"effective column {spec.effective} is not a source timestamp")
    return found


def validate(wh: Warehouse, specs: list[LoadSpec], ctx: LoadContext) -> DataFrame:
    """One row per spec: ``seq``, ``valid`` and its ``problems``."""
    audit = ctx.audit.lowered()
    rows = [(s.seq, not p, p) for s in specs for p in [problems(wh, s, audit)]]
    return wh.spark.createDataFrame(rows, VALIDATION_SCHEMA)


class InvalidSpecs(ValueError):
    """At least one spec cannot run; nothing was written."""


def check_all(wh: Warehouse, specs: list[LoadSpec], ctx: LoadContext) -> None:
    audit = ctx.audit.lowered()
    bad = {s.seq: p for s in specs for p in [problems(wh, s, audit)] if p}
    if bad:
        raise InvalidSpecs(f"invalid load specs, nothing loaded: {bad}")


def load_id(spec: LoadSpec, ctx: LoadContext) -> str:
    """Names one load of a batch; several specs of a batch may load the same target."""
    return f"{ctx.batch_id}/{spec.seq}/{spec.source}"


def finished_loads(wh: Warehouse, specs: list[LoadSpec], ctx: LoadContext) -> set[int]:
    """The ``seq`` of the specs that an earlier run of this batch has loaded.

    A versioned target without logged loads of this batch is taken as loaded if it holds
    versions of the batch, written by other means.
    """
    done = set()
    for target in {s.target for s in specs}:
        own = [s for s in specs if s.target == target]
        logged = wh.loaded_batches(target)
        if ctx.batch_id in logged:
            done |= {s.seq for s in own}
            continue
        loaded = {s.seq for s in own if load_id(s, ctx) in logged}
        started = loaded or any(wh.has_staged(target, load_id(s, ctx)) for s in own)
        if not started and any(s.strategy in VERSIONED for s in own) and wh.holds_batch(target, ctx.audit.batch, ctx.batch_id):
            loaded = {s.seq for s in own if s.strategy in VERSIONED}
        done |= loaded
    return done


def apply_spec(wh: Warehouse, spec: LoadSpec, ctx: LoadContext, source: DataFrame | None = None) -> int:
    """Convert the spec's source, or the given rows of it, load it into its target by its strategy and log the load.

    Returns the target's number of rows, which the writes count as they go.
    """
    source = wh.read(spec.source) if source is None else source
    target = wh.read(spec.target)
    formats = spec.formats
    load = load_id(spec, ctx)
    if spec.strategy in ("Append", "TruncateLoad"):
        converted = conform(source, target.schema, formats, ctx.window_start)
        if spec.strategy == "Append":
            return wh.append_once(spec.target, converted, load, spec.strategy)
        rows = wh.replace(spec.target, converted)
        wh.record_load(spec.target, load, spec.strategy, rows)
        return rows
    tracked = list(spec.tracked) if spec.tracked else None
    if spec.strategy == "Type1":
        result = scd1(target, conform(source, target.schema, formats, ctx.window_start), list(spec.keys))
        rows = wh.overwrite_from_self(spec.target, result, load)
    elif spec.strategy == "Type2":
        rows = wh.merge_versions(spec.target, lambda versions: scd2(
            versions, source, list(spec.keys), ctx, tracked=tracked, full=spec.load_type == "Full", formats=formats), load, ctx.audit)
    else:
        rows = wh.merge_versions(spec.target, lambda versions: scd2_transactional(
            versions, source, list(spec.keys), list(spec.order_by), ctx, effective=spec.effective, tracked=tracked,
            formats=formats), load, ctx.audit)
    wh.record_load(spec.target, load, spec.strategy, rows)
    return rows


def run_loads(wh: Warehouse, specs: list[LoadSpec], ctx: LoadContext) -> DataFrame:
    """Validate every spec, then load each in ``seq`` order, skipping loads already finished.

    Returns one row per spec: ``seq``, ``target``, ``strategy``, ``rows_in`` (source rows),
    ``rows_out`` (target rows after its load) and ``skipped``.
    """
    check_all(wh, specs, ctx)
    report = []
    done = finished_loads(wh, specs, ctx)
    for spec in sorted(specs, key=lambda s: s.seq):
        skipped = spec.seq in done
        rows_out = wh.read(spec.target).count() if skipped else apply_spec(wh, spec, ctx)
        rows_in = wh.read(spec.source).count()
        report.append((spec.seq, spec.target, spec.strategy, rows_in, rows_out, skipped))
    return wh.spark.createDataFrame(report, REPORT_SCHEMA)
