"""Checks and summaries that data teams run around dimension loads.

Every aggregate here is a hash or sort aggregate with map-side partial aggregation, so a hot
key or a large group of copies is combined before it is shuffled; per-key orderings use
windows partitioned by the key, and the as-of join is a sorted merge rather than a range join,
so no key ever has its rows paired with each other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.context import AuditColumns, timestamp_lit
from dimweave.functions.compare import resolve, row_struct
from dimweave.operators import skew
from dimweave.operators.versions import business_names, is_current
from dimweave.sources.warehouse import stored


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def on_open_end_day(col: Column) -> Column:
    """Whether a timestamp falls on 9999-12-31 (any time of day), in the session time zone."""
    return F.to_date(col) == F.lit("9999-12-31").cast("date")


def change_summary(current: DataFrame, batch: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Counts of what a Type 2 merge of ``batch`` into ``current`` would do, as one row.

    ``batch_rows`` and ``distinct_rows`` of the batch; ``new_keys`` (no current row),
    ``changed_keys`` (a current row exists but none equals a batch row), ``unchanged_keys``,
    ``absent_keys`` (current keys missing from the batch). Three aggregations, no join.
    """
    keys = resolve(batch, keys)
    cols = resolve(batch, columns)
    tagged = (batch.select(*[_c(c) for c in cols], F.lit(1).alias("__b"), F.lit(0).alias("__t"))
              .unionByName(current.select(*[_c(c).alias(n) for c, n in zip(resolve(current, columns), cols)],
                                          F.lit(0).alias("__b"), F.lit(1).alias("__t"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("__b").alias("copies"), F.max("__t").alias("in_target"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("copies").alias("rows"),
        F.count(F.when(F.col("copies") > 0, True)).alias("distinct"),
        F.max(F.when(F.col("copies") > 0, 1).otherwise(0)).alias("in_batch"),
        F.max("in_target").alias("in_target"),
        F.max(F.when((F.col("copies") > 0) & (F.col("in_target") == 1), 1).otherwise(0)).alias("same"))
    b, t, same = F.col("in_batch") == 1, F.col("in_target") == 1, F.col("same") == 1
    return per_key.agg(
        F.sum("rows").cast("bigint").alias("batch_rows"),
        F.sum("distinct").cast("bigint").alias("distinct_rows"),
        F.count(F.when(b & ~t, True)).cast("bigint").alias("new_keys"),
        F.count(F.when(b & t & ~same, True)).cast("bigint").alias("changed_keys"),
        F.count(F.when(b & same, True)).cast("bigint").alias("unchanged_keys"),
        F.count(F.when(~b & t, True)).cast("bigint").alias("absent_keys"),
    ).select(*[F.coalesce(_c(c), F.lit(0).cast("bigint")).alias(c) for c in
               ["batch_rows", "distinct_rows", "new_keys", "changed_keys", "unchanged_keys", "absent_keys"]])


def integrity_check(dim: DataFrame, keys: list[str], audit: AuditColumns | None = None) -> DataFrame:
    """Per key: versions, current rows, overlaps and gaps between consecutive versions, open rows."""
    audit = audit or AuditColumns()
    keys = resolve(dim, keys)
    start, end = _c(audit.start), _c(audit.end)
    w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(start, end)
    prev_end = F.lag(end).over(w)
    rows = dim.select(*[_c(k) for k in keys], is_current(audit).alias("cur"),
                      (prev_end > start).alias("overlap"), (prev_end < start).alias("gap"),
                      on_open_end_day(end).alias("open"))
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count(F.when(F.col("cur"), True)).cast("bigint").alias("current_rows"),
        F.count(F.when(F.col("overlap"), True)).cast("bigint").alias("overlaps"),
        F.count(F.when(F.col("gap"), True)).cast("bigint").alias("gaps"),
        F.count(F.when(F.col("open"), True)).cast("bigint").alias("open_rows"))


def batch_audit(dim: DataFrame, audit: AuditColumns | None = None) -> DataFrame:
    """Per batch id: versions written, current ones, first and last start, open ones."""
    audit = audit or AuditColumns()
    return dim.groupBy(_c(audit.batch).alias(audit.batch)).agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.count(F.when(is_current(audit), True)).cast("bigint").alias("current_rows"),
        F.min(_c(audit.start)).alias("first_start"),
        F.max(_c(audit.start)).alias("last_start"),
        F.count(F.when(on_open_end_day(_c(audit.end)), True)).cast("bigint").alias("open_rows"))


def version_changes(dim: DataFrame, keys: list[str], audit: AuditColumns | None = None) -> DataFrame:
    """For each version with a predecessor: the business columns that differ from it."""
    audit = audit or AuditColumns()
    keys = resolve(dim, keys)
    values = [n for n in business_names(dim, audit) if n not in keys]
    w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(_c(audit.start), _c(audit.end),
                                                           *[_c(v) for v in values])
    prev = F.lag(row_struct(values)).over(w)
    flags = F.array(*[F.when(~_c(v).eqNullSafe(F.col("__prev").getField(v)), F.lit(v)) for v in values])
    return (dim.select(*[_c(k) for k in keys], _c(audit.start), *[_c(v) for v in values], prev.alias("__prev"))
            .filter(F.col("__prev").isNotNull())
            .select(*[_c(k) for k in keys], _c(audit.start), F.filter(flags, lambda x: x.isNotNull()).alias("changed")))


def as_of_snapshot(dim: DataFrame, at: datetime, audit: AuditColumns | None = None) -> DataFrame:
    """Versions valid at instant ``at``: start <= at < end, whatever their flag."""
    audit = audit or AuditColumns()
    moment = timestamp_lit(at)
    return dim.filter((_c(audit.start) <= moment) & (moment < _c(audit.end)))


def reconcile(result: DataFrame, batch: DataFrame, keys: list[str], columns: list[str],
              audit: AuditColumns | None = None) -> DataFrame:
    """Per status, how many batch keys have their batch row as their single current version.

    ``ok``: one current version equal to the batch row; ``missing``: none; ``multiple``: several;
    ``different``: one, with other values.
    """
    audit = audit or AuditColumns()
    keys = resolve(batch, keys)
    cols = resolve(batch, columns)
    res_cols = resolve(result, columns)
    row = row_struct(cols)
    tagged = (batch.distinct().select(*[_c(c) for c in cols], F.lit(1).alias("__b"))
              .unionByName(result.filter(is_current(audit))
                           .select(*[_c(c).alias(n) for c, n in zip(res_cols, cols)], F.lit(0).alias("__b"))))
    per_key = tagged.groupBy(*keys).agg(
        F.max("__b").alias("in_batch"),
        F.count(F.when(F.col("__b") == 0, True)).alias("current"),
        F.min(F.when(F.col("__b") == 0, row)).alias("cur_row"),
        F.min(F.when(F.col("__b") == 1, row)).alias("batch_row"))
    status = (F.when(F.col("current") == 0, "missing").when(F.col("current") > 1, "multiple")
              .when(F.col("cur_row").eqNullSafe(F.col("batch_row")), "ok").otherwise("different"))
    return (per_key.filter(F.col("in_batch") == 1).groupBy(status.alias("status"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("keys")))


def dedupe_on(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct value of ``columns`` (rows equal there are copies of each other)."""
    return df.dropDuplicates(resolve(df, columns))


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The row with the greatest ``order_by`` of each key, by a partially aggregated max_by."""
    keys = resolve(df, keys)
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(row_struct(others), row_struct(resolve(df, order_by))).alias("__r"))
    return latest.select(*[_c(k) for k in keys], *[F.col("__r").getField(c).alias(c) for c in others])


def late_events(feed: DataFrame, current: DataFrame, keys: list[str], effective: str,
                audit: AuditColumns | None = None, current_start_name: str = "current_start") -> DataFrame:
    """Batch rows dated at or before their key's current version start (a transactional load ignores them)."""
    audit = audit or AuditColumns()
    keys = resolve(feed, keys)
    starts = (current.filter(is_current(audit))
              .groupBy(*[_c(k).alias(n) for k, n in zip(resolve(current, keys), keys)])
              .agg(F.max(_c(audit.start)).alias(current_start_name)))
    eff = resolve(feed, [effective])[0]
    joined = feed.join(starts, keys, "inner")
    return joined.filter(_c(eff) <= _c(current_start_name))


def dwell_time(dim: DataFrame, by: str, audit: AuditColumns | None = None) -> DataFrame:
    """Per value of ``by``: closed versions, mean and longest duration in days."""
    audit = audit or AuditColumns()
    closed = dim.filter(_c(audit.end) < F.lit("9999-12-31 00:00:00").cast("timestamp"))
    days = (F.unix_micros(_c(audit.end)) - F.unix_micros(_c(audit.start))) / F.lit(86_400_000_000.0)
    return closed.groupBy(_c(by).alias(by)).agg(
        F.count(F.lit(1)).cast("bigint").alias("closed_versions"),
        F.avg(days).alias("avg_days"), F.max(days).alias("max_days"))


def hot_keys(df: DataFrame, key: str, top: int = 10, count_name: str = "events") -> DataFrame:
    """The ``top`` keys with the most rows, ties to the smaller key, with their share of all rows."""
    key = resolve(df, [key])[0]
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    leaders = counts.orderBy(F.col(count_name).desc(), _c(key).asc()).limit(top)
    return leaders.select(_c(key), F.col(count_name).cast("bigint").alias(count_name),
                          (F.col(count_name) / total).alias("share"))


def lag_quantiles(df: DataFrame, by: str, lag: Column, probabilities=(0.5, 0.9, 0.99),
                  names=("p50", "p90", "p99"), accuracy: int = 10_000, count_name: str = "events") -> DataFrame:
    """Per value of ``by``: row count and approximate quantiles of ``lag`` (rank error 1/accuracy)."""
    q = F.percentile_approx(lag, list(probabilities), accuracy)
    out = df.groupBy(_c(by).alias(by)).agg(F.count(F.lit(1)).cast("bigint").alias(count_name), q.alias("__q"))
    return out.select(by, count_name, *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values of a column."""
    return F.approx_count_distinct(_c(resolve(df, [column])[0]), rsd).cast("double")


def as_of_join(facts: DataFrame, versions: DataFrame, keys: list[str], at: str,
               take: list[str], audit: AuditColumns | None = None, split_hot_keys: bool = True,
               hot_key_rows: int | None = None) -> DataFrame:
    """Attach to each fact every version of its key valid at the fact's ``at`` time.

    One row per fact and matching version (start <= at < end); a fact without one (unknown
    key, NULL ``at``, a gap) keeps one row with NULLs. Facts and versions are unioned and
    ordered by key and time, and a running "last version seen" carries each version to the
    facts after it: a sort per key, never a pairing of each fact with every version of its key.

    Overlapping versions are found without pairing either: each version knows whether it
    overlaps its successor and the latest end of the versions before it. Only facts that an
    older version still covers are joined, on the key, with the overlapping versions.

    Keys with more than a fair share of the facts are cut into ranges of ``at`` (see
    ``operators.skew``); each range starts from the version in force at its lower edge, taken
    from a per-range summary of the versions.
    """
    audit = audit or AuditColumns()
    keys = resolve(facts, keys)
    vkeys = resolve(versions, keys)
    take = resolve(versions, take)
    at = resolve(facts, [at])[0]
    fact_cols = facts.columns
    fact_types = {f.name: f.dataType for f in facts.schema.fields}
    ver_types = {f.name: f.dataType for f in versions.schema.fields}
    start, end = _c(audit.start).cast(T.TimestampType()), _c(audit.end).cast(T.TimestampType())
    by_start = Window.partitionBy(*[_c(k) for k in vkeys]).orderBy(start, end, *[_c(c) for c in take])
    marked = versions.select(
        *[_c(k).alias(n) for k, n in zip(vkeys, keys)], *[_c(c) for c in take],
        start.alias("__start"), end.alias("__end"),
        F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
        F.coalesce(end > F.lead(start).over(by_start), F.lit(False)).alias("__overlaps"))
    ver = marked.select(
        *keys, *[F.lit(None).cast(fact_types[c]).alias(c) for c in fact_cols if c not in keys],
        F.struct(*[_c(c) for c in take], "__start", "__end", "__before", "__overlaps").alias("__v"),
        F.col("__start").alias("__t"), F.lit(0).alias("__side"))
    fac = facts.select(
        *[_c(c) for c in fact_cols],
        F.lit(None).cast(ver.schema["__v"].dataType).alias("__v"),
        _c(at).cast(T.TimestampType()).alias("__t"), F.lit(1).alias("__side"))

    # Versions that start together keep the order in which their overlaps were marked. Of equal ones,
    # all but the last overlap their successor, so the mark itself puts the last one last.
    in_version_order = [F.col("__v.__end"), *[F.col("__v").getField(c) for c in take], ~F.col("__v.__overlaps")]

    def matched(both: DataFrame, extra_partition: list[str]) -> DataFrame:
        w = (Window.partitionBy(*[_c(k) for k in keys + extra_partition])
             .orderBy(F.col("__t").asc_nulls_first(), "__side", *in_version_order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        # Facts, and the versions that overlap their successor: only these can matter to facts of later versions.
        overlapping = F.col("__t").isNotNull() & F.col("__v.__overlaps")
        return both.withColumn("__m", F.last("__v", ignorenulls=True).over(w)).filter((F.col("__side") == 1) | overlapping)

    hot = None
    if split_hot_keys:
        hot = skew.find_hot_keys(facts.withColumn(at, _c(at).cast(T.TimestampType())), keys, [at], min_rows=hot_key_rows or skew.MIN_HOT_ROWS)
    if hot is None:
        # Versions are dealt by key already. Facts dealt alike can join them without another shuffle.
        seen = matched(ver.unionByName(fac.repartition(*[_c(k) for k in keys])), [])
    else:
        cold_f, hot_f = skew.split_rows(fac, hot)
        cold_v, hot_v = skew.split_rows(ver, hot)
        value = F.col("__t")
        hot_f = hot_f.withColumn(skew.BUCKET, hot.bucket(value)).drop(skew.BOUNDS)
        hot_v = hot_v.withColumn(skew.BUCKET, hot.bucket(value)).drop(skew.BOUNDS)
        # The version in force where each range starts: the latest-starting version of all
        # earlier ranges, from one summary row per (key, range).
        ranges = (hot_v.groupBy(*keys, skew.BUCKET).agg(F.max_by("__v", F.struct("__t", *in_version_order)).alias("__last"))
                  .unionByName(hot_f.select(*keys, skew.BUCKET).distinct().withColumn(
                      "__last", F.lit(None).cast(ver.schema["__v"].dataType)))
                  .groupBy(*keys, skew.BUCKET).agg(F.max_by("__last", F.col("__last.__start")).alias("__last")))
        earlier = (Window.partitionBy(*[_c(k) for k in keys]).orderBy(skew.BUCKET)
                   .rowsBetween(Window.unboundedPreceding, -1))
        carried = ranges.withColumn("__carry", F.last("__last", ignorenulls=True).over(earlier))
        seeds = carried.filter(F.col("__carry").isNotNull()).select(
            *keys, *[F.lit(None).cast(fact_types[c]).alias(c) for c in fact_cols if c not in keys],
            F.col("__carry").alias("__v"), F.lit(None).cast(T.TimestampType()).alias("__t"),
            F.lit(0).alias("__side"), skew.BUCKET)
        hot_seen = matched(hot_v.unionByName(seeds).unionByName(hot_f), [skew.BUCKET]).drop(skew.BUCKET)
        seen = matched(cold_v.unionByName(cold_f.repartition(*[_c(k) for k in keys])), []).unionByName(hot_seen)
    # Stored, so that facts and versions are ordered once, not again for the overlaps.
    matches = stored(seen.select(*[_c(c) for c in fact_cols], "__t", "__side", F.when(F.col("__side") == 1, F.col("__m")).otherwise(F.col("__v")).alias("__m")))
    seen = matches.filter(F.col("__side") == 1)

    t = F.col("__t")
    valid = t.isNotNull() & (t < F.col("__m.__end")) & (F.col("__m.__start") <= t)
    in_zone = t.isNotNull() & F.coalesce((F.col("__m.__before") > t) | F.col("__m.__overlaps"), F.lit(False))
    taken = [F.when(valid, F.col("__m").getField(c)).cast(ver_types[c]).alias(c) for c in take]
    plain = seen.filter(~in_zone).select(*[_c(c) for c in fact_cols], *taken)

    # Facts an older version still covers: repeated facts are counted, matched once, then
    # repeated again, so that no fact needs an identity of its own.
    zone = (seen.filter(in_zone).groupBy(*[_c(c) for c in fact_cols], "__t", "__m")
            .agg(F.count(F.lit(1)).alias("__copies")))
    from_window = zone.filter(valid & ~F.col("__m.__overlaps")).select(
        *[_c(c) for c in fact_cols], "__copies", *[F.col("__m").getField(c).alias(c) for c in take])
    overlapping = matches.filter(F.col("__side") == 0).select(
        *[_c(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        *[F.col("__m").getField(c).alias(f"__take_{c}") for c in take], "__m.__start", "__m.__end")
    cond = F.col("__t").isNotNull() & (F.col("__start") <= F.col("__t")) & (F.col("__t") < F.col("__end"))
    for i, k in enumerate(keys):
        cond = cond & _c(k).eqNullSafe(F.col(f"__k{i}"))
    from_overlaps = zone.join(overlapping, cond, "inner").select(
        *[_c(c) for c in fact_cols], "__copies", *[F.col(f"__take_{c}").alias(c) for c in take])
    found = from_window.unionByName(from_overlaps)
    missing_cond = None
    found_keys = found.select(*[F.col(f"`{c}`").alias(f"__f{i}") for i, c in enumerate(fact_cols)]).distinct()
    for i, c in enumerate(fact_cols):
        eq = _c(c).eqNullSafe(F.col(f"__f{i}"))
        missing_cond = eq if missing_cond is None else missing_cond & eq
    unmatched = zone.join(found_keys, missing_cond, "left_anti").select(
        *[_c(c) for c in fact_cols], "__copies", *[F.lit(None).cast(ver_types[c]).alias(c) for c in take])
    repeated = (found.unionByName(unmatched)
                .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))))
                .select(*[_c(c) for c in fact_cols], *[_c(c) for c in take]))
    return plain.unionByName(repeated)


def compact_versions(dim: DataFrame, keys: list[str], audit: AuditColumns | None = None) -> DataFrame:
    """Merge consecutive versions of a key that are equal in every business column and touch.

    Versions are ordered per key by (start, end); a version continues the previous one when
    its business values are equal (null-safe, text exact) and it starts where the previous one
    ends. A run of such versions becomes one version from the first start to the last end,
    carrying the last version's other audit values. One window pass and one aggregation, both
    partitioned by the key.
    """
    audit = audit or AuditColumns()
    keys = resolve(dim, keys)
    names = business_names(dim, audit)
    values = [n for n in names if n not in keys]
    start, end = _c(audit.start), _c(audit.end)
    w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(start, end, *[_c(v) for v in values])
    row = row_struct(values)
    continues = row.eqNullSafe(F.lag(row).over(w)) & (F.lag(end).over(w) == start)
    runs = dim.withColumn("__new", F.when(continues, 0).otherwise(1))
    runs = runs.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    order = F.struct(start, end)
    others = [c for c in dim.columns if c not in keys and c != audit.start]
    merged = runs.groupBy(*[_c(k) for k in keys], "__run").agg(
        F.min(start).alias(audit.start),
        *[F.max_by(_c(c), order).alias(c) for c in others])
    return merged.select(*[_c(c) for c in dim.columns])


def repair_overlaps(dim: DataFrame, keys: list[str], audit: AuditColumns | None = None) -> DataFrame:
    """End every version that overlaps its successor at the successor's start.

    Versions are ordered per key by (start, end); all other columns stay as they are, and
    versions that touch or leave a gap are unchanged.
    """
    audit = audit or AuditColumns()
    keys = resolve(dim, keys)
    values = [n for n in business_names(dim, audit) if n not in keys]
    start, end = _c(audit.start), _c(audit.end)
    w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(start, end, *[_c(v) for v in values])
    following = F.lead(start).over(w)
    return dim.withColumn(audit.end, F.when(following.isNotNull() & (end > following), following).otherwise(end))
