"""Jobs on the account status dimension and the account status change feed.

The feed carries several status changes per account, redelivered copies (equal ``feed_id``)
and late arrivals; it is loaded with the transactional Type 2 strategy, ordered by
``(event_ts, feed_id)`` and dated by ``event_ts``. Load parameters: as of 2024-04-01 00:00:00
UTC, batch id ``100``, key ``acct_id``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.context import CURRENT_FLAG, HISTORY_FLAG, OPEN_END, AuditColumns, timestamp_lit
from dimweave.functions.conform import conform, parse_integer
from dimweave.functions.fingerprint import fingerprint_of
from dimweave.operators import history_as_known, reports, scd, splice_changes, versions
from dimweave.plans.ledger import ledger_formats
from dimweave.plans.dataset import ACCOUNT_KEY, BY_FLAG, FEED_EFFECTIVE, FEED_ORDER, LEDGER_SCHEMA, context, landed, provision
from dimweave.sources.warehouse import Warehouse, durable, split_copy

DIM = "dw.account_dim"
FEED = "stage.acct_status_feed"
LEGACY_OPEN_END = OPEN_END.replace(hour=11)
ARRIVAL_DAY = "__arrival_day"


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "account_dim")


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "acct_status_feed")


def unique_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with redelivered copies removed (rows equal in feed_id are copies)."""
    return reports.dedupe_on(feed(spark, folder), ["feed_id"])


def transactional(target: DataFrame, batch: DataFrame, ctx=None, **options) -> DataFrame:
    return scd.scd2_transactional(target, batch, ACCOUNT_KEY, FEED_ORDER, ctx or context(),
                                  effective=options.pop("effective", FEED_EFFECTIVE), **options)


# ------------------------------------------------------------------ loads
def scd2_transactional(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole feed to the account dimension as dated Type 2 versions."""
    wh = provision(spark, folder, dimensions=("account_dim",), declared={}, partition_by=BY_FLAG)
    return load_feed(wh, context()).select(*dimension(spark, folder).columns)


def load_feed(wh: Warehouse, ctx, batch: DataFrame | None = None) -> DataFrame:
    """Transactional load of the feed (or ``batch``) into dw.account_dim, staged and logged."""
    rows = batch if batch is not None else wh.read(FEED)
    count = wh.merge_versions(DIM, lambda versions: transactional(versions, rows, ctx), ctx.batch_id, ctx.audit)
    wh.record_load(DIM, ctx.batch_id, "TransactionWithType2", count)
    return wh.read(DIM)


def scd2_late_event_splice(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole feed to the account dimension, late events entered where they happened."""
    wh = provision(spark, folder, dimensions=("account_dim",), declared={})
    return splice_feed(wh, context())


def splice_feed(wh: Warehouse, ctx) -> DataFrame:
    result = splice_changes(wh.read(DIM), wh.read(FEED), ACCOUNT_KEY, FEED_ORDER, FEED_EFFECTIVE, ctx)
    wh.overwrite_from_self(DIM, result, ctx.batch_id)
    wh.record_load(DIM, ctx.batch_id, "Splice", -1)
    return wh.read(DIM)


def scd2_transactional_tracked_status(spark: SparkSession, folder: str) -> DataFrame:
    """Transactional load where only status changes open versions; reason changes overwrite."""
    return transactional(dimension(spark, folder), feed(spark, folder), tracked=["status"])


def scd2_transactional_no_effective(spark: SparkSession, folder: str) -> DataFrame:
    """Transactional load without an effective date: new versions are stamped with the load time."""
    return transactional(dimension(spark, folder), feed(spark, folder), effective=None)


def scd2_daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the feed day by day (by UTC arrival date), each day on the previous day's result.

    Day d loads with as_of = midnight after d and batch id = d as yyyyMMdd. What a day changes
    is written once and logged before the next day reads it, so a rerun resumes after the last
    finished day; the last day's result is published into the dimension.
    """
    wh = provision(spark, folder, dimensions=("account_dim",), declared={})
    return replay_by_day(wh, FEED, "ingest_ts")


def replay_by_day(wh: Warehouse, source: str, arrival: str) -> DataFrame:
    # The feed is split by arrival day once; each day's load then reads only its own folder.
    src = split_copy(wh.read(source).withColumn(ARRIVAL_DAY, F.to_date(arrival)), ARRIVAL_DAY)
    # One row per arrival day: metadata that orders the loads, small next to the feed.
    found = {r[0] for r in src.select(ARRIVAL_DAY).distinct().collect()}
    if None in found:
        raise ValueError(f"{source} has rows without {arrival}, which belong to no day")
    days = sorted(found)
    base = context()

    def day_load(day):
        as_of = base.as_of.replace(year=day.year, month=day.month, day=day.day) + timedelta(days=1)
        ctx = base.with_(as_of=as_of, batch_id=day.strftime("%Y%m%d"))
        # All versions given belong to keys of the day, so there are no others to split off.
        return ctx.batch_id, day, lambda versions, rows: transactional(versions, rows, ctx, split_untouched=False)

    return wh.apply_changes_in_steps(DIM, ACCOUNT_KEY, src, ARRIVAL_DAY, [day_load(day) for day in days], "TransactionWithType2")


# ------------------------------------------------------------------ operators
def expire_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every current account version closed at the load time."""
    return versions.expire_versions(versions.current_rows(dimension(spark, folder)), context())


def sequence_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's feed events chained into versions, each closed by the next event."""
    rows = unique_feed(spark, folder).select("acct_id", "feed_id", "status", "status_reason", "event_ts")
    seq = versions.sequence_versions(rows, ACCOUNT_KEY, FEED_ORDER, context(), effective=FEED_EFFECTIVE)
    return seq.select("acct_id", "feed_id", "status", "status_reason", "event_ts", "currind", "startdate", "enddate")


def account_status_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Which status an account had at any time, as the feed told it up to any other time.

    Answers audits: what a report of that day had to say, before later events corrected the history.
    """
    rows = unique_feed(spark, folder).select("feed_id", "acct_id", "status", "status_reason", "event_ts", "ingest_ts")
    return history_as_known(rows, ACCOUNT_KEY, FEED_ORDER, FEED_EFFECTIVE, "ingest_ts").drop("event_ts", "ingest_ts")


def _rewrite(spark: SparkSession, folder: str, derive) -> DataFrame:
    wh = provision(spark, folder, dimensions=("account_dim",), declared={})
    wh.overwrite_from_self(DIM, derive(wh.read(DIM)), "rewrite")
    return wh.read(DIM)


def repaired(dim: DataFrame, audit: AuditColumns | None = None) -> DataFrame:
    """Audit values of an older loader normalised: every flag but ``Y`` becomes ``N``, and the
    old open end 9999-12-31 11:59:59 becomes 9999-12-31 23:59:59."""
    a = audit or AuditColumns()
    return dim.withColumns({
        a.flag: F.when(F.col(a.flag).eqNullSafe(F.lit(CURRENT_FLAG)), F.lit(CURRENT_FLAG)).otherwise(F.lit(HISTORY_FLAG)),
        a.end: F.when(F.col(a.end) == timestamp_lit(LEGACY_OPEN_END), timestamp_lit(OPEN_END)).otherwise(F.col(a.end)),
    })


def rehashed(dim: DataFrame, audit: AuditColumns | None = None) -> DataFrame:
    """Stored fingerprints replaced by ones computed from the business columns."""
    a = audit or AuditColumns()
    return dim.withColumn(a.fingerprint, fingerprint_of(versions.business_schema(dim, a).fields))


def flags_settled(dim: DataFrame, audit: AuditColumns | None = None) -> DataFrame:
    """Flags NULL or lower-case ``y`` set to ``N``; everything else unchanged."""
    a = audit or AuditColumns()
    flag = F.col(a.flag)
    return dim.withColumn(a.flag, F.when(flag.isNull() | (flag == "y"), F.lit(HISTORY_FLAG)).otherwise(flag))


def legacy_target_repair(spark: SparkSession, folder: str) -> DataFrame:
    return _rewrite(spark, folder, repaired)


def rehash_target(spark: SparkSession, folder: str) -> DataFrame:
    return _rewrite(spark, folder, rehashed)


def sink_overwrite_target(spark: SparkSession, folder: str) -> DataFrame:
    return _rewrite(spark, folder, flags_settled)


# ------------------------------------------------------------------ reports
def feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return unique_feed(spark, folder)


def latest_status_per_account(spark: SparkSession, folder: str) -> DataFrame:
    rows = feed(spark, folder).select("acct_id", "feed_id", "status", "status_reason", "event_ts")
    return reports.latest_per_key(rows, ACCOUNT_KEY, FEED_ORDER)


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Feed events dated at or before their account's current version (a load ignores them)."""
    late = reports.late_events(unique_feed(spark, folder), dimension(spark, folder), ACCOUNT_KEY, FEED_EFFECTIVE)
    return late.select("feed_id", "acct_id", "event_ts", "ingest_ts", "current_start")


def status_dwell_time(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dwell_time(dimension(spark, folder), "status")


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hot_keys(unique_feed(spark, folder), "acct_id", top=10, count_name="events")


def feed_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    return reports.lag_quantiles(unique_feed(spark, folder), "channel", lag)


def postings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged ledger postings converted to the ledger's types."""
    return conform(landed(spark, folder, "ledger_extract"), LEDGER_SCHEMA, ledger_formats(spark, folder),
                   context().window_start)


def ledger_status_as_of_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting with the account status valid when it was posted, after the feed load."""
    # The loaded dimension feeds several branches of the join: materialize it once, durably.
    dim = durable(transactional(dimension(spark, folder), feed(spark, folder)))
    facts = postings(spark, folder).select("posting_id", "acct_id", "posted_at", "amount")
    return reports.as_of_join(facts, dim, ACCOUNT_KEY, "posted_at", ["status", "startdate"])


def orphan_account_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Staged postings whose account is unknown to the account dimension (any version)."""
    staged = landed(spark, folder, "ledger_extract").select(
        "posting_id", "acct_id", parse_integer(F.col("acct_id"), name="acct_id").alias("acct_num"), "batch_file")
    known = dimension(spark, folder).select(F.col("acct_id").alias("acct_num")).distinct()
    return staged.join(known, "acct_num", "left_anti").select("posting_id", "acct_id", "acct_num", "batch_file")


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct keys of each staged source (HyperLogLog++, about 1 % error)."""
    parts = []
    for source, column in (("cust_extract", "cust_id"), ("acct_status_feed", "acct_id"), ("ledger_extract", "acct_id")):
        df = landed(spark, folder, source)
        parts.append(df.agg(reports.approx_distinct(df, column).alias("approx_distinct"))
                     .select(F.lit(source).alias("source"), F.lit(column).alias("column_name"), "approx_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
