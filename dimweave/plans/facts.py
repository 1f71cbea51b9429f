"""The ledger fact table, whose rows point to the account version valid when they were posted, and month-end balances."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.context import LoadContext, utc
from dimweave.operators import facts, period_balances, reports, values_at
from dimweave.plans.accounts import DIM, dimension, postings, splice_feed
from dimweave.plans.dataset import ACCOUNT_KEY, context, provision
from dimweave.sources.warehouse import Warehouse, durable

KEYED_DIM = "dw.account_version"
FACTS = "dw.ledger_fact"
KEY = "account_key"
COLUMNS = ["posting_id", "acct_id", KEY, "version_start", "inferred", "posted_at", "amount"]


def ledger_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged postings into the fact table; accounts not yet known get placeholders."""
    wh = provision(spark, folder, dimensions=("account_dim",), declared={})
    return load_facts(wh, postings(spark, folder), context())


def load_facts(wh: Warehouse, rows: DataFrame, ctx: LoadContext) -> DataFrame:
    """Bring the keyed account dimension up to date and append the postings that are not yet in the fact table."""
    rows = rows.select("posting_id", "acct_id", "posted_at", "amount")
    if wh.exists(FACTS):
        rows = rows.join(wh.read(FACTS).select("posting_id"), "posting_id", "left_anti")
    known = wh.read(KEYED_DIM) if wh.exists(KEYED_DIM) else None
    keyed = facts.key_dimension(wh.read(DIM), rows, ACCOUNT_KEY, known, ctx, KEY)
    if known is None:
        wh.create(KEYED_DIM, keyed.schema)
    wh.overwrite_from_self(KEYED_DIM, keyed, ctx.batch_id)
    pointed = facts.point_facts(rows, wh.read(KEYED_DIM), ["posting_id"], ACCOUNT_KEY, "posted_at", KEY, ctx.audit)
    wh.create(FACTS, pointed.select(*COLUMNS).schema)
    wh.append_once(FACTS, pointed, ctx.batch_id)
    return wh.read(FACTS)


def restate_ledger_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Enter the status feed into account history, late events included, and point the loaded facts anew."""
    wh = provision(spark, folder, dimensions=("account_dim",), declared={})
    ctx = context()
    load_facts(wh, postings(spark, folder), ctx)
    splice_feed(wh, ctx)
    return restate_facts(wh, ctx)


def restate_facts(wh: Warehouse, ctx: LoadContext) -> DataFrame:
    """Point every fact to the version now valid at its time, and return the facts that this changes.

    Versions that stay keep their keys, so other facts stay as they are. Placeholders of accounts that have
    versions by now go.
    """
    load, loaded = f"{ctx.batch_id}_restated", wh.read(FACTS)
    keyed = facts.key_dimension(wh.read(DIM), loaded, ACCOUNT_KEY, wh.read(KEYED_DIM), ctx, KEY)
    wh.overwrite_from_self(KEYED_DIM, keyed, load)
    before = loaded.select("posting_id", "acct_id", "posted_at", "amount", F.col("version_start").alias("old_start"),
                           F.col("inferred").alias("was_inferred"))
    # Written once: the table is replaced from it, and the changes are read from it.
    restated = durable(facts.point_facts(before, wh.read(KEYED_DIM), ["posting_id"], ACCOUNT_KEY, "posted_at", KEY, ctx.audit))
    wh.overwrite_from_self(FACTS, restated, load)
    same = F.col("old_start").eqNullSafe(F.col("version_start")) & (F.col("was_inferred") == F.col("inferred"))
    return restated.where(~same).select("posting_id", "acct_id", "posted_at", "old_start", F.col("version_start").alias("new_start"),
                                        (F.col("was_inferred") & ~F.col("inferred")).alias("resolved"))


#: The months reported on, by the instants that bound them.
MONTHS = [utc(2024, month) for month in (1, 2, 3, 4)]


def account_month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover, balance and status of every account at each month end, for each currency it has postings in."""
    rows = reports.dedupe_on(postings(spark, folder), ["posting_id"]).withColumn("currency", F.upper("currency"))
    balances = period_balances(rows, ["acct_id", "currency"], "posted_at", "amount", MONTHS)
    status = values_at(dimension(spark, folder), ACCOUNT_KEY, "status", MONTHS[1:])
    month_end = F.to_date(F.col("period_end") - timedelta(days=1)).alias("month_end")
    return balances.join(status, ["acct_id", "period_end"], "left").select(
        month_end, "acct_id", "currency", "postings", "turnover", "balance", "status")
