"""The banking dimension data set: staged extracts, a change feed and two versioned dimensions.

A landing folder holds one Parquet file per table. Jobs read the staged sources
(``stage.X``) and load the warehouse tables (``dw.X``) they name. ``provision`` declares a
fresh warehouse environment over a landing folder: staged sources become external tables over
the landed files (nothing is copied), the dimensions are copied into writable managed tables,
and the declared-but-empty targets are created with their definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimweave.context import AuditColumns, LoadContext, utc
from dimweave.sources.warehouse import Warehouse, fresh_namespace

AS_OF = utc(2024, 4, 1)
BATCH_ID = "100"

STAGED = ("branch_ref", "cust_extract", "acct_status_feed", "ledger_extract")
DIMENSIONS = ("customer_dim", "account_dim")
#: Current and closed versions in partitions of their own, so that merges leave the files of closed ones alone.
BY_FLAG = {f"dw.{name}": ["currind"] for name in DIMENSIONS}

BRANCH_SCHEMA = T.StructType([
    T.StructField("branch_code", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened", T.DateType()),
    T.StructField("manager", T.StringType()),
    T.StructField("status", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("posting_id", T.LongType()),
    T.StructField("acct_id", T.LongType()),
    T.StructField("amount", T.DecimalType(14, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("memo", T.StringType()),
    T.StructField("batch_file", T.StringType()),
])

DECLARED_TARGETS = {"dw.branch": BRANCH_SCHEMA, "dw.ledger": LEDGER_SCHEMA}

CUSTOMER_KEY = ["cust_id"]
ACCOUNT_KEY = ["acct_id"]
FEED_ORDER = ["event_ts", "feed_id"]
FEED_EFFECTIVE = "event_ts"


def use_utc(spark: SparkSession) -> None:
    """The data set's text dates and times are UTC; read and render them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def context(audit: AuditColumns | None = None, as_of=AS_OF, batch_id: str = BATCH_ID) -> LoadContext:
    return LoadContext(as_of=as_of, batch_id=batch_id, audit=audit or AuditColumns())


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, read with its stored schema."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def provision(spark: SparkSession, folder: str, dimensions: tuple[str, ...] = DIMENSIONS,
              partition_by: dict[str, list[str]] | None = None,
              declared: dict[str, T.StructType] | None = None, writable: bool = True) -> Warehouse:
    """A fresh warehouse environment over the landing ``folder``.

    ``writable=False`` declares the dimensions as external tables over the landed files
    instead of copying them, for jobs that only read them.
    """
    use_utc(spark)
    wh = Warehouse(spark, namespace=fresh_namespace())
    partition_by = partition_by or {}
    for name in STAGED:
        wh.register_files(f"stage.{name}", f"{folder.rstrip('/')}/{name}.parquet")
    for name in dimensions:
        if writable:
            wh.create_as(f"dw.{name}", landed(spark, folder, name), partition_by.get(f"dw.{name}"))
        else:
            wh.register_files(f"dw.{name}", f"{folder.rstrip('/')}/{name}.parquet")
    for name, schema in (declared if declared is not None else DECLARED_TARGETS).items():
        wh.create(name, schema, partition_by.get(name))
    return wh
