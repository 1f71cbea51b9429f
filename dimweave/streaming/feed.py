"""Structured Streaming jobs over the landed status feed and ledger extract.

Each job reads its source as a file stream (new files are picked up as they land), keeps a
checkpoint under the warehouse root so that a restart neither loses nor repeats rows, and runs
with ``availableNow`` so that a scheduled run processes what has arrived and stops.

* ``dedupe_feed`` drops redelivered copies with streaming deduplication on ``feed_id``; the
  seen ids live in the state store (use the RocksDB provider when they outgrow memory) and the
  Parquet file sink commits each micro-batch exactly once.
* ``latest_status`` upserts each micro-batch into a table keyed by account; the merge keeps the
  greatest ``(event_ts, feed_id)``, so replaying a micro-batch changes nothing and the table is all
  the state there is.
* ``feed_to_dimension`` applies each micro-batch as a transactional Type 2 load; rows dated at
  or before an account's current version are ignored, which makes a replayed batch a no-op.
* ``append_ledger`` converts postings and appends them through the file sink, exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimweave.functions.conform import conform
from dimweave.operators import reports
from dimweave.plans import accounts
from dimweave.plans.dataset import ACCOUNT_KEY, BY_FLAG, FEED_ORDER, LEDGER_SCHEMA, context, landed, provision
from dimweave.plans.ledger import LEDGER, ledger_formats
from dimweave.sources.warehouse import Warehouse

LATEST = "dw.account_latest_status"


def file_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a stream of the landing folder's files of that table.

    What is named ``<name>*.parquet``, single files or folders of part files, is picked up in
    arrival order; the schema is the one stored in what already landed. ``files_per_batch``
    limits a micro-batch; by default it takes all that is there.
    """
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedupe_feed(stream: DataFrame, sink: str, checkpoint: str) -> None:
    deduped = stream.dropDuplicates(["feed_id"])
    _run(deduped.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())


def latest_status(wh: Warehouse, stream: DataFrame, table: str, checkpoint: str) -> None:
    def upsert(batch: DataFrame, epoch: int) -> None:
        stored = wh.read(table)
        merged = reports.latest_per_key(stored.unionByName(batch.select(stored.columns)), ACCOUNT_KEY, FEED_ORDER)
        wh.overwrite_from_self(table, merged, f"epoch{epoch}")

    _run(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def feed_to_dimension(wh: Warehouse, stream: DataFrame, checkpoint: str) -> None:
    base = context()

    def load(batch: DataFrame, epoch: int) -> None:
        accounts.load_feed(wh, base.with_(batch_id=f"{base.batch_id}.{epoch}"), batch)

    _run(stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def append_ledger(wh: Warehouse, stream: DataFrame, formats: dict[str, str], checkpoint: str) -> None:
    rows = conform(stream, LEDGER_SCHEMA, formats, context().window_start)
    _run(rows.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).toTable(wh.table_name(LEDGER)))


def _checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/checkpoints/{wh.namespace}{name}"


# ------------------------------------------------------------------ jobs
def stream_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed event once, however often and however far apart it was redelivered."""
    wh = provision(spark, folder, dimensions=(), declared={})
    sink = f"{wh.root}/streams/{wh.namespace}feed_dedup"
    dedupe_feed(file_stream(spark, folder, "acct_status_feed"), sink, _checkpoint(wh, "feed_dedup"))
    return spark.read.parquet(sink)


def stream_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """A table of the latest status per account, upserted as feed events arrive."""
    wh = provision(spark, folder, dimensions=(), declared={})
    schema = landed(spark, folder, "acct_status_feed").select("acct_id", "feed_id", "status", "status_reason",
                                                             "event_ts").schema
    wh.create(LATEST, schema)
    latest_status(wh, file_stream(spark, folder, "acct_status_feed"), LATEST, _checkpoint(wh, "latest_status"))
    return wh.read(LATEST)


def stream_status_to_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The account dimension kept up to date by transactional Type 2 loads, micro-batch by micro-batch."""
    wh = provision(spark, folder, dimensions=("account_dim",), declared={}, partition_by=BY_FLAG)
    feed_to_dimension(wh, file_stream(spark, folder, "acct_status_feed"), _checkpoint(wh, "status_dimension"))
    return wh.read(accounts.DIM).select(*accounts.dimension(spark, folder).columns)


def stream_ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """Staged postings converted and appended to dw.ledger as they land, exactly once."""
    wh = provision(spark, folder, dimensions=())
    append_ledger(wh, file_stream(spark, folder, "ledger_extract"), ledger_formats(spark, folder),
                  _checkpoint(wh, "ledger_append"))
    return wh.read(LEDGER)
