"""Streaming jobs over several landed files, stopped and restarted from their checkpoints."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from dimweave.plans import accounts
from dimweave.streaming import feed


def land(df, folder, name):
    """Land rows as one Parquet file, the way an upstream system drops a file."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    frame = df.toPandas()
    for field in df.schema.fields:
        if field.dataType.typeName() == "timestamp":
            frame[field.name] = frame[field.name].dt.tz_localize("UTC")
    table = pa.Table.from_pandas(frame, preserve_index=False)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us")


def test_feed_dedup_survives_restart(spark, small):
    raw = accounts.feed(spark, small)
    work = tempfile.mkdtemp(prefix="stream-dedup-")
    landing = os.path.join(work, "landing")
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    early = raw.filter(F.col("feed_id") % 2 == 0)
    # The second file re-sends every early event besides bringing the rest.
    land(early, landing, "acct_status_feed_part1")
    feed.dedupe_feed(feed.file_stream(spark, landing, "acct_status_feed"), sink, checkpoint)
    land(raw, landing, "acct_status_feed_part2")
    feed.dedupe_feed(feed.file_stream(spark, landing, "acct_status_feed"), sink, checkpoint)
    feed.dedupe_feed(feed.file_stream(spark, landing, "acct_status_feed"), sink, checkpoint)
    out = spark.read.parquet(sink)
    assert out.count() == out.select("feed_id").distinct().count()
    assert spark_rows(out) == spark_rows(accounts.unique_feed(spark, small).select(*out.columns))


def test_ledger_append_writes_each_row_once_across_restarts(spark, small):
    from dimweave.plans import ledger
    from dimweave.plans.dataset import LEDGER_SCHEMA
    from dimweave.sources.warehouse import Warehouse, fresh_namespace

    raw = ledger.ledger_extract(spark, small)
    work = tempfile.mkdtemp(prefix="stream-ledger-")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "checkpoint")
    wh = Warehouse(spark, namespace=fresh_namespace("ledger_test"))
    wh.create(ledger.LEDGER, LEDGER_SCHEMA)
    formats = ledger.ledger_formats(spark, small)
    land(raw.filter(F.col("batch_file") < "m"), landing, "ledger_extract_1")
    feed.append_ledger(wh, feed.file_stream(spark, landing, "ledger_extract"), formats, checkpoint)
    feed.append_ledger(wh, feed.file_stream(spark, landing, "ledger_extract"), formats, checkpoint)
    land(raw.filter(~(F.col("batch_file") < "m")), landing, "ledger_extract_2")
    feed.append_ledger(wh, feed.file_stream(spark, landing, "ledger_extract"), formats, checkpoint)
    assert spark_rows(wh.read(ledger.LEDGER)) == spark_rows(ledger.load_append(spark, small))


def test_latest_status_ignores_late_files(spark, small):
    from dimweave.sources.warehouse import Warehouse, fresh_namespace

    raw = accounts.feed(spark, small)
    work = tempfile.mkdtemp(prefix="stream-latest-")
    landing, checkpoint = os.path.join(work, "landing"), os.path.join(work, "checkpoint")
    wh = Warehouse(spark, namespace=fresh_namespace("latest_test"))
    cols = ["acct_id", "feed_id", "status", "status_reason", "event_ts"]
    wh.create(feed.LATEST, raw.select(*cols).schema)
    cut = F.lit("2024-02-15 00:00:00").cast("timestamp")
    # Newer events land first; the older ones arrive in a later file.
    land(raw.filter(F.col("event_ts") >= cut), landing, "acct_status_feed_1")
    feed.latest_status(wh, feed.file_stream(spark, landing, "acct_status_feed"), feed.LATEST, checkpoint)
    land(raw.filter(F.col("event_ts") < cut), landing, "acct_status_feed_2")
    feed.latest_status(wh, feed.file_stream(spark, landing, "acct_status_feed"), feed.LATEST, checkpoint)
    assert spark_rows(wh.read(feed.LATEST)) == spark_rows(accounts.latest_status_per_account(spark, small))


def test_status_stream_builds_the_dimension_of_the_batch_load(spark, small):
    streamed = feed.stream_status_to_dimension(spark, small)
    assert spark_rows(streamed.drop("batchid")) == spark_rows(accounts.scd2_transactional(spark, small).drop("batchid"))
