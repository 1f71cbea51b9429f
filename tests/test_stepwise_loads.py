"""Loads applied step by step (file by file) equal the merges applied in a plain loop, and resume."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from dimweave.operators import scd
from dimweave.plans import accounts, customer
from dimweave.plans.dataset import CUSTOMER_KEY, context, provision


def looped(spark, folder):
    dim, extract = customer.dimension(spark, folder), customer.extract(spark, folder)
    files = sorted(r[0] for r in extract.select("src_file").distinct().collect())
    base = context()
    for n, name in enumerate(files):
        ctx = base.with_(as_of=base.as_of + timedelta(hours=n), batch_id=name[:-4])
        dim = scd.scd2(dim, extract.filter(F.col("src_file") == name), CUSTOMER_KEY, ctx)
    return dim


def test_file_by_file_equals_loop_and_resumes(spark, small):
    expected = spark_rows(looped(spark, small))
    assert spark_rows(customer.scd2_file_by_file(spark, small)) == expected
    wh = provision(spark, small, dimensions=("customer_dim",), declared={})
    first_two = wh.read(customer.EXTRACT).filter(F.col("src_file") <= "cust_20240331_02.csv")
    wh.create_as("stage.first_files", first_two)
    customer.load_files_in_order(wh, customer.DIM, "stage.first_files", "src_file")
    resumed = customer.load_files_in_order(wh, customer.DIM, customer.EXTRACT, "src_file")
    assert spark_rows(resumed) == expected
    again = customer.load_files_in_order(wh, customer.DIM, customer.EXTRACT, "src_file")
    assert spark_rows(again) == expected


def test_rows_that_belong_to_no_step_fail_the_load(spark, small):
    wh = provision(spark, small, dimensions=("customer_dim", "account_dim"), declared={})
    wh.create_as("stage.nameless", wh.read(customer.EXTRACT).limit(1).withColumn("src_file", F.lit(None).cast("string")))
    with pytest.raises(ValueError, match="without src_file"):
        customer.load_files_in_order(wh, customer.DIM, "stage.nameless", "src_file")
    feed = accounts.feed(spark, small).limit(1)
    wh.create_as("stage.undated", feed.withColumn("ingest_ts", F.lit(None).cast("timestamp")))
    with pytest.raises(ValueError, match="without ingest_ts"):
        accounts.replay_by_day(wh, "stage.undated", "ingest_ts")


def day_feed(spark, folder, days):
    """The feed's rows that arrived on its first ``days`` arrival days, plus odd rows: a
    redelivered copy and an event for an existing account dated before its current version
    (both made up for the test)."""
    rows = accounts.feed(spark, folder)
    first = sorted(r[0] for r in rows.select(F.to_date("ingest_ts")).distinct().collect())[:days]
    picked = rows.filter(F.to_date("ingest_ts").isin(first))
    copy = picked.orderBy("feed_id").limit(1)
    late = (picked.orderBy("feed_id").limit(1)
            .withColumn("feed_id", F.lit(-1).cast("bigint"))
            .withColumn("status", F.lit("FROZEN"))
            .withColumn("event_ts", F.lit("2019-01-01 00:00:00").cast("timestamp")))
    return picked.unionByName(copy).unionByName(late)


def looped_days(dim, rows):
    days = sorted(r[0] for r in rows.select(F.to_date("ingest_ts")).distinct().collect())
    base = context()
    for day in days:
        ctx = base.with_(as_of=base.as_of.replace(year=day.year, month=day.month, day=day.day) + timedelta(days=1),
                         batch_id=day.strftime("%Y%m%d"))
        dim = accounts.transactional(dim, rows.filter(F.to_date("ingest_ts") == F.lit(day)), ctx)
    return dim


def test_daily_replay_equals_loop_and_resumes(spark, small):
    rows = day_feed(spark, small, 4)
    expected = spark_rows(looped_days(accounts.dimension(spark, small), rows))
    wh = provision(spark, small, dimensions=("account_dim",), declared={})
    wh.create_as("stage.test_feed", rows)
    wh.create_as("stage.first_days", day_feed(spark, small, 2))
    accounts.replay_by_day(wh, "stage.first_days", "ingest_ts")
    assert spark_rows(accounts.replay_by_day(wh, "stage.test_feed", "ingest_ts")) == expected
    assert spark_rows(accounts.replay_by_day(wh, "stage.test_feed", "ingest_ts")) == expected


def test_steps_resume_from_the_last_logged_snapshot(spark, small):
    wh = provision(spark, small, dimensions=("account_dim",), declared={})
    tagged = [(f"s{n}", lambda dim, n=n: dim.withColumn("batchid", F.concat(F.col("batchid"), F.lit(f"+{n}"))))
              for n in range(4)]

    def broken(dim):
        raise RuntimeError("step fails")

    try:
        wh.apply_in_steps(accounts.DIM, tagged[:2] + [("s2", broken)], "Tag")
    except RuntimeError:
        pass
    assert wh.loaded_batches(accounts.DIM) == set()
    resumed = wh.apply_in_steps(accounts.DIM, tagged, "Tag")
    expected = accounts.dimension(spark, small).withColumn("batchid", F.concat(F.col("batchid"), F.lit("+0+1+2+3")))
    assert spark_rows(resumed) == spark_rows(expected)
    assert wh.loaded_batches(accounts.DIM) == {"s3"}
    assert not spark.catalog.tableExists(wh.step_name(accounts.DIM, "s1"))
    assert not spark.catalog.tableExists(wh.step_name(accounts.DIM, "s3"))


def test_days_write_only_versions_of_changed_accounts_and_resume(spark, small, monkeypatch):
    rows = day_feed(spark, small, 4)
    # Accounts without a number, made up for the test, are one account.
    rows = rows.unionByName(rows.orderBy("feed_id").limit(3).withColumn("acct_id", F.lit(None).cast("bigint")).withColumn("feed_id", -F.col("feed_id")))
    expected = spark_rows(looped_days(accounts.dimension(spark, small), rows))
    wh = provision(spark, small, dimensions=("account_dim",), declared={})
    wh.create_as("stage.test_feed", rows)
    log, written = wh.record_load, []

    def stopping(name, batch_id, *args, **options):
        log(name, batch_id, *args, **options)
        state = spark.table(wh.step_name(accounts.DIM, "changes"))
        written.append(state.count())
        if len(written) == 3:
            raise RuntimeError("the run dies")

    monkeypatch.setattr(wh, "record_load", stopping)
    with pytest.raises(RuntimeError, match="dies"):
        accounts.replay_by_day(wh, "stage.test_feed", "ingest_ts")
    assert written[-1] <= accounts.dimension(spark, small).count() + 2 * rows.count()
    assert wh.loaded_batches(accounts.DIM) == set()
    monkeypatch.setattr(wh, "record_load", log)
    assert spark_rows(accounts.replay_by_day(wh, "stage.test_feed", "ingest_ts")) == expected
    assert not spark.catalog.tableExists(wh.step_name(accounts.DIM, "changes"))
