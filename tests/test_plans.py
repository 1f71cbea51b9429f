"""Physical plans stay inside the JVM, avoid pairwise joins and keep their shuffles few."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from dimweave.context import OPEN_END, LoadContext, utc
from dimweave.operators import reports, scd, versions
from dimweave.plans import accounts, customer

CTX = LoadContext(utc(2024, 4, 1), "100")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


def test_type2_merge_plan(spark, small):
    df = scd.scd2(customer.dimension(spark, small), customer.extract(spark, small), ["cust_id"], CTX,
                  split_untouched=False)
    plan = plan_text(df)
    assert not any(word in plan for word in FORBIDDEN)
    assert "Join" not in plan
    assert exchanges(plan) == 2


def test_type2_merge_with_small_batch_moves_only_touched_keys(spark, small):
    df = scd.scd2(customer.dimension(spark, small), customer.extract(spark, small), ["cust_id"], CTX)
    plan = plan_text(df)
    assert not any(word in plan for word in FORBIDDEN)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_transactional_plan(spark, small):
    df = accounts.transactional(accounts.dimension(spark, small), accounts.feed(spark, small),
                                split_hot_keys=False, split_untouched=False)
    plan = plan_text(df)
    assert not any(word in plan for word in FORBIDDEN)
    assert "Join" not in plan
    assert exchanges(plan) == 2


def test_as_of_join_orders_facts_and_versions_once(spark, small):
    postings = accounts.postings(spark, small).select("posting_id", "acct_id", "posted_at")
    found = reports.as_of_join(postings, accounts.dimension(spark, small), ["acct_id"], "posted_at", ["status"])
    assert "Window" not in plan_text(found)


def test_scans_prune_and_push_down(spark, small):
    df = customer.filter_current(spark, small).select("cust_id", "segment")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [EqualNullSafe(currind,Y)]" in plan
    assert re.search(r"ReadSchema: struct<cust_id:bigint,segment:string,currind:string>", plan)


KEYS = st.integers(min_value=0, max_value=6)
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "A", "a ", "é", "é"]))


@settings(max_examples=8, deadline=None)
@given(current=st.dictionaries(KEYS, VALUES, max_size=6),
       batch=st.lists(st.tuples(st.one_of(st.none(), KEYS), VALUES), max_size=8, unique_by=lambda r: r[0]))
def test_type2_properties(spark, current, batch):
    """One current row per key, history untouched, current rows equal the Type 1 result."""
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType()),
                           T.StructField("md5value", T.StringType()), T.StructField("batchid", T.StringType()),
                           T.StructField("currind", T.StringType()), T.StructField("startdate", T.TimestampType()),
                           T.StructField("enddate", T.TimestampType()), T.StructField("updatedate", T.TimestampType())])
    t0 = utc(2024, 1, 1)
    target = spark.createDataFrame([(k, v, "h", "1", "Y", t0, OPEN_END, t0) for k, v in current.items()], schema)
    incoming = spark.createDataFrame(batch, "k int, v string")
    out = scd.scd2(target, incoming, ["k"], CTX)
    cur = versions.current_rows(out).select("k", "v").collect()
    keys = [r.k for r in cur]
    assert len(keys) == len(set(keys))
    upsert = scd.scd1(target.select("k", "v"), incoming, ["k"]).collect()
    assert sorted(map(tuple, cur), key=str) == sorted(map(tuple, upsert), key=str)
    assert out.count() >= target.count()


@settings(max_examples=5, deadline=None)
@given(changes=st.lists(st.tuples(st.integers(min_value=1, max_value=2), st.sampled_from(["a", "b", None])),
                        min_size=1, max_size=5))
def test_transactional_equals_type2_one_change_at_a_time(spark, changes):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType()),
                           T.StructField("md5value", T.StringType()), T.StructField("batchid", T.StringType()),
                           T.StructField("currind", T.StringType()), T.StructField("startdate", T.TimestampType()),
                           T.StructField("enddate", T.TimestampType()), T.StructField("updatedate", T.TimestampType())])
    t0 = utc(2024, 1, 1)
    target = spark.createDataFrame([(1, "a", "h", "0", "Y", t0, OPEN_END, t0)], schema)
    batch = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(changes)], "k int, v string, seq int")
    at_once = scd.scd2_transactional(target, batch, ["k"], ["seq"], CTX)
    stepwise = target
    for i, (k, v) in enumerate(changes):
        one = spark.createDataFrame([(k, v)], "k int, v string")
        stepwise = scd.scd2(stepwise, one, ["k"], CTX)
    cols = ["k", "v", "currind", "startdate", "enddate", "md5value"]

    def shape(df):
        return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)

    assert shape(at_once) == shape(stepwise)


def test_untouched_split_changes_no_result(spark, small):
    from compare import spark_rows

    dim, batch = customer.dimension(spark, small), customer.extract(spark, small)
    for options in ({}, {"full": True}, {"tracked": ["city", "segment"]}):
        split = scd.scd2(dim, batch, ["cust_id"], CTX, **options)
        whole = scd.scd2(dim, batch, ["cust_id"], CTX, split_untouched=False, **options)
        assert spark_rows(split) == spark_rows(whole)
    acc, feed = accounts.dimension(spark, small), accounts.feed(spark, small)
    split = accounts.transactional(acc, feed)
    whole = accounts.transactional(acc, feed, split_untouched=False)
    assert spark_rows(split) == spark_rows(whole)
