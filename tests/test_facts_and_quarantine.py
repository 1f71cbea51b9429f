"""The ledger fact load and the loads that set bad rows aside, on landed and on made-up rows."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from dimweave.plans import accounts, accounts_sql, facts, ledger, loads, quarantine
from dimweave.plans.dataset import ACCOUNT_KEY, context, landed, provision
from dimweave.sources.warehouse import Warehouse, fresh_namespace


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_postings_point_to_the_version_valid_when_posted(spark, request, folder):
    folder = request.getfixturevalue(folder)
    wh = provision(spark, folder, dimensions=("account_dim",), declared={})
    rows = accounts.postings(spark, folder)
    half = rows.where(F.col("posting_id") % 2 == 0)
    facts.load_facts(wh, half, context(batch_id="99"))
    first = spark_rows(wh.read(facts.FACTS))
    out = facts.load_facts(wh, rows, context())
    assert_same(out.drop(facts.KEY), duck(folder), accounts_sql.POSTINGS_WITH_VERSION)
    assert not first - spark_rows(out)  # facts and keys of the first load stay
    whole = spark_rows(out)
    assert spark_rows(facts.load_facts(wh, rows, context(batch_id="101"))) == whole
    member = F.struct(*ACCOUNT_KEY, "version_start")
    keys = out.where(f"{facts.KEY} IS NOT NULL").agg(F.countDistinct(facts.KEY), F.countDistinct(member)).first()
    pairs = out.where(f"{facts.KEY} IS NOT NULL").select(facts.KEY, member.alias("m")).distinct().count()
    assert keys[0] == keys[1] == pairs and out.where(f"{facts.KEY} IS NULL AND (inferred OR version_start IS NOT NULL)").isEmpty()


def test_quarantine_reports_what_conversion_loses_and_loads_the_rest(spark, small):
    wh = provision(spark, small)
    specs = ledger.specs(spark, small)
    report = quarantine.run_with_quarantine(wh, specs, context())
    lost = {(r.source, r.column_name): r.lost for r in ledger.conform_null_report(spark, small).collect() if r.lost}
    found = report.groupBy("source", "column_name").count().collect()
    assert {(r.source, r.column_name): r["count"] for r in found} == lost
    bad = {r.row_key for r in report.where("source = 'stage.ledger_extract'").collect()}
    good = landed(spark, small, "ledger_extract").where(~F.col("posting_id").isin(*bad))
    assert wh.read("dw.ledger").count() == good.count() > 0
    again = quarantine.run_with_quarantine(wh, specs, context())
    assert spark_rows(again) == spark_rows(report) and wh.read("dw.ledger").count() == good.count()


def test_every_problem_of_a_row_is_reported_and_clashing_keys_are_set_aside(spark):
    wh = Warehouse(spark, namespace=fresh_namespace())
    audit = "md5value string, batchid string, currind string, startdate timestamp, enddate timestamp, updatedate timestamp"
    wh.create_as("dw.t", spark.createDataFrame([], f"id bigint, amount decimal(5,2), day date, {audit}"))
    # Made-up rows: two problems in one, a number that does not fit, copies, a clash, and NULLs, which are none.
    rows = [("1", "x", ""), ("1", "2", None), ("2", "12345", None), ("3", "1", "01-Jan-20"), ("03", "1.00", "1-JAN-2020"),
            ("4", "1", None), ("4", "2", None), ("4", "?", None), ("5", None, None), (None, "7", None)]
    wh.create_as("stage.s", spark.createDataFrame(rows, "id string, amount string, day string"))
    spec = loads.LoadSpec(seq=1, source="stage.s", target="dw.t", strategy="Type2", keys=("id",))
    report = quarantine.run_with_quarantine(wh, [spec], context())
    assert sorted(tuple(r)[2:] for r in report.collect()) == [
        ("1", "amount", "x"), ("1", "day", ""), ("2", "amount", "12345"), ("4", "amount", "?"), ("4", "id", "4"), ("4", "id", "4")]
    assert sorted((r.id or 0) for r in wh.read("dw.t").collect()) == [0, 1, 3, 5]
    assert wh.read(quarantine.quarantine_name("stage.s")).count() == 5
