"""The control table: every spec is checked before any load, and one bad spec stops the run."""

import pytest

from dimweave.plans import ledger, loads
from dimweave.plans.dataset import context, provision

CONTROL = "seq bigint, source string, target string, keys string, tracked string, strategy string, " \
          "load_type string, formats string, order_by string, effective string"


def test_specs_parse_independently(spark):
    control = spark.createDataFrame([
        (2, "stage.cust_extract", "dw.customer_dim", ' "cust_id" | ', "ALL", "Type2", "Incremental",
         'signup_date="dd-MMM-yy"', None, None),
        (3, "stage.branch_ref", "dw.branch", None, "ALL", "TruncateLoad", "Full", None, None, None),
    ], CONTROL)
    first, second = loads.read_specs(control)
    assert first.keys == ("cust_id",) and first.formats == {"signup_date": "dd-MMM-yy"}
    assert second.formats == {}


def test_invalid_specs_are_reported_and_stop_the_run(spark, small):
    wh = provision(spark, small)
    ctx = context()
    control = spark.createDataFrame([
        (1, "stage.branch_ref", "dw.branch", None, "ALL", "TruncateLoad", "Full", 'opened="dd-MMM-yy"', None, None),
        (2, "stage.cust_extract", "dw.customer_dim", "cust_id", "ALL", "type2", "Incremental", None, None, None),
        (3, "stage.cust_extract", "dw.customer_dim", "no_such_key", "city|nope", "Type2", "Incremental",
         'city="dd-MMM-yy"', None, None),
        (4, "stage.acct_status_feed", "dw.account_dim", "acct_id", "ALL", "TransactionWithType2", "Incremental",
         None, "event_ts|missing", "channel"),
        (5, "stage.nowhere", "dw.ledger", None, "ALL", "Append", "Incremental", None, None, None),
    ], CONTROL)
    specs = loads.read_specs(control)
    report = {r.seq: (r.valid, r.problems) for r in loads.validate(wh, specs, ctx).collect()}
    assert report[1] == (True, [])
    assert not report[2][0] and any("strategy" in p for p in report[2][1])
    assert not report[3][0] and len(report[3][1]) >= 4
    assert not report[4][0] and any("missing" in p for p in report[4][1]) and any("channel" in p for p in report[4][1])
    assert not report[5][0]
    before = wh.read("dw.branch").count()
    with pytest.raises(loads.InvalidSpecs):
        loads.run_loads(wh, specs, ctx)
    assert wh.read("dw.branch").count() == before == 0


def test_data_set_specs_are_valid(spark, small):
    out = ledger.validate_load_specs(spark, small).collect()
    assert all(r.valid and r.problems == [] for r in out)


def test_append_once_survives_a_crash_after_the_append(spark, small):
    wh = provision(spark, small)
    rows = wh.read("stage.ledger_extract")
    converted = loads.conform(rows, wh.read("dw.ledger").schema, ledger.ledger_formats(spark, small), 1944)
    wh.append_once("dw.ledger", converted, "7")
    once = wh.read("dw.ledger").count()
    wh.append_once("dw.ledger", converted, "7")
    assert wh.read("dw.ledger").count() == once == rows.count()
    # A run that appended batch 8 but died before logging it: staged copy and mark, rows in place.
    wh.stage("dw.ledger", converted, "8")
    wh.record_load("dw.ledger", "8", "Append", once, state="staged")
    wh.append("dw.ledger", wh.spark.table(wh.staged_name("dw.ledger", "8")))
    wh.append_once("dw.ledger", converted, "8")
    assert wh.read("dw.ledger").count() == 2 * once
    assert wh.loaded("dw.ledger", "8")
