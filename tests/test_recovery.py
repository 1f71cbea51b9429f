"""Loads that stop midway and run again, several loads into one target, and rows that must not vanish."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import spark_rows
from dimweave.context import utc
from dimweave.functions.conform import parse_date, parse_integer, parse_number
from dimweave.operators import scd2, scd2_transactional
from dimweave.plans import loads
from dimweave.plans.dataset import context
from dimweave.sources.warehouse import Warehouse, fresh_namespace, work_root

SCHEMA = "id bigint, city string"


def warehouse(spark, *tables):
    wh = Warehouse(spark, namespace=fresh_namespace())
    for name, rows in tables:
        wh.create_as(name, spark.createDataFrame(rows, SCHEMA))
    return wh


def test_rerun_publishes_the_complete_copy_of_a_run_that_died_while_publishing(spark):
    wh = warehouse(spark, ("dw.t", [(1, "Ulm"), (2, "Bern")]))
    table = wh.read("dw.t")
    wh.stage("dw.t", table.unionByName(spark.createDataFrame([(3, "Linz")], SCHEMA)), "b")
    wh.replace("dw.t", spark.createDataFrame([], SCHEMA))  # the publish died after it emptied the table
    wh.overwrite_from_self("dw.t", wh.read("dw.t"), "b")
    assert {r.id for r in wh.read("dw.t").collect()} == {1, 2, 3}
    assert not wh.has_staged("dw.t", "b")


def test_append_recovers_when_a_run_died_between_staging_and_logging(spark):
    wh = warehouse(spark, ("dw.t", [(1, "Ulm")]))
    rows = spark.createDataFrame([(2, "Bern")], SCHEMA)
    wh.stage("dw.t", rows, "b")
    for _ in range(2):
        wh.append_once("dw.t", rows, "b")
        assert wh.read("dw.t").count() == 2


def test_every_load_into_one_target_runs_once(spark):
    wh = warehouse(spark, ("stage.a", [(1, "Ulm"), (2, "Bern")]), ("stage.b", [(3, "Linz")]), ("dw.t", []))
    control = spark.createDataFrame([
        (n, f"stage.{s}", "dw.t", None, "ALL", "Append", "Incremental", None, None, None) for n, s in ((1, "a"), (2, "b"))
    ], "seq bigint, source string, target string, keys string, tracked string, strategy string, load_type string, "
       "formats string, order_by string, effective string")
    specs = loads.read_specs(control)
    for skipped in (False, True):
        report = loads.run_loads(wh, specs, context()).collect()
        assert {r.skipped for r in report} == {skipped}
        assert {r.id for r in wh.read("dw.t").collect()} == {1, 2, 3} and wh.read("dw.t").count() == 3


@pytest.mark.parametrize("parse", [lambda c: parse_integer(c), lambda c: parse_number(c, T.DecimalType(9, 2))])
def test_a_trailing_newline_is_no_number(spark, parse):
    with pytest.raises(PySparkException):
        spark.createDataFrame([("12\n",)], "v string").select(parse(F.col("v"))).collect()


def test_dates_with_too_many_day_digits_are_null(spark):
    rows = spark.createDataFrame([("014-Mar-16",), ("4-Mar-16",)], "v string").select(parse_date(F.col("v")))
    assert [r[0] is None for r in rows.collect()] == [True, False]


def test_a_change_without_effective_time_fails_the_load(spark):
    audit = "md5value string, batchid string, currind string, startdate timestamp, enddate timestamp, updatedate timestamp"
    target = spark.createDataFrame([], f"{SCHEMA}, {audit}")
    changes = spark.createDataFrame([(1, "Ulm", 1, None)], f"{SCHEMA}, n int, at timestamp")
    with pytest.raises(PySparkException, match="NULL in a change of key"):
        spark_rows(scd2_transactional(target, changes, ["id"], ["n"], context(), effective="at"))


VERSIONED = "id bigint, city string, md5value string, batchid string, currind string, startdate timestamp, enddate timestamp, updatedate timestamp"


def versioned_table(spark):
    """Made-up versions, with flags that are neither current nor closed, partitioned by the flag."""
    wh = Warehouse(spark, namespace=fresh_namespace())
    old, later, end = utc(2020), utc(2021), utc(9999)
    rows = [(1, "Ulm", "a", "1", "N", old, later, later), (1, "Bern", "b", "2", "Y", later, end, later), (2, "Linz", "c", "1", "Y", old, end, old),
            (3, "Graz", "d", "1", None, old, later, old), (3, "Graz", "d", "1", "y", old, later, old), (4, None, "e", "1", "Y", old, end, old)]
    wh.create_as("dw.t", spark.createDataFrame(rows, VERSIONED), ["currind"])
    return wh


def closed_files(wh):
    return {f for f in wh.read("dw.t").where("NOT currind <=> 'Y'").inputFiles()}


@pytest.mark.parametrize("full", [False, True])
@pytest.mark.parametrize("stop", [None, "append", "INSERT", "DROP"])
def test_merges_leave_files_of_closed_versions_alone_and_resume_where_they_stopped(spark, monkeypatch, full, stop):
    wh = versioned_table(spark)
    batch = spark.createDataFrame([] if full else [(1, "Rom"), (2, "Linz"), (5, "Wien")], SCHEMA)
    def derive(versions):
        return scd2(versions, batch, ["id"], context(), full=full)

    expected, before = spark_rows(derive(wh.read("dw.t")).select(*wh.read("dw.t").columns)), closed_files(wh)
    if stop:  # the run dies before that step
        broken = Warehouse(spark, namespace=wh.namespace)
        if stop == "append":
            monkeypatch.setattr(broken, "append", lambda *_: 1 / 0)
        else:
            broken.spark = DiesAt(spark, stop)
        with pytest.raises(ZeroDivisionError):
            broken.merge_versions("dw.t", derive, "b")
    assert wh.merge_versions("dw.t", derive, "b") == sum(expected.values())
    assert spark_rows(wh.read("dw.t")) == expected
    assert before <= closed_files(wh) and not wh.has_staged("dw.t", "b")


class DiesAt:
    """A session that fails at a statement starting with ``word``: the INSERT of current versions, or the DROP after it."""

    inserted = False

    def __init__(self, spark, word):
        self.session, self.word = spark, word

    def __getattr__(self, name):
        return getattr(self.session, name)

    def sql(self, text):
        if text.startswith(self.word) and (self.word == "INSERT" or self.inserted):
            raise ZeroDivisionError
        self.inserted = text.startswith("INSERT")
        return self.session.sql(text)


@pytest.mark.parametrize("master,settings,expected", [
    ("local[4]", {"spark.sql.warehouse.dir": "file:/home/me/warehouse"}, "file:/home/me/warehouse"),
    ("yarn", {"spark.sql.warehouse.dir": "hdfs://names/warehouse/"}, "hdfs://names/warehouse"),
    ("yarn", {"spark.sql.warehouse.dir": "file:/w", "spark.checkpoint.dir": "hdfs://names/work"}, "hdfs://names/work"),
    ("yarn", {"spark.sql.warehouse.dir": "file:/home/me/warehouse"}, None),
])
def test_work_folder_is_shared_on_a_cluster(master, settings, expected):
    # A stand-in for a session: the function only reads settings.
    values = {"spark.master": master, **settings}
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: values.get(name, default)))
    if expected is None:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            work_root(session)
    else:
        assert work_root(session) == expected
