"""Golden cases for the load strategies, with small rows built here (odd rows included)."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimweave.context import OPEN_END, LoadContext, utc
from dimweave.functions.conform import conform, parse_date, parse_integer, parse_number, parse_timestamp
from dimweave.functions.fingerprint import fingerprint_of
from dimweave.operators import changes, hybrid, scd, skew, versions
from dimweave.sources.warehouse import durable

T0, T1, NOW = utc(2024, 1, 1), utc(2024, 2, 1), utc(2024, 3, 1)
CTX = LoadContext(NOW, "3")
AUDIT_FIELDS = [
    T.StructField("md5value", T.StringType()), T.StructField("batchid", T.StringType()),
    T.StructField("currind", T.StringType()), T.StructField("startdate", T.TimestampType()),
    T.StructField("enddate", T.TimestampType()), T.StructField("updatedate", T.TimestampType()),
]
PEOPLE = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                       T.StructField("city", T.StringType())])
PEOPLE_VERSIONS = T.StructType(PEOPLE.fields + AUDIT_FIELDS)


def naive(moment: datetime) -> datetime:
    return moment.replace(tzinfo=None)


def order(items):
    return sorted(items, key=lambda t: tuple((v is None, str(v)) for v in t))


def rows(df, columns):
    return order(tuple(r[c] for c in columns) for r in df.collect())


def versioned_people(spark):
    data = [
        (1, "Ann", None, "h", "1", "Y", T0, OPEN_END, T0),
        (2, "Bo", "Rome", "h", "1", "N", T0, T1, T1),
        (2, "Bo", "Lima", "h", "2", "Y", T1, OPEN_END, T1),
        (3, "Cy", None, "h", "1", "Y", T0, OPEN_END, T0),
        (4, "Di", "Kyiv", "h", "1", "Y", T0, OPEN_END, T0),
        (6, "Flo", "Bern", "h", "1", "Y", T0, OPEN_END, T0),
    ]
    return spark.createDataFrame(data, PEOPLE_VERSIONS)


def people_batch(spark):
    return spark.createDataFrame([(1, "Ann", None), (2, "Bo", "Rome"), (3, "Cy", "Pune"), (5, "Ed", "Baku"),
                                  (6, "Flora", "Bern")], PEOPLE)


COLS = ["id", "name", "city", "batchid", "currind", "startdate", "enddate"]
END = naive(OPEN_END)
t0, t1, now = naive(T0), naive(T1), naive(NOW)


def test_type2_merge_golden(spark):
    out = scd.scd2(versioned_people(spark), people_batch(spark), ["id"], CTX)
    assert rows(out, COLS) == order([
        (1, "Ann", None, "1", "Y", t0, END),
        (2, "Bo", "Rome", "1", "N", t0, t1),
        (2, "Bo", "Lima", "2", "N", t1, now),
        (2, "Bo", "Rome", "3", "Y", now, END),
        (3, "Cy", None, "1", "N", t0, now),
        (3, "Cy", "Pune", "3", "Y", now, END),
        (4, "Di", "Kyiv", "1", "Y", t0, END),
        (5, "Ed", "Baku", "3", "Y", now, END),
        (6, "Flo", "Bern", "1", "N", t0, now),
        (6, "Flora", "Bern", "3", "Y", now, END),
    ])


def test_type2_tracked_and_full(spark):
    tracked = scd.scd2(versioned_people(spark), people_batch(spark), ["id"], CTX, tracked=["city"])
    assert tracked.count() == 9
    six = tracked.filter("id = 6").collect()
    assert len(six) == 1 and six[0]["name"] == "Flora" and six[0]["batchid"] == "1" and six[0]["updatedate"] == now
    full = scd.scd2(versioned_people(spark), people_batch(spark), ["id"], CTX, full=True)
    assert full.count() == 10
    four = full.filter("id = 4").collect()[0]
    assert (four["currind"], four["enddate"]) == ("N", now)


def test_type2_is_idempotent_and_keeps_history(spark):
    once = scd.scd2(versioned_people(spark), people_batch(spark), ["id"], CTX)
    twice = scd.scd2(once, people_batch(spark), ["id"], CTX)
    assert rows(once, COLS) == rows(twice, COLS)
    history = versions.history_rows(versioned_people(spark))
    assert set(rows(history, COLS)) <= set(rows(once, COLS))


def test_type2_null_and_composite_keys(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                           T.StructField("v", T.StringType())] + AUDIT_FIELDS)
    target = spark.createDataFrame([
        (None, "x", "old", "h", "1", "Y", T0, OPEN_END, T0),
        ("a,b", " y ", "same", "h", "1", "Y", T0, OPEN_END, T0),
    ], schema)
    batch = spark.createDataFrame([(None, "x", "new"), ("a,b", " y ", "same"), ("a,b", "y", "other")],
                                  "a string, b string, v string")
    out = scd.scd2(target, batch, ["a", "b"], CTX)
    got = rows(out, ["a", "b", "v", "currind"])
    assert (None, "x", "old", "N") in got and (None, "x", "new", "Y") in got
    assert ("a,b", " y ", "same", "Y") in got and ("a,b", "y", "other", "Y") in got
    assert len(got) == 4


def test_type2_repeats_collapse_and_conflicts_fail(spark):
    target = versioned_people(spark)
    repeats = spark.createDataFrame([(7, "Gus", None), (7, "Gus", None)], PEOPLE)
    assert scd.scd2(target, repeats, ["id"], CTX).filter("id = 7").count() == 1
    conflict = spark.createDataFrame([(7, "Gus", None), (7, "Gus", "Oslo")], PEOPLE)
    with pytest.raises(PySparkException, match="conflicting batch rows"):
        scd.scd2(target, conflict, ["id"], CTX).count()


def test_type2_into_empty_target_and_empty_batch(spark):
    empty = spark.createDataFrame([], PEOPLE_VERSIONS)
    out = scd.scd2(empty, people_batch(spark), ["id"], CTX)
    assert out.count() == 5 and out.filter("currind = 'Y'").count() == 5
    unchanged = scd.scd2(versioned_people(spark), spark.createDataFrame([], PEOPLE), ["id"], CTX)
    assert rows(unchanged, COLS) == rows(versioned_people(spark), COLS)


def test_type2_compares_maps_by_their_entries(spark):
    kind = "id int, tags map<string,string>"
    first = spark.createDataFrame([(1, {"a": "x", "b": "y"}), (2, {"a": "x"}), (3, None), (4, {})], kind)
    empty = spark.createDataFrame([], T.StructType([*first.schema.fields, *AUDIT_FIELDS]))
    target = durable(scd.scd2(empty, first, ["id"], LoadContext(T0, "1")))
    batch = spark.createDataFrame([(1, {"b": "y", "a": "x"}), (1, {"a": "x", "b": "y"}), (2, {"a": "x", "c": None}),
                                   (3, None), (4, {"a": ""}), (5, {"b": "y", "a": "x"})], kind)
    for split in (True, False):
        out = scd.scd2(target, batch, ["id"], CTX, split_untouched=split)
        assert out.schema["tags"].dataType == target.schema["tags"].dataType
        found = out.collect()
        assert sorted((r.id, r.batchid, r.currind) for r in found) == [
            (1, "1", "Y"), (2, "1", "N"), (2, "3", "Y"), (3, "1", "Y"), (4, "1", "N"), (4, "3", "Y"), (5, "3", "Y")]
        assert {r.batchid: r.tags for r in found if r.id == 2} == {"1": {"a": "x"}, "3": {"a": "x", "c": None}}


def test_type2_flags_other_than_y_are_history(spark):
    odd = versioned_people(spark).withColumn("currind", F.when(F.col("id") == 4, F.lit("y")).otherwise(F.col("currind")))
    out = scd.scd2(odd, people_batch(spark), ["id"], CTX)
    assert rows(out.filter("id = 4"), ["currind"]) == [("y",)]


def test_type2_result_ignores_column_order_and_partitioning(spark):
    batch = people_batch(spark).select("city", "name", "id").repartition(8)
    target = versioned_people(spark).repartition(8)
    a = scd.scd2(target, batch, ["ID"], CTX)
    b = scd.scd2(versioned_people(spark), people_batch(spark), ["id"], CTX)
    assert rows(a, COLS) == rows(b, COLS)


def test_type1_append_truncate(spark):
    target = spark.createDataFrame([(1, "Oslo"), (2, "Rome")], "id int, city string")
    source = spark.createDataFrame([(2, "Lima"), (3, "Pune")], "id int, city string")
    assert rows(scd.scd1(target, source, ["id"]), ["id", "city"]) == [(1, "Oslo"), (2, "Lima"), (3, "Pune")]
    assert rows(target.unionByName(source), ["id", "city"]) == [(1, "Oslo"), (2, "Lima"), (2, "Rome"), (3, "Pune")]


ACCOUNT = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("state", T.StringType())] + AUDIT_FIELDS)


def feed(spark, shuffled=False):
    data = [(1, "B", 1, datetime(2024, 2, 10)), (1, "A", 2, datetime(2024, 2, 11)),
            (2, "A", 3, datetime(2024, 2, 10)), (2, "B", 4, datetime(2024, 2, 12)),
            (2, "B", 5, datetime(2024, 2, 13)), (2, "C", 6, datetime(2024, 2, 14)),
            (3, "X", 7, datetime(2024, 2, 15))]
    df = spark.createDataFrame(data, "id int, state string, seq int, ts timestamp")
    return df.repartition(8, "seq") if shuffled else df


def accounts(spark):
    return spark.createDataFrame([(1, "A", "h", "1", "Y", T0, OPEN_END, T0), (2, "A", "h", "1", "Y", T0, OPEN_END, T0),
                                  (4, "D", "h", "1", "Y", T0, OPEN_END, T0)], ACCOUNT)


TX = [(1, "A", "N", t0, datetime(2024, 2, 10)), (1, "B", "N", datetime(2024, 2, 10), datetime(2024, 2, 11)),
      (1, "A", "Y", datetime(2024, 2, 11), END), (2, "A", "N", t0, datetime(2024, 2, 12)),
      (2, "B", "N", datetime(2024, 2, 12), datetime(2024, 2, 14)), (2, "C", "Y", datetime(2024, 2, 14), END),
      (3, "X", "Y", datetime(2024, 2, 15), END), (4, "D", "Y", t0, END)]
TX_COLS = ["id", "state", "currind", "startdate", "enddate"]


@pytest.mark.parametrize("shuffled", [False, True])
def test_transactional_golden_and_replay(spark, shuffled):
    out = scd.scd2_transactional(accounts(spark), feed(spark, shuffled), ["id"], ["seq"], CTX, effective="ts")
    assert rows(out, TX_COLS) == order(TX)
    again = scd.scd2_transactional(out, feed(spark, shuffled), ["id"], ["seq"], CTX, effective="ts")
    assert rows(again, TX_COLS + ["batchid", "updatedate", "md5value"]) == rows(out, TX_COLS + ["batchid", "updatedate", "md5value"])


def test_transactional_without_effective_stamps_load_time(spark):
    out = scd.scd2_transactional(accounts(spark), feed(spark), ["id"], ["seq"], CTX)
    starts = {r["startdate"] for r in out.filter("batchid = '3'").collect()}
    assert starts == {now}


def test_transactional_tracked_runs(spark):
    out = scd.scd2_transactional(accounts(spark), feed(spark), ["id"], ["seq"], CTX, effective="ts", tracked=["state"])
    assert out.count() <= len(TX)


def test_transactional_conflicting_order_fails(spark):
    clash = spark.createDataFrame([(9, "A", 1, datetime(2024, 2, 1)), (9, "B", 1, datetime(2024, 2, 2))],
                                  "id int, state string, seq int, ts timestamp")
    with pytest.raises(PySparkException, match="share key and order"):
        scd.scd2_transactional(accounts(spark), clash, ["id"], ["seq"], CTX, effective="ts").count()


def test_sequence_versions_chain(spark):
    seq = versions.sequence_versions(feed(spark), ["id"], ["seq"], CTX, effective="ts")
    two = sorted((r["seq"], r["currind"], r["enddate"]) for r in seq.filter("id = 2").collect())
    assert two == [(3, "N", datetime(2024, 2, 12)), (4, "N", datetime(2024, 2, 13)),
                   (5, "N", datetime(2024, 2, 14)), (6, "Y", END)]


@pytest.mark.parametrize("text,expected", [
    ("14-Mar-16", date(2016, 3, 14)), ("14-MAR-16", date(2016, 3, 14)), ("14-Mar-2016", date(2016, 3, 14)),
    ("4-Mar-16", date(2016, 3, 4)), ("03-Oct-98", date(1998, 10, 3)), ("31-Feb-16", None),
    ("14-Mar-16 junk", None), ("junk", None), ("", None), (None, None), ("01-Jan-44", date(1944, 1, 1)),
    ("31-Dec-43", date(2043, 12, 31)),
])
def test_date_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date(F.col("s"), None, 1944)).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("2016-03-14 19:38:22", datetime(2016, 3, 14, 19, 38, 22)), ("2016-03-14", None),
    ("2016-03-14 25:00:00", None), ("2016-03-14 19:38:22.5", None), ("", None), (None, None),
])
def test_timestamp_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_timestamp(F.col("s"))).first()[0] == expected


@pytest.mark.parametrize("text,dtype,expected", [
    ("12", T.IntegerType(), 12), ("127", T.ByteType(), 127), ("000099000000001", T.LongType(), 99000000001),
    (None, T.IntegerType(), None), ("12.345", T.DecimalType(10, 2), Decimal("12.35")),
    ("1e3", T.DoubleType(), 1000.0), ("1500", T.DecimalType(12, 2), Decimal("1500.00")),
])
def test_number_rules(spark, text, dtype, expected):
    df = spark.createDataFrame([(text,)], "s string")
    conv = parse_integer if isinstance(dtype, (T.IntegerType, T.ByteType, T.LongType)) else parse_number
    assert df.select(conv(F.col("s"), dtype)).first()[0] == expected


@pytest.mark.parametrize("text,dtype", [
    ("x", T.IntegerType()), ("1.5", T.IntegerType()), ("2147483648", T.IntegerType()), ("128", T.ByteType()),
    (" 12", T.LongType()), ("123456789.5", T.DecimalType(10, 2)), ("abc", T.DoubleType()),
])
def test_bad_numbers_fail(spark, text, dtype):
    df = spark.createDataFrame([(text,)], "s string")
    conv = parse_integer if isinstance(dtype, (T.IntegerType, T.ByteType, T.LongType)) else parse_number
    with pytest.raises(PySparkException):
        df.select(conv(F.col("s"), dtype)).collect()


def test_conform_matches_by_name_and_keeps_nulls(spark):
    src = spark.createDataFrame([("x", "2016-03-14 19:38:22", "14-Mar-16", "12.345", "7")],
                                "extra string, COL3 string, col5 string, col4 string, col1 string")
    schema = T.StructType([T.StructField("col1", T.IntegerType()), T.StructField("col3", T.TimestampType()),
                           T.StructField("col4", T.DecimalType(10, 2)), T.StructField("col5", T.DateType())])
    out = conform(src, schema).first()
    assert tuple(out) == (7, datetime(2016, 3, 14, 19, 38, 22), Decimal("12.35"), date(2016, 3, 14))
    nulls = spark.createDataFrame([(None, None, None, None)], "col1 string, col3 string, col4 string, col5 string")
    assert tuple(conform(nulls, schema).first()) == (None, None, None, None)
    with pytest.raises(ValueError):
        conform(src.drop("col5"), schema)


def test_fingerprint_vector_and_null_placement(spark):
    df = spark.createDataFrame([(1, "Ann", None), (None, "a", None)], "id int, name string, city string")
    fp = df.select(fingerprint_of(df.schema.fields)).collect()
    assert fp[0][0] == "cb90c4fc635efb7c9e734918d2c90d32"
    pair = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    a, b = [r[0] for r in pair.select(fingerprint_of(pair.schema.fields)).collect()]
    assert a != b


def test_change_detection_partitions_the_batch(spark):
    current = versions.current_rows(versioned_people(spark))
    batch = people_batch(spark).unionByName(people_batch(spark).filter("id = 1"))
    cols = ["id", "name", "city"]
    same = changes.unchanged_rows(batch, current, ["id"], cols)
    changed = changes.changed_rows(batch, current, ["id"], cols)
    assert same.count() + changed.count() == batch.count()
    assert rows(same, ["id"]) == [(1,), (1,)]
    touched = changes.matched_rows(current, batch, ["id"])
    untouched = changes.untouched_rows(current, batch, ["id"])
    assert touched.count() + untouched.count() == current.count()


def test_fingerprint_of_times_is_the_same_in_every_time_zone(spark):
    # 05:30 and 06:30 UTC are both 01:30 in New York on the day its summer time ends.
    micros = [(1730611800123000,), (1730615400123000,), (253402300799000000,), (-1500000,), (None,)]
    texts = ["2024-11-03 05:30:00.123000", "2024-11-03 06:30:00.123000", "9999-12-31 23:59:59.000000", "1969-12-31 23:59:58.500000"]
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            times = spark.createDataFrame(micros, "m bigint").select(F.timestamp_micros("m").alias("at"))
            nested = times.select(F.array("at").alias("all"), F.create_map(F.lit("at"), "at").alias("named"))
            found.append([[r[0] for r in df.select(fingerprint_of(df.schema.fields)).collect()] for df in (times, nested)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] == found[2]
    assert found[0][0] == [hashlib.md5(text.encode()).hexdigest() for text in [*(f"26:{t}" for t in texts), "~"]]


def test_type3_applied_twice_equals_once(spark):
    target = spark.createDataFrame([(1, "A", None), (2, "B", None)], "id int, seg string, prev_seg string")
    batch = spark.createDataFrame([(1, "a"), (3, "C")], "id int, seg string")
    once = hybrid.scd3(target, batch, ["id"], "seg", "prev_seg")
    twice = hybrid.scd3(once, batch, ["id"], "seg", "prev_seg")
    assert rows(once, ["id", "seg", "prev_seg"]) == [(1, "a", "A"), (2, "B", None), (3, "C", None)]
    assert rows(twice, ["id", "seg", "prev_seg"]) == rows(once, ["id", "seg", "prev_seg"])


def test_type6_current_value_on_every_version(spark):
    out = hybrid.scd6(versioned_people(spark), people_batch(spark), ["id"], "city", CTX)
    two = {r["current_city"] for r in out.filter("id = 2").collect()}
    assert two == {"Rome"}


def skewed_feed(spark, n=4000):
    """Key 1 holds nine rows in ten; states repeat in runs, timestamps tie now and then."""
    from datetime import timedelta

    data = []
    for i in range(n):
        key = 1 if i % 10 else 2 + (i // 10) % 7
        state = "ABBCCC"[(i // 3) % 6]
        data.append((key, state, i, datetime(2024, 1, 10) + timedelta(minutes=(i // 2) * 7)))
    return spark.createDataFrame(data, "id int, state string, seq int, ts timestamp").repartition(8)


def test_hot_key_split_matches_single_pass(spark):
    batch = skewed_feed(spark)
    target = accounts(spark)
    split = scd.scd2_transactional(target, batch, ["id"], ["ts", "seq"], CTX, effective="ts", hot_key_rows=100)
    plain = scd.scd2_transactional(target, batch, ["id"], ["ts", "seq"], CTX, effective="ts", split_hot_keys=False)
    all_cols = TX_COLS + ["batchid", "updatedate", "md5value"]
    assert rows(split, all_cols) == rows(plain, all_cols)
    # A second load reads the first one's result as stored, as a published table would be.
    again = scd.scd2_transactional(durable(split), batch, ["id"], ["ts", "seq"], CTX, effective="ts", hot_key_rows=100)
    assert rows(again, all_cols) == rows(split, all_cols)


def skewed_tracked_feed(spark, n=4000):
    """Key 1 holds nine rows in ten. Its first rows continue the current state, a long run of one
    state spans several ranges, notes change every second row, timestamps tie in pairs."""
    from datetime import timedelta

    data = []
    for i in range(n):
        key = 1 if i % 10 else 2 + (i // 10) % 7
        if i < 600:
            state = "A"
        elif 1500 <= i < 2800:
            state = "Z"
        else:
            state = "ABBCCC"[(i // 3) % 6]
        data.append((key, state, f"n{i // 2}", i, datetime(2024, 1, 10) + timedelta(minutes=(i // 2) * 7)))
    return spark.createDataFrame(data, "id int, state string, note string, seq int, ts timestamp").repartition(8)


def noted_accounts(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("state", T.StringType()),
                           T.StructField("note", T.StringType())] + AUDIT_FIELDS)
    return spark.createDataFrame([(1, "A", "n0", "h", "1", "Y", T0, OPEN_END, T0),
                                  (2, "A", None, "h", "1", "Y", T0, OPEN_END, T0),
                                  (4, "D", "x", "h", "1", "Y", T0, OPEN_END, T0)], schema)


@pytest.mark.parametrize("effective", ["ts", None])
def test_hot_key_split_tracked_matches_single_pass(spark, effective):
    batch = skewed_tracked_feed(spark)
    target = noted_accounts(spark)
    args = dict(effective=effective, tracked=["state"])
    split = scd.scd2_transactional(target, batch, ["id"], ["ts", "seq"], CTX, hot_key_rows=100, **args)
    plain = scd.scd2_transactional(target, batch, ["id"], ["ts", "seq"], CTX, split_hot_keys=False, **args)
    all_cols = ["id", "state", "note", "currind", "startdate", "enddate", "batchid", "updatedate", "md5value"]
    assert rows(split, all_cols) == rows(plain, all_cols)
    assert split.filter("id = 1 and state = 'Z'").count() >= 1
    if effective:
        again = scd.scd2_transactional(durable(split), batch, ["id"], ["ts", "seq"], CTX, hot_key_rows=100, **args)
        assert rows(again, all_cols) == rows(split, all_cols)


def test_hot_key_split_without_effective(spark):
    batch = skewed_feed(spark)
    split = scd.scd2_transactional(accounts(spark), batch, ["id"], ["ts", "seq"], CTX, hot_key_rows=100)
    plain = scd.scd2_transactional(accounts(spark), batch, ["id"], ["ts", "seq"], CTX, split_hot_keys=False)
    assert rows(split, TX_COLS) == rows(plain, TX_COLS)


def test_hot_key_split_sequence_versions(spark):
    batch = skewed_feed(spark)
    split = versions.sequence_versions(batch, ["id"], ["ts", "seq"], CTX, effective="ts", hot_key_rows=100)
    plain = versions.sequence_versions(batch, ["id"], ["ts", "seq"], CTX, effective="ts", split_hot_keys=False)
    cols = ["id", "seq", "currind", "startdate", "enddate"]
    assert rows(split, cols) == rows(plain, cols)


def test_as_of_join_hot_key_split(spark):
    from datetime import timedelta

    from dimweave.operators import reports

    # Made-up postings: account 1 holds most of them, some fall before any version or in a gap.
    facts = spark.createDataFrame(
        [(i, 1 if i % 8 else 2, datetime(2024, 1, 1) + timedelta(hours=i)) for i in range(3000)]
        + [(9000, 3, None), (9001, 1, datetime(2023, 1, 1))],
        "posting_id int, acct_id int, posted_at timestamp")
    starts = [datetime(2024, 1, 1) + timedelta(hours=37 * j) for j in range(60)]
    versions_rows = [(1, f"S{j}", starts[j], starts[j + 1] if j + 1 < len(starts) else END) for j in range(len(starts))]
    versions_rows += [(2, "only", datetime(2024, 2, 1), datetime(2024, 3, 1))]
    dim = spark.createDataFrame(versions_rows, "acct_id int, status string, startdate timestamp, enddate timestamp")
    split = reports.as_of_join(facts, dim, ["acct_id"], "posted_at", ["status", "startdate"], hot_key_rows=100)
    plain = reports.as_of_join(facts, dim, ["acct_id"], "posted_at", ["status", "startdate"], split_hot_keys=False)
    cols = ["posting_id", "acct_id", "posted_at", "status", "startdate"]
    assert rows(split, cols) == rows(plain, cols)
    assert split.count() == facts.count()


def test_transactional_tracked_status_runs(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("status", T.StringType()),
                           T.StructField("reason", T.StringType())] + AUDIT_FIELDS)
    target = spark.createDataFrame([(1, "A", "r0", "h", "7", "Y", T0, OPEN_END, T0)], schema)
    day = [datetime(2024, 2, d) for d in range(1, 6)]
    batch = spark.createDataFrame([(1, "A", "r1", day[0]), (1, "A", "r2", day[1]), (1, "B", "r3", day[2]),
                                   (1, "B", "r4", day[3]), (1, "A", "r5", day[4])],
                                  "id int, status string, reason string, ts timestamp")
    out = scd.scd2_transactional(target, batch, ["id"], ["ts"], CTX, effective="ts", tracked=["status"])
    got = rows(out, ["status", "reason", "batchid", "currind", "startdate", "enddate", "updatedate"])
    assert got == order([
        ("A", "r2", "7", "N", t0, day[2], now),
        ("B", "r4", "3", "N", day[2], day[4], now),
        ("A", "r5", "3", "Y", day[4], END, now),
    ])


def test_as_of_join_returns_every_overlapping_version(spark):
    from dimweave.operators import reports

    dim = spark.createDataFrame([
        (1, "A", datetime(2024, 1, 1), datetime(2024, 1, 20)),
        (1, "B", datetime(2024, 1, 10), datetime(2024, 1, 15)),
        (1, "C", datetime(2024, 1, 15), datetime(2024, 2, 1)),
        (2, "X", datetime(2024, 1, 1), datetime(2024, 1, 5)),
        (2, "Y", datetime(2024, 1, 8), END),
    ], "acct_id int, status string, startdate timestamp, enddate timestamp")
    # Made-up postings, one repeated, one before any version, one in a gap, one without a time.
    facts = spark.createDataFrame([
        (1, 1, datetime(2024, 1, 12)), (1, 1, datetime(2024, 1, 12)), (2, 1, datetime(2024, 1, 16)),
        (3, 1, datetime(2024, 1, 25)), (4, 1, datetime(2023, 12, 1)), (5, 2, datetime(2024, 1, 6)),
        (6, 2, datetime(2024, 1, 9)), (7, 2, None), (8, 9, datetime(2024, 1, 9)),
    ], "posting_id int, acct_id int, posted_at timestamp")
    out = reports.as_of_join(facts, dim, ["acct_id"], "posted_at", ["status"])
    got = rows(out, ["posting_id", "status"])
    assert got == order([(1, "A"), (1, "A"), (1, "B"), (1, "B"), (2, "A"), (2, "C"), (3, "C"), (4, None),
                         (5, None), (6, "Y"), (7, None), (8, None)])


def test_compaction_and_overlap_repair(spark):
    from dimweave.operators import reports

    d = [datetime(2024, 1, day) for day in (1, 5, 9, 12, 20)]
    dim = spark.createDataFrame([
        (1, "Ann", None, "h1", "1", "N", d[0], d[1], d[1]),
        (1, "Ann", None, "h2", "2", "N", d[1], d[2], d[2]),
        (1, "Ann", "Oslo", "h3", "3", "N", d[2], d[4], d[2]),
        (1, "Ann", "Oslo", "h4", "4", "Y", d[3], OPEN_END, d[3]),
        (2, "Bo", "Rome", "h5", "1", "N", d[0], d[1], d[0]),
        (2, "Bo", "Rome", "h6", "2", "Y", d[2], OPEN_END, d[2]),
    ], PEOPLE_VERSIONS)
    compact = rows(reports.compact_versions(dim, ["id"]), ["id", "name", "city", "batchid", "startdate", "enddate"])
    assert compact == order([
        (1, "Ann", None, "2", naive(d[0]), naive(d[2])),
        (1, "Ann", "Oslo", "3", naive(d[2]), naive(d[4])),
        (1, "Ann", "Oslo", "4", naive(d[3]), END),
        (2, "Bo", "Rome", "1", naive(d[0]), naive(d[1])),
        (2, "Bo", "Rome", "2", naive(d[2]), END),
    ])
    repaired = rows(reports.repair_overlaps(dim, ["id"]), ["id", "batchid", "enddate"])
    assert (1, "3", naive(d[3])) in repaired and (2, "1", naive(d[1])) in repaired


def test_hot_keys_split_by_text_order(spark):
    batch = skewed_feed(spark).withColumn("code", F.concat(F.lit("x" * 70), F.lpad(F.col("seq").cast("string"), 5, "0")))
    batch = batch.withColumn("label", F.format_string("%05d", "seq"))
    for order_by in (["label"], ["code"]):  # texts equal in their first characters still load whole
        split = scd.scd2_transactional(accounts(spark), batch, ["id"], order_by, CTX, effective="ts", hot_key_rows=100)
        plain = scd.scd2_transactional(accounts(spark), batch, ["id"], order_by, CTX, effective="ts", split_hot_keys=False)
        assert rows(split, TX_COLS) == rows(plain, TX_COLS)
    found = skew.find_hot_keys(batch, ["id"], ["label"], min_rows=100)
    sizes = skew.in_ranges(batch, found, F.col("label")).where("id = 1").groupBy(skew.BUCKET).count().collect()
    assert len(sizes) > 8 and max(r["count"] for r in sizes) < 1000


def test_transactional_load_compares_maps_by_their_entries(spark):
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("m", T.MapType(T.StringType(), T.StringType()))] + AUDIT_FIELDS)
    target = spark.createDataFrame([(1, {"a": "1", "b": "2"}, "h", "1", "Y", T0, OPEN_END, T0)], schema)
    changes = [(1, {"b": "2", "a": "1"}, 1, datetime(2024, 2, 1)), (1, {"a": "1"}, 2, datetime(2024, 2, 2)), (2, None, 3, datetime(2024, 2, 3))]
    batch = spark.createDataFrame(changes * 2, "id int, m map<string,string>, n int, ts timestamp")
    out = scd.scd2_transactional(target, batch, ["id"], ["n"], CTX, effective="ts")
    got = sorted((r["id"], r["m"], r["currind"]) for r in out.collect() if r["id"] == 1 and r["currind"] == "Y")
    assert got == [(1, {"a": "1"}, "Y")] and out.count() == 3 and out.schema["m"].dataType == schema["m"].dataType


def test_no_range_of_a_key_holds_more_rows_than_a_task_can_order_in_memory(spark):
    batch = spark.range(600_000).select(F.lit(1).alias("id"), F.col("id").alias("seq"))
    found = skew.find_hot_keys(batch, ["id"], ["seq"], partitions=8)
    assert found is not None
    sizes = skew.in_ranges(batch, found, F.col("seq")).groupBy(skew.BUCKET).count().agg(F.max("count")).first()[0]
    assert sizes < skew.MIN_HOT_ROWS


def test_tasks_of_a_transactional_load_do_not_grow_with_the_batch(spark, monkeypatch):
    for module in (scd, skew):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 200)
    batch = spark.range(8_000).select((F.col("id") % 2_000).cast("int").alias("id"), F.col("id").cast("string").alias("state"),
                                      F.col("id").alias("seq"), F.timestamp_seconds(F.lit(1_707_523_200) + F.col("id")).alias("ts"))
    loaded = scd.scd2_transactional(accounts(spark), batch, ["id"], ["seq"], CTX, effective="ts")
    assert loaded.count() == 8_003
    assert loaded.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 600


@pytest.mark.parametrize("options", [{}, {"split_hot_keys": False}, {"hot_key_rows": 2}])
def test_copies_of_a_change_count_once_unless_their_times_differ(spark, options):
    change = (1, "B", 1, datetime(2024, 2, 10))
    load = lambda changes: scd.scd2_transactional(
        accounts(spark), spark.createDataFrame(changes, "id int, state string, seq int, ts timestamp"), ["id"], ["seq"], CTX, effective="ts", **options)
    assert rows(load([change] * 5), TX_COLS) == rows(load([change]), TX_COLS)
    with pytest.raises(PySparkException, match="share key and order"):
        load([change, change, (1, "B", 1, datetime(2024, 2, 11))]).collect()
