"""Late changes entered into history, loads taken back, and history built from snapshots."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import norm, spark_rows
from dimweave.context import OPEN_END, LoadContext, utc
from dimweave.operators import history_from_snapshots, scd2, splice_changes, undo_batch
from dimweave.operators.facts import key_dimension, point_facts
from dimweave.sources.warehouse import durable

NOW = datetime(2024, 4, 1)
END = OPEN_END.replace(tzinfo=None)
CTX = LoadContext(utc(2024, 4, 1), "100")
AUDIT = "md5value string, batchid string, currind string, startdate timestamp, enddate timestamp, updatedate timestamp"
DIM = f"k bigint, v string, {AUDIT}"


def day(n):
    return datetime(2024, 1, 1) + timedelta(days=n)


def random_history(seed, keys=6, n=200):
    """Versions with gaps, overlaps and repeats, and changes before, between, after and at their starts."""
    rng = random.Random(seed)
    dim, changes = [], []
    for k in [*range(keys), None]:
        at = rng.randrange(20)
        for _ in range(rng.randrange(6)):
            end = at + rng.choice([0, 3, 5, 8, 30])
            row = (k, rng.choice("ab"), "h", "1", rng.choice(["N", "Y", None]), day(at), day(end), day(at))
            dim += [row] * rng.choice([1, 1, 1, 2])
            at = end + rng.choice([0, 0, 0, 2, -1])
            at = max(at, (row[5] - day(0)).days + 1)
    for i in range(n):
        k = 1 if i % 2 else rng.choice([*range(keys), None, 77])
        changes += [(k, rng.choice(["a", "b", None]), i, day(rng.randrange(80)))] * rng.choice([1, 1, 2])
    return dim, changes


def spliced(dim, changes):
    """The rule applied row by row."""
    out = []
    for k in {r[0] for r in dim + changes}:
        own = sorted({r for r in dim if r[0] == k}, key=lambda r: (r[5], r[6], str(r)))
        starts = {r[5] for r in own}
        new = sorted({c for c in changes if c[0] == k and c[3] not in starts}, key=lambda c: (c[3], c[2]))
        line = sorted([(r[5], 0, i, r) for i, r in enumerate(own)] + [(c[3], 1, i, c) for i, c in enumerate(new)])
        kept = [x for i, x in enumerate(line) if not (x[1] and i and line[i - 1][3][1] == x[3][1])]
        for i, (at, is_change, _, r) in enumerate(kept):
            follower = kept[i + 1] if i + 1 < len(kept) else None
            if is_change:
                out.append((k, r[1], "100", "N" if follower else "Y", at, follower[0] if follower else END, NOW))
                continue
            row = (k, r[1], *r[3:])
            if follower and follower[1]:
                row = (k, r[1], r[3], "N", at, min(r[6], follower[0]), NOW)
            out += [row] * dim.count(r)
    return sorted(map(norm, out), key=str)


@pytest.mark.parametrize("seed,options", [(1, {}), (2, {"hot_key_rows": 20}), (3, {"hot_key_rows": 20})])
def test_changes_enter_history_where_they_happened(spark, seed, options):
    dim, changes = random_history(seed)
    target = spark.createDataFrame(dim, DIM)
    batch = spark.createDataFrame(changes, "k bigint, v string, seq int, at timestamp")
    out = durable(splice_changes(target, batch, ["k"], ["at", "seq"], "at", CTX, **options))
    assert sorted((norm(tuple(r)) for r in out.drop("md5value").collect()), key=str) == spliced(dim, changes)
    again = splice_changes(out, batch, ["k"], ["at", "seq"], "at", CTX, **options)
    assert spark_rows(again) == spark_rows(out)


def undone(dim, batch):
    left = [r for r in dim if r[3] != batch]
    out = []
    for i, r in enumerate(left):
        if any(x[0] == r[0] and x[3] == batch and x[5] == r[6] for x in dim):
            later = [x[5] for j, x in enumerate(left) if j != i and x[0] == r[0] and x[5] >= r[6]]
            r = (*r[:4], r[4] if later else "Y", r[5], min(later, default=END), NOW)
        out.append(r)
    return sorted(map(norm, out), key=str)


@pytest.mark.parametrize("options", [{}, {"hot_key_rows": 10}])
def test_a_load_is_taken_back_and_its_holes_close(spark, options):
    rng = random.Random(5)
    dim, _ = random_history(4, keys=8)
    at = 0
    for _ in range(60):  # one key with many versions
        dim.append((1, "c", "h", "1", "N", day(at), day(at + 2), day(at)))
        at += 2
    dim = [(*r[:3], rng.choice(["1", "55", "55 ", None]), *r[4:]) for r in dim]
    out = undo_batch(spark.createDataFrame(dim, DIM), ["k"], "55", CTX, **options)
    assert sorted((norm(tuple(r)) for r in out.collect()), key=str) == undone(dim, "55")
    assert spark_rows(undo_batch(durable(out), ["k"], "55", CTX)) == spark_rows(out)


def test_undoing_a_merge_gives_the_old_dimension_back(spark):
    target = spark.createDataFrame([(1, "a", "h", "1", "N", day(0), day(5), day(5)), (1, "b", "h", "2", "Y", day(5), END, day(5)),
                                    (2, "a", "h", "1", "Y", day(0), END, day(0))], DIM)
    merged = scd2(target, spark.createDataFrame([(1, "c"), (2, "a"), (3, "d")], "k bigint, v string"), ["k"], CTX)
    back = undo_batch(merged, ["k"], "100", CTX)
    assert merged.count() == 5 and spark_rows(back.drop("updatedate")) == spark_rows(target.drop("updatedate"))


def test_snapshots_give_the_history_of_loading_them_in_order(spark):
    rng = random.Random(6)
    calendar = [utc(2024, month) for month in range(1, 7)]
    held = [(k, rng.choice(["x", "y", None]), at.replace(tzinfo=None)) for at in calendar[:3] + calendar[4:]
            for k in [*range(12), None] if rng.random() < 0.7]  # nobody is in the fourth snapshot
    snapshots = spark.createDataFrame(held + held[:5], "k bigint, v string, taken timestamp")
    looped = spark.createDataFrame([], DIM)
    for at in calendar:
        ctx = LoadContext(at, at.strftime("%Y%m%d"))
        batch = snapshots.where(F.col("taken") == F.lit(at.replace(tzinfo=None))).drop("taken")
        looped = durable(scd2(looped, batch, ["k"], ctx, full=True))
    assert spark_rows(history_from_snapshots(snapshots, ["k"], "taken", calendar)) == spark_rows(looped)


@pytest.mark.parametrize("row,message", [((1, "z", datetime(2024, 1, 1)), "different rows"), ((9, "z", None), "no snapshot")])
def test_snapshots_that_contradict_themselves_fail(spark, row, message):
    rows = spark.createDataFrame([(1, "x", datetime(2024, 1, 1)), row], "k bigint, v string, taken timestamp")
    with pytest.raises(PySparkException, match=message):
        history_from_snapshots(rows, ["k"], "taken", [utc(2024, 1)]).count()


def test_facts_point_to_versions_and_placeholders_by_lasting_keys(spark):
    dim = spark.createDataFrame([
        (1, "a", "h", "1", "N", day(0), day(10), day(0)), (1, "b", "h", "1", "N", day(5), day(8), day(0)),
        (1, "b", "h", "1", "N", day(5), day(8), day(0)), (1, "c", "h", "1", "Y", day(12), END, day(0)),
        (2, "a", "h", "1", "Y", day(3), END, day(0))], DIM)
    # Made-up postings: copies, an overlap, a gap, no time, and two accounts without versions.
    facts = [(1, 1, day(6)), (1, 1, day(6)), (2, 1, day(9)), (3, 1, day(11)), (4, 1, None), (5, 2, day(30)), (6, 7, day(1)), (7, 7, None), (8, None, day(1))]
    rows = spark.createDataFrame(facts, "id int, k bigint, at timestamp")
    starts = {1: day(5), 2: day(0), 5: day(3)}
    keyed = durable(key_dimension(dim, rows, ["k"], None, CTX))
    for options in ({}, {"hot_key_rows": 2}):
        found = {r["id"]: r for r in point_facts(rows, keyed, ["id"], ["k"], "at", **options).collect()}
        assert {i: r["version_start"] for i, r in found.items()} == {i: starts.get(i) for i in range(1, 9)}
        assert {i for i, r in found.items() if r["inferred"]} == {6, 7, 8}
        assert {i for i, r in found.items() if r["version_key"] is None} == {3, 4}
        assert found[6]["version_key"] == found[7]["version_key"] != found[8]["version_key"]
    assert keyed.count() == dim.count() + 2 and keyed.select("version_key").distinct().count() == 6
    # Later the account 7 is known, the others keep their keys.
    grown = dim.unionByName(spark.createDataFrame([(7, "a", "h", "1", "Y", day(0), END, day(0))], DIM))
    again = durable(key_dimension(grown, rows.limit(0), ["k"], keyed, CTX))
    kept = {(r["k"], r["startdate"]): r["version_key"] for r in keyed.collect()}
    now = {(r["k"], r["startdate"]): r["version_key"] for r in again.collect()}
    assert {m: n for m, n in now.items() if m in kept} == {m: n for m, n in kept.items() if m != (7, None)}
    assert now[7, day(0)] not in kept.values() and (7, None) not in now
