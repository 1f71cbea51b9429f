"""History as it was known, against looking at what was known at every moment."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import norm
from dimweave.context import OPEN_END, utc
from dimweave.operators import history_as_known

T0 = utc(2024)
EVENT = st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.integers(0, 9), st.integers(0, 12))


def hour(number):
    return OPEN_END if number is None else T0 + timedelta(hours=number)


def thought_at(events, moment):
    """``(id, valid_from, valid_to)`` of the events known at a moment."""
    found = set()
    for key in {e[1] for e in events}:
        seen = sorted((at, id_) for id_, k, at, known in events if k == key and known <= moment)
        for (at, id_), until in zip(seen, [at for at, _ in seen[1:]] + [None]):
            if at != until:
                found.add((id_, at, until))
    return found


def expected(events):
    """Each validity with the longest times in which it was thought to hold."""
    spans = {}
    for moment in range(13):
        for found in thought_at(events, moment):
            spans.setdefault(found, []).append(moment)
    out = []
    for (id_, at, until), moments in spans.items():
        assert moments == list(range(moments[0], moments[-1] + 1))
        known_to = None if moments[-1] == 12 else moments[-1] + 1
        out.append(norm((id_, *map(hour, (at, until, moments[0], known_to)))))
    return sorted(out)


def known(spark, events, **options):
    rows = spark.createDataFrame([(i, k, hour(at), hour(seen)) for i, k, at, seen in events],
                                 "id int, k int, at timestamp, seen timestamp")
    out = history_as_known(rows, ["k"], ["at", "id"], "at", "seen", **options)
    return sorted(norm(tuple(r)) for r in out.select("id", "valid_from", "valid_to", "known_from", "known_to").collect())


@settings(max_examples=6, deadline=None)
@given(events=st.lists(EVENT, max_size=25))
def test_equals_what_was_known_at_each_moment(spark, events):
    events = [(i, *e) for i, e in enumerate(events)]
    assert known(spark, events) == expected(events)


@settings(max_examples=4, deadline=None)
@given(arrivals=st.lists(st.integers(0, 12), min_size=150, max_size=250), spread=st.integers(1, 40))
def test_ranges_of_a_hot_key_change_nothing(spark, arrivals, spread):
    events = [(i, 1, i // spread, seen) for i, seen in enumerate(arrivals)]
    assert known(spark, events, hot_key_rows=20) == expected(events)


def test_reversed_arrival_over_ranges(spark):
    events = [(i, 1, i // 20, 12 - i // 20) for i in range(250)]
    assert known(spark, events, hot_key_rows=20) == expected(events)
