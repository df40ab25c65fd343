"""Newest record per key and validity intervals against brute-force Python versions
on random rows with NULL keys, NULL dates and repeated rows."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.history import close_intervals, latest

DAYS = st.one_of(st.none(), st.integers(0, 5).map(lambda d: dt.date(2024, 1, 1) + dt.timedelta(d)))
KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
NAMES = st.one_of(st.none(), st.sampled_from(["", "x", "y", " x"]))


def none_first(v):
    return (v is not None, v)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), DAYS, NAMES), max_size=25))
def test_latest_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id int, d date, n string")
    got = Counter(map(tuple, latest(df.dropna(subset=["id"]), ["id"],
                                    [F.col("d").desc_nulls_last()],
                                    [F.col("n").asc_nulls_first()]).collect()))
    expected = Counter()
    for key in {r[0] for r in rows if r[0] is not None}:
        group = [r for r in rows if r[0] == key]
        group.sort(key=lambda r: none_first(r[2]))
        group.sort(key=lambda r: none_first(r[1]), reverse=True)
        expected[group[0]] += 1
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(KEYS, DAYS, st.integers(1, 4)), max_size=25))
def test_intervals_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, s date, i int")
    got = Counter(map(tuple, close_intervals(
        df, ["k"], "s", ["i"], end="e").collect()))
    expected = Counter()
    for key in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == key),
                       key=lambda r: (none_first(r[1]), r[2]))
        for pos, r in enumerate(group):
            nxt = group[pos + 1][1] if pos + 1 < len(group) else None
            expected[(*r, nxt - dt.timedelta(days=1) if nxt is not None else None)] += 1
    assert got == expected
    open_versions = Counter(r[0] for r, n in got.items() for _ in range(n) if r[3] is None)
    for key in {r[0] for r in rows}:
        assert open_versions[key] >= 1
