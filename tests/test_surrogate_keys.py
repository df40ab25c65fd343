"""Gapless keys equal a global row_number under any partitioning, including
repeated rows, NULL sort keys and rows repeated more than one chunk."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.keys import with_surrogate_key

SCHEMA = "a bigint, b string, c date"


def expected_keys(df):
    cols = [F.col(c).asc_nulls_first() for c in df.columns]
    w = Window.orderBy(*cols)
    return sorted(tuple(r) for r in df.withColumn("k", F.row_number().over(w).cast("bigint"))
                  .select("k", *df.columns).collect())


def actual_keys(df, **kw):
    return sorted(tuple(r) for r in with_surrogate_key(df, ["a"], "k", **kw).collect())


def test_matches_row_number_with_duplicates_and_nulls(spark):
    import datetime as dt
    rows = [(i % 7 if i % 11 else None, f"v{i % 5}" if i % 3 else None,
             dt.date(2020, 1, 1 + i % 28) if i % 4 else None) for i in range(300)]
    rows += [(3, "hot", None)] * 50
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert actual_keys(df, partitions=4) == expected_keys(df)
    assert actual_keys(df, partitions=13, chunk_rows=7) == expected_keys(df)


def test_keys_do_not_depend_on_input_partitioning(spark):
    rows = [(i * 37 % 101, str(i % 9), None) for i in range(400)]
    a = spark.createDataFrame(rows, SCHEMA).repartition(1)
    b = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(9)
    assert actual_keys(a, partitions=3) == actual_keys(b, partitions=11)


def test_numbered_copy_is_stored_with_strong_compression(spark):
    numbered = with_surrogate_key(spark.createDataFrame([(1, "a", None)], SCHEMA), ["a"], "k")
    assert all(f.endswith(".zstd.parquet") for f in numbered.inputFiles())


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert with_surrogate_key(df, ["a"], "k").collect() == []


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "ä", ""]))),
                min_size=0, max_size=60),
       st.integers(1, 6), st.integers(1, 5))
def test_property_gapless_and_ordered(spark, rows, parts, chunk):
    df = spark.createDataFrame([(a, b, None) for a, b in rows], SCHEMA)
    got = actual_keys(df, partitions=parts, chunk_rows=chunk)
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))
    assert got == expected_keys(df)


@pytest.mark.parametrize("kind", ["names", "descending"])
def test_custom_orders(spark, kind):
    order = ["b", "a"] if kind == "names" else [F.col("a").desc_nulls_last()]
    rows = [(i % 4 if i % 5 else None, f"s{i % 3}", None) for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_surrogate_key(df, order, "k", partitions=4).orderBy("k").collect()
    sort_cols = [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]
    named = {o for o in order if isinstance(o, str)}
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    ref = df.withColumn("k", F.row_number().over(Window.orderBy(*sort_cols, *rest))) \
        .orderBy("k").collect()
    assert [tuple(r[c] for c in df.columns) for r in got] == \
        [tuple(r[c] for c in df.columns) for r in ref]
