"""Membership tests and star integrity: NULL handling of IN, NOT IN and left joins."""

from strata.operators.joins import enrich, matching, orphans, unlinked_facts


def ids(df, col="k"):
    return sorted((r[col] is None, r[col] or 0) for r in df.collect())


def test_not_in_semantics(spark):
    facts = spark.createDataFrame([(1,), (2,), (None,), (2,), (5,)], "k bigint")
    ref = spark.createDataFrame([(1,), (3,)], "r bigint")
    assert ids(orphans(facts, ref, "k", "r")) == [(False, 2), (False, 2), (False, 5)]
    empty = spark.createDataFrame([], "r bigint")
    assert len(orphans(facts, empty, "k", "r").collect()) == 5
    with_null = spark.createDataFrame([(1,), (None,)], "r bigint")
    assert orphans(facts, with_null, "k", "r").collect() == []
    plain = orphans(facts, ref, "k", "r", null_aware=False)
    assert ids(plain) == [(False, 2), (False, 2), (False, 5), (True, 0)]


def test_semi_join_keeps_each_row_once(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c ",)], "k string")
    ref = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "r string")
    assert sorted(r["k"] for r in matching(df, ref, "k", "r").collect()) == ["a", "a"]


def test_left_enrich_multiplies_on_duplicate_keys(spark):
    df = spark.createDataFrame([("k1", 1), ("k2", 2), (None, 3)], "key string, v int")
    lookup = spark.createDataFrame([("k1", "x"), ("k1", "y"), (None, "z")], "id string, val string")
    got = sorted((r["v"], r["val"]) for r in enrich(df, lookup, "key", "id", ["val"]).collect())
    assert got == [(1, "x"), (1, "y"), (2, None), (3, None)]


def test_unlinked_facts(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (None, 10), (7, 99), (None, None)],
                                 "customer_key bigint, product_key bigint")
    cust = spark.createDataFrame([(1,), (2,)], "customer_key bigint")
    prod = spark.createDataFrame([(10,)], "product_key bigint")
    dims = {"customer": (cust, "customer_key"), "product": (prod, "product_key")}
    only_c = unlinked_facts(fact, dims, ["customer"]).collect()
    assert len(only_c) == 3
    both = unlinked_facts(fact, dims, ["customer", "product"]).collect()
    assert len(both) == 4


def test_unlinked_facts_are_found_without_a_shuffle_of_the_fact(spark):
    fact = spark.range(1000).selectExpr("if(id % 10 > 0, id, NULL) AS customer_key", "id AS line")
    known = spark.range(2, 100_000).withColumnRenamed("id", "customer_key")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # less than the known keys take
    try:
        found = unlinked_facts(fact, {"customer": (known, "customer_key")}, ["customer"])
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["line"] for r in found.collect()) == [0, 1, *range(10, 1000, 10)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
