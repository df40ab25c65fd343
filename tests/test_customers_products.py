"""Customer history and scores, margins and product pairs over small invented tables."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from strata import schemas
from strata.operators.ranks import smaller_counts
from strata.plans import products
from strata.plans.customers import customer_history

DAY = dt.date(2024, 3, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(n)


def test_returning_to_earlier_values_makes_a_new_version(spark):
    records = [(1, "CS1", name, "Lee", "S", "F", day(n)) for name, n in
               [("Ann", None), (" Ann", 0), ("Anna", 5), ("Anna ", 6), ("Ann", 9), ("Ann", 9), ("Zoe", 9)]]
    records.append((None, "CS2", "Bo", None, None, None, day(1)))
    rows = customer_history(spark.createDataFrame(records, schemas.bronze_schema("crm_cust_info"))).collect()
    got = sorted((r["valid_from"] or dt.date.min, r["cst_firstname"], r["valid_to"], r["is_current"]) for r in rows)
    assert got == [(dt.date.min, "Ann", day(4), False), (day(5), "Anna", day(8), False), (day(9), "Ann", None, True)]


def test_smaller_counts_equal_a_plain_count(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 30), rng.choice([7, 7, 7, None, rng.randint(-9, 99)])) for _ in range(500)]
    got = {(r["name"], r["value"]): (r["smaller"], r["total"])
           for r in smaller_counts(spark.createDataFrame(rows, "a int, b int"), ["a", "b"]).collect()}
    want = {}
    for name, values in zip("ab", zip(*rows)):
        values = [v for v in values if v is not None]
        want.update({(name, v): (sum(x < v for x in values), len(values)) for v in values})
    assert got == want
    assert smaller_counts(spark.createDataFrame([], "a int"), ["a"]).count() == 0


def test_each_line_has_the_cost_of_its_day(spark):
    """Most lines are of one product; start dates tie or are missing."""
    rng = random.Random(9)
    versions = [(i, rng.choice(["C1", "C2", None]), rng.choice("AAB"), rng.randint(0, 50), day(rng.choice([None, 0, 30, 30, 60])))
                for i in range(12)] + [(None, "C3", "A", 5, day(0)), (99, "C9", None, 1, day(0))]
    lines = [(rng.choice(["A"] * 8 + ["B", "X", None]), day(rng.choice([None, *range(-20, 90)])),
              rng.choice([None, 100, 40]), rng.choice([None, 1, 3])) for _ in range(600)]
    want = {}
    for key, date, amount, units in lines:
        fits = [v for v in versions if key and date and v[2] == key and (v[4] is None or v[4] <= date)]
        best = max(fits, key=lambda v: (v[4] or dt.date.min, v[0] is not None, v[0] or 0, v[3]), default=None)
        sums = want.setdefault((date and date.replace(day=1), best and best[1]), [0, 0, None, None])
        sums[0] += 1
        if best and amount is not None and units is not None:
            sums[1] += 1
            sums[2] = (sums[2] or 0) + amount
            sums[3] = (sums[3] or 0) + units * best[3]
    got = products.monthly_margin_as_sold(
        spark.createDataFrame(lines, "sls_prd_key string, sls_order_dt date, sls_sales long, sls_quantity long"),
        spark.createDataFrame(versions, "prd_id long, cat_id string, prd_key string, prd_cost long, prd_start_dt date")).collect()
    assert {(r["month"], r["category_id"]): [r["lines"], r["costed_lines"], r["revenue"], r["cost"]] for r in got} == want
    assert len(got) == len(want)


def test_pairs_of_large_orders_are_dealt_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(products, "BLOCK_PRODUCTS", 4)
    rng = random.Random(6)
    orders = {f"SO{i}": rng.sample(range(40), rng.choice([1, 2, 3, 30])) for i in range(25)}
    lines = [(o if rng.random() < 0.5 else f" {o} ", f"P{p}") for o, sold in orders.items() for p in sold * 2]
    got = products.products_bought_together(spark.createDataFrame(
        [*lines, (None, "P1"), ("SO1", None)], "sls_ord_num string, sls_prd_key string")).collect()
    pairs = Counter(p for sold in orders.values() for p in combinations(sorted(f"P{x}" for x in sold), 2))
    sold = Counter(f"P{x}" for products_sold in orders.values() for x in products_sold)
    assert {(r["product_a"], r["product_b"]): r["orders_together"] for r in got} == pairs and len(got) == len(pairs)
    for r in got:
        a, b = r["product_a"], r["product_b"]
        assert (r["orders_a"], r["orders_b"]) == (sold[a], sold[b])
        assert abs(r["lift"] - pairs[a, b] * len(orders) / (sold[a] * sold[b])) < 1e-9
