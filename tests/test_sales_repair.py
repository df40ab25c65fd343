"""Sales amount and unit price repair: every rule reads the raw row."""

import pytest

from strata.operators import checks as Q
from strata.plans import silver

CASES = [
    # raw (sales, quantity, price), silver (sales, price), flagged by the identity check
    ((20, 2, 10), (20, 10), False),
    ((None, 2, 10), (20, 10), False),
    ((99, 2, 10), (20, 10), False),
    ((20, 2, -10), (20, 10), False),
    ((20, 2, None), (20, 10), False),
    ((7, 2, None), (7, 3), True),
    ((50, 2, 0), (0, 25), True),
    ((-20, 2, -10), (20, -10), True),
    ((None, 2, -10), (20, None), False),
    ((20, 0, None), (20, None), False),
    ((None, 2, None), (None, None), False),
    ((-7, 2, None), (None, -3), False),
]


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [(f"SO{i}", "P", 1, 20240101, 20240102, 20240103, s, q, p)
            for i, ((s, q, p), _, _) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
                                      "sls_order_dt bigint, sls_ship_dt bigint, sls_due_dt bigint, "
                                      "sls_sales bigint, sls_quantity bigint, sls_price bigint")
    return silver.sales(raw)


def test_repaired_values(repaired):
    got = {r["sls_ord_num"]: (r["sls_sales"], r["sls_price"]) for r in repaired.collect()}
    for i, (_, expected, _) in enumerate(CASES):
        assert got[f"SO{i}"] == expected, CASES[i]


def test_identity_check_flags(repaired):
    flagged = {r["sls_ord_num"] for r in
               Q.amount_mismatch(repaired, "sls_sales", "sls_quantity", "sls_price").collect()}
    assert flagged == {f"SO{i}" for i, (_, _, f) in enumerate(CASES) if f}


def test_half_up_rounding(spark):
    from strata.functions.cleanse import repair_price
    df = spark.createDataFrame([(7, 2, None), (-7, 2, None)], "s bigint, q bigint, p bigint")
    got = [r[0] for r in df.select(repair_price("s", "q", "p", rounding="half_up")).collect()]
    assert got == [4, -4]
