"""Newest record per key and product validity intervals."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import silver

D = dt.date
CUST_SCHEMA = ("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
               "cst_marital_status string, cst_gndr string, cst_create_date date")
PRD_SCHEMA = ("prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, prd_line string, "
              "prd_start_dt date, prd_end_dt date")


def test_latest_record_wins_whole(spark):
    rows = [
        (1, "CS1", "Old", None, "S", "F", D(2023, 1, 1)),
        (1, "CS1", "New", None, None, None, D(2024, 1, 1)),
        (1, "CS1", "Undated", "X", "M", "M", None),
        (None, "CS9", "NoId", None, "S", "F", D(2024, 1, 1)),
        (2, "CS2", " b ", "Z", "s", "m", D(2024, 5, 5)),
        (2, "CS2", " a ", "Z", "s", "m", D(2024, 5, 5)),
        (2, "CS2", " a ", "Z", "s", "m", D(2024, 5, 5)),
        (3, None, "Only", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, CUST_SCHEMA)
    got = {r["cst_id"]: r.asDict() for r in silver.customers(df).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["cst_firstname"] == "New" and got[1]["cst_marital_status"] == "n/a"
    assert got[1]["cst_lastname"] is None
    assert got[2]["cst_firstname"] == "a" and got[2]["cst_gndr"] == "Male"
    assert got[3]["cst_create_date"] is None


def test_product_intervals(spark):
    rows = [
        (1, "AA-BB-P1", "n", 1, "M", D(2022, 1, 1), None),
        (2, "AA-BB-P1", "n", 1, "M", D(2023, 1, 1), D(2020, 1, 1)),
        (3, "CC-DD-P1", "n", 1, "M", D(2024, 1, 1), None),
        (4, "AA-BB-P2", "n", 1, "M", D(2023, 6, 1), None),
        (5, "AA-BB-P2", "n", 1, "M", D(2023, 6, 1), None),
        (6, "AA-BB-P3", "n", 1, "M", None, None),
        (7, "AA-BB-P3", "n", 1, "M", D(2024, 3, 1), None),
        (8, None, "n", 1, "M", D(2024, 3, 1), None),
        (9, None, "n", 1, "M", D(2024, 4, 1), None),
    ]
    df = spark.createDataFrame(rows, PRD_SCHEMA)
    got = {r["prd_id"]: r["prd_end_dt"] for r in silver.products(df).collect()}
    assert got == {1: D(2022, 12, 31), 2: None, 3: None, 4: D(2023, 5, 31), 5: None,
                   6: D(2024, 2, 29), 7: None, 8: D(2024, 3, 31), 9: None}
    current = silver.products(df).where(F.col("prd_end_dt").isNull())
    keys = sorted(r["prd_key"] or "" for r in current.collect())
    assert keys.count("P1") == 2
