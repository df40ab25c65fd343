"""Erasure of inactive customers, over invented records and over stored layers."""

import datetime as dt
import glob
import uuid

import pytest

from strata import schemas
from strata.plans import loads
from strata.plans.erasure import erase_inactive_customers
from strata.sources.tables import BronzeFiles
from strata.sources.warehouse import Warehouse

CUTOFF = dt.date(2024, 1, 1)
OLD, NEW = dt.date(2020, 1, 1), dt.date(2024, 1, 1)


@pytest.fixture
def wh(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, f"{scratch}/erase-{tag}", {layer: f"{layer}_{tag}" for layer in schemas.LAYERS})


def fill(wh, **tables):
    for t in schemas.TABLES:
        df = tables.get(t, [])
        wh.replace("bronze", t, wh.spark.createDataFrame(df, schemas.bronze_schema(t)) if isinstance(df, list) else df)
    loads.load_silver(wh)
    loads.load_gold(wh)


def customer(cst_id, key, day):
    return (cst_id, key, "Ann", "Lee", "S", "F", day)


def line(cst_id, day):
    return ("SO1", "P1", cst_id, day, day, day, 10, 1, 10)


def test_only_inactive_customers_go_and_stay_away(wh):
    customers = [customer(1, "CS1", OLD), customer(1, "cs-1 ", None), customer(2, "CS2", OLD), customer(3, "CS3", NEW),
                 customer(4, "CS3", OLD), customer(None, "NASNASCS1", NEW), customer(None, "CS9", OLD), customer(5, None, None)]
    sales = [line(1, 20200101), line(2, 20240101), line(4, 0), line(8, 20200101), line(None, 20200101)]
    people = [("NASCS1", OLD, "F"), ("CS2", OLD, "F"), ("CS3", OLD, "F"), (None, OLD, "F"), ("NAS", OLD, "F")]
    places = [("CS-1", "US"), ("C-S-3", "US")]
    fill(wh, crm_cust_info=customers, crm_sales_details=sales, erp_cust_az12=people, erp_loc_a101=places)
    report, left_over = erase_inactive_customers(wh, CUTOFF)
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {
        "crm_cust_info": (5, 3), "erp_cust_az12": (1, 4), "erp_loc_a101": (1, 1), "crm_sales_details": (2, 5)}
    assert left_over == []
    assert {r[0] for r in wh.table("gold", "dim_customers").select("customer_id").collect()} == {2, 3}
    again, _ = erase_inactive_customers(wh, CUTOFF)
    assert all(r["rows_erased"] == 0 for r in again.collect())
    # The source system sends the erased customers once more.
    schema = schemas.bronze_schema("crm_cust_info")
    bronze = {**{t: wh.table("bronze", t) for t in schemas.TABLES}, "crm_cust_info": wh.spark.createDataFrame(customers, schema)}
    loads.load_silver(wh, bronze)
    assert {r[0] for r in wh.table("silver", "crm_cust_info").select("cst_id").collect()} == {2, 3}


def test_no_stored_file_keeps_erased_customers(spark, wh, data_dir):
    fill(wh, **BronzeFiles(spark, f"{data_dir}/sf0.001").all())
    total = wh.table("silver", "crm_sales_details").agg({"sls_sales": "sum"}).first()[0]
    before = {r[0] for r in wh.table("bronze", "crm_cust_info").select("cst_id").collect()}
    erase_inactive_customers(wh, CUTOFF)
    kept = {r[0] for r in wh.table("bronze", "crm_cust_info").select("cst_id").collect()}
    gone = before - kept
    assert gone and wh.table("silver", "crm_sales_details").agg({"sls_sales": "sum"}).first()[0] == total
    for pattern, column in (("*/crm_cust_info/v=*", "cst_id"), ("bronze/crm_sales_details/v=*", "sls_cust_id"),
                            ("gold/dim_customers/build_id=*", "customer_id")):
        for folder in glob.glob(f"{wh.root}/{pattern}"):
            assert not gone & {r[0] for r in spark.read.parquet(folder).select(column).collect()}
    assert loads.gold_build_history(wh).count() == 1


def test_erased_bronze_is_not_searched_again_for_silver(wh, monkeypatch):
    fill(wh, crm_cust_info=[customer(1, "CS1", OLD), customer(2, "CS2", NEW)], crm_sales_details=[line(1, 20200101)])

    def again(*_):
        raise AssertionError("the erasure list was applied twice")

    monkeypatch.setattr(loads, "without_erased", again)
    erase_inactive_customers(wh, CUTOFF)
    assert {r[0] for r in wh.table("silver", "crm_cust_info").select("cst_id").collect()} == {2}
    assert wh.table("silver", "crm_sales_details").where("sls_cust_id IS NULL").count() == 1


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def threshold(spark, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
