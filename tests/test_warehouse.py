"""Whole-table replacement, failure safety, layer loads and the published gold views."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import loads
from strata.sources.tables import BronzeFiles
from strata.sources.warehouse import Warehouse

AT = dt.datetime(2025, 1, 1, 2, 0, 0)
AS_OF = dt.date(2025, 1, 1)


@pytest.fixture()
def wh(spark, scratch):
    suffix = uuid.uuid4().hex[:8]
    return Warehouse(spark, f"{scratch}/wh-{suffix}",
                     {"bronze": f"b_{suffix}", "silver": f"s_{suffix}", "gold": f"g_{suffix}"})


def test_replace_twice_never_duplicates(spark, wh):
    wh.create_layers()
    df = spark.createDataFrame([("CS1", "US"), ("CS1", "US")], "cid string, cntry string")
    r1 = wh.replace("bronze", "erp_loc_a101", df)
    r2 = wh.replace("bronze", "erp_loc_a101", df)
    assert r1.rows == r2.rows == 2
    assert wh.table("bronze", "erp_loc_a101").count() == 2


def test_failed_write_keeps_previous_contents(spark, wh):
    wh.create_layers()
    good = spark.createDataFrame([("CS1", "US")], "cid string, cntry string")
    wh.replace("bronze", "erp_loc_a101", good)
    bad = good.select(F.col("cid"), F.raise_error(F.lit("boom")).cast("string").alias("cntry"))
    with pytest.raises(Exception):
        wh.replace("bronze", "erp_loc_a101", bad)
    assert [tuple(r) for r in wh.table("bronze", "erp_loc_a101").collect()] == [("CS1", "US")]


def test_silver_continue_mode_and_gold_views(spark, wh, data_dir):
    bronze = BronzeFiles(spark, f"{data_dir}/sf0.001").all()
    broken = dict(bronze)
    broken["erp_loc_a101"] = bronze["erp_loc_a101"].select(
        "cid", F.raise_error(F.lit("bad extract")).cast("string").alias("cntry"))
    with pytest.raises(RuntimeError):
        loads.load_silver(wh, broken, AS_OF, AT, on_error="raise")
    results = loads.load_silver(wh, broken, AS_OF, AT, on_error="continue")
    status = {r.table: r.status for r in results}
    assert status["erp_loc_a101"] == "failed" and list(status.values()).count("ok") == 5
    results = loads.load_silver(wh, bronze, AS_OF, AT)
    assert all(r.status == "ok" for r in results)
    stamped = wh.table("silver", "crm_sales_details").select(schemas.AUDIT_COLUMN).distinct().collect()
    assert [r[0] for r in stamped] == [AT]

    first, _ = loads.load_gold(wh)
    reader = spark.newSession()
    counts = {rel: reader.table(wh.name("gold", rel)).count() for rel in schemas.GOLD_RELATIONS}
    assert counts["fact_sales"] >= bronze["crm_sales_details"].count()
    second, _ = loads.load_gold(wh)
    assert loads.published_build(wh) == second != first
    again = {rel: reader.table(wh.name("gold", rel)).count() for rel in schemas.GOLD_RELATIONS}
    assert again == counts


def test_fact_keys_refer_to_stored_dimensions(spark, wh, data_dir):
    bronze = BronzeFiles(spark, f"{data_dir}/sf0.001").all()
    loads.load_silver(wh, bronze, AS_OF, AT)
    loads.load_gold(wh)
    fact = wh.table("gold", "fact_sales")
    dim = wh.table("gold", "dim_customers")
    linked = fact.where(F.col("customer_key").isNotNull())
    assert linked.join(dim, "customer_key", "left_anti").count() == 0
    keys = [r[0] for r in dim.select("customer_key").orderBy("customer_key").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_reports_over_published_views_match_in_memory_star(spark, wh, data_dir):
    from collections import Counter

    from strata.plans import reports
    from strata.plans.star import build_star

    bronze = BronzeFiles(spark, f"{data_dir}/odd").all()
    loads.load_silver(wh, bronze, AS_OF, AT)
    loads.load_gold(wh)
    views = [wh.table("gold", rel) for rel in ("fact_sales", "dim_customers", "dim_products")]
    stored = reports.revenue_by_country_category(*views)
    star = build_star(bronze, AS_OF)
    fresh = reports.revenue_by_country_category(star.fact_sales, star.dim_customers,
                                                star.dim_products)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, fresh.collect()))


def test_create_layers_makes_twelve_typed_empty_tables(spark, wh):
    wh.create_layers()
    for t in schemas.TABLES:
        bronze = wh.table("bronze", t)
        silver_table = wh.table("silver", t)
        assert bronze.schema == schemas.bronze_schema(t)
        assert silver_table.schema == schemas.silver_schema(t)
        assert bronze.count() == 0 and silver_table.count() == 0
    df = spark.createDataFrame([("CS1", "US")], "cid string, cntry string")
    wh.replace("bronze", "erp_loc_a101", df)
    wh.create_layers()
    assert wh.table("bronze", "erp_loc_a101").count() == 0


def test_parallel_silver_load_raises_and_keeps_failed_table(spark, wh, data_dir):
    bronze = BronzeFiles(spark, f"{data_dir}/sf0.001").all()
    loads.load_silver(wh, bronze, AS_OF, AT, parallelism=3)
    before = wh.table("silver", "erp_px_cat_g1v2").count()
    broken = dict(bronze)
    broken["erp_px_cat_g1v2"] = bronze["erp_px_cat_g1v2"].select(
        "id", "cat", "subcat", F.raise_error(F.lit("bad extract")).cast("string").alias("maintenance"))
    with pytest.raises(RuntimeError):
        loads.load_silver(wh, broken, AS_OF, AT, parallelism=3)
    assert wh.table("silver", "erp_px_cat_g1v2").count() == before


def test_managed_tables_are_never_dropped(spark, wh):
    wh.create_namespaces()
    name = wh.name("bronze", "erp_loc_a101")
    spark.createDataFrame([("CS1", "US")], "cid string, cntry string").write.saveAsTable(name)
    with pytest.raises(ValueError):
        wh.create_layers()
    with pytest.raises(ValueError):
        wh.replace("bronze", "erp_loc_a101", spark.table(name))
    assert spark.table(name).count() == 1


def test_unpublished_build_stays_invisible_until_switch(spark, wh, data_dir):
    small = BronzeFiles(spark, f"{data_dir}/sf0.001").all()
    loads.load_silver(wh, small, AS_OF, AT)
    first, _ = loads.load_gold(wh)
    before = {rel: wh.table("gold", rel).count() for rel in schemas.GOLD_RELATIONS}
    larger = BronzeFiles(spark, f"{data_dir}/odd").all()
    loads.load_silver(wh, larger, AS_OF, AT)
    second, results = loads.build_gold(wh)
    assert loads.published_build(wh) == first
    assert {rel: wh.table("gold", rel).count() for rel in schemas.GOLD_RELATIONS} == before
    loads.publish_gold(wh, second)
    after = {rel: wh.table("gold", rel).count() for rel in schemas.GOLD_RELATIONS}
    assert after == {r.table: r.rows for r in results}
