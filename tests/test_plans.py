"""Plan shape: no Python UDFs, no shuffle in the projection-only silver tables, no
single-partition window, filters and column pruning reaching the parquet scan."""

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import changes, gold, quality, silver
from strata.plans.quarantine import judged_lines
from strata.plans.star import build_customer_star, build_star
from strata.sources.tables import BronzeFiles


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def bronze(spark, data_dir):
    return BronzeFiles(spark, f"{data_dir}/sf0.001").all()


@pytest.mark.parametrize("name, fn", [
    ("crm_sales_details", silver.sales),
    ("erp_loc_a101", silver.locations),
    ("erp_px_cat_g1v2", silver.categories),
])
def test_projection_tables_do_not_shuffle(bronze, name, fn):
    text = plan_text(fn(bronze[name]))
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_demographics_do_not_shuffle(bronze):
    text = plan_text(silver.demographics(bronze["erp_cust_az12"]))
    assert "Exchange" not in text


def test_newest_record_limits_groups_before_shuffle(bronze):
    text = plan_text(silver.customers(bronze["crm_cust_info"]))
    assert "WindowGroupLimit" in text
    assert "SinglePartition" not in text


def test_star_has_no_single_partition_exchange(bronze):
    star = build_star(bronze)
    for df in (star.dim_customers, star.dim_products, star.fact_sales):
        text = plan_text(df)
        assert "SinglePartition" not in text
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_filters_and_pruning_reach_the_scan(spark, data_dir):
    df = BronzeFiles(spark, f"{data_dir}/sf0.001").table("crm_sales_details")
    q = df.where(F.col("sls_cust_id") == 1).select("sls_ord_num")
    text = plan_text(q)
    assert "PushedFilters: [IsNotNull(sls_cust_id), EqualTo(sls_cust_id,1)]" in text
    assert "ReadSchema: struct<sls_ord_num:string,sls_cust_id:bigint>" in text


def test_report_sums_sales_before_any_join(spark, data_dir):
    from strata.jobs import reports

    df = reports.revenue_by_country_category(spark, f"{data_dir}/sf0.001")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    sums = optimized.find("Aggregate [customer_key")
    sales = optimized.find("sls_sales", sums)
    assert sums != -1 and sales != -1
    assert "Join" not in optimized[sums:optimized.find("Relation", sums)]


def test_orphans_join_keys_shuffled_for_the_join_alone(bronze):
    """Otherwise adaptive execution can't split a customer with very many lines."""
    text = plan_text(quality.anti_join_orphans(silver.sales(bronze["crm_sales_details"]),
                                               silver.customers(bronze["crm_cust_info"])))
    assert "LeftAnti" in text and "Window" not in text


def test_changed_orders_shuffle_sums_only(bronze):
    sales = bronze["crm_sales_details"]
    text = plan_text(changes.order_changes(sales, sales))
    assert text.count("Exchange") == 1


def test_a_judged_line_is_split_once(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("a,b\n")
    lines = judged_lines(spark, str(tmp_path), schemas.bronze_schema("crm_sales_details")).where("reason IS NULL")
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_customer_sums_come_before_the_customer_dimension(bronze):
    """Lines that meet the dimension one by one take a task much memory."""
    star, sums = build_customer_star(bronze)
    assert not any("surrogate-keys" in f for f in star.fact_sales.inputFiles())
    assert sums.columns[0] == "customer_key"
    rows = sums.join(star.dim_customers, "customer_key").where("customer_id IS NOT NULL")
    lines = star.fact_sales.join(star.dim_customers.select("customer_id"), star.fact_sales["customer_key"] == F.col("customer_id"))
    assert rows.agg(F.sum("lines")).first()[0] == lines.count() > 0


def test_lines_are_not_sorted_to_resolve_their_keys(spark):
    fact = spark.createDataFrame(
        [("A", 1, 1, 5), ("A", 1, 1, 5), ("B", None, 2, 6), (None, 2, None, 7), ("C", 9, 9, None)],
        "order_number string, product_key bigint, customer_key bigint, quantity bigint").selectExpr(
            "*", "DATE'2024-01-01' AS order_date", "1L AS sales_amount", "1L AS price")
    products = spark.createDataFrame([(1, "P1"), (2, None)], "product_key bigint, product_number string")
    customers = spark.createDataFrame([(1, 11), (2, None)], "customer_key bigint, customer_id bigint")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with very many customers and products
    try:
        df = gold.with_natural_keys(fact, products, customers)
        assert sorted(map(str, (tuple(r)[:3] for r in df.collect()))) == sorted(map(str, [
            ("A", "P1", 11), ("A", "P1", 11), ("B", None, None), (None, None, None), ("C", None, None)]))
        assert "SortMergeJoin" not in plan_text(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
