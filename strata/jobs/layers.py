"""Jobs returning the silver tables, their building blocks, and the gold star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import with_surrogate_key
from strata.operators.rows import current_rows, project, with_prefix
from strata.plans import gold, silver
from strata.plans.star import build_star
from strata.sources.tables import BronzeFiles


def _bronze(spark: SparkSession, folder: str) -> BronzeFiles:
    return BronzeFiles(spark, folder)


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return silver.customers(_bronze(spark, folder).table("crm_cust_info"))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return silver.products(_bronze(spark, folder).table("crm_prd_info"))


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return silver.sales(_bronze(spark, folder).table("crm_sales_details"))


def silver_demographics(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return silver.demographics(_bronze(spark, folder).table("erp_cust_az12"), as_of)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    return silver.locations(_bronze(spark, folder).table("erp_loc_a101"))


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    return silver.categories(_bronze(spark, folder).table("erp_px_cat_g1v2"))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The whole newest raw record per customer id."""
    return silver.latest_customers(_bronze(spark, folder).table("crm_cust_info"))


def validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw product version with its derived validity end."""
    df = silver.product_intervals(_bronze(spark, folder).table("crm_prd_info"), end="end_date")
    return df.select("prd_id", "prd_key", "prd_start_dt", "end_date")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers numbered 1..N by customer id."""
    df = silver_customers(spark, folder).select("cst_id")
    return with_surrogate_key(df, ["cst_id"], "customer_key").select("cst_id", "customer_key")


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Silver product versions with no validity end."""
    return current_rows(silver_products(spark, folder), "prd_end_dt")


# Silver sales columns under their business names (business name -> silver column).
SALES_BUSINESS_NAMES = {
    "order_number": "sls_ord_num",
    "product_number": "sls_prd_key",
    "customer_id": "sls_cust_id",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}


def business_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales lines under business column names."""
    return project(silver_sales(spark, folder), SALES_BUSINESS_NAMES)


def key_prefix_filter(spark: SparkSession, folder: str, prefix: str = "FR") -> DataFrame:
    """Silver sales lines whose product number starts with `prefix`."""
    return with_prefix(silver_sales(spark, folder), "sls_prd_key", prefix)


def enrich_customers(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    b = _bronze(spark, folder)
    return gold.enriched_customers(silver.customers(b.table("crm_cust_info")),
                                   silver.demographics(b.table("erp_cust_az12"), as_of),
                                   silver.locations(b.table("erp_loc_a101")))


def enrich_products(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return gold.enriched_products(silver.products(b.table("crm_prd_info")),
                                  silver.categories(b.table("erp_px_cat_g1v2")))


def dim_customers(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    b = _bronze(spark, folder)
    return gold.dim_customers(silver.customers(b.table("crm_cust_info")),
                              silver.demographics(b.table("erp_cust_az12"), as_of),
                              silver.locations(b.table("erp_loc_a101")))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return gold.dim_products(silver.products(b.table("crm_prd_info")),
                             silver.categories(b.table("erp_px_cat_g1v2")))


def fact_sales(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return build_star(_bronze(spark, folder).all(), as_of).fact_sales


def lookup_surrogate_keys(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Silver sales lines with their product and customer surrogate keys."""
    star = build_star(_bronze(spark, folder).all(), as_of)
    df = gold.sales_keys(star.silver["crm_sales_details"], star.dim_products, star.dim_customers)
    return df.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "product_key",
                     F.col("customer_key"))
