"""Report jobs over the gold star schema built from a bronze folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import customers, demand, products, reports, silver
from strata.plans.star import Star, build_customer_star, build_report_star
from strata.sources.tables import BronzeFiles


def _star(spark: SparkSession, folder: str, as_of, *joins: str) -> Star:
    """The star for a report that joins the named dimensions."""
    return build_report_star(BronzeFiles(spark, folder).all(), as_of, joins)


def revenue_by_country_category(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    s = _star(spark, folder, as_of, "customers", "products")
    return reports.revenue_by_country_category(s.fact_sales, s.dim_customers, s.dim_products)


def monthly_revenue_by_category(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    s = _star(spark, folder, as_of, "products")
    return reports.monthly_revenue_by_category(s.fact_sales, s.dim_products)


def top_customers_by_revenue(spark: SparkSession, folder: str, as_of=None, k: int = 10) -> DataFrame:
    s, sums = build_customer_star(BronzeFiles(spark, folder).all(), as_of)
    return reports.top_customers_by_revenue(s.fact_sales, s.dim_customers, k, sums)


def unlinked_sales_value(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return reports.unlinked_sales_value(_star(spark, folder, as_of).fact_sales)


def customer_sales_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    s, sums = build_customer_star(BronzeFiles(spark, folder).all(), as_of)
    return reports.customer_sales_summary(s.fact_sales, s.dim_customers, sums)


def approx_customers_by_country(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    s = _star(spark, folder, as_of, "customers")
    return reports.approx_customers_by_country(s.fact_sales, s.dim_customers)


def approx_line_amount_quantiles(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    s = _star(spark, folder, as_of, "products")
    return reports.approx_line_amount_quantiles(s.fact_sales, s.dim_products)


def ship_lead_time_by_category(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    s = _star(spark, folder, as_of, "products")
    return reports.ship_lead_time_by_category(s.fact_sales, s.dim_products)


def customers_by_age_band(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    s = _star(spark, folder, as_of, "customers")
    return reports.customers_by_age_band(s.dim_customers, as_of)


def repeat_purchase_rate(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    # It counts customers, not lines, so products need not repeat the lines.
    s = _star(spark, folder, as_of, "customers", "products")
    return reports.repeat_purchase_rate(s.fact_sales, s.dim_customers)


def monthly_margin_as_sold(spark: SparkSession, folder: str) -> DataFrame:
    b = BronzeFiles(spark, folder)
    return products.monthly_margin_as_sold(silver.sales(b.table("crm_sales_details")),
                                           silver.products(b.table("crm_prd_info")))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return products.products_bought_together(BronzeFiles(spark, folder).table("crm_sales_details"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_history(BronzeFiles(spark, folder).table("crm_cust_info"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    b = BronzeFiles(spark, folder)
    return customers.customer_rfm_scores(silver.sales(b.table("crm_sales_details")),
                                         silver.customers(b.table("crm_cust_info")))


def active_customers_by_day(spark: SparkSession, folder: str, days: int = 90) -> DataFrame:
    return customers.active_customers_by_day(silver.sales(BronzeFiles(spark, folder).table("crm_sales_details")), days)


def forecast_product_demand(spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 7, 1), months: int = 12) -> DataFrame:
    return demand.forecast_product_demand(silver.sales(BronzeFiles(spark, folder).table("crm_sales_details")), start, months)
