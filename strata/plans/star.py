"""The gold star schema built from bronze in one place, for reports and checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import lookup_key
from strata.plans import gold, silver
from strata.plans.reports import customer_sums
from strata.session import write_once


@dataclass
class Star:
    """Silver tables, both dimensions and the fact of one consistent build."""

    silver: dict[str, DataFrame]
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def build_dimensions(silver_tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Both numbered dimensions, built concurrently.

    The two are independent, and numbering runs jobs when called, so they are
    submitted from two threads: Spark schedules their jobs side by side instead
    of leaving the cluster to the larger one alone.
    """
    s = silver_tables
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(gold.dim_customers, s["crm_cust_info"], s["erp_cust_az12"],
                                s["erp_loc_a101"])
        products = pool.submit(gold.dim_products, s["crm_prd_info"], s["erp_px_cat_g1v2"])
        return customers.result(), products.result()


def build_star(bronze: dict[str, DataFrame], as_of=None) -> Star:
    """Cleanse bronze into silver and build the star from it.

    Numbering the dimensions materializes them (see `with_surrogate_key`); the
    silver tables and the fact stay lazy.
    """
    s = silver.build(bronze, as_of)
    dim_c, dim_p = build_dimensions(s)
    fact = gold.fact_sales(s["crm_sales_details"], dim_p, dim_c)
    return Star(s, dim_c, dim_p, fact)


def build_report_star(bronze: dict[str, DataFrame], as_of=None,
                      joins: tuple[str, ...] = ("customers", "products")) -> Star:
    """The star keyed by natural keys, for reports that return no surrogate key.

    Nothing is numbered or written: `customer_key` holds the customer id and
    `product_key` the product number.  Several dimension rows can share such a key, so
    a report joins each dimension named in `joins` exactly once, and may first sum the
    fact by its key.  For a dimension not named, the fact already holds each line once
    per matching row, with a NULL key where none matches.
    """
    s = silver.build(bronze, as_of)
    customers = gold.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]) \
        .withColumn("customer_key", F.col("customer_id"))
    products = gold.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]) \
        .withColumn("product_key", F.col("product_number"))
    lines = s["crm_sales_details"]
    lines = (lines.withColumn("product_key", F.col("sls_prd_key")) if "products" in joins
             else lookup_key(lines, products, "sls_prd_key", "product_number", "product_key"))
    lines = (lines.withColumn("customer_key", F.col("sls_cust_id")) if "customers" in joins
             else lookup_key(lines, customers, "sls_cust_id", "customer_id", "customer_key"))
    return Star(s, customers, products, gold.fact_columns(lines))


def build_customer_star(bronze: dict[str, DataFrame], as_of=None) -> tuple[Star, DataFrame]:
    """The star for reports that return customer keys, and its sums per customer key.

    Only customers are numbered.  The fact keeps the customer id as its `customer_key`: lines are
    summed by it first, and only the sums are joined to the dimension, whose rows with one id all
    have the same lines.
    """
    star = build_report_star(bronze, as_of)
    s = star.silver
    star.dim_customers = gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    # The fact only needs to know how often a product number occurs.
    numbers = write_once(star.dim_products.select("product_number", "product_key"), "product-numbers")
    lines = lookup_key(s["crm_sales_details"], numbers, "sls_prd_key", "product_number", "product_key")
    star.fact_sales = gold.fact_columns(lines.withColumn("customer_key", F.col("sls_cust_id")))
    sums = customer_sums(star.fact_sales).withColumnRenamed("customer_key", "customer_id")
    keys = star.dim_customers.select("customer_key", "customer_id")
    return star, keys.join(sums, "customer_id").drop("customer_id")


def stored_star(wh) -> Star:
    """The star as stored in a warehouse: its silver tables and the three relations of one
    published gold build, so checks and reports read the loaded layers without rebuilding them."""
    from strata import schemas
    from strata.plans.loads import published_gold

    return Star({t: wh.table("silver", t) for t in schemas.TABLES}, **published_gold(wh))
