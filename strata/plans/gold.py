"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions get gapless surrogate keys from `with_surrogate_key`, which numbers
rows across range partitions instead of in one task.  The fact swaps natural keys
for surrogate keys with two left joins; lines are never dropped, and a natural key
present twice in a dimension repeats its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import prefer
from strata.operators.joins import enrich, hashed, lookup_key
from strata.operators.keys import with_surrogate_key
from strata.operators.rows import current_rows


def enriched_customers(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Silver customers with ERP birth date and gender, and country, by cst_key."""
    df = enrich(customers, demographics, "cst_key", "cid", ["bdate", "gen"])
    return enrich(df, locations, "cst_key", "cid", ["cntry"])


def enriched_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Silver product versions with category, subcategory and maintenance, by cat_id."""
    return enrich(products, categories, "cat_id", "id", ["cat", "subcat", "maintenance"])


def customer_rows(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Dimension rows before numbering, in output column order."""
    df = enriched_customers(customers, demographics, locations)
    return df.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthday"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1..N by customer_id, then the other columns."""
    return with_surrogate_key(customer_rows(customers, demographics, locations),
                              ["customer_id"], "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their categories, in output column order."""
    df = enriched_products(current_rows(products, "prd_end_dt"), categories)
    return df.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension of current versions, numbered by start date (NULL first),
    product number, then the other columns."""
    return with_surrogate_key(product_rows(products, categories),
                              ["start_date", "product_number"], "product_key")


def sales_keys(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales lines with the surrogate keys of their current product and customer."""
    df = lookup_key(sales, products, "sls_prd_key", "product_number", "product_key")
    return lookup_key(df, customers, "sls_cust_id", "customer_id", "customer_key")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: every silver line with product and customer surrogate keys."""
    return fact_columns(sales_keys(sales, products, customers))


def fact_columns(sales: DataFrame) -> DataFrame:
    """Silver sales lines that carry both keys, under the fact's column names."""
    return sales.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def with_natural_keys(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The fact's lines with the product number and customer id that their keys name.

    Customers come first, so that lines are shuffled to them without the text of the product number.
    Each surrogate key stands in one row of its dimension, so the dimensions can be hashed."""
    df = (fact.join(hashed(customers.select("customer_key", "customer_id")), "customer_key", "left")
          .join(hashed(products.select("product_key", "product_number")), "product_key", "left"))
    return df.select("order_number", "product_number", "customer_id", "order_date", "sales_amount", "quantity", "price")
