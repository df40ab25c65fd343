"""Products in sales: margins by the version in force, and products ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 256  # products of one order that meet in one task


def monthly_margin_as_sold(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Gross margin per order month and category, each line costed by the version then in force.

    sales and products: the silver tables.  That version is the one with the latest start not after
    the order date (a NULL start is the earliest), then the largest id, cost and category.  Lines
    without a version, amount or quantity count as lines only.

    Lines are summed per product and day before the join, so a product with a large share of all
    sales has one row per day.  Versions and days are then merged in date order, and each day takes
    the version before it; no line meets more than one version.
    """
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(costed).alias("costed_lines"),
        F.sum(F.when(costed, F.col("sls_sales"))).alias("revenue"),
        F.sum(F.when(costed, F.col("sls_quantity"))).alias("units"))
    # Structs compare field by field, NULL first.
    versions = products.where("prd_key IS NOT NULL").groupBy("prd_key", "prd_start_dt").agg(
        F.max(F.struct("prd_id", "prd_cost", "cat_id")).alias("version"))
    known = F.col("sls_prd_key").isNotNull() & F.col("sls_order_dt").isNotNull()
    merged = versions.select(F.col("prd_key").alias("sls_prd_key"), F.col("prd_start_dt").alias("sls_order_dt"), "version",
                             F.lit(0).alias("is_sale")).unionByName(
        days.where(known).withColumn("is_sale", F.lit(1)), allowMissingColumns=True)
    in_order = (Window.partitionBy("sls_prd_key").orderBy(F.col("sls_order_dt").asc_nulls_first(), "is_sale")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dated = merged.withColumn("version", F.last("version", ignorenulls=True).over(in_order)).where("is_sale = 1")
    sold = dated.drop("is_sale").unionByName(days.where(~known), allowMissingColumns=True)
    has_version = F.col("version").isNotNull()
    sums = sold.groupBy(F.trunc("sls_order_dt", "month").alias("month"), F.col("version.cat_id").alias("category_id")).agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(has_version, F.col("costed_lines")).otherwise(0)).alias("costed_lines"),
        F.sum(F.when(has_version, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(has_version, F.col("units") * F.col("version.prd_cost"))).alias("cost"))
    return sums.withColumn("margin", F.col("revenue") - F.col("cost"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """How often each pair of products is in one order, and the lift over chance.

    sales: lines with sls_ord_num and sls_prd_key; lines that lack either are left out.  Outer
    spaces of order numbers don't count, and a product counts once per order.

    The products of an order are dealt into blocks, and each pair of blocks is joined on its own, so
    the pairs of a very large order are made by many tasks.
    """
    baskets = sales.where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL").select(
        F.btrim("sls_ord_num", F.lit(" ")).alias("order"), F.col("sls_prd_key").alias("product")).distinct()
    sizes = baskets.groupBy("order").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PRODUCTS).cast("int").alias("blocks"))
    dealt = baskets.join(sizes, "order").withColumn("block", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("order", F.col("product").alias("product_a"), F.col("block").alias("block_a"), every.alias("block_b"))
    right = dealt.select("order", F.col("product").alias("product_b"), F.col("block").alias("block_b"), every.alias("block_a"))
    pairs = (left.join(right, ["order", "block_a", "block_b"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    products = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = sizes.agg(F.count(F.lit(1))).scalar()
    for side in "ab":
        pairs = pairs.join(products.select(F.col("product").alias(f"product_{side}"),
                                           F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * all_orders / chance).alias("lift"))
