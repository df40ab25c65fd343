"""Sales lines and money followed through the stored layers, month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import int_to_date
from strata.plans import loads
from strata.sources.warehouse import Warehouse

LAYERS = ("raw", "silver", "gold")


def reconcile_layers(wh: Warehouse) -> DataFrame:
    """Lines and amounts per order month in bronze, silver and published gold.

    Lines without a valid order date are the month NULL.  Each layer is summed on its own, so every
    column adds up to its table's total; a month that a layer lacks counts 0 lines and no amount.
    """
    def monthly(layer: str, df: DataFrame, day: Column, amount: str) -> DataFrame:
        sums = df.groupBy(F.trunc(day, "month").alias("order_month")).agg(
            F.count("*").alias("lines"), F.sum(amount).alias("amount"))
        empty = F.lit(None).cast("bigint")
        return sums.select("order_month", *[(F.col("lines") if x == layer else F.lit(0)).alias(f"{x}_lines") for x in LAYERS],
                           *[(F.col("amount") if x == layer else empty).alias(f"{x}_amount") for x in LAYERS])

    parts = [
        monthly("raw", wh.table("bronze", "crm_sales_details"), int_to_date("sls_order_dt"), "sls_sales"),
        monthly("silver", wh.table("silver", "crm_sales_details"), F.col("sls_order_dt"), "sls_sales"),
        monthly("gold", loads.published_gold(wh)["fact_sales"], F.col("order_date"), "sales_amount"),
    ]
    columns = [f"{x}_{what}" for what in ("lines", "amount") for x in LAYERS]
    return reduce(DataFrame.unionByName, parts).groupBy("order_month").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in columns])
