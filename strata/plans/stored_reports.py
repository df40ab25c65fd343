"""Sales reports stored as tables, all computed from one published gold build."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import loads, reports
from strata.session import release, write_once
from strata.sources.warehouse import Warehouse, WriteResult

REPORTS = ("revenue_by_country_category", "monthly_revenue_by_category", "top_customers_by_revenue",
           "unlinked_sales_value", "customer_sales_summary")


def store_reports(wh: Warehouse, k: int = 10, parallelism: int = 1,
                  gold: dict[str, DataFrame] | None = None) -> list[WriteResult]:
    """Replace each report's table in the gold layer, computed from the published build.

    The build is looked up once, so a refresh that is published meanwhile changes none of the
    reports.  A report that fails keeps its previous table and is listed as failed.  Both customer
    reports read the same sums per customer, which are worked out once.
    """
    gold = gold or loads.published_gold(wh)
    fact, customers, products = gold["fact_sales"], gold["dim_customers"], gold["dim_products"]
    with ThreadPoolExecutor(max_workers=1) as pool:
        # If the sums fail, result() raises in the reports that need them, and only those fail.
        sums = pool.submit(lambda: write_once(reports.customer_sums(fact), "customer-sums"))
        plans = {
            "revenue_by_country_category": lambda: reports.revenue_by_country_category(fact, customers, products),
            "monthly_revenue_by_category": lambda: reports.monthly_revenue_by_category(fact, products),
            "top_customers_by_revenue": lambda: reports.top_customers_by_revenue(fact, customers, k, sums.result()),
            "unlinked_sales_value": lambda: reports.unlinked_sales_value(fact),
            "customer_sales_summary": lambda: reports.customer_sales_summary(fact, customers, sums.result()),
        }
        results = loads.run_tables("gold", [(name, lambda name=name: wh.replace("gold", name, plans[name]()))
                                            for name in REPORTS], parallelism)
    if sums.exception() is None:
        release(sums.result())
    return results


def report_totals(wh: Warehouse) -> DataFrame:
    """Rows and revenue of each stored report, read back from its table."""
    parts = [wh.table("gold", name).agg(F.count("*").alias("row_count"), F.sum("revenue").cast("bigint").alias("revenue"))
             .select(F.lit(name).alias("report_name"), "row_count", "revenue") for name in REPORTS]
    return reduce(DataFrame.unionByName, parts)
