"""Approximate reports against exact brute-force answers within their error bounds."""

import pytest
from pyspark.sql import functions as F

from strata.plans import reports
from strata.plans.star import build_star
from strata.sources.tables import BronzeFiles


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def star(spark, data_dir, request):
    return build_star(BronzeFiles(spark, f"{data_dir}/{request.param}").all())


def test_distinct_buyers_within_error(star):
    fact = star.fact_sales.where(F.col("customer_key").isNotNull())
    joined = fact.join(star.dim_customers, "customer_key")
    exact = {r["country"]: (r["lines"], r["buyers"]) for r in joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("buyers")).collect()}
    approx = {r["country"]: (r["lines"], r["buyers"]) for r in
              reports.approx_customers_by_country(star.fact_sales, star.dim_customers).collect()}
    assert set(approx) == set(exact)
    for country, (lines, buyers) in exact.items():
        got_lines, got_buyers = approx[country]
        assert got_lines == lines
        allowed = 2 if buyers < 40 else 0.05 * buyers
        assert abs(got_buyers - buyers) <= allowed, (country, got_buyers, buyers)


def test_quantiles_are_members_with_close_rank(star):
    fact = star.fact_sales.where(F.col("sales_amount").isNotNull())
    joined = fact.join(star.dim_products.select("product_key", "category"), "product_key", "left")
    amounts = {}
    for r in joined.select("category", "sales_amount").collect():
        amounts.setdefault(r["category"], []).append(r["sales_amount"])
    got = {r["category"]: r for r in
           reports.approx_line_amount_quantiles(star.fact_sales, star.dim_products).collect()}
    assert set(got) == set(amounts)
    for category, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[category]
        assert row["lines"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert value in values
            lo = values.index(value) + 1
            hi = n - values[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (category, q, value)
