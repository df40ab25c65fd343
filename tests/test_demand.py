"""Demand forecasts: exact on small rows, and better than last year's months on held-out sales."""

import datetime as dt

import pytest

from strata.plans import silver
from strata.plans.demand import forecast_product_demand
from strata.sources.tables import BronzeFiles

START = dt.date(2025, 7, 1)
LINES = "sls_prd_key string, sls_order_dt date, sls_quantity int"


def test_small_rows(spark):
    rows = [("A", dt.date(2025, 5, 3), 2), ("A", dt.date(2025, 6, 30), 4), ("B", dt.date(2025, 6, 1), 3), ("B", dt.date(2025, 6, 1), 3),
            ("A", dt.date(2025, 7, 1), 900), ("C", dt.date(2025, 8, 1), 5), (None, dt.date(2025, 6, 1), 7), ("D", None, 1),
            ("E", dt.date(2001, 1, 1), 8), ("F", dt.date(2025, 6, 2), None)]
    got = forecast_product_demand(spark.createDataFrame(rows[:4] + rows[4:8] + rows[9:], LINES), START, 12).collect()
    units = {(r["product_number"], r["month"].month): r["forecast_units"] for r in got}
    # May sold 2 and June 10 units: a third of the average month, and five thirds.
    assert len(got) == 36 and {p for p, _ in units} == {"A", "B", "F"}
    assert units["A", 7] == 3 and units["B", 12] == 6 and units["F", 6] == 0
    assert units["A", 5] == pytest.approx(1) and units["B", 6] == pytest.approx(10)
    old = forecast_product_demand(spark.createDataFrame(rows[8:9], LINES), START, 2).collect()
    assert [r["forecast_units"] for r in old] == [0, 0]


def test_no_sales(spark):
    assert forecast_product_demand(spark.createDataFrame([], LINES), START).collect() == []


@pytest.mark.parametrize("start", [dt.date(2024, 7, 1), START])
def test_beats_last_years_months(spark, data_dir, start):
    sales = silver.sales(BronzeFiles(spark, f"{data_dir}/sf0.01").table("crm_sales_details")).cache()
    real = {}
    for r in sales.where("sls_order_dt IS NOT NULL AND sls_quantity IS NOT NULL").collect():
        key = r["sls_prd_key"], r["sls_order_dt"].replace(day=1)
        real[key] = real.get(key, 0) + r["sls_quantity"]
    rows = forecast_product_demand(sales, start).collect()
    assert len(rows) == 12 * len({p for p, m in real if p is not None and m < start})
    truth = [real.get((r["product_number"], r["month"]), 0) for r in rows]
    before = [real.get((r["product_number"], r["month"].replace(year=r["month"].year - 1)), 0) for r in rows]
    forecast = [r["forecast_units"] for r in rows]
    error = sum(abs(f - t) for f, t in zip(forecast, truth))
    assert error <= 0.9 * sum(abs(b - t) for b, t in zip(before, truth))
    assert abs(sum(forecast) - sum(truth)) <= 0.4 * sum(truth)
    sales.unpersist()
