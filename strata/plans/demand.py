"""Expected demand for products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_MONTHS = 36


def _month(start: dt.date, offset: int) -> dt.date:
    years, month = divmod(start.year * 12 + start.month - 1 + offset, 12)
    return dt.date(years, month + 1, 1)


def season_factors(sales: DataFrame, start: dt.date) -> list[float]:
    """What each calendar month (January first) sells relative to an average month, over all products.

    Only totals per month, HISTORY_MONTHS at most, reach the driver.  Months since the first sale
    without any count as 0; a calendar month that the history doesn't hold is average.
    """
    rows = sales.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(F.sum("sls_quantity").alias("units")).where(
        F.col("month") >= _month(start, -HISTORY_MONTHS)).collect()
    units = {r["month"]: max(r["units"] or 0, 0) for r in rows}
    history = [m for m in (_month(start, -i) for i in range(1, HISTORY_MONTHS + 1)) if units and m >= min(units)]
    average = sum(units.values()) / max(len(history), 1)
    factors = []
    for month in range(1, 13):
        seen = [units.get(m, 0) for m in history if m.month == month]
        factors.append(sum(seen) / len(seen) / average if seen and average else 1.0)
    return factors


def forecast_product_demand(sales: DataFrame, start: dt.date = dt.date(2025, 7, 1), months: int = 12) -> DataFrame:
    """(product_number, month, forecast_units) for every product sold before `start`, and each month from then on.

    sales: the silver table, of which only lines dated before `start` count.  A product's forecast is
    its average month since its first sale, over HISTORY_MONTHS at most, times the season that all
    products share.  Single products sell too little for a season of their own.
    """
    if start.day != 1:
        raise ValueError("start must be the first day of a month")
    past = sales.where((F.col("sls_order_dt") < start) & F.col("sls_prd_key").isNotNull())
    factors = season_factors(past, start)
    oldest = F.lit(_month(start, -HISTORY_MONTHS))
    recent = F.sum(F.when(F.col("sls_order_dt") >= oldest, F.col("sls_quantity")))
    since = F.greatest(F.trunc(F.min("sls_order_dt"), "month"), oldest)
    levels = past.groupBy(F.col("sls_prd_key").alias("product_number")).agg(
        (F.greatest(F.coalesce(recent, F.lit(0)), F.lit(0)) / F.months_between(F.lit(start), since)).alias("level"))
    ahead = [_month(start, i) for i in range(months)]
    season = F.explode(F.array(*[F.struct(F.lit(m).alias("month"), F.lit(factors[m.month - 1]).alias("factor"))
                                 for m in ahead])).alias("season")
    return levels.select("product_number", "level", season).select(
        "product_number", "season.month", (F.col("level") * F.col("season.factor")).alias("forecast_units"))
