"""Reports over the gold star schema.

The fact is the large side.  Where a report needs only additive measures per
dimension key, the fact is aggregated by that key *before* the join: the join then
sees one row per key instead of one per line, and a hot key (a trade account with
a large share of all lines) collapses map-side instead of overloading one task.
This is exact: a line counts once for each dimension row that has its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _measure_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("sales_amount").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_country_category(fact: DataFrame, customers: DataFrame,
                                products: DataFrame) -> DataFrame:
    """Revenue, units and lines per (customer country, product category); a missing
    match or value is its own NULL group."""
    pre = _measure_sums(fact, ["customer_key", "product_key"])
    cust = customers.select("customer_key", "customer_id", "country")
    prod = products.select("product_key", "category")
    joined = (pre.join(cust, "customer_key", "left")
              .join(prod, "product_key", "left"))
    return joined.groupBy("country", "category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def monthly_revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, distinct orders and lines per (order month, product category)."""
    lines = fact.select(F.trunc("order_date", "month").alias("month"), "product_key",
                        "order_number", "sales_amount")
    prod = products.select("product_key", "category")
    joined = lines.join(prod, "product_key", "left")
    return joined.groupBy("month", "category").agg(
        F.sum("sales_amount").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def customer_sums(fact: DataFrame) -> DataFrame:
    """First and last order date, distinct orders, lines and revenue per customer key."""
    return (fact.where(F.col("customer_key").isNotNull())
            .groupBy("customer_key")
            .agg(F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order"),
                 F.count_distinct("order_number").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("sales_amount").alias("revenue")))


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, k: int = 10,
                             sums: DataFrame | None = None) -> DataFrame:
    """The k customers with the highest revenue (ties by customer_key), ranked 1..k.

    Revenue is summed per customer key first (or read from `sums`, the `customer_sums` of the
    fact); the top k are taken per partition and merged (a bounded top-k, not a global sort), and
    only those k rows meet the dimension.
    """
    per_customer = ((customer_sums(fact) if sums is None else sums)
                    .select("customer_key", "revenue", "orders").where(F.col("revenue").isNotNull()))
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_key").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_key").asc())),
    )
    cust = customers.select("customer_key", "customer_id", "customer_number")
    # The ranked side holds at most k rows, so broadcasting it is bounded by k.
    return (cust.join(F.broadcast(ranked), "customer_key", "inner")
            .select(F.col("rank").cast("bigint").alias("rank"), "customer_key", "customer_id",
                    "customer_number", "revenue", "orders"))


def unlinked_sales_value(fact: DataFrame) -> DataFrame:
    """Lines and revenue of fact rows by which surrogate keys are missing."""
    no_p = F.col("product_key").isNull()
    no_c = F.col("customer_key").isNull()
    klass = (F.when(no_p & no_c, "both").when(no_p, "product").when(no_c, "customer")
             .otherwise("linked"))
    return fact.groupBy(klass.alias("missing")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("revenue"),
    )


def customer_sales_summary(fact: DataFrame, customers: DataFrame,
                           sums: DataFrame | None = None) -> DataFrame:
    """Per customer dimension row (also those without sales): first and last order
    date, distinct orders, lines and revenue.  `sums`: the `customer_sums` of the fact, if known."""
    per_customer = customer_sums(fact) if sums is None else sums
    cust = customers.select("customer_key", "customer_id", "country")
    return (cust.join(per_customer, "customer_key", "left")
            .select("customer_key", "customer_id", "country", "first_order", "last_order",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    "revenue"))


def approx_customers_by_country(fact: DataFrame, customers: DataFrame,
                                relative_error: float = 0.01) -> DataFrame:
    """Exact lines and estimated distinct buying customers per customer country.

    Lines are counted per customer key first; the distinct count is a
    HyperLogLog++ sketch merged across partitions (`approx_count_distinct`).
    """
    per_key = (fact.where(F.col("customer_key").isNotNull())
               .groupBy("customer_key").agg(F.count(F.lit(1)).alias("lines")))
    cust = customers.select("customer_key", "customer_id", "country")
    joined = per_key.join(cust, "customer_key", "inner")
    return joined.groupBy("country").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.approx_count_distinct("customer_id", relative_error).cast("bigint").alias("buyers"),
    )


def approx_line_amount_quantiles(fact: DataFrame, products: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Exact line count and approximate median and 90th percentile of line amounts
    per product category (rank error at most 1/accuracy of the group size)."""
    lines = fact.where(F.col("sales_amount").isNotNull()).select("product_key", "sales_amount")
    joined = lines.join(products.select("product_key", "category"), "product_key", "left")
    q = F.percentile_approx("sales_amount", [0.5, 0.9], accuracy)
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("category", "lines", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def ship_lead_time_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Shipping performance per (order month, product category) over lines whose
    order, ship and due dates are all known: lines, average / min / max days from
    order to ship, average days from order to due date, and lines shipped after
    their due date."""
    dated = (fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()
                        & F.col("due_date").isNotNull())
             .select(F.trunc("order_date", "month").alias("month"), "product_key",
                     F.datediff("shipping_date", "order_date").alias("ship_days"),
                     F.datediff("due_date", "order_date").alias("due_days"),
                     (F.col("shipping_date") > F.col("due_date")).alias("late")))
    joined = dated.join(products.select("product_key", "category"), "product_key", "left")
    return joined.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.round(F.avg("ship_days"), 4).alias("avg_ship_days"),
        F.min("ship_days").cast("bigint").alias("min_ship_days"),
        F.max("ship_days").cast("bigint").alias("max_ship_days"),
        F.round(F.avg("due_days"), 4).alias("avg_due_days"),
        F.count_if("late").alias("late_lines"),
    )


def _month_day(d):
    return F.month(d) * 100 + F.dayofmonth(d)


# Age bands of the customer dimension: (label, lowest age, highest age) in whole years.
AGE_BANDS: tuple[tuple[str, int, int | None], ...] = (
    ("under 25", 0, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54),
    ("55-64", 55, 64), ("65 and over", 65, None),
)


def customers_by_age_band(customers: DataFrame, as_of=None) -> DataFrame:
    """Customer dimension rows per (age band on the as-of date, gender); rows
    without a birth date fall in 'unknown'."""
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    born = F.col("birthday")
    age = (F.year(today) - F.year(born)
           - F.when(_month_day(today) < _month_day(born), 1).otherwise(0))
    band = None
    for label, low, high in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    band = band.otherwise("unknown")
    return (customers.groupBy(band.alias("age_band"), "gender")
            .agg(F.count(F.lit(1)).alias("customers")))


def repeat_purchase_rate(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer retention per (customer country, year of first order): customers
    with a dated order, those who ordered in more than one calendar month, and
    their share.  A customer with several dimension rows counts once.

    Months are counted per customer key before the dimension join, so a hot
    customer is reduced to one row per month before any shuffle of the join.
    """
    per_customer = (fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.year(F.min("order_date")).alias("first_year"),
                         F.count_distinct(F.trunc("order_date", "month")).alias("months")))
    joined = per_customer.join(customers.select("customer_key", "customer_id", "country"), "customer_key")
    return (joined.groupBy("country", "first_year")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct(F.when(F.col("months") > 1, F.col("customer_id"))).alias("repeat_customers"))
            .withColumn("repeat_rate",
                        F.round(F.col("repeat_customers") / F.col("customers"), 4)))
