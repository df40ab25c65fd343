"""Customers over time: their record history and their purchase scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.history import latest
from strata.operators.joins import matching
from strata.operators.ranks import smaller_counts
from strata.plans.silver import CUSTOMER_TIEBREAK, cleanse_customer_columns
from strata.session import write_once


def customer_history(raw: DataFrame) -> DataFrame:
    """One row per version of a customer, with validity dates, from all CRM records.

    One record per customer and creation date counts (a NULL date is the earliest), chosen as in
    the silver table.  Successive records that agree in all cleansed texts are one version, so a
    customer who returns to earlier values gets a new one.  valid_to is the day before the next
    version starts.

    Records are cut to one per customer and date before a customer's dates meet in a window, so
    one id with very many records has at most a row per day there.
    """
    records = latest(raw.where("cst_id IS NOT NULL"), ["cst_id", "cst_create_date"], [],
                     [F.col(c).asc_nulls_first() for c in CUSTOMER_TIEBREAK])
    texts = F.struct(*CUSTOMER_TIEBREAK)
    dates = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_first())
    before = F.lag(texts).over(dates)
    versions = (cleanse_customer_columns(records)
                .withColumn("changed", before.isNull() | ~texts.eqNullSafe(before)).where("changed"))
    following = F.lead("cst_create_date").over(dates)
    return versions.select(
        "cst_id", *CUSTOMER_TIEBREAK, F.col("cst_create_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        F.lead(F.lit(True)).over(dates).isNull().alias("is_current"))


def customer_rfm_scores(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 of every customer with a dated order.

    sales and customers: the silver tables.  A score is 1 plus the whole part of 5 times the share
    of customers with a strictly smaller value, so equal values score alike.
    """
    dated = sales.where("sls_order_dt IS NOT NULL").select(
        "sls_cust_id", "sls_order_dt", F.btrim("sls_ord_num", F.lit(" ")).alias("order"), "sls_sales")
    # Lines are summed per order first, so a customer with very many lines is spread over tasks.
    orders = dated.groupBy("sls_cust_id", "order").agg(
        F.max("sls_order_dt").alias("last_order"), F.sum("sls_sales").alias("revenue"))
    buyers = orders.groupBy("sls_cust_id").agg(
        F.max("last_order").alias("last_order"), F.count("order").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    buyers = matching(buyers, customers, "sls_cust_id", "cst_id").withColumnRenamed("sls_cust_id", "customer_id")
    values = write_once(buyers.withColumn("day", F.unix_date("last_order")), "buyers")
    columns = {"day": "recency_score", "orders": "frequency_score", "revenue": "monetary_score"}
    ranks = smaller_counts(values, list(columns))
    for column, score in columns.items():
        rank = ranks.where(F.col("name") == column).select(
            F.col("value").alias(column), (F.floor(5 * F.col("smaller") / F.col("total")) + 1).cast("bigint").alias(score))
        values = values.join(rank, column)
    return values.select("customer_id", "last_order", "orders", "revenue", *columns.values())


def active_customers_by_day(sales: DataFrame, days: int = 90) -> DataFrame:
    """Active, first-time, returned and lapsed customers of every day from the first order to the last.

    sales: silver sales.  An order keeps its customer active on its day and the `days` - 1 days after.
    A customer's orders are cut to one per day, then to the stretches over which they stay active;
    only the starts and ends of these are counted per day, and the calendar sums them up.
    """
    orders = sales.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL").select(
        F.col("sls_cust_id").alias("customer"), F.col("sls_order_dt").alias("day")).distinct()
    in_order = Window.partitionBy("customer").orderBy("day")
    gaps = orders.select("customer", "day", F.lag("day").over(in_order).alias("before"),
                         F.lead("day").over(in_order).alias("following"))
    first = F.col("before").isNull()
    returns = F.date_diff("day", "before") > days
    ends = F.col("following").isNull() | (F.date_diff("following", "day") > days)
    counts = ("first_time", "returned", "lapsed")
    events = F.array(
        F.struct("day", *[c.cast("bigint").alias(n) for n, c in zip(counts, (first, F.coalesce(returns, F.lit(False)), F.lit(0)))]),
        F.struct(F.date_add("day", days).alias("day"), *[c.cast("bigint").alias(n) for n, c in zip(counts, (F.lit(0), F.lit(0), ends))]))
    daily = gaps.select(F.inline(events)).groupBy("day").agg(*[F.sum(c).alias(c) for c in counts])
    calendar = orders.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    filled = calendar.join(daily, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    change = F.col("first_time") + F.col("returned") - F.col("lapsed")
    return filled.select("day", F.sum(change).over(so_far).alias("active"), *counts)
