"""Applying a new full sales extract by replacing only the orders that differ from the last one."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.cleanse import repair_amount
from strata.operators.erasure import without_erased
from strata.operators.rows import with_load_time
from strata.plans import gold, loads, silver
from strata.session import write_once
from strata.sources.warehouse import Warehouse, new_version_id

SALES = "crm_sales_details"
UNFINISHED = "orders_to_replace"  # a bronze table: orders that a stopped run may have replaced in part


def order_number(column: str) -> Column:
    return F.btrim(F.col(column), F.lit(" "))


def order_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per order whose raw lines differ between two sales extracts.

    An order is all lines with one order number, outer spaces aside; lines without a number are one
    order.  It differs unless both extracts hold the same lines equally often.  Amounts are sums of
    the repaired line amounts.

    Only sums per order are shuffled, among them sums of two 64-bit hashes of every line, which tell
    whether both extracts hold the same lines.  So a line's own columns never leave their task, and
    an order with very many lines is never gathered in one.
    """
    columns = schemas.names(schemas.BRONZE_COLUMNS[SALES])
    # xxhash64 skips NULLs, so where they stand is hashed too.
    values = [*[F.col(c).isNull() for c in columns], *[F.col(c) for c in columns]]
    hashes = [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]
    # Halves of hashes, so that sums of up to two thousand million lines fit.
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    amount = repair_amount("sls_sales", "sls_quantity", "sls_price")

    def lines(df: DataFrame, side: str) -> DataFrame:
        sign = 1 if side == "new" else -1
        return df.select(
            order_number("sls_ord_num").alias("order_number"),
            *[(half * sign).alias(f"hash_{i}") for i, half in enumerate(halves)],
            *[F.lit(int(side == s)).cast("bigint").alias(f"{s}_lines") for s in ("old", "new")],
            *[(amount if side == s else F.lit(None)).cast("bigint").alias(f"{s}_amount") for s in ("old", "new")])

    both = lines(old, "old").union(lines(new, "new"))
    orders = both.groupBy("order_number").agg(*[F.sum(c).alias(c) for c in both.columns[1:]])
    differs = reduce(Column.__or__, [F.col(f"hash_{i}") != 0 for i in range(len(halves))],
                     F.col("old_lines") != F.col("new_lines"))
    change = F.when(F.col("old_lines") == 0, "added").when(F.col("new_lines") == 0, "removed").otherwise("changed")
    return orders.where(differs).select(
        "order_number", change.alias("change"), "old_lines", "new_lines", "old_amount", "new_amount")


def _lines(df: DataFrame, column: str, orders: DataFrame, how: str) -> DataFrame:
    """The lines of the given orders (left_semi) or of all others (left_anti); NULL is an order too."""
    return df.join(orders.select(F.col("order_number").alias("_order")),
                   order_number(column).eqNullSafe(F.col("_order")), how)


def apply_sales_extract(wh: Warehouse, extract: DataFrame, at: datetime | None = None) -> DataFrame:
    """Bring bronze, silver and published gold up to date with a new full sales extract.

    Returns the orders that differ from the bronze table, which holds the last extract.  Only their
    lines are cleansed and linked again; all others are copied as stored, with their load time.
    Gold must have been built from the present silver tables; it is published as a new build.

    The orders are listed in bronze before anything is replaced, and the list is emptied at the
    end.  A run after a stop, with the same extract or a later one, replaces the listed orders
    as well, so no line is lost or doubled.  `extract` is read several times and must not change.
    """
    erased = loads.erasure_list(wh)
    if erased is not None:
        extract = without_erased(extract, SALES, erased)
    changes = write_once(order_changes(wh.table("bronze", SALES), extract), "order-changes")
    orders = changes.select("order_number")
    if wh.exists("bronze", UNFINISHED):
        orders = orders.union(wh.table("bronze", UNFINISHED)).distinct()
    wh.replace("bronze", UNFINISHED, orders)
    orders = wh.table("bronze", UNFINISHED)
    if orders.isEmpty():
        return changes

    fresh = write_once(with_load_time(silver.sales(_lines(extract, "sls_ord_num", orders, "left_semi")),
                                      at or loads.run_time()), "changed-lines")
    kept = _lines(wh.table("silver", SALES), "sls_ord_num", orders, "left_anti")
    wh.replace("silver", SALES, kept.unionByName(fresh))
    _replace_in_gold(wh, orders, fresh)
    wh.replace("bronze", SALES, extract)
    wh.replace("bronze", UNFINISHED, orders.where("false"))
    return changes


def _replace_in_gold(wh: Warehouse, orders: DataFrame, fresh: DataFrame) -> None:
    """Publish a build with the dimensions of the present one and `fresh`, the silver lines of `orders`."""
    star, build_id = loads.published_gold(wh), new_version_id()
    kept = _lines(star["fact_sales"], "order_number", orders, "left_anti")
    relations = {**star, "fact_sales": kept.unionByName(
        gold.fact_sales(fresh, star["dim_products"], star["dim_customers"]))}
    loads.add_build(wh, build_id, [loads.store_relation(wh, build_id, rel, lambda df=df: df)
                                   for rel, df in relations.items()])
    loads.publish_gold(wh, build_id)
