"""Erasure of long-inactive customers from every layer of a warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.erasure import key_digest, without_erased
from strata.plans import loads, silver
from strata.sources.warehouse import Warehouse

PERSONAL_TABLES = ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_sales_details")


def inactive_customers(customers: DataFrame, sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """The erasure list of raw customers without a record or an order on or after `cutoff`.

    NULL dates don't count.  A key is on the list if an inactive customer has it and no active one.
    """
    last_order = silver.sales(sales).groupBy("sls_cust_id").agg(F.max("sls_order_dt").alias("last_order"))
    last_record = customers.where("cst_id IS NOT NULL").groupBy("cst_id").agg(F.max("cst_create_date").alias("last_record"))
    active = F.coalesce(F.greatest("last_order", "last_record") >= F.lit(cutoff), F.lit(False))
    judged = last_record.join(last_order, F.col("cst_id") == F.col("sls_cust_id"), "left").select("cst_id", active.alias("active"))
    keys = (customers.select("cst_id", key_digest("cst_key").alias("key")).where("key IS NOT NULL").distinct()
            .join(judged, "cst_id").groupBy("key").agg(F.bool_or("active").alias("active")))
    none = F.lit(None)
    return judged.where("NOT active").select(F.col("cst_id").alias("erased_id"), none.cast("string").alias("erased_key")).union(
        keys.where("NOT active").select(none.cast("bigint"), "key"))


def erase_inactive_customers(wh: Warehouse, cutoff: dt.date, as_of: dt.date | None = None) -> tuple[DataFrame, list[str]]:
    """Erase the personal data of inactive customers from bronze, silver and gold.

    Their ids and digests of their keys join the warehouse's erasure list, which every later load
    applies.  Their sales stay, without a customer.  Silver and gold are rebuilt and published, and
    older gold builds and table versions are dropped.

    Returns rows_erased and rows_left of each raw table, and the folders of older data that other
    processes wrote: the library deletes only what it wrote itself in this process, so these are
    left for the storage's owner to delete.
    """
    spark = wh.spark
    raw = {t: wh.table("bronze", t) for t in schemas.TABLES}
    erased = inactive_customers(raw["crm_cust_info"], raw["crm_sales_details"], cutoff)
    known = loads.erasure_list(wh)
    wh.replace("bronze", loads.ERASURES, erased if known is None else known.union(erased).distinct())
    erased = loads.erasure_list(wh)
    report = []
    for table in PERSONAL_TABLES:
        before = raw[table].agg(F.count("*"), F.count("sls_cust_id") if table == "crm_sales_details" else F.count("*")).first()
        result = wh.replace("bronze", table, without_erased(raw[table], table, erased))
        left = wh.table("bronze", table).where("sls_cust_id IS NOT NULL").count() if table == "crm_sales_details" else result.rows
        report.append((table, before[1] - left, result.rows))
    loads.load_silver(wh, as_of=as_of, bronze_is_erased=True)
    build_id, _ = loads.load_gold(wh)
    loads.drop_other_builds(wh, build_id)
    left_over = wh.remove_old_versions()
    return spark.createDataFrame(report, "table_name string, rows_erased bigint, rows_left bigint"), left_over
