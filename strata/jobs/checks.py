"""Data-quality jobs: membership tests, key and fan-out checks, row checks, the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import checks as Q
from strata.operators.joins import matching
from strata.plans import quality, silver
from strata.plans.star import build_star
from strata.sources.tables import BronzeFiles


def _silver(spark: SparkSession, folder: str, as_of=None) -> dict[str, DataFrame]:
    return silver.build(BronzeFiles(spark, folder).all(), as_of)


def semi_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Silver location rows whose id is a known customer key."""
    b = BronzeFiles(spark, folder)
    return matching(silver.locations(b.table("erp_loc_a101")),
                    silver.customers(b.table("crm_cust_info")), "cid", "cst_key")


def semi_join_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Raw location rows whose id without hyphens is a known customer key."""
    b = BronzeFiles(spark, folder)
    raw = b.table("erp_loc_a101").select(F.translate("cid", "-", "").alias("cid"), "cntry")
    return matching(raw, silver.customers(b.table("crm_cust_info")), "cid", "cst_key")


def anti_join_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales lines whose customer id is NOT IN the customer ids."""
    b = BronzeFiles(spark, folder)
    return quality.anti_join_orphans(silver.sales(b.table("crm_sales_details")),
                                     silver.customers(b.table("crm_cust_info")))


def star_integrity(spark: SparkSession, folder: str, as_of=None, require: str = "customer") -> DataFrame:
    """Fact rows linking to no customer dimension row."""
    return quality.star_integrity(build_star(BronzeFiles(spark, folder).all(), as_of), require)


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    b = BronzeFiles(spark, folder)
    return quality.key_violations(silver.customers(b.table("crm_cust_info")),
                                  silver.products(b.table("crm_prd_info")))


def join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    b = BronzeFiles(spark, folder)
    return quality.join_fanout(silver.products(b.table("crm_prd_info")),
                               silver.categories(b.table("erp_px_cat_g1v2")))


def distinct_domains(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return quality.distinct_domains(_silver(spark, folder, as_of))


def mapping_audit(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    b = BronzeFiles(spark, folder)
    return quality.mapping_audit(b.table("crm_cust_info"), b.table("erp_cust_az12"),
                                 silver.customers(b.table("crm_cust_info")),
                                 silver.demographics(b.table("erp_cust_az12"), as_of))


def check_untrimmed(spark: SparkSession, folder: str) -> DataFrame:
    return quality.untrimmed_values(_silver(spark, folder))


def check_negative_or_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.negative_or_null(silver.products(BronzeFiles(spark, folder).table("crm_prd_info")),
                              "prd_cost")


def check_version_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.out_of_order(silver.products(BronzeFiles(spark, folder).table("crm_prd_info")),
                          "prd_start_dt", ["prd_end_dt"])


def check_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return Q.out_of_order(silver.sales(BronzeFiles(spark, folder).table("crm_sales_details")),
                          "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    return Q.bad_int_dates(BronzeFiles(spark, folder).table("crm_sales_details"), "sls_order_dt")


def check_sales_identity(spark: SparkSession, folder: str) -> DataFrame:
    return Q.amount_mismatch(silver.sales(BronzeFiles(spark, folder).table("crm_sales_details")),
                             "sls_sales", "sls_quantity", "sls_price")


def check_birthdates(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    demo = silver.demographics(BronzeFiles(spark, folder).table("erp_cust_az12"), as_of)
    return Q.future_or_null(demo, "bdate", as_of)


def profile_hidden_chars(spark: SparkSession, folder: str) -> DataFrame:
    cats = silver.categories(BronzeFiles(spark, folder).table("erp_px_cat_g1v2"))
    return Q.text_profile(cats, "maintenance", keep=["id"])


def quality_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    bronze = BronzeFiles(spark, folder).all()
    return quality.quality_report(bronze, build_star(bronze, as_of), as_of)


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids with more than one distinct standardized country."""
    return quality.customer_country_conflicts(
        silver.locations(BronzeFiles(spark, folder).table("erp_loc_a101")))


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders dated more than 30 days before the median of the 5 orders on each side."""
    return quality.late_orders(silver.sales(BronzeFiles(spark, folder).table("crm_sales_details")))
