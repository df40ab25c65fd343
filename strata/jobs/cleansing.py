"""Jobs showing single cleansing rules and scalar functions on the bronze tables.

Each returns the raw inputs next to the rule's result, one row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.functions.scalar import bracketed, day_before, int_div, length_rtrim
from strata.operators.rows import drop_null_keys as _drop_null_keys
from strata.operators.rows import with_load_time
from strata.plans import quality, silver
from strata.plans.loads import run_time
from strata.sources.tables import BronzeFiles


def _raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return BronzeFiles(spark, folder).table(table)


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """CRM customer rows that carry a customer id, unchanged."""
    return _drop_null_keys(_raw(spark, folder, "crm_cust_info"), ["cst_id"])


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names with and without outer spaces."""
    df = _raw(spark, folder, "crm_cust_info")
    return df.select("cst_id", F.col("cst_firstname").alias("raw_firstname"),
                     F.col("cst_lastname").alias("raw_lastname"),
                     C.trim_spaces("cst_firstname").alias("first_name"),
                     C.trim_spaces("cst_lastname").alias("last_name"))


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Marital status and gender codes with their decoded labels."""
    df = _raw(spark, folder, "crm_cust_info")
    return df.select("cst_id", "cst_marital_status", "cst_gndr",
                     C.decode("cst_marital_status", C.MARITAL_STATUS).alias("marital_status"),
                     C.decode("cst_gndr", C.GENDER).alias("gender"))


def decode_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text ERP gender with its label by first letter."""
    df = _raw(spark, folder, "erp_cust_az12")
    return df.select("cid", "gen", C.decode_prefix("gen", C.GENDER_PREFIXES).alias("gender"))


def standardize_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Raw countries with their standardized names."""
    df = _raw(spark, folder, "erp_loc_a101")
    return df.select("cid", "cntry", C.standardize("cntry", C.COUNTRY_ALIASES).alias("country"))


def split_composite_key(spark: SparkSession, folder: str) -> DataFrame:
    """Composite product keys split into category id and product number."""
    df = _raw(spark, folder, "crm_prd_info")
    category, number = C.split_key("prd_key")
    return df.select("prd_id", "prd_key", category.alias("cat_id"), number.alias("product_number"))


def strip_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """ERP customer ids without one leading NAS."""
    df = _raw(spark, folder, "erp_cust_az12")
    return df.select("cid", C.strip_prefix("cid", "NAS").alias("customer_number"))


def strip_key_separators(spark: SparkSession, folder: str) -> DataFrame:
    """ERP location ids without hyphens."""
    df = _raw(spark, folder, "erp_loc_a101")
    return df.select("cid", C.remove_chars("cid", "-").alias("customer_number"))


def default_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Product costs with missing values as zero."""
    df = _raw(spark, folder, "crm_prd_info")
    return df.select("prd_id", "prd_cost", C.default_null("prd_cost", 0).cast("bigint").alias("cost"))


def parse_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Integer sales dates with the calendar dates they spell."""
    df = _raw(spark, folder, "crm_sales_details")
    return df.select("sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                     C.int_to_date("sls_order_dt").alias("order_date"),
                     C.int_to_date("sls_ship_dt").alias("ship_date"),
                     C.int_to_date("sls_due_dt").alias("due_date"))


def null_future_dates(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Birth dates with those after the as-of date blanked."""
    df = _raw(spark, folder, "erp_cust_az12")
    return df.select("cid", "bdate", C.null_if_future("bdate", as_of).alias("birth_date"))


def repair_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines with the repaired line amount."""
    df = _raw(spark, folder, "crm_sales_details")
    return df.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                     C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sales_amount"))


def derive_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines with the derived unit price."""
    df = _raw(spark, folder, "crm_sales_details")
    return df.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price",
                     C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("unit_price"))


def scrub_hidden_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Maintenance flags with hidden characters removed."""
    df = _raw(spark, folder, "erp_px_cat_g1v2")
    return df.select("id", "maintenance", C.scrub("maintenance").alias("clean"))


def scrub_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw ERP gender with the strict audit label."""
    df = _raw(spark, folder, "erp_cust_az12")
    return df.select("gen").distinct().select("gen", C.decode_strict("gen").alias("strict_gender"))


def source_precedence(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """CRM, ERP and merged gender per customer and ERP match."""
    b = BronzeFiles(spark, folder)
    return quality.source_precedence(silver.customers(b.table("crm_cust_info")),
                                     silver.demographics(b.table("erp_cust_az12"), as_of))


def fn_string(spark: SparkSession, folder: str) -> DataFrame:
    """The string functions of the cleansing applied to ERP location rows."""
    df = _raw(spark, folder, "erp_loc_a101")
    return df.select(
        "cid", "cntry",
        F.trim("cntry").alias("trimmed"), F.ltrim("cntry").alias("ltrimmed"),
        F.rtrim("cntry").alias("rtrimmed"), F.upper("cntry").alias("upper_cntry"),
        F.substring("cid", 1, 2).alias("prefix"), F.replace("cid", F.lit("-"), F.lit("")).alias("no_hyphen"),
        length_rtrim(F.col("cntry")).alias("length"), bracketed(F.col("cntry")).alias("bracketed"))


def fn_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date conversions and shifts on product start dates and integer order dates."""
    b = BronzeFiles(spark, folder)
    prd = b.table("crm_prd_info").select(
        F.lit("product").alias("source"), F.col("prd_id").alias("row_id"),
        F.col("prd_start_dt").alias("d"))
    sls = b.table("crm_sales_details").select(
        F.lit("sales").alias("source"), F.lit(None).cast("bigint").alias("row_id"),
        C.int_to_date("sls_order_dt").alias("d"))
    both = prd.unionByName(sls)
    return both.select("source", "row_id", "d", day_before(F.col("d")).alias("day_before"),
                       F.date_format("d", "yyyy-MM-dd").alias("text"))


def fn_math(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute value, 64-bit product and truncating division on sales lines."""
    df = _raw(spark, folder, "crm_sales_details")
    return df.select("sls_ord_num", F.abs("sls_price").alias("abs_price"),
                     (F.col("sls_quantity") * F.col("sls_price")).alias("line_total"),
                     int_div(F.col("sls_sales"), F.col("sls_quantity")).alias("quotient"))


def fn_conditional(spark: SparkSession, folder: str) -> DataFrame:
    """First-non-NULL, NULL-if-equal and searched CASE on sales line values."""
    df = _raw(spark, folder, "crm_sales_details")
    s, p = F.col("sls_sales"), F.col("sls_price")
    return df.select(
        "sls_ord_num",
        F.coalesce(p, F.lit(0)).cast("bigint").alias("price_or_zero"),
        F.nullif(F.col("sls_quantity"), F.lit(0)).alias("qty_or_null"),
        F.when(s > 0, "positive").when(s == 0, "zero").when(s < 0, "negative")
        .otherwise("missing").alias("amount_class"),
        F.when(p > 0, "ok").when(p.isNull() | (p <= 0), "bad").alias("price_flag"))


def audit_timestamp(spark: SparkSession, folder: str, at=None) -> DataFrame:
    """Silver locations stamped with one load time for the whole run."""
    df = silver.locations(_raw(spark, folder, "erp_loc_a101"))
    return with_load_time(df, run_time() if at is None else at)
