"""Silver layer: one pure DataFrame -> DataFrame transform per bronze table.

Only `customers` (newest record per id) and `products` (validity windows) shuffle;
the other four are single projections that stay in one code-generated stage.
Every rule reads the raw row, so repaired values never feed other repairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.history import close_intervals, latest
from strata.operators.rows import drop_null_keys

# Tie-break after the creation date when one customer id has several records.
CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
# Order of product versions after the start date.
PRODUCT_TIEBREAK = ("prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def latest_customers(raw: DataFrame) -> DataFrame:
    """The whole newest record per non-NULL cst_id: latest cst_create_date (NULL
    dates oldest), then the smallest tie-break tuple, NULL first."""
    return latest(
        drop_null_keys(raw, ["cst_id"]),
        ["cst_id"],
        [F.col("cst_create_date").desc_nulls_last()],
        [F.col(c).asc_nulls_first() for c in CUSTOMER_TIEBREAK],
    )


def customers(raw: DataFrame) -> DataFrame:
    """CRM customers: newest record per id, names trimmed, codes decoded."""
    return cleanse_customer_columns(latest_customers(raw))


def cleanse_customer_columns(df: DataFrame) -> DataFrame:
    """Trim names and decode codes of customer records (a projection, no shuffle)."""
    return df.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", C.MARITAL_STATUS).alias("cst_marital_status"),
        C.decode("cst_gndr", C.GENDER).alias("cst_gndr"),
        "cst_create_date",
    )


def product_intervals(raw: DataFrame, end: str = "end_date") -> DataFrame:
    """Raw product versions with the derived validity end, grouped by the unsplit key."""
    return close_intervals(
        raw, ["prd_key"], "prd_start_dt",
        PRODUCT_TIEBREAK, end=end,
    )


def products(raw: DataFrame) -> DataFrame:
    """CRM product versions: derived end dates, key split into category id and
    product number, missing cost as 0, product line decoded."""
    df = product_intervals(raw, end="__strata_end")
    category, number = C.split_key("prd_key")
    return df.select(
        "prd_id",
        category.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        C.default_null("prd_cost", 0).cast("bigint").alias("prd_cost"),
        C.decode("prd_line", C.PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        F.col("__strata_end").alias("prd_end_dt"),
    )


def sales(raw: DataFrame, keep: dict[str, str] | None = None) -> DataFrame:
    """CRM sales lines: integer dates parsed, amount and unit price repaired from
    the raw values.  No row is dropped; one projection, no shuffle.

    `keep` passes raw columns through under new names (new name -> raw column),
    for checks that compare raw and cleansed values in one scan.
    """
    extra = [F.col(src).alias(new) for new, src in (keep or {}).items()]
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.int_to_date("sls_order_dt").alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        *extra,
    )


def demographics(raw: DataFrame, as_of=None) -> DataFrame:
    """ERP demographics: NAS prefix removed once, future birth dates nulled,
    gender mapped by its first letter."""
    return raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_if_future("bdate", as_of).alias("bdate"),
        C.decode_prefix("gen", C.GENDER_PREFIXES).alias("gen"),
    )


def locations(raw: DataFrame) -> DataFrame:
    """ERP locations: hyphens removed from ids, country aliases standardized."""
    return raw.select(
        C.remove_chars("cid", "-").alias("cid"),
        C.standardize("cntry", C.COUNTRY_ALIASES).alias("cntry"),
    )


def categories(raw: DataFrame) -> DataFrame:
    """ERP categories: hidden characters removed from the maintenance flag."""
    return raw.select("id", "cat", "subcat", C.scrub("maintenance").alias("maintenance"))


def build(bronze: dict[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    """All six silver tables (without the audit column) from the six bronze tables."""
    return {
        "crm_cust_info": customers(bronze["crm_cust_info"]),
        "crm_prd_info": products(bronze["crm_prd_info"]),
        "crm_sales_details": sales(bronze["crm_sales_details"]),
        "erp_cust_az12": demographics(bronze["erp_cust_az12"], as_of),
        "erp_loc_a101": locations(bronze["erp_loc_a101"]),
        "erp_px_cat_g1v2": categories(bronze["erp_px_cat_g1v2"]),
    }
