"""Fixed schemas of the three warehouse layers and the source-file manifest.

Schemas are declared, never inferred: CSV fields bind by position and parquet
columns are read by name and cast to these types.  Each schema is a list of
(column, type) pairs, so it is usable without a running session.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}

Columns = list[tuple[str, str]]

# Bronze: typed, untransformed copies of the six extracts.  Sales dates are
# yyyyMMdd integers in the extracts, so bronze keeps them as bigint.
BRONZE_COLUMNS: dict[str, Columns] = {
    "crm_cust_info": [
        ("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"),
        ("cst_lastname", "string"), ("cst_marital_status", "string"),
        ("cst_gndr", "string"), ("cst_create_date", "date"),
    ],
    "crm_prd_info": [
        ("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"),
        ("prd_cost", "bigint"), ("prd_line", "string"), ("prd_start_dt", "date"),
        ("prd_end_dt", "date"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
        ("sls_order_dt", "bigint"), ("sls_ship_dt", "bigint"), ("sls_due_dt", "bigint"),
        ("sls_sales", "bigint"), ("sls_quantity", "bigint"), ("sls_price", "bigint"),
    ],
    "erp_cust_az12": [("cid", "string"), ("bdate", "date"), ("gen", "string")],
    "erp_loc_a101": [("cid", "string"), ("cntry", "string")],
    "erp_px_cat_g1v2": [
        ("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string"),
    ],
}

# Silver: cleansed tables.  Stored silver tables also end with the audit column.
SILVER_COLUMNS: dict[str, Columns] = {
    "crm_cust_info": BRONZE_COLUMNS["crm_cust_info"],
    "crm_prd_info": [
        ("prd_id", "bigint"), ("cat_id", "string"), ("prd_key", "string"),
        ("prd_nm", "string"), ("prd_cost", "bigint"), ("prd_line", "string"),
        ("prd_start_dt", "date"), ("prd_end_dt", "date"),
    ],
    "crm_sales_details": [
        ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
        ("sls_order_dt", "date"), ("sls_ship_dt", "date"), ("sls_due_dt", "date"),
        ("sls_sales", "bigint"), ("sls_quantity", "bigint"), ("sls_price", "bigint"),
    ],
    "erp_cust_az12": BRONZE_COLUMNS["erp_cust_az12"],
    "erp_loc_a101": BRONZE_COLUMNS["erp_loc_a101"],
    "erp_px_cat_g1v2": BRONZE_COLUMNS["erp_px_cat_g1v2"],
}

AUDIT_COLUMN = "dwh_create_date"

# Gold: the star schema of two dimensions and one fact.
GOLD_COLUMNS: dict[str, Columns] = {
    "dim_customers": [
        ("customer_key", "bigint"), ("customer_id", "bigint"), ("customer_number", "string"),
        ("first_name", "string"), ("last_name", "string"), ("country", "string"),
        ("marital_status", "string"), ("gender", "string"), ("birthday", "date"),
        ("create_date", "date"),
    ],
    "dim_products": [
        ("product_key", "bigint"), ("product_id", "bigint"), ("product_number", "string"),
        ("product_name", "string"), ("category_id", "string"), ("category", "string"),
        ("subcategory", "string"), ("maintenance", "string"), ("cost", "bigint"),
        ("product_line", "string"), ("start_date", "date"),
    ],
    "fact_sales": [
        ("order_number", "string"), ("product_key", "bigint"), ("customer_key", "bigint"),
        ("order_date", "date"), ("shipping_date", "date"), ("due_date", "date"),
        ("sales_amount", "bigint"), ("quantity", "bigint"), ("price", "bigint"),
    ],
}

# Source extracts: bronze table name -> CSV file name.
SOURCE_FILES: dict[str, str] = {
    "crm_cust_info": "cust_info.csv",
    "crm_prd_info": "prd_info.csv",
    "crm_sales_details": "sales_details.csv",
    "erp_cust_az12": "CUST_AZ12.csv",
    "erp_loc_a101": "LOC_A101.csv",
    "erp_px_cat_g1v2": "PX_CAT_G1V2.csv",
}

# Small extracts whose free text may hold line feeds; such a file can't be split over tasks.
MULTILINE_TABLES: tuple[str, ...] = ("crm_prd_info", "erp_px_cat_g1v2")

TABLES: tuple[str, ...] = tuple(BRONZE_COLUMNS)
GOLD_RELATIONS: tuple[str, ...] = tuple(GOLD_COLUMNS)
LAYERS: tuple[str, ...] = ("bronze", "silver", "gold")


def struct(columns: Columns) -> StructType:
    """Build a StructType of nullable fields from (name, type) pairs."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])


def ddl(columns: Columns) -> str:
    """Render (name, type) pairs as a DDL column list."""
    return ", ".join(f"{n} {t.upper()}" for n, t in columns)


def names(columns: Columns) -> list[str]:
    return [n for n, _ in columns]


def bronze_schema(table: str) -> StructType:
    return struct(BRONZE_COLUMNS[table])


def silver_columns(table: str, with_audit: bool = True) -> Columns:
    cols = list(SILVER_COLUMNS[table])
    if with_audit:
        cols.append((AUDIT_COLUMN, "timestamp_ntz"))
    return cols


def silver_schema(table: str, with_audit: bool = True) -> StructType:
    return struct(silver_columns(table, with_audit))


def gold_schema(relation: str) -> StructType:
    return struct(GOLD_COLUMNS[relation])
