"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

Each constant reads the bronze tables as views named like the tables and returns
the same rows as the job of the same name.  Spelled for DuckDB: `trim(x, ' ')`
strips only U+0020, `//` is integer division truncating toward zero, and every
window spells out its NULL ordering.  Jobs whose output depends on the clock or
is approximate have no constant.
"""

from __future__ import annotations

# -- silver tables as common table expressions -----------------------------------------

SILVER_CUSTOMERS_CTE = """silver_customers AS (
  SELECT cst_id, cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
              ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
              ELSE 'n/a' END AS cst_gndr,
         cst_create_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                   cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                   cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL)
  WHERE rn = 1)"""

LATEST_CUSTOMERS_CTE = """latest_customers AS (
  SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                   cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                   cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL)
  WHERE rn = 1)"""

PRODUCT_INTERVALS_CTE = """product_intervals AS (
  SELECT *, lead(prd_start_dt) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                    prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST
         ) - 1 AS end_date
  FROM crm_prd_info)"""

SILVER_PRODUCTS_CTE = PRODUCT_INTERVALS_CTE + """,
silver_products AS (
  SELECT prd_id,
         replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
         substr(prd_key, 7) AS prd_key,
         prd_nm,
         coalesce(prd_cost, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         prd_start_dt,
         end_date AS prd_end_dt
  FROM product_intervals)"""


def _int_date(col: str) -> str:
    return (f"CASE WHEN {col} <> 0 AND length(CAST({col} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END")


SALES_AMOUNT_EXPR = """CASE WHEN sls_sales IS NULL OR sls_sales <= 0
               OR sls_sales <> sls_quantity * abs(sls_price)
          THEN sls_quantity * abs(sls_price) ELSE sls_sales END"""

UNIT_PRICE_EXPR = """CASE WHEN sls_price > 0 THEN sls_price
          ELSE sls_sales // nullif(sls_quantity, 0) END"""

SILVER_SALES_CTE = f"""silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         {_int_date('sls_order_dt')} AS sls_order_dt,
         {_int_date('sls_ship_dt')} AS sls_ship_dt,
         {_int_date('sls_due_dt')} AS sls_due_dt,
         {SALES_AMOUNT_EXPR} AS sls_sales,
         sls_quantity,
         {UNIT_PRICE_EXPR} AS sls_price
  FROM crm_sales_details)"""

GENDER_BY_PREFIX_EXPR = """CASE WHEN starts_with(upper(trim(gen, ' ')), 'F') THEN 'Female'
          WHEN starts_with(upper(trim(gen, ' ')), 'M') THEN 'Male' ELSE 'n/a' END"""

SILVER_DEMOGRAPHICS_CTE = f"""silver_demographics AS (
  SELECT CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= current_date THEN bdate END AS bdate,
         {GENDER_BY_PREFIX_EXPR} AS gen
  FROM erp_cust_az12)"""

COUNTRY_EXPR = """CASE WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
          WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
          WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
          ELSE trim(cntry, ' ') END"""

SILVER_LOCATIONS_CTE = f"""silver_locations AS (
  SELECT replace(cid, '-', '') AS cid, {COUNTRY_EXPR} AS cntry
  FROM erp_loc_a101)"""

MAINTENANCE_EXPR = ("replace(replace(replace(trim(maintenance, ' '), chr(160), ''), chr(9), ''), "
                    "chr(13), '')")

SILVER_CATEGORIES_CTE = f"""silver_categories AS (
  SELECT id, cat, subcat, {MAINTENANCE_EXPR} AS maintenance
  FROM erp_px_cat_g1v2)"""

ALL_SILVER_CTES = ",\n".join([SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_SALES_CTE,
                              SILVER_DEMOGRAPHICS_CTE, SILVER_LOCATIONS_CTE, SILVER_CATEGORIES_CTE])

ENRICHED_CUSTOMERS_CTE = """enriched_customers AS (
  SELECT c.*, d.bdate, d.gen, l.cntry
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON c.cst_key = d.cid
  LEFT JOIN silver_locations l ON c.cst_key = l.cid)"""

ENRICHED_PRODUCTS_CTE = """enriched_products AS (
  SELECT p.*, g.cat, g.subcat, g.maintenance
  FROM silver_products p LEFT JOIN silver_categories g ON p.cat_id = g.id)"""

DIM_CUSTOMERS_CTE = """dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
           first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
           marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthday ASC NULLS FIRST,
           create_date ASC NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM (SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
               cst_lastname AS last_name, cntry AS country, cst_marital_status AS marital_status,
               coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate AS birthday,
               cst_create_date AS create_date
        FROM enriched_customers))"""

DIM_PRODUCTS_CTE = """dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST,
           product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
           category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
           cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS BIGINT) AS product_key, *
  FROM (SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
               cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance,
               prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date
        FROM enriched_products WHERE prd_end_dt IS NULL))"""

FACT_SALES_CTE = """fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id)"""

STAR_CTES = ",\n".join([ALL_SILVER_CTES, ENRICHED_CUSTOMERS_CTE, ENRICHED_PRODUCTS_CTE,
                        DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, FACT_SALES_CTE])


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


# -- silver ----------------------------------------------------------------------------

SILVER_CUSTOMERS_SQL = _with(SILVER_CUSTOMERS_CTE, "SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = _with(SILVER_PRODUCTS_CTE, "SELECT * FROM silver_products")
SILVER_SALES_SQL = _with(SILVER_SALES_CTE, "SELECT * FROM silver_sales")
SILVER_DEMOGRAPHICS_SQL = _with(SILVER_DEMOGRAPHICS_CTE, "SELECT * FROM silver_demographics")
SILVER_LOCATIONS_SQL = _with(SILVER_LOCATIONS_CTE, "SELECT * FROM silver_locations")
SILVER_CATEGORIES_SQL = _with(SILVER_CATEGORIES_CTE, "SELECT * FROM silver_categories")

# -- gold ------------------------------------------------------------------------------

DIM_CUSTOMERS_SQL = _with(STAR_CTES, "SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _with(STAR_CTES, "SELECT * FROM dim_products")
FACT_SALES_SQL = _with(STAR_CTES, "SELECT * FROM fact_sales")

# -- single rules ----------------------------------------------------------------------

DROP_NULL_KEYS_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL"

TRIM_TEXT_SQL = """SELECT cst_id, cst_firstname AS raw_firstname, cst_lastname AS raw_lastname,
       trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name
FROM crm_cust_info"""

DECODE_CODES_SQL = """SELECT cst_id, cst_marital_status, cst_gndr,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
            ELSE 'n/a' END AS marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS gender
FROM crm_cust_info"""

DECODE_BY_PREFIX_SQL = f"SELECT cid, gen, {GENDER_BY_PREFIX_EXPR} AS gender FROM erp_cust_az12"

STANDARDIZE_ALIASES_SQL = f"SELECT cid, cntry, {COUNTRY_EXPR} AS country FROM erp_loc_a101"

SPLIT_COMPOSITE_KEY_SQL = """SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS product_number
FROM crm_prd_info"""

STRIP_KEY_PREFIX_SQL = """SELECT cid, CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END
       AS customer_number
FROM erp_cust_az12"""

STRIP_KEY_SEPARATORS_SQL = "SELECT cid, replace(cid, '-', '') AS customer_number FROM erp_loc_a101"

DEFAULT_NULLS_SQL = "SELECT prd_id, prd_cost, coalesce(prd_cost, 0) AS cost FROM crm_prd_info"

PARSE_INT_DATES_SQL = f"""SELECT sls_ord_num, sls_order_dt, sls_ship_dt, sls_due_dt,
       {_int_date('sls_order_dt')} AS order_date,
       {_int_date('sls_ship_dt')} AS ship_date,
       {_int_date('sls_due_dt')} AS due_date
FROM crm_sales_details"""

NULL_FUTURE_DATES_SQL = """SELECT cid, bdate, CASE WHEN bdate <= current_date THEN bdate END AS birth_date
FROM erp_cust_az12"""

REPAIR_SALES_AMOUNT_SQL = f"""SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       {SALES_AMOUNT_EXPR} AS sales_amount
FROM crm_sales_details"""

DERIVE_UNIT_PRICE_SQL = f"""SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       {UNIT_PRICE_EXPR} AS unit_price
FROM crm_sales_details"""

SCRUB_HIDDEN_CHARS_SQL = f"SELECT id, maintenance, {MAINTENANCE_EXPR} AS clean FROM erp_px_cat_g1v2"

SCRUB_AND_DECODE_SQL = """SELECT gen,
       CASE upper(trim(replace(replace(replace(replace(replace(gen, chr(9), ''), chr(10), ''),
                                                       chr(13), ''), chr(160), ''), chr(8203), ''), ' '))
            WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
            WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS strict_gender
FROM (SELECT DISTINCT gen FROM erp_cust_az12)"""

SOURCE_PRECEDENCE_SQL = _with(",\n".join([SILVER_CUSTOMERS_CTE, SILVER_DEMOGRAPHICS_CTE]), """
SELECT c.cst_id, c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender
FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid""")

CURRENT_VERSIONS_SQL = _with(SILVER_PRODUCTS_CTE,
                             "SELECT * FROM silver_products WHERE prd_end_dt IS NULL")

BUSINESS_PROJECTION_SQL = _with(SILVER_SALES_CTE, """
SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_cust_id AS customer_id,
       sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM silver_sales""")

KEY_PREFIX_FILTER_SQL = _with(SILVER_SALES_CTE,
                              "SELECT * FROM silver_sales WHERE starts_with(sls_prd_key, 'FR')")

FN_STRING_SQL = """SELECT cid, cntry, trim(cntry, ' ') AS trimmed, ltrim(cntry, ' ') AS ltrimmed,
       rtrim(cntry, ' ') AS rtrimmed, upper(cntry) AS upper_cntry, substr(cid, 1, 2) AS prefix,
       replace(cid, '-', '') AS no_hyphen, CAST(length(rtrim(cntry, ' ')) AS BIGINT) AS length,
       '[' || cntry || ']' AS bracketed
FROM erp_loc_a101"""

FN_DATE_SQL = f"""WITH d AS (
  SELECT 'product' AS source, prd_id AS row_id, prd_start_dt AS d FROM crm_prd_info
  UNION ALL
  SELECT 'sales' AS source, CAST(NULL AS BIGINT) AS row_id, {_int_date('sls_order_dt')} AS d
  FROM crm_sales_details)
SELECT source, row_id, d, d - 1 AS day_before, strftime(d, '%Y-%m-%d') AS text FROM d"""

FN_MATH_SQL = """SELECT sls_ord_num, abs(sls_price) AS abs_price, sls_quantity * sls_price AS line_total,
       sls_sales // nullif(sls_quantity, 0) AS quotient
FROM crm_sales_details"""

FN_CONDITIONAL_SQL = """SELECT sls_ord_num, coalesce(sls_price, 0) AS price_or_zero,
       nullif(sls_quantity, 0) AS qty_or_null,
       CASE WHEN sls_sales > 0 THEN 'positive' WHEN sls_sales = 0 THEN 'zero'
            WHEN sls_sales < 0 THEN 'negative' ELSE 'missing' END AS amount_class,
       CASE WHEN sls_price > 0 THEN 'ok' WHEN sls_price IS NULL OR sls_price <= 0 THEN 'bad' END
            AS price_flag
FROM crm_sales_details"""

# -- windows and keys ------------------------------------------------------------------

LATEST_PER_KEY_SQL = _with(LATEST_CUSTOMERS_CTE, "SELECT * FROM latest_customers")

VALIDITY_INTERVALS_SQL = _with(PRODUCT_INTERVALS_CTE,
                               "SELECT prd_id, prd_key, prd_start_dt, end_date FROM product_intervals")

SURROGATE_KEYS_SQL = _with(SILVER_CUSTOMERS_CTE, """
SELECT cst_id, CAST(row_number() OVER (ORDER BY cst_id ASC NULLS FIRST) AS BIGINT) AS customer_key
FROM silver_customers""")

# -- joins -----------------------------------------------------------------------------

ENRICH_CUSTOMERS_SQL = _with(",\n".join([ALL_SILVER_CTES, ENRICHED_CUSTOMERS_CTE]),
                             "SELECT * FROM enriched_customers")

ENRICH_PRODUCTS_SQL = _with(",\n".join([ALL_SILVER_CTES, ENRICHED_PRODUCTS_CTE]),
                            "SELECT * FROM enriched_products")

LOOKUP_SURROGATE_KEYS_SQL = _with(STAR_CTES, """
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, p.product_key, c.customer_key
FROM silver_sales s
LEFT JOIN dim_products p ON s.sls_prd_key = p.product_number
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id""")

SEMI_JOIN_KEYS_SQL = _with(",\n".join([SILVER_CUSTOMERS_CTE, SILVER_LOCATIONS_CTE]), """
SELECT cid, cntry FROM silver_locations
WHERE cid IN (SELECT cst_key FROM silver_customers)""")

SEMI_JOIN_NORMALIZED_SQL = _with(SILVER_CUSTOMERS_CTE, """
SELECT replace(cid, '-', '') AS cid, cntry FROM erp_loc_a101
WHERE replace(cid, '-', '') IN (SELECT cst_key FROM silver_customers)""")

ANTI_JOIN_ORPHANS_SQL = _with(",\n".join([SILVER_CUSTOMERS_CTE, SILVER_SALES_CTE]), """
SELECT * FROM silver_sales WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_customers)""")

STAR_INTEGRITY_SQL = _with(STAR_CTES, """
SELECT f.* FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE c.customer_key IS NULL""")

# -- aggregations ----------------------------------------------------------------------

KEY_VIOLATIONS_SQL = _with(",\n".join([SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE]), """
SELECT 'crm_cust_info' AS table_name, cst_id AS key_value, count(*) AS row_count
FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info' AS table_name, prd_id AS key_value, count(*) AS row_count
FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL""")

JOIN_FANOUT_SQL = _with(",\n".join([ALL_SILVER_CTES, ENRICHED_PRODUCTS_CTE]), """
SELECT prd_key, count(*) AS row_count FROM enriched_products
WHERE prd_end_dt IS NULL GROUP BY prd_key HAVING count(*) > 1""")

DISTINCT_DOMAINS_SQL = _with(ALL_SILVER_CTES, """
SELECT DISTINCT 'cst_gndr' AS column_name, cst_gndr AS value FROM silver_customers
UNION SELECT DISTINCT 'cst_marital_status', cst_marital_status FROM silver_customers
UNION SELECT DISTINCT 'prd_line', prd_line FROM silver_products
UNION SELECT DISTINCT 'gen', gen FROM silver_demographics
UNION SELECT DISTINCT 'cntry', cntry FROM silver_locations
UNION SELECT DISTINCT 'cat', cat FROM silver_categories
UNION SELECT DISTINCT 'subcat', subcat FROM silver_categories
UNION SELECT DISTINCT 'maintenance', maintenance FROM silver_categories""")

MAPPING_AUDIT_SQL = _with(",\n".join([LATEST_CUSTOMERS_CTE, SILVER_CUSTOMERS_CTE,
                                      SILVER_DEMOGRAPHICS_CTE]), f"""
SELECT DISTINCT 'crm_gender' AS rule, cst_gndr AS input_1, CAST(NULL AS VARCHAR) AS input_2,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'n/a' END AS output
FROM latest_customers
UNION
SELECT DISTINCT 'erp_gender', gen, CAST(NULL AS VARCHAR), {GENDER_BY_PREFIX_EXPR}
FROM erp_cust_az12
UNION
SELECT DISTINCT 'merged_gender', c.cst_gndr, d.gen, coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a')
FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid""")

# -- row checks ------------------------------------------------------------------------

CHECK_UNTRIMMED_SQL = _with(ALL_SILVER_CTES, """
SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value
FROM silver_customers WHERE cst_gndr <> trim(cst_gndr, ' ')
UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_products WHERE prd_nm <> trim(prd_nm, ' ')
UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM silver_sales
          WHERE sls_ord_num <> trim(sls_ord_num, ' ')
UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM silver_locations WHERE cntry <> trim(cntry, ' ')
UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM silver_categories WHERE cat <> trim(cat, ' ')
UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM silver_categories
          WHERE subcat <> trim(subcat, ' ')""")

CHECK_NEGATIVE_OR_NULL_SQL = _with(SILVER_PRODUCTS_CTE,
                                   "SELECT * FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL")

CHECK_VERSION_DATES_SQL = _with(SILVER_PRODUCTS_CTE,
                                "SELECT * FROM silver_products WHERE prd_start_dt > prd_end_dt")

CHECK_DATE_ORDER_SQL = _with(SILVER_SALES_CTE, """
SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt""")

CHECK_INT_DATES_SQL = """SELECT * FROM crm_sales_details
WHERE sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8"""

CHECK_SALES_IDENTITY_SQL = _with(SILVER_SALES_CTE, """
SELECT * FROM silver_sales WHERE sls_sales <> sls_quantity * sls_price""")

CHECK_BIRTHDATES_SQL = _with(SILVER_DEMOGRAPHICS_CTE, """
SELECT * FROM silver_demographics WHERE bdate > current_date OR bdate IS NULL""")

PROFILE_HIDDEN_CHARS_SQL = _with(SILVER_CATEGORIES_CTE, """
SELECT id, maintenance, CAST(length(rtrim(maintenance, ' ')) AS BIGINT) AS char_count,
       CAST(2 * length(maintenance)
            + 2 * len(list_filter(string_split(maintenance, ''), lambda ch: unicode(ch) > 65535))
            AS BIGINT) AS byte_count,
       '[' || maintenance || ']' AS visible
FROM silver_categories""")

QUALITY_REPORT_SQL = _with(STAR_CTES, """,
checks AS (
  SELECT 'key_violations' AS check_name, 'crm_cust_info' AS table_name, 'cst_id' AS column_name,
         'error' AS severity,
         (SELECT count(*) FROM (SELECT cst_id FROM silver_customers GROUP BY cst_id
                                HAVING count(*) > 1 OR cst_id IS NULL)) AS violations
  UNION ALL SELECT 'key_violations', 'crm_prd_info', 'prd_id', 'error',
         (SELECT count(*) FROM (SELECT prd_id FROM silver_products GROUP BY prd_id
                                HAVING count(*) > 1 OR prd_id IS NULL))
  UNION ALL SELECT 'join_fanout', 'dim_products', 'product_number', 'error',
         (SELECT count(*) FROM (SELECT prd_key FROM enriched_products WHERE prd_end_dt IS NULL
                                GROUP BY prd_key HAVING count(*) > 1))
  UNION ALL SELECT 'anti_join_orphans', 'crm_sales_details', 'sls_cust_id', 'error',
         (SELECT count(*) FROM silver_sales
          WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_customers))
  UNION ALL SELECT 'star_integrity', 'fact_sales', 'customer_key', 'error',
         (SELECT count(*) FROM fact_sales f LEFT JOIN dim_customers c
            ON f.customer_key = c.customer_key WHERE c.customer_key IS NULL)
  UNION ALL SELECT 'check_untrimmed', 'crm_cust_info', 'cst_gndr', 'warning',
         (SELECT count(*) FROM silver_customers WHERE cst_gndr <> trim(cst_gndr, ' '))
  UNION ALL SELECT 'check_untrimmed', 'crm_prd_info', 'prd_nm', 'warning',
         (SELECT count(*) FROM silver_products WHERE prd_nm <> trim(prd_nm, ' '))
  UNION ALL SELECT 'check_untrimmed', 'crm_sales_details', 'sls_ord_num', 'warning',
         (SELECT count(*) FROM silver_sales WHERE sls_ord_num <> trim(sls_ord_num, ' '))
  UNION ALL SELECT 'check_untrimmed', 'erp_loc_a101', 'cntry', 'warning',
         (SELECT count(*) FROM silver_locations WHERE cntry <> trim(cntry, ' '))
  UNION ALL SELECT 'check_untrimmed', 'erp_px_cat_g1v2', 'cat', 'warning',
         (SELECT count(*) FROM silver_categories WHERE cat <> trim(cat, ' '))
  UNION ALL SELECT 'check_untrimmed', 'erp_px_cat_g1v2', 'subcat', 'warning',
         (SELECT count(*) FROM silver_categories WHERE subcat <> trim(subcat, ' '))
  UNION ALL SELECT 'check_negative_or_null', 'crm_prd_info', 'prd_cost', 'warning',
         (SELECT count(*) FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL)
  UNION ALL SELECT 'check_version_dates', 'crm_prd_info', '', 'warning',
         (SELECT count(*) FROM silver_products WHERE prd_start_dt > prd_end_dt)
  UNION ALL SELECT 'check_int_dates', 'crm_sales_details', 'sls_order_dt', 'warning',
         (SELECT count(*) FROM crm_sales_details
          WHERE sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8)
  UNION ALL SELECT 'check_date_order', 'crm_sales_details', '', 'warning',
         (SELECT count(*) FROM silver_sales
          WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt)
  UNION ALL SELECT 'check_sales_identity', 'crm_sales_details', '', 'warning',
         (SELECT count(*) FROM silver_sales WHERE sls_sales <> sls_quantity * sls_price)
  UNION ALL SELECT 'check_birthdates', 'erp_cust_az12', 'bdate', 'warning',
         (SELECT count(*) FROM silver_demographics WHERE bdate > current_date OR bdate IS NULL))
SELECT check_name, table_name, column_name, severity, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM checks""")

# -- reports ---------------------------------------------------------------------------

REVENUE_BY_COUNTRY_CATEGORY_SQL = _with(STAR_CTES, """
SELECT c.country, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY c.country, p.category""")

MONTHLY_REVENUE_BY_CATEGORY_SQL = _with(STAR_CTES, """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.category,
       CAST(sum(f.sales_amount) AS BIGINT) AS revenue, count(DISTINCT f.order_number) AS orders,
       count(*) AS lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2""")

TOP_CUSTOMERS_BY_REVENUE_SQL = _with(STAR_CTES, """,
per_customer AS (
  SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS revenue,
         count(DISTINCT order_number) AS orders
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
  HAVING sum(sales_amount) IS NOT NULL),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_key ASC) AS BIGINT) AS rank
  FROM per_customer)
SELECT r.rank, r.customer_key, c.customer_id, c.customer_number, r.revenue, r.orders
FROM ranked r JOIN dim_customers c ON r.customer_key = c.customer_key
WHERE r.rank <= 10""")

UNLINKED_SALES_VALUE_SQL = _with(STAR_CTES, """
SELECT CASE WHEN product_key IS NULL AND customer_key IS NULL THEN 'both'
            WHEN product_key IS NULL THEN 'product'
            WHEN customer_key IS NULL THEN 'customer' ELSE 'linked' END AS missing,
       count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM fact_sales GROUP BY 1""")

CUSTOMER_SALES_SUMMARY_SQL = _with(STAR_CTES, """
SELECT c.customer_key, c.customer_id, c.country, min(f.order_date) AS first_order,
       max(f.order_date) AS last_order, count(DISTINCT f.order_number) AS orders,
       count(f.customer_key) AS lines, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
FROM dim_customers c LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_id, c.country""")

# -- loads and catalog -----------------------------------------------------------------




SILVER_COUNTS_SQL_BODY = """
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM silver_customers) AS rows_written,
       'ok' AS status
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM silver_products), 'ok'
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM silver_sales), 'ok'
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM silver_demographics), 'ok'
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM silver_locations), 'ok'
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories), 'ok'"""

LOAD_SILVER_SQL = _with(ALL_SILVER_CTES, SILVER_COUNTS_SQL_BODY)

LOAD_GOLD_SQL = _with(STAR_CTES, """
SELECT 'gold.dim_customers' AS view_name, (SELECT count(*) FROM dim_customers) AS rows
UNION ALL SELECT 'gold.dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'gold.fact_sales', (SELECT count(*) FROM fact_sales)""")

PUBLISH_VIEWS_SQL = _with(STAR_CTES, """
SELECT 'gold.dim_customers' AS view_name, CAST(10 AS BIGINT) AS column_count,
       (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'gold.dim_products', 11, (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'gold.fact_sales', 9, (SELECT count(*) FROM fact_sales)""")




SHIP_LEAD_TIME_BY_CATEGORY_SQL = _with(STAR_CTES, """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.category, count(*) AS lines,
       round(avg(f.shipping_date - f.order_date), 4) AS avg_ship_days,
       CAST(min(f.shipping_date - f.order_date) AS BIGINT) AS min_ship_days,
       CAST(max(f.shipping_date - f.order_date) AS BIGINT) AS max_ship_days,
       round(avg(f.due_date - f.order_date), 4) AS avg_due_days,
       count(*) FILTER (WHERE f.shipping_date > f.due_date) AS late_lines
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL AND f.shipping_date IS NOT NULL AND f.due_date IS NOT NULL
GROUP BY 1, 2""")

CUSTOMERS_BY_AGE_BAND_SQL = _with(STAR_CTES, """,
aged AS (
  SELECT gender, CASE WHEN birthday IS NULL THEN NULL
                      ELSE year(current_date) - year(birthday)
                           - CASE WHEN month(current_date) * 100 + day(current_date)
                                       < month(birthday) * 100 + day(birthday)
                                  THEN 1 ELSE 0 END END AS age
  FROM dim_customers)
SELECT CASE WHEN age BETWEEN 0 AND 24 THEN 'under 25' WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
            WHEN age BETWEEN 55 AND 64 THEN '55-64' WHEN age >= 65 THEN '65 and over'
            ELSE 'unknown' END AS age_band,
       gender, count(*) AS customers
FROM aged GROUP BY 1, 2""")

CUSTOMER_COUNTRY_CONFLICTS_SQL = _with(SILVER_LOCATIONS_CTE, """,
pairs AS (
  SELECT cid, cntry, count(*) AS rows FROM silver_locations WHERE cid IS NOT NULL
  GROUP BY cid, cntry),
per_id AS (SELECT cid, count(*) AS countries FROM pairs GROUP BY cid HAVING count(*) > 1)
SELECT p.cid, p.cntry, p.rows, i.countries FROM pairs p JOIN per_id i ON p.cid = i.cid""")



LATE_ORDERS_SQL = _with(SILVER_SALES_CTE, """,
orders AS (
  SELECT trim(sls_ord_num, ' ') AS sls_ord_num, min(sls_order_dt) AS order_date, count(*) AS lines,
         CAST(sum(sls_sales) AS BIGINT) AS revenue
  FROM silver_sales WHERE sls_ord_num IS NOT NULL
  GROUP BY trim(sls_ord_num, ' ') HAVING min(sls_order_dt) IS NOT NULL),
judged AS (
  SELECT *, quantile_disc(order_date, 0.5) OVER (
           ORDER BY sls_ord_num ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
           AS neighbour_median
  FROM orders)
SELECT sls_ord_num, order_date, neighbour_median,
       CAST(neighbour_median - order_date AS BIGINT) AS days_early, lines, revenue
FROM judged WHERE order_date + 30 < neighbour_median""")


REPEAT_PURCHASE_RATE_SQL = _with(STAR_CTES, """,
per_customer AS (
  SELECT customer_key, year(min(order_date)) AS first_year,
         count(DISTINCT date_trunc('month', order_date)) AS months
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
  GROUP BY customer_key)
SELECT c.country, CAST(p.first_year AS INTEGER) AS first_year,
       count(DISTINCT c.customer_id) AS customers,
       count(DISTINCT c.customer_id) FILTER (WHERE p.months > 1) AS repeat_customers,
       round(count(DISTINCT c.customer_id) FILTER (WHERE p.months > 1) / count(DISTINCT c.customer_id), 4)
         AS repeat_rate
FROM per_customer p LEFT JOIN dim_customers c ON p.customer_key = c.customer_key
GROUP BY 1, 2""")


MONTHLY_MARGIN_AS_SOLD_SQL = _with(SILVER_SALES_CTE + ",\n" + SILVER_PRODUCTS_CTE, """,
numbered AS (SELECT row_number() OVER () AS line, * FROM silver_sales),
matched AS (
  SELECT n.*, p.prd_cost, p.cat_id, p.prd_key IS NOT NULL AS has_version, row_number() OVER (
           PARTITION BY n.line ORDER BY p.prd_start_dt DESC NULLS LAST, p.prd_id DESC NULLS LAST,
                                        p.prd_cost DESC NULLS LAST, p.cat_id DESC NULLS LAST) AS rn
  FROM numbered n LEFT JOIN silver_products p
    ON p.prd_key = n.sls_prd_key AND n.sls_order_dt IS NOT NULL
       AND (p.prd_start_dt IS NULL OR p.prd_start_dt <= n.sls_order_dt)),
judged AS (
  SELECT *, has_version AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AS costed
  FROM matched WHERE rn = 1)
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, cat_id AS category_id, count(*) AS lines,
       count(*) FILTER (WHERE costed) AS costed_lines,
       CAST(sum(sls_sales) FILTER (WHERE costed) AS BIGINT) AS revenue,
       CAST(sum(sls_quantity * prd_cost) FILTER (WHERE costed) AS BIGINT) AS cost,
       CAST(sum(sls_sales - sls_quantity * prd_cost) FILTER (WHERE costed) AS BIGINT) AS margin
FROM judged GROUP BY 1, 2""")

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT trim(sls_ord_num, ' ') AS ord, sls_prd_key AS product FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
sold AS (SELECT product, count(*) AS orders FROM baskets GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.ord = b.ord AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT ord) FROM baskets)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN sold a ON a.product = product_a JOIN sold b ON b.product = product_b"""

CUSTOMER_HISTORY_SQL = """
WITH records AS (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id, cst_create_date
           ORDER BY cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                    cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL),
texts AS (
  SELECT cst_id, cst_create_date, row(
           cst_key, trim(cst_firstname, ' '), trim(cst_lastname, ' '),
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END) AS t
  FROM records WHERE rn = 1),
compared AS (
  SELECT *, lag(t) OVER w IS NOT DISTINCT FROM t AND row_number() OVER w > 1 AS same
  FROM texts WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST))
SELECT cst_id, t[1] AS cst_key, t[2] AS cst_firstname, t[3] AS cst_lastname, t[4] AS cst_marital_status,
       t[5] AS cst_gndr, cst_create_date AS valid_from,
       lead(cst_create_date) OVER w - 1 AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM compared WHERE NOT same WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST)"""

CUSTOMER_RFM_SCORES_SQL = _with(SILVER_SALES_CTE + ",\n" + SILVER_CUSTOMERS_CTE, """,
buyers AS (
  SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_order, count(DISTINCT trim(sls_ord_num, ' ')) AS orders,
         CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
  FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM silver_customers)
  GROUP BY sls_cust_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score
FROM buyers""")

ACTIVE_CUSTOMERS_BY_DAY_SQL = _with(SILVER_SALES_CTE, """,
orders AS (SELECT DISTINCT sls_cust_id AS c, sls_order_dt AS d FROM silver_sales
           WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
active AS (SELECT DISTINCT c, d + CAST(i AS INTEGER) AS day FROM orders, range(0, 90) r(i)),
firsts AS (SELECT c, min(d) AS day FROM orders GROUP BY c),
calendar AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM orders),
came AS (SELECT a.day, count(*) AS n FROM active a LEFT JOIN active b ON a.c = b.c AND b.day = a.day - 1
         WHERE b.c IS NULL GROUP BY a.day),
went AS (SELECT b.day + 1 AS day, count(*) AS n FROM active b LEFT JOIN active a ON a.c = b.c AND a.day = b.day + 1
         WHERE a.c IS NULL GROUP BY b.day),
here AS (SELECT day, count(*) AS n FROM active GROUP BY day),
new AS (SELECT day, count(*) AS n FROM firsts GROUP BY day)
SELECT day, coalesce(here.n, 0) AS active, coalesce(new.n, 0) AS first_time,
       coalesce(came.n, 0) - coalesce(new.n, 0) AS returned, coalesce(went.n, 0) AS lapsed
FROM calendar LEFT JOIN here USING (day) LEFT JOIN new USING (day) LEFT JOIN came USING (day) LEFT JOIN went USING (day)""")

RECONCILE_LAYERS_SQL = _with(STAR_CTES, f""",
raw AS (SELECT CAST(date_trunc('month', {_int_date('sls_order_dt')}) AS DATE) AS m, count(*) AS n, sum(sls_sales) AS a
        FROM crm_sales_details GROUP BY 1),
slv AS (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, count(*) AS n, sum(sls_sales) AS a
        FROM silver_sales GROUP BY 1),
gld AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, count(*) AS n, sum(sales_amount) AS a
        FROM fact_sales GROUP BY 1)
SELECT raw.m AS order_month, raw.n AS raw_lines, slv.n AS silver_lines, gld.n AS gold_lines,
       CAST(raw.a AS BIGINT) AS raw_amount, CAST(slv.a AS BIGINT) AS silver_amount, CAST(gld.a AS BIGINT) AS gold_amount
FROM raw JOIN slv ON slv.m IS NOT DISTINCT FROM raw.m JOIN gld ON gld.m IS NOT DISTINCT FROM raw.m""")


def all_queries() -> dict[str, str]:
    """Job name -> reference SQL, for every job whose result SQL can state exactly."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out

