"""Data-quality checks of the silver and gold layers, and the one-job report.

Each check query returns offending rows (or values); `quality_report` counts them
all in one job, one row per check, with a severity: key and reference checks are
errors, the rest warnings (cleansing legitimately leaves some of those, such as
negative costs that pass through).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators import aggregates as A
from strata.operators import checks as Q
from strata.operators.joins import enrich, orphans, unlinked_facts
from strata.plans import gold, silver
from strata.plans.star import Star

# Silver text columns checked for outer spaces: (table, column).
UNTRIMMED_COLUMNS: tuple[tuple[str, str], ...] = (
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_nm"),
    ("crm_sales_details", "sls_ord_num"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "cat"),
    ("erp_px_cat_g1v2", "subcat"),
)

# Coded and free-text silver columns listed for review: (table, column).
DOMAIN_COLUMNS: tuple[tuple[str, str], ...] = (
    ("crm_cust_info", "cst_gndr"),
    ("crm_cust_info", "cst_marital_status"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "cat"),
    ("erp_px_cat_g1v2", "subcat"),
    ("erp_px_cat_g1v2", "maintenance"),
)


def untrimmed_values(silver_tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value) for every silver value with outer spaces."""
    parts = [
        Q.untrimmed(silver_tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for t, c in UNTRIMMED_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Repeated or NULL keys of silver customers (cst_id) and products (prd_id)."""
    cust = A.key_violations(customers, "cst_id").select(
        F.lit("crm_cust_info").alias("table_name"), F.col("cst_id").alias("key_value"), "row_count")
    prod = A.key_violations(products, "prd_id").select(
        F.lit("crm_prd_info").alias("table_name"), F.col("prd_id").alias("key_value"), "row_count")
    return cust.unionByName(prod)


def join_fanout(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product numbers occurring more than once among current products after the
    category join (the cause of doubled sales)."""
    current = gold.enriched_products(products, categories).where(F.col("prd_end_dt").isNull())
    return A.duplicates(current, "prd_key")


def distinct_domains(silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (column_name, value) of the coded and free-text silver columns."""
    by_table: dict[str, list[str]] = {}
    for t, c in DOMAIN_COLUMNS:
        by_table.setdefault(t, []).append(c)
    out = None
    for t, cols in by_table.items():
        part = A.domains(silver_tables[t], cols)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def source_precedence(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """CRM gender, ERP gender and the merged gender per customer and ERP match."""
    df = enrich(customers, demographics, "cst_key", "cid", ["gen"])
    return df.select("cst_id", F.col("cst_gndr").alias("crm_gender"),
                     F.col("gen").alias("erp_gender"),
                     C.prefer("cst_gndr", "gen").alias("gender"))


def mapping_audit(raw_customers: DataFrame, raw_demographics: DataFrame,
                  customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct (rule, inputs, output) of the CRM, ERP and merged gender rules."""
    crm = A.mapping_audit(
        silver.latest_customers(raw_customers),
        [F.lit("crm_gender").alias("rule"), F.col("cst_gndr").alias("input_1"),
         F.lit(None).cast("string").alias("input_2")],
        C.decode("cst_gndr", C.GENDER).alias("output"))
    erp = A.mapping_audit(
        raw_demographics,
        [F.lit("erp_gender").alias("rule"), F.col("gen").alias("input_1"),
         F.lit(None).cast("string").alias("input_2")],
        C.decode_prefix("gen", C.GENDER_PREFIXES).alias("output"))
    merged = A.mapping_audit(
        source_precedence(customers, demographics),
        [F.lit("merged_gender").alias("rule"), F.col("crm_gender").alias("input_1"),
         F.col("erp_gender").alias("input_2")],
        F.col("gender").alias("output"))
    return crm.unionByName(erp).unionByName(merged)


def anti_join_orphans(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales lines whose customer id is NOT IN the silver customer ids."""
    return orphans(sales, customers, "sls_cust_id", "cst_id", null_aware=True)


def star_integrity(star: Star, require: str = "customer") -> DataFrame:
    """Fact rows linking to no customer (or product, or either) dimension row."""
    dims = {"customer": (star.dim_customers, "customer_key"),
            "product": (star.dim_products, "product_key")}
    wanted = ["customer", "product"] if require == "both" else [require]
    return unlinked_facts(star.fact_sales, dims, wanted)


def _count_rows(check: str, table: str, column: str, severity: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"), F.lit(severity).alias("severity"), "violations")


def _count_conditions(df: DataFrame, checks: list[tuple[str, str, str, str, object]]) -> DataFrame:
    """One scan of df counting several row conditions, unpivoted to one row per check."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (*_, cond) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                 F.lit(column).alias("column_name"), F.lit(sev).alias("severity"),
                 F.col(f"c{i}").alias("violations"))
        for i, (name, table, column, sev, _) in enumerate(checks)
    ])
    return agg.select(F.inline(rows))


def error_checks(star: Star) -> list[DataFrame]:
    """The key and reference checks, one row each: the faults that make joins double or lose sales."""
    s = star.silver
    return [
        _count_rows("key_violations", "crm_cust_info", "cst_id", "error",
                    A.key_violations(s["crm_cust_info"], "cst_id")),
        _count_rows("key_violations", "crm_prd_info", "prd_id", "error",
                    A.key_violations(s["crm_prd_info"], "prd_id")),
        _count_rows("join_fanout", "dim_products", "product_number", "error",
                    join_fanout(s["crm_prd_info"], s["erp_px_cat_g1v2"])),
        _count_rows("anti_join_orphans", "crm_sales_details", "sls_cust_id", "error",
                    anti_join_orphans(s["crm_sales_details"], s["crm_cust_info"])),
        _count_rows("star_integrity", "fact_sales", "customer_key", "error",
                    star_integrity(star, "customer")),
    ]


def quality_report(bronze: dict[str, DataFrame], star: Star, as_of=None) -> DataFrame:
    """All checks in one job: check_name, table_name, column_name, severity,
    violations, passed.  Conditions on the same table share one scan."""
    s = star.silver
    w = "warning"
    parts = [
        *error_checks(star),
        _count_conditions(s["crm_cust_info"], [
            ("check_untrimmed", "crm_cust_info", "cst_gndr", w, Q.untrimmed_condition("cst_gndr")),
        ]),
        _count_conditions(s["crm_prd_info"], [
            ("check_untrimmed", "crm_prd_info", "prd_nm", w, Q.untrimmed_condition("prd_nm")),
            ("check_negative_or_null", "crm_prd_info", "prd_cost", w,
             Q.negative_or_null_condition("prd_cost")),
            ("check_version_dates", "crm_prd_info", "", w,
             Q.out_of_order_condition("prd_start_dt", ["prd_end_dt"])),
        ]),
        _count_conditions(bronze["crm_sales_details"], [
            ("check_int_dates", "crm_sales_details", "sls_order_dt", w,
             Q.bad_int_dates_condition("sls_order_dt")),
        ]),
        _count_conditions(s["crm_sales_details"], [
            ("check_untrimmed", "crm_sales_details", "sls_ord_num", w,
             Q.untrimmed_condition("sls_ord_num")),
            ("check_date_order", "crm_sales_details", "", w,
             Q.out_of_order_condition("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])),
            ("check_sales_identity", "crm_sales_details", "", w,
             Q.amount_mismatch_condition("sls_sales", "sls_quantity", "sls_price")),
        ]),
        _count_conditions(s["erp_cust_az12"], [
            ("check_birthdates", "erp_cust_az12", "bdate", w,
             Q.future_or_null_condition("bdate", as_of)),
        ]),
        _count_conditions(s["erp_loc_a101"], [
            ("check_untrimmed", "erp_loc_a101", "cntry", w, Q.untrimmed_condition("cntry")),
        ]),
        _count_conditions(s["erp_px_cat_g1v2"], [
            ("check_untrimmed", "erp_px_cat_g1v2", "cat", w, Q.untrimmed_condition("cat")),
            ("check_untrimmed", "erp_px_cat_g1v2", "subcat", w, Q.untrimmed_condition("subcat")),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "table_name", "column_name", "severity",
                      F.col("violations").cast("bigint").alias("violations"),
                      (F.col("violations") == 0).alias("passed"))


def customer_country_conflicts(locations: DataFrame) -> DataFrame:
    """Silver location ids that carry more than one distinct country: one row per
    (cid, cntry) of such ids, with the rows of that pair and the id's number of
    distinct countries.  A blank country is the value n/a and counts as one of them.

    Pairs are counted first (partial aggregation), so an id with very many rows
    shrinks to one row per country before any shuffle, and nothing is collected
    into a list.
    """
    pairs = (locations.where(F.col("cid").isNotNull())
             .groupBy("cid", "cntry").agg(F.count(F.lit(1)).alias("rows")))
    per_id = (pairs.groupBy("cid").agg(F.count(F.lit(1)).alias("countries"))
              .where(F.col("countries") > 1))
    return (pairs.join(per_id, "cid", "inner")
            .select("cid", "cntry", F.col("rows").cast("bigint").alias("rows"),
                    F.col("countries").cast("bigint").alias("countries")))


def late_orders(sales: DataFrame, neighbours: int = 5, min_days: int = 30) -> DataFrame:
    """Orders dated well before the orders around them in order-number order.

    An order's date is the earliest valid order date of its lines; orders without
    one are not placed.  Outer spaces of order numbers are ignored.  Orders are numbered by order number (gapless positions
    over range partitions), each order sends its date to the positions of its
    `neighbours` predecessors and successors (a fan-out of 2 * neighbours rows, an
    equi-join on position), and an order is late when its date plus `min_days`
    is before the lower median of its neighbours' dates.  Output per late order:
    sls_ord_num, order_date, neighbour_median, days_early, lines, revenue.
    """
    from strata.operators.keys import with_surrogate_key

    orders = (sales.where(F.col("sls_ord_num").isNotNull())
              .groupBy(F.trim("sls_ord_num").alias("sls_ord_num"))
              .agg(F.min("sls_order_dt").alias("order_date"),
                   F.count(F.lit(1)).alias("lines"),
                   F.sum("sls_sales").alias("revenue"))
              .where(F.col("order_date").isNotNull()))
    placed = with_surrogate_key(orders, ["sls_ord_num"], "position")
    offsets = [j for j in range(-neighbours, neighbours + 1) if j != 0]
    sent = (placed.select("position", F.col("order_date").alias("neighbour_date"),
                          F.explode(F.array(*[F.lit(j) for j in offsets])).alias("offset"))
            .select((F.col("position") + F.col("offset")).alias("position"), "neighbour_date"))
    around = (sent.groupBy("position")
              .agg(F.sort_array(F.collect_list("neighbour_date")).alias("dates"))
              .select("position",
                      F.element_at("dates", (F.floor((F.size("dates") - 1) / 2) + 1).cast("int"))
                      .alias("neighbour_median")))
    compared = placed.join(around, "position", "inner")
    return (compared.where(F.date_add("order_date", min_days) < F.col("neighbour_median"))
            .select("sls_ord_num", "order_date", "neighbour_median",
                    F.datediff("neighbour_median", "order_date").cast("bigint").alias("days_early"),
                    F.col("lines").cast("bigint").alias("lines"), "revenue"))
