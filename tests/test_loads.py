"""Round trips through the layer loads: CSV extracts to gold twice give the same
tables; a malformed extract fails only its table, which keeps its old contents."""

import datetime as dt
import os
import uuid
from collections import Counter

import duckdb
import pytest

from strata import schemas
from strata.plans import loads
from strata.sources.warehouse import Warehouse

AT = dt.datetime(2025, 1, 1, 2, 0, 0)
AS_OF = dt.date(2025, 1, 1)


def csv_field(value) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return value.isoformat() if isinstance(value, dt.date) else str(value)


def write_extracts(parquet_dir: str, out_dir: str) -> None:
    """Write each table as a quoted CSV extract (test input built from the parquet rows)."""
    os.makedirs(out_dir, exist_ok=True)
    for table, file_name in schemas.SOURCE_FILES.items():
        cols = schemas.names(schemas.BRONZE_COLUMNS[table])
        rows = duckdb.sql(f"SELECT {', '.join(cols)} FROM '{parquet_dir}/{table}.parquet'").fetchall()
        with open(f"{out_dir}/{file_name}", "w", encoding="utf-8", newline="") as f:
            f.write(",".join(cols) + "\n")
            for r in rows:
                f.write(",".join(csv_field(v) for v in r) + "\n")


def table_rows(wh, layer, table, drop=()):
    df = wh.table(layer, table).drop(*drop)
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def wh(spark, scratch):
    suffix = uuid.uuid4().hex[:8]
    return Warehouse(spark, f"{scratch}/loads-{suffix}",
                     {"bronze": f"lb_{suffix}", "silver": f"ls_{suffix}", "gold": f"lg_{suffix}"})


def test_refresh_twice_gives_identical_tables(spark, wh, scratch, data_dir):
    source = f"{scratch}/extracts-{uuid.uuid4().hex[:8]}"
    write_extracts(f"{data_dir}/odd", source)
    first = loads.refresh(wh, source, AS_OF, AT)
    assert [r.status for r in first] == ["ok"] * 15
    snapshot = {(layer, t): table_rows(wh, layer, t)
                for layer in ("bronze", "silver") for t in schemas.TABLES}
    gold = {rel: table_rows(wh, "gold", rel) for rel in schemas.GOLD_RELATIONS}
    second = loads.refresh(wh, source, AS_OF, AT)
    assert [r.rows for r in second] == [r.rows for r in first]
    for (layer, t), rows in snapshot.items():
        assert table_rows(wh, layer, t) == rows, (layer, t)
    for rel, rows in gold.items():
        assert table_rows(wh, "gold", rel) == rows, rel
    bronze_sales = duckdb.sql(
        f"SELECT count(*) FROM '{data_dir}/odd/crm_sales_details.parquet'").fetchall()[0][0]
    assert sum(table_rows(wh, "bronze", "crm_sales_details").values()) == bronze_sales


def test_malformed_extract_keeps_previous_table(spark, wh, scratch, data_dir):
    source = f"{scratch}/extracts-{uuid.uuid4().hex[:8]}"
    write_extracts(f"{data_dir}/sf0.001", source)
    assert all(r.status == "ok" for r in loads.load_bronze(wh, source))
    before = table_rows(wh, "bronze", "erp_loc_a101")
    with open(f"{source}/LOC_A101.csv", "a", encoding="utf-8") as f:
        f.write('"CS1","US","unexpected third field"\n')
    results = {r.table: r for r in loads.load_bronze(wh, source)}
    assert results["erp_loc_a101"].status == "failed" and results["erp_loc_a101"].error
    assert table_rows(wh, "bronze", "erp_loc_a101") == before
    assert all(r.status == "ok" for t, r in results.items() if t != "erp_loc_a101")
    report = loads.refresh(wh, source, AS_OF, AT)
    status = {(r.layer, r.table): r.status for r in report}
    assert status[("bronze", "erp_loc_a101")] == "failed"
    assert {s for (layer, _), s in status.items() if layer != "bronze"} == {"skipped"}
    rows = loads.load_report(report, spark).collect()
    assert len(rows) == 6 and sum(r["status"] == "failed" for r in rows) == 1


def test_parallel_refresh_matches_sequential(spark, scratch, data_dir):
    source = f"{scratch}/extracts-{uuid.uuid4().hex[:8]}"
    write_extracts(f"{data_dir}/sf0.001", source)
    tables = {}
    for parallelism in (1, 3):
        suffix = uuid.uuid4().hex[:8]
        wh = Warehouse(spark, f"{scratch}/par-{suffix}",
                       {"bronze": f"pb_{suffix}", "silver": f"ps_{suffix}", "gold": f"pg_{suffix}"})
        results = loads.refresh(wh, source, AS_OF, AT, parallelism=parallelism)
        assert [r.status for r in results] == ["ok"] * 15
        tables[parallelism] = {(layer, t): table_rows(wh, layer, t)
                               for layer in ("bronze", "silver") for t in schemas.TABLES}
    assert tables[1] == tables[3]


def test_quality_over_stored_layers_matches_rebuild(spark, wh, scratch, data_dir):
    from strata.plans.quality import quality_report
    from strata.plans.star import build_star, stored_star
    from strata.sources.tables import BronzeFiles

    source = f"{scratch}/extracts-{uuid.uuid4().hex[:8]}"
    write_extracts(f"{data_dir}/odd", source)
    assert all(r.status == "ok" for r in loads.refresh(wh, source, AS_OF, AT))
    stored_bronze = {t: wh.table("bronze", t) for t in schemas.TABLES}
    stored = quality_report(stored_bronze, stored_star(wh), AS_OF)
    bronze = BronzeFiles(spark, f"{data_dir}/odd").all()
    rebuilt = quality_report(bronze, build_star(bronze, AS_OF), AS_OF)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, rebuilt.collect()))


def test_opened_star_stays_with_its_build(spark, wh, scratch, data_dir):
    from strata.plans.star import stored_star
    from strata.sources.tables import BronzeFiles

    loads.load_silver(wh, BronzeFiles(spark, f"{data_dir}/odd").all(), AS_OF, AT)
    first, results = loads.load_gold(wh)
    star = stored_star(wh)
    sales = wh.table("silver", "crm_sales_details")
    silver_tables = {t: wh.table("silver", t) for t in schemas.TABLES}
    second, _ = loads.load_gold(wh, {**silver_tables, "crm_sales_details": sales.where("false")})
    rows = {r.table: r.rows for r in results}
    assert star.fact_sales.count() == rows["fact_sales"] > 0
    assert wh.table("gold", "fact_sales").count() == 0
    dims = rows["dim_customers"], rows["dim_products"]
    assert sorted(map(tuple, loads.gold_build_history(wh).collect())) == [
        (1, first, *dims, rows["fact_sales"], False), (2, second, *dims, 0, True)]


def test_report_keeps_each_relations_own_result(spark, wh, scratch, data_dir, monkeypatch):
    source = f"{scratch}/extracts-{uuid.uuid4().hex[:8]}"
    write_extracts(f"{data_dir}/sf0.001", source)

    def broken(*tables):
        raise ValueError("no room left")

    monkeypatch.setattr(loads.gold, "fact_sales", broken)
    rows = loads.load_report(loads.refresh(wh, source, AS_OF, AT), spark).where("layer = 'gold'").collect()
    got = {r["table_name"]: r for r in rows}
    assert {t: r["status"] for t, r in got.items()} == {"dim_customers": "ok", "dim_products": "ok", "fact_sales": "failed"}
    assert got["dim_customers"]["rows_written"] > 0 and got["fact_sales"]["rows_written"] is None
    assert "no room left" in got["fact_sales"]["error"]
    assert loads.published_build(wh) is None


def test_stored_reports_stay_with_their_build(spark, wh, data_dir, monkeypatch):
    from strata.plans import reports, stored_reports
    from strata.sources.tables import BronzeFiles

    loads.load_silver(wh, BronzeFiles(spark, f"{data_dir}/sf0.001").all(), AS_OF, AT)
    loads.load_gold(wh)
    opened = loads.published_gold(wh)
    silver_tables = {t: wh.table("silver", t) for t in schemas.TABLES}
    loads.load_gold(wh, {**silver_tables, "crm_sales_details": silver_tables["crm_sales_details"].where("false")})
    stored_reports.store_reports(wh, gold=opened)  # the build opened before the second refresh
    totals = {r["report_name"]: r for r in stored_reports.report_totals(wh).collect()}
    total = opened["fact_sales"].agg({"sales_amount": "sum"}).first()[0]
    for name in ("revenue_by_country_category", "monthly_revenue_by_category", "unlinked_sales_value"):
        assert totals[name]["revenue"] == total
    assert totals["top_customers_by_revenue"]["row_count"] == 10

    def broken(*tables):
        raise ValueError("broken")

    monkeypatch.setattr(reports, "unlinked_sales_value", broken)
    results = {r.table: r.status for r in stored_reports.store_reports(wh)}
    assert results.pop("unlinked_sales_value") == "failed" and set(results.values()) == {"ok"}
    again = {r["report_name"]: r["revenue"] for r in stored_reports.report_totals(wh).collect()}
    assert again["unlinked_sales_value"] == total and again["monthly_revenue_by_category"] is None


def test_reconciled_columns_add_up_to_their_tables(spark, wh, data_dir):
    from strata.plans.reconcile import reconcile_layers
    from strata.sources.tables import BronzeFiles

    bronze = BronzeFiles(spark, f"{data_dir}/odd")
    wh.attach("bronze", "crm_sales_details", bronze.path("crm_sales_details"))
    loads.load_silver(wh, bronze.all(), AS_OF, AT)
    loads.load_gold(wh)
    months = reconcile_layers(wh).collect()
    assert len({r["order_month"] for r in months}) == len(months)
    tables = {"raw": (wh.table("bronze", "crm_sales_details"), "sls_sales"),
              "silver": (wh.table("silver", "crm_sales_details"), "sls_sales"),
              "gold": (wh.table("gold", "fact_sales"), "sales_amount")}
    for layer, (df, amount) in tables.items():
        lines, total = df.selectExpr("count(*)", f"sum({amount})").first()
        assert sum(r[f"{layer}_lines"] for r in months) == lines
        assert sum(r[f"{layer}_amount"] or 0 for r in months) == total
    assert all(r["raw_lines"] == r["silver_lines"] <= r["gold_lines"] for r in months)


def test_bad_lines_are_set_aside(wh, scratch):
    from strata.plans.quarantine import load_with_quarantine

    source = f"{scratch}/faulty-{uuid.uuid4().hex[:8]}"
    os.makedirs(source)
    with open(f"{source}/sales.csv", "w", newline="") as f:
        f.write(",".join(schemas.bronze_schema("crm_sales_details").names) + "\n"
                'SO1,"P\r1 ,7,20240101,,20240109,10,1,10\n'
                "SO2,P2,7,20240101,,20240109,10,n/a,10\n"
                "SO3,P3,7,20240101,,20240109,10,1\n"
                "SO4,P,4,7,20240101,,20240109,10,1,10\n"
                "SO5,P5,99999999999999999999,,,,,,\n"
                ",,,,,,,,\n,,,,,,,,\n")
    with open(f"{source}/people.csv", "w", newline="") as f:
        f.write("cid,bdate,gen\nCS1,2024-02-30,F\nCS2,2024-2-3,F\nCS3,2024-02-03,\n")
    for _ in range(2):  # a rerun doubles nothing
        results = load_with_quarantine(wh, source, {"crm_sales_details": "sales.csv", "erp_cust_az12": "people.csv"})
        assert [r.status for r in results] == ["ok"] * 3
    sales = sorted(wh.table("bronze", "crm_sales_details").collect(), key=str)
    assert tuple(sales[0])[:5] == ("SO1", '"P\r1 ', 7, 20240101, None) and len(sales) == 3
    assert [r["cid"] for r in wh.table("bronze", "erp_cust_az12").collect()] == ["CS3"]
    bad = Counter((r["table_name"], r["line"][:3], r["reason"]) for r in wh.table("bronze", "quarantine").collect())
    assert bad == Counter({("crm_sales_details", "SO2", "type"): 1, ("crm_sales_details", "SO3", "fields"): 1,
                           ("crm_sales_details", "SO4", "fields"): 1, ("crm_sales_details", "SO5", "type"): 1,
                           ("erp_cust_az12", "CS1", "type"): 1, ("erp_cust_az12", "CS2", "type"): 1})


def test_customer_reports_share_their_sums(spark, wh, data_dir, monkeypatch):
    from strata.plans import reports, stored_reports
    from strata.sources.tables import BronzeFiles

    loads.load_silver(wh, BronzeFiles(spark, f"{data_dir}/sf0.001").all(), AS_OF, AT)
    loads.load_gold(wh)
    sums, calls = reports.customer_sums, []
    monkeypatch.setattr(reports, "customer_sums", lambda fact: calls.append(fact) or sums(fact))
    assert {r.status for r in stored_reports.store_reports(wh)} == {"ok"}
    assert len(calls) == 1
    gold = loads.published_gold(wh)
    want = reports.customer_sales_summary(gold["fact_sales"], gold["dim_customers"])
    assert table_rows(wh, "gold", "customer_sales_summary") == Counter(tuple(r) for r in want.collect())

    def broken(fact):
        raise ValueError("broken")

    monkeypatch.setattr(reports, "customer_sums", broken)
    failed = {r.table for r in stored_reports.store_reports(wh) if r.status == "failed"}
    assert failed == {"top_customers_by_revenue", "customer_sales_summary"}
