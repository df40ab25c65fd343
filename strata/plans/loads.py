"""Layer loads: CSV extracts -> bronze -> silver -> gold, with per-table reports.

* Bronze and silver tables are replaced whole through `Warehouse.replace`: new
  rows go to a new version folder and the catalog switches only after the write
  committed, so a failure leaves the previous contents readable.
* Gold is stored per build: each refresh writes the two dimensions and the fact
  into a `build_id=<id>` partition of three partitioned tables.  The published
  views read only the build named by one pointer view, so replacing that pointer
  switches all three relations at once; readers never combine a fact and
  dimensions of different builds.
"""

from __future__ import annotations

import threading
import time
import traceback
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.erasure import without_erased
from strata.operators.rows import with_load_time
from strata.plans import gold, silver
from strata.session import release
from strata.sources.csv import read_csv
from strata.sources.warehouse import (
    Warehouse,
    WriteResult,
    conform,
    new_version_id,
    sql_string,
    write_counted,
)

POINTER_VIEW = "current_build"
ERASURES = "erased_customers"  # a bronze table, if customers were ever erased
BUILD_COLUMN = "build_id"


def run_time() -> datetime:
    """The load time of a run: UTC now, without zone, captured once per run."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _error_text(exc: BaseException) -> str:
    lines = traceback.format_exception_only(type(exc), exc)
    return (lines[-1] if lines else repr(exc)).strip() or type(exc).__name__


def _attempt(layer: str, table: str, write: Callable[[], WriteResult]) -> WriteResult:
    started = time.monotonic()
    try:
        return write()
    except Exception as exc:  # a failed table is reported, the caller decides
        return WriteResult(layer, table, "failed", None, time.monotonic() - started,
                           _error_text(exc))


def run_tables(layer: str, writes: Sequence[tuple[str, Callable[[], WriteResult]]],
                parallelism: int = 1, stop_on_failure: bool = False) -> list[WriteResult]:
    """Write tables one after another, or up to `parallelism` at a time.

    Spark runs jobs submitted from several threads concurrently, so small tables
    need not wait for the large one.  With `stop_on_failure`, no table starts after
    one has failed (in parallel, tables already started still finish); tables not
    started are left out of the results.
    """
    failed = threading.Event()

    def run(table: str, write: Callable[[], WriteResult]) -> WriteResult | None:
        if stop_on_failure and failed.is_set():
            return None
        result = _attempt(layer, table, write)
        if result.status == "failed":
            failed.set()
        return result

    if parallelism <= 1:
        results = [run(table, write) for table, write in writes]
    else:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            futures = [pool.submit(run, table, write) for table, write in writes]
            results = [f.result() for f in futures]
    return [r for r in results if r is not None]


def erasure_list(wh: Warehouse) -> DataFrame | None:
    """The customers that loads leave out, or None if none were ever erased."""
    return wh.table("bronze", ERASURES) if wh.exists("bronze", ERASURES) else None


# -- bronze --------------------------------------------------------------------------

def load_bronze(wh: Warehouse, source_dir: str,
                manifest: Mapping[str, str] = schemas.SOURCE_FILES,
                quoted: bool = True, multiline: Collection[str] = schemas.MULTILINE_TABLES,
                parallelism: int = 1) -> list[WriteResult]:
    """Replace each bronze table from its CSV file named in `manifest`.

    Files are read with the table's fixed schema, header skipped, fields by
    position.  A file that does not parse fails only its own table, which keeps
    its previous contents.  Up to `parallelism` tables load at a time.  Quoted values may hold
    line feeds in the files of the `multiline` tables, each of which one task reads.
    """
    spark = wh.spark
    erased = erasure_list(wh)
    writes = []
    for table, file_name in manifest.items():
        path = f"{source_dir.rstrip('/')}/{file_name}"
        schema = schemas.bronze_schema(table)

        def write(table=table, path=path, schema=schema):
            df = read_csv(spark, path, schema, quoted=quoted, multiline=table in multiline)
            if erased is not None:
                df = without_erased(df, table, erased)
            return wh.replace("bronze", table, df, schema)

        writes.append((table, write))
    return run_tables("bronze", writes, parallelism)


def bronze_report(results: list[WriteResult], spark: SparkSession,
                  manifest: Mapping[str, str] = schemas.SOURCE_FILES) -> DataFrame:
    rows = [(r.table, manifest[r.table], r.rows, r.status) for r in results]
    return spark.createDataFrame(
        rows, "table_name string, file_name string, rows_loaded bigint, status string")


# -- silver --------------------------------------------------------------------------

SILVER_TRANSFORMS: dict[str, Callable[..., DataFrame]] = {
    "crm_cust_info": lambda raw, as_of: silver.customers(raw),
    "crm_prd_info": lambda raw, as_of: silver.products(raw),
    "crm_sales_details": lambda raw, as_of: silver.sales(raw),
    "erp_cust_az12": lambda raw, as_of: silver.demographics(raw, as_of),
    "erp_loc_a101": lambda raw, as_of: silver.locations(raw),
    "erp_px_cat_g1v2": lambda raw, as_of: silver.categories(raw),
}


def load_silver(wh: Warehouse, bronze: Mapping[str, DataFrame] | None = None,
                as_of: date | None = None, at: datetime | None = None,
                on_error: str = "raise", parallelism: int = 1,
                tables: Sequence[str] = schemas.TABLES, bronze_is_erased: bool = False) -> list[WriteResult]:
    """Replace the silver `tables` (by default all six) from bronze, stamping one load time `at`.

    `bronze` defaults to the warehouse's bronze tables.  With on_error='raise' the
    first failure stops the load (after being recorded) and raises; with
    'continue' the other tables still load.  A failed table keeps its previous
    contents.  Up to `parallelism` tables load at a time; in parallel, 'raise'
    raises once the tables already started have finished.  `bronze_is_erased` says that the
    erasure list has just been applied to bronze, which need not be done again.
    """
    if on_error not in ("raise", "continue"):
        raise ValueError(f"on_error must be 'raise' or 'continue', not {on_error!r}")
    at = at or run_time()
    as_of = as_of or wh.spark.sql("SELECT current_date()").first()[0]
    erased = None if bronze_is_erased else erasure_list(wh)
    writes = []
    for table in tables:
        def write(table=table, transform=SILVER_TRANSFORMS[table]):
            raw = bronze[table] if bronze is not None else wh.table("bronze", table)
            if erased is not None:
                raw = without_erased(raw, table, erased)
            df = with_load_time(transform(raw, as_of), at)
            return wh.replace("silver", table, df, schemas.silver_schema(table))

        writes.append((table, write))
    results = run_tables("silver", writes, parallelism, stop_on_failure=on_error == "raise")
    failed = [r for r in results if r.status == "failed"]
    if failed and on_error == "raise":
        raise RuntimeError(f"silver load of {failed[0].table} failed: {failed[0].error}")
    return results


def silver_report(results: list[WriteResult], spark: SparkSession) -> DataFrame:
    rows = [(r.table, r.rows, r.status) for r in results]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, status string")


# -- gold ----------------------------------------------------------------------------

def _gold_data(wh: Warehouse) -> str:
    return f"{wh.namespaces['gold']}_data"


def gold_build_path(wh: Warehouse, relation: str, build_id: str) -> str:
    return f"{wh.root}/gold/{relation}/{BUILD_COLUMN}={build_id}"


def _ensure_gold_tables(wh: Warehouse) -> None:
    spark = wh.spark
    data_ns = _gold_data(wh)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {data_ns} "
              f"LOCATION {sql_string(wh.root + '/' + data_ns + '.db')}")
    wh.create_namespaces()
    for rel, cols in schemas.GOLD_COLUMNS.items():
        name = f"{data_ns}.{rel}"
        if spark.catalog.tableExists(name):
            continue
        ddl = ", ".join(f"`{c}` {t}" for c, t in cols) + f", `{BUILD_COLUMN}` string"
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({BUILD_COLUMN}) "
                  f"LOCATION {sql_string(wh.root + '/gold/' + rel)}")


class GoldBuildError(RuntimeError):
    """A gold build of which a relation failed; `results` has what became of each one."""

    def __init__(self, results: list[WriteResult]):
        self.results = results
        failed = next(r for r in results if r.status == "failed")
        super().__init__(f"gold build of {failed.table} failed: {failed.error}")


def store_relation(wh: Warehouse, build_id: str, relation: str, build: Callable[[], DataFrame]) -> WriteResult:
    """Write one relation of a gold build, which the catalog doesn't know yet."""
    started = time.monotonic()

    def write() -> WriteResult:
        path = gold_build_path(wh, relation, build_id)
        wh.written.add(path)
        built = build()
        rows = write_counted(conform(built, schemas.gold_schema(relation)), path)
        release(built)  # the numbered copy of a dimension
        return WriteResult("gold", relation, "ok", rows, time.monotonic() - started, None, path)

    return _attempt("gold", relation, write)


def add_build(wh: Warehouse, build_id: str, results: list[WriteResult]) -> None:
    """Make a stored build known to the catalog, or raise a GoldBuildError if a relation failed."""
    if any(r.status == "failed" for r in results):
        raise GoldBuildError(results)
    for r in results:
        # A build becomes visible to the catalog only after its write committed.
        wh.spark.sql(f"ALTER TABLE {_gold_data(wh)}.{r.table} ADD IF NOT EXISTS PARTITION "
                     f"({BUILD_COLUMN} = {sql_string(build_id)}) LOCATION {sql_string(r.location)}")
        wh.spark.catalog.refreshTable(f"{_gold_data(wh)}.{r.table}")


def build_gold(wh: Warehouse, silver_tables: Mapping[str, DataFrame] | None = None,
               build_id: str | None = None) -> tuple[str, list[WriteResult]]:
    """Write one consistent gold build (dimensions first, then the fact keyed by the
    stored dimensions) without publishing it.  Returns the build id and results.

    The dimensions are independent and built side by side.  If a relation fails, the build
    stays out of the catalog and a GoldBuildError tells the result of each relation.
    """
    spark = wh.spark
    build_id = build_id or new_version_id()
    s = {t: (silver_tables[t] if silver_tables is not None else wh.table("silver", t))
         for t in schemas.TABLES}
    _ensure_gold_tables(wh)

    def store(relation: str, build: Callable[[], DataFrame]) -> WriteResult:
        return store_relation(wh, build_id, relation, build)

    def stored(relation: str) -> DataFrame:
        return spark.read.schema(schemas.gold_schema(relation)).parquet(
            gold_build_path(wh, relation, build_id))

    dimensions = {
        "dim_customers": lambda: gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": lambda: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
    }
    with ThreadPoolExecutor(max_workers=2) as pool:
        results = list(pool.map(store, dimensions, dimensions.values()))
    if all(r.status == "ok" for r in results):
        results.append(store("fact_sales", lambda: gold.fact_sales(
            s["crm_sales_details"], stored("dim_products"), stored("dim_customers"))))
    else:
        results.append(WriteResult("gold", "fact_sales", "skipped"))
    add_build(wh, build_id, results)
    return build_id, results


def publish_gold(wh: Warehouse, build_id: str) -> None:
    """Point the published gold views at `build_id`.

    The three views read their build from one pointer view, and their own text
    never changes, so moving the pointer is the single catalog operation that
    switches all of them; a query resolves the pointer once.
    """
    data_ns = _gold_data(wh)
    wh.publish("gold", POINTER_VIEW, f"SELECT {sql_string(build_id)} AS {BUILD_COLUMN}")
    pointer = wh.name("gold", POINTER_VIEW)
    for rel, cols in schemas.GOLD_COLUMNS.items():
        names = ", ".join(f"`{c}`" for c, _ in cols)
        wh.publish("gold", rel, f"SELECT {names} FROM {data_ns}.{rel} WHERE {BUILD_COLUMN} = "
                                f"(SELECT {BUILD_COLUMN} FROM {pointer})")


def load_gold(wh: Warehouse, silver_tables: Mapping[str, DataFrame] | None = None
              ) -> tuple[str, list[WriteResult]]:
    """Build gold from silver, store it, and switch the published views to it."""
    build_id, results = build_gold(wh, silver_tables)
    publish_gold(wh, build_id)
    return build_id, results


def published_build(wh: Warehouse) -> str | None:
    """The build id the published gold views currently read."""
    name = wh.name("gold", POINTER_VIEW)
    if not wh.spark.catalog.tableExists(name):
        return None
    return wh.spark.table(name).first()[0]


def published_gold(wh: Warehouse) -> dict[str, DataFrame]:
    """The three gold relations of the build that is published now.

    The build is looked up once, so the relations stay together when a later build is
    published before they are read.
    """
    build_id = published_build(wh)
    if build_id is None:
        raise ValueError("no gold build is published")
    return stored_gold(wh, build_id)


def stored_gold(wh: Warehouse, build_id: str) -> dict[str, DataFrame]:
    """The three gold relations of a stored build, published or not."""
    return {rel: wh.spark.table(f"{_gold_data(wh)}.{rel}").where(F.col(BUILD_COLUMN) == build_id).drop(BUILD_COLUMN)
            for rel in schemas.GOLD_RELATIONS}


def drop_other_builds(wh: Warehouse, build_id: str) -> None:
    """Drop every stored gold build but one from the catalog."""
    for rel in schemas.GOLD_RELATIONS:
        table = f"{_gold_data(wh)}.{rel}"
        for r in wh.spark.sql(f"SHOW PARTITIONS {table}").collect():
            other = r[0].split("=", 1)[1]
            if other != build_id:
                wh.spark.sql(f"ALTER TABLE {table} DROP PARTITION ({BUILD_COLUMN} = {sql_string(other)})")
        wh.spark.catalog.refreshTable(table)


def gold_build_history(wh: Warehouse) -> DataFrame:
    """One row per stored gold build, oldest first by build_number: its id, the rows of each
    relation, and whether the published views read it."""
    counts = {"customer_rows": "dim_customers", "product_rows": "dim_products", "sales_rows": "fact_sales"}
    history = wh.spark.sql(f"SHOW PARTITIONS {_gold_data(wh)}.fact_sales").select(
        F.substring_index("partition", "=", -1).alias(BUILD_COLUMN))
    # Build ids start with the time of the build; there is one row for each build.
    history = history.select(F.row_number().over(Window.orderBy(BUILD_COLUMN)).cast("bigint").alias("build_number"),
                             BUILD_COLUMN)
    for column, rel in counts.items():
        rows = wh.spark.table(f"{_gold_data(wh)}.{rel}").groupBy(BUILD_COLUMN).agg(F.count("*").alias(column))
        history = history.join(rows, BUILD_COLUMN, "left")
    return history.select("build_number", BUILD_COLUMN, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                          F.col(BUILD_COLUMN).eqNullSafe(F.lit(published_build(wh))).alias("published"))


def gold_report(results: list[WriteResult], spark: SparkSession, namespace: str = "gold") -> DataFrame:
    rows = [(f"{namespace}.{r.table}", r.rows) for r in results]
    return spark.createDataFrame(rows, "view_name string, rows bigint")


# -- refresh -------------------------------------------------------------------------

def refresh(wh: Warehouse, source_dir: str, as_of: date | None = None,
            at: datetime | None = None,
            manifest: Mapping[str, str] = schemas.SOURCE_FILES,
            parallelism: int = 1) -> list[WriteResult]:
    """Files -> bronze -> silver -> gold, each layer only after every table of the
    previous layer succeeded.  After a failure the later layers are reported
    'skipped' and keep their previous contents.  Every layer is rebuilt from the
    files, so a rerun after a stop or a success gives the same tables.
    """
    at = at or run_time()
    results = load_bronze(wh, source_dir, manifest, parallelism=parallelism)
    ok = all(r.status == "ok" for r in results)
    if ok:
        silver_results = load_silver(wh, None, as_of, at, on_error="continue",
                                     parallelism=parallelism)
        results += silver_results
        ok = all(r.status == "ok" for r in silver_results)
    else:
        results += [WriteResult("silver", t, "skipped") for t in schemas.TABLES]
    if ok:
        started = time.monotonic()
        try:
            _, gold_results = load_gold(wh)
            results += gold_results
        except GoldBuildError as exc:
            results += exc.results
        except Exception as exc:
            results += [WriteResult("gold", rel, "failed", None, time.monotonic() - started,
                                    _error_text(exc)) for rel in schemas.GOLD_RELATIONS]
    else:
        results += [WriteResult("gold", rel, "skipped") for rel in schemas.GOLD_RELATIONS]
    return results


def refresh_report(results: list[WriteResult], spark: SparkSession) -> DataFrame:
    rows = [(r.layer, r.table, r.rows, r.status) for r in results]
    return spark.createDataFrame(
        rows, "layer string, table_name string, rows_written bigint, status string")


def load_report(results: list[WriteResult], spark: SparkSession) -> DataFrame:
    """Per-table run report: status, rows written, seconds and error text."""
    rows = [(r.layer, r.table, r.status, r.rows if r.status == "ok" else None,
             float(max(r.seconds, 0.0)), r.error if r.status != "ok" else None)
            for r in results if r.status != "skipped"]
    return spark.createDataFrame(
        rows, "layer string, table_name string, status string, rows_written bigint, "
              "seconds double, error string")
