"""A new sales extract replaces only the orders that differ, and leaves what a full load gives."""

import datetime as dt
import uuid

import pytest
from compare import diff, normalize

from strata import schemas
from strata.plans import changes, loads
from strata.sources.tables import BronzeFiles
from strata.sources.warehouse import Warehouse

SALES = "crm_sales_details"
LINES = schemas.ddl(schemas.BRONZE_COLUMNS[SALES])
AS_OF = dt.date(2025, 1, 1)


def line(order, product="P-1", customer=1, ordered=20240101, amount=10, quantity=1, price=10):
    return (order, product, customer, ordered, 20240105, 20240110, amount, quantity, price)


def new_warehouse(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, f"{scratch}/changes-{tag}", {x: f"{x}_{tag}" for x in schemas.LAYERS})


def load_all(wh, tables):
    for table, df in tables.items():
        wh.replace("bronze", table, df)
    loads.load_silver(wh, as_of=AS_OF)
    loads.load_gold(wh)


def stored(wh):
    """Rows of silver sales and of the published fact, without the load time."""
    return [normalize(tuple(r) for r in df.collect()) for df in (
        wh.table("silver", SALES).drop(schemas.AUDIT_COLUMN), wh.table("gold", "fact_sales"))]


def test_changes_of_orders(spark):
    old = [line("A"), line("A"), line(" A "), line("B"), line("C"), line(None), line("E", amount=None), line("")]
    new = [line("A"), line(" A "), line(" A "), line("B"), line("D", amount=5), line(None), line(None, quantity=None), line("")]
    got = changes.order_changes(spark.createDataFrame(old, LINES), spark.createDataFrame(new, LINES)).collect()
    assert {tuple(r) for r in got} == {
        ("A", "changed", 3, 3, 30, 30), ("C", "removed", 1, 0, 10, None), ("D", "added", 0, 1, None, 10),
        ("E", "removed", 1, 0, 10, None), (None, "changed", 1, 2, 10, 20)}


@pytest.fixture()
def tables(spark, data_dir):
    return BronzeFiles(spark, f"{data_dir}/odd").all()


def test_result_equals_full_load(spark, scratch, tables):
    wh, full = new_warehouse(spark, scratch), new_warehouse(spark, scratch)
    sales = tables[SALES]
    load_all(wh, {**tables, SALES: sales.where("sls_order_dt IS NULL OR sls_order_dt < 20240101")})
    new = sales.where("sls_quantity IS NOT NULL")
    assert changes.apply_sales_extract(wh, new).count() > 0
    load_all(full, {**tables, SALES: new})
    for got, want in zip(stored(wh), stored(full), strict=True):
        assert got == want, diff(got.elements(), want.elements())
    build = loads.published_build(wh)
    assert changes.apply_sales_extract(wh, new).count() == 0
    assert loads.published_build(wh) == build


@pytest.mark.parametrize("step", ["store_relation", "publish_gold"])
def test_later_extract_after_a_stop(spark, scratch, data_dir, monkeypatch, step):
    tables = BronzeFiles(spark, f"{data_dir}/sf0.001").all()
    first, second, third = ([line("A"), line("B"), line(None)], [line("A", amount=7), line("C")],
                            [line("A"), line("B"), line("D"), line(None)])
    first, second, third = (spark.createDataFrame(x, LINES) for x in (first, second, third))
    wh, full = new_warehouse(spark, scratch), new_warehouse(spark, scratch)
    load_all(wh, {**tables, SALES: first})
    with monkeypatch.context() as m:
        def stop(*args, **kwargs):
            raise KeyboardInterrupt
        m.setattr(loads, step, stop)
        with pytest.raises(KeyboardInterrupt):
            changes.apply_sales_extract(wh, second)
    assert [r["order_number"] for r in changes.apply_sales_extract(wh, third).collect()] == ["D"]
    load_all(full, {**tables, SALES: third})
    assert stored(wh) == stored(full)
