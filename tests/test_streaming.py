"""Streaming jobs: resume after a stop without loss or duplication, and merge
results independent of batch order."""

import datetime as dt
import glob
import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from strata import schemas
from strata.plans import gold, loads, silver
from strata.plans.star import build_star
from strata.sources.tables import BronzeFiles
from strata.sources.warehouse import Warehouse
from strata.streaming.customers import read_silver_customers, start_customer_records
from strata.streaming.refresh import LOADED_TABLES, StreamedSilver
from strata.streaming.sales import read_silver_sales, start_silver_sales


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_sales_stream_resumes_exactly_once(spark, scratch, data_dir):
    base = f"{scratch}/stream-{uuid.uuid4().hex[:8]}"
    raw = BronzeFiles(spark, f"{data_dir}/odd").table("crm_sales_details")
    half = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(2))
    raw.where(half == 0).repartition(3).write.parquet(f"{base}/in/a")
    start_silver_sales(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck", fmt="parquet",
                       max_files_per_trigger=1).awaitTermination()
    # Restart without new files: nothing is written twice.
    start_silver_sales(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck", fmt="parquet").awaitTermination()
    raw.where(half == 1).repartition(2).write.parquet(f"{base}/in/b")
    start_silver_sales(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck", fmt="parquet",
                       max_files_per_trigger=1).awaitTermination()
    assert rows(read_silver_sales(spark, f"{base}/out")) == rows(silver.sales(raw))


def test_newest_customer_records_do_not_depend_on_order(spark, scratch, data_dir):
    raw = BronzeFiles(spark, f"{data_dir}/odd").table("crm_cust_info")
    part = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(3))
    expected = rows(silver.customers(raw))
    for order in ([0, 1, 2], [2, 0, 1, 2]):  # the last batch is sent twice
        base = f"{scratch}/customers-{uuid.uuid4().hex[:8]}"
        for n, i in enumerate(order):
            raw.where(part == i).write.parquet(f"{base}/in/{n}")
            start_customer_records(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck", fmt="parquet",
                                   max_files_per_trigger=1).awaitTermination()
        assert rows(read_silver_customers(spark, f"{base}/out")) == expected


def test_a_batch_writes_only_its_own_records(spark, scratch):
    base = f"{scratch}/customers-{uuid.uuid4().hex[:8]}"
    schema = schemas.bronze_schema("crm_cust_info")

    def arrive(name, records):
        spark.createDataFrame(records, schema).coalesce(1).write.parquet(f"{base}/in/{name}")
        start_customer_records(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck", fmt="parquet").awaitTermination()
        return {f: os.path.getmtime(f) for f in glob.glob(f"{base}/out/*.parquet")}

    day = dt.date(2024, 5, 1)
    first = arrive("a", [(i, f"CS{i}", "Ann", "Lee", "S", "F", day) for i in range(100)])
    second = arrive("b", [(7, "CS7", " Anna ", "Lee", "M", "F", day + dt.timedelta(1)), (None, "CS8", "Bo", None, None, None, day)])
    assert {f: t for f, t in second.items() if f in first} == first
    assert spark.read.parquet(*(set(second) - set(first))).count() == 1
    row = read_silver_customers(spark, f"{base}/out").where("cst_id = 7").first()
    assert (row["cst_firstname"], row["cst_marital_status"]) == ("Anna", "Married")


def test_streamed_tables_reach_published_gold(spark, scratch, data_dir):
    suffix = uuid.uuid4().hex[:8]
    wh = Warehouse(spark, f"{scratch}/streamed-{suffix}", {layer: f"{layer}_{suffix}" for layer in schemas.LAYERS})
    bronze = BronzeFiles(spark, f"{data_dir}/sf0.001").all()
    loads.load_silver(wh, bronze, tables=LOADED_TABLES)
    source = f"{scratch}/source-{suffix}"
    bronze["crm_sales_details"].repartition(2).write.parquet(f"{source}/sales/a")
    bronze["crm_cust_info"].where("cst_id % 2 = 0").write.parquet(f"{source}/customers/a")

    def run():
        streams = StreamedSilver(wh)
        for query in (streams.start_sales(f"{source}/sales/*", fmt="parquet"),
                      streams.start_customers(f"{source}/customers/*", fmt="parquet")):
            query.awaitTermination()
        streams.refresh_gold()
        g = loads.published_gold(wh)
        return g["fact_sales"].count(), g["fact_sales"].where("customer_key IS NULL").count()

    lines, unlinked = run()
    assert glob.glob(f"{wh.root}/streamed/sales/*.zstd.parquet")
    bronze["crm_cust_info"].where("cst_id % 2 = 1").write.parquet(f"{source}/customers/b")
    later_lines, later_unlinked = run()  # customers who arrive after their sales are linked now
    assert later_unlinked < unlinked and later_lines >= lines
    star = build_star(bronze)
    want = gold.with_natural_keys(star.fact_sales, star.dim_products, star.dim_customers)
    g = loads.published_gold(wh)
    assert rows(gold.with_natural_keys(g["fact_sales"], g["dim_products"], g["dim_customers"])) == rows(want)
