"""The command line runs a job by name and writes its result."""

import uuid

import pytest

from strata.cli import find_job, main


def test_run_job_writes_parquet(spark, scratch, data_dir):
    out = f"{scratch}/cli-{uuid.uuid4().hex[:8]}"
    assert main(["run", "silver_locations", "--bronze", f"{data_dir}/sf0.001", "--output", out],
                spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["cid", "cntry"]
    assert written.count() == spark.read.parquet(f"{data_dir}/sf0.001/erp_loc_a101.parquet").count()


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("warehouse_dir")


def test_refresh_from_extracts(spark, scratch, data_dir):
    from test_loads import write_extracts

    source = f"{scratch}/cli-extracts-{uuid.uuid4().hex[:8]}"
    write_extracts(f"{data_dir}/sf0.001", source)
    root = f"{scratch}/cli-warehouse-{uuid.uuid4().hex[:8]}"
    assert main(["refresh", "--source", source, "--warehouse", root, "--as-of", "2025-01-01"],
                spark=spark) == 0
    assert spark.table("gold.fact_sales").count() >= \
        spark.read.parquet(f"{data_dir}/sf0.001/crm_sales_details.parquet").count()
    assert main(["quality", "--warehouse", root, "--as-of", "2025-01-01"], spark=spark) == 0
