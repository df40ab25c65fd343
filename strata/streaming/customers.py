"""Incremental customers: append arriving CRM records, pick the newest per customer on read.

A batch writes only its own records, however they are spread over the customers.  The silver rule
(latest creation date, then a fixed tie-break) is a total order over whole records, so the result
depends neither on the order of batches nor on repeated records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata import schemas
from strata.plans import silver
from strata.streaming.segments import append, extract_stream, read_segments


def start_customer_records(spark: SparkSession, source_dir: str, target_dir: str,
                           checkpoint: str, fmt: str = "csv", quoted: bool = True,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, processing_time: str | None = None,
                           query_name: str | None = None) -> StreamingQuery:
    """Start appending raw customer records with an id to the table at `target_dir`."""
    stream = extract_stream(spark, "crm_cust_info", source_dir, fmt, quoted, max_files_per_trigger)
    return append(stream.where("cst_id IS NOT NULL"), target_dir, checkpoint, available_now, processing_time,
                  query_name)


def read_silver_customers(spark: SparkSession, target_dir: str) -> DataFrame:
    """The silver customer table: the newest committed record per customer, cleansed."""
    return silver.customers(read_segments(spark, target_dir, schemas.bronze_schema("crm_cust_info")))
