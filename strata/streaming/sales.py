"""Continuous silver sales: cleanse sales extract files as they arrive.

The silver sales rules need only the row itself, so the stream is a stateless projection from the
arriving files to an append-only table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata import schemas
from strata.plans import silver
from strata.streaming.segments import append, extract_stream, read_segments


def start_silver_sales(spark: SparkSession, source_dir: str, target_dir: str,
                       checkpoint: str, fmt: str = "csv", quoted: bool = True,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, processing_time: str | None = None,
                       query_name: str | None = None) -> StreamingQuery:
    """Start appending cleansed sales rows from `source_dir` to the table at `target_dir`.

    Restarting with the same `checkpoint` resumes without loss or duplication.
    """
    stream = extract_stream(spark, "crm_sales_details", source_dir, fmt, quoted, max_files_per_trigger)
    return append(silver.sales(stream), target_dir, checkpoint, available_now, processing_time, query_name)


def read_silver_sales(spark: SparkSession, target_dir: str) -> DataFrame:
    """The committed rows of the streamed silver sales table."""
    return read_segments(spark, target_dir, schemas.silver_schema("crm_sales_details", with_audit=False))
