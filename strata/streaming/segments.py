"""Append-only tables that streams write: each micro-batch adds its own files and nothing else.

The source records which files each micro-batch read, and the sink commits a batch's files in its
own log under the table's folder.  A stopped query resumes from its checkpoint, so every input row
is stored exactly once, and readers see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata import schemas
from strata.sources.csv import csv_options


def extract_stream(spark: SparkSession, table: str, source_dir: str, fmt: str = "csv", quoted: bool = True,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze rows of `table` from files arriving in `source_dir`, with the fixed schema."""
    reader = spark.readStream.schema(schemas.bronze_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.options(**csv_options(quoted)).csv(source_dir)
    return reader.format(fmt).load(source_dir)


def append(stream: DataFrame, target_dir: str, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start appending the stream's rows to the table at `target_dir`.

    available_now=True takes every file present and stops (a scheduled incremental run); otherwise
    the query keeps running with `processing_time` triggers.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target_dir).option("compression", "zstd"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_segments(spark: SparkSession, target_dir: str, schema: StructType) -> DataFrame:
    """The committed rows of a table that a stream has written."""
    return spark.read.schema(schema).parquet(target_dir)
