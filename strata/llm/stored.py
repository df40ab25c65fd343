"""Intermediate tables written to the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the session's checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` and return a DataFrame that reads the written rows.

    Cuts the lineage: a lost executor costs a reread of files, not a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
