"""Narrow row operators: no shuffle, no state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of `keys` is NULL; all other rows stay unchanged."""
    return df.dropna(how="any", subset=list(keys))


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Keep open versions: rows whose validity end is NULL."""
    return df.where(F.col(end).isNull())


def project(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Select source columns under new names (new name -> source column), in mapping order."""
    return df.select([F.col(src).alias(new) for new, src in names.items()])


def with_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose `column` starts with `prefix`, exactly and case-sensitively; NULL never matches."""
    return df.where(F.col(column).startswith(prefix))


def with_load_time(df: DataFrame, at=None, column: str = "dwh_create_date") -> DataFrame:
    """Append the audit column: `at` (one value for the whole run) or the local time now."""
    value = F.localtimestamp() if at is None else F.lit(at).cast("timestamp_ntz")
    return df.withColumn(column, value)
