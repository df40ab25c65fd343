"""Reading bronze tables stored as parquet files, one `<table>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas


def read_table_files(spark: SparkSession, path: str, columns: schemas.Columns) -> DataFrame:
    """Read a parquet table and project it onto a fixed column list by name.

    Columns are selected and cast explicitly, so only the listed columns are scanned
    (column pruning reaches the parquet reader) and the result has the declared types.
    """
    df = spark.read.parquet(path)
    return df.select([F.col(name).cast(typ).alias(name) for name, typ in columns])


class BronzeFiles:
    """The six bronze tables of one source folder, read lazily with their fixed schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return read_table_files(self.spark, self.path(table), schemas.BRONZE_COLUMNS[table])

    def all(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in schemas.TABLES}
