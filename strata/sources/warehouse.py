"""Warehouse storage: layer namespaces, whole-table replacement, tables and views.

Every table is an external parquet table in the session catalog.  A replacement
writes the new contents to a fresh version folder under the warehouse root and only
then points the catalog table at it, so a failed or interrupted write leaves the
previous contents readable, and a rerun never duplicates rows.  Version folders of
earlier runs are left in place.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata import schemas


def new_version_id() -> str:
    """A sortable, unique id for one write: UTC time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class WriteResult:
    """Outcome of one table write, the unit of the load reports."""

    layer: str
    table: str
    status: str  # 'ok', 'failed' or 'skipped'
    rows: int | None = None
    seconds: float = 0.0
    error: str | None = None
    location: str | None = None


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the target's columns by name, in target order, cast to target types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_counted(df: DataFrame, path: str) -> int:
    """Write df as parquet to a new folder and return the number of rows written.

    The count is an observed metric of the write itself, so no second pass runs.
    """
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    (df.observe(observation, F.count(F.lit(1)).alias("rows"))
     .write.mode("errorifexists").parquet(path, compression="zstd"))
    return int(observation.get["rows"])


class Warehouse:
    """The bronze, silver and gold namespaces of one warehouse root folder.

    `root` must be shared storage that every executor can reach (the cluster's
    warehouse location); `namespaces` maps each layer to a catalog namespace.
    """

    def __init__(self, spark: SparkSession, root: str, namespaces: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespaces = dict(namespaces or {layer: layer for layer in schemas.LAYERS})
        self.written: set[str] = set()  # the data folders that this object wrote

    # -- names and locations -------------------------------------------------
    def name(self, layer: str, table: str) -> str:
        return f"{self.namespaces[layer]}.{table}"

    def version_path(self, layer: str, table: str, version: str) -> str:
        return f"{self.root}/{layer}/{table}/v={version}"

    def _refuse_managed(self, layer: str, table: str) -> None:
        name = self.name(layer, table)
        if (self.spark.catalog.tableExists(name)
                and self.spark.catalog.getTable(name).tableType == "MANAGED"):
            raise ValueError(f"{name} is a managed table; refusing to replace it")

    def _drop_entry(self, layer: str, table: str) -> None:
        """Remove a table's catalog entry, never its data.

        Warehouse tables are external, so dropping one leaves its files.  A managed
        table of the same name would lose its files, so it is refused instead.
        """
        self._refuse_managed(layer, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        """Every row and column of a stored table or published view."""
        return self.spark.table(self.name(layer, table))

    # -- layout ------------------------------------------------------------
    def create_namespaces(self) -> None:
        # Namespaces get their own folders, apart from the version folders of the
        # tables, so a managed table created by anyone else never overlaps them.
        for layer, ns in self.namespaces.items():
            loc = sql_string(f"{self.root}/{layer}.db")
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION {loc}")

    def create_table(self, layer: str, table: str, schema: StructType) -> None:
        """Drop and recreate one empty typed table in a fresh version folder."""
        self._refuse_managed(layer, table)
        path = self.version_path(layer, table, new_version_id())
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        self._drop_entry(layer, table)
        self._register(layer, table, schema, path)

    def create_layers(self) -> None:
        """Create the three namespaces and (re)create the twelve typed, empty tables."""
        self.create_namespaces()
        for t in schemas.TABLES:
            self.create_table("bronze", t, schemas.bronze_schema(t))
            self.create_table("silver", t, schemas.silver_schema(t))

    def _register(self, layer: str, table: str, schema: StructType, path: str) -> None:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {self.name(layer, table)} ({cols}) USING parquet "
            f"LOCATION {sql_string(path)}"
        )

    # -- writes ------------------------------------------------------------
    def replace(self, layer: str, table: str, df: DataFrame,
                schema: StructType | None = None) -> WriteResult:
        """Replace a table's whole contents with `df`.

        Columns are matched by name and cast to the target schema (the existing
        table's, else `schema`, else df's own).  The rows go to a new version
        folder; the catalog switches to it only after the write committed.  Raises
        on failure, leaving the previous contents in place.
        """
        started = time.monotonic()
        name = self.name(layer, table)
        self._refuse_managed(layer, table)
        exists = self.spark.catalog.tableExists(name)
        if exists:
            target = self.spark.table(name).schema
        else:
            target = schema if schema is not None else df.schema
        path = self.version_path(layer, table, new_version_id())
        self.written.add(path)
        rows = write_counted(conform(df, target), path)
        if exists:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(path)}")
            self.spark.catalog.refreshTable(name)
        else:
            self.create_namespaces()
            self._register(layer, table, target, path)
        return WriteResult(layer, table, "ok", rows, time.monotonic() - started, None, path)

    def attach(self, layer: str, table: str, path: str) -> None:
        """Register existing parquet data at `path` as a table of `layer`, without copying."""
        self.create_namespaces()
        self._drop_entry(layer, table)
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} USING parquet "
                       f"LOCATION {sql_string(path)}")

    def remove_old_versions(self) -> list[str]:
        """Delete the data folders that no table or gold build in the catalog reads any more.

        Only folders that this object wrote are deleted; those of other processes are returned.
        """
        jvm, spark = self.spark._jvm, self.spark
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(spark._jsc.hadoopConfiguration())

        def plain(path: str) -> str:
            return jvm.org.apache.hadoop.fs.Path(path).toUri().getPath()

        used = set()
        for ns in {*self.namespaces.values(), f"{self.namespaces['gold']}_data"}:
            if not spark.catalog.databaseExists(ns):
                continue
            for table in spark.catalog.listTables(ns):
                if table.isTemporary or table.tableType == "VIEW":
                    continue
                details = spark.sql(f"DESCRIBE FORMATTED {ns}.{table.name}").where("col_name = 'Location'").first()
                used.add(plain(details["data_type"]))
                if ns.endswith("_data"):
                    used |= {f"{plain(details['data_type'])}/{r[0]}" for r in
                             spark.sql(f"SHOW PARTITIONS {ns}.{table.name}").collect()}
        written = {plain(p): p for p in self.written}
        left = []
        for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.root}/*/*/*=*")) or []:
            path = plain(status.getPath().toString())
            if path in used:
                continue
            if path in written:
                fs.delete(status.getPath(), True)
                self.written.discard(written[path])
            else:
                left.append(status.getPath().toString())
        return left

    # -- views ---------------------------------------------------------------
    def publish(self, layer: str, view: str, select_sql: str) -> None:
        """Create or replace a catalog view readable from every session of the catalog."""
        self.create_namespaces()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {select_sql}")
