"""Bronze loads that set malformed lines aside instead of failing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from strata import schemas
from strata.operators.erasure import without_erased
from strata.plans import loads
from strata.sources.warehouse import Warehouse, WriteResult

QUARANTINE = "quarantine"  # a bronze table


def judged_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """(line, fields, reason) for every line of an unquoted extract but its headers.

    reason: 'fields' if the number of fields is wrong, else 'type' if an integer or date field is
    neither empty nor valid, else NULL.  Lines end at LF only, so a CR is data.
    """
    lines = spark.read.option("lineSep", "\n").text(path).where(F.col("value") != ",".join(schema.names))

    def invalid(i: int, kind) -> Column:
        field = F.get("fields", F.lit(i))
        form = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$" if isinstance(kind, DateType) else "^[+-]?[0-9]+$"
        return (field != "") & (~field.rlike(form) | field.try_cast(kind).isNull())

    typed = [invalid(i, f.dataType) for i, f in enumerate(schema.fields) if not isinstance(f.dataType, StringType)]
    wrong_type = reduce(Column.__or__, typed, F.lit(False))
    # Exploding one array of fields keeps the optimizer from splitting the line anew for every use of a field.
    fields = F.explode(F.array(F.split("value", ",", -1)))
    return lines.select(F.col("value").alias("line"), fields.alias("fields")).withColumn(
        "reason", F.when(F.size("fields") != len(schema), "fields").when(wrong_type, "type"))


def load_with_quarantine(wh: Warehouse, source_dir: str, manifest: Mapping[str, str] = schemas.SOURCE_FILES,
                         parallelism: int = 1) -> list[WriteResult]:
    """Replace the bronze tables with the good lines of their extracts, and the quarantine table
    (table_name, line, reason) with the bad ones.  Empty fields are NULL.
    """
    erased = loads.erasure_list(wh)
    writes, bad = [], []
    for table, file_name in manifest.items():
        schema = schemas.bronze_schema(table)
        lines = judged_lines(wh.spark, f"{source_dir.rstrip('/')}/{file_name}", schema)
        good = lines.where("reason IS NULL").select([
            F.nullif(F.get("fields", F.lit(i)), F.lit("")).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
        if erased is not None:
            good = without_erased(good, table, erased)
        writes.append((table, lambda table=table, good=good, schema=schema: wh.replace("bronze", table, good, schema)))
        bad.append(lines.where("reason IS NOT NULL").select(F.lit(table).alias("table_name"), "line", "reason"))
    writes.append((QUARANTINE, lambda: wh.replace("bronze", QUARANTINE, reduce(DataFrame.union, bad))))
    return loads.run_tables("bronze", writes, parallelism)
