"""Counts of smaller values, exact at any size, without a window over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import write_once


def smaller_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(name, value, smaller, total) for each distinct value of the given columns, cast to BIGINT.

    smaller: rows with a strictly smaller value in that column; total: rows with any value.  NULLs
    don't count and have no row.

    Rows are first counted per distinct value, so equal values never meet in one task.  The
    distinct values are range-partitioned and written once, which fixes the ranges; each range is
    summed up on its own, and only the totals of the ranges reach the driver.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value")) for c in columns])
    counts = (df.select(F.inline(pairs)).where("value IS NOT NULL")
              .groupBy("name", "value").agg(F.count(F.lit(1)).alias("rows")))
    stored = write_once(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()),
                        "value-counts")

    offsets, totals = [], {c: 0 for c in columns}
    for r in stored.groupBy("name", "part").agg(F.sum("rows").alias("rows")).orderBy("part").collect():
        offsets.append((r["name"], r["part"], totals[r["name"]]))
        totals[r["name"]] += r["rows"]
    rows = [(name, part, before, totals[name]) for name, part, before in offsets]
    ranges = df.sparkSession.createDataFrame(rows, "name string, part int, before bigint, total bigint")
    within = Window.partitionBy("name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = stored.withColumn("inside", F.coalesce(F.sum("rows").over(within), F.lit(0)))
    return smaller.join(F.broadcast(ranges), ["name", "part"]).select(
        "name", "value", (F.col("before") + F.col("inside")).alias("smaller"), "total")
