"""Groups of rows that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import release, write_once


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, smallest): the smallest id that each id of `links` (a, b) reaches, where it isn't itself.

    In each round every id passes the smallest id it knows on to its neighbours, and neighbours
    are replaced by what they know; rounds are written to the checkpoint folder and go on until
    one changes nothing.  Each is an aggregation and equi-joins, so no group meets in one task.
    """
    known = write_once(links.where("a <> b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("smallest")).distinct(), "links")
    before = None
    while True:
        state = known.agg(F.count("*"), F.sum(F.xxhash64("id", "smallest").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return known
        before = state
        both = known.union(known.select("smallest", "id")).toDF("id", "other")
        lowest = both.groupBy("id").agg(F.min("other").alias("low"))
        # Larger neighbours go to the smallest id around; then each keeps its smallest parent.
        larger = both.join(lowest, "id").where("other > id").select(
            F.col("other").alias("id"), F.least("id", "low").alias("parent")).distinct()
        parents = larger.groupBy("id").agg(F.min("parent").alias("smallest"))
        others = larger.join(parents, "id").where("parent <> smallest").select(
            F.col("parent").alias("id"), "smallest")
        following = write_once(parents.union(others).distinct(), "links")
        release(known)
        known = following
