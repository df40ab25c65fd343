"""Per-key history windows: newest record per key, and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__strata_rn"


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
           tiebreak: Sequence[Column] = ()) -> DataFrame:
    """Keep the whole first row per key under `order` then `tiebreak`.

    Other rows never fill the kept row's NULLs.  Written as row_number() = 1 so the
    optimizer adds a per-partition group limit before the shuffle: a key holding a
    large share of the rows is cut to one row per input partition map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order, *tiebreak)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def close_intervals(df: DataFrame, keys: Sequence[str], start: str,
                    tiebreak: Sequence[str] = (), end: str = "end_date") -> DataFrame:
    """Validity end of each version: the day before the next version of the same key
    starts (NULL if that start is NULL), NULL for the last version.

    Versions are ordered by `start`, then the `tiebreak` columns, then all others, each
    ascending with NULL first; NULL keys form one group.

    Among versions that start on one day, all but the last end the day before.  So only
    the distinct days of a key meet in its window, however many rows the key has, and
    repeated rows are counted before any shuffle.
    """
    copies, last, following, copy = "__strata_copies", "__strata_last", "__strata_next", "__strata_copy"
    rest = [*tiebreak, *(c for c in df.columns if c not in (*keys, start, *tiebreak))]
    row = F.struct(*(rest or [start]))
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
    by_key = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first())
    days = (rows.groupBy(*keys, start).agg(F.max(row).alias(last))
            .withColumn(following, F.lead(F.col(start)).over(by_key)))
    days = days.select(last, following, *[F.col(c).alias(f"__strata_day_{c}") for c in (*keys, start)])
    same = [F.col(c).eqNullSafe(F.col(f"__strata_day_{c}")) for c in (*keys, start)]
    joined = rows.join(days, same, "left").withColumn(
        copy, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies))))
    is_last = (F.col(copy) == 1) & row.eqNullSafe(F.col(last))
    return joined.select(*df.columns, F.date_sub(
        F.when(is_last, F.col(following)).otherwise(F.col(start)), 1).alias(end))
