"""Equi-joins of the star schema and the membership tests of the checks.

NULL keys never match.  Duplicate keys on a lookup side multiply rows; that is kept
(and reported by the fan-out check).  No join is hinted but those with `hashed`: adaptive
execution broadcasts a side only when its materialized size is under the broadcast threshold,
keeps sort-merge joins otherwise, and splits skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import write_once


def hashed(lookup: DataFrame) -> DataFrame:
    """Have a join hash its share of `lookup` in each task instead of sorting both sides.

    For narrow lookups of distinct keys that many wide rows are joined to: those rows then pass
    through a task one by one, where a sort would hold them all or spill them.  Don't use it for
    keys that may repeat, as all rows of one key must fit into memory.  A lookup that Spark
    expects to be small enough is still broadcast, which spares the other side its shuffle.
    """
    spark = lookup.sparkSession
    size = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    small = size <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return lookup if small else lookup.hint("shuffle_hash")


def enrich(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
           columns: Sequence[str], how: str = "left") -> DataFrame:
    """Join `lookup` on df[left_key] = lookup[right_key] and append `columns` of it.

    Each matching lookup row gives a row; with how='left' an unmatched df row
    appears once with NULL lookup columns.
    """
    right = lookup.select(F.col(right_key).alias("__strata_rk"), *[F.col(c) for c in columns])
    joined = df.join(right, df[left_key] == right["__strata_rk"], how)
    return joined.select(*[df[c] for c in df.columns], *[right[c] for c in columns])


def lookup_key(fact: DataFrame, dim: DataFrame, natural: str, dim_natural: str,
               key: str) -> DataFrame:
    """Append the dimension's surrogate `key` for fact[natural] = dim[dim_natural].

    Unmatched fact rows keep a NULL key; a natural key present twice in the
    dimension repeats the fact row.
    """
    return enrich(fact, dim, natural, dim_natural, [key], "left")


def matching(df: DataFrame, ref: DataFrame, key: Column | str, ref_key: str) -> DataFrame:
    """Rows of df whose key equals some ref[ref_key] (SQL IN / EXISTS), each row once."""
    k = F.col(key) if isinstance(key, str) else key
    probe = df.withColumn("__strata_k", k)
    keys = ref.select(F.col(ref_key).alias("__strata_rk"))
    return (probe.join(keys, probe["__strata_k"] == keys["__strata_rk"], "left_semi")
            .drop("__strata_k"))


def orphans(df: DataFrame, ref: DataFrame, key: str, ref_key: str,
            null_aware: bool = True) -> DataFrame:
    """Rows whose key is NOT IN ref[ref_key].

    null_aware=True follows SQL NOT IN: if ref is empty every row qualifies (NULL
    keys included); if ref holds a NULL key no row does; otherwise rows with a
    non-NULL key absent from ref.  Two counts about ref reach the driver; the
    membership test itself is an ordinary anti join (broadcast or sort-merge as
    the sizes dictate), never a nested-loop join.  null_aware=False is a plain
    anti join that also returns rows with NULL keys.

    The keys of ref are written once, so ref is worked out once.  It also lets adaptive
    execution split a key with very many rows of df over tasks, which it does only if both sides
    of the join are shuffled for the join alone.
    """
    keys = write_once(ref.select(F.col(ref_key).alias("__strata_rk")), "reference-keys")
    if null_aware:
        stats = keys.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("__strata_rk").isNull()).alias("nulls")).first()
        if stats["n"] == 0:
            return df
        if stats["nulls"] > 0:
            return df.where(F.lit(False))
        df = df.where(F.col(key).isNotNull())
    return df.join(keys, df[key] == keys["__strata_rk"], "left_anti")


def unlinked_facts(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]],
                   require: Sequence[str]) -> DataFrame:
    """Fact rows that link to no row of one of the `require`d dimensions.

    `dims` maps a name to (dimension, key column); the fact carries the same key
    column.  A NULL key never links.  With several required dimensions a row is
    returned once if it fails any of them.

    Only the distinct keys of the fact are compared with a dimension, which runs a job when
    called.  Keys that it lacks are few unless the star is broken, so whole fact rows need no
    shuffle to find theirs.
    """
    out, missing = fact, F.lit(False)
    for name in require:
        dim, key = dims[name]
        found, flag = f"__strata_rk_{name}", f"__strata_no_{name}"
        used = fact.where(F.col(key).isNotNull()).select(F.col(key).alias(found)).distinct()
        keys = dim.select(F.col(key).alias("__strata_rk"))
        unknown = write_once(used.join(keys, used[found] == keys["__strata_rk"], "left_anti"), "unknown-keys")
        out = out.join(unknown.withColumn(flag, F.lit(True)), out[key] == unknown[found], "left")
        missing = missing | F.col(key).isNull() | F.col(flag).isNotNull()
    return out.where(missing).select(*fact.columns)
