"""Row-level data-quality predicates.  Each returns the offending rows.

A predicate that evaluates to NULL does not flag a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.scalar import bracketed, length_rtrim, utf16_byte_length


def untrimmed_condition(column: str) -> Column:
    c = F.col(column)
    return c != F.trim(c)


def untrimmed(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value has leading or trailing U+0020 spaces."""
    return df.where(untrimmed_condition(column))


def negative_or_null_condition(column: str) -> Column:
    c = F.col(column)
    return (c < 0) | c.isNull()


def negative_or_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is below zero or missing; zero passes."""
    return df.where(negative_or_null_condition(column))


def out_of_order_condition(first: str, later: Sequence[str]) -> Column:
    cond = None
    for col in later:
        c = F.col(first) > F.col(col)
        cond = c if cond is None else (cond | c)
    return cond


def out_of_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows where `first` is later than any of the `later` columns."""
    return df.where(out_of_order_condition(first, later))


def bad_int_dates_condition(column: str, digits: int = 8) -> Column:
    c = F.col(column)
    return (c == 0) | (F.length(c.cast("string")) != digits)


def bad_int_dates(df: DataFrame, column: str, digits: int = 8) -> DataFrame:
    """Rows whose integer date is 0 or whose decimal text is not `digits` long."""
    return df.where(bad_int_dates_condition(column, digits))


def amount_mismatch_condition(sales: str, qty: str, price: str) -> Column:
    return F.col(sales) != F.col(qty) * F.col(price)


def amount_mismatch(df: DataFrame, sales: str, qty: str, price: str) -> DataFrame:
    """Rows whose amount differs from quantity times price (no absolute value)."""
    return df.where(amount_mismatch_condition(sales, qty, price))


def future_or_null_condition(column: str, as_of=None) -> Column:
    limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    c = F.col(column)
    return (c > limit) | c.isNull()


def future_or_null(df: DataFrame, column: str, as_of=None) -> DataFrame:
    """Rows whose date is after `as_of` (today by default) or missing."""
    return df.where(future_or_null_condition(column, as_of))


def text_profile(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each value with its length (trailing spaces ignored), UTF-16 byte size and
    bracketed form, to expose invisible characters."""
    c = F.col(column)
    return df.select(*keep, c, length_rtrim(c).alias("char_count"),
                     utf16_byte_length(c).alias("byte_count"), bracketed(c).alias("visible"))
