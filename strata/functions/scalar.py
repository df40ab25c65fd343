"""Scalar helpers with exact SQL semantics that Spark spells differently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient truncated toward zero; NULL for a zero or NULL denominator.

    Spark's `/` always returns a fractional result, so whole-number division uses
    the built-in `div`.  The zero guard keeps ANSI mode from raising.
    """
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def length_rtrim(c: Column) -> Column:
    """Character count ignoring trailing spaces (the classic LEN semantics)."""
    return F.length(F.rtrim(c)).cast("bigint")


def utf16_byte_length(c: Column) -> Column:
    """Storage size of a value as UTF-16 little-endian without a byte-order mark."""
    return F.octet_length(F.encode(c, "UTF-16LE")).cast("bigint")


def bracketed(c: Column) -> Column:
    """'[' + value + ']', NULL when the value is NULL, to make outer characters visible."""
    return F.concat(F.lit("["), c, F.lit("]"))


def day_before(d: Column) -> Column:
    return F.date_sub(d, 1)
