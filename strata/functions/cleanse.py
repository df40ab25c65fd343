"""Cleansing rules for the CRM and ERP extracts, as Column expressions.

Comparisons are exact and case-sensitive unless a rule upper-cases first, and a
NULL condition never selects a branch (three-valued logic, as in SQL CASE).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.scalar import int_div

UNKNOWN = "n/a"

# Code tables of the silver layer (code after trimming and upper-casing -> label).
MARITAL_STATUS: dict[str, str] = {"S": "Single", "M": "Married"}
GENDER: dict[str, str] = {"F": "Female", "M": "Male"}
PRODUCT_LINE: dict[str, str] = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Free-text ERP gender: first letter after trimming and upper-casing -> label.
GENDER_PREFIXES: dict[str, str] = {"F": "Female", "M": "Male"}

# Strict gender rule of the audits: whole scrubbed, upper-cased value -> label.
STRICT_GENDER: dict[str, str] = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Country aliases (exact trimmed value -> standard name).
COUNTRY_ALIASES: dict[str, str] = {"US": "United States", "USA": "United States", "DE": "Germany"}

# Characters deleted from the maintenance flag: no-break space, tab, carriage return.
HIDDEN_CHARS = "\u00a0\t\r"
# Characters deleted by the strict gender audit: tab, line feed, carriage return,
# no-break space, zero-width space.
INVISIBLE_CHARS = "\t\n\r\u00a0\u200b"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; NULL stays NULL."""
    return F.trim(as_column(c))


def _mapping_chain(key: Column, mapping: Mapping[str, str], default: Column) -> Column:
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == code, label) if expr is None
                else expr.when(key == code, label))
    return default if expr is None else expr.otherwise(default)


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Exact lookup of the code after trimming spaces and upper-casing.

    Anything not in the mapping, NULL and '' included, becomes `default`.
    """
    key = F.upper(F.trim(as_column(c)))
    return _mapping_chain(key, mapping, F.lit(default))


def decode_prefix(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Label by leading text after trimming and upper-casing: any value starting
    with a mapped prefix gets its label ('Mystery' is Male)."""
    key = F.upper(F.trim(as_column(c)))
    expr = None
    for prefix, label in mapping.items():
        cond = key.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def standardize(c: Column | str, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Replace exact aliases of the trimmed value, map blank or NULL to `blank`,
    and pass every other value through trimmed (no case folding)."""
    raw = as_column(c)
    t = F.trim(raw)
    expr = None
    for alias, label in aliases.items():
        expr = F.when(t == alias, label) if expr is None else expr.when(t == alias, label)
    blank_cond = raw.isNull() | (t == "")
    expr = F.when(blank_cond, blank) if expr is None else expr.when(blank_cond, blank)
    return expr.otherwise(t)


def split_key(c: Column | str, category_len: int = 5) -> tuple[Column, Column]:
    """Split a composite product key into (category id, product number).

    The first `category_len` characters, with '-' turned into '_', are the category
    id; the next character is a separator; the rest is the product number.
    """
    key = as_column(c)
    category = F.translate(F.substring(key, 1, category_len), "-", "_")
    number = F.substr(key, F.lit(category_len + 2))
    return category, number


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading occurrence of `prefix` (case-sensitive)."""
    col = as_column(c)
    return F.when(col.startswith(prefix), F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def remove_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in `chars`."""
    return F.translate(as_column(c), chars, "")


def default_null(c: Column | str, value) -> Column:
    return F.coalesce(as_column(c), F.lit(value))


def int_to_date(c: Column | str, strict: bool = False) -> Column:
    """yyyyMMdd integer to date.

    NULL for NULL, 0, a decimal text (sign included) of other than 8 characters,
    or digits that name no calendar date.  The date is assembled arithmetically
    (year, month and day by integer division, checked against the month's last
    day), which avoids formatting and parsing text for every row.  With
    strict=True an impossible 8-digit value raises instead of becoming NULL.
    """
    v = as_column(c)
    if strict:
        text = v.cast("string")
        return F.when((v != 0) & (F.length(text) == 8), F.to_date(text, "yyyyMMdd"))
    year = int_div(v, F.lit(10000))
    month = F.pmod(int_div(v, F.lit(100)), F.lit(100))
    day = F.pmod(v, F.lit(100))
    plausible = (v >= 10000101) & (v <= 99991231) & (month >= 1) & (month <= 12) & (day >= 1)
    first = F.make_date(F.when(plausible, year), F.when(plausible, month), F.lit(1))
    valid = plausible & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.date_add(first, (day - 1).cast("int")))


def null_if_future(c: Column | str, as_of=None) -> Column:
    """Keep dates up to and including `as_of` (today by default); later ones become NULL."""
    limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    col = as_column(c)
    return F.when(col <= limit, col)


def repair_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Line amount: quantity x |price| when the amount is NULL, not positive or
    inconsistent with that product; otherwise the amount as given."""
    s, q, p = as_column(sales), as_column(qty), as_column(price)
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repair_price(sales: Column | str, qty: Column | str, price: Column | str,
                 rounding: str = "truncate") -> Column:
    """Unit price: the given price when positive, else the raw amount divided by
    quantity (truncated toward zero, or rounded half away from zero with
    rounding='half_up'); NULL when quantity is 0 or NULL or the amount is NULL."""
    s, q, p = as_column(sales), as_column(qty), as_column(price)
    if rounding == "truncate":
        derived = int_div(s, q)
    elif rounding == "half_up":
        quotient = s.cast("decimal(38,6)") / F.nullif(q, F.lit(0)).cast("decimal(38,6)")
        derived = F.round(quotient, 0).cast("bigint")
    else:
        raise ValueError(f"unknown rounding {rounding!r}")
    return F.when(p > 0, p).otherwise(derived)


def scrub(c: Column | str, chars: str = HIDDEN_CHARS, trim: str = "before") -> Column:
    """Delete `chars` anywhere and trim outer spaces, trimming before the deletion
    (spaces it uncovers stay) or after it."""
    col = as_column(c)
    if trim == "before":
        return F.translate(F.trim(col), chars, "")
    if trim == "after":
        return F.trim(F.translate(col, chars, ""))
    raise ValueError(f"unknown trim order {trim!r}")


def prefer(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is unknown or NULL, then the fallback, then unknown."""
    u = F.lit(unknown)
    return F.coalesce(F.nullif(as_column(primary), u), as_column(fallback), u)


def decode_strict(c: Column | str, mapping: Mapping[str, str] = STRICT_GENDER,
                  chars: str = INVISIBLE_CHARS, default: str = UNKNOWN) -> Column:
    """Scrub invisible characters, trim, upper-case and accept only whole mapped values."""
    key = F.upper(scrub(c, chars, trim="after"))
    return _mapping_chain(key, mapping, F.lit(default))
