"""People who are registered under several customer ids."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.operators.components import linked_groups
from strata.operators.similar import one_edit_links
from strata.session import write_once


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def plain_name(first: Column, last: Column) -> Column:
    """First and last name as one text: composed characters, lower case, no white space."""
    return F.translate(F.lower(_composed(F.concat(first, last))), " \u00a0\t\r\n", "")


def match_duplicate_customers(registrations: DataFrame, demographics: DataFrame) -> DataFrame:
    """(registration_id, person_id, registrations) for every registration.

    registrations: registration_id (distinct), cst_key, cst_firstname and cst_lastname;
    demographics: the silver table.  Two registrations are one person if they share a birth date
    and their names are equal but for one character at most, and so are all that such matches
    connect.  person_id is the person's smallest registration_id.  Without a first name, a last
    name or a birth date, a registration is a person of its own.

    Equal names with one birth date are reduced to their smallest registration before names are
    compared, so a name that very many share costs one row there.
    """
    births = demographics.where("bdate IS NOT NULL").select(F.col("cid").alias("cst_key"), "bdate").distinct()
    named = registrations.select(F.col("registration_id").alias("id"), "cst_key",
                                 plain_name(F.col("cst_firstname"), F.col("cst_lastname")).alias("name"))
    known = write_once(named.where("name IS NOT NULL").join(births, "cst_key").select(
        "id", F.col("bdate").alias("block"), "name"), "named-births")
    names = known.groupBy("block", "name").agg(F.min("id").alias("first"))
    equal = known.join(names, ["block", "name"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    close = one_edit_links(names.select(F.col("first").alias("id"), "block", "name"))
    groups = linked_groups(equal.union(close))
    people = registrations.select("registration_id").join(
        groups, F.col("registration_id") == F.col("id"), "left").select(
        "registration_id", F.coalesce("smallest", "registration_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("registrations"))
    return people.join(sizes, "person_id").select("registration_id", "person_id", "registrations")
