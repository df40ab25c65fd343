"""Names that differ by at most one character."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_edit_links(names: DataFrame) -> DataFrame:
    """Links (a, b) that connect all names of a block which one edit turns into each other.

    names: id, block and name, with no (block, name) twice.  An edit inserts, deletes or replaces
    one character.  Not every such pair is listed, but each is connected through links.

    Every name is written once for each of its characters, without it.  Two names that leave the
    same rest at the same place differ by that character alone, and a name that equals another
    one's rest lacks one character.  So equal keys are matches, and no pair needs a comparison.
    """
    places = names.where(F.length("name") > 0).select(
        "id", "block", "name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place"))
    rests = places.select("id", "block", "place", F.concat(
        F.expr("substring(name, 1, place - 1)"), F.expr("substring(name, place + 1)")).alias("rest"))
    # At most one name for each character of the alphabet leaves the same rest at one place.
    same = Window.partitionBy("block", "place", "rest")
    replaced = rests.select(F.col("id").alias("a"), F.min("id").over(same).alias("b")).where("a <> b")
    whole = names.select(F.col("id").alias("b"), "block", F.col("name").alias("rest"))
    deleted = rests.join(whole, ["block", "rest"]).select(F.col("id").alias("a"), "b")
    return replaced.union(deleted).distinct()
