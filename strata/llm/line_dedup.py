"""Exact line deduplication over levelled sorted runs of line hashes.

Documents arrive in batches of ascending ids.  An index keeps the hash of every line seen so
far, with the document that owns it, in sorted runs.  Each new batch is anti-joined with the
runs: lines that no run knows get their owner from the batch and form a new run.  When a level
has collected `fan_in` runs, they are merged into one sorted run of the next level, so the
number of runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.stored import new_folder, store

MIN_LENGTH = 10
_BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space and with A-Z lower-cased."""
    trimmed = F.btrim(line, F.lit(_BLANKS))
    return F.when(F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


def hashed_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, position, h1, h2) of each line whose key has at least `min_length` characters.

    h1 and h2 are two 64-bit hashes of the key; together they identify it.
    """
    lines = F.transform(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(_BLANKS)))
    # Lines too short to count leave before the explode; their positions stay.
    long = F.filter(F.transform(lines, lambda x, i: F.struct(i.alias("position"), x.alias("line"))),
                    lambda s: F.length(s["line"]) >= min_length)
    key = line_key(F.col("item.line"))
    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select("doc_id", F.explode(long).alias("item"))
            .select("doc_id", "item.position", key.alias("key"))
            .select("doc_id", "position", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit("line"), "key").alias("h2")))


class LineRuns:
    """The sorted runs (h1, h2, owner), by level, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, fan_in: int = 3):
        self.spark, self.fan_in = spark, fan_in
        self.folder = new_folder(spark, "line-runs")
        self.levels: list[list[str]] = []
        self._written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self._written}"
        self._written += 1
        run.sortWithinPartitions("h1", "h2").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def known(self) -> DataFrame | None:
        """All runs together; each key occurs once."""
        paths = [path for level in self.levels for path in level]
        schema = "h1 long, h2 long, owner long"
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def add(self, lines: DataFrame) -> None:
        """Give every line that no run knows its smallest document as owner."""
        fresh = lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"))
        known = self.known()
        if known is not None:
            fresh = fresh.join(known, ["h1", "h2"], "left_anti")
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            merged = self.spark.read.parquet(*self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)
            level += 1


def dedup_lines(docs: DataFrame, batches: int = 4, min_length: int = MIN_LENGTH) -> DataFrame:
    """Drop every line that a document with a smaller id holds too.

    docs: doc_id (distinct) and text; further columns are kept.  Lines are compared by
    `line_key`; keys under `min_length` characters are always kept.  Adds n_lines, n_dropped
    and kept_text, the remaining lines joined by a line feed.

    A null text counts as one empty line.  A row without doc_id takes no part and keeps its
    text.  Within the owning document, repeated lines stay.  An empty table gives an empty one.
    """
    spark = docs.sparkSession
    lines = store(hashed_lines(docs.select("doc_id", "text"), min_length), "lines")
    cuts = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(c) for c in cuts}), None]
    runs = LineRuns(spark)
    for low, high in zip(edges[:-1], edges[1:]):
        limits = [F.lit(True)]
        if low is not None:
            limits.append(F.col("doc_id") > low)
        if high is not None:
            limits.append(F.col("doc_id") <= high)
        runs.add(lines.where(reduce(Column.__and__, limits)))
    cut = "_dropped"
    while cut in docs.columns:
        cut += "_"
    dropped = (lines.join(runs.known(), ["h1", "h2"]).where("owner < doc_id")
               .groupBy("doc_id").agg(F.collect_list("position").alias(cut)))
    parts = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(cut))
    # The outer transform binds the lines once, instead of splitting the text for each of them.
    lines_kept = F.transform(F.array(parts), lambda p: F.transform(kept, lambda i: F.get(p, i)))
    whole = F.col(cut).isNull()
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped", "kept_text")]
    return docs.select(*names).join(dropped, "doc_id", "left").select(
        *names,
        F.size(parts).cast("long").alias("n_lines"),
        F.when(whole, 0).otherwise(F.size(cut)).cast("long").alias("n_dropped"),
        F.when(whole, F.coalesce("text", F.lit(""))).otherwise(
            F.array_join(F.get(lines_kept, F.lit(0)), "\n")).alias("kept_text"))
