"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity with it, so whole-document
signatures can't find it.  Instead, each item keeps a MinHash sketch of its smallest shingle
hashes, just so many that a document holding the required share of the item must hold one of
them.  Items are partitioned by size; a document only probes partitions whose items it is large
enough to contain.  What the sketches propose is verified by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import pieces, shingle_sets

CONTAINMENT_PERCENT = 75
# One byte for each slot, one bit for each size partition: 1, 2-3, 4-7, ... 128 and more shingles.
FILTER_SLOTS = 1 << 20
PARTITIONS = 8


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each item; `sketch` marks the smallest hashes."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            hashes, offsets = shingle_sets(piece.column("text"))
            n = np.diff(offsets)
            row = np.repeat(np.arange(piece.num_rows), n)
            needed = -(-CONTAINMENT_PERCENT * n // 100)
            rank = np.arange(len(hashes)) - offsets[row]
            yield pa.RecordBatch.from_arrays(
                [piece.column("item_id").take(pa.array(row)), piece.column("item").take(pa.array(row)),
                 pa.array(hashes.view(np.int64)), pa.array(n[row].astype(np.int64)),
                 pa.array(rank <= (n - needed)[row])],
                ["item_id", "item", "hash", "n_item", "sketch"])


def _size_filter(shingles: DataFrame) -> np.ndarray:
    """A byte for each hash slot, with the size partitions that have a shingle there.

    At most FILTER_SLOTS rows reach the driver, however many items there are.
    """
    partition = F.least(F.floor(F.log2("n_item")), F.lit(PARTITIONS - 1)).cast("int")
    slots = shingles.groupBy(F.col("hash").bitwiseAND(FILTER_SLOTS - 1).alias("slot")).agg(
        F.bit_or(F.get(F.array(*[F.lit(1 << i) for i in range(PARTITIONS)]), partition)).alias("bits"))
    table = slots.toPandas()
    out = np.zeros(FILTER_SLOTS, dtype=np.uint8)
    out[table["slot"].to_numpy(dtype=np.int64)] = table["bits"].to_numpy(dtype=np.int64)
    return out


def _probe(sketch: np.ndarray, full: np.ndarray
           ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents that meet a sketch, with all their shingles that may belong to an item."""
    smallest = -(-CONTAINMENT_PERCENT * (1 << np.arange(PARTITIONS)) // 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, offsets = shingle_sets(piece.column("text"))
                n = np.diff(offsets)
                row = np.repeat(np.arange(piece.num_rows), n)
                large_enough = ((n[:, None] >= smallest) << np.arange(PARTITIONS)).sum(axis=1)
                allowed = large_enough.astype(np.uint8)[row]
                slot = (hashes & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)
                met = np.zeros(piece.num_rows, dtype=bool)
                met[row[(sketch[slot] & allowed) != 0]] = True
                hit = np.flatnonzero(met[row] & ((full[slot] & allowed) != 0))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(row[hit])), pa.array(hashes[hit].view(np.int64))],
                    ["doc_id", "hash"])

    return run


def benchmark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_shared, n_item, containment) for each item that a document contains.

    docs: doc_id (long) and text; items: item_id (long) and text; other columns are ignored.
    An item is contained when the document holds at least 75 % of its distinct five-word
    shingles (A-Z lower-cased), wherever they stand.  The search misses none.

    An item under five words only matches a document of exactly those words.  Null or empty
    texts and rows without an id match nothing.  If an item id has several texts, the best
    match counts.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("long"), F.xxhash64("text").alias("item"), "text").distinct()
    shingles = items.mapInArrow(
        _item_rows, "item_id long, item long, hash long, n_item long, sketch boolean")
    probe = _probe(_size_filter(shingles.where("sketch")), _size_filter(shingles))
    hits = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(probe, "doc_id long, hash long").distinct())
    shared = hits.join(shingles, "hash").groupBy("doc_id", "item_id", "item", "n_item").agg(
        F.count("*").alias("n_shared"), F.max("sketch").alias("proposed"))
    found = shared.where(F.col("proposed") & (
        100 * F.col("n_shared") >= CONTAINMENT_PERCENT * F.col("n_item")))
    best = found.groupBy("doc_id", "item_id").agg(
        F.max(F.struct((F.col("n_shared") / F.col("n_item")).alias("containment"),
                       "n_shared", "n_item")).alias("best"))
    return best.select("doc_id", "item_id", "best.n_shared", "best.n_item", "best.containment")
