"""Near-duplicate documents by SuperMinHash signatures, banding, verification and grouping.

Texts with the same shingle set are one class from the start.  Classes that share a band of
their signature meet in a bucket.  First, each document is compared with one hub of its buckets,
which joins large groups of copies at little cost.  Buckets that still hold several components
are then searched in full, block by block: every unconnected pair whose sketches allow the
similarity is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.hashing import mix, pieces, shingle_sets
from strata.llm.stored import store

SLOTS = 100  # of a signature; the bands use the first of them, sketches all
BANDS, ROWS = 21, 3
SIMILARITY_PERCENT = 75
# Of the 100 slots, a pair at 0.75 shares 75 on average and fewer than 52 once in 5,000,000 times.
LEAST_EQUAL_SLOTS = 52
BLOCK = 256
_STEP = 56  # a signature value is the permutation rank above 56 random bits
_GOLDEN = 0x9E3779B97F4A7C15


def super_minhash(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signatures (sets x size) of sets of hashes laid out one after another.

    Every element visits all slots once, in a random order of its own; its value at the j-th
    slot it visits lies between j and j + 1.  A set is finished as soon as its largest slot
    value is below the next j, after one or two steps for large sets.
    """
    n_sets = len(offsets) - 1
    signature = np.full(n_sets * size, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(n_sets), np.diff(offsets))
    slots = None
    for j in range(size):
        x = mix(hashes + np.uint64((j + 1) * _GOLDEN % 2**64))
        pick = (j + (x & np.uint64(0xFFFFFF)) % np.uint64(size - j)).astype(np.int64)
        row = np.arange(len(hashes))
        slot = pick if slots is None else slots[row, pick]
        value = (np.uint64(j) << np.uint64(_STEP)) | (x >> np.uint64(64 - _STEP))
        np.minimum.at(signature, owner * size + slot, value)
        open_sets = signature.reshape(n_sets, size).max(axis=1) >= np.uint64(j + 1) << np.uint64(_STEP)
        active = open_sets[owner]
        if not active.any():
            break
        if slots is None:
            hashes, owner, pick = hashes[active], owner[active], pick[active]
            slots = np.tile(np.arange(size, dtype=np.uint8), (len(hashes), 1))
            slots[np.arange(len(hashes)), pick] = 0
        else:
            slots[row, pick] = slots[:, j]
            if active.mean() < 0.6:
                hashes, owner, slots = hashes[active], owner[active], slots[active]
    return signature.reshape(n_sets, size)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            hashes, offsets = shingle_sets(piece.column("text"))
            n = np.diff(offsets)
            some = n > 0
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + salt), dtype=np.uint64)])
                    for salt in (np.uint64(_GOLDEN), np.uint64(1))]
            prints = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
            signature = super_minhash(hashes, offsets, SLOTS)
            sketch = [row.tobytes() for row in signature.astype(np.uint8)]
            signature = signature[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (piece.num_rows, 1))
            for r in range(ROWS):
                keys = mix(keys * np.uint64(3) + signature[:, :, r])
            ends = np.arange(piece.num_rows + 1, dtype=np.int32) * BANDS
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(n.astype(np.int64)),
                 *(pa.array(p, mask=~some) for p in prints), bands, pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "print1", "print2", "bands", "sketch"])


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets reach the similarity."""
    for batch in batches:
        for half in pieces(batch, "text_a"):
            for piece in pieces(half, "text_b"):
                (x, at_x), (y, at_y) = (shingle_sets(piece.column(c)) for c in ("text_a", "text_b"))
                keep = np.zeros(piece.num_rows, dtype=bool)
                for i in range(piece.num_rows):
                    keep[i] = _linked(x[at_x[i]:at_x[i + 1]], y[at_y[i]:at_y[i + 1]])
                yield piece.select(["a", "b"]).filter(pa.array(keep))


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of documents that join components, checked on full sets.

    Pairs are tried from the likeliest to the least likely; a pair whose components have met
    through an earlier link needs no check.
    """
    for batch in batches:
        links = []
        for i in range(batch.num_rows):
            sides = []
            for name in ("left", "right"):
                rows = batch.column(name)[i].values
                doc, component, n = (rows.field(c).to_numpy() for c in ("doc", "component", "n_shingles"))
                sketch = np.frombuffer(b"".join(rows.field("sketch").to_pylist()), dtype=np.uint8)
                sides.append((doc, component, n, sketch.reshape(len(doc), -1), rows.field("text")))
            (a, part_a, n_a, x, text_a), (b, part_b, n_b, y, text_b) = sides
            possible = (part_a[:, None] != part_b) & (
                100 * np.minimum(n_a[:, None], n_b) >= SIMILARITY_PERCENT * np.maximum(n_a[:, None], n_b))
            u, v = np.nonzero(possible)
            equal = np.concatenate([np.zeros(0, dtype=np.int64), *(
                (x[u[k:k + 32768]] == y[v[k:k + 32768]]).sum(axis=1) for k in range(0, len(u), 32768))])
            order = np.argsort(-equal, kind="stable")
            order = order[:np.count_nonzero(equal >= LEAST_EQUAL_SLOTS)]
            if not len(order):
                continue
            (h, at_h), (g, at_g) = shingle_sets(text_a), shingle_sets(text_b)
            merged: dict[int, int] = {}

            def root(c: int) -> int:
                while c in merged:
                    c = merged[c]
                return c

            for k, m in zip(u[order].tolist(), v[order].tolist()):
                p, q = root(part_a[k]), root(part_b[m])
                if p != q and _linked(h[at_h[k]:at_h[k + 1]], g[at_g[m]:at_g[m + 1]]):
                    merged[p] = q
                    links.append((a[k], b[m]))
        pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _hub_links(members: DataFrame, texts: DataFrame, order: Column) -> DataFrame:
    """Links of each member with the first hub, by `order`, among those of its buckets."""
    hub = F.struct(order.alias("order"), (-F.col("doc")).alias("minus_doc"), "component", "n_shingles")
    hubs = members.groupBy("key").agg(F.max(hub).alias("hub"))
    n, m = F.col("n_shingles"), F.col("hub.n_shingles")
    pairs = members.join(hubs, "key").where(
        (F.col("component") != F.col("hub.component"))
        & (100 * F.least(n, m) >= SIMILARITY_PERCENT * F.greatest(n, m))).groupBy(
        F.col("doc").alias("a")).agg((-F.max("hub")["minus_doc"]).alias("b"))
    pairs = (pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b"))
    return pairs.mapInArrow(_similar, "a long, b long")


def _rest_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between all members of a bucket that are still unconnected, block by block."""
    blocks = members.groupBy("key").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    row = F.struct("doc", "component", "n_shingles", "sketch", "text")
    blocks = store(members.join(blocks, "key").join(texts, "doc").groupBy(
        "key", F.pmod(F.xxhash64("doc"), "blocks").alias("block")).agg(F.collect_list(row).alias("rows")), "blocks")
    left = blocks.select("key", F.col("block").alias("i"), F.col("rows").alias("left"))
    right = blocks.select("key", F.col("block").alias("j"), F.col("rows").alias("right"))
    return left.join(right, "key").where("i <= j").select("left", "right").mapInArrow(
        _block_links, "a long, b long")


def _linked_classes(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Components of the classes in `members`: (key, doc, weight, n_shingles, sketch, component)."""
    links: list[DataFrame] = []
    for order in (F.col("weight"), F.xxhash64("doc")):
        links.append(store(_hub_links(members, texts, order), "links"))
        components = connected_components(reduce(DataFrame.union, links))
        members = (members.drop("component")
                   .join(components.withColumnRenamed("node", "doc"), "doc", "left")
                   .withColumn("component", F.coalesce("component", "doc")))
        mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = store(members.join(mixed.where("low < high").select("key"), "key", "left_semi"), "buckets")
    links.append(store(_rest_links(members, texts), "links"))
    return connected_components(reduce(DataFrame.union, links))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    docs: doc_id (long, distinct) and text; other columns are ignored.  Documents are linked
    when the Jaccard similarity of their sets of five-word shingles is at least 0.75, checked
    on the full sets; `component_id` is the smallest doc_id that links reach, and `kept` marks
    that document.  Banding misses a link at exactly 0.75 with a probability of about 1e-5.

    A text under five words has its whole word sequence as its only shingle.  Null texts and
    texts without words are linked with nothing and kept.  Rows without doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, print1 long, print2 long, bands array<long>, sketch binary"
    sketches = store(docs.mapInArrow(_sketches, schema), "sketches")
    same = ["print1", "print2", "n_shingles"]
    classes = store(sketches.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct("doc_id", "bands", "sketch")).alias("first")).select(
        *same, F.col("first.doc_id").alias("doc"), "first.bands", "first.sketch"), "classes")
    rows = classes.select("doc", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rows = store(rows.join(shared, "key"), "buckets")
    weights = rows.groupBy("doc").agg(F.sum("n").alias("weight"))
    traits = classes.select("doc", "n_shingles", "sketch").join(weights, "doc")
    members = store(rows.select("key", "doc").join(traits, "doc").withColumn("component", F.col("doc")), "buckets")
    texts = store(docs.withColumnRenamed("doc_id", "doc").join(weights.select("doc"), "doc", "left_semi")
                  .dropDuplicates(["doc"]), "texts")
    components = _linked_classes(members, texts)
    out = (sketches.drop("bands", "sketch").join(classes.drop("bands", "sketch"), same, "left")
           .join(components.withColumnRenamed("node", "doc"), "doc", "left")
           .withColumn("component_id", F.coalesce("component", "doc", "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id",
                      (F.col("doc_id") == F.col("component_id")).alias("kept"))
