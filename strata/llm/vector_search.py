"""Exact top-k inner-product search over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance from it, and stored in blocks of that
order: each block is an annulus around a pivot.  A query first searches the annuli of its own
pivot, which gives it a k-th best score.  By the triangle inequality, a vector of another annulus
is at least as far from the query as their distances from the pivot differ, which bounds its score.
The other annuli are expanded from the highest bound down.  Each may raise the k-th best score, and
the search stops as soon as no bound left reaches it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.stored import store

PIVOTS = 32
BLOCK_ROWS = 1024
SHARDS = 12  # parts of the index that are searched side by side, at least
PART_BYTES = 32 << 20  # vectors of the index, and of the queries, that one task holds
_FOUND = ["query_id", "vec_id", "score"]
_BLOCK = "pivot int, low double, high double, norm double, ids binary, vectors binary"


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, dtype="<i8").reshape(rows, -1)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances of rows from pivots."""
    x, pivots = x.astype(np.float64), pivots.astype(np.float64)
    return np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in doubles where no sum can pass 2^53, else in integers."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _keyed(pivots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            if set(pc.list_value_length(batch.column("vector")).to_pylist()) != {pivots.shape[1]}:
                raise ValueError("vectors differ in length")
            x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            distance = _distances(x, pivots)
            nearest = distance.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(nearest.astype(np.int32)),
                 pa.array(distance[np.arange(len(x)), nearest])], ["vec_id", "vector", "pivot", "distance"])

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted rows into blocks that hold one pivot's rows each."""
    for batch in batches:
        pivot, distance, ids = (batch.column(c).to_numpy() for c in ("pivot", "distance", "vec_id"))
        if not len(ids):
            continue
        x = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1).astype("<i8")
        edges = np.flatnonzero(np.diff(pivot)) + 1
        rows = []
        for a, b in zip([0, *edges], [*edges, len(ids)]):
            for start in range(a, b, BLOCK_ROWS):
                part = slice(start, min(start + BLOCK_ROWS, b))
                norm = float((x[part].astype(np.float64) ** 2).sum(axis=1).max())
                rows.append((int(pivot[start]), float(distance[part][0]), float(distance[part][-1]), norm,
                             ids[part].astype("<i8").tobytes(), x[part].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int32(), pa.float64(), pa.float64(), pa.float64(), pa.binary(), pa.binary()))],
            ["pivot", "low", "high", "norm", "ids", "vectors"])


def _k_best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]


def _found(query_ids: list[np.ndarray], ids: list[np.ndarray], scores: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array(np.concatenate([np.zeros(0, np.int64), *part])) for part in (query_ids, ids, scores)]


def _score_pairs(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The k best of each annulus for each query, for rows of a query block and an annulus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [], [], []
            for row in batch.select(["q_ids", "q_vectors", "ids", "vectors"]).to_pylist():
                q_ids, ids = (np.frombuffer(row[c], dtype="<i8") for c in ("q_ids", "ids"))
                scores = _products(_matrix(row["q_vectors"], len(q_ids)), _matrix(row["vectors"], len(ids)))
                for query_id, line in zip(q_ids, scores):
                    others = np.flatnonzero(ids != query_id)
                    best = others[_k_best(ids[others], line[others], k)]
                    for part, values in zip(found, (np.full(len(best), query_id), ids[best], line[best])):
                        part.append(values)
            yield pa.RecordBatch.from_arrays(_found(*found), _FOUND)

    return run


def _bounds(q: np.ndarray, pivots: np.ndarray, annuli: pa.Table) -> np.ndarray:
    """The highest score that each query (rows) can have with a vector of each annulus (columns)."""
    pivot, low, high, norm = (annuli.column(c).to_numpy() for c in ("pivot", "low", "high", "norm"))
    away = _distances(q, pivots)[:, pivot]
    gap = np.maximum(np.maximum(low - away, away - high), 0) * (1 - 1e-9)
    best = ((q.astype(np.float64) ** 2).sum(axis=1)[:, None] + norm - gap**2) / 2
    return best + 1e-9 * np.abs(best) + 1  # never below the exact bound


def _expand(pivots: np.ndarray, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search a part of the index for a part of the queries, leaving out the queries' own pivots."""
    def run(annuli: pa.Table, asked: pa.Table) -> pa.Table:
        found = [], [], []
        blocks = [(np.frombuffer(i, dtype="<i8"), v) for i, v in zip(
            annuli.column("ids").to_pylist(), annuli.column("vectors").to_pylist())]
        for row in asked.to_pylist() if blocks else []:
            q_ids = np.frombuffer(row["q_ids"], dtype="<i8")
            q = _matrix(row["q_vectors"], len(q_ids))
            known = {f["query_id"]: f["floor"] for f in row["floors"] or []}
            floor = np.array([known.get(i, np.iinfo(np.int64).min) for i in q_ids.tolist()], dtype=np.int64)
            bound = _bounds(q, pivots, annuli)
            bound[:, annuli.column("pivot").to_numpy() == row["q_pivot"]] = -np.inf
            order = np.argsort(-bound.max(axis=0), kind="stable")
            # What each query can still reach from a step on.
            left = np.maximum.accumulate(bound[:, order[::-1]], axis=1)[:, ::-1]
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in q_ids]
            for step, annulus in enumerate(order):
                if not ((left[:, step] >= floor) & (left[:, step] > -np.inf)).any():
                    break
                live = np.flatnonzero((bound[:, annulus] >= floor) & (bound[:, annulus] > -np.inf))
                if not len(live):
                    continue
                ids, vectors = blocks[annulus]
                for i, line in zip(live, _products(q[live], _matrix(vectors, len(ids)))):
                    good = np.flatnonzero((line >= floor[i]) & (ids != q_ids[i]))
                    if not len(good):
                        continue
                    both = np.concatenate([best[i][0], ids[good]]), np.concatenate([best[i][1], line[good]])
                    top = _k_best(*both, k)
                    best[i] = both[0][top], both[1][top]
                    if len(top) == k:
                        floor[i] = max(floor[i], best[i][1][-1])
            for query_id, (ids, scores) in zip(q_ids, best):
                for part, values in zip(found, (np.full(len(ids), query_id), ids, scores)):
                    part.append(values)
        return pa.Table.from_arrays(_found(*found), _FOUND)

    return run


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(table: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); rows that aren't wholly finite go."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, all if fewer.

    vectors and queries: vec_id (long, distinct) and vector (array<long>, of one length).  Ties
    go to the smaller vec_id; a query's own row is no answer.  No vectors or no queries give no
    rows.  Only PIVOTS vectors, picked by a hash of the id, reach the driver.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in sample], dtype=np.int64)
    keyed_schema = "vec_id long, vector array<long>, pivot int, distance double"

    def packed(rows: DataFrame) -> DataFrame:
        keyed = rows.mapInArrow(_keyed(pivots), keyed_schema)
        return store(keyed.repartitionByRange("pivot", "distance", "vec_id")
                     .sortWithinPartitions("pivot", "distance", "vec_id").mapInArrow(_blocks, _BLOCK), "annuli")

    index = packed(vectors)
    asked = packed(queries).select(F.col("pivot").alias("q_pivot"), F.col("ids").alias("q_ids"),
                                   F.col("vectors").alias("q_vectors"))
    schema = "query_id long, vec_id long, score long"
    near = index.join(asked, F.col("pivot") == F.col("q_pivot"))
    near = store(_best(near.mapInArrow(_score_pairs(k), schema), k), "nearest")
    floors = near.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"), "vec_id")
    # Each block of queries gets the floors of its own queries.
    owners = asked.select("q_ids").mapInArrow(_unpacked, "q_ids binary, query_id long")
    by_block = owners.join(floors, "query_id").groupBy("q_ids").agg(
        F.collect_list(F.struct("query_id", "floor")).alias("floors"))
    asked = asked.join(by_block, "q_ids", "left")

    def parts(blocks: DataFrame, ids: str) -> int:
        size = blocks.agg(F.sum(F.octet_length(ids))).first()[0] or 0
        return -(-size * pivots.shape[-1] // PART_BYTES)

    # Each part of the index meets each part of the queries in one task.
    n, m = max(parts(index, "ids"), SHARDS), max(parts(asked, "q_ids"), 1)

    def dealt(blocks: DataFrame, ids: str, own: str, count: int, other: str, others: int) -> DataFrame:
        return blocks.withColumn(own, F.pmod(F.xxhash64(ids), F.lit(count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("part", "q_part")

    far = dealt(index, "ids", "part", n, "q_part", m).cogroup(
        dealt(asked, "q_ids", "q_part", m, "part", n)).applyInArrow(_expand(pivots, k), schema)
    return _best(near.select("query_id", "vec_id", "score").union(far), k).select(
        "query_id", "rank", "vec_id", "score")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packs = batch.column("q_ids").to_pylist()
        ids = [np.frombuffer(p, dtype="<i8") for p in packs]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, i in zip(packs, ids) for _ in i], pa.binary()),
             pa.array(np.concatenate([np.zeros(0, np.int64), *ids]))], ["q_ids", "query_id"])
