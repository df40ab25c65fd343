"""Ranked lexical search for a set of queries, with bounds on pairs of terms.

The documents become segments of postings: for each query term, the documents that hold it and its
impact on their scores.  With each segment go the highest impact of every term, and, for terms that
a query pairs up, the highest joint impact over the intersection of their lists.  Two terms rarely
peak in one document, so the pair bounds are tighter than the sum of the terms' own.  A search adds
the bounds up: segments, lists and documents that can't reach the k-th best score so far are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.hashing import SubstringHashes, pieces, split_words, utf8
from strata.llm.stored import store

TOP = 50
BLOCK_ITEMS = 1000  # queries searched for at a time
SEGMENT_DOCS = 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TERM = np.zeros(256, dtype=bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_SEGMENT = "docs binary, lengths binary, terms binary, starts binary, places binary, counts binary"
_INDEX = _SEGMENT.replace("counts", "impacts") + ", pair_bounds binary"


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of each text, and the index at which each text starts.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z are lowered.
    """
    raw, bounds = utf8(column)
    starts, ends, first = split_words(raw, bounds, _TERM[raw])
    return SubstringHashes(_LOWER[raw])(starts, ends), first


def _postings(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Segments of the documents: postings of the vocabulary's terms, by term."""
    def segment(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs, lengths, terms, places, counts = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(terms, kind="stable")
        held, starts = np.unique(terms[order], return_index=True)
        columns = (docs, lengths, held, np.append(starts, len(terms)), places[order], counts[order])
        return pa.RecordBatch.from_arrays([pa.array([c.astype("<i8").tobytes()]) for c in columns],
                                          [f.split()[0] for f in _SEGMENT.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in (piece for whole in batches for piece in pieces(whole, "text")):
            hashes, first = term_hashes(batch.column("text"))
            at = np.searchsorted(vocabulary, hashes)
            known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes
            place = np.repeat(np.arange(batch.num_rows), np.diff(first))[known]
            keys, counts = np.unique(place * len(vocabulary) + at[known], return_counts=True)
            parts.append((batch.column("doc_id").to_numpy(), np.diff(first), keys % len(vocabulary),
                          keys // len(vocabulary) + n, counts))
            n += batch.num_rows
            if n >= SEGMENT_DOCS:
                yield segment(parts)
                parts, n = [], 0
        if parts:
            yield segment(parts)

    return run


def _array(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype="<i8")


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, documents that hold it) of each segment; term -1 and -2: its documents with terms and their length."""
    for batch in batches:
        for lengths, terms, starts in zip(*(batch.column(c) for c in ("lengths", "terms", "starts"))):
            lengths = _array(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([[-1, -2], _array(terms)])),
                 pa.array(np.concatenate([[np.count_nonzero(lengths), lengths.sum()], np.diff(_array(starts))]))],
                ["term", "n"])


class Lists:
    """The posting lists of one segment, each sorted by place."""

    def __init__(self, terms: np.ndarray, starts: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        self._at = {t: slice(a, b) for t, a, b in zip(terms.tolist(), starts.tolist(), starts[1:].tolist())}
        self._places, self._impacts = places, impacts
        peaks = np.maximum.reduceat(impacts, starts[:-1]) if len(terms) else impacts
        self.peaks = dict(zip(terms.tolist(), peaks.tolist()))

    def __getitem__(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = self._at.get(term, slice(0, 0))
        return self._places[at], self._impacts[at]

    def joint_peak(self, a: int, b: int) -> int:
        """Highest sum of both impacts over the documents that hold both terms, 0 if none does."""
        (x, impact_x), (y, impact_y) = sorted((self[a], self[b]), key=lambda p: len(p[0]))
        if not len(x):
            return 0
        at = np.minimum(np.searchsorted(y, x), len(y) - 1)
        both = y[at] == x
        return int((impact_x[both] + impact_y[at[both]]).max(initial=0))


def _indexed(weights: np.ndarray, n_docs: int, total: int, pairs: list[tuple[int, int]]
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Segments with impacts in place of counts, and the bound of each pair of terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, terms, starts, places, counts = (_array(c[row]) for c in batch.columns)
                m = 50 + 50 * lengths * n_docs // max(total, 1)
                impacts = np.repeat(weights[terms], np.diff(starts)) * (
                    1_000_000_000 * counts // (1000 * counts + 20 * m[places]))
                lists = Lists(terms, starts, places, impacts)
                bounds = np.array([max(lists.joint_peak(a, b), lists.peaks.get(a, 0), lists.peaks.get(b, 0))
                                   for a, b in pairs], dtype="<i8")
                columns = (docs, lengths, terms, starts, places, impacts, bounds)
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in columns],
                                                 [f.split()[0] for f in _INDEX.split(", ")])

    return run


def best_places(lists: Lists, units: list[tuple[int, tuple[int, ...]]], n_places: int, least: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Places of all documents that score `least` or more, with their scores.

    units: (bound, terms) that make up the query; each term is in one of them.
    """
    units = sorted((u for u in units if u[0]), reverse=True)
    left = sum(bound for bound, _ in units)
    none = np.zeros(0, dtype=np.int64)
    if left < least:
        return none, none
    scores, done = np.zeros(n_places, dtype=np.int64), 0
    while done < len(units) and left >= least:  # documents outside these lists can't score enough
        for term in units[done][1]:
            places, impacts = lists[term]
            scores[places] += impacts
        left -= units[done][0]
        done += 1
    found = np.flatnonzero(scores)
    scores = scores[found]
    for bound, terms in units[done:]:
        able = scores + left >= least
        found, scores = found[able], scores[able]
        if not len(found):
            return none, none
        for term in terms:
            places, impacts = lists[term]
            if len(places):
                at = np.minimum(np.searchsorted(places, found), len(places) - 1)
                scores += np.where(places[at] == found, impacts[at], 0)
        left -= bound
    able = scores >= least
    return found[able], scores[able]


def _search(queries: list[tuple[int, list[int], list[int]]], pairs: list[tuple[int, int]], k: int, least: dict[int, int]
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The k best documents of the task's segments for each query.

    queries: (number, indexes of its pairs, its other terms); least: scores known to be reached k times.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q: (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for q, _, _ in queries}
        floor = {q: max(least.get(q, 1), 1) for q in best}
        for batch in batches:
            for row in range(batch.num_rows):
                docs, _, terms, starts, places, impacts, bounds = (_array(c[row]) for c in batch.columns)
                lists = Lists(terms, starts, places, impacts)
                bounds = bounds.tolist()
                for q, paired, single in queries:
                    units = [(bounds[p], pairs[p]) for p in paired] + [(lists.peaks.get(t, 0), (t,)) for t in single]
                    found, scores = best_places(lists, units, len(docs), floor[q])
                    if not len(found):
                        continue
                    ids = np.concatenate([best[q][0], docs[found]])
                    scores = np.concatenate([best[q][1], scores])
                    order = np.lexsort((ids, -scores))[:k]
                    best[q] = ids[order], scores[order]
                    if len(order) == k:
                        floor[q] = max(floor[q], int(scores[order[-1]]))
        for q, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """(query: position in `texts`, rank, doc_id, score) for one block of queries."""
    hashes, first = term_hashes(pa.array(texts, pa.string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        vocabulary = np.zeros(1, dtype=np.uint64)
    segments = store(docs.mapInArrow(_postings(vocabulary), _SEGMENT), "postings")
    totals = {r["term"]: r["n"] for r in segments.mapInArrow(_totals, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs = totals.get(-1, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * totals.get(t, 0) + 1)))
                        for t in range(len(vocabulary))], dtype=np.int64)
    numbers: dict[tuple[int, int], int] = {}
    queries = []
    for q in range(len(texts)):
        terms = np.unique(np.searchsorted(vocabulary, hashes[first[q]:first[q + 1]])).tolist()
        terms.sort(key=lambda t: (-weights[t], t))  # neighbours weigh about the same
        paired = [numbers.setdefault(pair, len(numbers)) for pair in zip(terms[::2], terms[1::2])]
        queries.append((q, paired, terms[len(paired) * 2:]))
    pairs = list(numbers)
    index = store(segments.mapInArrow(_indexed(weights, n_docs, totals.get(-2, 0), pairs), _INDEX), "index")
    found = "query long, doc_id long, score long"
    # The k-th best scores of one segment hold for all: no document below them can be among the best.
    first_best = _best(index.limit(1).mapInArrow(_search(queries, pairs, k, {}), found), k)
    least = {r["query"]: r["score"] for r in first_best.where(F.col("rank") == k).collect()}
    return _best(index.mapInArrow(_search(queries, pairs, k, least), found), k)


def search(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The k best documents for each item: item_id, rank (from 1), doc_id, score.

    docs: doc_id (distinct) and text; items: item_id and text; other columns are ignored.  A score
    adds, over an item's distinct terms, the term's weight (rarer: higher) times its saturated count
    in the document, damped by the document's length; both are whole numbers.  Equal scores rank by
    doc_id.  Only scores above 0 count, so an item without known terms has no rows.  Null and empty
    texts have no terms, and documents without terms don't count.  Repeated items count once.

    Items are searched in blocks of BLOCK_ITEMS, whose texts every task holds.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = store(items.select("item_id", "text").distinct(), "queries")
    blocks = items.count() // BLOCK_ITEMS + 1
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        numbered = docs.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = _search_block(docs, [r["text"] for r in rows], k).join(F.broadcast(numbered), "query").select(
            "item_id", "rank", "doc_id", "score")
        out = part if out is None else out.union(part)
    return out
