"""Removal of long repeated byte strings with distributed sorted suffixes.

Only suffixes that can start a repeat are sorted.  Of any LENGTH consecutive bytes, the position
whose next GRAM bytes have the smallest hash is an anchor, so equal strings have equal anchors;
anchors whose gram occurs once are dropped.  Tasks sort the suffixes at their anchors and exchange
them as front-coded runs.  A loser tree merges the runs of a group of grams; it carries the common
prefix of each string with the last winner and never compares these bytes again.  The merged order
shows how far anchors agree to the right, a second order of what stands before them how far they
agree to the left, and both together which strings occur again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import SubstringHashes, mix, pieces, utf8
from strata.llm.stored import store

LENGTH = 400
GRAM = 64
REACH = LENGTH - GRAM  # an anchor lies at most so many bytes after the start of its string
GROUP_ANCHORS = 20_000


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, position, gram) of the anchors of all strings of LENGTH bytes."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            raw, bounds = utf8(piece.column("text"))
            at, grams = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
            if len(raw) >= LENGTH:
                grams = mix(SubstringHashes(raw).windows(GRAM))
                keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
                width = REACH + 1
                padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
                padded[:len(keys)] = keys
                table = padded.reshape(-1, width)
                ahead = np.minimum.accumulate(table, axis=1).ravel()
                behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
                n = len(raw) - LENGTH + 1
                least = np.minimum(behind[:n], ahead[REACH:REACH + n]) & np.uint64(0xFFFFFFFF)
                whole = np.zeros(n + 1, dtype=np.int64)  # strings within one text
                long = np.diff(bounds) >= LENGTH
                np.add.at(whole, bounds[:-1][long], 1)
                np.add.at(whole, bounds[1:][long] - LENGTH + 1, -1)
                at = np.unique(least[np.cumsum(whole)[:-1] > 0]).astype(np.int64)
            owner = np.searchsorted(bounds, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(owner)), pa.array(at - bounds[owner]),
                 pa.array(grams[at].view(np.int64))], ["doc_id", "position", "gram"])


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which `known` bytes need no comparison."""
    n = min(len(a), len(b))
    x, y = a[known:n], b[known:n]
    if x == y:
        return n
    return n - ((int.from_bytes(x, "big") ^ int.from_bytes(y, "big")).bit_length() + 7) // 8


def front_code(texts: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Each text as its common prefix with the text before and the rest."""
    shared = [common_prefix(a, b) for a, b in zip([b"", *texts], texts)]
    return shared, [t[n:] for t, n in zip(texts, shared)]


def front_decode(shared: list[int], rests: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """(common prefix with the text before, text) for each text."""
    text = b""
    for n, rest in zip(shared, rests):
        text = text[:n] + rest
        yield n, text


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of (common prefix with the text before, text).

    Yields (run, common prefix with the text yielded before, text) in order.
    """
    size = 1
    while size < len(runs):
        size *= 2
    ended = (-1, b"")

    def beats(a: list, b: list) -> bool:
        """Whether a comes first.  Entries are [prefix shared with the last winner, text, run]."""
        if a[0] != b[0]:
            return a[0] > b[0]
        if a[0] < 0:
            return True
        n = common_prefix(a[1], b[1], a[0])
        first = a[1][n:n + 1] <= b[1][n:n + 1]
        (b if first else a)[0] = n
        return first

    def play(node: int) -> list:
        if node >= size:
            run = node - size
            start = next(runs[run], ended) if run < len(runs) else ended
            return [start[0], start[1], run]
        a, b = play(2 * node), play(2 * node + 1)
        if beats(a, b):
            losers[node] = b
            return a
        losers[node] = a
        return b

    losers: list = [None] * size
    winner = play(1)
    while winner[0] >= 0:
        yield winner[2], winner[0], winner[1]
        run = winner[2]
        following = next(runs[run], ended)
        winner = [following[0], following[1], run]
        node = (size + run) // 2
        while node:
            if not beats(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


_RUN = ("group int, shared array<int>, rests array<binary>, left_shared array<int>, "
        "left_rests array<binary>, docs array<long>, positions array<long>")


def _sorted_runs(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Front-coded runs of the suffixes at the anchors of documents, one for each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries: dict[int, list[tuple[bytes, bytes, int, int]]] = {}
            texts, anchors = batch.column("text"), batch.column("anchors")
            for doc, text, row in zip(batch.column("doc_id").to_pylist(), texts, anchors):
                raw = text.as_buffer().to_pybytes()
                values = row.values
                for at, gram in zip(values.field("position").to_pylist(), values.field("gram").to_pylist()):
                    entries.setdefault(gram % groups, []).append(
                        (raw[at:at + LENGTH], raw[max(at - REACH, 0):at][::-1], doc, at))
            rows = []
            for group, found in entries.items():
                found.sort()
                rows.append((group, *front_code([e[0] for e in found]), *front_code([e[1] for e in found]),
                             [e[2] for e in found], [e[3] for e in found]))
            kinds = (pa.int32(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int32()),
                     pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            names = ["group", "shared", "rests", "left_shared", "left_rests", "docs", "positions"]
            for row in rows:
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names)

    return run


def repeated_starts(right: np.ndarray, left: np.ndarray, left_order: np.ndarray) -> np.ndarray:
    """Whether the string that starts d bytes before each anchor occurs again (anchors x d).

    right: common prefix of each suffix with the one before, in suffix order; left: the same for
    the reversed texts before the anchors, in the order `left_order`.
    """
    n = len(right)
    out = np.zeros((n, REACH + 1), dtype=bool)
    left_class = np.empty(n, dtype=np.int64)
    for d in range(REACH + 1):
        left_class[left_order] = np.cumsum(left < d)
        both = np.cumsum(right < LENGTH - d) * (n + 1) + left_class
        order = np.argsort(both, kind="stable")
        same = both[order[1:]] == both[order[:-1]]
        out[order[1:][same], d] = True
        out[order[:-1][same], d] = True
    return out


def _merged(table: pa.Table) -> pa.Table:
    """Repeated stretches (doc_id, start, end) of one group, from its sorted runs."""
    runs = table.to_pylist()
    befores = [front_decode(r["left_shared"], r["left_rests"]) for r in runs]
    places = [iter(zip(r["docs"], r["positions"])) for r in runs]
    shared, before, docs, positions, sizes = [], [], [], [], []
    for run, n, text in merge_runs([front_decode(r["shared"], r["rests"]) for r in runs]):
        shared.append(n)
        sizes.append(len(text))
        before.append(next(befores[run])[1])
        doc, at = next(places[run])
        docs.append(doc)
        positions.append(at)
    order = sorted(range(len(before)), key=before.__getitem__)
    in_order = [before[i] for i in order]
    left = [-1, *(common_prefix(a, b) for a, b in zip(in_order, in_order[1:]))]
    shared[:1] = [-1]
    again = repeated_starts(np.array(shared), np.array(left), np.array(order, dtype=np.int64))
    # A string must lie within its text on both sides of the anchor.
    distance = np.arange(REACH + 1)
    again &= distance <= np.array([len(b) for b in before])[:, None]
    again &= LENGTH - distance <= np.array(sizes)[:, None]
    edges = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    _, last = np.nonzero(edges == -1)
    at = np.array(positions, dtype=np.int64)[row]
    return pa.table({"doc_id": np.array(docs, dtype=np.int64)[row], "start": at - last + 1,
                     "end": at - first + LENGTH})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the stretches out of the texts' bytes."""
    for batch in (piece for whole in batches for piece in pieces(whole, "text")):
        kept, removed, spans = [], [], []
        for text, row in zip(batch.column("text"), batch.column("stretches").to_pylist()):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            parts, at, n = [], 0, 0
            opened = -1  # the end of the last removed run
            for s in sorted((s["start"], s["end"]) for s in row or []):
                if s[0] > opened:
                    parts.append(raw[at:s[0]])
                    n += 1
                opened = at = max(opened, s[1])
            parts.append(raw[at:])
            kept.append(b"".join(parts))
            removed.append(len(raw) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a string of LENGTH bytes covers which also starts elsewhere.

    docs: doc_id (long, distinct) and text; other columns are ignored.  Returns (doc_id, kept,
    n_removed, n_spans): the remaining bytes of the UTF-8 text, the number of removed bytes and
    of runs of them.  All occurrences go, also overlapping ones and those within one text.
    Strings are judged on the input and never cross texts.  Null and empty texts stay empty.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    anchors = store(docs.mapInArrow(_anchors, "doc_id long, position long, gram long"), "anchors")
    repeated = anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    places = store(anchors.join(repeated, "gram").groupBy("doc_id").agg(
        F.collect_list(F.struct("position", "gram")).alias("anchors")), "anchors")
    total = places.agg(F.sum(F.size("anchors"))).first()[0] or 0
    groups = total // GROUP_ANCHORS + 1
    runs = store(docs.join(places, "doc_id").mapInArrow(_sorted_runs(groups), _RUN), "runs")
    stretches = runs.groupBy("group").applyInArrow(_merged, "doc_id long, start long, end long")
    by_doc = store(stretches.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("stretches")), "stretches")
    return docs.join(by_doc, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, kept binary, n_removed long, n_spans long")
