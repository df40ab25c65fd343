"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary.

A text's segmentations are the paths of its piece lattice.  A forward Viterbi pass finds the best
score up to every position; a backward A* search from the end uses these scores as exact estimates
of what is left, so it completes paths in order of their total score.  No piece reaches over two
characters that stand side by side in no piece, so a text is cut there into units, and its
segmentations combine those of its units.
"""

from __future__ import annotations

import heapq
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import SubstringHashes, pieces

SPACE = "▁"
BEST = 2
CACHED_UNITS = 300_000
LEARNED_AT_ONCE = 20_000
_OUTSIDE = 0x110000  # a code no character has

Path = tuple[float, bytes]  # score, and piece ids as 32-bit integers
_total = itemgetter(0)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    """A number under 2**20 for each pair of neighbouring characters."""
    return (codes[:-1] * np.uint32(0x9E3779B1) ^ codes[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(12)


class Pieces:
    """The vocabulary of a SentencePiece model file, and up to n segmentations of texts into it.

    Pieces are scored by their rank r as -log(r + 2), as if their frequencies followed Zipf's
    law.  Characters outside the vocabulary become their UTF-8 bytes, at a score under all others.
    """

    def __init__(self, path: str, n: int = BEST):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.n = n
        self.bytes = {int(names[i][1:-1], 16): i for i in range(size) if model.is_byte(i)}
        plain = [i for i in range(size)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scores = -np.log(np.arange(len(plain)) + 2.0)
        self.scores = {names[i]: s for i, s in zip(plain, scores.tolist())}
        self.byte_score = float(scores[-1]) - 10
        self._raw = [name.encode() for name in names]
        for byte, i in self.bytes.items():
            self._raw[i] = bytes([byte])
        self._score_of = np.full(size + 1, -np.inf)  # the last one stands for "no piece"
        self._score_of[plain] = scores
        self._pairs = np.zeros(1 << 20, dtype=bool)
        by_length: dict[int, list[int]] = {}
        for i in plain:
            by_length.setdefault(len(names[i]), []).append(i)
        self._tables = {}
        for length, ids in by_length.items():
            codes = _codes("".join(names[i] for i in ids))
            hashes = SubstringHashes(codes).windows(length)[::length]
            order = np.argsort(hashes)
            first_bits = np.zeros(1 << 16, dtype=bool)
            first_bits[hashes >> np.uint64(48)] = True
            self._tables[length] = first_bits, hashes[order], np.array(ids, dtype=np.int32)[order]
            for k in range(length - 1):
                self._pairs[_pair_slots(codes.reshape(-1, length)[:, k:k + 2].T).ravel()] = True
        self._known: dict[str, tuple[float, bytes, float, tuple[Path, ...]]] = {}

    def _lattice(self, codes: np.ndarray) -> np.ndarray:
        """The piece of each length that ends at each character, or -1."""
        found = np.full((len(codes), max(self._tables)), -1, dtype=np.int32)
        hashes = SubstringHashes(codes)
        for length, (first_bits, known, ids) in self._tables.items():
            if length <= len(codes):
                here = hashes.windows(length)
                at = np.flatnonzero(first_bits[here >> np.uint64(48)])
                here = here[at]
                place = np.minimum(np.searchsorted(known, here), len(known) - 1)
                same = known[place] == here
                found[at[same] + length - 1, length - 1] = ids[place[same]]
        return found

    def _learn(self, units: list[str]) -> None:
        """Find the n best segmentations of units that are not known yet."""
        units = sorted(units, key=len, reverse=True)
        codes = _codes("\0" + "\0".join(units)).copy()
        lengths = np.array([len(u) for u in units])
        starts = np.cumsum(lengths + 1) - lengths - 1
        codes[starts] = _OUTSIDE
        found = self._lattice(codes)
        single = self._score_of[found[:, 0]]
        foreign = found[:, 0] < 0
        size = 1 + sum((codes >= least).astype(int) for least in (0x80, 0x800, 0x10000))
        single[foreign] = self.byte_score * size[foreign]

        # Forward: the best score up to each character, and the n best last pieces there.
        n = min(self.n, found.shape[1])
        score = np.zeros(len(codes))
        totals = np.full((len(codes), n), -np.inf)
        choice = np.zeros((len(codes), n), dtype=np.int64)
        back = np.arange(found.shape[1])
        for step in range(1, int(lengths[0]) + 1):
            at = starts[:np.searchsorted(-lengths, -step, side="right")] + step
            reach = back[:step]
            last = self._score_of[found[at, :len(reach)]]
            last[:, 0] = single[at]
            last += score[at[:, None] - 1 - reach]
            row = np.arange(len(at))
            for k in range(min(n, len(reach))):
                choice[at, k] = pick = last.argmax(axis=1)
                totals[at, k] = last[row, pick]
                last[row, pick] = -np.inf
            score[at] = totals[at, 0]
        piece = np.take_along_axis(found, choice, axis=1)
        own = np.where(choice == 0, single[:, None], self._score_of[piece])
        piece = np.where((choice == 0) & foreign[:, None], -1 - codes.astype(np.int32)[:, None], piece)
        owner, scores, ids = self._search(starts, starts + lengths, totals, choice + 1, own, piece)
        first = np.searchsorted(owner, np.arange(len(units) + 1)).tolist()
        paths = list(zip(scores.tolist(), ids))
        for unit, i, j in zip(units, first, first[1:]):
            loss = paths[i][0] - paths[i + 1][0] if j > i + 1 else np.inf
            self._known[unit] = *paths[i], loss, tuple(paths[i:j])

    def _search(self, starts: np.ndarray, ends: np.ndarray, totals: np.ndarray, length: np.ndarray,
                own: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Backward A* through all units at once: (unit, score, ids) of the n best paths of each.

        totals, length, own, piece: the best last pieces at each character, with the best score
        through each.  A unit's queue holds its n best suffixes by their total score, best first;
        they stand for different paths, so no more than n can be wanted.
        """
        n = self.n
        unit = np.arange(len(starts))
        queue = np.full((len(unit), n), -np.inf)
        queue[:, 0] = 0
        at, behind = np.repeat(ends[:, None], n, axis=1), np.zeros((len(unit), n))
        node = np.full((len(unit), n), -1)
        count, size = np.zeros(len(unit), dtype=np.int64), 0
        pieces_of, next_of, found = [], [], []  # a suffix is a node: its first piece and the node after it
        while len(unit):
            here, so_far, last = at[:, 0], behind[:, 0], node[:, 0]
            done = here == starts[unit]
            found.append((unit[done], so_far[done], last[done]))
            count[unit[done]] += 1
            ahead = totals[here] + so_far[:, None]
            ahead[done] = -np.inf
            pieces_of.append(piece[here].ravel())
            next_of.append(np.repeat(last, ahead.shape[1]))
            new = size + np.arange(ahead.size).reshape(ahead.shape)
            size += ahead.size
            queue = np.hstack([queue[:, 1:], ahead])
            order = np.argsort(-queue, axis=1, kind="stable")[:, :n]
            queue, at, behind, node = (np.take_along_axis(x, order, axis=1) for x in (
                queue, np.hstack([at[:, 1:], here[:, None] - length[here]]),
                np.hstack([behind[:, 1:], so_far[:, None] + own[here]]), np.hstack([node[:, 1:], new])))
            more = (queue[:, 0] > -np.inf) & (count[unit] < n)
            unit, queue, at, behind, node = (x[more] for x in (unit, queue, at, behind, node))
        owner, score, node = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(owner, kind="stable")
        owner, score, node = owner[order], score[order], node[order]

        pieces_of, next_of = np.concatenate(pieces_of), np.concatenate(next_of)
        path, steps = np.arange(len(node)), []
        while len(path):
            steps.append((path, pieces_of[node]))
            node = next_of[node]
            path, node = path[node >= 0], node[node >= 0]
        path, ids = (np.concatenate(x) for x in zip(*steps))
        order = np.argsort(path, kind="stable")
        path, ids = path[order], ids[order].astype(np.int32)
        bounds = (4 * np.searchsorted(path, np.arange(len(owner) + 1))).tolist()
        raw = ids.tobytes()
        out = list(map(raw.__getitem__, map(slice, bounds, bounds[1:])))
        for i in np.unique(path[ids < 0]).tolist():
            out[i] = self._with_bytes(out[i])
        return owner, score, out

    def _with_bytes(self, ids: bytes) -> bytes:
        """Ids in which each character outside the vocabulary, -1 - its code, became its bytes."""
        out = array("i")
        for i in array("i", ids):
            out.extend([i] if i >= 0 else [self.bytes[b] for b in chr(-1 - i).encode()])
        return out.tobytes()

    def encode(self, texts: list[str]) -> list[list[Path]]:
        """Up to n segmentations of each whole text, best first."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        bounds = [0, *accumulate(map(len, marked))]
        joined = "".join(marked)
        if not joined:
            return [[(0.0, b"")] for _ in texts]
        cut = np.ones(len(joined) + 1, dtype=bool)
        cut[1:-1] = ~self._pairs[_pair_slots(_codes(joined))]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        first = np.searchsorted(cuts, bounds).tolist()
        ends = cuts.tolist()
        units = list(map(joined.__getitem__, map(slice, ends, ends[1:])))
        if len(self._known) > CACHED_UNITS:
            self._known.clear()
        new = list(set(units).difference(self._known))
        for k in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[k:k + LEARNED_AT_ONCE])
        known = list(map(self._known.__getitem__, units))
        return [self._combine(known[a:b]) for a, b in zip(first, first[1:])]

    def _combine(self, units: list[tuple[float, bytes, float, tuple[Path, ...]]]) -> list[Path]:
        """The n best segmentations of a text from those of its units."""
        if not units:
            return [(0.0, b"")]
        scores, ids, losses, _ = zip(*units)
        best = sum(scores)
        # The n best differ from each other only in the n - 1 units with the smallest first loss.
        ways: list[tuple[float, dict[int, int]]] = [(0.0, {})]
        for i in heapq.nsmallest(self.n - 1, range(len(units)), key=losses.__getitem__):
            ways = heapq.nsmallest(self.n, [(loss + scores[i] - s, {**changed, i: k} if k else changed)
                                            for loss, changed in ways for k, (s, _) in enumerate(units[i][3])],
                                   key=_total)
        out = []
        for loss, changed in ways:
            parts = list(ids)
            for i, k in changed.items():
                parts[i] = units[i][3][k][1]
            out.append((best - loss, b"".join(parts)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation."""
        text = b"".join(map(self._raw.__getitem__, array("i", ids))).decode()
        return text.replace(SPACE, " ")[1:]


_vocabularies: dict[tuple[str, int], Pieces] = {}  # kept by a Python worker between its tasks


def _segmenter(path: str, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (path, n) not in _vocabularies:
            _vocabularies[path, n] = Pieces(path, n)
        vocabulary = _vocabularies[path, n]
        for part in (piece for batch in batches for piece in pieces(batch, "text", 1_000_000)):
            texts = [t or "" for t in part.column("text").to_pylist()]
            paths = vocabulary.encode(texts)
            best = [p[0][1] for p in paths]
            bounds = np.cumsum([0, *(len(ids) // 4 for ids in best)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(best), dtype=np.int32))),
                 pa.array([[s for s, _ in p] for p in paths], pa.list_(pa.float64())),
                 pa.array([[zlib.crc32(ids) for _, ids in p] for p in paths], pa.list_(pa.int64())),
                 pa.array([vocabulary.decode(ids) == t for ids, t in zip(best, texts)])],
                ["doc_id", "piece_ids", "scores", "crc32s", "restored"])

    return run


def segment(docs: DataFrame, model: str, n: int = BEST) -> DataFrame:
    """Encode whole texts: (doc_id, piece_ids, scores, crc32s, restored) for every row of docs.

    docs: doc_id (long) and text; other columns are ignored.  model: a SentencePiece model file
    that every executor can read.  piece_ids is the best segmentation; scores and crc32s (over
    the ids as little-endian 32-bit integers) describe the n best ones, best first, fewer if the
    text has fewer.  restored: whether decoding gives the text back (only texts that hold the
    space mark U+2581 itself can lose it).  Null and empty texts have no pieces and score 0.
    """
    schema = "doc_id long, piece_ids array<int>, scores array<double>, crc32s array<long>, restored boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_segmenter(model, n), schema)
