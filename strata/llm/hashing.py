"""Vectorized hashing of words and word shingles over Arrow text columns.

All texts of a piece are hashed at once: a running polynomial hash (mod 2^64) gives the hash
of any substring by one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
PIECE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(n, base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 2 * PIECE_BYTES:
            _powers[name] = table
    return table[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty) and the offset at which each text starts."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(batch: pa.RecordBatch, column: str,
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each piece holds about `max_bytes` of `column`.

    A longer text makes a piece of its own and is never cut.
    """
    if not batch.num_rows:
        return
    _, bounds = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


class SubstringHashes:
    """Hashes of substrings of one byte buffer."""

    def __init__(self, raw: np.ndarray):
        n = len(raw) + 1
        self._inverse = _power_table("inverse", pow(_BASE, -1, 2**64), n)
        self._sums = np.zeros(n, dtype=np.uint64)
        values = raw.astype(np.uint64)
        values += np.uint64(7)
        values *= _power_table("power", _BASE, n)[:-1]
        np.cumsum(values, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Unmixed hash of every substring of `width` bytes."""
        n = len(self._sums) - width
        return (self._sums[width:] - self._sums[:n]) * self._inverse[:n]


def split_words(raw: np.ndarray, bounds: np.ndarray, in_word: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of `in_word` bytes, and each text's first word index.

    Runs end where a text ends.  The last array has one more entry than there are texts.
    """
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[bounds] = True
    before = np.zeros(len(raw), dtype=bool)
    before[1:] = in_word[:-1]
    starts = np.flatnonzero(in_word & (~before | edge[:-1]))
    after = np.zeros(len(raw), dtype=bool)
    after[:-1] = in_word[1:]
    ends = np.flatnonzero(in_word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def shingles(column: pa.Array, k: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-word shingles of each text, and the index at which each text starts.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.  A text
    of fewer than k words has its whole word sequence as its one shingle; a text without
    words has none.  Repeated shingles are kept.
    """
    raw, bounds = utf8(column)
    raw = _LOWER[raw]
    starts, ends, first = split_words(raw, bounds, ~_SPACE[raw])
    words = SubstringHashes(raw)(starts, ends)
    n_words = np.diff(first)
    counts = np.where(n_words >= k, n_words - k + 1, np.minimum(n_words, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    n = max(len(words) - k + 1, 0)
    rolled = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        rolled = mix(rolled * np.uint64(3) + words[i:i + n])
    out = np.empty(offsets[-1], dtype=np.uint64)
    long = n_words >= k
    where = np.repeat(first[:-1] - offsets[:-1], counts) + np.arange(len(out))
    in_long = np.repeat(long, counts)
    out[in_long] = rolled[where[in_long]]
    for i in np.flatnonzero(~long & (n_words > 0)):
        h = np.full(1, n_words[i], dtype=np.uint64)
        for word in words[first[i]:first[i + 1]]:
            h = mix(h * np.uint64(3) + word)
        out[offsets[i]] = h[0]
    return out, offsets


def shingle_sets(column: pa.Array, k: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingles`, with each text's hashes sorted and distinct."""
    hashes, offsets = shingles(column, k)
    for a, b in zip(offsets[:-1], offsets[1:]):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
