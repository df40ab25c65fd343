"""Token-id files: documents as Parquet lists of token ids, in document order.

Ids are dictionary-encoded (a vocabulary fits a column chunk's dictionary), row groups and pages
have set sizes, and Spark writes page indexes.  A reader of some documents or of the metadata
columns alone reads little else.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.hashing import SubstringHashes, pieces, utf8

END_ID = 0
SLOT_BITS = 21  # slots for remembered words
REMEMBERED_IDS = 8_000_000
# What a byte surely is.  Some characters that begin with C2, E1, E2 or E3 are white.
_BLACK, _SPACE, _ASCII_BLACK, _FEED, _LETTER, _POINT, _WORD = 1, 2, 4, 8, 16, 32, 64
_KINDS = bytes(
    _BLACK * (b not in (*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3)) + _SPACE * (b == 32)
    + _ASCII_BLACK * (32 < b < 128) + _FEED * (b == 10) + _LETTER * (65 <= b & ~32 <= 90 and b < 128)
    + _POINT * (b in b"!\"(),-./:;?")
    # Stretches of these bytes alone are letters: A-Z, a-z and all from U+00C0 to U+00FF but two signs.
    + _WORD * (65 <= b & ~32 <= 90 and b < 128 or b == 0xC3 or 0x80 <= b < 0xC0 and b not in (0x97, 0xB7))
    for b in range(256))
# The character that stands for each byte in a byte-level vocabulary: itself if it is printable,
# else the next one from U+0100 on.  A line feed stays, to divide words.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARACTERS = np.zeros(256, dtype="<u4")
_BYTE_CHARACTERS[_PRINTABLE] = _PRINTABLE
_BYTE_CHARACTERS[_BYTE_CHARACTERS == 0] = 256 + np.arange(256 - len(_PRINTABLE))
_BYTE_CHARACTERS[10] = 10
SCHEMA = "shard int, doc_id long, shard_start long, n_tokens long, token_ids array<int>"
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches of `values` that begin at `starts`, one after another."""
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(counts.sum())]


def _cuts(kinds: np.ndarray) -> np.ndarray:
    """Whether a new stretch surely starts at each byte, whatever stands around it.

    That is at a space before a black character, at a point after a letter, at a line feed after
    a black character, and after a line feed between two of them.
    """
    cut = np.zeros(len(kinds), dtype=np.uint8)
    here, after = kinds[:-1], kinds[1:]
    cut[:-1] = here // _SPACE & after
    feed = here // _ASCII_BLACK & after // _FEED & 1
    cut[1:] |= feed | (here // _LETTER & after // _POINT)
    cut[2:] |= feed[:-1] & kinds[2:] // _ASCII_BLACK
    return cut & 1 == 1


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    No token of a byte-level tokenizer reaches over the places at which `_cuts` divides a text, so
    its parts have the ids of the whole.  Texts that hold a special token's string are not cut.

    Words are remembered by hash, each in the one slot that its hash names, where a newer word
    replaces an older one; their ids lie in one array.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        size = self._tokenizer.get_vocab_size()
        # A byte-level token has one character for each of its bytes.
        self._token_bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(size)])
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._hashes = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self._starts = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self._counts = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        self._ids, self._used = np.zeros(REMEMBERED_IDS, dtype=np.uint32), 0

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32)
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _keep(self, ids: np.ndarray) -> int:
        """Append ids to those remembered; returns where they start."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], np.zeros(self._used, dtype=np.uint32)])  # doubles it
        self._ids[start:self._used] = ids
        return start

    def _learn(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, joined: np.ndarray, letters: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Encode stretches of `raw`; returns where the ids of each start and how many there are.

        `joined` and `letters` have no white character but a space at the start.  Many of the first
        are encoded as one text, with a line feed before each.  The others, all letters, are single
        words for the tokenizer's model.
        """
        at, counts = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)

        def lines(part: np.ndarray) -> np.ndarray:
            before = np.cumsum(lengths[part]) - lengths[part]
            return np.insert(_gather(raw, starts[part], lengths[part]), before, 10)

        words = np.flatnonzero(letters)
        for first in range(0, len(words), 5_000):
            part = words[first:first + 5_000]
            characters = _BYTE_CHARACTERS[lines(part)].tobytes().decode("utf-32-le")
            ids = [[t.id for t in self._tokenizer.model.tokenize(word)] for word in characters.split("\n")[1:]]
            counts[part] = list(map(len, ids))
            at[part] = self._keep(np.array(list(chain.from_iterable(ids)), dtype=np.uint32))
            at[part] += np.cumsum(counts[part]) - counts[part]
        words = np.flatnonzero(joined)
        for first in range(0, len(words), 20_000):
            part = words[first:first + 20_000]
            ids = self._encode([lines(part).tobytes().decode()])[0]
            ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), np.cumsum(lengths[part] + 1)) + 1
            counts[part] = np.diff(ends, prepend=0) - 1
            at[part] = self._keep(ids) + ends - counts[part]
        alone = np.flatnonzero(~joined & ~letters)
        texts = [raw[a:a + n].tobytes().decode() for a, n in zip(starts[alone].tolist(), lengths[alone].tolist())]
        for i, ids in zip(alone.tolist(), self._encode(texts)):
            at[i], counts[i] = self._keep(ids), len(ids)
        return at, counts

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each."""
        raw, bounds = utf8(column)
        if self._used > REMEMBERED_IDS * 3 // 4:
            self._used = 0
            self._counts[:] = 0
        kinds = np.frombuffer(raw.tobytes().translate(_KINDS), dtype=np.uint8)
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[:-1] = _cuts(kinds)
        last = bounds[1:][np.diff(bounds) > 0] - 1
        edge[last] &= raw[last] != 32  # the character after such a space is the next text's
        data, whole = raw.tobytes() if self._special else b"", []
        for content in self._special:
            found = data.find(content)
            while found >= 0:
                text = np.searchsorted(bounds, found, side="right") - 1
                edge[bounds[text]:bounds[text + 1]] = False
                whole.append(text)
                found = data.find(content, max(int(bounds[text + 1]), found + 1))
        edge[bounds] = True
        edges = np.flatnonzero(edge)
        starts, lengths = edges[:-1], np.diff(edges)
        hashes = SubstringHashes(raw)(starts, edges[1:])
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at, counts = self._starts[slots].astype(np.int64), self._counts[slots].astype(np.int64)
        new = np.flatnonzero((self._hashes[slots] != hashes) | (counts == 0))
        if len(new):
            _, sample, same = np.unique(hashes[new], return_index=True, return_inverse=True)
            sample = new[sample]
            spaced = raw[starts[sample]] == 32
            inner = np.maximum(lengths[sample] - spaced, 1)
            every = np.bitwise_and.reduceat(_gather(kinds, starts[sample] + (lengths[sample] - inner), inner),
                                            np.cumsum(inner) - inner)
            uncut = np.isin(starts[sample], bounds[np.array(whole, dtype=np.int64)])
            letters = every & _WORD > 0
            new_at, new_counts = self._learn(raw, starts[sample], lengths[sample],
                                             (every & _BLACK > 0) & ~letters & ~uncut, letters)
            at[new], counts[new] = new_at[same], new_counts[same]
            self._hashes[slots[new]] = hashes[new]
            self._starts[slots[new]], self._counts[slots[new]] = at[new], counts[new]
        ends = np.concatenate([[0], np.cumsum(counts)])
        totals = np.diff(ends[np.searchsorted(starts, bounds)])
        return _gather(self._ids, at, counts), totals


_encoders: dict[str, WordEncoder] = {}  # one for each Python worker, kept between its tasks


def _encode_shard(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoders.setdefault(path, None) or WordEncoder(path)
        _encoders[path] = encode
        shard, start = TaskContext.get().partitionId(), 0
        for piece in (piece for whole in batches for piece in pieces(whole, "text")):
            ids, n = encode(piece.column("text"))
            ids = np.insert(ids, np.cumsum(n), END_ID)
            n += 1
            ends = np.concatenate([[0], np.cumsum(n)])
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), shard, dtype=np.int32)), piece.column("doc_id"),
                 pa.array(start + ends[:-1]), pa.array(n), lists],
                ["shard", "doc_id", "shard_start", "n_tokens", "token_ids"])
            start += int(ends[-1])

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode whole texts and write them to `path` in ascending doc_id order, END_ID after each.

    docs: doc_id (long) and text; other columns are ignored.  tokenizer: a file of the
    tokenizers library that every executor can read.  A null or empty text has only the end id.
    Shards are numbered in document order; `shard_start` counts the shard's ids before a document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(_encode_shard(tokenizer), SCHEMA).write.options(**WRITE_OPTIONS).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("token_ids")
        ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<u4")
        bounds = lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "shard", "shard_start", "n_tokens")),
             pa.array(sums, pa.int64())], ["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])


def token_index(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in written token files.

    start: the number of ids of all documents before it, over all shards.
    """
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    # One row for each shard.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    rows = files.mapInArrow(_checksums, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(bases), "shard").select(
        "doc_id", (F.col("base") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
