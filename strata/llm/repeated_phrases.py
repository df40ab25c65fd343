"""Removal of passages of WINDOW words that occur earlier, found by sharded phrase automata.

Of the phrases of PHRASE words in a window, the one with the smallest hash is its anchor, so equal
windows have equal anchors.  Stretches of text whose anchors occur more than once go to shards:
anchors that share the same documents share a shard, so that a copied passage travels as a whole.
Each shard confirms which windows recur, compiles them into an Aho-Corasick automaton over whole
words, and streams its stretches through it in document order.  Every window that the automaton
has met before is removed.  Very frequent anchors are spread over several shards, whose first
occurrences are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import SubstringHashes, mix, pieces, split_words, utf8
from strata.llm.stored import store

WINDOW = 20
PHRASE = 5
SHARD_ANCHORS = 15_000
COPIES = 500  # occurrences of one anchor in a shard, on average
BLOCK_WORDS = 500
_WORD = np.ones(256, dtype=bool)
_WORD[[32, *range(9, 14)]] = False


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, n, phrase): the hash of the phrase that anchors the n windows from `start` on."""
    reach = WINDOW - PHRASE + 1
    for batch in (piece for whole in batches for piece in pieces(whole, "text")):
        raw, bounds = utf8(batch.column("text"))
        starts, ends, first = split_words(raw, bounds, _WORD[raw])
        at, runs, phrases, owner = (np.zeros(0, dtype=np.int64) for _ in range(4))
        if len(starts) >= WINDOW:
            words = SubstringHashes(raw)(starts, ends)
            n = len(words) - PHRASE + 1
            phrases = np.zeros(n, dtype=np.uint64)
            for i in range(PHRASE):
                phrases = mix(phrases * np.uint64(3) + words[i:i + n])
            keys = (phrases & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
            least = np.lib.stride_tricks.sliding_window_view(keys, reach).min(axis=1) & np.uint64(0xFFFFFFFF)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
            whole = np.flatnonzero(doc[:len(least)] == doc[WINDOW - 1:])
            anchor, doc = least[whole].astype(np.int64), doc[whole]
            new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])][:len(whole)])
            owner = doc[new]
            at = whole[new] - first[owner]
            runs = np.diff(np.append(new, len(whole)))
            phrases = phrases[anchor[new]].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner)), pa.array(at.astype(np.int32)),
             pa.array(runs.astype(np.int32)), pa.array(phrases)], ["doc_id", "start", "n", "phrase"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words under neighbouring anchors of one shard, as one stretch."""
    schema = pa.schema([("shard", pa.int32()), ("spread", pa.bool_()), ("doc_id", pa.int64()),
                        ("start", pa.int64()), ("words", pa.binary())])
    for batch in (piece for whole in batches for piece in pieces(whole, "text")):
        out = []
        for doc, text, found in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("anchors")):
            words = text.as_buffer().to_pybytes().split()
            values = found.values
            columns = [values.field(c).to_numpy(zero_copy_only=False) for c in ("start", "n", "shard", "spread")]
            order = np.argsort(columns[0])
            start, n, shard, spread = (c[order] for c in columns)
            new = np.flatnonzero(np.r_[True, (start[1:] != start[:-1] + n[:-1]) | (shard[1:] != shard[:-1])
                                       | (spread[1:] != spread[:-1])])
            last = np.append(new[1:], len(start)) - 1
            for a, b, to, wide in zip(start[new].tolist(), (start[last] + n[last]).tolist(),
                                      shard[new].tolist(), spread[new].tolist()):
                out.append((to, wide, doc, a, b" ".join(words[a:b + WINDOW - 1])))
        columns = zip(*out) if out else [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class Letters(dict):
    """A letter for each different word, so that the automaton reads words as characters."""

    def __missing__(self, word: bytes) -> str:
        code = len(self) + 1
        self[word] = letter = chr(code if code < 0xD800 else code + 0x800)
        return letter


def recurring_windows(texts: list[str]) -> ahocorasick.Automaton | None:
    """An automaton of all strings of WINDOW letters that occur more than once, if any."""
    seen, automaton = set(), ahocorasick.Automaton()
    for text in texts:
        for i in range(len(text) - WINDOW + 1):
            window = text[i:i + WINDOW]
            if window in seen:
                automaton.add_word(window, window)
            else:
                seen.add(window)
    if not len(automaton):
        return None
    automaton.make_automaton()
    return automaton


def _located(table: pa.Table) -> pa.Table:
    """(doc_id, start, end, digest): stretches to remove; with a digest, windows first seen in this shard."""
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    letters = Letters()
    stretches = [words.split() for words in table.column("words").to_pylist()]
    texts = ["".join(map(letters.__getitem__, words)) for words in stretches]
    automaton = recurring_windows(texts)
    met, out = set(), []
    for doc, start, spread, words, text in zip(table.column("doc_id").to_pylist(), table.column("start").to_pylist(),
                                               table.column("spread").to_pylist(), stretches, texts):
        opened, closed, again = None, -1, set()
        for last, window in automaton.iter(text) if automaton else ():
            at = last - WINDOW + 1
            if window not in met:
                met.add(window)
                continue
            again.add(at)
            if at > closed:
                if opened is not None:
                    out.append((doc, start + opened, start + closed, None))
                opened = at
            closed = last + 1
        if opened is not None:
            out.append((doc, start + opened, start + closed, None))
        if spread:
            for at in range(len(words) - WINDOW + 1):
                if at not in again:
                    digest = blake2b(b" ".join(words[at:at + WINDOW]), digest_size=16).digest()
                    out.append((doc, start + at, start + at + WINDOW, digest))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, kinds)],
                    names=["doc_id", "start", "end", "digest"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that no removed stretch covers, joined by one space."""
    for batch in (piece for whole in batches for piece in pieces(whole, "text")):
        kept, n_words, n_removed = [], [], []
        for text, found in zip(batch.column("text"), batch.column("repeats").to_pylist()):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            parts, at = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in found or []):
                parts += words[at:start]
                at = max(at, end)
            parts += words[at:]
            kept.append(b" ".join(parts))
            n_words.append(len(words))
            n_removed.append(len(words) - len(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
             pa.array(n_removed, pa.int64())], ["doc_id", "kept", "n_words", "n_removed"])


def remove_repeated_phrases(docs: DataFrame) -> DataFrame:
    """Remove every word that a window of WINDOW words covers which occurs earlier.

    docs: doc_id (distinct) and text; other columns are ignored.  Returns (doc_id, kept, n_words,
    n_removed): the remaining words joined by one space, and the number of words before and removed.
    Earlier means a smaller doc_id, or the same text and an earlier start; so the first occurrence
    stays.  Windows are judged on the input and never cross texts.  Words are runs of characters
    other than ASCII white space, compared exactly.  Null and empty texts have no words.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    anchors = docs.mapInArrow(_anchors, "doc_id long, start int, n int, phrase long")
    # Phrases of one passage stand in the same documents, so they mostly have the same home.
    place = F.xxhash64("doc_id", F.floor(F.col("start") / BLOCK_WORDS))
    frequent = store(anchors.groupBy("phrase").agg(F.count("*").alias("copies"), F.min(place).alias("home"))
                     .where("copies > 1"), "phrases")
    shards = (frequent.agg(F.sum("copies")).first()[0] or 0) // SHARD_ANCHORS + 1
    parts = F.floor(F.col("copies") / COPIES) + 1
    shard = F.pmod(F.xxhash64("home", F.pmod(place, parts)), F.lit(shards)).cast("int")
    by_doc = anchors.join(frequent, "phrase").groupBy("doc_id").agg(F.collect_list(
        F.struct("start", "n", shard.alias("shard"), (parts > 1).alias("spread"))).alias("anchors"))
    stretches = docs.join(by_doc, "doc_id").mapInArrow(
        _stretches, "shard int, spread boolean, doc_id long, start long, words binary")
    located = store(stretches.groupBy("shard").applyInArrow(
        _located, "doc_id long, start long, end long, digest binary"), "repeats")
    firsts = located.where("digest IS NOT NULL")
    earliest = firsts.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count("*").alias("n"))
    later = firsts.join(earliest.where("n > 1"), "digest").where("struct(doc_id, start) > earliest")
    repeats = located.where("digest IS NULL").select("doc_id", "start", "end").union(later.select("doc_id", "start", "end"))
    by_doc = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    return docs.join(by_doc, "doc_id", "left").mapInArrow(
        _remove, "doc_id long, kept string, n_words long, n_removed long")
