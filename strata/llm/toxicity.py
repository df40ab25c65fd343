"""Toxic spans by a conditional random field, and document scores from its marginals.

Labels are known per document only.  Tokens get theirs from word statistics: in toxic training
documents, words (or word beginnings) that are far more common there than in clean documents are
toxic tokens.  A linear-chain model learns these tags; its forward-backward marginals give the
offending spans of any text, and a logistic layer turns their sum, peak and the text's length
into the document score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.chain import Chain, Layout, fit
from strata.llm.hashing import _LOWER, SubstringHashes, mix, pieces, split_words, utf8

SLOTS = 1 << 18
STRETCH = 256  # tokens; longer lines are tagged in stretches of this length
BEGINNINGS = (4, 5, 6, 8)
TRAINING_DOCUMENTS = 2000  # of each label, at most
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Tokens:
    """All tokens of a column of texts: byte offsets, feature slots, and sequences."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # the first token of each text, and the number of all tokens
    features: np.ndarray
    lengths: np.ndarray  # of the sequences: lines, cut into stretches


def tokenize(raw: np.ndarray, bounds: np.ndarray) -> Tokens:
    """Tokens are runs of letters and digits, with A-Z lower-cased."""
    low = _LOWER[raw]
    starts, ends, first = split_words(low, bounds, _LETTER[low])
    hashes = SubstringHashes(low)
    slots = [mix(hashes(starts, ends))]
    for n in BEGINNINGS:
        part = mix(hashes(starts, np.minimum(starts + n, ends)) + np.uint64(n))
        slots.append(np.where(ends - starts >= n, part, np.uint64(0)))
    features = np.stack([(s % np.uint64(SLOTS - 2)).astype(np.int32) + 2 * (s > 0) for s in slots] + [
        np.ones(len(starts), dtype=np.int32)], axis=1)
    breaks = np.unique(np.concatenate([first, np.searchsorted(starts, np.flatnonzero(raw == 10))]))
    lengths = np.diff(breaks)
    full = lengths // STRETCH
    cut = np.full(int((full + 1).sum()), STRETCH, dtype=np.int64)
    cut[np.cumsum(full + 1) - 1] = lengths - full * STRETCH
    return Tokens(starts, ends, first, features, cut[cut > 0])


def _per_text(marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum, peak and length features of each text; a text without tokens has the lowest."""
    n = np.diff(first)
    sums = np.diff(np.concatenate([[0], np.cumsum(marginals)])[first])
    peak = np.zeros(len(n))
    some = n > 0
    if some.any():
        peak[some] = np.maximum.reduceat(marginals, first[:-1][some])
    peak = np.clip(peak, 1e-6, 1 - 1e-6)
    return np.stack([np.log(np.maximum(sums, 0) + 1e-3), np.log(peak / (1 - peak)) / 4,
                     np.log1p(n), np.ones(len(n))], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method with a small ridge."""
    w = np.zeros(x.shape[1])
    ridge = 1e-3 * weight.sum() * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        w += np.linalg.solve(curve, x.T @ (weight * (y - p)) - ridge @ w)
    return w


@dataclass
class ToxicityModel:
    chain: Chain
    layer: np.ndarray

    def score(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, Tokens, np.ndarray]:
        """Score of each text, its tokens, and each token's probability of being toxic."""
        tokens = tokenize(raw, bounds)
        marginals = self.chain.marginals(self.chain.emissions(tokens.features), Layout(tokens.lengths))
        scores = 1 / (1 + np.exp(-np.clip(_per_text(marginals, tokens.first) @ self.layer, -30, 30)))
        return scores, tokens, marginals


def token_labels(tokens: Tokens, toxic: np.ndarray, least_documents: int = 8,
                 least_ratio: float = 20.0) -> np.ndarray:
    """1 for tokens of toxic texts with a feature that marks toxic texts.

    A feature marks them if at least `least_documents` toxic texts hold it and its share of the
    toxic texts is `least_ratio` times that of the clean ones.
    """
    columns = tokens.features.T[:-1]
    bad, good = np.zeros(SLOTS), np.zeros(SLOTS)  # texts that hold each feature
    for count, label in ((bad, 1), (good, 0)):
        for text in np.flatnonzero(toxic == label):
            count[np.unique(columns[:, tokens.first[text]:tokens.first[text + 1]])] += 1
    ratio = ((bad + 0.5) / (toxic.sum() + 1)) / ((good + 0.5) / ((1 - toxic).sum() + 1))
    marking = (bad >= least_documents) & (ratio >= least_ratio)
    marking[0] = False
    marked = np.zeros(len(tokens.features), dtype=bool)
    for column in columns:
        marked |= marking[column]
    return (marked & np.repeat(toxic == 1, np.diff(tokens.first))).astype(np.int64)


def _training_tokens(texts: pa.Array) -> Tokens:
    """The tokens of all texts without their places, read a piece at a time to save memory."""
    first, features, lengths = [np.zeros(1, dtype=np.int64)], [np.zeros((0, len(BEGINNINGS) + 2), dtype=np.int32)], []
    for piece in pieces(pa.record_batch([texts], ["text"]), "text"):
        tokens = tokenize(*utf8(piece.column("text")))
        first.append(first[-1][-1] + tokens.first[1:])
        features.append(tokens.features)
        lengths.append(tokens.lengths)
    none = np.zeros(0, dtype=np.int64)
    return Tokens(none, none, np.concatenate(first), np.concatenate(features), np.concatenate([none, *lengths]))


def train(texts: pa.Array, toxic: np.ndarray, clean_weight: float = 1.0) -> ToxicityModel:
    """Fit the model on labelled texts; each clean text stands for `clean_weight` of them.

    Unless both labels occur, nothing tells toxic texts apart, and every score is next to 0.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    tokens = _training_tokens(texts)
    _, sample, kinds = np.unique(tokens.features[:, 0], return_index=True, return_inverse=True)
    chain = fit(tokens.features[sample], kinds, token_labels(tokens, toxic), tokens.lengths, SLOTS)
    marginals = chain.marginals(chain.emissions(tokens.features), Layout(tokens.lengths))
    weight = np.where(toxic == 1, 1.0, clean_weight)
    both = 0 < toxic.sum() < len(toxic)
    layer = _logistic(_per_text(marginals, tokens.first), toxic, weight) if both else np.array([0, 0, 0, -30.0])
    return ToxicityModel(chain, layer)


def train_from_tables(docs: DataFrame, labels: DataFrame,
                      most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on at most `most` toxic and `most` clean documents, picked by a hash of the id.

    labels: doc_id and toxic (0 or 1; null rows are ignored).  The shares of the two labels
    among all labelled documents set the document threshold.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic")
    count = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    picked = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for t in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .select("text", "toxic").distinct().toArrow())
    share = [min(count.get(t, 0), most) / max(count.get(t, 0), 1) for t in (0, 1)]
    return train(rows["text"].combine_chunks(), rows["toxic"].to_numpy(),
                 (share[1] or 1) / (share[0] or 1))


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                raw, bounds = utf8(piece.column("text"))
                scores, tokens, marginals = model.score(raw, bounds)
                hot = marginals >= 0.5
                before, after = np.zeros(len(hot), dtype=bool), np.zeros(len(hot), dtype=bool)
                before[1:], after[:-1] = hot[:-1], hot[1:]
                inner = np.zeros(len(hot) + 1, dtype=bool)
                inner[tokens.first] = True  # spans end where a text ends
                opens = np.flatnonzero(hot & (~before | inner[:-1]))
                closes = np.flatnonzero(hot & (~after | inner[1:]))
                characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                owner = np.searchsorted(bounds, tokens.starts[opens], side="right") - 1
                base = characters[bounds[owner]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(characters[tokens.starts[opens]] - base),
                     pa.array(characters[tokens.ends[closes]] - base)], ["start", "end"])
                ends = np.searchsorted(opens, tokens.first).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(scores), pa.ListArray.from_arrays(pa.array(ends), spans)],
                    ["doc_id", "score", "spans"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, spans) for every row of docs (doc_id, text; others are ignored).

    score: 0 to 1, higher for texts likelier to be toxic.  spans: start and end (exclusive, in
    code points) of runs of toxic tokens.  Only the text counts.  A null or empty text has no
    spans and the score of a text without toxic words.
    """
    schema = "doc_id long, score double, spans array<struct<start:bigint,end:bigint>>"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(_scorer(model), schema)
