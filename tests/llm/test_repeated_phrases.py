"""Removal of repeated passages against a plain search over all windows, on invented texts."""

import random

import pytest

from strata.llm import repeated_phrases
from strata.llm.repeated_phrases import WINDOW, remove_repeated_phrases


def brute_force(docs):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        out[doc] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    return out


def invented_texts():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(500)] + ["é", "x y", "中文", "W1"]

    def words(n):
        return rng.choices(vocabulary, k=n)

    passages = [words(n) for n in (18, 19, 20, 21, 60, 300)]
    docs = []
    for i in range(150):
        parts = [words(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 2)
            parts += [p[a:] if rng.random() < 0.5 else p, words(rng.randint(0, 30))]
        docs.append((i * 3, rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part)))
    docs += [(1000 + i, docs[7][1]) for i in range(40)]
    return docs + [(2000, None), (2001, ""), (2002, " \n "), (2003, "same " * 5000), (2004, "a b " * 15), (-5, docs[9][1])]


@pytest.mark.parametrize("copies", [5, 500])
def test_removal_equals_plain_search(spark, monkeypatch, copies):
    """With few copies for each shard, frequent passages are spread over several shards."""
    monkeypatch.setattr(repeated_phrases, "COPIES", copies)
    monkeypatch.setattr(repeated_phrases, "SHARD_ANCHORS", 300)
    docs = invented_texts()
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int").repartition(4)
    got = {r["doc_id"]: (r["kept"], r["n_words"], r["n_removed"]) for r in remove_repeated_phrases(df).collect()}
    assert got == brute_force(docs)


def test_empty_table(spark):
    assert remove_repeated_phrases(spark.createDataFrame([], "doc_id long, text string")).count() == 0
