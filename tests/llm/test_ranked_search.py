"""Ranked search against a plain scoring of all documents, on invented texts."""

import math
import random
import re

from strata.llm.ranked_search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lowered)


def brute_force(docs, items, k):
    words = {d: terms_of(t) for d, t in docs}
    words = {d: w for d, w in words.items() if w}
    n_docs, total = len(words), sum(map(len, words.values()))
    out = []
    for item, text in items:
        scores = {}
        for term in set(terms_of(text)):
            df = sum(term in w for w in words.values())
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for d, w in words.items():
                tf = w.count(term)
                m = 100 - 50 + 50 * len(w) * n_docs // total
                scores[d] = scores.get(d, 0) + weight * (1000000000 * tf // (1000 * tf + 20 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(best)]
    return sorted(out)


def test_search_equals_plain_scoring(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "über", "naïve", "中文", "a_b", "x\x7fy", "İ"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return " ".join(rng.choices(vocabulary, weights, k=n)) + rng.choice([".", "\n", ""])

    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[0][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "..."), (2003, "w1 " * 50_000)]
    items = [(i, text(rng.choice([1, 4, 25]))) for i in range(25)] + [(100, None), (101, "unheard"), (102, "")]
    got = search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5),
                 spark.createDataFrame([*items, items[0]], "item_id long, text string"), k=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two")], "item_id long, text string")
    assert search(docs.where("false"), items).count() == 0
    assert search(docs, items.where("false")).count() == 0
    assert search(docs, items).count() == 1
