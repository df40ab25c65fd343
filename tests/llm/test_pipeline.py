"""The corpus pipeline: each stage's decisions, odd rows, further columns and empty tables."""

import random
import uuid

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, n_chars long, kept boolean, owner long, score double"


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def write(spark, folder, docs, labels, items):
    """Tables of a corpus; the columns after n_chars bear names that stages use themselves."""
    rows = [(i, t, None, len(t or ""), False, 3, 0.9) for i, t in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, text string").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture()
def folder(scratch):
    return f"{scratch}/corpus-{uuid.uuid4().hex[:8]}"


def test_every_stage_takes_effect(spark, folder):
    # Made-up texts; "grumpfish vexnoodle" stands for an insult.
    docs = [(i, words(60, i) + (" grumpfish vexnoodle " if i % 2 else " ") + words(20, -i - 1)) for i in range(200)]
    item = words(40, "item")
    near = words(200, "near").split()
    shared = "a line that two documents hold"
    docs += [(300, " ".join(near)), (301, " ".join([*near[:90], "other", *near[91:]])),  # near copies
             (302, words(50, "a") + " " + item + " " + words(50, "b")),  # holds a benchmark item
             (303, f"{shared}\n{words(30, 'c')}"), (304, f"{words(30, 'd')}\n{shared.upper()}"),
             (305, None), (306, ""), (307, "x" * 20000), (308, words(9, "e") + " grumpfish vexnoodle " + words(30, "f"))]
    write(spark, folder, docs, [(i, i % 2, "") for i in range(150)], [(1, item), (2, None), (3, "")])

    left, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = left.columns
        left = corpus_pipeline.store(stage(spark, left, folder), name.replace(" ", "-"))
        assert left.columns == columns
        ids.append({r["doc_id"] for r in left.select("doc_id").collect()})
    clean = {i for i, _ in docs} - {i for i in range(200) if i % 2} - {308}
    assert ids == [clean, clean, clean - {301}, clean - {301, 302}]
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert texts[303] == docs[203][1] and texts[304] == words(30, "d")

    encoded = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(encoded) == ids[-1] and all(r["restored"] for r in encoded.values())
    assert len(encoded[306]["piece_ids"]) == len(encoded[305]["piece_ids"]) == 0


def test_empty_tables(spark, folder):
    write(spark, folder, [], [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_no_labels_reject_nothing(spark, folder):
    write(spark, folder, [(1, words(30, 1)), (2, None), (3, words(30, 3))], [], [(1, "some other words that nobody wrote")])
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {1, 2, 3}
