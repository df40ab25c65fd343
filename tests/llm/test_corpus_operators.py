"""Each operator against a plain version over small rows.  All texts here are made up."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import vector_search
from strata.llm.decontamination import benchmark_overlaps
from strata.llm.hashing import utf8
from strata.llm.line_dedup import dedup_lines
from strata.llm.main_text import blocks, extract_main_text
from strata.llm.near_dedup import BANDS, LEAST_EQUAL_SLOTS, ROWS, SLOTS, near_duplicates
from strata.llm.personal_data import BASE_KINDS, find_personal_data, span_list
from strata.llm.repeated_text import LENGTH, front_code, front_decode, merge_runs, remove_repeats
from strata.llm.segmentation import Pieces, segment
from strata.llm.token_files import END_ID, WordEncoder, token_index, write_token_files
from strata.llm.toxicity import score_toxicity, train, train_from_tables
from strata.llm.vector_search import top_k, whole_vectors

DOCS = "doc_id long, text string, a string"
RNG = random.Random(5)


def words(n, seed=None):
    rng = random.Random(seed) if seed is not None else RNG
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, empty, null and odd texts; `a` clashes with inner names."""
    base, passage = words(200, 1).split(), words(90, 2)
    changed = [*base[:100], "other", *base[101:]]
    texts = [" ".join(base), " ".join(base), " ".join(changed), passage, words(40) + " " + passage + words(30),
             "", None, "one two", "One  two", "x" * 3000, "line number one\n LINE number one \nshort\nshort",
             "Line Number One\nÉté à la mer\nété à la mer", words(300), "\n\n", "  trailing  "]
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)


def rows(df):
    return {r[0]: r for r in df.collect()}


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found)} if 0 < len(found) < 5 else {tuple(found[i:i + 5]) for i in range(len(found) - 4)}


def test_near_duplicates_match_all_pairs(docs):
    texts = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    group = {i: i for i in texts}
    for i, a in texts.items():
        for j, b in texts.items():
            if j < i and a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = rows(near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in texts.items()}


def test_links_at_the_least_similarity_are_rarely_missed():
    no_band = (1 - 0.75**ROWS)**BANDS
    few_slots = sum(math.comb(SLOTS, n) * 0.75**n * 0.25**(SLOTS - n) for n in range(LEAST_EQUAL_SLOTS))
    assert no_band + few_slots < 1.1e-5


def test_line_dedup_keeps_the_first_document(docs):
    got = rows(dedup_lines(docs).select("doc_id", "n_dropped", "kept_text"))
    assert got[10]["kept_text"] == "line number one\n LINE number one \nshort\nshort"
    assert got[11]["kept_text"] == "Été à la mer\nété à la mer" and got[11]["n_dropped"] == 1
    assert got[1]["kept_text"] == "" and got[6]["kept_text"] == "" and got[13]["kept_text"] == "\n\n"


def test_line_dedup_equals_a_plain_pass(spark):
    rng = random.Random(2)
    lines = ["", " ", "short", "a longer line here", " A LONGER line here\t", "ÀÉ accents stay upper", "àé accents stay upper",
             "123456789", "1234567890", *[words(4, i) for i in range(12)]]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(0, 9))) for i in range(-20, 200)}
    seen, want = {}, {}
    for i, text in sorted(texts.items()):
        kept = []
        for line in text.split("\n"):
            key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
            if len(key) < 10 or seen.setdefault(key, i) == i:
                kept.append(line)
        want[i] = ("\n".join(kept), len(text.split("\n")) - len(kept))
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in texts.items()], "doc_id long, text string, _dropped int, n_lines int")
    assert {i: (r["kept_text"], r["n_dropped"]) for i, r in rows(dedup_lines(table)).items()} == want


def test_personal_data_spans(spark):
    # Invented addresses and numbers; the card number is a public test number.
    text = ("é mail a.b@c.example.org_x@d.example, 10.0.0.255 and 10.0.0.256; card 4111 1111 1111 1111, "
            "+44 (20) 7946-0000, account GB82 WEST 1234 5698 7654 32, call 020 7946 0001")
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "a@b.cc " * 1500)], "doc_id long, text string")
    got = rows(find_personal_data(df).select("doc_id", span_list("spans").alias("list"), "spans"))
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in got[1]["spans"]] == [
        ("email", "a.b@c.example.org"), ("email", "_x@d.example"), ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0000"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "020 7946 0001")]
    assert got[2]["list"] == got[3]["list"] == ""
    assert [s["start"] for s in got[4]["spans"]] == list(range(0, 7 * 1500, 7))


def plain_spans(text):
    """Base kinds found one by one with Python's patterns and checks."""
    def digits(match):
        return [int(c) for c in match if c.isdigit()]

    def luhn(match):
        d = digits(match)
        doubled = [x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))]
        return 12 <= len(d) <= 19 and sum(doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", luhn),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return {(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items()
            for m in re.finditer(pattern, text) if valid(m.group())}


def test_personal_data_equals_plain_search(spark):
    rng = random.Random(12)
    # Random characters and made-up numbers, so that most spans touch or are cut off.
    tokens = ["4111 1111 1111 1111", "4111-1111-1111-1111", "+49 (30) 1234-567", "10.0.0.255", "1.2.3.4.5", "x.y@z.example",
              "256.1.1.1", "@", ".", "-", " ", "+", "0", "00", "7", "é", "\u00a0", "(", ")", "a", "%", "\n", "١"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 14))) for _ in range(1500)]
    texts += ["".join(rng.choices("0123456789 .-+@a", k=80)) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(df).collect():
        got = {(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] in BASE_KINDS}
        assert got == plain_spans(row["text"]), row["text"]


def test_repeats_match_all_strings(docs):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen = {}
    for i, raw in texts.items():
        for k in range(len(raw) - LENGTH + 1):
            seen.setdefault(raw[k:k + LENGTH], []).append((i, k))
    gone = {i: np.zeros(len(raw), dtype=bool) for i, raw in texts.items()}
    for places in seen.values():
        for i, k in places if len(places) > 1 else []:
            gone[i][k:k + LENGTH] = True
    got = rows(remove_repeats(docs))
    for i, raw in texts.items():
        assert bytes(got[i]["kept"]) == bytes(np.frombuffer(raw, np.uint8)[~gone[i]])
        assert got[i]["n_removed"] == gone[i].sum()


def test_merged_runs_are_sorted_with_their_common_prefixes():
    texts = [words(3, i % 17).encode()[:RNG.randint(0, 12)] for i in range(300)]
    runs = [sorted(texts[i::7]) for i in range(7)]
    merged = list(merge_runs([front_decode(*front_code(run)) for run in runs]))
    assert [text for _, _, text in merged] == sorted(texts)
    for (_, _, a), (_, n, b) in zip(merged, merged[1:]):
        assert n == len(os.path.commonprefix([a, b]))


def test_benchmark_overlaps(spark, docs):
    item = words(90, 2).split()
    items = spark.createDataFrame([(1, " ".join(item[:30])), (2, words(30)), (3, None), (4, "one TWO")],
                                  "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, items).collect()} == {
        (3, 1), (4, 1), (7, 4), (8, 4)}
    assert benchmark_overlaps(docs.limit(0), items).count() == 0
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_benchmark_overlaps_equal_plain_comparison(spark):
    """Items of all sizes, held whole, in part, in pieces, repeated or not at all."""
    rng = random.Random(21)

    def shingles(text):
        w = text.lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    items = {i: words(rng.choice([1, 3, 4, 5, 6, 8, 13, 30, 90, 200]), i) for i in range(60)}
    held = []
    for i in range(600):
        item = items[rng.randrange(60)].split()
        start, end = sorted((rng.randrange(len(item) // 3 + 1), len(item) - rng.randrange(len(item) // 3 + 1)))
        part = item[start:end]
        if rng.random() < 0.3 and len(part) > 12:
            part[len(part) // 2] = "changed"
        around = rng.choice([0, 0, 2, 300])
        held.append((i, " ".join([words(around, 1000 + i), *part, words(around, 2000 + i)]).strip().upper()))
    want = set()
    for doc_id, text in held:
        have = shingles(text)
        want |= {(doc_id, i) for i, item in items.items() if 100 * len(have & shingles(item)) >= 75 * len(shingles(item))}
    got = benchmark_overlaps(spark.createDataFrame(held, "doc_id long, text string"),
                             spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want and len(want) > 100


def test_token_files_hold_all_ids_in_order(docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs.repartition(5), path, f"{scratch}/token-files")
    files = docs.sparkSession.read.parquet(f"{scratch}/token-files")
    got, start = rows(token_index(files)), 0
    for r in sorted(docs.collect()):
        ids = Tokenizer.from_file(path).encode(r["text"] or "", add_special_tokens=False).ids + [END_ID]
        assert tuple(got[r["doc_id"]]) == (r["doc_id"], start, len(ids), zlib.crc32(np.array(ids, dtype="<u4")))
        start += len(ids)


def test_words_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, encode, rng = Tokenizer.from_file(path), WordEncoder(path), random.Random(3)
    white = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    parts = [" "] * 30 + ["\u00a0", " \u00a0"] * 10 + ["\n", "\0", "x", "y's", "'s", "12", "...", "\u00e9", "\u4e2d"] * 3 + white
    special = ["a<|endoftext|>b", "a   <|endoftext|> b c", "<|endoftext|>", " <|endoftext|><|endoftext|> ", "x<|endoftext|"]
    texts = ["x \u00a0 \u00a0 y", "", " ", " \u00a0", *special] + ["".join(rng.choices(parts, k=30)) for _ in range(3000)]
    parts = ["word", "It", "n't", "'", "s", ".", ",", "\n", "\n", " ", " ", "\u00a0", "(", '"', "-", "7", "\u00e9", "\r", "\t", "\u00d7", "\u00f7", "\u2026", "\u201d", "\u00c0", "\u00ff", "\u00ad", "\u0301"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(6000)]
    for first in range(0, len(texts), 100):
        some = texts[first:first + 100]
        ids, counts = encode(pa.array(some))
        got = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert got == [whole.encode(t, add_special_tokens=False).ids for t in some]


def test_best_segmentations_match_all_paths(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = Pieces(path, 5)

    def every(text):
        if not text:
            return [0.0]
        found = [s + pieces.scores[text[:n]] for n in range(1, len(text) + 1)
                 if text[:n] in pieces.scores for s in every(text[n:])]
        if text[0] not in pieces.scores:
            found += [s + pieces.byte_score * len(text[0].encode()) for s in every(text[1:])]
        return found

    texts = ["thinking", "the end", "", "a", "to   be,\n or", "x\U0001f9ff\u0b95y no", "\U0001f9ff", " ", "\0a\0"]
    for text, best in zip(texts, pieces.encode(texts)):
        sums = sorted(every("▁" + text.replace(" ", "▁")), reverse=True) if text else [0.0]
        assert np.allclose([s for s, _ in best], sums[:5])
        assert len({ids for _, ids in best}) == len(best)
        assert all(pieces.decode(ids) == text for _, ids in best)
    assert all(r["restored"] for r in segment(docs, path).collect())


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(3)
    table = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(400)]
    table += [(400 + i, table[0][1]) for i in range(30)] + [(500, None), (501, [1.0, float("nan")] * 3)]
    vectors = whole_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>"))
    x = {r["vec_id"]: np.array(r["vector"]) for r in vectors.collect()}
    assert len(x) == 430
    got = sorted(map(tuple, top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()))
    want = []
    for q in (i for i in x if i % 50 == 0):
        order = sorted((-int(x[q] @ x[j]), j) for j in x if j != q)[:5]
        want += [(q, rank, j, -score) for rank, (score, j) in enumerate(order, 1)]
    assert got == sorted(want)


def test_vector_search_stops_at_the_bound(spark, monkeypatch):
    """Clusters far apart: results stay exact, and annuli that can't reach the k-th score aren't scored."""
    rng = np.random.default_rng(8)
    centres = np.eye(6) * 40
    x = np.floor((centres[np.arange(1800) % 6] + rng.normal(size=(1800, 6))) * 64).astype(np.int64)
    x[100:160] = x[100]  # ties
    pivots = (centres * 64).astype(np.int64)
    keyed = [pa.RecordBatch.from_arrays([pa.array(np.arange(1800)), pa.array(x.tolist())], ["vec_id", "vector"])]
    rows = pa.Table.from_batches(vector_search._keyed(pivots)(iter(keyed))).sort_by(
        [("pivot", "ascending"), ("distance", "ascending"), ("vec_id", "ascending")]).combine_chunks()
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    annuli = pa.Table.from_batches(vector_search._blocks(iter(rows.to_batches())))
    asked = pa.table({"q_pivot": [99], "q_ids": [np.arange(0, 1800, 6).tobytes()], "q_vectors": [x[::6].tobytes()],
                      "floors": pa.array([None], pa.list_(pa.struct([("query_id", pa.int64()), ("floor", pa.int64())])))})
    scored, products = [], vector_search._products
    monkeypatch.setattr(vector_search, "_products", lambda a, b: scored.append(len(a) * len(b)) or products(a, b))
    got = vector_search._expand(pivots, 7)(annuli, asked).to_pylist()
    want = {(q, j, int(x[q] @ x[j])) for q in range(0, 1800, 6)
            for j in sorted((j for j in range(1800) if j != q), key=lambda j: (-int(x[q] @ x[j]), j))[:7]}
    assert {(r["query_id"], r["vec_id"], r["score"]) for r in got} == want
    assert sum(scored) < 300 * 1800 / 4


def test_vector_search_odd_tables(spark):
    schema = "vec_id long, vector array<long>"
    empty = spark.createDataFrame([], schema)
    two = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], schema)
    assert top_k(empty, empty).collect() == top_k(two, empty).collect() == []
    assert sorted(map(tuple, top_k(two, two).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    with pytest.raises(Exception, match="vectors differ in length|inhomogeneous"):
        top_k(two.union(spark.createDataFrame([(3, [1])], schema)), two).collect()


def test_toxicity_on_unseen_texts(spark):
    def text(toxic):
        body = words(60).split()
        return " ".join([*body[:30], *(["grumpfish", "vexnoodle"] if toxic else []), *body[30:]])

    model = train(pa.array([text(i % 2) for i in range(200)]), np.arange(200) % 2)
    unseen = [text(0), text(1), None, ""]
    got = rows(score_toxicity(spark.createDataFrame(list(enumerate(unseen)), "doc_id long, text string"), model))
    assert got[1]["score"] > 0.5 > got[0]["score"]
    assert [unseen[1][s["start"]:s["end"]] for s in got[1]["spans"]] == ["grumpfish vexnoodle"]
    assert got[2]["spans"] == got[3]["spans"] == [] and got[2]["score"] < 0.5


def test_toxicity_learns_words_of_few_documents(spark):
    # Made-up texts; "grumblefot" stands for an offensive word in 12 of 2000 toxic documents.
    made = [(i, f"{words(5, i)} {'grumblefot' if i < 24 else 'snarkwug'}" if i % 2 else words(6, i), i % 2)
            for i in range(4000)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = train_from_tables(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    texts = spark.createDataFrame([(1, "you grumblefot there"), (2, "you visited there")], "doc_id long, text string")
    got = rows(score_toxicity(texts, model))
    assert got[1]["score"] > got[2]["score"]


def test_rare_toxic_words_among_many_tokens_count():
    # Made-up texts; each of 15 invented words stands for an offensive one in about 20 long texts.
    rng = random.Random(8)
    bad = [f"zorg{i}blat" for i in range(15)]

    def text(toxic):
        return " ".join([words(400, rng.random()), *([rng.choice(bad)] if toxic else []), words(400, rng.random())])

    model = train(pa.array([text(i < 300) for i in range(900)]), np.arange(900) < 300)
    scores = model.score(*utf8(pa.array([text(i < 40) for i in range(120)])))[0]
    assert (scores[:40] >= 0.5).sum() >= 36 and (scores[40:] >= 0.5).sum() <= 2


def test_main_text(spark):
    page = ("<html><head><title>no</title><script>var a = '<p>';</script></head><body><div class='menu'><ul><li>"
            "<a href='/'>Home</a><li><a href='/'>News</a></ul></div><div class='content'><h1>A &amp; B</h1><p>First"
            "  <b>bold</b> words of the story.<p>And then it ended, as all stories do.</div><div class='comments'>"
            "<p>I liked this story very much.</p></div><footer>&copy; nobody</footer>")
    df = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    got = rows(extract_main_text(df))
    assert got[1]["text"] == "A & B First bold words of the story. And then it ended, as all stories do."
    assert got[2]["text"] == got[3]["text"] == ""
    assert [t for t, _ in blocks("a < b <i>c</i><!-- d")] == ["a < b c"]


@pytest.mark.parametrize("element", [
    "<svg/>", "<svg class='a>b' width='1' />", "<svg-icon></svg-icon>", "<template-x name='a'></template-x>",
    "<title-bar />", "<svg width='1'><title>no</title></svg>"])
def test_text_after_an_element_without_text_is_kept(element):
    found = blocks(f"<p>Before</p>{element}<p>After</p><svg><text>no</text></svg><p>End</p>")
    assert [text for text, _ in found] == ["Before", "After", "End"]


@pytest.mark.parametrize("outer, row", [
    ("table", "<tr><td>a<td><div>b"), ("table", "<tbody><tr><th>a"), ("dl", "<dt>a<dd><p>b"), ("ul", "<li><p>a"),
    ("div", "<section>a")])
def test_end_tags_close_elements_with_many_open_ones_inside(outer, row):
    story = "<div class='content'><p>Story"
    found = blocks(f"<aside class='sidebar'><{outer}>{row * 500}</{outer}><p>c</aside>{story}")
    assert found[-1] == blocks(story)[-1]
    assert found[-2] == blocks("<aside class='sidebar'><p>c")[-1]


def test_a_new_item_ends_only_items_of_its_own_list():
    inner = blocks("<ul class='menu'><li class='first'><ul><li>a</ul>b<li>c")
    assert [slots == blocks(f"<ul class='menu'><li{name}>{text}")[-1][1] for (text, slots), name in zip(
        inner[::2], (" class='first'", ""))] == [True, True]
    table = "<table class='page'><tr><td class='content'>"
    assert blocks(f"{table}<table><tr><td>a<tr><td>b</table><p>c")[-1] == blocks(f"{table}<p>c")[-1]


def test_names_after_long_attributes_count():
    data = "{\"id\": \"class='content'\"}".replace("'", "&#39;") + "x" * 5000
    page = "<div data-props='{}' class='sidebar' id=menu><p>a"
    assert blocks(page.format(data)) == blocks(page.format("")) != blocks("<div><p>a")
    assert blocks("<div title=\"class='content'\"><p>a") == blocks("<div><p>a")


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (near_duplicates(none), dedup_lines(none), remove_repeats(none), find_personal_data(none)):
        assert result.count() == 0
    assert hashlib.sha256(b"").hexdigest()
