"""The text operators against plain versions of themselves, on small rows with odd ones among them."""

from __future__ import annotations

import collections
import math
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reportkit.llm import (
    decontamination,
    embeddings,
    language,
    language_model,
    near_duplicates,
    packing,
    page_text,
    token_files,
    toxicity,
    url_filter,
)
from reportkit.llm.storage import slices
from reportkit.operators.graph import components
from reportkit.llm.tokens import WordEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, score string"
STORY = "one fine day the old grey cat sat down beside the warm stove and slept until the late evening bell rang twice"
# Made up for these tests: copies, near copies, repeated rows, and texts that are null, blank, short or very long.
TEXTS = [None, "", "   ", "Hi", "12 34 ...", STORY, STORY.upper(), STORY + " again", "a  b\n\n c \t d e   f",
         "Straße\x00naïve <|endoftext|>", " ".join(f"word{k}" for k in range(3000)), "So it goes. " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "extra") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, STORY, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name):
    encoder = WordEncoder(tokenizer_file(name), words_kept=50)
    rng = np.random.default_rng(8)
    # Made up for this test: words between runs of every kind of white space.
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()] + [" ", "\n"] * 8
    texts = [t or "" for t in TEXTS] + [
        "".join(rng.choice([*spaces, "a", "Ab", "7", "."], rng.integers(1, 12))) for _ in range(3000)]
    whole = encoder._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == [e.ids for e in whole]


def test_each_word_of_a_group_of_texts_is_looked_up_once():
    class Lookups(dict):
        def get(self, word):
            words.append(word)
            return super().get(word)

    words: list[str] = []
    encoder = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    encoder._known = Lookups()
    encoder.encode(["the cat and the dog and the bird"] * 100)
    assert sorted(words) == [" and", " bird", " cat", " dog", " the", "the"]


def test_a_task_gives_freed_memory_back():
    def resident() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") // 2**20

    batch, before = pa.RecordBatch.from_pydict({"n": range(64)}), resident()
    for part in slices([batch], 64):
        made = [pa.array(range(part.num_rows * 40)) for _ in range(15_000)]
        del made
    assert resident() - before < 100


def test_best_fit_runs_equal_best_fit_piece_by_piece():
    rng = np.random.default_rng(1)
    lengths = sorted(rng.integers(1, 65, 500).tolist(), reverse=True)
    rooms: list[int] = []
    for n in lengths:
        best = min((k for k, r in enumerate(rooms) if r >= n), key=lambda k: rooms[k], default=None)
        if best is None:
            rooms.append(64)
            best = len(rooms) - 1
        rooms[best] -= n
    counts, used = collections.Counter(lengths), set()
    runs = sorted(packing.best_fit_runs(counts, 64).tolist())
    for (n, rank, first, each, _), following in zip(runs, [*runs[1:], [0] * 5], strict=True):
        end = following[1] if following[0] == n else counts[n]
        used.update(first + k // each for k in range(end - rank))
    assert used == set(range(len(rooms)))


def test_packed_sequences_hold_every_token_once(docs, spark):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.stored(packing.token_pieces(docs, path, capacity=128, with_ids=True), "test-pieces")
    placed = packing.pack(pieces, capacity=128)
    rows = placed.orderBy("sequence_id", "offset").collect()
    filled = collections.Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id] and r.length == len(r.ids)
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 128 and len(rows) == pieces.count()
    packed = packing.packed_sequences(placed).collect()
    assert sorted(len(r.input_ids) for r in packed) == sorted(filled.values())


def test_token_files_return_each_document(docs, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, f"file:{scratch}/tokens", path, end_id=2, sequence=16)
    rows = token_files.read_token_files(manifest, f"file:{scratch}/tokens").orderBy("start").collect()
    encoder, at = WordEncoder(path), 0
    expected = sorted(((-1 if r.doc_id is None else r.doc_id), r.text or "") for r in docs.collect())
    for row, (doc_id, text) in zip(rows, expected, strict=True):
        ids = encoder.encode([text])[0] + np.array([2], "<u4").tobytes()
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids) // 4, zlib.crc32(ids))
        assert (-1 if row.doc_id is None else row.doc_id) == doc_id
        at += row.n_tokens


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2, 1]
    moves, _ = language.suffix_automaton(text)
    inside = {tuple(text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1)}
    for length in (1, 2, 3, 4):
        for k in range(3 ** length):
            word, state = tuple(k // 3 ** p % 3 + 1 for p in range(length)), 0
            for letter in word:
                state = moves[state].get(letter) if state is not None else None
            assert (state is not None) == (word in inside)


def test_without_labels_every_text_with_a_letter_stays(docs):
    kept = language.with_known_language(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert sorted(r.text for r in kept) == sorted([*(t for t in TEXTS if t and re.search("[A-Za-z]", t)), STORY, STORY])


def test_every_letter_of_the_sample_counts():
    rng = np.random.default_rng(6)
    # Made up for this test: random letters of three scripts, the last beyond U+FFFF.
    scripts = {"hani": 0x4E00, "hang": 0xAC00, "ext": 0x20000}
    texts = {name: ["".join(map(chr, first + rng.integers(0, 600, 300))) for _ in range(12)]
             for name, first in scripts.items()}
    model = language.LanguageModel.fit({name: own[:10] for name, own in texts.items()})
    for name, own in texts.items():
        found, score = model.predict(own[10:])
        assert found == [name] * 2 and score.min() > 0.9
    assert model.predict(["\U00010400", "\U0001F600"])[1].tolist()[1] == 0
    assert model.predict(["\U00010400"])[0] != [language.UNDETERMINED]


def test_languages_of_held_out_texts(spark, sf01):
    found = language.document_languages(spark, sf01).where("held_out").join(
        spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_byte_model_is_a_distribution_and_beats_uniform():
    grams, counts = np.unique(language_model.grams_of([b"abracadabra" * 5]), return_counts=True)
    model = language_model.ByteModel([]).extended(grams, counts, language_model.ORDER + 1)
    contexts = np.append(np.unique(grams >> 8), int.from_bytes(b"rbzzz", "big"))
    chance = model.chance((contexts[:, None] << 8 | np.arange(256)).ravel()).reshape(-1, 256)
    assert np.allclose(chance.sum(axis=1), 1, atol=1e-9) and chance.min() > 0
    one, two = (np.log10(model.chance(language_model.grams_of([t]))).sum() for t in (b"abra", b"zzzz"))
    assert one > two


def test_scores_use_every_context_of_the_training_text(spark):
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("abcdefghijklmnop é"), 3000)) for _ in range(30)]
    texts += [texts[3][500:700], texts[8][:90] + " Zebra", "", None]
    lines = [b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    after = collections.defaultdict(collections.Counter)
    for line in lines[:30]:
        for k, byte in enumerate(line, 5):
            for order in range(6):
                after[(b"\n" * 5 + line)[k - order:k]][byte] += 1
    assert len(after) > 80_000

    def chances(context):
        lower = chances(context[1:]) if context else np.full(256, 1 / 256)
        if context not in after:
            return lower
        n = np.array([after[context][b] for b in range(256)])
        free = np.where(n > 0, 0, lower)
        return np.where(n > 0, n - 0.6, 0.6 * np.count_nonzero(n) * free / free.sum()) / n.sum()

    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_documents(frame, F.col("doc_id") < 30).collect()}
    for k in range(30, len(texts)):
        padded = b"\n" * 5 + lines[k]
        plain = sum(math.log10(chances(padded[at - 5:at])[padded[at]]) for at in range(5, len(padded)))
        assert found[k] == pytest.approx(plain, rel=1e-5)


def test_scores_count_words_like_a_plain_count(docs):
    rows = language_model.score_documents(docs, F.col("doc_id") % 2 == 0).collect()
    words = {k: [*(t or "").encode().lower().split(), b"\n"] for k, t in enumerate(TEXTS)}
    seen = collections.Counter(w for k in words if k % 2 == 0 for w in words[k])
    total = sum(seen.values())
    for r in (r for r in rows if r.doc_id is not None):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(words[r.doc_id]), sum(w in seen for w in words[r.doc_id]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert len(rows) == docs.count()


def test_toxicity_of_held_out_labels(spark, sf01):
    found = toxicity.document_toxicity(spark, sf01).where("held_out").join(
        spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in found)
    assert right >= 0.95 * len(found) and all(0 <= r.score <= 1 for r in found)


def test_benchmark_words_equal_a_plain_search(docs, spark):
    items = ["the OLD grey cat, sat down beside the warm stove and", "So it goes", "Hi", None, "--", "not there at all"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def words(text):
        return split.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))

    for row in decontamination.benchmark_hits(docs, benchmark).collect():
        text = words(STORY if row.doc_id is None else TEXTS[row.doc_id])
        hit, found = set(), set()
        for item, own in ((k, words(t)) for k, t in enumerate(items)):
            for window in [own[k:k + 10] for k in range(max(1, len(own) - 9))] if own else []:
                for at in range(len(text) - len(window) + 1):
                    if text[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(text), len(hit), found)


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [f"w{k}" for k in range(120)]
    texts = [*TEXTS, *(" ".join(w if rng.random() > rate else "new" for w in base)
                       for rate in np.linspace(0, 0.08, 60))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    rows = near_duplicates.near_duplicate_groups(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_copies_with_a_null_id_are_one_group(spark):
    frame = spark.createDataFrame([(None, STORY), (8, STORY), (5, STORY.upper())], "doc_id long, text string")
    rows = near_duplicates.near_duplicate_groups(frame).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(None, 5, False), (8, 5, False), (5, 5, True)}


def test_all_pairs_with_enough_matches_are_compared_in_full():
    width, matches = near_duplicates.COORDINATES, near_duplicates.MATCHES
    one = np.arange(width)
    rows = [one, np.where(one < matches, one, one + width), np.where(one < matches - 1, one, one + 2 * width)]
    table = pa.table({
        "token": [0] * 3, "low": [0] * 3, "high": [0] * 3, "tile": [0] * 3, "prefix": [1] * 3, "shingles": [[5, 6, 7]] * 3,
        "component": [b"a", b"b", b"c"], "node": [b"a", b"b", b"c"], "apart": [True] * 3, "tokens": [r.tolist() for r in rows]})
    assert near_duplicates._link_lists(table).to_pylist() == [{"a": b"a", "b": b"b"}]


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[k % 6] + rng.normal(size=16) * 0.2).astype(np.float32).tolist() for k in range(90)]
    rows = [(k, v, k % 2) for k, v in enumerate([*vectors, vectors[0], vectors[1]])]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, vectors[0], None), (203, [float("nan")] * 16, 0), (204, [], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = embeddings.similar_vectors(frame, tile=20).collect()
    good = [(i, np.array(v), lab) for i, v, lab in rows if i < 200]
    links = {(a, b) for a, u, x in good for b, v, y in good
             if a != b and x == y and u @ v >= 0.93 * np.linalg.norm(u) * np.linalg.norm(v)}
    root = {i: i for i, _, _ in rows}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    counts = collections.Counter(a for a, _ in links)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (counts[i], root[i]) for i, _, _ in rows}


@pytest.mark.parametrize("tile", [5, 1024])
def test_sparse_links_join_whole_groups(spark, tile):
    angles = {"pair": [0, 20], "path": [0, 20, 40, 60, 80], "ring": list(range(0, 360, 20))}
    shapes = {name: [[math.cos(math.radians(a)), math.sin(math.radians(a)), 0, 0, 0, 0] for a in own]
              for name, own in angles.items()}
    shapes["star"] = [[1.0, 0, 0, 0, 0, 0], *([1.0, *(0.36 * (k == leaf) for k in range(5))] for leaf in range(5))]
    rows = [(k, v, label) for label, own in enumerate(shapes.values()) for k, v in enumerate(own, 100 * label)]
    frame = spark.createDataFrame([(k, [float(x) for x in v], label) for k, v, label in rows],
                                  "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.similar_vectors(frame, tile=tile).collect()}
    links = {"pair": [1, 1], "path": [1, 2, 2, 2, 1], "ring": [2] * 18, "star": [5, 1, 1, 1, 1, 1]}
    assert found == {100 * label + k: (n, 100 * label, k == 0)
                     for label, name in enumerate(shapes) for k, n in enumerate(links[name])}


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://WWW.Example.com/en/1?x=/de/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("ftp://a.net/es/x#y", "a.net", "/es/x", "net/es/", "block"),
    ("http://a.com", "a.com", "", None, "allow"), ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url), (1, url)], "page_id long, url string")
    rules = spark.createDataFrame([*url_filter.RULES], "verdict string, host string, path string")
    assert [tuple(r) for r in url_filter.judge_urls(pages, rules).collect()] == [(1, url, host, path, rule, verdict)] * 2


def test_main_text_keeps_the_article_alone():
    model = page_text.PageModel.fit(page_text.LABELLED_PAGES)
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>
    <div class="ad">Cheap lamps this week only.</div><article><h1>A &amp; B</h1><p><b>Open <a href=y>link</a><br>end
    <p>Short.</p><script>var t="</p>";</script></article><div class=comments><p>I liked this long article about many
    things that happen every day.</p></div><footer>&copy; us</footer>"""
    assert model.main_text(page) == "A & B\n\nOpen link end\n\nShort."
    assert [model.main_text(t) for t in (None, "", "<", "<p", "<article><p>" + "x " * 50_000)][:4] == [""] * 4


@pytest.mark.parametrize("start", ["<body>", "", "<img src=x>", "<body class=a><div>"])
def test_a_head_without_end_tag_ends_where_the_body_begins(start):
    model = page_text.PageModel.fit(page_text.LABELLED_PAGES)
    page = f"""<html><head><meta charset=utf-8><title>T</title><template><p>No</p></template><style>p{{}}</style>
    {start}<article><h1>Tides</h1><p>The sea comes and goes twice a day.</p></article>"""
    assert model.main_text(page) == "Tides\n\nThe sea comes and goes twice a day."


def test_empty_tables_give_empty_results(nothing, spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([*url_filter.RULES], "verdict string, host string, path string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    manifest = token_files.write_token_files(nothing, scratch + "/none", tokenizer_file("byte_bpe_50k.json"), 2)
    for result in (packing.pack_documents(nothing), token_files.read_token_files(manifest, scratch + "/none"),
                   language.with_known_language(nothing), language_model.score_documents(nothing, F.lit(True)),
                   toxicity.without_toxic_texts(nothing, labels), near_duplicates.one_of_each_group(nothing),
                   decontamination.without_benchmark_text(nothing, nothing.withColumnRenamed("doc_id", "item_id")),
                   embeddings.similar_vectors(vectors), url_filter.judge_urls(pages, rules), page_text.extract_text(pages)):
        assert result.count() == 0
