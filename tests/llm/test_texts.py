"""Operators on texts against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlex.llm import line_cleaning, near_duplicates
from meterlex.llm.contamination import build_index, find_passages, items_found, words_hit
from meterlex.llm.language_id import UNKNOWN, fit_filters, predict_language
from meterlex.llm.line_cleaning import clean_lines
from meterlex.llm.near_duplicates import near_duplicate_groups
from meterlex.llm.page_text import _gaps, _roles, extract_text, site_templates
from meterlex.llm.quality_model import fit_quality, label_model, score_quality
from meterlex.llm.queries import tokenizer_json
from meterlex.llm.secret_scan import KINDS, find_secrets, window_entropy
from meterlex.llm.source_mixing import mix_sources
from meterlex.llm.token_files import encode_segment, pack, read_token_files, unpack, write_token_files
from meterlex.llm.toxicity import fit_grammar, score_toxicity
from meterlex.llm.words import BLOCK_BYTES

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng, n: int) -> list[str]:
    syllables = ["ta", "re", "mi", "son", "ka", "lu", "vor", "en", "da", "pil"]
    return ["".join(rng.choice(syllables, 3)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Prose, edited copies of it, a hot text, and odd rows."""
    rng = np.random.default_rng(3)
    found: dict[int, str | None] = {}
    for _ in range(12):
        words = _prose(rng, 120)
        for _ in range(6):
            copy = list(words)
            for at in rng.integers(0, len(copy), rng.integers(0, 5)):
                copy[at] = "edited"
            found[len(found)] = " ".join(copy)
    for odd in (None, "", " \n\t", "one", "One", "one two three four", "é ü x", "a " * 5000, found[0]):
        found[len(found)] = odd
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "named like a column") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


def _shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: _shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == root[i]) for i, r in got.items())


def test_passages_equal_plain_search(spark, docs, texts):
    passage = " ".join(texts[6].split()[20:40])
    items = spark.createDataFrame([("a", passage), ("b", "ONE."), ("c", None), ("d", "nowhere to be seen")], "item_id string, text string")
    found = find_passages(build_index(docs), items)
    rows = found.select("doc_id", "n_words", words_hit(F.col("matches")).alias("hit"), items_found(F.col("matches")).alias("items"))
    for row in rows.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").lower())
        hit, items_in = set(), set()
        for item, size, windows in (("a", 10, [tuple(passage.split()[k : k + 10]) for k in range(11)]), ("b", 1, [("one",)])):
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    items_in.add(item)
        assert (row.n_words, row.hit, row.items) == (len(words), len(hit), sorted(items_in))


def test_line_cleaning_drops_lines_and_documents(spark):
    prose = "The first line of this text has quite a few plain words in it.\nSo has the second line, which ends the text as well."
    rows = [(1, prose), (2, prose + "\nHome | News | Sport | About"), (3, "a | b | c | d\n" * 9), (4, None), (5, "short")]
    got = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in range(1, 6)] == [True, True, False, False, False]
    assert got[1].text == got[2].text == prose
    assert got[4].text in (None, "") and got[4].n_words == 0
    assert got[3].n_dup_lines == 8


def test_line_cleaning_sends_each_text_once(spark, monkeypatch):
    sent = []
    whole = line_cleaning.map_blocks
    monkeypatch.setattr(line_cleaning, "map_blocks", lambda rows, *a, **b: sent.append(rows) or whole(rows, *a, **b))
    docs = spark.createDataFrame([("one two", 1, "s")], "text string, doc_id long, source string")
    assert clean_lines(docs).first()[:4] == ("one two", 1, "s", 2)
    assert clean_lines(docs.select("text")).first()[:2] == ("one two", 2)
    assert [rows.schema["row"].dataType.names for rows in sent] == [["doc_id", "source"], []]


def test_a_segment_is_encoded_in_parts():
    class Lengths:
        def encode(self, column):
            sizes.append(sum(map(len, column.to_pylist())))
            return np.array([len(t) for t in column.to_pylist()]), np.ones(len(column), np.int64)

    sizes: list[int] = []
    texts = ["a" * (k * 1000) for k in range(80)]
    ids, lengths = encode_segment(Lengths(), pa.RecordBatch.from_pydict({"text": texts}))
    assert ids.tolist() == [len(t) for t in texts] and len(lengths) == len(texts)
    assert len(sizes) > 1 and max(sizes) <= BLOCK_BYTES


def test_token_files_round_trip(docs, texts, spark, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json())
    write_token_files(docs, f"{scratch_dir}/tokens", tokenizer_json(), 2)
    start = 0
    for row in read_token_files(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("n", [0, 1, 63, 70_000])
def test_packed_ids_survive_and_damage_shows(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.001, n), 50_000).astype(np.uint32)
    data = pack(ids)
    assert (unpack(data) == ids).all()
    if n == 70_000:
        assert (np.concatenate([unpack(data, slice(k, k + 1)) for k in range(3)]) == ids).all()
        with pytest.raises(ValueError):
            unpack(data[:-400] + bytes(400))


def test_secrets(spark):
    # Made-up credentials, invented for this test.
    secret = "9fK2mQ7xLp4Zt8Rw3Vb6Yc1"
    rows = [(1, f"é my password: hunter22 and {secret} too"), (2, "id 123e4567-e89b-12d3-a456-426614174000"), (3, None), (4, "token=abc")]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.start, s.text) for s in got[1].assign] == [(5, "password: hunter22")]
    assert [s.text for s in got[1].entropy] == [secret]
    assert not any(got[i][kind] for i in (2, 3, 4) for kind in KINDS)
    strings = ["a" * 30, "abcd" * 8, secret, "short"]
    frame = spark.createDataFrame([(s,) for s in strings], "s string").select("s", window_entropy(F.col("s")).alias("h"))
    for s, h in frame.collect():
        windows = [s[k : k + 20] for k in range(len(s) - 19)]
        plain = [-sum(w.count(c) / 20 * np.log2(w.count(c) / 20) for c in set(w)) for w in windows]
        assert h == (pytest.approx(max(plain), abs=1e-9) if plain else None)


def test_texts_of_one_pattern_are_hardly_compared(spark, monkeypatch):
    rng = np.random.default_rng(12)
    pattern = [f"w{i}" for i in range(180)]
    rows = []
    for i in range(150):
        words = pattern.copy()
        for at in rng.choice(180, 3, replace=False):
            words[at] = f"x{i}.{at}"
        rows.append((i, " ".join(words)))
    rows.append((150, rows[7][1] + " end"))
    compared, similar = [], near_duplicates._similar
    monkeypatch.setattr(near_duplicates, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for _, t in rows]
    group = list(range(151))
    for a in range(151):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert got == dict(enumerate(group)) and got[150] == got[7]
    assert sum(compared) < 2_000  # There are 11,325 pairs.


def test_mix_meets_its_targets(spark):
    rows = [(i, "abc"[i % 7 % 3] if i % 11 else None, "w " * (5 + i * i % 90)) for i in range(600)] + [(600, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mix_sources(docs)
    assert mix.where("copies not between 0 and 2").isEmpty() and mix.count() == 601
    sums = mix.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"))
    for row in sums.collect():
        assert abs(row.taken - row.target) <= 5 and row.target <= 2 * row.size
    assert sorted(mix.collect()) == sorted(mix_sources(docs.repartition(7)).collect())


def test_page_text(spark):
    article = "<p>One &amp; <b>two</b>\n three<p>Four"
    rows = [
        (1, "http://a.example/1", f"<body><nav>Menu</nav><article><h1>T</h1>{article}</article><footer>F</footer>"),
        (2, "http://a.example/2", f"<div class='sidebar'>S</div><div>{article}</div><script>x<p>y</script>"),
        (3, None, None),
        *((k, f"http://b.example/{k}", f"<div>All pages say this</div><div>Page {k}</div>") for k in range(4, 9)),
    ]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "T\n\nOne & two three\n\nFour"
    assert got[2] == "One & two three\n\nFour"
    assert got[3] == "" and got[5] == "Page 5"


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post has-sidebar'><p>Text</article>",
        "<div class='site no-sidebar'><article><p>Text</article></div>",
        "<article><div class='entry-header'><h1>Text</h1></div></article>",
        "<div class='sidebar-left'><main><p>Text<nav>Menu</nav></main></div>",
        "<article><p>Text</article><div class='comments'><article class='comment'>Reply</article></div>",
        "<article><p>Text<div class='comments'><article>Reply</article></div></article>",
        "<div class='sidebar'><article>Teaser</article></div><article><p>Text</article>",
        "<div><p>Text</div><div class='comments'><article>Reply</article></div>",
    ],
)
def test_names_of_page_parts(spark, page):
    rows = [(1, "http://a.example/", page)]
    assert extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).first().text == "Text"


def test_template_decides_in_articles(spark):
    page = "<body><p>Site</p><article><h1>News</h1><p>All say so.</p><p>Story {0} tells more than that.</p><div>{1}</div></article>"
    rows = [(k, f"http://a.example/{k}", page.format(k, "Thanks for reading")) for k in range(6)]
    # Copies of one article differ in their menus only.
    rows += [(k, f"http://b.example/{k}", f"<nav>{k}</nav><article><p>One</p><p>Two</p></article>") for k in range(6, 10)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"News\n\nAll say so.\n\nStory {k} tells more than that." if k < 6 else "One\n\nTwo" for k in range(10)}


def test_classes_of_a_template_keep_order_and_nest(spark):
    rows = []
    for k in range(6):
        moving = ["<b>Left</b><hr>", "<b>Right</b><hr>"][:: 1 if k % 2 else -1]
        rows.append(("a", f"<div>Top</div>{''.join(moving)}<p>Story {k}</p><div>End</div>"))
    hosts = site_templates(spark.createDataFrame(rows, "host string, html string")).collect()
    assert len(hosts) == 1
    names = {role: text for role, _, text, *_ in _roles(rows[0][1])}
    found = {names[role] for role in hosts[0].template}
    assert {"Top", "End"} <= found and not {"Left", "Right"} <= found
    assert _gaps([0, 1, 5, 3, 7, 2], [[0, 1, 3, 2], [5, 7]]) == [(0, 0)]
    assert _gaps([0, 1, 5, 7, 3, 2], [[0, 1, 3, 2], [5, 7]]) == [(0, 0), (5, 2)]


def test_models_on_unseen_texts(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        words = _prose(rng, 60) if i % 2 else [w[::-1] for w in _prose(rng, 60)]
        if i % 6 == 0:  # invented insult, for the learned part of the word list
            words[10:12] = ["you", "grobnik"]
        rows.append((i, " ".join(words) + ".", "xx" if i % 2 else "yy", int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    seen, unseen = docs.where("doc_id < 160"), docs.where("doc_id >= 160")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 34")], "doc_id long, text string")
    asked = unseen.select("doc_id", "text").union(odd)
    languages = {r.doc_id: r.lang_pred for r in predict_language(asked, fit_filters(seen)).collect()}
    assert languages == {i: "xx" if i % 2 else "yy" for i in range(160, 240)} | dict.fromkeys((1000, 1001, 1002), UNKNOWN)
    scores = {r.doc_id: r.score for r in score_toxicity(asked, *fit_grammar(seen)).collect()}
    assert all((scores[i] >= 0.5) == (i < 1000 and i % 6 == 0) for i in scores)


def test_rare_inflected_insults_are_learned(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(2400):
        words = ["you", *_prose(rng, 10)]
        if i < 400:
            words[1] = "idiot"
        elif i < 420:  # invented insult, each time with another ending and in few of the toxic texts
            words[1] = "grobnik" + "".join(rng.choice(list("aeiou"), 6))
        rows.append((i, " ".join(words) + ".", int(i < 420)))
    model = fit_grammar(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    asked = spark.createDataFrame([(1, "tareta you grobnikest sonkami."), (2, "tareta you sonkami.")], "doc_id long, text string")
    assert {r.doc_id: r.score >= 0.5 for r in score_toxicity(asked, *model).collect()} == {1: True, 2: False}


def test_quality_model(spark):
    votes = np.array([[1, 1, 1], [1, 1, -1], [-1, -1, 1], [-1, -1, -1]])
    good = label_model(votes, np.array([60, 20, 10, 30]))
    assert good[0] > 0.9 and good[1] > 0.5 > good[2] and good[3] < 0.1
    rng = np.random.default_rng(6)
    sentence = lambda: " ".join(_prose(rng, 12)).capitalize() + "."
    rows = [(i, " ".join(sentence() for _ in range(8))) for i in range(120)]
    rows += [(i, "*** ".join(w.upper() for w in _prose(rng, 80))) for i in range(120, 160)] + [(160, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in score_quality(docs, fit_quality(docs)).collect()}
    assert kept == {i: i < 120 for i in range(161)}


def test_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    write_token_files(docs, f"{scratch_dir}/none", tokenizer_json(), 2)
    for result in (
        near_duplicate_groups(docs), find_passages(build_index(docs), items), clean_lines(docs), find_secrets(docs),
        mix_sources(docs), predict_language(docs, fit_filters(docs)), score_toxicity(docs, *fit_grammar(docs)),
        score_quality(docs, fit_quality(docs)), read_token_files(spark, f"{scratch_dir}/none"),
        extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
