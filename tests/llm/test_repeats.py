"""Phrases, repeated passages and runs of words against plain versions, on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlex.llm import queries
from meterlex.llm.contamination import build_index, find_passages
from meterlex.llm.periodic_runs import collapse_runs
from meterlex.llm.phrases import collocations
from meterlex.llm.repeated_passages import remove_repeats
from meterlex.llm.secret_scan import find_secrets
from meterlex.llm.source_mixing import mix_sources

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Prose over few words with shared passages, copies, loops, and odd rows."""
    rng = np.random.default_rng(11)
    words = ["New", "york", "straße", "of", "the", "a", "é", "tree", "x1"]
    line = lambda n: " ".join(rng.choice(words, n)) + rng.choice([".", ", ", "\n", "; "])
    prose = lambda: "".join(line(int(n)) for n in rng.integers(1, 9, 25))
    passage, found = prose(), []
    for i in range(40):
        found.append(prose() + (passage[i : 400 + i] if i % 3 == 0 else "") + prose())
    found += [found[0]] * 5 + [found[1][:-7], "ab " * 300, "z" * 450, "one two three " * 9 + "end", "x" * 200, "x" * 199]
    return found + [None, "", " \n\t", "...", "a", "A a", passage * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The ids repeat and are null, and other columns have the names of results.
    rows = [(i % 50 or None, t, [None, "en", "de"][i % 3], i, "given", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, kept string, n long").repartition(4)


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeated_bytes_go(docs, texts, crowd):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[k : k + 200] for b in data for k in range(len(b) - 199))
    got = {r.row: r for r in remove_repeats(docs, crowd=crowd).collect()}
    assert len(got) == len(texts)
    for i, b in enumerate(data):
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (bytes(got[i].kept), got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (kept, len(b), int(gone.sum()), runs)


def test_phrases_equal_plain_counts(docs, texts):
    counts, n = {}, Counter()
    for i, t in enumerate(texts):
        lang = ["und", "en", "de"][i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    expected = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = Counter()
        for p, a in frequent.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                inside[part] = max(inside[part], a)
        rows = []
        for p, a in frequent.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 50 * a:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        expected += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:30], 1)]
    found = [tuple(r) for r in collocations(docs, top=30).collect()]
    assert sorted(found) == sorted(expected) and len(found) > 30


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs = []
    for p in range(1, len(words) // 4 + 1):
        equal = [words[i] == words[i + p] for i in range(len(words) - p)] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                run = words[start : i + p]
                shorter = any(run[d:] == run[:-d] for d in range(1, p))
                if i > start and len(run) >= max(6, 4 * p) and not shorter:
                    runs.append((start, len(run), p))
                start = i + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_of_words_collapse(docs, texts):
    got = {r.row: r for r in collapse_runs(docs).collect()}
    for i, t in enumerate(texts):
        words = SPACED.findall(t or "")
        if len(words) > 2000:
            continue
        runs = _runs(words)
        gone = {w for start, length, p in runs for w in range(start + p, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text == (None if t is None else " ".join(w for k, w in enumerate(words) if k not in gone))
        assert (got[i].kept, got[i].n) == ("given", i)


def test_report_names_the_run_of_most_periods(spark):
    loops = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b c b c b c"), (2, None), (3, "no run")], "doc_id long, text string")
    rows = {r.doc_id: r for r in queries.run_report(loops).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 6, 14, 2, 7000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)


def test_sources_without_words(spark):
    rows = [(i, "s", "one two three") for i in range(9)] + [(10, "empty", None), (11, "empty", " "), (12, None, "")]
    mix = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert len(mix) == 12 and all(mix[i].copies == 0 for i in (10, 11, 12))
    assert 27 <= sum(3 * mix[i].copies for i in range(9)) <= 54


def test_near_matches_stay_within_a_document(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, item.replace("ten", "more")), (2, "ten " + item.replace("two three", "three two")), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = find_passages(build_index(docs), spark.createDataFrame([("a", item)], "item_id string, text string"))
    assert {r.doc_id: [m.exact for m in r.matches] for r in found.collect()} == {1: [], 2: [False], 3: []}


def test_random_digits_are_secrets_and_regular_ones_are_not(spark):
    # Made-up strings.
    rows = [(1, "key 8305917426-1938502764 end"), (2, "00000000001111111111"), (3, "2024-01-02 2024-01-03")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: len(r.entropy) for r in found.collect()} == {1: 1, 2: 0, 3: 0}


def test_empty_tables(docs):
    none = docs.where(F.lit(False))
    for result in (remove_repeats(none), collocations(none), collapse_runs(none)):
        assert result.isEmpty()
