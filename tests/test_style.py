"""The closest play in style against a direct calculation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from meterlex.operators.style import closest_by_style
from meterlex.operators.tokens import drop_empty_tokens, normalize_text, tokenize
from meterlex.plans import word_queries as wq
from meterlex.sources.text import load_lines


def _expected(lines, markers: int = 150) -> dict:
    files: dict[str, Counter] = {}
    for row in drop_empty_tokens(tokenize(normalize_text(lines))).select("file_name", "token").collect():
        files.setdefault(row.file_name, Counter())[row.token] += 1
    totals = sum(files.values(), Counter())
    top = sorted(totals, key=lambda w: (-totals[w], w))[:markers]
    names = sorted(files)
    shares = np.array([[files[f][w] / files[f].total() for w in top] for f in names]).reshape(len(names), len(top))
    shares = shares[:, [len(set(column)) > 1 for column in shares.T]]
    z = (shares - shares.mean(axis=0)) / shares.std(axis=0) if shares.size else shares
    found = {}
    for i, f in enumerate(names):
        others = [(np.abs(z[i] - z[j]).mean() if z.size else 0.0, g) for j, g in enumerate(names) if j != i]
        found[f] = (files[f].total(), others)
    return found


def _check(rows, expected):
    assert sorted(r.file_name for r in rows) == sorted(expected)
    for r in rows:
        words, others = expected[r.file_name]
        assert r.words == words
        if not others:
            assert r.nearest_file is None and r.distance is None
            continue
        least = min(d for d, _ in others)
        assert r.distance == pytest.approx(least, abs=1e-9)
        assert r.nearest_file == min(g for d, g in others if d <= least + 1e-12)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_closest_plays(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _check(wq.closest_plays_by_style(spark, data_dir).collect(), _expected(load_lines(spark, data_dir)))


# Made-up plays: copies that differ in case and order, one without a common word, one without words.
PLAYS = {
    "a": ["to be or not", "to be"], "b": ["To BE", "to be or not"], "c": ["not a word or two"],
    "d": ["alas"], "e": ["", "  "], "f": ["be be be to"], "g": ["or not to be to be"],
}


@pytest.mark.parametrize("names", ["abcdefg", "ab", "a", "e", ""])
@pytest.mark.parametrize("markers,block", [(150, 1000), (3, 2)])
def test_blocks_ties_and_missing_words(spark, names, markers, block):
    rows = [(f, i, line) for f in names for i, line in enumerate(PLAYS[f], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    _check(closest_by_style(lines, markers, block).collect(), _expected(lines, markers))
