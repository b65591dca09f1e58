"""Word categories from context against a search of all paths."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np

from meterlex.operators.word_context import CATEGORIES, best_path, categories_in_context, possible_categories
from meterlex.sources.lexical import load_dictionary


def test_best_path_equals_a_search_of_all_paths():
    rng = np.random.default_rng(5)
    for _ in range(300):
        # Few different chances, so that many paths are equally probable.
        chances = {(a, b): (int(rng.integers(1, 4)), 6) for a in range(7) for b in range(7)}
        options = tuple(int(m) for m in rng.integers(1, 16, rng.integers(1, 6)))
        left, right = int(rng.integers(0, 7)), int(rng.integers(-1, 7))

        def chance(path):
            whole, steps = Fraction(1), [left, *path] + [right] * (right >= 0)
            for pair in zip(steps, steps[1:]):
                whole *= Fraction(*chances[pair])
            return whole

        paths = list(product(*[[i for i in range(4) if m >> i & 1] for m in options]))
        expected = min(paths, key=lambda p: (-chance(p), p))
        assert tuple(best_path(left, options, right, lambda a, b: chances[a, b])) == expected


def test_categories_follow_their_neighbours(spark, sf0001):
    dictionary = load_dictionary(spark, sf0001)
    options = {r.form: r.options for r in possible_categories(dictionary).collect()}
    stops = {r.word for r in dictionary.stop_words.collect()}
    one = [next(w for w, o in sorted(options.items()) if o == 1 << i and w.isalpha() and w.islower() and w not in stops) for i in range(4)]
    both = next(w for w, o in sorted(options.items()) if o == 3 and w.isalpha() and w.islower() and w not in stops)
    # A made-up corpus in which a verb follows "the", against all expectation.
    texts = [f"the {one[1]} the {one[1]}"] * 5 + [f"The {both}", f"{both}  {one[3]}.", "", "zzyzx the", both.upper()]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    got = {(r.line_no, r.token_no): (r.token, r.category) for r in categories_in_context(lines.repartition(3), dictionary).collect()}

    items = [[(k, w) for k, w in enumerate(t.lower().replace(".", "").split(" "), 1) if w] for t in texts]
    labels = lambda w: [w] if w in stops else [c for i, c in enumerate(CATEGORIES) if options.get(w, 1) >> i & 1]
    pairs = Counter()
    for line in items:
        known = [["^"], *(labels(w) for _, w in line)]
        pairs.update((a[0], b[0]) for a, b in zip(known, known[1:]) if len(a) == len(b) == 1)
    totals = Counter()
    for (a, _), n in pairs.items():
        totals[a] += n
    expected = {}
    for number, line in enumerate(items):
        def chance(path):
            whole = Fraction(1)
            for pair in zip(["^", *path], path):
                whole *= Fraction(pairs[pair] + 1, totals[pair[0]] + 4 + len(stops))
            return whole

        paths = list(product(*(labels(w) for _, w in line)))
        order = lambda p: [CATEGORIES.index(c) if c in CATEGORIES else 0 for c in p]
        best = min(paths, key=lambda p: (-chance(p), order(p)))
        expected |= {(number, k): (w, c) for (k, w), c in zip(line, best) if w not in stops}
    assert got == expected
    assert got[5, 2][1] == "verb"
