"""Near copies by sketches against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from shopsift.llm import sketch_copies
from shopsift.llm.sketch_copies import BINS, near_copies_by_sketch, sketches

SCHEMA = "doc_id long, text string, label string, place int"


def frame(spark, rows, parts=5):
    """Rows with two more columns, whose names the operator uses for columns of its own."""
    return spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA).repartition(parts)


def varied_texts(seed):
    """Families of edited copies whose similarities lie on both sides of the limit."""
    rng = random.Random(seed)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One"), (5, "oNE"), (6, "a " * 400), (7, "a b"), (8, "b" * 4000), (9, "x y z u v w"), (10, "x y z u v w k")]
    for family in range(12):
        base = [f"f{family}w{rng.randint(0, 500)}" for _ in range(rng.choice([8, 30, 120, 600]))]
        for _ in range(15):
            own = list(base)
            for _ in range(rng.randint(0, len(own) // 9)):
                own[rng.randrange(len(own))] = f"own{rng.randint(0, 10**6)}"
            rows.append((len(rows) + 1, rng.choice([" ", "\n"]).join(own)))
    return rows


def components_of(rows):
    sets = {}
    for d, t in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    smallest, docs = {d: d for d in sets}, list(sets)
    links = [(a, b) for a in docs for b in docs if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in docs:
        before = dict(smallest)
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if before == smallest:
            break
    return sorted((d, len(s), smallest[d], smallest[d] == d) for d, s in sets.items())


@pytest.mark.parametrize("sizes", [{}, {"STAR": 3, "CROWD": 4, "HELD": 300, "PASSING": 700}])
def test_components_match_brute_force(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(sketch_copies, name, value)
    rows = varied_texts(len(sizes))
    found = sorted(map(tuple, near_copies_by_sketch(frame(spark, rows)).collect()))
    assert found == components_of(rows)
    assert 20 < sum(kept for *_, kept in found) < 170


def test_equal_bins_estimate_the_similarity():
    rng = np.random.default_rng(3)
    for size in (5, 40, 3000):
        shares = []
        for _ in range(60):
            pool = np.unique(rng.integers(0, 1 << 64, 5 * size, np.uint64))
            rng.shuffle(pool)
            a, b = np.sort(pool[:4 * size]), np.sort(pool[size:])
            found = sketches(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            shares.append((found[0] == found[1]).mean())
        assert found.shape == (2, BINS)
        assert abs(np.mean(shares) - 0.6) < 0.05


def test_rows_without_texts_or_ids(spark):
    assert near_copies_by_sketch(frame(spark, [(1, "x")]).limit(0)).count() == 0
    rows = [(1, None), (None, "same words"), (None, None), (7, "same words"), (5, "same  WORDS"), (5, "same words")]
    found = near_copies_by_sketch(frame(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 0, 1, True), (None, 1, None, None), (None, 0, None, None), (7, 1, 5, False), (5, 1, 5, True), (5, 1, 5, True)], key=str)
