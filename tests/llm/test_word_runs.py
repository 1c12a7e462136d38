"""Periodic runs of words against a search of all stretches, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from shopsift.llm.word_runs import collapse_runs, run_report

SCHEMA = "doc_id long, text string, runs string"


def brute_force(text):
    """All runs (start, length, period) and the collapsed text, found by trying every period at every place."""
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    best = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                best.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    runs = sorted((s, e - s, p) for (s, e), p in best.items())
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_texts(seed):
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b a b a b a", "a b a b a b a b", "x a a a a a a b a a a a a a", "é É " * 5, "a " * 700,
             "a b c d " * 4, "x y\vx\ny x y x y", ("a a b " * 5 + "c ") * 6, "w" * 5000 + " b" * 9]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([10, 60, 300]):
            block = [rng.choice("abcdefg") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 21]))]
            words += (block * rng.randint(1, 9))[:rng.randint(1, 90)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_match_brute_force(spark):
    texts = periodic_texts(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()}
    assert found == {i: brute_force(t) for i, t in enumerate(texts)}
    assert sum(len(runs) for runs, _ in found.values()) > 200


def test_report_names_the_longest_run(spark):
    rows = [(1, "a a a a a a b b b b b b"), (2, "one two"), (2, None), (None, "a b c " * 5)]
    found = run_report(spark.createDataFrame([(d, t, "x") for d, t in rows], SCHEMA)).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("a b")), (2, 0, None, None, None, None, sha(""), sha("one two")),
        (2, 0, None, None, None, None, sha(""), sha("")), (None, 1, 0, 15, 3, 5000, sha("0,15,3\n"), sha("a b c"))], key=str)
    assert run_report(spark.createDataFrame([], SCHEMA)).count() == 0
