"""Exact copies, repeated strings and near copies against brute force on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from shopsift.llm import near_copies
from shopsift.llm.exact_copies import mark_copies
from shopsift.llm.repeated_text import remove_repeats

SCHEMA = "doc_id long, text string, score double, rank string"


def frame(spark, rows, parts=5):
    """Rows with two more columns, whose names the operators use for columns of their own."""
    return spark.createDataFrame([(d, t, 0.5, "x") for d, t in rows], SCHEMA).repartition(parts)


def texts(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    words = ["alpha", "Beta", "γάμμα", "delta", "x1", "ε", "long" * 9]
    base = [rng.choice(words) + str(rng.randint(0, 60)) for _ in range(120)]
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE  two"), (6, "a " * 400), (7, "b" * 350)]
    for i in range(8, 70):
        own = list(base[rng.randint(0, 20):])
        for _ in range(rng.choice([0, 0, 1, 3, 12])):
            own[rng.randrange(len(own))] = f"w{rng.randint(0, 10**6)}"
        rows.append((i, rng.choice([" ", "\n"]).join(own)))
    return rows


def test_exact_copies_keep_the_smallest_id(spark):
    rows = [*texts(1), (100, "one   two"), (101, "one\x0btwo"), (102, "one two"), (103, "one two"), (None, "one two")]
    groups = defaultdict(list)
    for d, t in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0d]+", " ", t or "").encode()).hexdigest()].append(d)
    want = {(d, min(x for x in g if x is not None), len(g), d == min(x for x in g if x is not None), k) for k, g in groups.items() for d in g}
    assert {tuple(r) for r in mark_copies(frame(spark, rows)).collect()} == want


def test_one_of_repeated_rows_stays(spark):
    found = mark_copies(frame(spark, [(3, "same"), (3, "same"), (9, "same")])).collect()
    assert [r.group_size for r in found] == [3, 3, 3]
    assert sum(r.kept for r in found) == 1
    assert {r.keep_id for r in found} == {3}


def without_repeats(rows, length):
    seen, out = set(), []
    for d, t in sorted(rows):
        body = (t or "").encode()
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if body[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(body[i:i + length])
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((d, len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("seed", [2, 3])
def test_repeated_strings_match_brute_force(spark, seed):
    rows = texts(seed)
    assert sorted(map(tuple, remove_repeats(frame(spark, rows)).collect())) == without_repeats(rows, 100)


def test_long_repeated_strings_match_brute_force(spark):
    rng = random.Random(6)
    passage = "".join(rng.choices("abc ", k=3000))
    rows = [(i, "".join(rng.choices("abc ", k=300)) + passage[rng.randint(0, 900):rng.randint(1200, 3000)]) for i in range(30)]
    assert sorted(map(tuple, remove_repeats(frame(spark, rows), length=400).collect())) == without_repeats(rows, 400)


def components_of(rows):
    sets = {}
    for d, t in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    smallest = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return sorted((d, len(s), smallest[d]) for d, s in sets.items())


def test_near_copies_match_brute_force(spark):
    rows = texts(4)
    assert sorted(map(tuple, near_copies.similar_texts(frame(spark, rows)).collect())) == components_of(rows)


def test_large_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "FAMILY", 16)
    monkeypatch.setattr(near_copies, "PIVOTS", 4)
    rows = texts(5)
    assert sorted(map(tuple, near_copies.similar_texts(frame(spark, rows)).collect())) == components_of(rows)


@pytest.mark.parametrize("block", [8, 4096])
def test_texts_of_one_template_never_meet_all_at_once(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "FAMILY", 64)
    monkeypatch.setattr(near_copies, "PIVOTS", 4)
    places, verify = [], near_copies.verified_links

    def watched(texts, dealt):
        places.extend(r["count"] for r in dealt.groupBy("place").count().collect())
        return verify(texts, dealt)

    monkeypatch.setattr(near_copies, "verified_links", watched)
    template = " ".join(f"t{i}" for i in range(80))
    # The first 200 texts share 76 of 116 shingles, the others 76 of 96.
    rows = [(d, f"{template} {' '.join(f'own{d}x{i}' for i in range(20 if d < 200 else 10))}") for d in range(240)]
    found = {r.doc_id: r.component_id for r in near_copies.similar_texts(frame(spark, rows)).collect()}
    assert found == {d: min(d, 200) for d in range(240)}
    assert max(places, default=0) < 110


def test_long_texts_fill_a_place_sooner(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "FAMILY", 16)
    monkeypatch.setattr(near_copies, "PIVOTS", 2)
    monkeypatch.setattr(near_copies, "LONG", 100)
    rnd = random.Random(8)
    base = [f"w{rnd.randrange(5000)}" for _ in range(400)]
    rows = []
    for i in range(40):
        words = list(base)
        for _ in range(4):
            words[rnd.randrange(400)] = f"own{i}"
        rows.append((i, " ".join(words)))
    most, verified = [], near_copies.verified_links

    def watched(named, dealt):
        most.append(dealt.groupBy("place").count().agg({"count": "max"}).first()[0] or 0)
        return verified(named, dealt)

    monkeypatch.setattr(near_copies, "verified_links", watched)
    assert sorted(map(tuple, near_copies.similar_texts(frame(spark, rows)).collect())) == components_of(rows)
    # Every text counts for four or five, so a place takes a handful and not sixteen.
    assert max(most) < 16


def test_crowded_shingles_link_their_texts_across_batches(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        # Half of the texts hold shingle 5 first. The others share shingle 6, but none early enough to be similar for it.
        rows = [(d, 10, [5] if d < 40 else [100 + d, 200 + d, 6], bytes([d] * near_copies.GROUPS)) for d in range(80)]
        keys = spark.createDataFrame(rows, "doc long, n_shingles long, keys array<long>, counts binary").repartition(3)
        links = near_copies.possible_links(keys.drop("counts"), keys.drop("keys")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {r.a for r in links} | {r.b for r in links} == set(range(40)) and len(links) == 39


def test_tree_leaves_out_no_vector_within_the_bound():
    rng = np.random.default_rng(6)
    counts = rng.poisson(2, (500, near_copies.GROUPS)).astype(np.uint16)
    counts[250:] = counts[:250] + (rng.random((250, near_copies.GROUPS)) < 0.1)
    sizes = counts.sum(1).astype(np.int64)
    tree = near_copies.CountTree(counts, sizes)
    for i in range(0, 500, 17):
        low, high = np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        bound = np.minimum(counts, counts[i]).sum(1, dtype=np.int64)
        want = np.flatnonzero((bound >= near_copies.needed(sizes[i], sizes)) & (100 * low >= 75 * high))
        assert sorted(tree.search(counts[i], sizes[i])) == list(want)


@pytest.mark.parametrize("operator", [mark_copies, remove_repeats, near_copies.similar_texts, near_copies.keep_one_of_each])
def test_no_rows_and_only_null_texts(spark, operator):
    assert operator(frame(spark, [(1, "x")]).limit(0)).count() == 0
    assert operator(frame(spark, [(1, None), (2, None), (None, None)])).count() == 3


def test_one_document_of_each_group_stays(spark):
    rows = texts(4)
    kept = near_copies.keep_one_of_each(frame(spark, [*rows, rows[-1], (None, "no id")]))
    assert kept.columns == ["doc_id", "text", "score", "rank"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, *(d for d, _, c in components_of(rows) if c == d)]
