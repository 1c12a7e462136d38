"""Alignment of two tokenizers against encoding each text by itself, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopsift.llm.alignment import align_texts, alignment_report, pair_counts
from shopsift.llm.encoding import byte_characters, tokenizer_json

SCHEMA = "doc_id long, text string, groups string, a int"


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return tokenizer_json(), f.read()


def made_up_texts(seed):
    rng = random.Random(seed)
    parts = ["don't", "L'été,", "Übergrößenträger", "naïve", "x<|endoftext|>y", "</s>", "   ", "\n\n", "\t", "\r\n", "漢字かな", "👩‍👩‍👧", "3.14159", "foo(bar);\r",
             " ", " ", "é", "ﬁne", "the", "thnder", "\x00", "%%%", "__init__", "\x1f", "　x"]
    texts = [None, "", " ", "\n", "a", "▁", "one ▁ two", "a" * 3000, "é" * 999, "<unk>"]
    return texts + [rng.choice(["", " "]).join(rng.choice(parts) for _ in range(rng.choice([1, 4, 40]))) for _ in range(250)]


def one_by_one(text, a, b):
    """Groups of (A ids, B ids) of one text, from both tokenizers' own output."""
    to_byte = {c: k for k, c in byte_characters().items()}
    if not text:
        return []
    sides = []
    for ids, surface in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(to_byte[c] for c in a.id_to_token(i))),
                         (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())):
        end, ends, joined = 0, {}, b""
        for k, i in enumerate(ids):
            joined += surface(i)
            end = len(joined)
            ends[end] = k + 1
        if joined != (" " + text).encode():
            return []
        sides.append((ids, ends))
    (a_ids, a_ends), (b_ids, b_ends) = sides
    groups, i, j = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append((a_ids[i:a_ends[end]], b_ids[j:b_ends[end]]))
        i, j = a_ends[end], b_ends[end]
    return groups


def test_alignment_equals_encoding_one_by_one(spark, files):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    groups = {i: one_by_one(t, a, b) for i, t in enumerate(texts)}
    text = {i: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g) for i, g in groups.items()}
    assert {r.doc_id: r.groups for r in align_texts(docs, *files).collect()} == text

    links = {i: Counter((x, y) for a, b in g for x in a for y in b) for i, g in groups.items()}
    holders = Counter(pair for c in links.values() for pair in c)
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    want = {(i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), links[i].total(), sum(n for p, n in links[i].items() if holders[p] == most[p[0]]),
             sum(n * holders[p] for p, n in links[i].items()), text[i] and hashlib.sha256(text[i].encode()).hexdigest()) for i, g in groups.items()}
    assert {tuple(r) for r in alignment_report(docs, *files).collect()} == want
    assert sum(1 for g in groups.values() for a, b in g if len(a) > 1 and len(b) > 1) > 100


def test_single_space_at_the_end_of_a_text(spark, files):
    texts = ["a ", "foo bar ", "two\n ", "é ", "7 8 "]
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    want = {i: ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in one_by_one(t, a, b)) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    assert all(want.values())
    assert {r.doc_id: r.groups for r in align_texts(docs, *files).collect()} == want


def test_no_rows_and_repeated_rows(spark, files):
    docs = spark.createDataFrame([(3, "same", "x", 1), (3, "same", "x", 1), (None, None, None, None)], SCHEMA)
    assert alignment_report(docs.limit(0), *files).count() == 0
    found = alignment_report(docs, *files).orderBy("doc_id").collect()
    assert tuple(found[0])[1:] == (0, 0, 0, 0, 0, 0, "")
    assert found[1] == found[2]
    assert {r.n_docs for r in pair_counts(align_texts(docs, *files)).collect()} == {2}
