"""Token ids, the wavelet matrix, shards and flat token files, each against a plain way to the same answer."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopsift.llm.bytetext import text_bytes
from shopsift.llm.encoding import TextEncoder, tokenizer_json
from shopsift.llm.token_counts import document_token_counts, file_system
from shopsift.llm.token_shards import read_shards, shard_matrix, token_output
from shopsift.llm.wavelet import WaveletMatrix

PARTS = ["a", "B", "é", "×", "'s", "'ll", " ", "  ", "\n", "\t", ".", ",", "!", "23", "<|endoftext|>", "ß", "日", "_", "\x1c", "\x85", " ", "😀", "<|", "|>", "re"]


def made_up(n: int, seed: int = 0) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", " ", *("".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(n))]


@pytest.mark.parametrize("literal", [False, True])
def test_ids_equal_those_of_single_texts(literal):
    texts = made_up(5000)
    plain = Tokenizer.from_str(tokenizer_json())
    plain.encode_special_tokens = literal
    encoder = TextEncoder(tokenizer_json(), literal, most_pieces=500)
    for part in (texts[:2500], texts[2500:]):
        ids, bounds = encoder.encode(*text_bytes(pa.array(part, pa.string())), 7)
        want = plain.encode_batch([t or "" for t in part], add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [[*w.ids, 7] for w in want]


@pytest.mark.parametrize("size", [0, 1, 511, 512, 3000])
def test_wavelet_matrix_answers_from_its_planes(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 50257
    matrix = WaveletMatrix.build(ids)
    assert np.array_equal(matrix.ids(), ids)
    assert [matrix.access(i) for i in range(0, size, 37)] == ids[::37].tolist()
    for token in {0, 50256, 1 << 20, *ids[:5].tolist()}:
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, size // 2) == (places < size // 2).sum()
        assert [matrix.find(token, k) for k in range(0, len(places), 50)] == places[::50].tolist()
    with pytest.raises(IndexError):
        matrix.access(size)


def test_shards_hold_all_documents_in_order(spark, scratch_dir):
    texts = made_up(300, 1)
    rows = [(5 * i, t, "x") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, part string").repartition(4)
    got = sorted(map(tuple, token_output(spark, docs, f"{scratch_dir}/shards").collect()), key=lambda r: r[1])
    plain, start, want = Tokenizer.from_str(tokenizer_json()), 0, []
    for doc, text, _ in sorted([*rows, rows[0]], key=lambda r: r[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert got == want
    assert sum(shard_matrix(r).size for r in read_shards(spark, f"{scratch_dir}/shards").collect()) == start


def test_shards_of_no_documents(spark):
    assert token_output(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_flat_files_are_counted_across_blocks(spark, tmp_path):
    rng, want = np.random.default_rng(3), []
    for name, end in (("a.bin", True), ("b.bin", False)):
        lengths = [0, 0, 40, 1, *rng.integers(0, 30, 50).tolist()]
        ids, start = [], 0
        for k, n in enumerate(lengths):
            closed = end or k + 1 < len(lengths)
            n = n if closed else n + 1
            ids += [*rng.integers(0, 9, n).tolist(), *([9] if closed else [])]
            want.append((name, k, start, n, closed))
            start = len(ids)
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "c.bin").write_bytes(b"")
    got = document_token_counts(spark, str(tmp_path), 9, id_bytes=2, block_ids=16).collect()
    assert sorted((r.path.rpartition("/")[2], r.document, r.start, r.n_tokens, r.closed) for r in got) == want


def test_paths_of_object_stores_are_read_as_spark_names_them():
    assert file_system("file:/data/x.bin")[1] == "/data/x.bin"
    for scheme in ("s3", "s3a", "s3n"):
        store, name = file_system(f"{scheme}://bucket/tokens/x.bin?region=eu-west-1")
        assert (store.type_name, name) == ("s3", "bucket/tokens/x.bin")
