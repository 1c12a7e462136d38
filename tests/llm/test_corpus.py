"""Source mixing, benchmark leaks and the whole pipeline."""

from __future__ import annotations

import importlib
import os
import random

import pytest
from pyspark.sql import functions as F

from shopsift.llm.decontamination import drop_leaks, find_leaks
from shopsift.llm.mixing import mix_sources

WORDS = [f"{a}{b}{c}" for a in ("bor", "tem", "lis", "gan") for b in "aeiou" for c in ("k", "nd", "st", "r", "v", "lt")]


def prose(start: int, n: int) -> str:
    return " ".join(WORDS[(start * 37 + i * i * 7 + i * 11) % len(WORDS)] + str((start + i * 13) % 97) for i in range(n))


def test_sources_reach_their_weights(spark):
    rows = [(i, prose(i, 20), s, 1) for i, s in enumerate(["large"] * 900 + ["small"] * 90 + [None] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pass int").repartition(6)
    mixed = mix_sources(docs, evenness=1.0, most_passes=4.0, block_tokens=400)
    per = {r.source: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("row.doc_id").alias("docs"), F.first("passes").alias("passes"),
                                                          F.first("weight").alias("weight")).collect()}
    assert [per[s].docs for s in ("large", "small", None)] == [900, 90, 30]
    assert per["large"].n == 900 and per[None].passes == pytest.approx(4, abs=0.01)
    assert sum(p.weight for p in per.values()) == pytest.approx(1)
    for p in per.values():
        assert p.n == pytest.approx(p.docs * p.passes, rel=0.1)
    early = mixed.where("position < 0.5").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in early}["large"] == pytest.approx(450, rel=0.15)
    assert mixed.select("row.*").columns == docs.columns


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "", None)], "doc_id long, text string, source string")
    assert mix_sources(docs).where("pass = 0").count() == 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_leaks_are_found_and_clean_documents_stay(spark):
    items = [(k, prose(1000 + k, 30)) for k in range(12)]
    reworded = items[3][1].split()
    reworded[2:16:2] = [f"new{i}" for i in range(7)]
    docs = [(i, prose(i, 150)) for i in range(200)]
    docs += [(500, prose(1, 33) + " " + items[0][1].upper() + ". " + prose(2, 60)), (501, items[1][1]), (502, prose(3, 47) + " " + " ".join(reworded) + " " + prose(4, 9)),
             (503, prose(5, 3000) + "\n" + items[2][1]), (504, None), (505, ""), (501, items[1][1])]
    docs += [(506, f"{prose(6, 70)} Too\n short, {prose(7, 70)}"), (507, "short too short"), (508, "too"), (509, "too very short")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, leaked_id int").repartition(4)
    benchmark = spark.createDataFrame([*items, (99, None), (98, ""), (97, "too short")], "item_id long, text string")
    found = find_leaks(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(500, 0), (501, 1), (501, 1), (502, 3), (503, 2), (506, 97), (507, 97)]
    assert next(r for r in found if r.doc_id == 502).answer_found
    kept = drop_leaks(frame, benchmark)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [*range(200), 504, 505, 508, 509]
    assert find_leaks(frame.limit(0), benchmark).count() == find_leaks(frame, benchmark.limit(0)).count() == 0


def test_rewording_with_related_words_is_found(spark):
    # Made-up trades, whose words stand together throughout the corpus, among words that all texts hold.
    rng = random.Random(5)
    trades, common = [[f"trade{t}word{k}" for k in range(24)] for t in range(40)], [f"common{k}" for k in range(12)]
    docs = []
    for i in range(3000):
        words = rng.sample(trades[i % 40], 12) + common
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
    phrase = lambda words: " ".join([x for pair in zip(words, common, strict=False) for x in pair][:18] + words[9:] + common[9:])
    items = [(t, phrase(trades[t][:12])) for t in range(40)] + [(100 + t, " ".join(trades[t][12:])) for t in range(40)]
    # No rare word of the item is left, only related ones, in an order that no item has.
    docs.append((9000, phrase(trades[3][:11:-1])))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string"), answer=0.1)
    assert [(r.doc_id, r.item_id, r.overlap, r.answer_found) for r in found.collect()] == [(9000, 3, 0.5, True)]


def test_long_items_are_found(spark):
    rng = random.Random(3)
    draw = lambda n: " ".join(f"w{int(rng.paretovariate(0.4)) % 50_000}" for _ in range(n))
    items = [(k, draw(1000)) for k in range(6)]
    docs = [(i, draw(300)) for i in range(100)] + [(500 + k, f"{draw(33)} {text} {draw(50)}") for k, text in items]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(500 + k, k) for k in range(6)]


@pytest.mark.parametrize("quoted", [False, True])
def test_an_item_that_a_third_of_the_rows_hold_is_found(spark, quoted):
    rng = random.Random(4)
    draw = lambda n: " ".join(f"w{int(rng.paretovariate(0.4)) % 50_000}" for _ in range(n))
    item = " ".join(f"item{i}" for i in range(30))
    docs = [(i, draw(250 if quoted else 400)) for i in range(400)]
    docs += [(1000 + i, f"{draw(rng.randint(100, 120))} {item} {draw(100)}" if quoted else item) for i in range(200)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [*range(1000, 1200)]


@pytest.fixture()
def pipeline(monkeypatch):
    monkeypatch.syspath_prepend(os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
    return importlib.import_module("corpus_pipeline")


def test_stages_give_odd_rows_a_defined_result(spark, sf0001, pipeline):
    # Made-up documents, with more columns whose names the operators use for columns of their own.
    text, long = prose(11, 60), prose(12, 20_000)
    rows = [(1, None, None, None), (2, "", "en", "web"), (3, text, "en", "web"), (3, text, "en", "web"), (4, text, "en", "web"),
            (None, text, None, "web"), (5, long, "en", None)]
    docs = spark.createDataFrame([(*r, 0.5, "x", 7) for r in rows], "doc_id long, text string, lang string, source string, score double, row string, doc long").repartition(3)
    ids = lambda frame: sorted(-1 if r.doc_id is None else r.doc_id for r in frame.select("doc_id").collect())
    everything = [-1, 1, 2, 3, 3, 4, 5]
    stages = dict(pipeline.STAGES)
    want = {"toxicity": everything, "near_copies": [-1, 1, 2, 3, 5], "decontamination": everything, "token_output": everything}
    for name, stage in stages.items():
        kept, none = stage(spark, docs, sf0001), stage(spark, docs.limit(0), sf0001)
        assert none.count() == 0, name
        assert kept.columns == none.columns == (["doc_id", "start", "n_tokens", "ids_crc32"] if name == "token_output" else docs.columns)
        if name == "source_mixing":
            assert set(ids(kept)) == set(everything)
        else:
            assert ids(kept) == want[name], name


def test_pipeline_writes_tokens_of_clean_documents(spark, sf0001, pipeline):
    found = pipeline.run(spark, sf0001)
    everything = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert everything * 0.6 < found.select("doc_id").distinct().count() < everything
