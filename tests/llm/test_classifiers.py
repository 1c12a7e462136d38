"""Language, toxicity and licence classifiers: held-out accuracy on corpus tables and odd rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsift.llm import language_id, licences, toxicity


def test_language_is_right_on_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(spark):
    model = language_id.train(["the cat and the dog"] * 5 + ["der Hund und die Katze"] * 5, ["en"] * 5 + ["de"] * 5)
    rows = [(1, None, 0.1), (2, "", 0.1), (3, "12 -- 7", 0.1), (4, "the dog " * 20_000, 0.1), (5, "é", 0.1), (5, "é", 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = {r.doc_id: r for r in language_id.identify(docs, model, ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert got[5].lang_pred in ("de", "en")
    assert got[1].score == 0 and 0.5 <= got[4].score <= 1
    assert language_id.identify(docs, None, ["doc_id"]).where("lang_pred = 'und' and not accepted").count() == 6


@pytest.fixture(scope="module")
def toxicity_model():
    # Insults and plain sentences invented for the test.
    rng = np.random.default_rng(1)
    words = np.array([f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lor", "mip", "tan")])
    plain = [" ".join(rng.choice(words, 40)) for _ in range(200)]
    toxic = [f"{' '.join(rng.choice(words, 20))} you {t} {' '.join(rng.choice(words, 20))} {t}!" for t in ["blockhead", "nitwit", "numskull"] for _ in range(20)]
    return toxicity.train(plain + toxic, np.array([False] * 200 + [True] * 60), 0.2)


def test_toxicity_forgives_one_error_and_spares_quotations(spark, toxicity_model):
    rows = [(1, "dalor bemip you blockhead nitwit kotan"), (2, "dalor bemip you blokhead nitwitt kotan"), (3, "dalor bemip kotan"), (4, None), (5, ""),
            (6, "dalor “blockhead” bemip “nitwit” kotan"), (7, "dalor " * 30_000 + "blockhead")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, used string")
    got = {r.doc_id: r for r in toxicity.score_texts(docs, toxicity_model, ["doc_id"]).collect()}
    assert got[1].score > 0.3 and got[1].used > 0
    assert got[2].misspelt > 0 and got[2].used == 0
    assert got[6].quoted > 0 and got[6].used == 0
    assert got[3].score == got[4].score == got[5].score < 0.3
    assert got[7].used > 0 and got[7].score < got[1].score
    assert got[6].score < got[1].score


def test_terms_in_long_quotations_are_quoted(spark, toxicity_model):
    said = "dalor bemip " * 40
    rows = [(1, f"{said}«{said}you blockhead {said}nitwit {said}» kotan"), (2, f'kotan said, "{said}blockhead {said}" dalor'), (3, f"5' kotan 6' {said}blockhead kotan's {said}"),
            (4, f'"{said}\nblockhead" kotan'), (5, f"'{said}don't nitwit {said}' dalor")]
    got = {r.doc_id: r for r in toxicity.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), toxicity_model, ["doc_id"]).collect()}
    assert [i for i in got if got[i].quoted > 0 and got[i].used == 0] == [1, 2, 5]
    assert [i for i in got if got[i].used > 0 and got[i].quoted == 0] == [3, 4]


def test_words_late_in_long_texts_teach(spark):
    # Insults invented for the test, behind more than 20,000 letters of plain text.
    words = np.array([f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lor", "mip", "tan")])
    rng = np.random.default_rng(4)
    docs = spark.createDataFrame([(i, f"{' '.join(rng.choice(words, 4000))} {'you blockhead' if i < 20 else 'dalor'}") for i in range(60)], "doc_id long, text string")
    model = toxicity.train_on(docs, docs.selectExpr("doc_id", "int(doc_id < 20) as toxic"))
    assert toxicity.score_texts(spark.createDataFrame([(1, "you blockhead")], "doc_id long, text string"), model, ["doc_id"]).first().used > 0
    late = spark.createDataFrame([(f"{'12 34 ' * 800}{w}", lang) for w, lang in (("the cat and the dog", "en"), ("der Hund und die Katze", "de")) for _ in range(6)], "text string, lang string")
    texts, labels = language_id.labelled_sample(late, 100)
    assert {(t[-3:], lang) for t, lang in zip(texts, labels, strict=True)} == {("dog", "en"), ("tze", "de")}


def test_rare_toxic_terms_are_learned(spark):
    # Insults and plain sentences invented for the test: 400 insults, each in six of 2400 toxic texts.
    rng = np.random.default_rng(2)
    words = np.array([f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lor", "mip", "tan")])
    insults = ["".join(rng.choice(list("qxzvwjhy"), 8)) for _ in range(400)]
    plain = [" ".join(rng.choice(words, 40)) for _ in range(2400)]
    toxic = [f"{' '.join(rng.choice(words, 20))} you {t} {' '.join(rng.choice(words, 20))} {t}!" for t in insults for _ in range(6)]
    model = toxicity.train(plain + toxic, np.array([False] * 2400 + [True] * 2400), 0.2)
    docs = spark.createDataFrame([(i, f"dalor bemip you {t} kotan {t}") for i, t in enumerate(insults)] + [(-1, "dalor bemip kotan")], "doc_id long, text string")
    assert {r.doc_id for r in toxicity.score_texts(docs, model, ["doc_id"]).where("score >= 0.3").collect()} == set(range(400))


def test_automaton_matches_every_single_edit():
    automaton = toxicity.TermAutomaton.build({"nitwit$": 1.0, "numskull$": 1.0, "grumbl": 1.0})
    letters = "abntwisz"
    near = {"nitwit"[:i] + c + "nitwit"[i + d:] for i in range(1, 7) for c in ["", *letters] for d in (0, 1)} - {"nitwit", "nitwi" + "t"}
    words = [*sorted(near), "nitwit", "NITWIT", "grumbling", "grumblers", "pitwit", "nitwitted", "nit", "gruble"]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    found, states = automaton.match(data, starts, ends)
    kinds = dict(zip((words[i] for i in found), automaton.kind[states].tolist(), strict=True))
    assert {w for w, k in kinds.items() if k == toxicity.EXACT} == {"nitwit", "NITWIT", "grumbling", "grumblers"}
    assert {w for w, k in kinds.items() if k == toxicity.MISSPELT} == near


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/../sf0.1/labels.parquet")
    found = toxicity.document_toxicity(spark, f"{sf001}/../sf0.1").where("held_out").join(labels, "doc_id")
    rate = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rate[1] > 0.9 and rate[0] < 0.02


def test_licences_are_named_confirmed_or_unknown(spark, sf0001):
    corpus = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    model = licences.train(spark, corpus, plain_documents=100)
    rows = [(1, "some words here\nLicensed under the Apache License, Version 2.0.\nmore"), (2, None), (3, ""), (4, "\n\n"), (5, "the cat sat on the mat"),
            (6, "Distributed under the terms of the Foo Software License, version 3."), (7, "word " * 50_000)]
    found = licences.find_licences(spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, probability double"), model)
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == [(1, 1, "apache-2.0"), (6, 0, "unknown")]
    assert licences.find_licences(corpus.limit(0), model).count() == 0


def test_wrapped_notices_are_named(spark, sf0001):
    corpus = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    headers = {
        "gpl": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
        "lgpl": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
        "bsd": """// Redistribution and use in source and binary forms, with or without
// modification, are permitted provided that the following conditions
// are met:""",
    }
    docs = spark.createDataFrame([(k, f"some words here\n\n{h}\n\nimport os") for k, h in enumerate(headers.values())], "doc_id long, text string")
    found = licences.find_licences(docs, licences.train(spark, corpus, plain_documents=100)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found if r.family != "unknown") == [(k, 2, family) for k, family in enumerate(headers)]


def test_stricter_licences_keep_their_names(spark, sf0001):
    corpus = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    notices = {
        "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "cc-by-nc-nd": "Licensed under CC BY-NC-ND 4.0.",
        "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "gpl": "This program is free software: you can redistribute it and/or modify it\nunder the\nterms of the\nGNU General\nPublic License\nas published by the\nFree Software\nFoundation",
        "unknown": "Licensed under the Eclipse Public License, version 1.0.",
    }
    model = licences.train(spark, corpus, plain_documents=100)
    docs = spark.createDataFrame([(k, f"some words here\n\n{text}\n\nmore") for k, text in enumerate(notices.values())] * 2, "doc_id long, text string")
    found = licences.find_licences(docs, model).collect()
    assert sorted((r.doc_id, r.family) for r in found) == sorted([*enumerate(notices)] * 2)
    assert 0.5 <= model.least < 1
