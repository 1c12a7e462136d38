"""Licence notices found in lines, and in runs of lines over which they are wrapped, with a trained classifier and confirmed against templates.

A multinomial logistic regression over hashed single words and word pairs
tells families of licences from each other and from ordinary text.  It learns
from parts of the notices below and from a bounded sample of the corpus.  A
paragraph whose best family stays under the calibrated probability, or is
unlike all the family's templates, is an unknown licence if it still reads like
one.  So is one that names a condition which the template lacks, since that
makes it another, stricter licence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsift.llm.tables import corpus_table, stored

#: Notices by which the common licence families are declared.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "cc-by-nd": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "cc-by-nc-sa": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "cc-by-nc-nd": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Released under CC0 1.0.",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}
#: Notices of licences outside the families, which teach the unknown class.
OTHERS = [
    "Licensed under the Community License, see the licence file for details.",
    "This file is subject to the terms of the license agreement.",
    "Distributed under the terms of the Example Software License, version 1.1.",
    "You may use this material under the conditions of our own licence.",
    "This software is licensed to you under the terms that came with it.",
]
#: Notices that take no part in learning; the least probability of a named family is fitted on them.
KEPT_APART = {
    "apache-2.0": ["This project is licensed under the Apache License 2.0.", "Apache License, Version 2.0, January 2004"],
    "mit": ["This project is licensed under the terms of the MIT license.", "The MIT License (MIT)"],
    "bsd": ["This code may only be used under a BSD-style license.", "Redistribution and use in source and binary forms are permitted"],
    "gpl": ["It is released under the GNU General Public License, version 2 or later.", "Licensed under the terms of the GNU General Public License"],
    "lgpl": ["Distributed under the GNU Lesser General Public License, version 3."],
    "agpl": ["Released under the GNU Affero General Public License, version 3."],
    "mpl-2.0": ["Licensed under the Mozilla Public License, version 2.0."],
    "cc-by": ["Except where noted, content is under a Creative Commons Attribution 4.0 licence."],
    "cc-by-sa": ["Content is available under the Creative Commons Attribution-ShareAlike 3.0 License."],
    "public-domain": ["This file has been released into the public domain.", "The author has waived all copyright to this work."],
    "all-rights-reserved": ["Copyright 2020 the authors, all rights reserved."],
    "unknown": [
        "Licensed under the Eclipse Public License, version 2.0.", "Distributed under the Boost Software License, Version 1.0.",
        "This software is provided under the zlib license.", "Licensed under the European Union Public Licence, version 1.2.",
        "You may use this font under the SIL Open Font License, Version 1.1.", "This package is free software under the Artistic License 2.0.",
        "Released under the ISC License.", "Use of this data is governed by the Open Database License.",
        "This file is covered by the terms of our commercial license.", "Licensed under the Common Development and Distribution License.",
    ],
}
#: Names of the conditions that make one licence of a line stricter than another, by words that only that line's notices hold.
CONDITIONS = {
    ("gnu", "gpl", "agpl", "lgpl"): [("affero", "agpl"), ("lesser", "lgpl")],
    ("cc", "creative"): [("noncommercial", "nc"), ("noderivatives", "noderivs", "nd"), ("sharealike", "sa")],
}
NONE, UNKNOWN = "none", "unknown"
CLASSES = [NONE, UNKNOWN, *TEMPLATES]
FEATURES = 1 << 15
#: The most neighbouring lines that are read as one notice.
WRAPPED = 4
#: The part of a template's words that a notice holds.
ALIKE = 0.6
#: Words that any text holds; they tell nothing of a notice while a template has others.
PLAIN = set("a all and any are by can for in is it may not of on or that the this to under use with without work you".split())

#: Words of which a notice of an unknown licence holds one.
LICENCE_WORDS = "agreement copyleft copyright copyrighted eula licence licenced licences license licensed licenses licensing permission permitted rights terms".split()


def word_list(text: Column) -> Column:
    """Lower-case words of letters and digits; versions such as 2.0 stay whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)*"), F.lit(0))


def with_pairs(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.concat_ws(" ", F.get(words, i - 1), F.get(words, i)))
    return F.when(F.size(words) > 1, F.concat(words, pairs)).otherwise(words)


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, and the least probability at which it names a family."""

    classifier: LogisticRegressionModel
    least: float


def foreign_words(template: str) -> list[str]:
    """Words of conditions that ``template`` does not make, though others of its line do."""
    own = set(re.findall(r"[^\W_]+", template.lower()))
    return [w for line, conditions in CONDITIONS.items() if own & set(line) for names in conditions if not own & set(names) for w in names]


def paragraphs(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that hold a word, numbered from 0 in each document."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", r"\R")).alias("paragraph", "line"))
    # Generated columns are computed once; filters on what is derived from the words would otherwise find them anew.
    return lines.select("doc_id", "paragraph", "line", F.explode(F.array(word_list(F.col("line")))).alias("words")).where(F.size("words") > 0)


def telling_words(alike: float) -> list[str]:
    """Words of which every text has two that holds the part ``alike`` of a template's words."""
    out = set()
    for text in (t for texts in TEMPLATES.values() for t in texts):
        words = sorted(set(re.findall(r"[^\W_]+(?:\.\d+)*", text.lower())), key=lambda w: (w in PLAIN, -len(w), w))
        out.update(words[:int((1 - alike) * len(words) + 1e-9) + 2])
    return sorted(out)


def runs_of_lines(docs: DataFrame, alike: float) -> DataFrame:
    """Lines of ``docs`` (row, doc_id, text) that hold a word, and runs of them that may hold a wrapped notice.

    Runs are up to four neighbouring lines, and longer blocks as they stand between lines without a word.  Those without
    the words that any notice has are left out.
    ``at`` counts the document's lines with words before the run, ``length`` is the number of its lines.
    """
    telling = F.array(*map(F.lit, sorted({*telling_words(alike), *LICENCE_WORDS})))
    split = F.transform(F.split("text", r"\R"), lambda line, k: F.struct(k.alias("paragraph"), line.alias("line"), word_list(line).alias("words")))
    lines = docs.select("row", "doc_id", F.explode(F.array(split)).alias("lines"))
    lines = lines.select("row", "doc_id", F.explode(F.array(F.filter("lines", lambda x: F.size(x["words"]) > 0))).alias("lines"))
    told = F.transform("lines", lambda x: F.array_intersect(x["words"], telling))
    lines = lines.where(F.size("lines") > 0).select("row", "doc_id", "lines", F.explode(F.array(told)).alias("told"))

    def run(at: Column, length: Column) -> Column:
        own = F.slice("lines", at + 1, length)
        return F.struct(at.alias("at"), length.alias("length"), F.get("lines", at)["paragraph"].alias("paragraph"),
                        F.array_join(F.transform(own, lambda x: x["line"]), "\n").alias("line"), F.flatten(F.transform(own, lambda x: x["words"])).alias("words"))

    def tells(at: Column, length: Column | int) -> Column:
        return F.size(F.array_distinct(F.flatten(F.slice("told", at + 1, length)))) > 1

    def runs(length: int) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda at: (at + length <= F.size("lines")) & (tells(at, length) if length > 1 else F.size(F.get("told", at)) > 0))
        return F.transform(places, lambda at: run(at, F.lit(length)))

    # A block opens behind each gap in the numbers of the lines.
    opens = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda at: (at == 0) | (F.get("lines", at)["paragraph"] > F.get("lines", at - 1)["paragraph"] + 1))
    lines = lines.select("*", F.explode(F.array(opens)).alias("opens"))
    blocks = F.zip_with("opens", F.concat(F.slice("opens", 2, F.size("opens")), F.array(F.size("lines"))), lambda at, end: F.struct(at.alias("at"), (end - at).alias("length")))
    long = F.filter(blocks, lambda b: (b["length"] > WRAPPED) & tells(b["at"], b["length"]))
    found = F.concat(*map(runs, range(1, WRAPPED + 1)), F.transform(long, lambda b: run(b["at"], b["length"])))
    return lines.select("row", "doc_id", F.explode(found).alias("run")).select("row", "doc_id", "run.*")


def best_matches(found: Column) -> Column:
    """Of matches that overlap the best: lines that are notices by themselves, then the likest runs, then unknown licences."""
    def hidden(x: Column, y: Column) -> Column:
        meet = (x["at"] < y["at"] + y["length"]) & (y["at"] < x["at"] + x["length"])
        return meet & F.when(x["length"] > 1, (y["length"] > 1) | (x["family"] == y["family"])).otherwise((x["family"] == UNKNOWN) & (y["length"] > 1))

    ordered = F.array_sort(found)
    return F.aggregate(ordered, F.slice(ordered, 1, 0), lambda kept, x: F.when(F.exists(kept, lambda y: hidden(x, y)), kept).otherwise(F.concat(kept, F.array(x))))


def whole_notices(spark: SparkSession, told: dict[str, list[str]]) -> DataFrame:
    """Label and words of the notices that ``told`` has for each family."""
    rows = [F.struct(F.lit(float(CLASSES.index(family))).alias("label"), F.lit(text).alias("text")) for family, texts in told.items() for text in texts]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.label", word_list(F.col("r.text")).alias("words"))


def notices(spark: SparkSession) -> DataFrame:
    """Label and words of every template and of its longer parts."""
    whole = whole_notices(spark, {**TEMPLATES, UNKNOWN: OTHERS})
    n = F.size("words")
    spans = whole.select("label", "words", F.explode(F.sequence(F.greatest(F.lit(1), F.ceil(n * 0.7).cast("int")), n)).alias("length"))
    starts = spans.select("*", F.explode(F.sequence(F.lit(1), n - F.col("length") + 1)).alias("start"))
    return starts.select("label", F.slice("words", F.col("start"), F.col("length")).alias("words"))


def hashed(rows: DataFrame) -> DataFrame:
    """Adds the sparse ``features`` of ``words``."""
    counted = rows.withColumn("terms", with_pairs(F.col("words")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features").transform(counted).drop("terms")


def classified(rows: DataFrame, classifier: LogisticRegressionModel) -> DataFrame:
    """Adds the likeliest class of ``words`` as ``best``, with its ``probability``."""
    scored = classifier.transform(hashed(rows))
    place = F.col("prediction").cast("int")
    return scored.select(*rows.columns, F.get(F.array(*map(F.lit, CLASSES)), place).alias("best"), F.get(vector_to_array("probability"), place).alias("probability"))


def fitted_least(spark: SparkSession, classifier: LogisticRegressionModel) -> float:
    """The probability from which on a named family is wrong least often, less the notices of that family that it turns away."""
    known = ~F.col("best").isin(NONE, UNKNOWN)
    found = classified(whole_notices(spark, KEPT_APART), classifier).where(known).withColumn("right", F.get(F.array(*map(F.lit, CLASSES)), F.col("label").cast("int")) == F.col("best"))
    rows = sorted((r.probability, r.right) for r in found.select("probability", "right").collect())
    errors = {cut: sum(right if p < cut else not right for p, right in rows) for cut in [0.5, *(p + 1e-6 for p, _ in rows if p > 0.5)]}
    return min(errors, key=lambda cut: (errors[cut], cut))


def train(spark: SparkSession, docs: DataFrame, plain_documents: int = 500) -> LicenceModel:
    """Fits the classifier on the notices and on the lines of about ``plain_documents`` documents, chosen by a hash.

    Lines that speak of licences or rights do not serve as plain text.
    """
    share = plain_documents / max(1, docs.count())
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    plain = (paragraphs(some).where(~F.lower("line").rlike("licen[cs]|copyright|rights|permi|public domain|spdx"))
             .select(F.lit(0.0).alias("label"), "words").orderBy(F.xxhash64("words")).limit(20 * plain_documents))
    rows = stored(notices(spark).union(plain), "licence_notices")
    weighted = hashed(rows.join(F.broadcast(rows.groupBy("label").agg((1000 / F.count("*")).alias("weight"))), "label"))
    classifier = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, weightCol="weight", standardization=False).fit(weighted.coalesce(1))
    return LicenceModel(classifier, fitted_least(spark, classifier))


def likeness(words: Column, family: Column) -> Column:
    """The largest part of a template's words that a paragraph holds, over the templates of ``family`` that make all its conditions."""
    def one(text: str) -> Column:
        own, foreign = F.array_distinct(word_list(F.lit(text))), foreign_words(text)
        part = F.size(F.array_intersect(words, own)) / F.size(own)
        return F.when(~F.arrays_overlap(words, F.array(*map(F.lit, foreign))), part).otherwise(0.0) if foreign else part

    def best(texts: list[str]) -> Column:
        return F.greatest(*map(one, texts), F.lit(0.0))

    out = F.lit(0.0)
    for name, texts in TEMPLATES.items():
        out = F.when(family == name, best(texts)).otherwise(out)
    return out


def find_licences(docs: DataFrame, model: LicenceModel, alike: float = ALIKE) -> DataFrame:
    """The licence notices in ``docs`` (doc_id, text): doc_id, paragraph, family, probability, likeness and the line.

    ``family`` is ``unknown`` where the best family's probability is under the model's least one or no template of it
    shares the part ``alike`` of its words.  A notice may be wrapped over several lines; ``paragraph`` is then the first
    line of its run and ``line`` holds all of them.  Documents without a notice, null and empty texts give no row; repeated rows give each
    their own.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    best = classified(runs_of_lines(rows, alike), model.classifier).where(F.col("best") != NONE)
    compared = best.withColumn("likeness", likeness(F.col("words"), F.col("best")))
    sure = (F.col("probability") >= model.least) & (F.col("likeness") >= alike)
    named = compared.withColumn("family", F.when(sure, F.col("best")).otherwise(UNKNOWN)).where((F.col("length") == 1) | (F.col("family") != UNKNOWN))
    rank = F.when(F.col("family") == UNKNOWN, 2).when(F.col("length") > 1, 1).otherwise(0)
    match = F.struct(rank.alias("rank"), (-F.col("likeness")).alias("unlike"), "length", "at", "paragraph", "family", "probability", "likeness", "line")
    matches = named.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.collect_list(match).alias("found"))
    return (matches.select("doc_id", F.explode(best_matches(F.col("found"))).alias("m"))
            .select("doc_id", "m.paragraph", "m.family", "m.probability", "m.likeness", "m.line"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licences(docs, train(spark, docs))
