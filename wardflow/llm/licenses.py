"""Licence scan: a trained classifier names the licence family of each paragraph.

A paragraph is a line, or a sentence that is wrapped over several lines, without the comment marks before them.

The classifier is a softmax regression over word n-grams, with one more class for paragraphs that are no
licence notice.  It is trained on the notices below, cut and filled with other words in many ways, against
sentences that only talk of licences.  Its weights are sparse: only n-grams with one of a few licence
stems count, so a paragraph without a stem is unknown by construction and need not be scored.  The
probability a prediction needs is calibrated on examples kept out of training, and a prediction stands
only if the paragraph also holds enough of one of the family's notices.

Scoring is DataFrame work throughout.  The weights and the notices are small constants of this module, so
joining them by broadcast is safe at any input size.
"""

from __future__ import annotations

import re
from functools import cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Notices by licence family, as the licences' publishers word them for use in files.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only"],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Released under the BSD license.", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.", "CC BY 4.0", "Creative Commons Attribution 4.0 International", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["Released into the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "public-domain": ["Released into the public domain.", "This work is in the public domain.",
                      "This is free and unencumbered software released into the public domain."],
    "reserved": ["All rights reserved.", "Copyright 2024 the authors. All rights reserved."],
}

#: Lengths of word n-grams: five words tell "licensed under CC BY-NC" from "licensed under CC BY".
RUNS = (1, 2, 3, 4, 5)

#: Every notice has one of these, and few ordinary sentences do.
STEMS = ["licen", "spdx", "copyright", "rights", "redistribut", "permission", "cc0", "commons", "cc by", "public domain"]

#: The stems as raw text can hold them, before it is split into words.
RAW_STEMS = [*STEMS[:-2], "cc by", "cc-by", "cc) by", "cc\nby", "domain"]

#: Sentences that speak of licences or rights without granting any.
OTHERS = ["You need a license to drive a car in this country.", "The driving licence expired in May.",
          "She asked for permission to leave the room.", "Human rights are universal rights.", "The commons lie behind the village.",
          "He studied at MIT before he moved to Boston.", "The Apache lived in the south of the country.",
          "This domain name is free.", "Copyright law is taught in the second year.", "The wildebeest is also called gnu.",
          "Please send a copy to me, cc the editor.", "Our licensing team answers questions about prices.",
          "The rights to the film were sold.", "Under the law the version was published in the year.",
          "The House of Commons voted on the budget.", "Creative people met on the commons.",
          "The public domain of the king was sold to farmers.", "Scholars argue about what the public domain means.",
          "The software license fee is due in March.", "A licensed plumber has to check the pipes."]

#: Marks of comments and quotes at the start of a line, or alone on it.
COMMENT = r"^\s*(?:(?://+|/?\*+/?|#+|--+|;+|%+|>+|<!--+|\(\*)\s*)*|\s+$"

FILLER = "the of and to a in is that for it as was with be by on not he his but at are this have from or had an they which one you were all her she there would their we him been has when who will no more if out so".split()


def tokens(text: str) -> list[str]:
    return [w for w in re.split(r"[^a-z0-9]+", text.lower()) if w]


def ngrams(text: str) -> set[str]:
    """Runs of one to five words that hold one of the licence stems."""
    words = tokens(text)
    runs = (words[i:i + n] for n in RUNS for i in range(len(words) - n + 1))
    return {run for run in map(" ".join, runs) if any(stem in run for stem in STEMS)}


def _examples(seed: int) -> tuple[list[set[str]], np.ndarray]:
    """Notices and other sentences, with words lost at the ends or inside and others put around them."""
    draw, out, classes = np.random.default_rng(seed), [], []
    sources = [(i, text) for i, texts in enumerate(NOTICES.values()) for text in texts] + [(len(NOTICES), t) for t in OTHERS]
    for number, text in sources:
        words = tokens(text)
        for round_ in range(12):
            kept = [w for w in words if draw.random() > 0.08] if round_ else words
            around = [list(draw.choice(FILLER, draw.integers(0, 12))) for _ in range(2)] if round_ else [[], []]
            out.append(ngrams(" ".join([*around[0], *kept, *around[1]])))
            classes.append(number)
    return out, np.array(classes)


@cache
def model(steps: int = 400, rate: float = 2.0, penalty: float = 2e-4) -> tuple[dict[str, list[float]], list[float], float]:
    """Weights per n-gram, bias per class and the probability that a prediction needs."""
    train, classes = _examples(0)
    names = sorted(set().union(*(ngrams(t) for texts in NOTICES.values() for t in texts), *(ngrams(t) for t in OTHERS)))
    place = {n: i for i, n in enumerate(names)}

    def matrix(examples: list[set[str]]) -> np.ndarray:
        x = np.zeros((len(examples), len(names) + 1))
        x[:, -1] = 1
        for row, example in enumerate(examples):
            x[row, [place[n] for n in example if n in place]] = 1
        return x

    x, truth = matrix(train), np.eye(len(NOTICES) + 1)[classes]
    weights = np.zeros((x.shape[1], truth.shape[1]))
    weights[-1, -1] = 3.0  # nothing known: no licence

    def chances(x: np.ndarray) -> np.ndarray:
        scores = np.exp(x @ weights - (x @ weights).max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    for _ in range(steps):
        slope = x.T @ (chances(x) - truth) / len(x)
        slope[-1] = 0
        weights -= rate * (slope + penalty * weights * (np.arange(len(weights)) < len(names))[:, None])
    held, held_classes = _examples(1)
    best = chances(matrix(held))[held_classes == len(NOTICES)][:, :-1].max(1)
    return {n: weights[i].round(4).tolist() for n, i in place.items()}, weights[-1].tolist(), float(np.clip(best.max(), 0.5, 0.9))


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def word_runs(words: Column) -> Column:
    """All word n-grams of a word array."""
    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))

    return F.array_distinct(F.concat(*map(runs, RUNS)))


def wrapped_sentences(lines: Column) -> Column:
    """Sentences of an array of lines, each line's number between \\x01 and \\x02 before it; empty lines end a sentence."""
    def marked(line: Column, number: Column) -> Column:
        bare = F.regexp_replace(F.translate(line, "\x01\x02\x03", ""), COMMENT, "")
        return F.when(bare == "", "\x03").otherwise(F.concat(F.lit("\x01"), number.cast("string"), F.lit("\x02"), bare))

    return F.split(F.array_join(F.transform(lines, marked), " "), "\x03|(?<=[.!?]) +(?=(?:\x01\\d+\x02)?\\p{Lu})")


def scan_licenses(docs: DataFrame, least_overlap: float = 0.6) -> DataFrame:
    """One row per paragraph that is a licence notice, in every document.

    A sentence over several lines counts where none of its lines is a notice of the same family by itself.
    Returns ``doc_id``, ``paragraph`` (number of its first line, from 0), ``family``, its ``probability``, the share of the
    closest notice that the paragraph holds (``overlap``), and the paragraph itself.  Null and empty texts
    have no paragraphs; rows repeated with the same id and text give their notices once.
    """
    weights, bias, needed = model()
    families, spark = list(NOTICES), docs.sparkSession

    def any_stem(text: Column) -> Column:  # by way of an array, so that the text is lower-cased once
        return F.exists(F.array(F.lower(text)), lambda t: reduce(Column.__or__, (t.contains(stem) for stem in RAW_STEMS)))

    split = docs.select("doc_id", "text").where(any_stem(F.col("text"))).select(
        "doc_id", F.xxhash64("text").alias("text"), F.split("text", "\n").alias("lines"))
    single = split.select("doc_id", "text", F.posexplode("lines").alias("paragraph", "line")).withColumn("last", F.col("paragraph"))
    marks = F.regexp_extract_all("line", F.lit("\x01(\\d+)\x02"), 1)
    wrapped = split.select("doc_id", "text", F.explode(wrapped_sentences(F.col("lines"))).alias("line")).where(
        F.col("line").rlike("[^\x01\x02 ] *\x01")).select(
        "doc_id", "text", (marks[0].cast("int") - F.when(F.ltrim("line").startswith("\x01"), 0).otherwise(1)).alias("paragraph"),
        F.trim(F.regexp_replace("line", "\x01\\d+\x02", "")).alias("line"), F.element_at(marks, -1).cast("int").alias("last"))
    lines = single.unionByName(wrapped).where(any_stem(F.col("line"))).distinct().withColumn("words", words_of(F.col("line")))
    grams = lines.select("*", F.explode(word_runs(F.col("words"))).alias("ngram"))

    table = spark.createDataFrame([(n, *w) for n, w in weights.items()], ["ngram", *(f"w{i}" for i in range(len(bias)))])
    key = ["doc_id", "text", "paragraph", "last", "line", "words"]
    scored = grams.join(F.broadcast(table), "ngram").groupBy(*key).agg(
        *(F.exp(F.sum(f"w{i}") + b).alias(f"e{i}") for i, b in enumerate(bias)))
    total = sum((F.col(f"e{i}") for i in range(1, len(bias))), F.col("e0"))
    best = F.greatest(*(F.struct((F.col(f"e{i}") / total).alias("probability"), F.lit(f).alias("family")) for i, f in enumerate(families)))
    named = scored.select(*key, best.alias("best")).select(*key, "best.family", "best.probability").where(F.col("probability") > needed)

    notices = [(f, i, n, len(grams_of)) for f, texts in NOTICES.items() for i, t in enumerate(texts)
               for grams_of in [ngrams(t)] for n in sorted(grams_of)]
    notices = spark.createDataFrame(notices, ["family", "notice", "ngram", "size"])
    held = named.select("*", F.explode(word_runs(F.col("words"))).alias("ngram")).join(
        F.broadcast(notices), ["family", "ngram"]).groupBy(*key, "family", "probability", "notice").agg(
        (F.count("*") / F.max("size")).alias("overlap"))
    found = held.groupBy(*key, "family", "probability").agg(F.max("overlap").alias("overlap")).where(F.col("overlap") >= least_overlap)
    alone = F.collect_set(F.when(F.col("paragraph") == F.col("last"), F.col("paragraph"))).over(
        Window.partitionBy("doc_id", "text", "family"))
    repeated = (F.col("paragraph") < F.col("last")) & F.exists("alone", lambda n: n.between(F.col("paragraph"), F.col("last")))
    return found.withColumn("alone", alone).where(~repeated).select(
        "doc_id", "paragraph", "family", "probability", "overlap", F.col("line").alias("notice")).distinct()
