"""Classifiers by accuracy on held-out rows, rules, licences, shards and page text.  All texts are made up."""

import random
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import extraction, licenses, measures, perplexity, ranking, sharding, toxicity


def held(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of invented words; toxic ones hold spellings of an invented slur, poor ones are full of marks."""
    draw, docs, labels = random.Random(5), [], []
    vocabulary = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    for doc_id in range(600):
        words = [draw.choice(vocabulary) for _ in range(draw.randint(60, 200))]
        toxic, good = int(doc_id % 4 == 0), int(doc_id % 5 != 0)
        if toxic:
            for _ in range(4):
                words.insert(draw.randrange(len(words)), "grobzak" + "".join(draw.choice("bdgk") for _ in range(2)))
        docs.append((doc_id, " ".join(words if good else [w + "##%" for w in words]), "xx"))
        labels.append((doc_id, good, toxic))
    docs += [(1000, None, None), (1001, "", "xx"), (None, "text", "xx")]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), {i: (g, t) for i, g, t in labels})


@pytest.mark.parametrize("job, label", [(ranking.quality_scores, 0), (toxicity.toxicity_scores, 1)])
def test_held_out_accuracy(labelled, job, label):
    docs, labels, truth = labelled
    rows = job(docs, labels).collect()
    assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows)
    tested = [(r.predicted, truth[r.doc_id][label]) for r in rows if r.held_out and r.doc_id in truth]
    assert all(r.held_out == held(r.doc_id) for r in rows if r.doc_id is not None)
    assert np.mean([a == b for a, b in tested]) > 0.95
    assert job(docs, labels.limit(0)).count() == 603


def test_few_toxic_texts_teach_several_words():
    """Invented texts and slurs; each slur is in a third of only 30 toxic texts."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    slurs = ["grobzak", "fybwuck", "jexqiv"]

    def text(i, toxic):
        words = [draw.choice(vocabulary) for _ in range(100)]
        return " ".join(words + [slurs[i % 3]] * 3 if toxic else words)

    truth = np.array([1] * 30 + [0] * 300)
    pulls = toxicity.WordPulls(*toxicity.fit([text(i, t) for i, t in enumerate(truth)], truth))
    assert np.mean((np.array(pulls.scores([text(i, t) for i, t in enumerate(truth)])) >= 0.7) == truth) > 0.98


def test_filters_keep_columns(labelled):
    docs, labels, truth = labelled
    docs = docs.withColumn("score", F.lit("own"))
    left = toxicity.without_toxic(docs, labels)
    assert left.columns == docs.columns and 400 < left.count() < 480
    kept = perplexity.passing_rules(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({1000, 1001})


@pytest.mark.parametrize("changed", [False, True])
def test_many_copies_leave_other_texts_in(spark, changed):
    """Invented texts; nine of ten rows are one text, or that text with one word changed."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    texts = [[draw.choice(vocabulary) for _ in range(200)] for _ in range(60)]
    for i in range(540):
        copy = list(texts[0])
        if changed:
            copy[draw.randrange(200)] = f"{draw.choice(vocabulary)}{draw.choice(vocabulary)}"
        texts.append(copy)
    texts.append([w[::-1].upper() + "#%" for w in texts[1]])
    docs = spark.createDataFrame([(i, " ".join(t), "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in perplexity.passing_rules(docs).collect()}
    assert kept == set(range(600))


def test_every_character_has_its_own_spelling():
    points = [p for p in range(0x3000) if not 0xD800 <= p < 0xE000] + [0x4E00, 0x4E10, 0xAC00, 0x1F600, 0x1F610, 0x10FFFF]
    spelled = [tuple((perplexity.ngram_hashes(chr(p)) % perplexity.CLASSES).tolist()) for p in points]
    known = set(spelled)
    assert len(known) == len(points)
    assert not any(s[:i] in known for s in spelled for i in range(1, len(s)))  # so texts can't be confused either


def test_other_letters_of_a_script_stand_out(spark):
    """Invented words of eight Cyrillic letters; in one text each letter is replaced by the one 16 places on."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choice("абвгдежз") for _ in range(draw.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(200)) for _ in range(100)]
    texts.append("".join(c if c == " " else chr(ord(c) + 16) for c in texts[0]))
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in perplexity.passing_rules(docs).collect()} == set(range(100))


def test_quality_threshold_counts_every_label(spark):
    """Invented texts in which good and bad ones overlap; as many fall below the threshold as are bad."""
    draw, docs, labels = random.Random(6), [], []
    for doc_id in range(20_000):
        good = int(draw.random() < 0.5)
        docs.append((doc_id, " ".join("ab1#C!"[:draw.randint(1, 5 + good)] * draw.randint(1, 9) for _ in range(draw.randint(20, 40)))))
        labels.append((doc_id, good))
    rows = ranking.quality_scores(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(labels, "doc_id long, quality int")).where("not held_out").collect()
    assert sum(r.predicted == 0 for r in rows) == sum(labels[r.doc_id][1] == 0 for r in rows)


def test_base_counts():
    assert measures.base_counts(None) == (0, 0, 0, 0, 0)
    assert measures.base_counts("a b c\nx #\n\na b c\n") == (8, 8, 1, 1, 6)
    assert measures.base_counts("a a a a") == (4, 4, 0, 0, 4)


def test_model_probabilities_sum_to_one():
    hashes = np.unique(np.concatenate([perplexity.ngram_hashes(t) for t in ("some text here", "some other text")]))
    model = perplexity.kneser_ney(hashes, np.arange(len(hashes)) % 5 + 1)
    assert np.allclose(np.exp(model.astype(float)).reshape(-1, perplexity.CLASSES).sum(1), 1, atol=1e-4)
    assert not len(perplexity.ngram_hashes(None))


def test_model_holds_one_number_per_ngram():
    hashes = np.arange(0, perplexity.SIZE, 40)
    tracemalloc.start()
    model = perplexity.kneser_ney(hashes, hashes % 7 + 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * model.nbytes


def test_licence_notices(spark):
    rows = spark.createDataFrame([(1, "Intro.\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, ""),
                                  (5, "You need a license to drive."), (6, "the foo is licensed under the apache license, version 2.0 by us")],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.paragraph, r.family) for r in licenses.scan_licenses(rows).collect()}
    assert got == {(1, 1, "mit"), (2, 0, "cc-by-nc"), (6, 0, "apache")}


def test_wrapped_licence_notices(spark):
    gpl = ("    This program is free software: you can redistribute it and/or modify\n    it under the terms of the GNU General Public License as published by\n"
           "    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version.")
    mozilla = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
               " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */")
    rows = [(1, "Title\n\n" + gpl), (2, mozilla), (3, "Some text\nReleased under the MIT License.\nMore text"), (4, "You need a\nlicense to drive.")]
    got = sorted((r.doc_id, r.paragraph, r.family) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, 2, "gpl"), (2, 0, "mozilla"), (3, 1, "mit")]


def test_licence_notices_without_the_word(spark):
    rows = [(1, "Text by Jane Doe, CC BY-SA 4.0"), (2, "Creative Commons Attribution 4.0 International"), (3, "Released into the public domain"),
            (4, "The House of Commons met."), (5, "The domain of the king is public.")]
    got = sorted((r.doc_id, r.family) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, "cc-by-sa"), (2, "cc-by"), (3, "public-domain")]


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 3), (3, 2), (4, 1)):
        cells = sorted(product(range(2 ** bits), repeat=dimensions), key=lambda p: sharding.hilbert_number(p, bits))
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(cells, cells[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(101).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").alias("source"), F.lit("x").alias("slot"))
    rows = rows.unionByName(rows.limit(1))
    got = sharding.hilbert_shards(rows, [sharding.text_position("source"), F.col("doc_id")], 8).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {12, 13}
    assert sharding.hilbert_shards(rows.limit(0), [F.col("doc_id")], 8).count() == 0


def test_page_text(spark):
    article = "<h1>A &amp; B</h1><p>First  long\n paragraph of the page<br>with a break.<script>var a='</p>';</script><p>Second."
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>Cookies</div>"
            "<div class='post-{}'>{}</div><div id=comments><p>A reader's remark that is longer than the article itself, by far, "
            "and then some more words</p></div><footer>f</footer></body></html>")
    rows = [(i, f"http://h.example/{i}", page.format(i, article)) for i in range(5)] + [(9, None, None), (10, "odd", "<p>unclosed <b")]
    got = {r.page_id: r for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0].text == "A & B\n\nFirst long paragraph of the page with a break.\n\nSecond."
    assert got[9].text == "" and got[9].n_chars == 0 and len(got) == 7


def test_page_text_beside_the_longest_part(spark):
    page = ("<body><div class=nav><a href=x>Home</a></div><div class=post><h1>Title</h1><div class=lead>The lead.</div><div class=wrap>"
            "<div class=body><p>{}</p></div></div></div><div class=links><a href=y>Another page</a></div><div class=footer>f</div></body>")
    body = "A long text. " * 30
    rows = [(i, f"http://h.example/{i}", page.format(body)) for i in range(3)]
    got = extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Title\n\nThe lead.\n\n{body.strip()}"}
