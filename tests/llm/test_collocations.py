"""Phrase mining against counting every phrase one by one."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wardflow.llm import collocations


def counted_one_by_one(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for i in range(len(found)):
                for n in range(1, min(5, len(found) - i) + 1):
                    counts[lang][tuple(found[i:i + n])] += 1
    out = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a == count[p[i:j]]}
        scored = []
        for p in phrases.keys() - inside:
            score, k = min((1000 * count[p] * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("group_words, common_words", [(2_000_000, 4_000_000), (500, 300)])
def test_phrases_equal_a_plain_count(spark, tiny, group_words, common_words):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("lang", "text")
    odd = [(None, "one two three. one two, ONE two\tthree" * 20), ("xx", None), ("xx", ""), ("xx", ". ; !"), ("xx", "a a a a a a a a " * 9),
           ("xx", "été\u00a0x É " * 12), ("en", "same words here again and again\n" * 15)]
    docs = docs.union(spark.createDataFrame(odd * 2, docs.schema)).withColumn("words", F.lit(1)).withColumn("count", F.lit(2))
    got = collocations.collocations(docs, 10, 50, group_words, common_words)
    assert sorted(map(tuple, got.collect())) == counted_one_by_one([r[:2] for r in docs.collect()], 10, 50)


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
