"""Toxicity classifier: subword bags averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams, a text is the mean of its words, and a
linear softmax over the text's vector gives the class.  Vectors and softmax are learned together, so a
misspelling never seen before still shares most n-gram vectors with the word it hides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import mixed
from wardflow.llm.training import held_out, training_labels

BUCKETS, WIDTHS, DIMENSIONS = 1 << 18, (4, 5), 4


def ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of each word, its borders included, and how many each word has."""
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    blank = data == 32
    word = np.cumsum(blank) - 1
    spaces = np.concatenate([[0], np.cumsum(blank)])
    found, owner = [], []
    value = np.zeros(len(data), np.uint64)
    for width in range(1, max(WIDTHS) + 1):
        n = len(data) - width + 1
        if n <= 0:
            break
        value = value[:n] * np.uint64(257) + data[width - 1:] + np.uint64(1)
        if width in WIDTHS:
            inner = spaces[width - 1:width - 1 + n] - spaces[1:n + 1]  # blanks between first and last byte
            whole = np.flatnonzero(inner == 0)
            found.append(mixed(value[whole] * np.uint64(8) + np.uint64(width)) % np.uint64(BUCKETS))
            owner.append(word[whole])
    found, owner = np.concatenate(found or [np.empty(0)]), np.concatenate(owner or [np.empty(0)])
    inside = owner < len(words)
    found, owner = found[inside].astype(np.int64), owner[inside].astype(np.int64)
    order = np.argsort(owner, kind="stable")
    return found[order], np.bincount(owner, minlength=len(words))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


def segment_sum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; an empty run sums to zero."""
    out = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    full = sizes > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[full])
    return out


def fit(texts: list[str | None], labels: np.ndarray, steps: int = 10, rate: float = 0.05,
        most_doubt: float = 10.0) -> tuple[np.ndarray, float]:
    """Learn n-gram vectors and softmax together; return each n-gram's pull towards class 1, and the bias.

    After training, only the difference of the two class scores matters, and it is linear in the n-gram
    vectors: one number per n-gram.
    """
    numbers: dict[bytes, int] = {}
    words, sizes, times = [], [], []
    for text in texts:
        own, count = np.unique(np.array([numbers.setdefault(w, len(numbers)) for w in split_words(text)], np.int64),
                               return_counts=True)
        words.append(own)
        times.append(count / max(1, count.sum()))
        sizes.append(len(own))
    words, times, sizes = np.concatenate(words), np.concatenate(times).astype(np.float32), np.array(sizes)
    grams, per_word = ngrams(list(numbers))
    back = np.argsort(words, kind="stable")
    word_uses = np.bincount(words, minlength=len(numbers))
    gram_order = np.argsort(grams, kind="stable")
    gram_uses = np.bincount(grams, minlength=BUCKETS)
    owner = np.repeat(np.arange(len(numbers)), per_word)[gram_order]
    doc = np.repeat(np.arange(len(sizes)), sizes)[back]
    truth = np.eye(2, dtype=np.float32)[labels]
    part, weight = times[:, None], (1 / np.maximum(per_word, 1)).astype(np.float32)[:, None]

    # Start from the n-grams that clearly more texts of one class than of the other hold.  With few texts
    # of a class, fewer of them have to hold an n-gram.
    per_class = np.bincount(labels, minlength=2)
    doubt = min(most_doubt, per_class.min() / 10)
    held = segment_sum(segment_sum(truth[doc], word_uses)[owner], gram_uses) / per_class + doubt / per_class.min()
    ratio = np.log(held[:, 1] / held[:, 0])
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - 1, 0)
    word_ratio = segment_sum(ratio[grams, None], per_word) * weight
    text_ratio = segment_sum(word_ratio[words] * part, sizes)[:, 0]
    clean, toxic = np.quantile(text_ratio[labels == 0], 0.99), np.quantile(text_ratio[labels == 1], 0.05)
    size = (8 / max(1e-4, float(toxic - clean))) ** 0.5  # so that the two classes start about 8 apart
    draw = np.random.default_rng(0)
    vectors = draw.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = draw.normal(0, 0.01, (DIMENSIONS, 2)).astype(np.float32)
    vectors[:, 0], softmax[0] = ratio * size, (-size / 2, size / 2)
    middle = size * size * float(toxic + clean) / 2
    share = (1 / np.maximum(np.bincount(labels, minlength=2), 1))[labels].astype(np.float32)[:, None]
    state = [vectors, softmax, np.array([middle / 2, -middle / 2], np.float32)]
    mean, square = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, steps + 1):
        vectors, softmax, bias = state
        word_vectors = segment_sum(vectors[grams], per_word) * weight
        text_vectors = segment_sum(word_vectors[words] * part, sizes)
        scores = text_vectors @ softmax + bias
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        off = (chance - truth) * share / 2
        to_text = off @ softmax.T
        to_word = segment_sum(to_text[doc] * part[back], word_uses) * weight
        slopes = [segment_sum(to_word[owner], gram_uses) + 1e-7 * vectors, text_vectors.T @ off, off.sum(0)]
        for i, slope in enumerate(slopes):  # Adam
            mean[i] += 0.1 * (slope - mean[i])
            square[i] += 0.01 * (slope * slope - square[i])
            state[i] = state[i] - rate / step ** 0.5 * (mean[i] / (1 - 0.9 ** step)) / (
                np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-9)
    vectors, softmax, bias = state
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


class WordPulls:
    """Each word's pull towards class 1, worked out for a batch of new words at a time.

    Remembers about the first ``max_words`` words, which are mostly the frequent ones.
    """

    def __init__(self, pulls: np.ndarray, bias: float, max_words: int = 200_000) -> None:
        self.pulls, self.bias, self.max_words = pulls, bias, max_words
        self.known: dict[bytes, float] = {}

    def scores(self, texts: list[str | None]) -> list[float]:
        split = [split_words(t) for t in texts]
        found = [list(map(self.known.get, words)) for words in split]
        partly = [i for i, values in enumerate(found) if None in values]
        new = list({w for i in partly for w, v in zip(split[i], found[i]) if v is None})
        fresh: dict[bytes, float] = {}
        if new:
            grams, per_word = ngrams(new)
            sums = segment_sum(self.pulls[grams].astype(np.float64), per_word) / np.maximum(per_word, 1)
            fresh = dict(zip(new, sums.tolist()))
            if len(self.known) < self.max_words:
                self.known.update(fresh)
        for i in partly:
            found[i] = [fresh[w] if v is None else v for w, v in zip(split[i], found[i])]
        logits = np.array([sum(v) / max(1, len(v)) for v in found]) + self.bias
        return (1 / (1 + np.exp(-np.clip(logits, -50, 50)))).tolist()


def _scored(docs: DataFrame, labels: DataFrame, per_class: int, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and ``_toxicity``, by a model learned from the labels."""
    sample = docs.select("doc_id", "text").join(F.broadcast(training_labels(labels, "toxic", per_class)), "doc_id").collect()
    known = np.array([r.label for r in sample], int)
    pulls, bias = np.zeros(BUCKETS, np.float32), -50.0
    if 0 < known.sum() < len(known):
        pulls, bias = fit([r.text for r in sample], known)
    model = docs.sparkSession.sparkContext.broadcast((pulls, bias))
    cache: list[WordPulls] = []

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not cache:
            cache.append(WordPulls(*model.value))
        for batch in batches:
            texts, scores = batch["text"].tolist(), []
            for at in range(0, len(texts), 200):
                scores += cache[0].scores(texts[at:at + 200])
            yield batch[columns].assign(_toxicity=scores)

    read = docs.select(*dict.fromkeys([*columns, "text"]))
    return read.mapInPandas(step, docs.select(*columns).schema.add("_toxicity", "double"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, per_class: int = 1_500) -> DataFrame:
    """Score every whole text between 0 and 1; ``threshold`` and more means toxic.

    Learns from at most ``per_class`` labelled documents of each class, none of them held out.  Without
    two classes every document scores 0.  Null and empty texts have no words and get the score of the
    bias alone.  Each row of ``docs`` gives one row.
    """
    return _scored(docs, labels, per_class, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, per_class: int = 1_500) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score under ``threshold``."""
    return _scored(docs, labels, per_class, docs.columns).where(F.col("_toxicity") < threshold).drop("_toxicity")
