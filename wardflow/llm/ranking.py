"""Quality classifier by pairwise ranking.

A Bradley-Terry model gives each document a score so that the better of two documents has the higher
score with probability ``sigmoid(difference)``.  It is learned from pairs of a good and a bad document
by logistic loss on the difference of their features.  Every labelled document that isn't held out takes part:
Spark deals them into groups, and each is paired with all documents of the other class in its group.
Scores become decisions by one quantile: as many training documents fall below the threshold as the labels call bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import frames, stored
from wardflow.llm.measures import CAPITALS, DIGITS, STOPS, SYMBOLS, count_of, repeated_lines, repeated_words
from wardflow.llm.training import held_out, known_labels

FEATURES = ["log_words", "word_length", "symbols", "capitals", "digits", "stops", "exclaimed", "distinct",
            "repeated", "same_lines", "line_length", "symbol_words"]


def features(text: str | None) -> list[float]:
    """Shares and logarithms that describe a whole text; all zero without words."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size, lines = len(words), sum(map(len, words)), data.count(b"\n") + 1
    symbols = count_of(data, SYMBOLS)
    return [np.log1p(n), size / n, symbols / size, count_of(data, CAPITALS) / size, count_of(data, DIGITS) / size,
            count_of(data, STOPS) / n, data.count(b"!") / n, len(set(words)) / n, repeated_words(words) / n,
            repeated_lines(data) / lines, np.log1p(n / lines), min(1.0, symbols / n)]


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the feature array of every document."""
    def step(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": batch["doc_id"], "features": [features(t) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(lambda batches: frames(batches, step),
                                                     "doc_id long, features array<double>")


#: Documents in a group, about, and how many of them are of the rarer class at least, where there are as many.
GROUP, LEAST = 1_000, 50


def paired_groups(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Training documents dealt into groups by hash, each group as two packed matrices of features, ``good`` and ``bad``.

    ``counts`` has the documents of each class.  Those of a rare class go into several groups, so that none lacks them.
    """
    groups, rare = 1 + sum(counts.values()) // GROUP, min(counts, key=counts.get)
    copies = min(groups, -(-groups * LEAST // counts[rare]))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.array(group.loc[group["label"] == i, "features"].tolist(), np.float64).tobytes() for i in (1, 0)]
        return pd.DataFrame([parts], columns=["good", "bad"])

    last = F.when(F.col("label") == rare, copies - 1).otherwise(0)
    dealt = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), last)))
    group = F.pmod(F.xxhash64("doc_id") % groups + F.col("copy"), F.lit(groups))
    return dealt.select("features", "label", group.alias("group")).groupBy("group").applyInPandas(pack, "good binary, bad binary")


def bradley_terry(groups: DataFrame, scale: np.ndarray, steps: int = 30, penalty: float = 1e-3) -> np.ndarray:
    """Weights under which good documents outrank bad ones, by Newton steps on the pairs' logistic loss.

    ``groups`` comes from :func:`paired_groups`; features count in units of ``scale``.
    """
    size, weights = len(scale), np.zeros(len(scale))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, slope, curve = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            for packed in zip(batch["good"], batch["bad"]):
                good, bad = (np.frombuffer(p).reshape(-1, size) / scale for p in packed)
                lost = 1 / (1 + np.exp(np.clip((good @ weights)[:, None] - bad @ weights, -30, 30)))
                unsure = lost * (1 - lost)
                both = good.T @ unsure @ bad
                pairs += lost.size
                slope += lost.sum(1) @ good - lost.sum(0) @ bad
                curve += (good.T * unsure.sum(1)) @ good + (bad.T * unsure.sum(0)) @ bad - both - both.T
        yield pd.DataFrame({"sums": [[pairs, *slope, *curve.ravel()]]})

    for _ in range(steps):
        total = np.sum([r.sums for r in groups.mapInPandas(sums, "sums array<double>").collect()], axis=0)
        slope, curve = total[1:size + 1] / total[0], total[size + 1:].reshape(size, size) / total[0]
        change = np.linalg.solve(curve + penalty * np.eye(size), slope - penalty * weights)
        weights = weights + change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def cut_after(scores: DataFrame, rank: int, rows: int) -> float:
    """Middle between the ``rank``-th smallest ``score`` of ``rows`` and the next one.

    Approximate quantiles enclose the two; only the few scores between them are fetched.
    """
    margin = 2e-4 + 2 / rows
    ends = [max(0.0, rank / rows - margin), min(1.0, rank / rows + margin)]
    low, high = scores.agg(F.percentile_approx("score", ends, 10_000)).first()[0]
    before = scores.where(F.col("score") < low).count()
    near = scores.where(F.col("score").between(low, high)).groupBy("score").count().orderBy("score").collect()
    upto = before + np.cumsum([r["count"] for r in near])
    return float(np.mean([near[int(np.searchsorted(upto, r))].score for r in (rank, rank + 1)]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document between 0 and 1; 0.5 and more means good quality.

    Learns from all labelled documents that aren't held out.  Without two classes every document scores 0.5.
    Null and empty texts have all-zero features and are scored like any other; each row of ``docs`` gives one row.
    """
    measured = stored(measure(docs), "features")
    rows = stored(measured.join(known_labels(labels, "quality"), "doc_id"), "training")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    weights, threshold, spread = np.zeros(len(FEATURES)), 0.0, 1.0
    if len(counts) == 2:
        scale = np.array(rows.agg(*(F.stddev_pop(F.col("features")[i]) for i in range(len(FEATURES)))).first()) + 1e-9
        weights = bradley_terry(stored(paired_groups(rows, counts), "groups"), scale) / scale
        scores = rows.select(weighted(weights).alias("score"))
        threshold = cut_after(scores, counts[0], sum(counts.values()))
        spread = max(scores.agg(F.stddev_pop("score")).first()[0], 1e-9)
    score = 1 / (1 + F.exp(-(weighted(weights) - threshold) * float(4 / spread)))
    return measured.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                           (score >= 0.5).cast("int").alias("predicted"))


def weighted(weights: np.ndarray) -> Column:
    """Sum of a document's ``features`` times their weights."""
    return sum((F.col("features")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
