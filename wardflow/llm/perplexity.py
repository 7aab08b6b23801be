"""Quality rules: base counts, then perplexity bands per language under an n-gram model of the texts' spelling.

Texts are spelled in 64 symbols.  Common letters, digits and marks are one symbol each, capitals and most letters beyond
a-z two, the rest up to four, and every character has a spelling of its own.  Spark counts the texts that hold each run of
four symbols, over the whole corpus.  From the counts comes one modified Kneser-Ney model.  A run of four symbols is its
own 24-bit number, so the model has a place for every possible run and can be sent to every executor.

A document is rejected when its perplexity is outside its language's band.  The band's centre is the
median of that language's documents, its two limits are ``width`` times as far off as the quartiles.
Where copies and near copies of one text make up a large share of all documents, they count as one text in the
model and in the bands: otherwise they would be all that looks normal.
Short texts vary more, so distances count in proportion to the fourth root of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import HASHES, byte_words, frames, mixed, stored, window_hashes
from wardflow.llm.measures import base_counts

ORDER, CLASSES = 4, 64
SIZE = CLASSES ** ORDER

#: Least distance of a band's quartiles from its centre; in languages of many different texts they are further off.
LEAST_QUARTILE = 0.05


def _spelling() -> tuple[bytes, bytes]:
    """For each byte of UTF-8 its own symbol, and the one that stands before it, or 0 for none."""
    single = b" abcdefghijklmnopqrstuvwxyz\0" b"0123456789\n.,;:!?'\"()-"
    capital, low, high, lead = 27, 50, 51, 52
    # First bytes of most letters and marks of the Latin, Greek, Cyrillic and Arabic scripts.
    leads = b"\xc2\xc3\xc4\xc5\xce\xcf\xd0\xd1\xd8\xd9\xe2"
    own, before = bytearray(256), bytearray(256)
    for byte in range(256):
        own[byte] = byte % 64
        if byte and byte in single:
            own[byte] = single.index(byte)
        elif 65 <= byte <= 90:
            own[byte], before[byte] = byte - 64, capital
        elif byte < 128:
            before[byte] = low if byte < 64 else high
        elif byte in leads:
            own[byte] = lead + 1 + leads.index(byte)
        elif byte >= 192:
            before[byte] = lead
    return bytes(own), bytes(before)


OWN, BEFORE = _spelling()


def ngram_hashes(text: str | None) -> np.ndarray:
    """Number of the four symbols that end at each symbol of the text's spelling; blanks stand before it."""
    data = (text or "").encode("utf-8", "replace")
    symbols = np.frombuffer(data.translate(OWN), np.uint8)
    before = np.frombuffer(data.translate(BEFORE), np.uint8)
    at = np.flatnonzero(before)
    spelled = np.zeros(ORDER - 1 + len(data) + len(at), np.uint32)
    places = at + np.arange(ORDER - 1, ORDER - 1 + len(at))
    single = np.ones(len(spelled), bool)
    single[:ORDER - 1] = single[places] = False
    spelled[single], spelled[places] = symbols, before[at]
    n = len(spelled) - ORDER + 1
    out = spelled[:n].copy()
    for i in range(1, ORDER):
        out <<= np.uint32(6)
        out |= spelled[i:i + n]
    return out


#: Copies count as one text once they are more than one in so many documents.
LARGE_SHARE = 10_000


def family_keys(text: str | None) -> list[int]:
    """The smallest hash of three words in a row, by either of two hashes.

    Copies have both in common, and near copies have one in common about as often as they share such runs.
    """
    runs = window_hashes(HASHES.of(byte_words(text)), 3)
    return [int(runs.min().astype(np.int64)), int(mixed(runs).min().astype(np.int64))] if len(runs) else []


def large_families(docs: DataFrame) -> dict[int, int]:
    """Keys of :func:`family_keys` that a large share of the documents has, and how many have each.

    There are at most two for each of the :data:`LARGE_SHARE` families that can be so large.
    """
    def step(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": [k for text in batch["text"] for k in family_keys(text)]}, dtype=np.int64)

    rows = docs.count()
    keys = docs.select("text").mapInPandas(lambda batches: frames(batches, step), "key long").groupBy("key").count()
    return dict(keys.where((F.col("count") > 1) & (F.col("count") * LARGE_SHARE > rows)).collect())


def family_of(text: str | None, large: dict[int, int]) -> tuple[int, int]:
    """A text's family and the number of documents in it; a text outside large families is one of its own."""
    rows, key = max(((large[k], k) for k in family_keys(text) if k in large), default=(1, 0))
    return (key, rows) if rows > 1 else (xxhash.xxh3_64_intdigest((text or "").encode("utf-8", "replace")) - (1 << 63), 1)


def count_ngrams(docs: DataFrame, large: Broadcast) -> DataFrame:
    """Every ``ngram`` and the number ``n`` of texts that hold it; each task sends every n-gram once.

    Counting texts instead of occurrences keeps texts that repeat one pattern from teaching it to the model.
    The texts of a large family count as one.
    """
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SIZE, np.float32)
        for batch in batches:
            for text in batch["text"]:
                # once for each different n-gram of the text
                total[ngram_hashes(text)] += np.float32(1 / family_of(text, large.value)[1])
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"ngram": seen.astype(np.int32), "n": total[seen].astype(np.float64)})

    counts = docs.select("text").mapInPandas(step, "ngram int, n double")
    return counts.groupBy("ngram").agg(F.greatest(F.round(F.sum("n")), F.lit(1)).cast("long").alias("n"))


def kneser_ney(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-probability of the last symbol of every possible n-gram, by modified Kneser-Ney smoothing.

    ``hashes`` are the n-grams seen, ascending, and ``counts`` how often.  Only the result is held for all n-grams at once.
    Three discounts per order, for n-grams seen once, twice and more often, come from the counts of
    counts; they stay above zero, so that no text is impossible.  Below the highest order an n-gram counts
    the different symbols seen before it.
    """
    levels = [(hashes, counts, SIZE)]
    for order in range(ORDER - 1, 0, -1):
        before = np.bincount(levels[-1][0] % CLASSES ** order, minlength=CLASSES ** order)
        levels.append((np.flatnonzero(before), before[before > 0], CLASSES ** order))
    lower = np.full(CLASSES, 1 / CLASSES, np.float32)
    for seen, times, size in reversed(levels):
        n1, n2, n3, n4 = (max(1, int((times == i).sum())) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discount = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.99, 1.99, 2.99])
        out = np.empty(size, np.float32)
        # The n-gram without its first symbol repeats over that symbol's values: one slice for each.
        for start in range(0, size, len(lower)):
            first, last = np.searchsorted(seen, (start, start + len(lower)))
            rows = np.zeros(len(lower), np.int32)
            rows[seen[first:last] - start] = times[first:last]
            rows = rows.reshape(-1, CLASSES)
            taken = discount[np.minimum(rows, 3)]
            total = rows.sum(1, keepdims=True)
            spare = np.where(total > 0, taken.sum(1, keepdims=True) / np.maximum(total, 1), 1.0)
            out[start:start + len(lower)] = ((rows - taken) / np.maximum(total, 1) + spare * lower.reshape(-1, CLASSES)).ravel()
        lower = out
    return np.log(lower, out=lower)


#: What is measured of each document.
MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
            "log_prob": "double", "family": "long"}


def measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with base counts, log-probability per character under the corpus's own model, and family.

    The measures' names start with an underscore.
    """
    large = docs.sparkSession.sparkContext.broadcast(large_families(docs))
    counts = count_ngrams(docs, large).toPandas().sort_values("ngram")
    model = docs.sparkSession.sparkContext.broadcast((counts["ngram"].to_numpy(), counts["n"].to_numpy()))
    cache: list[np.ndarray] = []

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not cache:
            cache.append(kneser_ney(*model.value))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashed = ngram_hashes(text)
                rows.append((*base_counts(text), float(cache[0][hashed].sum(dtype=np.float64)) / len(text) if text else None,
                             family_of(text, large.value)[0]))
            yield batch[columns].assign(**{f"_{m}": [r[i] for r in rows] for i, m in enumerate(MEASURES)})

    schema = docs.select(*columns).schema
    for name, kind in MEASURES.items():
        schema = schema.add(f"_{name}", kind)
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInPandas(step, schema)


def judged(docs: DataFrame, columns: list[str], min_words: int, max_repeated: int, width: float) -> DataFrame:
    """:func:`measured` with ``_failed`` (the base rules) and ``_kept`` (base rules and perplexity band)."""
    rows = stored(measured(docs, list(dict.fromkeys([*columns, "lang"]))), "measures")
    failed = (F.col("_n_words") < min_words) | (100 * F.col("_n_repeat_words") > max_repeated * F.col("_n_words"))
    rows = rows.withColumn("_failed", failed).withColumn("_band", F.coalesce("lang", F.lit("")))
    passed = rows.where(~F.col("_failed")).groupBy("_band", "_family").agg(
        F.min(F.struct("_log_prob", "_word_chars")).alias("_one")).select("_band", "_one.*")
    medians = passed.groupBy("_band").agg(F.percentile_approx("_log_prob", 0.5, 10_000).alias("_median"))
    off = (F.col("_log_prob") - F.col("_median")) * F.pow(F.greatest("_word_chars", F.lit(1)), F.lit(0.25))
    bands = passed.join(stored(medians, "medians"), "_band").groupBy("_band", "_median").agg(
        F.percentile_approx(off, [0.25, 0.75], 10_000).alias("_quartiles"))
    inside = off.between(width * F.least(F.col("_quartiles")[0], F.lit(-LEAST_QUARTILE)),
                         width * F.greatest(F.col("_quartiles")[1], F.lit(LEAST_QUARTILE)))
    # Stored first, so that Spark knows the size of the bands and broadcasts them only when they are few.
    return rows.join(stored(bands, "bands"), "_band", "left").withColumn(
        "_kept", ~F.col("_failed") & F.coalesce(inside, F.lit(False)))


def quality_rules(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, width: float = 8.0) -> DataFrame:
    """Measure every document and decide which to keep.

    ``base_failed`` holds for texts under ``min_words`` words or with over ``max_repeated`` percent of
    their words in repeated runs.  ``kept`` is false for those and for texts outside their language's
    perplexity band; a null language is a language of its own, and a null text has no words and fails.
    Each row of ``docs`` gives one row, repeated or not.
    """
    rows = judged(docs, ["doc_id"], min_words, max_repeated, width)
    return rows.select("doc_id", *(F.col(f"_{m}").alias(m) for m in MEASURES if m not in ("log_prob", "family")), F.col("_failed").alias("base_failed"),
                       F.col("_kept").alias("kept"), F.exp(-F.col("_log_prob")).alias("perplexity"))


def passing_rules(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, width: float = 8.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`quality_rules` keeps."""
    # Plain names meanwhile, so that no column of the documents is taken for a measure.
    names = {c: c if c in ("text", "lang") else f"c{i}" for i, c in enumerate(docs.columns)}
    kept = judged(docs.toDF(*names.values()), list(names.values()), min_words, max_repeated, width).where("_kept")
    return kept.select(*(F.col(name).alias(c) for c, name in names.items()))
