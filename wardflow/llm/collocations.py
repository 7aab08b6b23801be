"""Phrases whose words keep company more often than chance.

A phrase of up to five words is counted wherever it begins, so every word with the four after it (a suffix, cut
off at the end of its piece of text) is sent to the group of its leading words.  Each group is sorted by
three-way quicksort on one word after another: what equals the pivot are all occurrences of one phrase, and its
size is the phrase's count.  Parts that hold fewer suffixes than a phrase needs are left alone.

Leading words are the first two, unless both are very common; then further words count until one is not.  So
no leading words stand for more suffixes than fit in a task.  Phrases of very common words alone lie in several
groups, and their counts are added up.  Equal suffixes of a task travel as one.

No phrase is frequent with a rare word in it, so suffixes end before rare words as they do at a stop.  Tasks know
frequent words by a bitmap of fixed size; the rare ones it lets through cost room, but change no count.  The most
frequent words, a million at most, travel as their ranks and all others as hashes.

Words are compared by 64-bit hashes.  For a billion different words the odds are about 3 % that any two agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import mixed, stored

LONGEST = 5

#: Bytes that end a piece of text, and those between words.
STOPS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
KINDS = np.zeros(256, np.uint8)
KINDS[list(BLANKS)] = 1
KINDS[list(STOPS)] = 2

#: Bytes of text taken at once; a longer text is taken whole.
SLICE_BYTES = 4 << 20

#: Bits of the map of frequent words.
MAP_BITS = 1 << 26

#: A word has a rank if it makes up more than one in so many of all words, so there are no more ranks than that.
MOST_RANKS = 1 << 20


def split_pieces(texts: pa.Array) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
    """Lower-cased words (A to Z) of texts in order, and the number of the piece each lies in."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]) if len(texts) else []
    first, total = 0, np.cumsum(sizes)
    while first < len(texts):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + SLICE_BYTES, side="right")))
        data = np.frombuffer(b"\n".join(texts[first:last].to_pylist()), np.uint8)
        first = last
        kinds = KINDS[data]
        inside = kinds == 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        pieces = np.searchsorted(np.flatnonzero(kinds == 2), starts)
        data = np.where((data >= 65) & (data <= 90), data | 32, data)[inside]
        borders = np.append(np.flatnonzero(begins[inside]), len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(data)])
        yield words.dictionary_encode(), pieces


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray, np.ndarray]]:
    """Words of each language of each batch, their pieces, and the hashes of the different words."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column(1).filter(pc.equal(langs.indices, number))
            seed = xxhash.xxh3_64_intdigest(lang)
            for words, pieces in split_pieces(texts):
                hashes = [xxhash.xxh3_64_intdigest(w, seed) or 1 for w in words.dictionary.to_pylist()]
                yield lang, words, pieces, np.array(hashes, np.uint64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``hash``, ``word`` and ``count`` of every word."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, _, hashes in by_language(batches):
            counts = np.bincount(words.indices.to_numpy(), minlength=len(hashes))
            names = [w.decode("utf-8", "replace") for w in words.dictionary.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array(hashes.view(np.int64)), pa.array(names),
                                              pa.array(counts)], names=["lang", "hash", "word", "count"])

    found = docs.mapInArrow(step, "lang string, hash long, word string, count long")
    return found.groupBy("lang", "hash", "word").agg(F.sum("count").alias("count"))


def frequent_map(frequent: DataFrame) -> np.ndarray:
    """A bitmap in which every ``hash`` of ``frequent`` is set."""
    bit = F.pmod("hash", F.lit(MAP_BITS)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for part, own in parts.collect():
        bits[(part - 1) * len(own):part * len(own)] = np.frombuffer(own, np.uint8)
    return bits


def suffix_bundles(docs: DataFrame, groups: int, common: int, ranked: Broadcast, frequent: Broadcast) -> DataFrame:
    """Suffixes of two words or more by language and group, as bundles.

    ``ranked`` holds the hashes of the words with a rank, the ``common`` first of which are very common, and ``frequent`` the
    map of frequent words.  In a suffix 0 stands for the end, then come ranks (from 1) and then the bundle's other words.
    A bundle holds its numbers of suffixes and of other words, how often each suffix occurs, the other words' hashes,
    and the suffixes byte by byte, the lowest bytes first.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(ranked.value)
        ordered = np.append(ranked.value[order], np.uint64(0))
        for lang, words, pieces, hashes in by_language(batches):
            bit = hashes % np.uint64(MAP_BITS)
            kept = frequent.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
            at = np.searchsorted(ordered[:-1], hashes)
            with_rank = ordered[at] == hashes
            numbers = np.zeros(len(hashes) + 1, np.int32)
            numbers[1:][with_rank] = order[at[with_rank]] + 1
            numbers[1:][~with_rank] = len(order) + 1 + np.arange((~with_rank).sum())
            others, hashes = hashes[~with_rank], np.append(np.uint64(0), hashes)

            codes = words.indices.to_numpy()
            on = kept[codes]
            # A rare word begins a piece of its own, which is then dropped.
            pieces = np.append((pieces + np.cumsum(~on))[on], np.full(LONGEST, -1))
            codes = np.append(codes[on] + 1, np.zeros(LONGEST, np.int32))
            begins = np.flatnonzero((pieces[:-1] == pieces[1:]) & (pieces[1:] >= 0))
            if not len(begins):
                continue
            suffix = np.stack([np.where(pieces[begins + i] == pieces[begins], codes[begins + i], 0) for i in range(LONGEST)])
            often = numbers <= common
            route = whole = np.zeros(len(begins), np.uint64)
            on = np.ones(len(begins), bool)
            for i, word in enumerate(suffix):
                whole = mixed(whole * np.uint64(3) + hashes[word])
                route = np.where(on, whole, route)
                if i:
                    on &= often[suffix[0]] & often[word]
            group = route % np.uint64(groups)
            place = np.argsort(group << np.uint64(40) | route >> np.uint64(44) << np.uint64(20) | whole >> np.uint64(44))
            suffix, group = numbers[suffix[:, place]], group[place]
            new = np.ones(len(place), bool)
            new[1:] = (suffix[:, 1:] != suffix[:, :-1]).any(0)
            times = np.diff(np.append(np.flatnonzero(new), len(place))).astype(np.uint32)
            suffix, group = suffix[:, new], group[new]
            cuts = np.append(np.flatnonzero(np.diff(group, prepend=groups)), len(group))
            bundles = []
            for a, b in zip(cuts, cuts[1:]):
                own = suffix[:, a:b].copy()
                other = own > len(order)
                used, own[other] = np.unique(own[other], return_inverse=True)
                own[other] += len(order) + 1
                bundles.append(b"".join([
                    np.array([b - a, len(used)], np.int64).tobytes(), times[a:b].tobytes(), others[used - len(order) - 1].tobytes(),
                    own.view(np.uint8).reshape(-1, 4).T.tobytes()]))
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(bundles)), pa.array(group[cuts[:-1]].astype(np.int64)), pa.array(bundles, pa.binary()),
            ], names=["lang", "group", "bundle"])

    return docs.mapInArrow(step, "lang string, group long, bundle binary")


def unbundle(bundles: list[bytes], ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (first 0 for the end), the suffixes as places among them, and how often each occurs."""
    parts = []
    for data in bundles:
        n, others = np.frombuffer(data, np.int64, 2)
        own = np.frombuffer(data, np.uint64, others, 16 + 4 * n)
        suffix = np.frombuffer(data, np.uint8, offset=16 + 4 * n + 8 * others).reshape(4, -1).T.copy().view(np.int32)
        parts.append((np.frombuffer(data, np.uint32, n, 16), own, suffix.reshape(LONGEST, n)))
    others = np.unique(np.concatenate([own for _, own, _ in parts]))
    for _, own, suffix in parts:
        other = suffix > len(ranked)
        suffix[other] = np.searchsorted(others, own)[suffix[other] - len(ranked) - 1] + len(ranked) + 1
    return (np.concatenate([np.zeros(1, np.uint64), ranked, others]), np.concatenate([p[2] for p in parts], axis=1),
            np.concatenate([p[0] for p in parts]).astype(np.int64))


def count_phrases(suffixes: np.ndarray, times: np.ndarray, common: int, least: int) -> list[tuple[int, int, int]]:
    """Phrases found ``least`` times or more: a suffix that begins with each, its words and its count.

    Multikey quicksort: each part is split by the words at one depth into smaller, equal and larger ones, and only the
    equal ones go on to the next depth.  Phrases of the ``common`` first words alone are left out, unless they have full
    length.
    """
    found, last = [], len(suffixes) - 1
    todo = [(np.arange(len(times)), 0, True)]
    while todo:
        rows, depth, spread = todo.pop()
        words = suffixes[depth][rows]
        pivot = np.sort(words[::max(1, len(words) // 31)])[min(len(words), 31) // 2]
        for side in (words < pivot, words > pivot):
            part = rows[side]
            if len(part) and times[part].sum() >= least:
                todo.append((part, depth, spread))
        same = rows[words == pivot]
        count = int(times[same].sum())
        if not pivot or count < least:
            continue
        within = spread and pivot <= common
        if depth and (depth == last or not within):
            found.append((int(same[0]), depth + 1, count))
        if depth < last:
            todo.append((same, depth + 1, within))
    return found


def count_common(suffixes: np.ndarray, times: np.ndarray, common: int) -> list[tuple[int, int, int]]:
    """Every phrase of the ``common`` first words alone, but for those of full length, in the form of :func:`count_phrases`."""
    found = []
    rows, key = np.arange(len(times)), np.zeros(len(times), np.int64)
    for depth, words in enumerate(suffixes[:-1]):
        on = (words[rows] > 0) & (words[rows] <= common)
        rows, key = rows[on], key[on]
        _, first, key = np.unique(key * (common + 1) + words[rows], return_index=True, return_inverse=True)
        if depth:
            counts = np.zeros(len(first), np.int64)
            np.add.at(counts, key, times[rows])
            found += zip(rows[first].tolist(), [depth + 1] * len(first), counts.tolist())
    return found


def frequent_phrases(docs: DataFrame, least: int, group_words: int, common_words: int) -> tuple[DataFrame, DataFrame]:
    """Words with their counts, and phrases of two words or more found ``least`` times or more as lists of hashes."""
    words = stored(word_counts(docs), "word-counts")
    total = words.agg(F.sum("count")).first()[0] or 0
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_map(words.where(F.col("count") >= least)))
    ranks = words.where((F.col("count") >= least) & (F.col("count") > total / MOST_RANKS)).orderBy(F.desc("count"), "hash").select("hash", "count").toPandas()
    common = int((ranks["count"] > common_words).sum())
    ranked = docs.sparkSession.sparkContext.broadcast(ranks["hash"].to_numpy(np.int64).view(np.uint64))

    def step(key: tuple, table: pa.Table) -> pa.Table:
        hashes, suffixes, times = unbundle(table.column("bundle").to_pylist(), ranked.value)
        whole = count_phrases(suffixes, times, common, least)
        part = count_common(suffixes, times, common)
        phrases = [hashes[suffixes[:n, row]].view(np.int64) for row, n, _ in whole + part]
        return pa.table([pa.array([key[0].as_py()] * len(phrases), pa.string()), pa.array(phrases, pa.list_(pa.int64())),
                         pa.array([c for *_, c in whole + part], pa.int64()), pa.array([True] * len(whole) + [False] * len(part), pa.bool_())],
                        names=["lang", "words", "count", "whole"])

    counted = stored(suffix_bundles(docs, total // group_words + 1, common, ranked, frequent).groupBy("lang", "group")
                     .applyInArrow(step, "lang string, words array<long>, count long, whole boolean"), "phrases")
    added = counted.where("not whole").groupBy("lang", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return words, counted.where("whole").select("lang", "words", "count").union(added)


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, group_words: int = 1_000_000,
                 common_words: int = 2_000_000) -> DataFrame:
    """The ``top`` phrases of each language that occur most above chance.

    Texts are split at stops and line breaks, and phrases of 2 to 5 words found ``least`` times or more are scored by
    ``floor(1000 * a * n / (l * r))``: ``a`` is the phrase's count, ``n`` the number of words in the language, ``l`` and ``r``
    the counts of the two parts of the phrase at the cut that gives the lowest score (of equal ones the first).  A
    phrase that never occurs outside a longer one of the list is dropped.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  A null language is ``und``; null or empty texts
    have no words; equal rows count each time; other columns are left out; an empty table gives an empty result.
    A group of suffixes is sized by ``group_words``, and words found over ``common_words`` times are very common.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words, phrases = frequent_phrases(docs, least, group_words, common_words)
    phrases = stored(phrases, "frequent-phrases")
    parts = F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))
    inner = (phrases.where("size(words) > 2").select("lang", "count", F.explode(parts).alias("words"))
             .groupBy("lang", "words").agg(F.max("count").alias("longer")))
    # A longer phrase occurs no more often, so it is enough to look one word further on either side.
    kept = phrases.join(inner, ["lang", "words"], "left").where("longer is null or longer < count")

    frequent = words.where(F.col("count") >= least)
    counts = phrases.union(frequent.select("lang", F.array("hash"), "count"))
    cuts = kept.select("lang", "words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")) \
        .select("lang", "words", "a", "k", F.expr("slice(words, 1, k)").alias("first"),
                F.expr("slice(words, k + 1, size(words) - k)").alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("count").alias(name)), ["lang", part])
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    wide = "decimal(19, 0)"
    scored = cuts.join(F.broadcast(sizes), "lang").withColumn("score", F.expr(
        f"(cast(1000 * a as {wide}) * cast(n as {wide})) div (cast(l as {wide}) * cast(r as {wide}))"))
    best = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")) \
        .select("lang", "words", "a", "n", "cut.score", "cut.l", "cut.r")

    # The best of each of many parts first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a")]
    for keys in (["lang", F.pmod(F.hash("words"), F.lit(64))], ["lang"]):
        best = best.withColumn("place", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("place") <= top)
    names = best.select("lang", "words", F.posexplode("words").alias("at", "hash")).join(frequent.select("lang", "hash", "word"), ["lang", "hash"])
    names = names.groupBy("lang", "words").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return best.join(names, ["lang", "words"]).select("lang", rank.cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score") \
        .where(F.col("rank") <= top)
