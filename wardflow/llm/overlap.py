"""Similarity join of texts by n-gram Jaccard, as a T-occurrence search over inverted lists.

Two texts link when they share enough of their word n-grams.  A text of ``a`` n-grams needs ``T`` of them
in common with any partner, so the search merges the shorter inverted lists of its n-grams, keeps the texts
that occur there often enough, and looks those up in the longer lists by binary search (DivideSkip).

The lists of a whole corpus fit no task, so texts first meet in groups.  The n-grams are dealt by hash into
slightly more parts than two linked texts can differ in; so linked texts have a part that is equal.  Pairs
with an equal part are then held against small parity sketches, which tell for certain that two texts
differ too much, and what remains linked forms a group.  This loses no link:

* N-grams that are frequent in a sample don't count for parts, so that a passage many texts share doesn't
  bring them together.  Parts without other n-grams say nothing.  A text with so many of those that they could
  be all it has in common with a partner also meets others by its first n-grams, rare ones first and then in
  hash order: linked texts share one of them.
* Near copies have nearly all parts equal and would be found again under each.  They are told by short signs
  instead: texts with two equal signs are one family, linked once for the whole table, unchecked.  Equal parts
  only give pairs of different families, and these are checked.
* Where over ``MOST_PAIRS`` texts have an equal part, each family is linked with the first of them, unchecked.
* A group with many n-grams is split into blocks, and every pair of blocks is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import HASHES, mixed, stored, window_hashes
from wardflow.operators.components import connected_components


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``width`` words, A-Z in lower case; a text with fewer words
    is one run as a whole."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(HASHES.of(words), min(width, len(words))) + np.uint64(min(width, len(words))))


def band_edges(percent: int, largest: int) -> np.ndarray:
    """Least set size of each band; partners of a text lie in its own band or the next lower or higher one."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 10_000 // percent ** 2 + 1)
    return np.array(edges)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def meeting_keys(sets: list[np.ndarray], percent: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each set meets others, with the number of the set."""
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    rare = ~among(every, frequent)
    ends = np.cumsum(sizes)
    edges = band_edges(percent, max(1, int(sizes.max(initial=1))))
    band = np.searchsorted(edges, sizes, side="right") - 1
    low, high = every & np.uint64((1 << 26) - 1), (every >> np.uint64(26)) & np.uint64((1 << 26) - 1)
    keys, owners = [], []
    for lower in (0, 1):  # its own band, and the one below if partners may lie there
        own = band - lower
        joins = (sizes > 0) & (own >= 0) & ((lower == 0) | (sizes * percent <= (edges[band] - 1) * 100))
        most = (edges[np.maximum(own, 0) + 1] - 1) * (100 - percent) // percent
        parts = np.where(joins, most + 1 + -(-most // 8), 0)
        start = np.cumsum(parts) - parts
        used = joins[owner] & rare
        place = start[owner[used]] + ((every[used] >> np.uint64(20)) % parts[owner[used]].astype(np.uint64)).astype(np.int64)
        total = int(parts.sum())
        filled = np.bincount(place, minlength=total) > 0
        sums = [np.bincount(place, weights=x[used].astype(np.float64), minlength=total).astype(np.uint64) for x in (low, high)]
        of = np.repeat(np.arange(len(sets)), parts)
        number = (np.arange(total) - start[of]).astype(np.uint64) + (own[of].astype(np.uint64) << np.uint64(40))
        keys.append(mixed(mixed(sums[0] + (sums[1] << np.uint64(32))) + mixed(number + np.uint64(1)))[filled])
        owners.append(of[filled])
        silent = parts - np.bincount(of[filled], minlength=len(sets))
        for i in np.flatnonzero(joins & (silent > 0) & (silent >= parts - sizes * (100 - percent) // percent)):
            seldom = rare[ends[i] - sizes[i]:ends[i]]
            first = np.concatenate([sets[i][seldom], sets[i][~seldom]])[:sizes[i] - -(-sizes[i] * percent // 100) + 1]
            keys.append(mixed(first + np.uint64(7)))
            owners.append(np.full(len(first), i))
    return np.concatenate(keys), np.concatenate(owners)


def family_signs(sets: list[np.ndarray], frequent: np.ndarray = np.empty(0, np.uint64)) -> np.ndarray:
    """Four 16-bit signs of each set.  Sets that share most n-grams nearly always agree in two, others seldom do.

    The n-grams fall in four classes by hash; each sign stands for the smallest one of a class.  Frequent n-grams
    only count in sets that have few others, so a passage that many texts share makes them no family.
    """
    sizes = np.array([len(s) for s in sets])
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    rare = ~among(every, frequent)
    used = rare | (4 * np.bincount(owner[rare], minlength=len(sets)) < sizes)[owner]
    least = np.zeros(4 * len(sets), np.uint64)
    place = owner[used] * 4 + (every[used] & np.uint64(3)).astype(np.int64)
    least[place[::-1]] = every[used][::-1]  # sets are sorted, so the smallest of each class is written last
    own = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)[:, None]
    signs = mixed(np.where(least.reshape(-1, 4), least.reshape(-1, 4), own)) & np.uint64(0xFFFF)
    return (signs << (np.arange(4, dtype=np.uint64) * np.uint64(16))).sum(1, dtype=np.uint64)


#: Bits of every two signs.
TWO_SIGNS = [0xFFFF << 16 * one | 0xFFFF << 16 * two for one, two in combinations(range(4), 2)]


def family_links(kinds: DataFrame) -> DataFrame:
    """``a`` and ``b``: each ``id`` with the smallest one that has the same two ``signs``."""
    two = [F.col("signs").bitwiseAND(F.lit(int(np.uint64(both).view(np.int64)))) for both in TWO_SIGNS]
    signed = kinds.where("id is not null").select("id", F.explode(F.array(*two)).alias("value"))
    return signed.select(F.col("id").alias("a"), F.min("id").over(Window.partitionBy("value")).alias("b")).where("a != b")


def families(signs: np.ndarray) -> np.ndarray:
    """For each entry the number of the first that it shares two signs with, also through others.

    One sign would not do: texts with a common passage often share one.
    """
    first, runs = np.arange(len(signs)), []
    for both in map(np.uint64, TWO_SIGNS if len(signs) else []):
        value = signs & both
        order = np.argsort(value, kind="stable")
        starts = np.flatnonzero(np.append(True, value[order[1:]] != value[order[:-1]]))
        runs.append((order, starts, np.diff(np.append(starts, len(order)))))
    while True:
        before = first.copy()
        for order, starts, lengths in runs:
            first[order] = np.repeat(np.minimum.reduceat(first[order], starts), lengths)
        if (first == before).all():
            return first


#: Up to so many texts under one key are paired with each other.
MOST_PAIRS = 50

#: Least share of the texts in the sample that tells frequent n-grams: of those in over MOST_PAIRS texts it misses few,
#: however many texts there are.
LEAST_SAMPLE = 0.15


def pairs_under_keys(keys: np.ndarray, ids: np.ndarray, signs: np.ndarray) -> pd.DataFrame:
    """Pairs of ids with an equal key but of different families; ``sure`` marks those that need no check.

    Texts of one family give no pair, as ``family_links`` links them.
    """
    different, place = np.unique(signs, return_inverse=True)
    family = families(different)[place]
    order = np.argsort(keys, kind="stable")
    keys, ids, family = keys[order], ids[order], family[order]
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    size = np.diff(np.append(start, len(keys)))
    leader, many = np.repeat(start, size), np.repeat(size > MOST_PAIRS, size)
    crowd = pd.DataFrame({"a": ids[many], "b": ids[leader[many]], "sure": True, "key": keys[many], "family": family[many]})
    found = [crowd.drop_duplicates(["key", "family"])[["a", "b", "sure"]]]
    few = np.repeat((size > 1) & (size <= MOST_PAIRS), size)
    keys, ids, family = keys[few], ids[few], family[few]
    for step in range(1, MOST_PAIRS):
        same = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(same):
            break
        same = same[family[same + step] != family[same]]
        found.append(pd.DataFrame({"a": ids[same + step], "b": ids[same], "sure": False}))
    found = pd.concat(found)
    return found[found["a"] != found["b"]].drop_duplicates()


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per n-gram hash, at least one for each n-gram: whether an odd number of them fall there."""
    bits = max(64, 1 << int(len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """N-grams that two texts differ in, at least: each flips one bit of the sketches' difference."""
    if len(a) < len(b):
        a, b = b, a
    x = int.from_bytes(a, "little")
    while len(a) > len(b):  # a sketch folds to half its size
        a = a[:len(a) // 2]
        x = (x >> 8 * len(a)) ^ (x & (1 << 8 * len(a)) - 1)
    return (x ^ int.from_bytes(b, "little")).bit_count()


def t_occurrence(sets: list[np.ndarray], percent: int, split: int | None = None) -> list[tuple[int, int]]:
    """Links that keep all linked sets together: two sets are linked when ``percent`` of their union is shared.

    With ``split``, only sets before it are compared with those from it on.  Sets already linked through
    others are not verified again.
    """
    sizes = np.array([len(s) for s in sets])
    indexed = range(len(sets)) if split is None else range(split)
    tokens = np.concatenate([sets[i] for i in indexed])
    order = np.argsort(tokens, kind="stable")
    owners = np.repeat(np.array(indexed), sizes[:len(indexed)])[order]
    tokens, starts = np.unique(tokens[order], return_index=True)
    ends = np.append(starts[1:], len(owners))
    root = np.arange(len(sets))
    links = []
    for query in range(1 if split is None else split, len(sets)):
        own = sets[query]
        at = np.minimum(np.searchsorted(tokens, own), len(tokens) - 1)
        at = at[tokens[at] == own]
        needed = -(-len(own) * percent // 100)
        if len(at) < needed:
            continue
        length = ends[at] - starts[at]
        at = at[np.argsort(length, kind="stable")]
        # The longer lists are only looked up: all but what a partner must occur in at least once, or those
        # that are too long to be worth merging.
        longer = min(needed - 1, int(needed / (0.01 * np.log2(length.max() + 1) + 1)))
        short, long = at[:len(at) - longer], at[len(at) - longer:]
        found, count = np.unique(np.concatenate([owners[starts[i]:ends[i]] for i in short]), return_counts=True)
        keep = count >= needed - longer
        if split is None:
            keep &= found < query
        keep &= root[found] != root[query]
        found, count = found[keep], count[keep]
        if not len(found):
            continue
        for i in long:
            held = owners[starts[i]:ends[i]]
            count = count + (held[np.minimum(np.searchsorted(held, found), len(held) - 1)] == found)
        for other in found[count * (100 + percent) >= percent * (sizes[found] + len(own))]:
            if root[other] != root[query]:
                links.append((query, int(other)))
                root[root == root[other]] = root[query]
    return links


def linked_texts(docs: DataFrame, width: int = 5, percent: int = 80, block: int = 1_500_000, keys_per_task: int = 1_000_000,
                 sample: int = 20_000) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached by links.  Texts are compared whole, as
    sets of ``width``-word runs.  Equal sets count as one text until the end.  Texts without words link with
    nothing; rows without an id have no component.  Rows that share an id are one node.  A task searches up
    to two blocks of about ``block`` n-grams.
    """
    spark, rows = docs.sparkSession, docs.select("doc_id", "text")

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"shingle": np.concatenate([shingle_set(t, width) for t in batch["text"]]).view(np.int64)})

    part = int(min(1.0, max(LEAST_SAMPLE, sample / max(1, rows.count()))) * 1_000_000)
    some = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part).mapInPandas(shingles, "shingle long")
    often = some.groupBy("shingle").count().where(F.col("count") >= 3).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    frequent = spark.sparkContext.broadcast(np.sort(often.view(np.uint64)))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                                "x": [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets],
                                "y": [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                                "signs": family_signs(sets, frequent.value).view(np.int64), "bits": list(map(parity_sketch, sets))})

    sketched = stored(rows.mapInPandas(sketch, "doc_id long, n_shingles long, x long, y long, signs long, bits binary"), "text-sets")
    same = ["n_shingles", "x", "y"]
    kinds = stored(sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.min("signs").alias("signs")), "text-kinds")
    size = kinds.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    tasks = 1 + size[1] * (100 - percent) * 2 // percent // keys_per_task

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["doc_id"].notna()]
            for at in range(0, len(batch), 2_000):
                part = batch.iloc[at:at + 2_000]
                sets, packed = {}, []  # equal texts meet as one
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    own = shingle_set(text, width)
                    sets.setdefault(own.tobytes(), (int(doc_id), own))
                keys, owner = meeting_keys([own for _, own in sets.values()], percent, frequent.value)
                ids = np.array([doc_id for doc_id, _ in sets.values()], np.int64)
                signs = family_signs([own for _, own in sets.values()], frequent.value)
                task = (keys % np.uint64(tasks)).astype(np.int64)
                order = np.lexsort((owner, task))
                for o in np.split(order, np.flatnonzero(np.diff(task[order])) + 1) if len(order) else []:
                    texts, counts = np.unique(owner[o], return_counts=True)  # id and signs go once for all keys of a text
                    packed.append((int(task[o[0]]), *(x.tobytes() for x in (keys[o], ids[texts], signs[texts], counts.astype(np.int32)))))
                yield pd.DataFrame(packed, columns=["task", "keys", "ids", "signs", "counts"])

    def match(group: pd.DataFrame) -> pd.DataFrame:
        columns = (("keys", np.uint64), ("ids", np.int64), ("signs", np.uint64), ("counts", np.int32))
        keys, ids, signs, counts = (np.frombuffer(b"".join(group[name]), kind) for name, kind in columns)
        return pairs_under_keys(keys, np.repeat(ids, counts), np.repeat(signs, counts))

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            most = (batch["n"] + batch["m"]) * (100 - percent) / (100 + percent) + 1e-6
            apart = np.array([0 if sure else least_difference(x, y) for sure, x, y in zip(batch["sure"], batch["p"], batch["q"])])
            yield batch.loc[apart <= most, ["a", "b"]]

    met = rows.mapInPandas(meet, "task long, keys binary, ids binary, signs binary, counts binary").groupBy("task").applyInPandas(match, "a long, b long, sure boolean")
    known = stored(sketched.where("doc_id is not null and n_shingles > 0").join(kinds.drop("signs"), same).select("doc_id", "id", "n_shingles", "bits"), "text-known")
    pairs = met.groupBy("a", "b").agg(F.max("sure").alias("sure")).join(
        known.select(F.col("doc_id").alias("a"), F.col("id").alias("c"), F.col("n_shingles").alias("n"), F.col("bits").alias("p")), "a").join(
        known.select(F.col("doc_id").alias("b"), F.col("id").alias("d"), F.col("n_shingles").alias("m"), F.col("bits").alias("q")), "b")
    pairs = pairs.where("c != d").select(F.col("c").alias("a"), F.col("d").alias("b"), "sure", "n", "m", "p", "q")
    groups = connected_components(pairs.mapInPandas(close, "a long, b long").unionByName(family_links(kinds)))

    # Only one text of each kind is searched; groups of one kind are done.
    members = kinds.where("id is not null").join(groups, F.col("id") == F.col("node")).select("id", *same, "component")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("size"), F.count("*").alias("texts")).where("texts > 1").drop("texts")
    members = stored(members.join(sizes, "component"), "text-groups")
    bundles = 1 + (members.agg(F.sum("n_shingles")).first()[0] or 0) // block
    blocks = F.ceil(F.col("size") / block).cast("int")

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            right = [len(s) == n and int(s.sum(dtype=np.uint64).view(np.int64)) == x for s, n, x in zip(sets, batch["n_shingles"], batch["x"])]
            yield batch.drop(columns=["text", *same]).assign(shingles=[s.tobytes() for s in sets])[right]

    texts = rows.withColumnRenamed("doc_id", "id").join(members, "id").select("id", "text", *same, "component", blocks.alias("blocks"))
    loaded = texts.mapInPandas(load, "id long, component long, blocks int, shingles binary")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = loaded.withColumn("own", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(bundles))).alias("bundle"),
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "shingles")

    def search(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("own", kind="stable")
        first = None if key[1] == key[2] else int((group["own"] == key[1]).sum())
        if first in (0, len(group)):
            return pd.DataFrame({"a": [], "b": []})
        ids = group["id"].to_numpy()
        links = t_occurrence([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent, first)
        return pd.DataFrame({"a": [ids[q] for q, _ in links], "b": [ids[o] for _, o in links]})

    links = placed.groupBy("bundle", "i", "j").applyInPandas(search, "a long, b long")
    # An id with several texts belongs to the kinds of all of them.
    several = known.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("a", "b")
    parts = stored(connected_components(links.unionByName(several)), "text-components")
    kinds = stored(kinds.join(parts, F.col("id") == F.col("node"), "left").select(*same, F.coalesce("component", "id").alias("component_id")), "text-kinds")
    return sketched.join(kinds, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near-duplicates: of linked texts the one with the
    smallest id stays, once.  Rows without an id stay."""
    kept = linked_texts(docs, width, percent).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    # The join leaves the rows together by id, so dropping repeated rows moves no text again.
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))
