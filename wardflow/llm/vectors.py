"""Near-duplicate vectors through an inverted multi-index.

Every vector is cut in two halves and each half has a codebook of its own.  The two codebooks span a grid
of cells, and each vector lies in the cell of its nearest code words.  A search walks the two sorted lists
of code words together and visits the nearest cells first (multi-sequence traversal).  How many cells it
visits is calibrated: some vectors are compared with all others by brute force, which shows how far a search
must go to find their links.  Candidates are verified in double precision, so every link returned is right.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import stored
from wardflow.operators.components import connected_components

Books = tuple[np.ndarray, np.ndarray]


def codebook(points: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """Code words of a sample by k-means."""
    words = points[np.random.default_rng(0).choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(steps):
        nearest = ((words ** 2).sum(1) - 2 * points @ words.T).argmin(1)
        order = np.argsort(nearest, kind="stable")
        used, starts, members = np.unique(nearest[order], return_index=True, return_counts=True)
        words[used] = np.add.reduceat(points[order], starts) / members[:, None]
    return words


def unit_rows(vectors: list) -> np.ndarray:
    """Vectors of one length, scaled to length 1 without overflow."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def word_distances(unit: np.ndarray, books: Books) -> list[np.ndarray]:
    """Squared distances from the halves of each vector to the code words of either codebook."""
    halves = np.split(unit, [unit.shape[1] // 2], axis=1)
    return [(half ** 2).sum(1)[:, None] + (words ** 2).sum(1) - 2 * half @ words.T for half, words in zip(halves, books)]


def nearest_cells(first: np.ndarray, second: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` cells ``(i, j)`` of least ``first[i] + second[j]``, nearest first.

    Both lists are walked in rising order; a heap holds the cells that border on those visited.
    """
    rows, columns = np.argsort(first, kind="stable")[:count].tolist(), np.argsort(second, kind="stable")[:count].tolist()
    border, cells = [(first[rows[0]] + second[columns[0]], 0, 0)], []
    while border and len(cells) < count:
        _, i, j = heappop(border)
        cells.append((rows[i], columns[j]))
        if j + 1 < len(columns):
            heappush(border, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(border, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def cells_until(first: np.ndarray, second: np.ndarray, i: int, j: int) -> int:
    """How many cells a search visits until it reaches cell ``(i, j)``."""
    return 1 + int(np.searchsorted(np.sort(second), first[i] + second[j] - first).sum())


def threshold_neighbours(unit: np.ndarray, least: float) -> np.ndarray:
    """For each vector one made-up vector, in a random direction, whose cosine with it is just ``least``."""
    aside = np.random.default_rng(1).normal(size=unit.shape)
    aside -= (aside * unit).sum(1, keepdims=True) * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    return least * unit + (1 - least ** 2) ** 0.5 * aside


def cells_to_visit(kinds: DataFrame, trials: np.ndarray, books: Books, least: float, recall: float, enough: int = 100) -> int:
    """Cells a search must visit so that a share ``recall`` of searches finds every link.

    ``trials`` are compared with all vectors of their length.  If fewer than ``enough`` of them have links,
    made-up neighbours at the threshold, which are the hardest to find, fill the gap.
    """
    shared = kinds.sparkSession.sparkContext.broadcast((trials, books))

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trials, books = shared.value
        first, second = word_distances(trials, books)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                unit = unit_rows(batch["v"].tolist()[at:at + 2000])
                cosines = trials @ unit.T
                a, b = (d.argmin(1) for d in word_distances(unit, books))
                trial, other = np.nonzero((cosines >= least) & (cosines < 1 - 1e-12))
                found = np.unique(np.stack([trial, a[other], b[other]]), axis=1).T.tolist()
                yield pd.DataFrame({"trial": [t for t, _, _ in found],
                                    "cells": [cells_until(first[t], second[t], i, j) for t, i, j in found]}, dtype="int64")

    own = kinds.where(F.size("v") == trials.shape[1]).select("v")
    needed = [r[0] for r in own.mapInPandas(reach, "trial long, cells long").groupBy("trial").agg(F.max("cells")).select("max(cells)").collect()]
    hardest = trials[:max(0, enough - len(needed))]
    if len(hardest):
        first, second = word_distances(hardest, books)
        a, b = (d.argmin(1) for d in word_distances(threshold_neighbours(hardest, least), books))
        needed += [cells_until(*row) for row in zip(first, second, a, b)]
    return int(np.quantile(needed, recall, method="higher"))


def _linked(queries: np.ndarray, data: np.ndarray, least: float) -> np.ndarray:
    return queries @ data.T >= least


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels of the components of a two-sided graph: the smallest column number each side can reach."""
    columns = np.arange(linked.shape[1])
    while True:
        rows = np.where(linked, columns, linked.shape[1]).min(1, initial=linked.shape[1])
        reached = np.minimum(columns, np.where(linked, rows[:, None], linked.shape[1]).min(0, initial=linked.shape[1]))
        if (reached == columns).all():
            return rows, columns
        columns = reached


def near_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.99, sample: int = 20_000, trials: int = 2_000,
                 cell: int = 500, fewest_cells: int = 4, block: int = 2_000) -> DataFrame:
    """Links and components of vectors whose cosine is ``least`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``.  The codebooks are fitted on at most ``sample`` vectors picked
    by hash, with as many code words as give about ``cell`` vectors a cell; every vector is indexed and searched.
    Of the sample, ``trials`` vectors calibrate how many cells a search visits so that a share ``recall`` of searches
    finds every link; it visits ``fewest_cells`` at least.  A link that only one of its two vectors finds joins their
    components, but may be missing in the other's count.

    Equal embeddings are searched once and counted as often as they occur.  Vectors and searches of a full cell are
    split into blocks of about ``block``, and a task compares two of them; it returns counts and as few links as keep
    each component together, never all pairs.  Vectors that are null, empty or zero or hold null or non-finite
    numbers link with nothing, and vectors of different lengths don't link.  Rows that repeat a ``vec_id`` are
    separate vectors with one component.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").alias("v"))
    good = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = rows.select("vec_id", F.when(good, F.col("v")).alias("v"))
    kinds = stored(rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    index: dict[int, tuple[Books, int]] = {}
    for width, total in kinds.groupBy(F.size("v")).count().collect():
        own = kinds.where(F.size("v") == width)
        picked = unit_rows([r[0] for r in own.select("v").orderBy(F.xxhash64("id")).limit(sample).collect()])
        size = int(np.ceil((total / cell) ** 0.5))
        books = codebook(picked[:, :width // 2], size), codebook(picked[:, width // 2:], size)
        index[width] = books, max(fewest_cells, cells_to_visit(kinds, picked[:trials], books, least, recall))
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["v"].map(len)):
                books, count = shared.value[width]
                near = (nearest_cells(a, b, count) for a, b in zip(*word_distances(unit_rows(part["v"].tolist()), books)))
                yield part.assign(cells=[[f"{width}/{i}/{j}" for i, j in cells] for cells in near])

    layout = f"v {kinds.schema['v'].dataType.simpleString()}, id long, copies long, cells array<string>"
    placed = stored(kinds.mapInPandas(place, layout), "cells")
    home = F.col("cells")[0].alias("cell")  # the nearest cell is the vector's own
    parts = lambda c: F.ceil(F.count("*") / block).cast("int").alias(c)
    blocks = placed.select(home).groupBy("cell").agg(parts("blocks")).join(
        placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(parts("portions")), "cell")
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    # Every block of a cell's vectors meets every portion of the searches that visit the cell.
    data = placed.select(home, "id", "copies", "v").join(blocks, "cell").select(
        "cell", dealt("blocks").alias("part"), each("portions").alias("portion"), "id", "copies", "v", F.lit(False).alias("search"))
    searches = placed.select(F.explode("cells").alias("cell"), "id", "copies", "v").join(blocks, "cell").select(
        "cell", each("blocks").alias("part"), dealt("portions").alias("portion"), "id", "copies", "v", F.lit(True).alias("search"))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        search = group["search"].to_numpy()
        if search.all() or not search.any():
            return pd.DataFrame({"id": [], "n": [], "to": []})
        asked, held = group[search], group[~search]
        found = _linked(unit_rows(asked["v"].tolist()), unit_rows(held["v"].tolist()), least)
        labels, columns = _forest(found)
        ids, copies = held["id"].to_numpy(), held["copies"].to_numpy()
        any_link, used = found.any(1), found.any(0)
        counts = pd.DataFrame({"id": asked["id"].to_numpy()[any_link], "n": (found @ copies)[any_link], "to": ids[labels[any_link]]})
        return pd.concat([counts, pd.DataFrame({"id": ids[used], "n": 0, "to": ids[columns[used]]})])

    found = stored(data.unionByName(searches).groupBy("cell", "part", "portion").applyInPandas(verify, "id long, n long, to long"), "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    # A vector that shares its component with a different one has at least one link besides its own copies.
    fewest = F.col("copies") + F.col("component").isNotNull().cast("int")
    known = kinds.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "v", F.greatest(F.coalesce("n", F.lit(0)), fewest).alias("n"), F.coalesce("component", "id").alias("component"))
    return rows.join(stored(known, "vector-links"), "v", "left").select(
        "vec_id", F.coalesce(F.col("n") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(False)).alias("kept"))
