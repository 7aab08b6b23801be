"""Near-duplicate texts and vectors against brute force over rows built here."""

import random

import numpy as np

from wardflow.llm import overlap, vectors
from wardflow.operators.components import connected_components


def components(ids, linked):
    label = {i: i for i in ids}
    while True:
        new = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if new == label:
            return label
        label = new


def made_up_texts():
    """Texts of invented words: copies with more and more changes, a passage that many share, and odd rows."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    passage, texts = [word() for _ in range(30)], []
    for group in range(12):
        base = [word() for _ in range(draw.choice([6, 12, 40, 150]))]
        for changes in range(6):
            own = list(base)
            for _ in range(changes):
                own[draw.randrange(len(own))] = word()
            texts.append(" ".join(own + passage * (group % 3 == 0)))
    return [*texts, texts[0], texts[0].upper(), "", None, "one", "ONE", "one two", " \n "]


def test_components_match_brute_force(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for width, percent in ((3, 90), (5, 80), (2, 50)):
        sets = {i: set(overlap.shingle_set(t, width).tolist()) for i, t in enumerate(texts)}
        expected = components(list(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.linked_texts(rows, width, percent, block=20).collect()}
        assert got == {i: (len(sets[i]), expected[i]) for i in sets}


def test_one_text_of_each_group_stays(spark):
    same = "some words that stand here more than once in this table"
    rows = spark.createDataFrame([(1, same, "a"), (1, same, "a"), (2, same, "b"), (3, None, "c"), (None, same, "d"), (4, "other", "e")],
                                 "doc_id long, text string, component_id string")
    kept = overlap.one_of_each(rows)
    assert kept.columns == rows.columns
    assert sorted(r.component_id for r in kept.collect()) == ["a", "c", "d", "e"]
    assert overlap.one_of_each(rows.limit(0)).count() == 0


def test_every_link_between_sets_is_found():
    draw = np.random.default_rng(0)
    sets = [np.unique(draw.integers(0, 60, 40).astype(np.uint64)) for _ in range(60)]
    root = list(range(60))
    for a, b in overlap.t_occurrence(sets, 50):
        root = [root[b] if r == root[a] else r for r in root]
    expected = components(range(60), lambda i, j: 2 * len(np.intersect1d(sets[i], sets[j])) >= len(np.union1d(sets[i], sets[j])))
    assert all((root[i] == root[j]) == (expected[i] == expected[j]) for i in range(60) for j in range(60))


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 8))
    found = [(centres[i % 20] + draw.normal(scale=0.15, size=8)).tolist() for i in range(200)]
    found += [found[0], [2 * x for x in found[0]], None, [0.0] * 8, [None] * 8, [float("nan")] * 8, [], [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(found)), "vec_id long, embedding array<double>")
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(found) if v and None not in v and np.isfinite(v).all() and any(v)}
    near = lambda i, j: i != j and i in good and j in good and len(good[i]) == len(good[j]) and good[i] @ good[j] >= 0.95
    ids = range(len(found))
    expected = components(ids, near)
    got = {r.vec_id: r for r in vectors.near_vectors(rows, 0.95, block=30).collect()}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {
        i: (sum(near(i, j) for j in ids), expected[i], expected[i] == i) for i in ids}
    assert vectors.near_vectors(rows.limit(0)).count() == 0


def test_cells_are_visited_nearest_first():
    draw = np.random.default_rng(2)
    first, second = draw.random(6), draw.random(9)
    sums = first[:, None] + second
    for count in (1, 7, 54, 80):
        cells = vectors.nearest_cells(first, second, count)
        assert len(set(cells)) == min(count, 54)
        assert np.allclose([sums[c] for c in cells], np.sort(sums.ravel())[:count])
    assert [abs(vectors.cells_until(first, second, *c) - n) <= 1 for n, c in enumerate(vectors.nearest_cells(first, second, 54), 1)] == [True] * 54


def test_many_small_cells_keep_the_promised_recall(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(600, 16))
    found = np.repeat(centres, 3, axis=0) + draw.normal(scale=0.18, size=(1800, 16))
    unit = found / np.linalg.norm(found, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(found)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(rows, 0.95, cell=10, block=50).collect()}
    assert all(got[i] <= n for i, n in enumerate(true))
    assert true.sum() > 500 and sum(got.values()) >= 0.98 * true.sum()


def test_near_copies_under_one_key_give_one_pair_each(spark):
    """The pair is one for the whole table; equal keys don't give it again."""
    draw = np.random.default_rng(4)
    base, other = (np.unique(draw.integers(1, 2 ** 63, 400).astype(np.uint64)) for _ in range(2))
    sets = [np.sort(np.append(np.delete(base, draw.integers(0, 400, 4)), np.uint64(i + 1))) for i in range(30)] + [other]
    keys = np.repeat(np.array([5, 9], np.uint64), 31)
    pairs = overlap.pairs_under_keys(keys, np.tile(np.arange(31), 2), np.tile(overlap.family_signs(sets), 2))
    assert pairs["sure"].sum() == 0
    signed = spark.createDataFrame(list(enumerate(overlap.family_signs(sets).view(np.int64).tolist())), "id long, signs long")
    linked = connected_components(overlap.family_links(signed)).where("node != component").collect()
    assert sorted(linked) == [(i, 0) for i in range(1, 30)]
    checked = pairs[~pairs["sure"]]
    assert sorted(checked["b"]) == list(range(30)) and set(checked["a"]) == {30}


def test_texts_with_one_common_passage_are_no_family():
    """A third of each made-up set is common to all; linking them unchecked would make one large group."""
    draw = np.random.default_rng(5)
    passage = draw.integers(1, 2 ** 63, 100).astype(np.uint64)
    sets = [np.unique(np.append(passage, draw.integers(1, 2 ** 63, 200).astype(np.uint64))) for _ in range(40)]
    pairs = overlap.pairs_under_keys(np.full(40, 5, np.uint64), np.arange(40), overlap.family_signs(sets))
    assert pairs["sure"].sum() < 10
    signs = overlap.family_signs(sets, np.sort(passage))
    assert len(set(overlap.families(signs))) == 40


def test_near_copies_are_not_found_again_under_every_key():
    """Tasks see different keys, so a pair that each of them reports grows with their number."""
    draw = np.random.default_rng(6)
    base = np.unique(draw.integers(1, 2 ** 63, 400).astype(np.uint64))
    sets = [np.delete(base, draw.integers(0, 400, 8)) for _ in range(20)]
    keys, owner = overlap.meeting_keys(sets, 80, np.empty(0, np.uint64))
    signs = overlap.family_signs(sets)[owner]
    tasks = [keys % np.uint64(30) == task for task in range(30)]
    assert sum(len(overlap.pairs_under_keys(keys[t], owner[t], signs[t])) for t in tasks) < 20
