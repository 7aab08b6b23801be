"""Whitening against numpy over all rows at once."""

import numpy as np
import pytest

from wardflow.llm import jobs, whitening

SCHEMA = "id long, steps array<long>, n string, label string"


@pytest.mark.parametrize("by_copies", [True, False])
def test_whitened_rows_equal_numpy(spark, by_copies):
    draw = np.random.default_rng(3)
    x = draw.integers(0, 60, (300, 6)) @ draw.integers(-3, 4, (6, 6)) + 1_000_000
    x = np.concatenate([x, np.repeat(x[:1], 200, axis=0)])  # one vector holds two fifths of all rows
    rows = [(i, v, "clash", "kept") for i, v in enumerate(x.tolist())] + [(-1, None, None, None), (-2, [], None, None), (-3, [1], None, None)]
    got = sorted(whitening.whiten(spark.createDataFrame(rows, SCHEMA), "steps", 4, by_copies).collect(), key=lambda r: r.id)
    fit = x if by_copies else np.unique(x, axis=0)
    off = (x - fit.mean(0))
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (off @ axes / np.sqrt(variance))[:, ::-1][:, :4]
    values = np.array([r.whitened for r in got])
    assert [r.id for r in got] == list(range(len(x))) and {r.label for r in got} == {"kept"} and {r.n for r in got} == {len(fit)}
    assert np.allclose(values * np.sign(values[0]), want * np.sign(want[0]), atol=1e-7)
    assert np.allclose(got[0].explained, variance[::-1][:4] / variance.sum()) and got[0].identity_error < 1e-9
    sums = fit.sum(0)
    assert [r.deviation for r in got] == [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]


def test_equal_vectors_have_no_components(spark):
    rows = spark.createDataFrame([(i, [5, 7], "", "") for i in range(3)], SCHEMA)
    assert [(r.whitened, r.deviation) for r in whitening.whiten(rows, "steps").collect()] == [([], 0)] * 3
    assert whitening.whiten(rows.limit(0), "steps").count() == 0


def test_embeddings_with_gaps_are_left_out(spark, scratch):
    vectors = [(1, [0.5, 1.0]), (2, [0.25, -1.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [0.5, 0.1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    rows = jobs.whitened_vectors(spark, scratch).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in (1, 2, 7) for c in (1, 2)]
