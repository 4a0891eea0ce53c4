"""Whitening against direct matrix algebra, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, n string"


def direct(vectors: np.ndarray):
    whole = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in v] for v in vectors], object)
    n, sums = len(whole), whole.sum(0)
    exact = n * whole - sums
    variances, axes = np.linalg.eigh((exact.T @ exact / n**3).astype(float))
    whitened = (exact / n).astype(float) @ axes[:, ::-1] / np.sqrt(variances[::-1])
    return (exact**2).sum(1), whitened, variances[::-1] / variances.sum()


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_components_match_matrix_algebra(spark, scale):
    random = np.random.default_rng(3)
    vectors = (scale * random.normal(size=(200, 5)) @ random.normal(size=(5, 5))).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 5, "x"), (903, [float("-inf")] * 5, "x")]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(4)
    found = whiten(rows, components=3).toPandas()
    deviation, whitened, explained = direct(vectors)
    assert len(found) == 600 and set(found.n) == {200} and found.identity_error.max() < 1e-9
    for component, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        assert [int(d) for d in part.deviation] == deviation.tolist()
        expected = whitened[:, component - 1]
        assert np.allclose(part.whitened * np.sign(part.whitened.iloc[0]), expected * np.sign(expected[0]), atol=1e-8)
        assert part.explained.iloc[0] == pytest.approx(explained[component - 1])


def test_short_vectors_are_filled_and_constant_components_are_null(spark):
    found = whiten(spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [2.0], ""), (3, [3.0], ""), (3, [3.0], "")], SCHEMA))
    rows = {(r.vec_id, r.component): r for r in found.collect()}
    assert found.count() == 8 and rows[1, 1].whitened is not None and rows[1, 2].whitened is None
    alone = whiten(spark.createDataFrame([(1, [1.0, 2.0], "")], SCHEMA)).collect()
    assert [(r.component, int(r.deviation), r.whitened, r.explained, r.identity_error) for r in alone] == [(1, 0, None, None, None), (2, 0, None, None, None)]


def test_no_vectors_give_an_empty_result(spark):
    for rows in ([], [(1, None, "")], [(1, [], "")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
