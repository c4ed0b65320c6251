"""Whitening against plain numpy on all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from sokoni.llm.whitening import eigenvectors, whitened_components

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("values", [[5.0, 3, 1], [1.0] * 6, [4.0, 4, 4, 1, 1, 0], [1e6, 1, 1e-6, 0], list(np.geomspace(1e4, 1e-3, 90))])
def test_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    a = turn * values @ turn.T
    found, vectors = eigenvectors((a + a.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * max(values))


def test_whitens_like_numpy(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20))).astype(np.float32)
    rows = [(i, v.tolist(), "c") for i, v in enumerate(data)]
    bad = [(900, None, "c"), (901, [], "c"), (902, [None] * 20, "c"), (903, [float("nan")] * 20, "c"), (904, [float("inf")] * 20, "c"), (905, [1.0], "c")]
    again = [(1000 + i, data[3].tolist(), "c") for i in range(200)] + rows[:2]
    found = whitened_components(spark.createDataFrame(rows + bad + again, SCHEMA)).toPandas()
    assert len(found) == (300 + 202) * 16

    x = np.floor(data.astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ vectors[:, ::-1] / np.sqrt(values[::-1])
    first = found.drop_duplicates(["vec_id", "component"]).set_index(["component", "vec_id"])
    for k in range(1, 17):
        got = first.loc[k].loc[range(300), "whitened"].to_numpy()
        assert np.allclose(got * np.sign(got[0] * expected[0, k - 1]), expected[:, k - 1], atol=1e-8)
        assert np.allclose(first.loc[k]["explained"], values[-k] / values.sum())
    assert set(found["n"]) == {n}
    assert first.loc[1].loc[range(300), "deviation"].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert found["identity_error"].max() < 1e-9
    assert first.loc[1].loc[1000, "whitened"] == first.loc[1].loc[3, "whitened"]


@pytest.mark.parametrize("rows", [[], [(1, None, "c")], [(1, [1.0, 2.0], "c")] * 3])
def test_nothing_varies(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_fewer_directions_than_components(spark):
    rows = [(i, [float(i), float(-i), 0.0], "c") for i in range(9)]
    found = whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 9 and {r["component"] for r in found} == {1}
