"""Whitening against numpy on all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from fleet_exposure.llm import queries, whitening

VECTORS = "vec_id long, embedding array<float>, x string, weight int"


def _made_up(width: int, count: int) -> np.ndarray:
    rng = np.random.default_rng(width)
    return (rng.normal(size=(count, width)) @ rng.normal(size=(width, width)) / 4 + 1).astype(np.float32)


def test_components_of_all_rows(spark, tmp_path):
    v = _made_up(7, 300)
    rows = [(k, x.tolist(), "clash", 3) for k, x in enumerate(v)]
    rows += [(1000 + k, v[0].tolist(), "copy", 3) for k in range(150)]
    odd = [None, [1.0, None] + [0.0] * 5, [float("nan")] * 7, [float("inf")] * 7, []]
    rows += [(2000 + k, x, None, None) for k, x in enumerate(odd)]
    spark.createDataFrame(rows, VECTORS).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 4 * 450

    x = np.floor(v.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    for r in got:
        own = x[r["vec_id"] if r["vec_id"] < 1000 else 0]
        assert (r["n"], r["deviation"]) == (n, int(((n * own - total) ** 2).sum()))
        e, axis = values[-r["component"]], vectors[:, -r["component"]]
        assert abs(r["whitened"]) == pytest.approx(abs((own - total / n) @ axis) / e**0.5, abs=1e-9)
        assert r["explained"] == pytest.approx(e / values.sum()) and r["identity_error"] < 1e-9


def test_copies_as_weights(spark):
    v = _made_up(3, 20)
    rows = [(k, v[k % 20].tolist(), None, None) for k in range(50)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=3, by_copies=True).collect()
    scores = np.array([r["scores"] for r in got])
    assert {r["n"] for r in got} == {50}
    assert np.cov(scores.T, bias=True) == pytest.approx(np.eye(3), abs=1e-9)


def test_several_lengths_and_directions_without_variance(spark):
    rows = [(1, [0.5, 0.0]), (2, [0.25, 0.0]), (3, [1.0, 2.0, 3.0]), (4, [1e30, 0.0, 0.0, 0.0]), (5, [-1e30, 1.0, 0.0, 0.0])]
    got = {r["vec_id"]: r for r in whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [abs(s) if s is not None else None for s in got[1]["scores"]] == [1.0, None] and got[1]["explained"] == [1.0, 0.0]
    assert got[1]["deviation"] == (2 * 128 - 192) ** 2
    assert got[3]["scores"] == [None] * 3 and got[3]["explained"] == [0.0] * 3
    assert got[4]["deviation"] is None and abs(got[4]["scores"][0]) == pytest.approx(1)


def test_no_vectors(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
