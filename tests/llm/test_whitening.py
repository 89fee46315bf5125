"""Whitened vectors against numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fanread.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_rank_one_updates(size):
    rng = np.random.default_rng(41)
    values, basis, total = np.zeros(size), np.eye(size), np.zeros((size, size))
    for i in range(150):
        vector = rng.standard_normal(size) * np.logspace(0, -6, size)
        if i % 10 == 3:
            vector[:] = 0
        if i % 10 == 7:
            vector = 3 * np.eye(size)[i % size]
        values, basis = whitening.updated(values, basis, vector)
        total += np.outer(vector, vector)
    assert np.abs(basis * values @ basis.T - total).max() < 1e-12 * np.abs(total).max()
    assert np.abs(basis.T @ basis - np.eye(size)).max() < 1e-12 and (np.diff(values) >= 0).all()


def test_spectra_add_up():
    vectors = np.random.default_rng(42).integers(-50, 50, (90, 6)) + 1_000_000
    parts = []
    for some in np.split(vectors, [1, 30]):
        parts.append(whitening.Spectrum.of(some[0]))
        for vector in some[1:]:
            parts[-1].add_vector(vector)
    for other in parts[1:]:
        parts[0].add(other)
    values = np.linalg.eigvalsh(np.cov(vectors.T, bias=True) * len(vectors))
    assert parts[0].n == len(vectors) and np.allclose(parts[0].values, values, rtol=1e-9)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(43)
    vectors = np.floor(rng.standard_normal((300, 8)) @ rng.standard_normal((8, 8)) * 64).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "clash") for i, v in enumerate([*vectors, *vectors[:200]])]
    rows += [(900, None, ""), (901, [None] * 8, ""), (902, [], ""), (None, vectors[0].tolist(), "")]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, component string").repartition(12)
    got = whitening.whiten(frame, 5).collect()
    fit, n = np.unique(vectors, axis=0), 300
    centred = (n * fit - fit.sum(0)) / n
    values, directions = (a[..., ::-1] for a in np.linalg.eigh(centred.T @ centred / n))
    want = (n * vectors - fit.sum(0)) / n @ directions[:, :5] / np.sqrt(values[:5])
    deviation = ((n * vectors - fit.sum(0)) ** 2).sum(1)
    assert len(got) == 501 * 5 and {r["n"] for r in got} == {n}
    by_id = {(r["vec_id"], r["component"]): r for r in got}
    found = np.array([[by_id[i, k]["whitened"] for k in range(1, 6)] for i in range(300)])
    assert np.abs(found * np.sign(found[0]) - want * np.sign(want[0])).max() < 1e-9
    assert [by_id[i % 500, 1]["deviation"] for i in range(300)] == deviation.tolist() and by_id[None, 2]["whitened"] == by_id[0, 2]["whitened"]
    assert np.allclose([by_id[0, k]["explained"] for k in range(1, 6)], values[:5] / values.sum()) and got[0]["identity_error"] < 1e-9


def test_vectors_without_variance(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert whitening.whiten(frame([])).collect() == []
    assert whitening.whiten(frame([(1, [3, 4]), (2, [3, 4])])).collect() == []
    line = whitening.whiten(frame([(1, [0, 4]), (2, [2, 4]), (3, [7])])).collect()
    assert sorted((r["vec_id"], r["component"], abs(r["whitened"])) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_entries_in_steps(spark):
    rows = [([0.5, -0.01],), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([1e300],), (None,), ([],)]
    steps = whitening.in_steps("v", 64)
    assert [r[0] for r in spark.createDataFrame(rows, "v array<double>").select(steps).collect()] == [[32, -1], None, None, None, None, None, []]
    assert spark.range(1).select(whitening.in_steps(F.array(F.lit(1.5)), 2)).first()[0] == [3]
