"""Spectra and whitened vectors against dense linear algebra."""

import math

import numpy as np
import pytest

from sitescore.llm import whitening
from sitescore.llm.spectrum import Spectrum, rank_one_update

VECTORS = "vec_id long, embedding array<float>, x string, n int"


@pytest.mark.parametrize("seed", range(20))
def test_rank_one_updates(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 20))
    values = np.sort(rng.random(size) * 10.0 ** rng.integers(-3, 4, size))
    if seed % 3 == 0:
        values[: size // 2] = 0
    z = rng.normal(size=size) * (rng.random(size) < 0.8)
    got, vectors = rank_one_update(values, z, 0.7)
    whole = np.diag(values) + 0.7 * np.outer(z, z)
    assert np.allclose(vectors @ np.diag(got) @ vectors.T, whole, atol=1e-12 * max(1, abs(whole).max()))
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)


def test_combined_spectra_equal_one():
    x = np.random.default_rng(0).integers(0, 50, (300, 6)) * [1, 2, 3, 4, 5, 0]
    parts = [Spectrum.empty(6), Spectrum.empty(6)]
    parts[0].add(x[:100])
    parts[1].add(x[100:])
    parts[0].combine(parts[1])
    whole = np.cov(x.T, bias=True) * 300
    assert np.allclose(parts[0].vectors @ np.diag(parts[0].values) @ parts[0].vectors.T, whole, atol=1e-9 * whole.max())
    assert parts[0].sums.tolist() == x.sum(axis=0).tolist() and parts[0].count == 300


def check(vectors: dict[int, list], rows, most=16):
    """``rows`` equal what dense linear algebra gives for ``vectors``."""
    grid = {i: [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for i, v in vectors.items()}
    distinct = np.array(sorted(set(map(tuple, grid.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    got = {(r["vec_id"], r["component"]): r for r in rows}
    assert len(got) == len(rows) == len(vectors) * min(most, distinct.shape[1])
    for k in range(min(most, distinct.shape[1])):
        want = {i: float((np.array(x) - sums / n) @ components[:, k] / np.sqrt(values[k])) for i, x in grid.items()}
        one = max(want, key=lambda i: abs(want[i]))
        sign = np.sign(want[one] * got[one, k + 1]["whitened"])
        for i, x in grid.items():
            r = got[i, k + 1]
            assert r["whitened"] == pytest.approx(sign * want[i], abs=1e-7)
            assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
            assert r["n"] == n and r["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x, sums)) and r["identity_error"] < 1e-9


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = {i: (rng.normal(size=5) * [5, 4, 3, 2, 1]).tolist() for i in range(200)}
    vectors[200] = vectors[0]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0]), (302, [math.nan] + [1.0] * 4), (303, [math.inf] + [1.0] * 4), (304, [1.0] * 3), (305, [])]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in [*vectors.items(), *odd]], VECTORS).repartition(40)
    check(vectors, whitening.whitened_vectors(df).collect())


def test_vectors_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [1.0, 2.0], "x", 1)], VECTORS)
    rows = whitening.whitened_vectors(df).collect()
    assert sorted((r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"]) for r in rows) == [(i, k, 1, 0, None) for i in (1, 2) for k in (1, 2)]
    flat = spark.createDataFrame([(i, [float(i), 2.0], "x", 1) for i in range(3)], VECTORS)
    assert {r["component"] for r in whitening.whitened_vectors(flat).where("whitened IS NULL").collect()} == {2}
    assert whitening.whitened_vectors(df.limit(0)).count() == 0


def test_all_embeddings(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    vectors = {r["vec_id"]: r["embedding"] for r in rows if r["embedding"] is not None and all(c is not None and math.isfinite(c) for c in r["embedding"])}
    check(vectors, whitening.whitened_embeddings(spark, odd).dropDuplicates(["vec_id", "component"]).collect())
