"""Clusters and whitened components against plain loops and a direct eigendecomposition."""

import hashlib
import math
import random

import numpy as np
import pytest

from sluice.llm.clusters import cluster_vectors
from sluice.llm.whitening import Spectrum, add_direction, whiten


def rows(n, size, seed=3):
    """Made-up vectors in a few clumps, with copies, and some that can't be used."""
    rng = random.Random(seed)
    clumps = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    out = [(i, [c + rng.gauss(0, 0.2) * (1 + j) for j, c in enumerate(clumps[i % 5])]) for i in range(n)]
    out += [(n + i, out[0][1]) for i in range(20)]
    bad = [None, [], [0.5] * (size - 1), [None] + [0.5] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    return out, [(10**6 + i, v) for i, v in enumerate(bad)]


def table(spark, data, parts=3):
    return spark.createDataFrame(data, "vec_id long, embedding array<double>").selectExpr("*", "'x' as cluster", "1 as id", "2 as n").repartition(parts)


def looped(data, size, clusters, rounds):
    points = {i: [math.floor(64 * x) for x in v] for i, v in data}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        home = {i: nearest(x)[1] for i, x in points.items()}
        groups = [[x for i, x in points.items() if home[i] == k] for k in range(len(centroids))]
        centroids = [[sum(v) // len(g) for v in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {i: nearest(x) for i, x in points.items()}, centroids


@pytest.mark.parametrize("clusters, rounds", [(4, 3), (16, 1), (300, 2)])
def test_clusters_equal_a_plain_loop(spark, clusters, rounds):
    good, bad = rows(200, 6)
    found = cluster_vectors(table(spark, good + bad), size=6, clusters=clusters, rounds=rounds).collect()
    expected, centroids = looped(good, 6, clusters, rounds)
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected and len(found) == len(good)
    for r in found:
        assert r.centroid == centroids[r.cluster]
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)


def test_tables_without_usable_vectors(spark):
    _, bad = rows(1, 6)
    for data in ([], bad):
        assert cluster_vectors(table(spark, data), size=6).count() == 0
        assert whiten(table(spark, data), size=6).count() == 0


def test_a_component_beyond_exact_sums_is_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(table(spark, [(1, [1e12, 0.0])]), size=2).collect()


def test_directions_keep_eigenpairs_right():
    rng = np.random.default_rng(5)
    values, vectors, whole = np.zeros(7), np.eye(7), np.zeros((7, 7))
    terms = [*rng.normal(size=(6, 7)), np.zeros(7), np.eye(7)[0], np.eye(7)[0], 1e-9 * np.ones(7), *rng.normal(size=(30, 7)) * 1000]
    for term in terms:
        values, vectors = add_direction(values, vectors, term)
        whole += np.outer(term, term)
        assert np.allclose(vectors.T @ vectors, np.eye(7), atol=1e-10)
        assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-9 * max(1, np.trace(whole)))


def test_spectra_of_parts_add_up():
    rng = np.random.default_rng(6)
    parts = [rng.integers(-50, 50, size=(n, 5)) for n in (1, 40, 3)]
    whole = Spectrum.empty(5)
    for part in parts:
        whole.add(len(part), part.sum(axis=0), part - part.mean(axis=0))
    every = np.vstack(parts)
    apart = every - every.mean(axis=0)
    assert np.allclose(whole.values, np.linalg.eigvalsh(apart.T @ apart), rtol=1e-9)
    again = Spectrum.unpack(whole.pack(), 5)
    assert again.n == 44 and (again.sums == every.sum(axis=0)).all() and (again.vectors == whole.vectors).all()


@pytest.mark.parametrize("parts", [1, 40])
def test_whitened_values_equal_a_direct_eigendecomposition(spark, parts):
    good, bad = rows(300, 6)
    found = whiten(table(spark, good + bad, parts), size=6, components=4).collect()
    x = np.floor(64 * np.array([v for _, v in good])) + 1_000_000
    apart = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(x))
    white = (apart @ vectors / np.sqrt(values))[:, ::-1]
    place = {i: k for k, (i, _) in enumerate(good)}
    ours = np.zeros((len(good), 4))
    for r in found:
        ours[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == len(good) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum(), rel=1e-9)
        assert int(r.deviation) == sum(int(v) ** 2 for v in len(x) * x[place[r.vec_id]].astype(int) - x.sum(axis=0).astype(int))
    assert len(found) == 4 * len(good)
    assert np.allclose(ours * np.sign((ours * white[:, :4]).sum(axis=0)), white[:, :4], atol=1e-8)


def test_directions_without_variance_have_no_value(spark):
    found = whiten(table(spark, [(1, [0.5, 1.0]), (2, [0.5, 2.0]), (3, [0.5, 2.0])]), size=2).collect()
    assert all((r.whitened is None) == (r.component == 2) for r in found) and found[0].identity_error < 1e-12
