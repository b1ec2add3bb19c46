"""Whitening of vectors, from eigenpairs that are updated one direction at a time.

Each task keeps the eigenvalues and eigenvectors of the scatter of the vectors it has seen.
What a batch adds is a sum of rank-one terms, one for each row of its triangular factor and one for
the distance between the means; each term is applied by solving the secular equation.
Tasks' results are combined in a tree in the same way, an eigenpair being a rank-one term too.
A last pass over all vectors projects them on the eigenvectors found and solves
the small problem that remains (Rayleigh-Ritz), which brings them to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import Workspace
from sluice.llm.vectors import scaled_rows, schema_with_id

#: Added to every scaled component.
SHIFT = 1_000_000
#: Partial results that one task combines.
FAN_IN = 32
#: Smaller shares of the largest eigenvalue count as no variance.
NO_VARIANCE = 1e-12


def add_direction(values: np.ndarray, vectors: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``vectors diag(values) vectors' + term term'``."""
    z = vectors.T @ term
    scale = max(values[-1], z @ z)
    if scale == 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    # Deflation: among equal eigenvalues one eigenvector can take the whole term.
    edges = np.flatnonzero(np.diff(values) > 1e-14 * scale) + 1
    for group in np.split(np.arange(len(values)), edges):
        if len(group) > 1 and np.abs(z[group]).max() > 0:
            mirror = z[group].copy()
            mirror[-1] += np.copysign(np.linalg.norm(mirror), mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, group] -= 2 * np.outer(vectors[:, group] @ mirror, mirror)
            z[group] -= 2 * mirror * (mirror @ z[group])
            z[group[:-1]] = 0
            values[group] = values[group].mean()
    live = np.flatnonzero(np.abs(z) > 1e-12 * np.sqrt(scale))
    if not len(live):
        return values, vectors
    d, part = values[live], z[live]
    # Each root lies between two poles; it is kept as its distance from the lower one.
    gap = np.append(np.diff(d), part @ part)
    apart = d[:, None] - d
    low, high = np.zeros(len(d)), gap.copy()
    for _ in range(60):
        middle = (low + high) / 2
        with np.errstate(divide="ignore"):
            above = 1 - (part**2 / (apart + middle[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    root = np.clip((low + high) / 2, np.finfo(float).tiny, np.nextafter(gap, 0))
    from_pole = apart + root[:, None]
    # The term for which the roots are exact keeps the eigenvectors orthogonal.
    np.fill_diagonal(apart, 1)
    exact = np.sqrt(np.abs(from_pole / apart).prod(axis=0)) * np.sign(part)
    turn = exact[:, None] / from_pole.T
    turn /= np.linalg.norm(turn, axis=0)
    vectors[:, live] = vectors[:, live] @ turn
    values[live] = d + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, exact sums and the eigenpairs of the scatter around the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, n: int, sums: np.ndarray, terms: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter around their own mean is the sum of the terms' squares."""
        if self.n and n:
            apart = self.sums / self.n - sums / n
            terms = np.vstack([terms, apart * np.sqrt(self.n * n / (self.n + n))])
        for term in terms:
            self.values, self.vectors = add_direction(self.values, self.vectors, term)
        self.n, self.sums = self.n + n, self.sums + sums

    def pack(self) -> bytes:
        return b"".join([np.int64(self.n).tobytes(), self.sums.tobytes(), self.values.tobytes(), self.vectors.tobytes()])

    @classmethod
    def unpack(cls, data: bytes, size: int) -> Spectrum:
        whole = np.frombuffer(data[:8 * (size + 1)], np.int64)
        rest = np.frombuffer(data[8 * (size + 1):])
        return cls(int(whole[0]), whole[1:], rest[:size].copy(), rest[size:].reshape(size, size).copy())


def _spectra(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            x = scaled_rows(batch.column(0), size)[1] + SHIFT
            if len(x):
                sums = x.sum(axis=0)
                own.add(len(x), sums, np.linalg.qr(x - sums / len(x), mode="r"))
        if own.n:
            yield pa.RecordBatch.from_arrays([pa.array([own.pack()], pa.binary())], names=["state"])
    return run


def _combined_spectra(size: int):
    def combine(states: list[bytes]) -> bytes:
        own = Spectrum.unpack(states[0], size)
        for state in states[1:]:
            other = Spectrum.unpack(state, size)
            own.add(other.n, other.sums, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)
        return own.pack()
    return combine


def _projected_scatter(size: int, mean: np.ndarray, vectors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = (scaled_rows(batch.column(0), size)[1] + SHIFT - mean) @ vectors
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["state"])
    return run


def _added(states: list[bytes]) -> bytes:
    return sum(np.frombuffer(state) for state in states).tobytes()


def _fold(parts: DataFrame, combine: Callable[[list[bytes]], bytes], work: Workspace) -> bytes | None:
    """All partial results combined, at most FAN_IN in one task, in an order that repeats."""
    parts = work.store(parts.select(F.spark_partition_id().cast("long").alias("part"), "state"), "partials")

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("part")
        return pd.DataFrame({"part": [group["part"].iloc[0] // FAN_IN], "state": [combine(list(group["state"]))]})

    left = parts.agg(F.max("part")).first()[0]
    while left:
        parts, left = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(run, "part long, state binary"), left // FAN_IN
    found = parts.collect()
    return bytes(found[0].state) if found else None


@dataclass
class Whitening:
    """What turns vectors into uncorrelated components of variance one."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, column: str = "embedding", size: int = 64) -> Whitening | None:
    """Eigenpairs of the covariance of all usable vectors, largest first; None without any."""
    work = Workspace(vectors.sparkSession, "whitening")
    vectors = vectors.select(column)
    state = _fold(vectors.mapInArrow(_spectra(size), "state binary"), _combined_spectra(size), work)
    if state is None:
        return None
    found = Spectrum.unpack(state, size)
    basis = np.linalg.qr(found.vectors)[0]
    scatter = _fold(vectors.mapInArrow(_projected_scatter(size, found.sums / found.n, basis), "state binary"), _added, work)
    scatter = np.frombuffer(scatter).reshape(size, size) / found.n
    values, turn = np.linalg.eigh(scatter)
    values, turn = np.maximum(values[::-1], 0), turn[:, ::-1]
    real = values > NO_VARIANCE * values[0]
    white = turn[:, real] / np.sqrt(values[real])
    error = np.abs(white.T @ scatter @ white - np.eye(real.sum())).max(initial=0)
    trace = np.trace(scatter)
    return Whitening(found.n, found.sums, np.where(real, values, 0), basis @ turn, values / trace if trace else values, float(error))


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", size: int = 64, components: int = 32) -> DataFrame:
    """One row per usable vector and component, with the vector's whitened value.

    A component c counts as floor(64 * c) + 1,000,000. Returns id, ``component`` (from 1, by
    falling variance), ``n`` (vectors), ``deviation`` (the exact sum of the squares of
    n * x - sum, as a decimal), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the whitened values' covariance is from the
    identity). Where the vectors don't vary, ``whitened`` is null.

    Null vectors and those with another size or with null, NaN or infinite components are
    left out; repeated rows each count. The basis is a matrix of ``size`` by ``size``, which
    each task holds.
    """
    fit = fit_whitening(vectors, column, size)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema_with_id(
            vectors, id_column, "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"))
    keep = min(components, size)
    mean = fit.sums / fit.n
    with np.errstate(divide="ignore"):
        turn = fit.vectors[:, :keep] / np.where(fit.values[:keep] > 0, np.sqrt(fit.values[:keep]), np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled_rows(batch.column(1), size)
            x = x + SHIFT
            high, low = np.divmod(np.abs(fit.n * x - fit.sums), 2**28)
            parts = ((part * other).sum(axis=1).tolist() for part, other in ((high, high), (high, low), (low, low)))
            squares = [(hh << 56) + (hl << 29) + ll for hh, hl, ll in zip(*parts)]
            white = (x - mean) @ turn
            values = pa.array(white.reshape(-1), from_pandas=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(squares, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * keep, pa.int32()), values)], names=[id_column, "deviation", "white"])

    rows = vectors.select(id_column, column).mapInArrow(run, schema_with_id(vectors, id_column, "deviation decimal(38,0), white array<double>"))
    shares = F.array(*[F.lit(float(v)) for v in fit.explained[:keep]])
    return rows.select(id_column, "deviation", F.posexplode("white").alias("place", "whitened")).select(
        id_column, (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
