"""Whitening of vectors by incremental eigendecomposition.

Every partition keeps the eigenvectors of the vectors that it has seen and
corrects them for each new one, a centred rank-one update whose eigenvalues
solve a secular equation. The partitions' spectra are combined pair by pair in
a tree of tasks, again by rank-one updates. The covariance is then projected on
the eigenvectors found, in one pass over all vectors (Rayleigh-Ritz), which
removes what rounding has left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanread.llm.tables import materialize, runs

EPS = np.finfo(float).eps
#: Roots are close enough once a step moves them by less than this share; the next step would double the digits.
CLOSE = 1e-7
#: So many spectra are combined by one task.
FAN_IN = 8
SPECTRUM = "part int, n long, mean binary, values binary, basis binary"


def in_steps(vector: str, steps: int) -> Column:
    """Entries as whole numbers of 1 / ``steps``, rounded down; null for a vector with an entry that is null, not finite or too large."""
    numbers = F.transform(vector, lambda c: c.cast("double") * steps)
    sound = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**52))
    return F.when(sound, F.transform(numbers, lambda c: F.floor(c)))


def secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and -vectors of diag(poles) + outer(z, z), for rising poles and no zero in z.

    Each root lies between its pole and the next one. It is kept as a distance
    from the nearer of the two, so that no digits are lost beside a pole. Steps
    replace the sums of either side by one pole each and are halved into the
    bracket if they leave it.
    """
    m, weight = len(poles), z * z
    ends = np.append(poles[1:], poles[-1] + weight.sum())
    middle = 1 + (weight[:, None] / (poles[:, None] - (poles + ends) / 2)).sum(0)
    near_next = (middle < 0) & (np.arange(m) < m - 1)
    origin = np.where(near_next, ends, poles)
    distance = poles[:, None] - origin
    low, high = poles - origin, ends - origin
    high[-1] = weight.sum() * (1 + 8 * EPS)
    at, sides = (low + high) / 2, np.stack([np.tri(m).T, np.tri(m, k=-1)])
    following = np.append(np.diagonal(distance, -1), np.inf)
    with np.errstate(all="ignore"):
        for _ in range(60):
            gaps = distance - at
            terms = weight[:, None] / gaps
            value = 1 + terms.sum(0)
            left, right = np.einsum("ij,sij->sj", terms / gaps, sides)
            low, high = np.where(value < 0, at, low), np.where(value > 0, at, high)
            a, b = gaps.diagonal(), following - at
            c, q = value - a * left - b * right, a * b * value
            p = a * c + b * c + a * a * left + b * b * right
            r = np.sqrt(np.abs(p * p - 4 * q * c))
            move = np.where(p > 0, 2 * q / (p + r), (p - r) / (2 * c))
            move[-1] = a[-1] + left[-1] * a[-1] ** 2 / (value[-1] - a[-1] * left[-1])
            settled = np.abs(move) <= CLOSE * np.abs(at)
            after = at + move
            at = np.where((after > low) & (after < high) | settled, after, (low + high) / 2)
            if settled.all():
                break
    # The vector z for which these roots are exact gives eigenvectors at right angles.
    gaps = distance - at
    others = poles - poles[:, None]
    np.fill_diagonal(others, 1)
    fitted = np.copysign(np.sqrt(np.abs(np.prod(gaps / others, 1))), z)
    vectors = fitted[:, None] / gaps
    return origin + at, vectors / np.linalg.norm(vectors, axis=0)


def updated(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and -vectors of a matrix, given by its own, after outer(vector, vector) is added.

    Directions that the vector hardly has, and all but one of those with equal
    eigenvalues, stay as they are (deflation).
    """
    z, basis = vector @ basis, basis.copy()
    size = np.sqrt(z @ z)
    least = 8 * EPS * max(values[-1], size * size)
    live = np.abs(z) * size > least
    there = np.flatnonzero(live)
    for k in np.flatnonzero(np.diff(values[there]) <= least):
        a, b = there[k], there[k + 1]
        r = np.hypot(z[a], z[b])
        c, s = z[b] / r, z[a] / r
        basis[:, a], basis[:, b] = c * basis[:, a] - s * basis[:, b], s * basis[:, a] + c * basis[:, b]
        z[b], live[a] = r, False
    if not live.any():
        return values, basis
    values = values.copy()
    values[live], turn = secular(values[live], z[live])
    basis[:, live] = basis[:, live] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


class Spectrum:
    """Number and mean of some vectors, and the eigenvalues and -vectors of their centred sum of squares."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, basis: np.ndarray):
        self.n, self.mean, self.values, self.basis = n, mean, values, basis

    @classmethod
    def of(cls, vector: np.ndarray) -> Spectrum:
        return cls(1, vector.astype(float), np.zeros(len(vector)), np.eye(len(vector)))

    def add(self, other: Spectrum) -> None:
        """Takes in other vectors: one update for each direction that they have, and one for the distance of the means."""
        n, apart = self.n + other.n, other.mean - self.mean
        for value, direction in zip(other.values, other.basis.T):
            if value > 0:
                self.values, self.basis = updated(self.values, self.basis, np.sqrt(value) * direction)
        self.add_direction(apart, other.n, n)

    def add_vector(self, vector: np.ndarray) -> None:
        self.add_direction(vector - self.mean, 1, self.n + 1)

    def add_direction(self, apart: np.ndarray, more: int, n: int) -> None:
        self.values, self.basis = updated(self.values, self.basis, np.sqrt(self.n * more / n) * apart)
        self.mean, self.n = self.mean + apart * (more / n), n

    def batch(self, part: int) -> pa.RecordBatch:
        state = [a.tobytes() for a in (self.mean, self.values, self.basis)]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([self.n]), *(pa.array([s], pa.binary()) for s in state)], ["part", "n", "mean", "values", "basis"])

    @classmethod
    def read(cls, row) -> Spectrum:
        mean, values, basis = (np.frombuffer(row[k]) for k in ("mean", "values", "basis"))
        return cls(row["n"], mean, values, basis.reshape(len(mean), -1))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``vector``, all of whose rows have the same length."""
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: the spectrum of the task's vectors."""
    found = None
    for batch in batches:
        for vector in matrix(batch) if batch.num_rows else ():
            if found is None:
                found = Spectrum.of(vector)
            else:
                found.add_vector(vector)
    if found:
        yield found.batch(TaskContext.get().partitionId())


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow over rows sorted by ``part``: one spectrum for each part."""
    for rows in runs(batches, ["part"]):
        found = Spectrum.read(rows[0])
        for row in rows[1:]:
            found.add(Spectrum.read(row))
        yield found.batch(rows[0]["part"])


def spectrum(fit: DataFrame) -> Spectrum:
    """The spectrum of all rows of ``fit``; only the last one reaches the driver."""
    parts = materialize(fit.mapInArrow(decompose, SPECTRUM))
    while len(last := parts.limit(2).collect()) > 1:
        fewer = parts.withColumn("part", F.expr(f"part div {FAN_IN}").cast("int"))
        parts = materialize(fewer.repartition("part").sortWithinPartitions("part").mapInArrow(combine, SPECTRUM))
    return Spectrum.read(last[0])


class Centre:
    """The exact mean of ``n`` vectors of whole numbers with the sums ``sums``."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums])
        self.rest = np.array([s % n for s in sums])

    def times_n(self, vectors: np.ndarray) -> np.ndarray:
        """n times the distances from the mean, as whole numbers."""
        return (vectors - self.whole) * self.n - self.rest


def covariance(fit: DataFrame, centre: Centre, basis: np.ndarray) -> np.ndarray:
    """The covariance of all rows of ``fit``, centred and then projected on the columns of ``basis``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            if batch.num_rows:
                projected = centre.times_n(matrix(batch)) / centre.n @ basis
                total += projected.T @ projected
        yield pa.RecordBatch.from_pydict({"squares": [total.ravel()]})

    each = fit.mapInArrow(run, "squares array<double>").select(F.posexplode("squares").alias("at", "square"))
    total = np.zeros(basis.shape[1] ** 2)
    for at, square in each.groupBy("at").agg(F.sum("square")).collect():
        total[at] = square
    return total.reshape(basis.shape[1], -1) / centre.n


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitens ``vectors`` (vec_id, vector), whose entries are whole numbers, see ``in_steps``.

    The components are fitted to each distinct vector once, so copies do not
    shift them. Returns a row for each vector and component with any variance,
    at most ``components`` of them: vec_id, component (from 1, by falling
    variance), n (distinct vectors), deviation (n * n times the squared
    distance from the mean, exact; null beyond a long), whitened, explained
    (share of all variance) and identity_error (how far the covariance of the
    whitened vectors is from the identity at most). Null vectors and those with
    null entries are left out, repeated rows are whitened each. Vectors of
    different lengths are whitened apart from each other.
    """
    rows = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda c: c.isNotNull()))
    whitened = rows.select("vec_id", F.lit(0).alias("component"), *(F.lit(None).cast(t).alias(c) for c, t in OUTPUT.items())).limit(0)
    lengths = [r[0] for r in rows.select(F.size("vector")).distinct().collect()]
    for length in lengths:
        if length:
            whitened = whitened.unionByName(_whiten(rows.where(F.size("vector") == length), length, components))
    return whitened


OUTPUT = {"n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}


def _whiten(rows: DataFrame, length: int, components: int) -> DataFrame:
    fit = materialize(rows.select("vector").distinct())
    n = fit.count()
    sums = dict(fit.select(F.posexplode("vector").alias("at", "entry")).groupBy("at").agg(F.sum(F.col("entry").cast("decimal(38,0)"))).collect())
    centre = Centre(n, [int(sums[i]) for i in range(length)])
    basis = np.linalg.qr(spectrum(fit).basis)[0]
    values, turn = np.linalg.eigh(covariance(fit, centre, basis))
    values, directions = values[::-1], (basis @ turn)[:, ::-1]
    kept = min(components, int((values > length * EPS * values[0]).sum()) if values[0] > 0 else 0)
    scaled = directions[:, :kept] / np.sqrt(values[:kept])
    error = float(np.abs(covariance(fit, centre, scaled) - np.eye(kept)).max()) if kept else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = centre.times_n(matrix(batch))
                exact = np.square(apart.astype(float)).sum(1) < 2.0**62
                deviation = pa.array(np.square(apart).sum(1), mask=~exact)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, pa.array(list(apart / centre.n @ scaled))], ["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    projected = rows.mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")
    explained = F.array(*(F.lit(float(v / values.sum())) for v in values[:kept])).cast("array<double>")
    each = projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
