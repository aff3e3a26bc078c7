"""Whitening of embeddings by covariances that come from variances alone.

For two dimensions a and b, var(a + b) - var(a) - var(b) = 2 cov(a, b). Tasks therefore add up squares of
centred values only, for every dimension and for the sum of every pair. Entries are scaled to integers
first, so these sums are exact and don't depend on how rows are dealt out. The eigenvectors of the
covariance, each divided by its standard deviation, make the whitened dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlake.llm import frames

#: Scaled entries have to stay below this size; above it a double has no place for units.
LARGEST_ENTRY = float(1 << 53)
#: Share of the whole variance that a component needs, to be more than rounding.
LEAST_VARIANCE = 1e-12


class Whitening(NamedTuple):
    rows: int  # distinct vectors that were fitted
    centre: np.ndarray  # mean of each dimension, rounded to an integer
    rest: list[int]  # sum over the rows of what is left after subtracting the centre
    axes: np.ndarray  # one column for each component, divided by its standard deviation
    explained: list[float]  # share of the variance

    def deviation(self, centred: np.ndarray) -> np.ndarray:
        """Sum over dimensions of (rows * entry - sum of the dimension)^2, as Python integers."""
        rest = np.array(self.rest, dtype=object)
        crossed = _exact(centred, max(map(abs, self.rest)) * centred.shape[1]) @ rest
        return (self.rows ** 2 * _squares(centred).astype(object) - 2 * self.rows * crossed.astype(object)
                + int((rest ** 2).sum()))

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred - np.array([r / self.rows for r in self.rest])) @ self.axes


def _exact(values: np.ndarray, factor: int) -> np.ndarray:
    """The values as 64-bit integers if `factor` times the largest fits them, else as Python integers."""
    peak = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return values if peak * factor < 1 << 62 else values.astype(object)


def _squares(values: np.ndarray) -> np.ndarray:
    peak = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    values = _exact(values, peak * values.shape[1])
    return (values * values).sum(axis=1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("entries").flatten().to_numpy().reshape(batch.num_rows, -1)


def _entry_sums(rows: np.ndarray) -> np.ndarray:
    return _exact(rows, len(rows)).sum(axis=0)


def _pair_square_sums(rows: np.ndarray) -> np.ndarray:
    """Sums over the rows of x_a^2 for every dimension a, each followed by those of (x_a + x_b)^2 for b > a."""
    peak = max(int(rows.max(initial=0)), -int(rows.min(initial=0)))
    rows = _exact(rows, 4 * peak * len(rows))
    sums = []
    for a in range(rows.shape[1]):
        pairs = rows[:, a:] + rows[:, a:a + 1]
        pairs[:, 0] = rows[:, a]
        sums.append((pairs * pairs).sum(axis=0))
    return np.concatenate(sums)


def _summed(fit: DataFrame, sums: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact totals over all rows of the numbers that `sums` makes of a batch."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sums(_matrix(batch)).astype(object)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()),
                                   "total": pa.array(total.tolist(), pa.decimal128(38, 0))})

    totals = fit.select("entries").mapInArrow(add, "place int, total decimal(38,0)")
    found = totals.groupBy("place").agg(F.sum("total").cast("decimal(38,0)").alias("total")).orderBy("place").collect()
    return [int(r.total) for r in found]


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Components of the rows of `fit` (column `entries`, arrays of long of one length); None without any variance."""
    rows = fit.count()
    if not rows:
        return None
    sums = _summed(fit, _entry_sums)
    centre = np.array([(2 * s + rows) // (2 * rows) for s in sums], dtype=np.int64)
    rest = [s - rows * int(c) for s, c in zip(sums, centre)]
    squares = iter(_summed(fit, lambda x: _pair_square_sums(x - centre)))
    # rows^2 times the variances of single dimensions (on the diagonal) and of sums of two
    variance = np.zeros((len(sums), len(sums)), dtype=object)
    for a in range(len(sums)):
        for b in range(a, len(sums)):
            mean = rest[a] + (rest[b] if b > a else 0)
            variance[a, b] = rows * next(squares) - mean * mean
    covariance = np.zeros(variance.shape)
    for a in range(len(sums)):
        covariance[a, a] = variance[a, a] / rows ** 2
        for b in range(a + 1, len(sums)):
            crossed = variance[a, b] - variance[a, a] - variance[b, b]
            covariance[a, b] = covariance[b, a] = crossed / (2 * rows ** 2)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    whole = float(np.trace(covariance))
    kept = values > LEAST_VARIANCE * whole
    if not kept.any():
        return None
    return Whitening(rows, centre, rest, vectors[:, kept] / np.sqrt(values[kept]), (values[kept] / whole).tolist())


def whiten(embeddings: DataFrame, scale: int = 256, components: int = 4) -> DataFrame:
    """The first whitened dimensions of every vector, fitted on the distinct vectors.

    An entry c counts as the integer floor(scale * c). Rows (vec_id, embedding) are left out if the vector is
    null or empty, holds a null, NaN, infinite or huge entry (2^53 and more once scaled), or has another
    length than most vectors. Other rows stay, with their vec_id whatever it is, repeated or null; further
    columns are ignored. Components without variance are left out, so an empty table, a single vector or
    equal vectors give an empty result.

    One row for each vector and component: vec_id, component (from 1, by falling variance), n (vectors
    fitted), deviation (sum over dimensions of (n * entry - sum of the dimension)^2, exact, up to 38 digits),
    whitened, explained (the component's share of all variance), identity_error (largest difference between
    the measured covariance of the whitened vectors and the identity).
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda c: c * scale)
    usable = F.forall("scaled", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY))
    vectors = (embeddings.select("vec_id", scaled.alias("scaled")).where((F.size("scaled") > 0) & usable)
               .select("vec_id", F.transform("scaled", lambda c: F.floor(c)).alias("entries")))
    lengths = vectors.groupBy(F.size("entries").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    vectors = vectors.where(F.size("entries") == (usual.length if usual else 0))
    fit = frames.saved(vectors.select("entries").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components)
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model and batch.num_rows:
                centred = _matrix(batch) - model.centre
                found = model.project(centred)
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id"),
                    "deviation": pa.array(model.deviation(centred).tolist(), pa.decimal128(38, 0)),
                    "whitened": pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(
                        pa.list_(pa.float64()))})

    with_ids = lambda rows, vec_id: rows.select(vec_id.cast("long").alias("vec_id"), "entries")
    error = 0.0
    if model:
        places = range(len(model.explained))
        measured = with_ids(fit, F.lit(None)).mapInArrow(project, schema).agg(*[
            F.abs(F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) - float(a == b))
            for a in places for b in places if a <= b]).first()
        error = max(measured)
    return (with_ids(vectors, F.col("vec_id")).mapInArrow(project, schema)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened"))
            .select("vec_id", (F.col("_place") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"),
                    "deviation", "whitened",
                    F.element_at(F.lit(model.explained if model else [0.0]), F.col("_place") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored embeddings in their first four whitened dimensions; a deviation too large for a long is null."""
    return whiten(frames.read(spark, data_dir, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation AS bigint)"))
