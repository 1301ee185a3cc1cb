"""Whitening of embeddings from exact integer statistics.

Entries become fixed-point integers.  Each dimension's integers are cut into
bit planes, and a plane is packed over the rows, 64 rows to a machine word: a
cross-product of two dimensions is then a sum of popcounts of ANDed words, each
weighted by its planes' place values.  All sums are exact, so the result doesn't
depend on how rows are dealt out, and the covariance is centred before anything
is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.session import ensure_checkpoint_dir

#: An entry c becomes floor(SCALE * c) + ORIGIN.
SCALE, ORIGIN = 64, 1_000_000
#: Entries of this size or more don't fit the integers.
LIMIT = 2**24
#: Rows packed at a time.
ROWS = 1 << 14
#: Place values from this bit on are summed apart, so that no sum overflows.
HALF = 31
#: Least variance of a component, as a part of the total.
LEAST = 1e-12
COLUMNS = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """(dimension, bit, word): the bits of non-negative integers (row,
    dimension), each packed over the rows."""
    rows = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    rows[: len(values)] = values
    planes = rows.T[:, None, :] >> np.arange(bits)[None, :, None] & 1
    return np.packbits(planes.astype(np.uint8), axis=2).view(np.uint64)


def cross_products(planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all rows of the products of two dimensions: (low, high) with
    the sum being low + high * 2**HALF, for each pair with first <= second."""
    dimensions, bits, _ = planes.shape
    place = np.add.outer(np.arange(bits), np.arange(bits))
    low = np.where(place < HALF, 1 << np.minimum(place, HALF), 0)
    high = np.where(place >= HALF, 1 << np.maximum(place - HALF, 0), 0)
    out = np.zeros((2, dimensions, dimensions), np.int64)
    for first in range(dimensions):
        both = np.zeros((dimensions - first, bits, bits), np.int64)
        for bit in range(bits):
            both[:, bit] = np.bitwise_count(planes[first:] & planes[first, bit]).sum(axis=2, dtype=np.int64)
        out[:, first, first:] = (both * low).sum(axis=(1, 2)), (both * high).sum(axis=(1, 2))
    return out[0], out[1]


def _scatter(least: int, bits: int, size: int):
    """Each task's row count (first = second = -1), sums (second = -1) and
    cross-products of the integers less ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, low, high = 0, np.zeros(size, np.int64), 0, 0
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                values = _matrix(batch["x"].slice(start, ROWS)) - least
                products = cross_products(bit_planes(values, bits))
                count, sums, low, high = count + len(values), sums + values.sum(axis=0), low + products[0], high + products[1]
        if count:
            first, second = np.triu_indices(size)
            none = np.full(size, -1)
            yield pa.record_batch({
                "first": np.concatenate([[-1], np.arange(size), first]).astype(np.int32), "second": np.concatenate([[-1], none, second]).astype(np.int32),
                "low": np.concatenate([[count], sums, low[first, second]]), "high": np.concatenate([[0], none * 0, high[first, second]])})
    return run


def _moments(distinct: DataFrame, size: int) -> tuple[int, int, list[int], dict[tuple[int, int], int]]:
    """Number of vectors, their least entry, and the exact sums and
    cross-products of what the entries are above it."""
    least, most = distinct.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()
    parts = distinct.mapInArrow(_scatter(least, max(1, (most - least).bit_length()), size), "first int, second int, low long, high long")
    total = F.sum(F.col("low").cast("decimal(38,0)")) + F.sum(F.col("high").cast("decimal(28,0)")) * F.lit(2**HALF)
    found = {(r[0], r[1]): int(r[2]) for r in parts.groupBy("first", "second").agg(total).collect()}
    return found[-1, -1], least, [found[i, -1] for i in range(size)], found


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Coordinates of each vector on the leading principal components, scaled
    to unit variance: one row per vector and component, with all columns of
    ``COLUMNS`` beside ``vec_id``.

    ``n`` different integer vectors are fitted.  ``deviation`` is the exact
    squared distance of n times the vector from their sum, ``explained`` the
    component's part of the total variance, and ``identity_error`` how far the
    covariance of the fitted vectors' coordinates is from the identity.

    The table has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, or hold a null, a non-finite entry or one of ``LIMIT``
    or more, take no part, nor do those of another length than most.  Repeated
    ids are kept, repeated vectors fitted once.  Directions without variance are
    no components, so a table with a single vector gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    sound = f"embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < {LIMIT})"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(sound)
    size = rows.agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    rows = (rows.where(F.size("embedding") == size)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c * SCALE).cast("long") + ORIGIN).alias("x")))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, {COLUMNS}"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)

    n, least, sums, products = _moments(rows.select("x").distinct().checkpoint(), size)
    covariance = np.empty((size, size))
    for i in range(size):
        for j in range(i, size):
            covariance[i, j] = covariance[j, i] = (n * products[i, j] - sums[i] * sums[j]) / n**2
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST * np.trace(covariance)]
    axes = directions[:, order] / np.sqrt(variances[order])
    explained = variances[order] / np.trace(covariance)
    error = float(np.abs(axes.T @ covariance @ axes - np.eye(len(order))).max(initial=0.0))
    square = sum(s * s for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(order):
                continue
            values = _matrix(batch["x"]) - least
            # Sum of (n * value - sum)**2; only its three parts need long integers.
            exact = np.int64 if max(sums) * int(values.max()) * size < 2**62 else object
            crossed = values.astype(exact) @ np.array(sums, exact)
            deviations = [n * n * int(a) - 2 * n * int(b) + square for a, b in zip((values.astype(exact) ** 2).sum(axis=1), crossed, strict=True)]
            whitened = (values - np.array(sums, float) / n) @ axes
            each = pa.array(np.repeat(np.arange(len(batch)), len(order)))
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(each), "component": np.tile(np.arange(1, len(order) + 1, dtype=np.int32), len(batch)),
                "n": np.full(len(each), n), "deviation": pa.array(deviations, pa.decimal128(38, 0)).take(each), "whitened": whitened.ravel(),
                "explained": np.tile(explained, len(batch)), "identity_error": np.full(len(each), error)})

    return rows.mapInArrow(project, schema)
