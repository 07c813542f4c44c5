"""Leading temporal modes (empirical orthogonal functions) of the network's departures.

The location-by-date matrix stays distributed, with one location per row. Each pass multiplies a
block of vectors by the matrix and its transpose, and the modes are extracted from the accumulated
products (block Krylov iteration; Musco and Musco, 2015). Only vectors with one entry per date are
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, explode, expr, lit

from gaugehouse.operators.history import compute_departures
from gaugehouse.operators.series import list_slices, pack_series
from gaugehouse.scratch import checkpoint_with_metrics

_VECTORS_PER_PASS = 48
_RESIDUAL_SHARE = 1e-3
_MIN_EIGENVALUE = 1e-6


def compute_pattern_modes(
    days: DataFrame, n_modes: int = 3, seed: int = 42
) -> DataFrame:
    """Return each mode's ``amplitude`` per date, along with its explained variance ratio."""
    sum_of_squares = aggregate("values", lit(0.0), lambda acc, x: acc + x * x)
    series, metrics = checkpoint_with_metrics(
        pack_series(compute_departures(days), "departure").drop("location_id"),
        squares=F.sum(sum_of_squares),
    )
    dates = series.select(explode("days").alias("day")).distinct()
    date_index = np.sort(dates.toArrow()["day"].to_numpy())
    multiply = partial(_gram_product, series, date_index)
    eigenvalues, eigenvectors = _leading_eigenvectors(
        multiply, len(date_index), n_modes, seed
    )
    modes = {
        "mode_no": np.repeat(
            np.arange(1, len(eigenvalues) + 1, dtype="int32"), len(date_index)
        ),
        "period_start": pa.array(np.tile(date_index, len(eigenvalues)), pa.date32()),
        "amplitude": np.ravel(
            [v * np.sign(v[np.argmax(np.abs(v))]) for v in eigenvectors.T]
        ),
        "variance_share": np.repeat(
            [value / metrics["squares"] for value in eigenvalues], len(date_index)
        ),
    }
    return days.sparkSession.createDataFrame(pa.table(modes))


def _gram_product(
    series: DataFrame, date_index: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute ``transpose(A) @ A @ vectors`` as a distributed sum over locations."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(vectors)
        for batch in batches:
            for days, departures in zip(*map(list_slices, batch.columns)):
                positions = np.searchsorted(date_index, days)
                product[positions] += np.outer(
                    departures, departures @ vectors[positions]
                )
        yield pa.record_batch({"day": date_index, "product": pa.array(list(product))})

    sum_exprs = ", ".join(f"sum(product[{i}])" for i in range(vectors.shape[1]))
    partial_products = series.mapInArrow(
        compute_partial_products, "day int, product array<double>"
    )
    totals = (
        partial_products.groupBy("day")
        .agg(expr(f"array({sum_exprs})").alias("product"))
        .toArrow()
    )
    return np.stack(totals.sort_by("day")["product"].to_numpy())


def _leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray],
    dimension: int,
    n_modes: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    basis = products = np.empty((dimension, 0))
    eigenvalues, eigenvectors = np.empty(0), basis
    block = np.random.default_rng(seed).standard_normal(
        (dimension, max(_VECTORS_PER_PASS, 2 * n_modes))
    )
    while basis.shape[1] < dimension:
        new_vectors = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = multiply(new_vectors)
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, block])
        ritz_values, coefficients = np.linalg.eigh(basis.T @ products)
        leading_idx = np.flatnonzero(ritz_values >= _MIN_EIGENVALUE)[::-1][:n_modes]
        eigenvalues = ritz_values[leading_idx]
        eigenvectors = basis @ coefficients[:, leading_idx]
        residuals = np.linalg.norm(
            products @ coefficients[:, leading_idx] - eigenvectors * eigenvalues, axis=0
        )
        if (
            basis.shape[1] > new_vectors.shape[1]
            and (residuals <= _RESIDUAL_SHARE * eigenvalues).all()
        ):
            break
    return eigenvalues, eigenvectors
