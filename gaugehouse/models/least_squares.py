"""Grouped ordinary least squares regression that scales to any number and size of groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, count, expr

# A linear combination of standardised features with variance below this is treated as constant.
_MIN_VARIANCE = 1e-12


def moments(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return aggregate expressions for the columns' ``means`` and row-major ``covariances``."""
    column_pairs = (", ".join(sorted((a, b))) for a in columns for b in columns)
    return (
        array(*map(avg, columns)).alias("means"),
        expr(
            f"array({', '.join(f'covar_pop({pair})' for pair in column_pairs)})"
        ).alias("covariances"),
    )


def fit(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit each group, returning ``n_rows``, ``intercept``, ``weights``, ``rmse`` and ``is_unique``.

    Features and target must be non-null. Spark aggregates each group to its means and covariances,
    leaving only a small matrix per group to solve. If the solution is not unique, the one with the
    minimum-norm standardised weights is returned.
    """
    group_stats = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), *moments([*features, target])
    )
    solve_udf = arrow_udf(
        _solve,
        "intercept double, weights array<double>, rmse double, is_unique boolean",
    )
    fitted = group_stats.withColumn("fit", solve_udf("means", "covariances"))
    return fitted.select(*keys, "n_rows", "fit.*")


def predict(features: Sequence[Column | str]) -> Column:
    """Return the prediction for a row joined to its model's ``intercept`` and ``weights``."""
    values = array(*features)
    weights = col("weights")
    return sum((weights[i] * values[i] for i in range(len(features))), col("intercept"))


def _solve(means: pa.Array, covariances: pa.Array) -> pa.Array:
    mean = means.flatten().to_numpy(zero_copy_only=False).reshape(len(means), -1)
    covariance = covariances.flatten().to_numpy(zero_copy_only=False)
    covariance = covariance.reshape(*mean.shape, mean.shape[1])
    cov_xx = covariance[:, :-1, :-1]
    cov_xy = covariance[:, :-1, -1]

    stddev = np.sqrt(np.einsum("gii->gi", cov_xx))
    has_variance = stddev > _MIN_VARIANCE * np.abs(mean[:, :-1])
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=has_variance)
    correlation = np.nan_to_num(cov_xx * scale[:, :, None] * scale[:, None, :])
    inverse = np.linalg.pinv(correlation, _MIN_VARIANCE / mean.shape[1], hermitian=True)
    weights = scale * np.einsum("gij,gj->gi", inverse, scale * cov_xy)

    residual_variance = covariance[:, -1, -1] - (weights * cov_xy).sum(axis=1)
    fields = {
        "intercept": mean[:, -1] - (weights * mean[:, :-1]).sum(axis=1),
        "weights": pa.array(list(weights)),
        "rmse": np.sqrt(np.maximum(residual_variance, 0)),
        "is_unique": np.linalg.eigvalsh(correlation)[:, 0] > _MIN_VARIANCE,
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
