"""Imputation by chained linear regressions, in two passes over the data regardless of iteration count.

After any iteration, an imputed value is an affine function of its row's observed values, and that
function is the same for all rows with the same missingness pattern. Each pattern's count, means and
cross-products are therefore sufficient statistics for every regression. The first pass aggregates
them, the iterations update a few small matrices, and the second pass applies the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, isnotnull, lit, when

from fetemart.functions.arithmetic import zero_if_null

IMPUTATION_ITERATIONS = 10

# Variation below these tolerances, relative to the predictors' variance or magnitude, is rounding noise.
_COLLINEARITY_TOLERANCE = 1e-12
_VARIANCE_TOLERANCE = 1e-24


@dataclass
class _Pattern:
    """Statistics for one missingness pattern. A row's values are ``means + weights @ (row - observed_means)``."""

    observed: tuple[bool, ...]
    rows: int
    observed_means: np.ndarray
    observed_scatter: np.ndarray
    means: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_moments(cls, moments: Row) -> "_Pattern":
        sums, products = (
            np.vectorize(Fraction)(np.array(moments[name]))
            for name in ("sums", "products")
        )
        means = (sums / moments.rows).astype(float)
        scatter = (products - np.outer(sums, sums) / moments.rows).astype(float)
        return cls(
            tuple(moments.observed),
            moments.rows,
            means,
            scatter,
            means.copy(),
            np.diag(moments.observed) * 1.0,
        )


def _collect_missing_patterns(df: DataFrame, columns: Sequence[str]) -> list[_Pattern]:
    values = [zero_if_null(name).cast("decimal(12,2)") for name in columns]
    moments = df.groupBy(array(*map(isnotnull, columns)).alias("observed")).agg(
        count("*").alias("rows"),
        array(*map(F.sum, values)).alias("sums"),
        array(*(array(*(F.sum(a * b) for b in values)) for a in values)).alias(
            "products"
        ),
    )
    return [_Pattern.from_moments(row) for row in sorted(moments.collect())]


def _pooled_moments(patterns: Sequence[_Pattern]) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and covariance of the current values, pooled across the given patterns."""
    row_count = sum(pattern.rows for pattern in patterns)
    means = sum(pattern.rows * pattern.means for pattern in patterns) / row_count
    within_scatter = sum(
        pattern.weights @ pattern.observed_scatter @ pattern.weights.T
        for pattern in patterns
    )
    between_scatter = sum(
        pattern.rows * np.outer(pattern.means - means, pattern.means - means)
        for pattern in patterns
    )
    return means, (within_scatter + between_scatter) / row_count


def _impute_variable(
    patterns: Sequence[_Pattern], target: int, predictors: Sequence[int]
) -> None:
    """Regress the target on the predictors by minimum-norm least squares and re-impute its missing values."""
    means, covariance = _pooled_moments(
        [pattern for pattern in patterns if pattern.observed[target]]
    )
    nonconstant = [
        i for i in predictors if covariance[i, i] > _VARIANCE_TOLERANCE * means[i] ** 2
    ]
    slopes = (
        np.linalg.pinv(
            covariance[np.ix_(nonconstant, nonconstant)], rcond=_COLLINEARITY_TOLERANCE
        )
        @ covariance[nonconstant, target]
    )
    for pattern in patterns:
        if not pattern.observed[target]:
            pattern.means[target] = means[target] + slopes @ (
                pattern.means[nonconstant] - means[nonconstant]
            )
            pattern.weights[target] = slopes @ pattern.weights[nonconstant]


def _imputed_column(
    patterns: Sequence[_Pattern], columns: Sequence[str], target: int
) -> Column:
    values = [col(name).cast("double") for name in columns]
    candidates = [values[target]]
    for pattern in patterns:
        if not pattern.observed[target]:
            terms = zip(
                values,
                pattern.observed_means.tolist(),
                pattern.weights[target].tolist(),
                pattern.observed,
            )
            adjustment = sum(
                weight * (value - mean)
                for value, mean, weight, is_observed in terms
                if is_observed
            )
            matches_pattern = array(*map(isnotnull, columns)) == lit(
                list(pattern.observed)
            )
            candidates.append(
                when(matches_pattern, float(pattern.means[target]) + adjustment)
            )
    return coalesce(*candidates)


def impute_chained_equations(
    df: DataFrame, columns: Sequence[str], iterations: int = IMPUTATION_ITERATIONS
) -> DataFrame:
    """Impute nulls in a few columns from one another. Values must fit DECIMAL(12,2) and are returned as DOUBLE.

    Missing values are initialized to the column mean. Each iteration imputes the columns in order.
    An all-null column stays null and is not used as a predictor.
    """
    patterns = _collect_missing_patterns(df, columns)
    observed_indices = [
        i
        for i in range(len(columns))
        if any(pattern.observed[i] for pattern in patterns)
    ]
    for target in observed_indices:
        _impute_variable(patterns, target, predictors=[])
    for target in observed_indices * iterations:
        _impute_variable(patterns, target, [i for i in observed_indices if i != target])
    return df.withColumns(
        {
            name: _imputed_column(patterns if i in observed_indices else [], columns, i)
            for i, name in enumerate(columns)
        }
    )
