"""Aggregate metrics for evaluating predictions against actual values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, least, lit, sqrt, var_pop, when

from fetemart.functions.arithmetic import EPSILON, ratio, has_multiple_values


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(actual - predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(avg((actual - predicted) ** 2))


def mape(actual: Column, predicted: Column) -> Column:
    """Return MAPE as a fraction over rows with a positive actual, or null if there are none."""
    return avg(ratio(F.abs(actual - predicted), actual))


def smoothed_mape(actual: Column, predicted: Column) -> Column:
    """Return epsilon-smoothed MAPE as a fraction over all rows. An error on a zero actual makes it very large."""
    return avg(F.abs(actual - predicted) / (actual + EPSILON))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the actuals are constant."""
    return when(
        has_multiple_values(actual),
        1 - ratio(avg((actual - predicted) ** 2), var_pop(actual)),
    )


def volume_risk(actual: Column, predicted: Column) -> Column:
    """Return the absolute percentage error of the predicted total, capped at 100.

    With no actual volume, the result is 0 if the predicted total is zero and 100 otherwise.
    """
    actual_total = F.sum(actual)
    predicted_total = F.sum(predicted)
    return (
        when(
            actual_total > 0,
            least(
                100 * ratio(F.abs(actual_total - predicted_total), actual_total),
                lit(100.0),
            ),
        )
        .when(predicted_total == 0, 0.0)
        .otherwise(100.0)
    )


def weighted_accuracy(actual: Column, predicted: Column) -> Column:
    """Return 100 minus the weighted absolute percentage error (WAPE), floored at 0.

    With no actual volume, the result is 100 if the predicted total is zero and 0 if it is nonzero.
    """
    actual_total = F.sum(actual)
    total_abs_error = F.sum(F.abs(actual - predicted))
    return (
        when(
            actual_total > 0,
            greatest(100 * (1 - ratio(total_abs_error, actual_total)), lit(0.0)),
        )
        .when(F.sum(predicted) == 0, 100.0)
        .when(total_abs_error.isNotNull(), 0.0)
    )
