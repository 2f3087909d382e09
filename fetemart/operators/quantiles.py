"""Exact quantiles and summary statistics. Unlike ``percentile``, these never buffer a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, sqrt, when

from fetemart.functions.arithmetic import (
    zero_if_null,
    ratio,
    integer_divide,
    to_wide_decimal,
)
from fetemart.operators.numbering import PRECEDING, TOTAL, running_total
from fetemart.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A DECIMAL(12,2) scaled by 100 fits in 41 bits, so one level of blocks is enough.
_HUNDREDTHS_LEVELS = (16,)


def _frequencies(
    df: DataFrame, value_col: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Compute the frequency of each value, including null. This is the only scan of the input."""
    hundredths = (
        (col(value_col).cast("decimal(12,2)") * 100).cast("bigint").alias("_hundredths")
    )
    frequency = F.sum(weight) if weight else F.count("*")
    return materialize(df.groupBy(*by, hundredths).agg(frequency.alias("_frequency")))


def _cumulative_frequencies(frequencies_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each non-null value with the cumulative frequency of all smaller values."""
    non_null_df = frequencies_df.filter(isnotnull("_hundredths"))
    return running_total(
        non_null_df, "_hundredths", col("_frequency"), by, _HUNDREDTHS_LEVELS
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate over cumulative frequencies that interpolates linearly at ``probability * (n - 1)``."""
    position = probability * (col(TOTAL) - 1)

    def value_at(index: Column) -> Column:
        return F.max(when(col(PRECEDING) <= index, col("_hundredths")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return (lower + (upper - lower) * F.max(position - floor(position))) / 100


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: dict[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles, with one row per group that has values and one column per named probability.

    Values must fit DECIMAL(12,2); nulls are ignored. ``weight`` names an optional frequency weight column.
    """
    cumulative_df = _cumulative_frequencies(_frequencies(df, value_col, by, weight), by)
    return cumulative_df.groupBy(*by).agg(
        *(_quantile(p).alias(name) for name, p in probabilities.items())
    )


def median(df: DataFrame, value_col: str, weight: str | None = None) -> float | None:
    """Return the exact median of a column, or None if it has no non-null values."""
    return quantiles(df, value_col, {"median": 0.5}, weight=weight).first()["median"]


def summarize(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and quartiles per group from exact sums."""
    frequencies_df = _frequencies(df, value_col, by, weight=None)
    hundredths = col("_hundredths")
    frequency = col("_frequency")
    count = F.sum(frequency)
    total = F.sum(to_wide_decimal(hundredths) * frequency)
    # Center the sum of squares on an integer near the mean to keep it exact.
    center = to_wide_decimal(integer_divide(total, to_wide_decimal(count)))
    remainder = (total - center * count).cast("double")
    sum_squares = F.sum(
        to_wide_decimal(hundredths) * hundredths * frequency
    ) - center * (2 * total - center * count)
    grouped = _cumulative_frequencies(frequencies_df, by).groupBy(*by)
    stats_df = grouped.agg(
        F.count("*").alias("distinct_values"),
        (ratio(total, count) / 100).alias("mean"),
        (
            sqrt(ratio(sum_squares.cast("double") - remainder**2 / count, count - 1))
            / 100
        ).alias("std"),
        (F.min(hundredths) / 100).alias("minimum"),
        *(
            _quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        (F.max(hundredths) / 100).alias("maximum"),
    )
    counts_df = frequencies_df.groupBy(*by).agg(
        zero_if_null(F.sum(when(hundredths.isNotNull(), frequency))).alias(
            "value_count"
        ),
        zero_if_null(F.sum(when(hundredths.isNull(), frequency))).alias(
            "missing_count"
        ),
    )
    return counts_df.join(stats_df, list(by), "left").fillna(0, ["distinct_values"])
