"""Safe arithmetic and descriptive statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    covar_pop,
    floor,
    isnotnull,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from fetemart.functions.text import as_column

MONEY_TOTAL_TYPE = "decimal(22,2)"
PERCENT_TYPE = "decimal(5,2)"
EPSILON = 1e-9


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(value, lit(0))


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to DECIMAL(38,0) for exact products that would overflow BIGINT."""
    return as_column(value).cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient."""
    return call_function("div", dividend, divisor)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as DOUBLE, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percentage(count: Column | str, total: Column | str) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimals, or null if ``total`` is 0."""
    count = to_wide_decimal(count)
    total = to_wide_decimal(total)
    basis_points = integer_divide(count * 20_000 + total, total * 2)
    return when(total > 0, (to_wide_decimal(basis_points) / 100).cast(PERCENT_TYPE))


def equal_width_bin(
    value: Column, lower: Column, upper: Column, num_bins: int
) -> Column:
    """Return the zero-based bin index. Bins include their left edge; a zero-width range maps to the middle bin."""
    position = coalesce(
        ratio((value - lower) * num_bins, upper - lower), lit(num_bins / 2)
    )
    return when(value.isNotNull(), least(floor(position), lit(num_bins - 1))).cast(
        "int"
    )


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def mean(value: Column | str) -> Column:
    """Return a group's mean as DOUBLE, computed from an exact sum. ``avg`` would round decimals to six places."""
    return ratio(F.sum(value), F.count(value))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return a group's non-null mode, given one row per value. Ties resolve to the smallest value."""
    return F.min(
        when(isnotnull(value_col), struct((-col(count_col)).alias("rarity"), value_col))
    )[value_col]


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson(left: Column | str, right: Column | str) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant."""
    both_not_null = isnotnull(left) & isnotnull(right)
    x, y = (
        when(both_not_null, as_column(column).cast("double"))
        for column in (left, right)
    )
    correlation = ratio(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clamp(correlation, -1.0, 1.0)
    )
