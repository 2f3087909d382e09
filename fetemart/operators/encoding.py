"""Encode columns as model features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, col, concat, lit, stddev_pop

from fetemart.functions.arithmetic import mean
from fetemart.operators.lookup import lookup
from fetemart.operators.numbering import rank_rows


def ordinal_encode(
    df: DataFrame, input_col: str, output_col: str, one_hot: str | None = None
) -> DataFrame:
    """Add the 0-based index of each non-null value among the sorted distinct values.

    If ``one_hot`` is given, also add a column of that name with the one-hot encoded array.
    """
    codes_df = rank_rows(
        df.select(input_col).distinct(),
        [input_col],
        output_col,
        start=0,
        total="_values",
    )
    encoded_df = lookup(
        df, codes_df.withColumn(output_col, col(output_col).cast("int")), input_col
    )
    if one_hot:
        num_before = col(output_col)
        num_after = (col("_values") - col(output_col) - 1).cast("int")
        zeros_before, zeros_after = (
            array_repeat(lit(0), count) for count in (num_before, num_after)
        )
        encoded_df = encoded_df.withColumn(
            one_hot, concat(zeros_before, array(lit(1)), zeros_after)
        )
    return encoded_df.drop("_values")


def standardise(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the column's z-score, dividing by its population standard deviation, or by 1 if that is 0."""
    mean_value, stddev = df.agg(mean(input_col), stddev_pop(input_col)).first()
    return df.withColumn(
        output_col,
        (col(input_col).cast("double") - (mean_value or 0.0)) / (stddev or 1.0),
    )
