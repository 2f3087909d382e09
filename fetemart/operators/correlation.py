"""Compute correlations for multiple column pairs in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, regr_count

from fetemart.functions.arithmetic import pearson
from fetemart.operators.frames import constant_rows, inline_constants


def correlate(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return one row per column pair (``first``, ``second``), even if the input is empty.

    ``pairs`` counts the rows where both values are non-null, and ``correlation`` is their Pearson correlation.
    """
    columns = list(dict.fromkeys(name for pair in column_pairs for name in pair))
    pair_generator = inline_constants(
        "first string, second string, i int, j int",
        (
            (first, second, columns.index(first), columns.index(second))
            for first, second in column_pairs
        ),
    )
    points_df = df.select(
        array(*columns).cast("array<double>").alias("values"), pair_generator
    ).select(
        "first", "second", get("values", "i").alias("x"), get("values", "j").alias("y")
    )
    return (
        points_df.unionByName(
            constant_rows(df.sparkSession, pair_generator), allowMissingColumns=True
        )
        .groupBy("first", "second")
        .agg(
            regr_count("y", "x").alias("pairs"), pearson("x", "y").alias("correlation")
        )
    )
