"""Histogram of per-service cancellation rates.

Rates are kept as exact fractions, so a rate exactly on an inner bin edge always falls in the upper bin.
"""

from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct

from fetemart.functions.arithmetic import to_wide_decimal
from fetemart.operators.frames import constant_rows, inline_constants
from fetemart.plans import entities
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets

NUM_BINS = 15


def _compute_bin_edges(rates_df: DataFrame) -> list[Fraction]:
    """Compute equal-width bin edges from the min to the max rate, padding by 0.5 each side if all rates are equal."""
    # These casts give the quotient a scale of 25, enough to order any two rates correctly.
    quotient = col("cancelled").cast("decimal(13,0)") / col("total").cast(
        "decimal(24,0)"
    )
    sort_key = struct(quotient, "cancelled", "total")
    bounds = rates_df.agg(F.min(sort_key), F.max(sort_key)).first()
    if None in tuple(bounds):
        return []
    min_rate, max_rate = (Fraction(rate.cancelled, rate.total) for rate in bounds)
    if min_rate == max_rate:
        min_rate, max_rate = min_rate - Fraction(1, 2), max_rate + Fraction(1, 2)
    return [
        min_rate + (max_rate - min_rate) * index / NUM_BINS
        for index in range(NUM_BINS + 1)
    ]


def _rate_at_least(edge: Fraction) -> Column:
    return to_wide_decimal("cancelled") * Decimal(edge.denominator) >= to_wide_decimal(
        "total"
    ) * Decimal(edge.numerator)


def cancellation_rate_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count services and their reservations in 15 equal-width cancellation rate bins."""
    reservations_df = entities.reservations(Sheets.exported(spark, source_dir)).filter(
        isnotnull("id_service")
    )
    services_df = reservations_df.groupBy("id_service").agg(
        count_if("cancelled").alias("cancelled"), count("*").alias("total")
    )
    rates_df = materialize(
        services_df.groupBy("cancelled", "total").agg(count("*").alias("services"))
    )
    edges = _compute_bin_edges(rates_df)

    bin_index = sum((_rate_at_least(edge).cast("int") for edge in edges[1:-1]), lit(0))
    counts_df = rates_df.groupBy(bin_index.alias("bin")).agg(
        F.sum("services").alias("services"),
        F.sum(col("services") * col("total")).alias("reservations"),
    )
    bins = inline_constants(
        "bin int, lower_edge double, upper_edge double",
        (
            (index, float(lower), float(upper))
            for index, (lower, upper) in enumerate(pairwise(edges))
        ),
    )
    return constant_rows(spark, bins).join(counts_df, "bin", "left").fillna(0)
