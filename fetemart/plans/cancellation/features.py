"""Per-period reservation features for the cancellation models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, stddev_samp

from fetemart.functions.arithmetic import mean, zero_if_null
from fetemart.operators.series import Series

VOLUME_AND_PRICE_FEATURES = (
    "total_reservations",
    "avg_price",
    "std_price",
    "price_range",
)
FEATURES = (
    *VOLUME_AND_PRICE_FEATURES,
    "month_num",
    "quarter",
    "is_q4",
    "cancel_rate_lag1",
    "cancel_rate_lag2",
)


def build_period_aggregates() -> list[Column]:
    """Build aggregates for counts, cancellation rate and price statistics from ``cancelled`` and ``price``."""
    return [
        count("*").alias("total_reservations"),
        count_if("cancelled").alias("cancelled_count"),
        (count_if("cancelled") / count("*")).alias("cancellation_rate"),
        mean("price").alias("avg_price"),
        zero_if_null(stddev_samp("price")).alias("std_price"),
        (F.max("price") - F.min("price")).cast("double").alias("price_range"),
    ]


def build_rate_lags(series: Series) -> dict[str, Column]:
    """Build the one- and two-period cancellation rate lags, defaulting to 0 before the start of the series."""
    return {
        f"cancel_rate_lag{periods}": zero_if_null(
            series.lag("cancellation_rate", periods)
        )
        for periods in (1, 2)
    }
