"""The marketplace's daily demand series and its derived features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    month,
    percentile,
    stddev_samp,
    weekday,
)

from fetemart.functions.arithmetic import MONEY_TOTAL_TYPE, mean, zero_if_null
from fetemart.functions.dates import day_features, is_weekend
from fetemart.operators.correlation import correlate
from fetemart.operators.frames import inline_records
from fetemart.operators.quantiles import QUARTILES
from fetemart.operators.series import Series
from fetemart.plans import entities
from fetemart.plans.warehouse.bookings import get_bookings
from fetemart.sources.sheets import Sheets

TOTAL = Series()
PER_CATEGORY = Series(by=["id_category"])

SCALED_REGRESSORS = (
    "marketing_lag7_norm",
    "marketing_roll14_norm",
    "visitors_roll7_norm",
)
WARM_UP_ROWS = 7
_SUM_COLUMNS = ("marketing_spend", "visitors", "new_beneficiaries")


def aggregate_daily_bookings(bookings: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate bookings by day into demand ``y``, sums of the other measures, and mean rating and price.

    Traffic and spend are denormalised onto every fact row, so they are counted once per row.
    """
    return bookings.groupBy("ds", *group_cols).agg(
        F.sum("reservations").alias("y"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        mean("rating").alias("avg_rating"),
        mean("final_price").alias("avg_price"),
    )


def filter_positive_demand(bookings: DataFrame) -> DataFrame:
    """Filter to the bookings used for forecasting: those with a positive reservation count."""
    return bookings.filter(col("reservations") > 0)


def add_features(daily_df: DataFrame, spec: Series) -> DataFrame:
    """Add lags, rolling means, calendar fields and scaled regressors, then drop the warm-up rows."""
    features_df = daily_df.withColumns(
        {
            "marketing_lag7": spec.lag("marketing_spend", 7),
            "marketing_lag14": spec.lag("marketing_spend", 14),
            "marketing_roll14": spec.rolling_mean("marketing_spend", 14),
            "visitors_roll7": spec.rolling_mean("visitors", 7),
            "visitors_roll14": spec.rolling_mean("visitors", 14),
            "y_lag7": spec.lag("y", 7),
            "y_lag14": spec.lag("y", 14),
            "y_roll7": spec.rolling_mean("y", 7, skip=1),
            **day_features("ds"),
            "_position": spec.position(),
        }
    )
    scaled_cols = {
        name: spec.min_max_scaled(name.removesuffix("_norm"))
        for name in SCALED_REGRESSORS
    }
    return (
        features_df.withColumns(scaled_cols)
        .filter(col("_position") > WARM_UP_ROWS)
        .drop("_position")
    )


def build_total_features(bookings: DataFrame) -> DataFrame:
    """Build the gap-filled total series with its features, used to train the published forecast."""
    return add_features(
        TOTAL.fill_gaps(aggregate_daily_bookings(filter_positive_demand(bookings))),
        TOTAL,
    )


def append_future_days(
    history: DataFrame, spec: Series, regressors: tuple[str, ...] = SCALED_REGRESSORS
) -> DataFrame:
    """Select ``y`` and ``regressors`` and append 30 future days, filling each regressor with its recent mean."""
    extended_df = spec.extend(
        history.select(*spec.by, "ds", "y", *regressors), regressors
    )
    return extended_df.withColumn("is_weekend", is_weekend("ds"))


def compute_seasonal_profile(daily_df: DataFrame, spec: Series) -> DataFrame:
    """Compute the mean ``y`` of each gap-filled series by weekday (Monday = 0) and by month of the year."""
    cycles = inline_records(
        [
            {"cycle": "weekday", "position": weekday("ds")},
            {"cycle": "month", "position": month("ds")},
        ]
    )
    return (
        daily_df.select(*spec.by, "y", cycles)
        .groupBy(*spec.by, "cycle", "position")
        .agg(count("*").alias("days"), mean("y").alias("mean_y"))
    )


def category_series(bookings: DataFrame) -> DataFrame:
    """Aggregate bookings with positive demand by day and category."""
    return aggregate_daily_bookings(filter_positive_demand(bookings), "id_category")


def feature_table(history: DataFrame) -> DataFrame:
    """Return the published columns of the ``build_total_features`` output."""
    return history.drop("new_beneficiaries", "avg_rating", "avg_price")


def daily_category_series(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the fact table by reservation day and category. Days without bookings are omitted."""
    return category_series(get_bookings(spark, source_dir, output_dir))


def daily_series_dense(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up the category series into one gap-filled series. Means weight all categories equally."""
    grouped_by_day = daily_category_series(spark, source_dir, output_dir).groupBy("ds")
    sum_exprs = (F.sum(name).alias(name) for name in ("y", *_SUM_COLUMNS))
    dense_df = TOTAL.fill_gaps(
        grouped_by_day.agg(
            *sum_exprs, *(avg(name).alias(name) for name in ("avg_rating", "avg_price"))
        )
    )
    return dense_df.withColumn(
        "marketing_spend", col("marketing_spend").cast(MONEY_TOTAL_TYPE)
    )


def daily_series_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a gap-filled series of reservation counts, with traffic and spend counted once per day."""
    sheets = Sheets.exported(spark, source_dir)
    counts_df = (
        entities.reservations(sheets)
        .filter(isnotnull("ds"))
        .groupBy("ds")
        .agg(count("*").alias("bookings"))
    )
    return entities.with_marketing(
        entities.with_traffic(TOTAL.fill_gaps(counts_df), sheets, "ds"), sheets
    ).select(
        "ds",
        "bookings",
        zero_if_null("visitors").alias("visitors"),
        zero_if_null("reservations").alias("site_reservations"),
        zero_if_null("marketing_spend").alias("month_spend"),
    )


def daily_series_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the fact table's daily totals before forecasting: summary statistics, zero-valued days and missing days."""
    return series_audit(get_bookings(spark, source_dir, output_dir))


def series_audit(bookings: DataFrame) -> DataFrame:
    """Compute summary statistics for the daily totals of demand, spend and traffic."""
    measures = inline_records(
        {"measure": name, "value": col(name).cast("double")}
        for name in ("y", "marketing_spend", "visitors")
    )
    days_in_range = (datediff(F.max("ds"), F.min("ds")) + 1).cast("bigint")
    return (
        aggregate_daily_bookings(bookings)
        .select("ds", measures)
        .groupBy("measure")
        .agg(
            count("*").alias("days_with_data"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("minimum"),
            *(
                percentile("value", probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("maximum"),
            count_if(col("value") == 0).alias("zero_days"),
            days_in_range.alias("days_in_range"),
            (days_in_range - count("*")).alias("missing_days"),
        )
    )


def daily_series_gaps(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the date ranges missing from the fact table, which the forecasts treat as zero demand."""
    return TOTAL.gaps(
        aggregate_daily_bookings(get_bookings(spark, source_dir, output_dir))
    )


def forecast_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the forecast's feature table: lags, rolling means, calendar fields and scaled regressors."""
    return feature_table(
        build_total_features(get_bookings(spark, source_dir, output_dir))
    )


def forecast_future_frame(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the regressors 30 days beyond the history, using their means over the last 30 days."""
    extended_df = append_future_days(
        forecast_features(spark, source_dir, output_dir), TOTAL
    )
    return extended_df.select("ds", "is_future", *SCALED_REGRESSORS, "is_weekend")


def demand_driver_correlations(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate daily demand with marketing, traffic, weekends and sign-ups."""
    feature_cols = (
        "marketing_lag7",
        "marketing_roll14",
        "visitors_roll7",
        "is_weekend",
        "new_beneficiaries",
    )
    history = build_total_features(get_bookings(spark, source_dir, output_dir))
    correlations_df = correlate(history, [("y", name) for name in feature_cols])
    return correlations_df.select(
        col("second").alias("feature"), col("pairs").alias("days"), "correlation"
    )


def demand_seasonal_profile(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the marketplace's mean daily demand by weekday and by month of the year."""
    return compute_seasonal_profile(
        forecast_features(spark, source_dir, output_dir), TOTAL
    )
