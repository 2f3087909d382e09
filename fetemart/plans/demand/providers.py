"""Demand per provider and per service, processed as many small time series in parallel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    map_filter,
    map_from_entries,
    month,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from fetemart.functions import errors
from fetemart.functions.arithmetic import ratio, to_wide_decimal
from fetemart.functions.dates import CALENDAR_START
from fetemart.models.forecasting import forecast_counts
from fetemart.models.trend_season import ForecastSettings
from fetemart.operators.series import (
    CUTOFF_SPACING_DAYS,
    HORIZON_DAYS,
    INITIAL_DAYS,
    Series,
)
from fetemart.plans import entities
from fetemart.plans.demand.series import compute_seasonal_profile
from fetemart.sources.schemas import SERVICE
from fetemart.sources.sheets import Sheets

PER_PROVIDER = Series(by=["id_provider"])
MIN_BOOKED_DAYS = 60


def count_daily_provider_reservations(sheets: Sheets) -> DataFrame:
    """Count reservations as ``y`` per provider and booked day, partitioned by provider."""
    provider_lookup_df = sheets.last(SERVICE).select("id_service", "id_provider")
    reservations_df = entities.enrich_reservations(
        sheets, id_service=provider_lookup_df
    )
    valid_df = reservations_df.filter(isnotnull("id_provider") & isnotnull("ds"))
    return PER_PROVIDER.spread(
        valid_df.groupBy("id_provider", "ds").agg(count("*").alias("y"))
    )


def _load_provider_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return PER_PROVIDER.fill_gaps(
        count_daily_provider_reservations(Sheets.exported(spark, source_dir))
    )


def provider_missing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the date ranges with no reservations within each provider's series."""
    return PER_PROVIDER.gaps(
        count_daily_provider_reservations(Sheets.exported(spark, source_dir))
    )


def provider_seasonal_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's mean daily demand by weekday and by month of the year."""
    return compute_seasonal_profile(
        _load_provider_series(spark, source_dir), PER_PROVIDER
    )


def provider_daily_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's gap-filled daily series with lags, rolling means and min-max scaling."""
    features_df = _load_provider_series(spark, source_dir).withColumns(
        {
            "y_lag7": PER_PROVIDER.lag("y", 7),
            "y_lag14": PER_PROVIDER.lag("y", 14),
            "y_roll7": PER_PROVIDER.rolling_mean("y", 7),
            "y_roll14": PER_PROVIDER.rolling_mean("y", 14),
        }
    )
    return features_df.withColumns(
        {
            "y_prior7": PER_PROVIDER.lag("y_roll7", 1),
            "y_roll7_norm": PER_PROVIDER.min_max_scaled("y_roll7"),
        }
    )


def _forecast_seasonal_naive(counts_df: DataFrame, cutoffs: Column) -> DataFrame:
    """Return 30 days of actuals ``y`` and seasonal naive predictions ``p`` per provider and cutoff.

    Predictions repeat the week ending at the cutoff. ``cutoffs`` is an array of day offsets back from
    the end of the series and may reference the series length ``days``. A provider with no cutoffs
    keeps one row, with nulls. The series is never densified: each provider's counts are stored in a
    sparse map from day offset to count, whose size is bounded by the calendar length.
    """
    days_back = datediff(F.max("ds").over(Window.partitionBy("id_provider")), "ds")
    counts_by_day = map_from_entries(collect_list(struct("days_back", "y")))
    providers_df = (
        counts_df.withColumn("days_back", days_back)
        .groupBy("id_provider")
        .agg((F.max("days_back") + 1).alias("days"), counts_by_day.alias("ys"))
    )
    cutoff = col("cutoff")
    horizon = col("horizon")
    counts_near_cutoff = map_filter(
        "ys", lambda offset, _: offset.between(cutoff - HORIZON_DAYS, cutoff + 6)
    )

    def lookup_count(offset: Column) -> Column:
        return when(cutoff.isNotNull(), coalesce(try_element_at("ys", offset), lit(0)))

    return (
        providers_df.withColumn("cutoff", explode_outer(cutoffs))
        .withColumn("ys", counts_near_cutoff)
        .withColumn(
            "horizon",
            explode_outer(
                when(cutoff.isNotNull(), sequence(lit(1), lit(HORIZON_DAYS)))
            ),
        )
        .select(
            "id_provider",
            "days",
            "horizon",
            lookup_count(cutoff - horizon).alias("y"),
            lookup_count(cutoff + pmod(-horizon, 7)).alias("p"),
        )
    )


def provider_naive_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest the seasonal naive forecast on each provider's last 30 days. Requires over 60 days of history."""
    cutoffs = when(col("days") > 2 * HORIZON_DAYS, array(lit(HORIZON_DAYS)))
    y, yhat = col("y"), col("p")
    return (
        _forecast_seasonal_naive(
            count_daily_provider_reservations(Sheets.exported(spark, source_dir)),
            cutoffs,
        )
        .groupBy("id_provider", "days")
        .agg(
            errors.mae(y, yhat).alias("mae"),
            errors.rmse(y, yhat).alias("rmse"),
            (100 * errors.mape(y, yhat)).alias("mape"),
            errors.r2(y, yhat).alias("r2"),
            errors.volume_risk(y, yhat).alias("risk"),
            (100 - errors.volume_risk(y, yhat)).alias("volume_accuracy"),
            errors.weighted_accuracy(y, yhat).alias("weighted_accuracy"),
        )
    )


def backtest_error_by_horizon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a rolling-origin backtest of the seasonal naive forecast for every provider, and report errors by horizon."""
    earliest_cutoff = col("days") - 1 - INITIAL_DAYS
    cutoffs = when(
        earliest_cutoff >= HORIZON_DAYS,
        sequence(lit(HORIZON_DAYS), earliest_cutoff, lit(CUTOFF_SPACING_DAYS)),
    )
    y, yhat = col("y"), col("p")
    return (
        _forecast_seasonal_naive(
            count_daily_provider_reservations(Sheets.exported(spark, source_dir)),
            cutoffs,
        )
        .filter(isnotnull("horizon"))
        .groupBy("horizon")
        .agg(
            count("*").alias("points"),
            errors.mae(y, yhat).alias("mae"),
            errors.rmse(y, yhat).alias("rmse"),
            errors.mape(y, yhat).alias("mape"),
        )
    )


def forecast_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast 30 days of reservations with one model per provider that has at least 60 booked days."""
    counts_df = count_daily_provider_reservations(Sheets.exported(spark, source_dir))
    eligible_df = (
        counts_df.withColumn("_days", PER_PROVIDER.length())
        .filter(col("_days") >= MIN_BOOKED_DAYS)
        .drop("_days")
    )
    return forecast_counts(eligible_df, "id_provider", ForecastSettings())


def service_linear_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a linear trend to each service's monthly reservations, and extrapolate one month ahead.

    Months with no reservations add nothing to the least-squares sums, so no gap filling is needed.
    """
    reservations_df = entities.reservations(Sheets.exported(spark, source_dir))
    month_index = (
        (year("ds") - CALENDAR_START.year) * 12 + month("ds") - CALENDAR_START.month
    ).alias("month")
    counts_df = (
        reservations_df.filter(isnotnull("id_service") & isnotnull("ds"))
        .groupBy("id_service", month_index)
        .count()
    )
    y = to_wide_decimal("count")
    sums_df = counts_df.groupBy("id_service").agg(
        add_months(lit(CALENDAR_START), F.min("month")).alias("first_month"),
        (F.max("month") - F.min("month") + 1).alias("months"),
        F.sum(y).alias("sum_y"),
        F.sum(y * y).alias("sum_yy"),
        (F.sum(y * col("month")) - F.min("month") * F.sum(y)).alias("sum_xy"),
    )

    # For x = 0 .. n - 1, the mean is (n - 1) / 2 and the centred sum of squares is n (n^2 - 1) / 12.
    n, sum_y = col("months"), col("sum_y")
    centred_xy = (2 * col("sum_xy") - (n - 1) * sum_y).cast("double") / 2
    centred_yy = (n * col("sum_yy") - sum_y * sum_y).cast("double") / n
    slope = ratio(centred_xy, n * (n * n - 1) / 12)
    intercept = sum_y.cast("double") / n - slope * (n - 1) / 2
    return sums_df.select(
        "id_service",
        "first_month",
        "months",
        slope.alias("slope"),
        intercept.alias("intercept"),
        ratio(slope * centred_xy, centred_yy).alias("r2"),
        when(n > 1, greatest(intercept + slope * n, lit(0.0))).alias("next_month"),
    )
