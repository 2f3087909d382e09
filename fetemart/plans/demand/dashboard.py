"""Chart and KPI tables for the demand dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, isnotnull, lit, when

from fetemart.functions import errors
from fetemart.functions.arithmetic import mean, zero_if_null, ratio
from fetemart.functions.text import default_if_null, format_percent
from fetemart.models.forecasting import forecast
from fetemart.models.trend_season import ForecastSettings
from fetemart.operators.frames import summary_rows
from fetemart.operators.series import HORIZON_DAYS
from fetemart.plans.demand import series
from fetemart.plans.demand.forecasts import MIN_TRAINING_DAYS
from fetemart.plans.demand.series import TOTAL
from fetemart.plans.warehouse.bookings import get_bookings, load_warehouse_bookings
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

CARRIED_REGRESSORS = ("marketing_lag7", "visitors_roll7")
TUNED_MODEL = ForecastSettings(
    changepoint_prior_scale=0.01,
    seasonality_prior_scale=1.0,
    seasonality_mode="additive",
    band=0.8,
    regressors=(*CARRIED_REGRESSORS, "is_weekend"),
)
UNTUNED_MODEL = ForecastSettings(
    seasonality_mode="multiplicative", band=0.8, regressors=TUNED_MODEL.regressors
)
TOTAL_LABEL = "Forecast/Total"


def build_dashboard_series(bookings: DataFrame) -> DataFrame:
    """Build the gap-filled daily total with the dashboard model's regressors, extended by 30 future days."""
    daily_df = TOTAL.fill_gaps(series.aggregate_daily_bookings(bookings)).withColumns(
        {
            "marketing_lag7": zero_if_null(TOTAL.lag("marketing_spend", 7)).cast(
                "double"
            ),
            "visitors_roll7": TOTAL.rolling_mean("visitors", 7),
        }
    )
    return series.append_future_days(daily_df, TOTAL, CARRIED_REGRESSORS).withColumn(
        "history_days", TOTAL.length() - HORIZON_DAYS
    )


def _filter_categorised(bookings: DataFrame) -> DataFrame:
    return bookings.filter(isnotnull("id_category"))


def _stored(spark: SparkSession, source_dir: str, output_dir: str | None) -> DataFrame:
    return load_warehouse_bookings(
        Sheets.exported(spark, source_dir), Store(spark, output_dir)
    )


def _forecast_and_backtest(
    bookings: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Fit the forecast and its backtest in parallel. Each output column is null outside its date range.

    ``ahead`` holds the forecast and ``last_month`` the last 31 actuals. ``tested`` and ``predicted`` hold the
    actuals and backtest predictions for the last 30 days. The backtest is skipped for a history of 60 days or fewer.
    """
    is_backtest = col("is_backtest")
    days_back = col("days_back")
    is_holdout = is_backtest & (days_back < HORIZON_DAYS)
    model_input_df = (
        build_dashboard_series(bookings)
        .filter(col("history_days") >= MIN_TRAINING_DAYS)
        .withColumn("days_back", TOTAL.rows_after() - HORIZON_DAYS)
        .withColumn("is_backtest", explode(lit([False, True])))
        .filter(
            ~is_backtest
            | (~col("is_future") & (col("history_days") > 2 * HORIZON_DAYS))
        )
    )
    return forecast(
        model_input_df, ["is_backtest"], settings, learn_from=~is_holdout
    ).select(
        when(col("is_future"), col("yhat")).alias("ahead"),
        when(~is_backtest & (days_back <= HORIZON_DAYS), col("y")).alias("last_month"),
        when(is_holdout, col("y")).alias("tested"),
        when(is_holdout, col("yhat")).alias("predicted"),
    )


def forecast_dashboard_series(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the chart table: daily actuals by category with the fitted values and 30-day forecast of their total."""
    return chart_table(_stored(spark, source_dir, output_dir))


def chart_table(bookings: DataFrame) -> DataFrame:
    """Build the dashboard's chart table from categorised bookings."""
    bookings = _filter_categorised(bookings)
    daily_df = build_dashboard_series(bookings).filter(
        col("history_days") >= MIN_TRAINING_DAYS
    )
    labelled_df = bookings.withColumn(
        "category", default_if_null("category_name", TOTAL_LABEL)
    )
    actuals_df = series.aggregate_daily_bookings(labelled_df, "category").select(
        "ds", "category", col("y").alias("actual")
    )
    return (
        forecast(daily_df, [], TUNED_MODEL)
        .join(actuals_df, "ds", "left")
        .select(
            "ds",
            default_if_null("category", TOTAL_LABEL).alias("category"),
            "actual",
            col("yhat").alias("prediction"),
            col("yhat_lower").alias("lower_bound"),
            col("yhat_upper").alias("upper_bound"),
        )
    )


def forecast_dashboard_kpis(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the four KPI cards: forecast volume, trend against last month, backtest accuracy and risk."""
    return card_table(_stored(spark, source_dir, output_dir))


def card_table(bookings: DataFrame) -> DataFrame:
    """Build the KPI cards from categorised bookings. The result is empty with fewer than two days of history."""
    last_month_mean = mean("last_month")
    holdout_total = F.sum("tested").cast("double")
    trend = F.round(
        100 * zero_if_null(ratio(avg("ahead") - last_month_mean, last_month_mean)), 2
    )
    risk = F.round(errors.volume_risk(col("tested"), col("predicted")), 2)
    cards = [
        (
            "Total Forecasted Reservations",
            "KPI",
            F.round(F.sum("ahead")),
            lit(None).cast("double"),
            "Next 30 Days",
        ),
        ("Trend vs Last Month", "KPI", trend, last_month_mean, "Growth/Decline"),
        ("MAPE (Risk Margin)", "Indicator", risk, holdout_total, "Confidence Margin"),
        (
            "Model Accuracy (Tuned)",
            "Indicator",
            F.round(100 - risk, 2),
            holdout_total,
            "Optimized Model",
        ),
    ]
    predictions_df = _forecast_and_backtest(_filter_categorised(bookings), TUNED_MODEL)
    return summary_rows(
        predictions_df, ("name", "visual_type", "value", "basis", "status"), cards
    )


def forecast_daily_accuracy_kpis(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return three KPI cards for the untuned multiplicative model, scoring its backtest on daily errors."""
    actual = col("tested")
    predicted = col("predicted")
    forecast_total = F.round(F.sum("ahead"))
    accuracy = F.round(errors.weighted_accuracy(actual, predicted), 1)
    risk = F.round(100 * errors.mape(actual, predicted), 1)
    cards = [
        (
            "Forecasted Reservations",
            forecast_total,
            forecast_total.cast("bigint").cast("string"),
            "Next 30 Days",
        ),
        ("Model Accuracy", accuracy, format_percent(accuracy), "Confidence"),
        ("MAPE Risk", risk, format_percent(risk), "Error Margin"),
    ]
    predictions_df = _forecast_and_backtest(
        _filter_categorised(get_bookings(spark, source_dir, output_dir)), UNTUNED_MODEL
    )
    return summary_rows(predictions_df, ("name", "value", "display", "status"), cards)
