"""Monthly cancellation rates, their random forest model, and the cancellation dashboard tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    max_by,
    month,
    row_number,
    when,
)

from fetemart.functions import errors
from fetemart.functions.arithmetic import has_multiple_values
from fetemart.functions.dates import month_features, month_start
from fetemart.functions.text import format_percent
from fetemart.models.forests import Forest
from fetemart.operators.frames import summary_rows
from fetemart.operators.series import MONTHLY, Series
from fetemart.plans.cancellation.features import (
    FEATURES,
    VOLUME_AND_PRICE_FEATURES,
    build_period_aggregates,
    build_rate_lags,
)
from fetemart.plans.entities import CANCELLATION_TARGET_PERCENT
from fetemart.plans.warehouse.bookings import get_bookings, load_warehouse_bookings
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

MONTHLY_SERIES = Series(period="month", grain=MONTHLY)
NUM_TREES = 100
MAX_DEPTH = 5


def _with_event_month(bookings: DataFrame) -> DataFrame:
    return bookings.filter(isnotnull("id_category")).withColumn(
        "month", month_start("event_day")
    )


def monthly_features(bookings: DataFrame) -> DataFrame:
    """Build one feature row per event month from categorised bookings, filling in missing months."""
    monthly_df = MONTHLY_SERIES.fill_gaps(
        _with_event_month(bookings).groupBy("month").agg(*build_period_aggregates())
    )
    return monthly_df.withColumns(
        {**month_features(month("month")), **build_rate_lags(MONTHLY_SERIES)}
    )


def next_month_features(monthly_df: DataFrame) -> DataFrame:
    """Build next month's feature row from average volume and prices, calendar features and lagged rates."""
    future_df = monthly_df.agg(
        add_months(F.max("month"), 1).alias("month"),
        *(avg(name).alias(name) for name in VOLUME_AND_PRICE_FEATURES),
        max_by("cancellation_rate", "month").alias("cancel_rate_lag1"),
        max_by("cancel_rate_lag1", "month").alias("cancel_rate_lag2"),
    )
    return (
        future_df.filter(isnotnull("month"))
        .withColumns(month_features(month("month")))
        .select("month", *FEATURES)
    )


def _fit_forest(monthly_df: DataFrame) -> Forest:
    return Forest.fit(monthly_df, "cancellation_rate", FEATURES, NUM_TREES, MAX_DEPTH)


def cancellation_monthly_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly cancellation rates with price statistics, calendar features and lags."""
    return monthly_features(get_bookings(spark, source_dir, output_dir))


def cancellation_next_month(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict next month's cancellation rate and set ``alarm`` if it exceeds the 10% target."""
    monthly_df = materialize(
        cancellation_monthly_features(spark, source_dir, output_dir)
    )
    predictions_df = _fit_forest(monthly_df).predict(
        next_month_features(monthly_df), "predicted_rate"
    )
    return predictions_df.withColumn(
        "alarm", col("predicted_rate") > CANCELLATION_TARGET_PERCENT / 100
    )


def cancellation_feature_importance(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the monthly cancellation features by random forest feature importance."""
    monthly_df = materialize(
        cancellation_monthly_features(spark, source_dir, output_dir)
    )
    rows = [
        (name, score, ~has_multiple_values(name))
        for name, score in _fit_forest(monthly_df).importances(spark).items()
    ]
    importance_df = summary_rows(
        monthly_df, ("feature", "importance", "is_constant"), rows
    )
    return importance_df.withColumn(
        "position", row_number().over(Window.orderBy(desc("importance"), "feature"))
    )


def cancellation_time_split(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return training and holdout metrics for the monthly random forest, holding out the last 20% of months.

    The dashboard's reliability card is in-sample and therefore optimistic; this measures the gap. Months
    without reservations have no rate, so they are excluded from both training and evaluation.
    """
    is_holdout = MONTHLY_SERIES.rows_after() < floor(MONTHLY_SERIES.length() / 5)
    split_label = when(is_holdout, "holdout").otherwise("training")
    active_df = cancellation_monthly_features(spark, source_dir, output_dir).filter(
        col("total_reservations") > 0
    )
    monthly_df = materialize(active_df.withColumn("sample", split_label))
    actual = col("cancellation_rate")
    predicted = col("predicted_rate")
    return (
        _fit_forest(monthly_df.filter(col("sample") == "training"))
        .predict(monthly_df, "predicted_rate")
        .groupBy("sample")
        .agg(
            F.min("month").alias("first_month"),
            count("*").alias("months"),
            errors.r2(actual, predicted).alias("r2"),
            errors.rmse(actual, predicted).alias("rmse"),
            errors.mae(actual, predicted).alias("mae"),
            errors.weighted_accuracy(actual, predicted).alias("weighted_accuracy"),
        )
    )


def cancellation_dashboard_series(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the chart table of actual monthly rates by category and the predicted overall rate."""
    bookings = load_warehouse_bookings(
        Sheets.exported(spark, source_dir), Store(spark, output_dir)
    )
    # The chart reads the bookings twice, and materializing these columns is much cheaper than recomputing the joins.
    return chart_table(
        materialize(
            bookings.select(
                "event_day", "id_category", "category_name", "cancelled", "price"
            )
        )
    )


def chart_table(bookings: DataFrame) -> DataFrame:
    """Build the dashboard chart table from categorised bookings."""
    monthly_df = materialize(monthly_features(bookings))
    predictions_df = (
        _fit_forest(monthly_df)
        .predict(monthly_df, "predicted_rate")
        .select("month", "predicted_rate")
    )
    return (
        _with_event_month(bookings)
        .filter(isnotnull("category_name"))
        .groupBy("month", col("category_name").alias("category"))
        .agg((count_if("cancelled") / count("*")).alias("actual_rate"))
        .join(predictions_df, "month")
    )


def cancellation_dashboard_kpis(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the four KPI cards: predicted rate, deviation from target, model reliability and accuracy."""
    return card_table(
        load_warehouse_bookings(
            Sheets.exported(spark, source_dir), Store(spark, output_dir)
        )
    )


def card_table(bookings: DataFrame) -> DataFrame:
    """Build the dashboard KPI cards from categorised bookings."""
    monthly_df = materialize(monthly_features(bookings))
    all_months_df = monthly_df.unionByName(
        next_month_features(monthly_df), allowMissingColumns=True
    )
    actual = col("cancellation_rate")
    predicted = col("predicted_rate")
    forecast_percent = F.round(100 * max_by(predicted, "month"), 2)
    month_count = count(actual).cast("int")
    target_percent = CANCELLATION_TARGET_PERCENT
    cards = [
        ("Predicted Cancellation Rate", "KPI", forecast_percent, "Next Month Est."),
        (
            "Deviation vs SMART Target",
            "KPI",
            F.round(forecast_percent - target_percent, 2),
            f"Goal: {target_percent}%",
        ),
        (
            "Model Reliability (R2)",
            "Indicator",
            F.round(100 * errors.r2(actual, predicted), 1),
            "Confidence Level",
        ),
        (
            "Model Accuracy",
            "Indicator",
            F.round(errors.weighted_accuracy(actual, predicted), 1),
            "Overall Robustness",
        ),
    ]
    return summary_rows(
        _fit_forest(monthly_df).predict(all_months_df, "predicted_rate"),
        ("name", "visual_type", "value", "display", "status", "months"),
        [
            (name, kind, value, format_percent(value), status, month_count)
            for name, kind, value, status in cards
        ],
    )
