"""Model fitting, holdout evaluation and exports for the published demand forecast."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    desc,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from fetemart.functions import errors
from fetemart.models.forecasting import forecast
from fetemart.models.trend_season import ForecastSettings
from fetemart.operators.frames import union_all, with_group_aggregates
from fetemart.operators.series import HORIZON_DAYS
from fetemart.plans.demand import series
from fetemart.plans.demand.series import PER_CATEGORY, TOTAL
from fetemart.plans.warehouse.bookings import get_bookings, load_warehouse_bookings
from fetemart.session import run_concurrently
from fetemart.sources.delimited import COMMA_SEPARATED
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

PUBLISHED_MODEL = ForecastSettings(
    changepoint_prior_scale=0.05,
    seasonality_prior_scale=10.0,
    seasonality_mode="multiplicative",
    always_yearly=True,
    band=0.95,
    regressors=(*series.SCALED_REGRESSORS, "is_weekend"),
)
FORECAST_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
MIN_TRAINING_DAYS = 2
MIN_CATEGORY_ROWS = 60
RECENT_DAYS = 90

_DAY_SCHEMA = "array<struct<ds: string, y: double, yhat: double, yhat_lower: double, yhat_upper: double>>"
_SECTION_COLUMNS = {
    "historical": ("y",),
    "forecast": FORECAST_COLUMNS,
    "test_validation": ("y", *FORECAST_COLUMNS),
}
DOCUMENT_SCHEMA = (
    "generated_at string, "
    "metrics struct<mae: double, mape: double, rmse: double, horizon_days: int, train_days: int>, "
    + ", ".join(f"{section} {_DAY_SCHEMA}" for section in _SECTION_COLUMNS)
)


def forecast_total_demand(history: DataFrame) -> DataFrame:
    """Fit the published model and return its predictions for the history and the next 30 days."""
    train_df = history.withColumn("_days", TOTAL.length()).filter(
        col("_days") >= MIN_TRAINING_DAYS
    )
    return forecast(series.append_future_days(train_df, TOTAL), [], PUBLISHED_MODEL)


def predict_holdout(history: DataFrame) -> DataFrame:
    """Predict the last 30 days with a model trained on the preceding ``train_days`` days."""
    split_df = history.select(
        "ds",
        "y",
        *PUBLISHED_MODEL.regressors,
        (TOTAL.rows_after() < HORIZON_DAYS).alias("is_test"),
        (TOTAL.length() - HORIZON_DAYS).cast("int").alias("train_days"),
    ).filter(col("train_days") >= MIN_TRAINING_DAYS)
    predictions_df = forecast(split_df, [], PUBLISHED_MODEL, learn_from=~col("is_test"))
    return predictions_df.filter("is_test").select(
        "ds", "y", *FORECAST_COLUMNS, "train_days"
    )


def _build_holdout_metrics() -> dict[str, Column]:
    y, yhat = col("y"), col("yhat")
    return {
        "mae": errors.mae(y, yhat),
        "rmse": errors.rmse(y, yhat),
        "mape": 100 * errors.smoothed_mape(y, yhat),
    }


def holdout_table(history: DataFrame) -> DataFrame:
    """Return the 30-day holdout predictions with the overall error metrics on every row."""
    return with_group_aggregates(predict_holdout(history), [], _build_holdout_metrics())


def forecast_table(history: DataFrame) -> DataFrame:
    """Return the fitted and forecast values in the published schema."""
    return forecast_total_demand(history).select(
        "ds",
        when(col("is_future"), "forecast").otherwise("fitted").alias("kind"),
        "y",
        *(F.round(name, 2).alias(name) for name in (*FORECAST_COLUMNS, "trend")),
    )


def _load_history(
    spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    return series.build_total_features(get_bookings(spark, source_dir, output_dir))


def forecast_components(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose the forecast into its trend and the relative weekly, yearly and regressor effects."""
    forecast_df = forecast_total_demand(_load_history(spark, source_dir, output_dir))
    return forecast_df.select(
        "ds", "y", "trend", "weekly", "yearly", "regressors", "yhat"
    )


def forecast_holdout(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the model on the last 30 days, held out from training, and report its error metrics."""
    return holdout_table(_load_history(spark, source_dir, output_dir))


def forecast_publish(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast total demand 30 days ahead from the stored fact table, and publish forecast, history and metrics."""
    warehouse = Store(spark, output_dir)
    history = materialize(
        series.build_total_features(
            load_warehouse_bookings(Sheets.exported(spark, source_dir), warehouse)
        )
    )
    metrics_df = predict_holdout(history).agg(
        *(
            F.round(metric, 2).alias(name)
            for name, metric in _build_holdout_metrics().items()
        ),
        lit(HORIZON_DAYS).alias("horizon_days"),
        current_timestamp().alias("last_update"),
    )
    history_export_df = history.select(
        "ds", "y", "marketing_spend", "visitors", "is_weekend"
    )
    tables = {"forecast": forecast_table(history), "forecast_metrics": metrics_df}
    published_df, _ = run_concurrently(
        spark, lambda name: warehouse.table(name).replace(tables[name]), tables
    )
    COMMA_SEPARATED.write(published_df, warehouse.export_folder("forecast_csv"))
    COMMA_SEPARATED.write(history_export_df, warehouse.export_folder("history_csv"))
    return published_df


def _build_forecast_document(history: DataFrame) -> DataFrame:
    """Aggregate the whole document into a single row, which holds at most 150 daily records."""
    sections = {
        "historical": history.orderBy(desc("ds")).limit(RECENT_DAYS).select("ds", "y"),
        "forecast": forecast_total_demand(history)
        .filter("is_future")
        .select("ds", *FORECAST_COLUMNS),
        "test_validation": predict_holdout(history),
    }
    combined_df = union_all(
        (df.withColumn("section", lit(name)) for name, df in sections.items()), pad=True
    )

    def collect_section(section: str) -> Column:
        values = (
            F.round(col(name).cast("double"), 1).alias(name)
            for name in _SECTION_COLUMNS[section]
        )
        day_struct = struct(col("ds").cast("string").alias("ds"), *values)
        return sort_array(
            collect_list(when(col("section") == section, day_struct))
        ).alias(section)

    # Only holdout rows have both an actual and a prediction, so only they contribute to the metrics.
    metrics = struct(
        *(
            F.round(metric, 2).alias(name)
            for name, metric in _build_holdout_metrics().items()
        ),
        lit(HORIZON_DAYS).alias("horizon_days"),
        F.max("train_days").alias("train_days"),
    )
    return combined_df.agg(
        current_timestamp().alias("generated_at"),
        metrics.alias("metrics"),
        *map(collect_section, sections),
    )


def forecast_json_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the web dashboard's JSON document: recent history, forecast, holdout test and metrics.

    Returns the daily records of each section as read back from the document.
    """
    export_dir = Store(spark, output_dir).export_folder("forecast_json")
    history = materialize(_load_history(spark, source_dir, output_dir))
    _build_forecast_document(history).write.json(
        export_dir, encoding="UTF-8", ignoreNullFields=False
    )
    return (
        spark.read.json(export_dir, DOCUMENT_SCHEMA)
        .unpivot([], list(_SECTION_COLUMNS), "section", "days")
        .select("section", posexplode("days").alias("index", "day"))
        .select("section", (col("index") + 1).alias("position"), "day.*")
        .withColumn("ds", col("ds").cast("date"))
    )


def category_forecasts(bookings: DataFrame) -> DataFrame:
    """Return fitted values, forecasts and recent in-sample errors for each category with at least 60 booked days."""
    daily_df = (
        series.aggregate_daily_bookings(
            series.filter_positive_demand(bookings).filter(isnotnull("id_category")),
            "id_category",
        )
        .withColumn("_days", PER_CATEGORY.length())
        .filter(col("_days") >= MIN_CATEGORY_ROWS)
    )
    model_input_df = series.append_future_days(
        series.add_features(daily_df, PER_CATEGORY), PER_CATEGORY
    )
    model_input_df = model_input_df.withColumn(
        "recent_y", when(PER_CATEGORY.rows_after() < 2 * HORIZON_DAYS, col("y"))
    )
    recent_y, yhat = col("recent_y"), col("yhat")
    scored_df = with_group_aggregates(
        forecast(model_input_df, PER_CATEGORY.by, PUBLISHED_MODEL).select(
            "id_category", "ds", "y", *FORECAST_COLUMNS, "recent_y"
        ),
        PER_CATEGORY.by,
        {"mae": errors.mae(recent_y, yhat), "mape": 100 * errors.mape(recent_y, yhat)},
    )
    return scored_df.drop("recent_y")


def forecast_by_category(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one model per category with at least 60 booked days, and publish forecasts and recent error metrics."""
    warehouse = Store(spark, output_dir)
    bookings = load_warehouse_bookings(Sheets.exported(spark, source_dir), warehouse)
    published_df = warehouse.table("category_forecast").replace(
        category_forecasts(bookings)
    )
    metrics_df = (
        published_df.select("id_category", "mae", "mape")
        .distinct()
        .withColumn("last_update", current_timestamp())
    )
    warehouse.table("category_forecast_metrics").replace(metrics_df)
    COMMA_SEPARATED.write(
        published_df, warehouse.export_folder("category_forecast_csv")
    )
    return published_df
