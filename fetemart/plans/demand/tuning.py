"""Rolling-origin cross-validation and hyperparameter tuning. Each fit is its own Spark group, so fits run in parallel."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    lit,
    row_number,
    size,
    try_divide,
    when,
)

from fetemart.functions import errors
from fetemart.models.forecasting import forecast
from fetemart.operators.frames import (
    constant_rows,
    inline_constants,
    with_group_aggregates,
)
from fetemart.plans.demand import series
from fetemart.plans.demand.dashboard import TUNED_MODEL, build_dashboard_series
from fetemart.plans.demand.forecasts import PUBLISHED_MODEL
from fetemart.plans.demand.series import TOTAL
from fetemart.plans.warehouse.bookings import load_warehouse_bookings
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

# Hyperparameter values for the grid search.
GRID = {
    "changepoint_prior_scale": (0.001, 0.05, 0.1, 0.5),
    "seasonality_prior_scale": (0.01, 0.1, 1.0, 10.0),
    "seasonality_mode": ("multiplicative", "additive"),
}
FAILED_SCORE = 1e9


def _is_training_day() -> Column:
    return col("ds") <= col("cutoff")


def forecast_cross_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the published model at every rolling origin, and report its errors by forecast horizon."""
    history = series.forecast_features(spark, source_dir, output_dir).select(
        "ds", "y", *PUBLISHED_MODEL.regressors
    )
    predictions_df = (
        forecast(
            TOTAL.folds(history),
            ["cutoff"],
            PUBLISHED_MODEL,
            learn_from=_is_training_day(),
        )
        .filter(~_is_training_day())
        .select("cutoff", "ds", datediff("ds", "cutoff").alias("horizon"), "y", "yhat")
    )
    y, yhat = col("y"), col("yhat")
    metrics = {"horizon_mae": errors.mae(y, yhat), "horizon_mape": errors.mape(y, yhat)}
    return with_group_aggregates(predictions_df, ["horizon"], metrics)


def forecast_grid_search(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate 32 configurations of the dashboard model at every rolling origin, and flag the best.

    The score is MAPE, or RMSE if any validation day has zero demand. A configuration with no
    folds, or with a failed fit, gets ``FAILED_SCORE`` so that it ranks last.
    """
    configs = inline_constants(
        "config_no int, changepoint_prior_scale double, seasonality_prior_scale double, seasonality_mode string",
        (
            (config_no, *values)
            for config_no, values in enumerate(product(*GRID.values()), 1)
        ),
    )
    bookings = load_warehouse_bookings(
        Sheets.exported(spark, source_dir), Store(spark, output_dir)
    )
    daily_df = build_dashboard_series(bookings).filter(~col("is_future"))
    folds_df = TOTAL.folds(daily_df.select("ds", "y", *TUNED_MODEL.regressors)).select(
        "*", configs
    )
    predictions_df = forecast(
        folds_df, ["cutoff", *GRID], TUNED_MODEL, learn_from=_is_training_day()
    ).filter(~_is_training_day())

    y, yhat = col("y"), col("yhat")
    has_zero_actual = count_if(y == 0) > 0
    score = when(has_zero_actual, errors.rmse(y, yhat)).otherwise(
        avg(F.abs(try_divide(y - yhat, y)))
    )
    scored_df = (
        predictions_df.unionByName(
            constant_rows(spark, configs), allowMissingColumns=True
        )
        .groupBy("config_no", *GRID)
        .agg(
            size(collect_set("cutoff")).alias("folds"),
            when(has_zero_actual, "rmse").otherwise("mape").alias("metric"),
            coalesce(when(count(yhat) == count(y), score), lit(FAILED_SCORE)).alias(
                "score"
            ),
        )
    )
    return scored_df.withColumn(
        "is_best", row_number().over(Window.orderBy("score", "config_no")) == 1
    )
