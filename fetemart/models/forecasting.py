"""Fit the demand model to many time series in parallel, one fit per Spark group.

The input is already aggregated to daily series, so group size is bounded by the date range.
"""

from collections.abc import Sequence
from dataclasses import fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, when

from fetemart.models.trend_season import (
    OUTPUT_COLUMNS,
    WEEK,
    ForecastSettings,
    fit_predict,
)
from fetemart.operators.series import HORIZON_DAYS, Series


def _day_numbers(series: pa.Table) -> np.ndarray:
    return series["ds"].cast(pa.int32()).to_numpy()


def forecast(
    daily_df: DataFrame,
    group_cols: Sequence[str],
    settings: ForecastSettings,
    learn_from: Column | None = None,
) -> DataFrame:
    """Fit a model to each group of ``daily_df`` and add ``OUTPUT_COLUMNS`` to every row.

    Training uses the rows where ``y`` is not null and ``learn_from`` is true; each group needs at least
    one. A grouping column named after a ``ForecastSettings`` field overrides that field for its group.
    A fit that fails numerically yields nulls without affecting the other groups.
    """
    override_fields = [
        field.name for field in fields(ForecastSettings) if field.name in group_cols
    ]

    def fit_group(series: pa.Table) -> pa.Table:
        series = series.sort_by("ds")
        group_settings = replace(
            settings, **{name: series[name][0].as_py() for name in override_fields}
        )
        regressor_values = series["_regressors"].combine_chunks().flatten()
        regressors = np.array(regressor_values).reshape(
            len(series), len(group_settings.regressors)
        )
        try:
            outputs = fit_predict(
                _day_numbers(series),
                series["_target"].to_numpy(),
                regressors,
                group_settings,
            )
        except np.linalg.LinAlgError:
            outputs = dict.fromkeys(OUTPUT_COLUMNS, np.full(len(series), np.nan))
        series = series.drop_columns(["_target", "_regressors"])
        for name in OUTPUT_COLUMNS:
            series = series.append_column(
                name, pa.array(outputs[name], mask=~np.isfinite(outputs[name]))
            )
        return series

    target = col("y") if learn_from is None else when(learn_from, col("y"))
    prepared_df = daily_df.withColumns(
        {
            "_target": target.cast("double"),
            "_regressors": array(*settings.regressors).cast("array<double>"),
        }
    )
    output_fields = [*daily_df.dtypes, *((name, "double") for name in OUTPUT_COLUMNS)]
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in output_fields)
    grouped = (
        Series(group_cols).spread(prepared_df).groupBy(*group_cols)
        if group_cols
        else prepared_df.groupBy()
    )
    return grouped.applyInArrow(fit_group, schema)


def forecast_counts(
    counts_df: DataFrame, key: str, settings: ForecastSettings
) -> DataFrame:
    """Forecast ``HORIZON_DAYS`` ahead for each series of daily counts ``y``, treating missing days as 0.

    Only days with counts are sent to Python and only forecast rows are returned, so this scales to
    millions of sparse series. Each row also includes the history's length and total, the model's
    in-sample RMSE, and the RMSE of a weekday-mean baseline.
    """

    def fit_group(series: pa.Table) -> pa.Table:
        observed_days = _day_numbers(series)
        days = np.arange(
            observed_days.min(), observed_days.max() + HORIZON_DAYS + 1, dtype=np.int32
        )
        history = np.bincount(observed_days - days[0], series["y"].to_numpy())
        y = np.pad(history, (0, HORIZON_DAYS), constant_values=np.nan)
        outputs = fit_predict(days, y, np.empty((len(days), 0)), settings)

        weekday = np.arange(len(history)) % WEEK
        weekday_means = (np.bincount(weekday, history) / np.bincount(weekday))[weekday]
        columns = {
            key: pa.repeat(series[key][0], HORIZON_DAYS),
            "ds": pa.array(days[-HORIZON_DAYS:], pa.date32()),
            "history_days": np.full(HORIZON_DAYS, len(history), np.int32),
            "history_total": np.full(HORIZON_DAYS, history.sum(), np.int64),
            **{
                name: outputs[name][-HORIZON_DAYS:]
                for name in ("yhat", "yhat_lower", "yhat_upper")
            },
        }
        for name, fitted in (
            ("baseline_rmse", weekday_means),
            ("fit_rmse", outputs["yhat"][: len(history)]),
        ):
            columns[name] = np.full(
                HORIZON_DAYS, np.sqrt(np.mean((history - fitted) ** 2))
            )
        return pa.table(columns)

    return counts_df.groupBy(key).applyInArrow(
        fit_group,
        f"`{key}` {dict(counts_df.dtypes)[key]}, ds date, history_days int, history_total bigint, "
        "yhat double, yhat_lower double, yhat_upper double, baseline_rmse double, fit_rmse double",
    )
