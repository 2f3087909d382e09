"""Test the demand model and its jobs against known signals, simple baselines and held-out days."""

import json
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from fetemart.models.forecasting import forecast
from fetemart.models.trend_season import ForecastSettings, fit_predict
from fetemart.plans.demand import dashboard, forecasts, providers, sql, tuning
from fetemart.plans.warehouse.bookings import get_bookings
from fetemart.sources.store import Store
from tests.support import assert_same_rows, make_matched_bookings, write_exports

FOLDERS = ["sample", "awkward"]


def to_pandas_by_date(table) -> pd.DataFrame:
    return table.to_pandas().sort_values("ds", ignore_index=True)


def assert_fits_history(history: pd.DataFrame, coverage: float | None = None) -> None:
    """Assert that the squared error is at most 5% above that of a linear baseline with weekday effects.

    If ``coverage`` is given, the prediction interval must also contain at least that fraction of the actual values.
    """
    dates = pd.to_datetime(history.ds)
    design_matrix = np.column_stack(
        [(dates - dates.min()).dt.days, np.eye(7)[dates.dt.weekday]]
    )
    baseline = design_matrix @ np.linalg.lstsq(design_matrix, history.y)[0]
    assert ((history.y - history.yhat) ** 2).sum() <= 1.05 * (
        (history.y - baseline) ** 2
    ).sum()
    if coverage:
        assert (
            history.y.between(history.yhat_lower, history.yhat_upper).mean() >= coverage
        )


def assert_interval_bounds_ordered(rows: pd.DataFrame) -> None:
    assert (
        (rows.yhat_lower >= 0)
        & (rows.yhat_lower <= rows.yhat)
        & (rows.yhat <= rows.yhat_upper)
    ).all()
    assert np.isfinite(rows.yhat_upper).all()


@pytest.mark.parametrize("mode", ["additive", "multiplicative"])
def test_model_extrapolates_known_signal(mode):
    rng = np.random.default_rng(0)
    days = np.arange(19_000, 20_130)
    trend = 100 + 0.1 * np.maximum(days - 19_400, 0)
    regressors = rng.random((len(days), 1))
    effects = (
        0.2 * np.sin(2 * np.pi * days / 7)
        + 0.3 * np.cos(2 * np.pi * days / 365.25)
        + 0.2 * regressors[:, 0]
    )
    signal = (
        trend * (1 + effects) if mode == "multiplicative" else trend + 100 * effects
    )
    y = np.where(days < 20_100, signal + rng.normal(0, 2, len(days)), np.nan)

    fitted = fit_predict(days, y, regressors, ForecastSettings(seasonality_mode=mode))
    assert np.abs(fitted["yhat"] - signal)[-30:].max() < 2
    regularized = fit_predict(days, y, regressors, ForecastSettings(1e-5, 1e-4, mode))
    assert (
        np.abs(np.diff(regularized["trend"], 2)).sum()
        < 0.01 * np.abs(np.diff(fitted["trend"], 2)).sum()
    )
    assert np.ptp(regularized["weekly"]) < 0.01 * np.ptp(fitted["weekly"])


@pytest.mark.parametrize(
    "history",
    [[5], [0, 0], [3, 9], [4] * 90, [0] * 89 + [1e12]],
    ids=lambda y: f"{len(y)} to {y[-1]}",
)
@pytest.mark.parametrize(
    "settings",
    [forecasts.PUBLISHED_MODEL, dashboard.TUNED_MODEL],
    ids=["published", "tuned"],
)
def test_model_handles_degenerate_histories(history, settings):
    y = np.array(history + [np.nan] * 30)
    assert_interval_bounds_ordered(
        pd.DataFrame(fit_predict(np.arange(len(y)), y, np.ones((len(y), 2)), settings))
    )


@pytest.mark.parametrize("days", [53, 60, 120, 400])
def test_published_model_converges_on_short_histories(expected, days):
    history = expected(f"{sql.FORECAST_FEATURES_SQL} ORDER BY ds")
    for start in range(0, 1000, 100):
        window = history[start : start + days]
        regressors = window[list(forecasts.PUBLISHED_MODEL.regressors)].to_numpy(float)
        fitted = fit_predict(
            window.index.to_numpy(),
            window.y.to_numpy(float),
            regressors,
            forecasts.PUBLISHED_MODEL,
        )
        assert_fits_history(window.assign(**fitted), coverage=0.85)


def test_held_out_days_do_not_leak_into_training(spark):
    def run_forecast(held_out_y: int):
        daily_df = spark.range(100).select(
            date_add(lit(date(2024, 1, 1)), col("id").cast("int")).alias("ds"),
            when(col("id") < 70, col("id") % 9).otherwise(held_out_y).alias("y"),
            "id",
        )
        return forecast(
            daily_df,
            [],
            replace(forecasts.PUBLISHED_MODEL, regressors=()),
            col("id") < 70,
        ).drop("y")

    assert_same_rows(run_forecast(0), run_forecast(10**6))


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_forecast_fits_history_and_matches_components(
    result, expected, folder
):
    published, components = (
        to_pandas_by_date(result(job, folder))
        for job in (forecasts.forecast_publish, forecasts.forecast_components)
    )
    history = expected(f"{sql.FORECAST_FEATURES_SQL} ORDER BY ds", folder)
    assert published.kind.tolist() == ["fitted"] * len(history) + ["forecast"] * 30
    assert published.y.dropna().tolist() == history.y.tolist()
    assert_interval_bounds_ordered(published)
    assert_fits_history(published.dropna(), coverage=0.85)

    np.testing.assert_allclose(published.yhat, components.yhat, atol=0.00501)
    np.testing.assert_allclose(
        components.yhat,
        (
            components.trend
            * (1 + components.weekly + components.yearly + components.regressors)
        ).clip(0),
    )
    assert components.weekly.nunique() == 7 and abs(components.weekly[:7].sum()) < 1e-6
    is_changepoint = (
        np.abs(np.diff(components.trend, 2)) > 1e-12 * components.trend.max()
    )
    assert is_changepoint.sum() <= 25 and not is_changepoint[-30:].any()


def test_holdout_error_is_within_tolerance_of_mean_baseline(result, expected):
    rows = to_pandas_by_date(result(forecasts.forecast_holdout))
    training = expected(f"{sql.FORECAST_FEATURES_SQL} ORDER BY ds").y[:-30]
    abs_errors = (rows.y - rows.yhat).abs()
    assert len(rows) == 30 and (rows.train_days == len(training)).all()
    assert_interval_bounds_ordered(rows)
    metrics = [
        abs_errors.mean(),
        np.sqrt((abs_errors**2).mean()),
        100 * (abs_errors / (rows.y + 1e-9)).mean(),
    ]
    np.testing.assert_allclose(rows[["mae", "rmse", "mape"]], [metrics] * 30)
    assert abs_errors.mean() <= 1.25 * (rows.y - training.mean()).abs().mean()


def test_cross_validation_error_is_within_tolerance_of_mean_baseline(result, expected):
    rows = to_pandas_by_date(result(tuning.forecast_cross_validation))
    history = expected(sql.FORECAST_FEATURES_SQL)
    cutoffs = [
        history.ds.max() - timedelta(offset)
        for offset in range(30, len(history) - 365, 90)
    ]
    assert rows.groupby("cutoff").horizon.agg(list).to_dict() == dict.fromkeys(
        cutoffs, list(range(1, 31))
    )
    abs_errors = (rows.y - rows.yhat).abs()
    np.testing.assert_allclose(
        rows.horizon_mae, abs_errors.groupby(rows.horizon).transform("mean")
    )
    relative_errors = (abs_errors / rows.y).where(rows.y > 0)
    np.testing.assert_allclose(
        rows.horizon_mape, relative_errors.groupby(rows.horizon).transform("mean")
    )
    training_means = rows.cutoff.map(
        {cutoff: history.y[history.ds <= cutoff].mean() for cutoff in cutoffs}
    )
    assert abs_errors.mean() <= 1.1 * (rows.y - training_means).abs().mean()


def test_grid_search_scores_every_config(result):
    grid = (
        result(tuning.forecast_grid_search)
        .to_pandas()
        .set_index("config_no")
        .sort_index()
    )
    assert grid.index.tolist() == list(range(1, 33))
    assert grid.iloc[[1, 30], :3].to_numpy().tolist() == [
        [0.001, 0.01, "additive"],
        [0.5, 10.0, "multiplicative"],
    ]
    assert grid.score.nunique() == 32 and grid.score.max() < tuning.FAILED_SCORE
    assert grid.index[grid.is_best].tolist() == [grid.score.idxmin()]

    unscored = result(tuning.forecast_grid_search, "empty").to_pandas()
    assert (unscored.score == tuning.FAILED_SCORE).all() and unscored.config_no[
        unscored.is_best
    ].tolist() == [1]


def test_grid_score_matches_error_from_refitting_at_each_cutoff(spark, exports, result):
    history = (
        dashboard.build_dashboard_series(get_bookings(spark, exports["sample"], None))
        .where("NOT is_future")
        .toPandas()
    )
    cutoffs = [
        history.ds.max() - timedelta(offset)
        for offset in range(30, len(history) - 365, 90)
    ]
    best = result(tuning.forecast_grid_search).to_pandas().query("is_best").iloc[0]
    settings = replace(
        dashboard.TUNED_MODEL, **{name: best[name] for name in tuning.GRID}
    )

    def refit(cutoff):
        fold_df = spark.createDataFrame(history[history.ds <= cutoff + timedelta(30)])
        return (
            forecast(fold_df, [], settings, learn_from=fold_df.ds <= cutoff)
            .toPandas()
            .sort_values("ds")[-30:]
        )

    predictions = pd.concat(map(refit, cutoffs))
    residuals = predictions.y - predictions.yhat
    has_zero_actual = (predictions.y == 0).any()
    assert (best.folds, best.metric) == (
        len(cutoffs),
        "rmse" if has_zero_actual else "mape",
    )
    score = (
        np.sqrt((residuals**2).mean())
        if has_zero_actual
        else (residuals / predictions.y).abs().mean()
    )
    assert best.score == pytest.approx(score)


def test_grid_search_does_not_select_config_that_fails_to_fit(
    spark, tmp_path, monkeypatch
):
    def forecast_with_failed_first_config(df, *args, **kwargs):
        return df.withColumn(
            "yhat", when(col("config_no") > 1, col("y") * (1 + col("config_no") / 100))
        )

    monkeypatch.setattr(tuning, "forecast", forecast_with_failed_first_config)
    rows = make_matched_bookings(days=400)
    rows["stg_marketing_spend"] += [{"month": "2025-01"}, {"month": "2025-02"}]
    grid = tuning.forecast_grid_search(spark, write_exports(tmp_path, **rows)).orderBy(
        "config_no"
    )
    first, second = grid.select("folds", "metric", "score", "is_best").take(2)
    assert first == (1, "mape", tuning.FAILED_SCORE, False) and second == (
        1,
        "mape",
        pytest.approx(0.02),
        True,
    )


def test_json_export_contains_history_forecast_and_validation_sections(result):
    sections = dict(
        list(
            result(forecasts.forecast_json_export)
            .to_pandas()
            .sort_values("position")
            .groupby("section")
        )
    )
    published = to_pandas_by_date(result(forecasts.forecast_publish))
    for name, source, value_columns in (
        ("historical", published[-120:-30], ["y"]),
        ("forecast", published[-30:], list(forecasts.FORECAST_COLUMNS)),
        (
            "test_validation",
            to_pandas_by_date(result(forecasts.forecast_holdout)),
            ["y", *forecasts.FORECAST_COLUMNS],
        ),
    ):
        assert sections[name].ds.tolist() == source.ds.tolist()
        np.testing.assert_allclose(
            sections[name].iloc[:, 3:].dropna(axis=1),
            source[value_columns],
            atol=0.0551,
        )


@pytest.mark.parametrize("folder", FOLDERS)
def test_fits_one_model_per_category_with_enough_history(result, expected, folder):
    day_counts = (
        expected(sql.DAILY_CATEGORY_SERIES_SQL, folder).groupby("id_category").size()
    )
    rows = to_pandas_by_date(result(forecasts.forecast_by_category, folder))
    assert (
        rows.groupby("id_category").size().to_dict()
        == (day_counts[day_counts >= 60] - 7 + 30).to_dict()
    )
    assert_interval_bounds_ordered(rows)
    for _, history in rows.dropna().groupby("id_category"):
        assert_fits_history(history, coverage=0.8)
        abs_errors = (history.y - history.yhat).abs()[-30:]
        np.testing.assert_allclose(history.mae, abs_errors.mean())
        np.testing.assert_allclose(
            history.mape, 100 * (abs_errors / history.y[-30:]).mean()
        )


@pytest.mark.parametrize("folder", FOLDERS)
def test_fits_one_model_per_provider_with_enough_history(result, expected, folder):
    expected_rows = expected(sql.PROVIDER_HISTORIES_SQL, folder)
    rows = to_pandas_by_date(result(providers.forecast_by_provider, folder))
    assert len(rows) == 30 * len(expected_rows)
    pd.testing.assert_frame_equal(
        rows.groupby("id_provider", as_index=False).last()[expected_rows.columns],
        expected_rows,
        check_dtype=False,
    )
    assert_interval_bounds_ordered(rows)
    assert (rows.fit_rmse <= 1.05 * rows.baseline_rmse + 0.01).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_dashboard_chart_and_kpis_are_consistent(result, expected, folder):
    chart = to_pandas_by_date(result(dashboard.forecast_dashboard_series, folder))
    assert_same_rows(
        chart[["ds", "category", "actual"]].dropna(),
        expected(sql.CATEGORY_ACTUALS_SQL, folder),
    )
    daily_df = chart.groupby("ds", as_index=False).agg(
        y=("actual", "sum"),
        yhat=("prediction", "max"),
        yhat_lower=("lower_bound", "max"),
        yhat_upper=("upper_bound", "max"),
    )
    assert_interval_bounds_ordered(daily_df)
    assert_fits_history(daily_df[:-30], coverage=0.65)

    total, trend, risk, accuracy = (
        result(dashboard.forecast_dashboard_kpis, folder).to_pandas().itertuples()
    )
    assert total.value == round(daily_df.yhat[-30:].sum())
    assert trend.basis == pytest.approx(daily_df.y[-61:-30].mean())
    assert trend.value == pytest.approx(
        100 * (daily_df.yhat[-30:].mean() / trend.basis - 1), abs=0.00501
    )
    assert risk.basis == daily_df.y[
        -60:-30
    ].sum() and risk.value + accuracy.value == pytest.approx(100)
    assert 0 <= risk.value < 100


def test_daily_accuracy_kpis(result):
    total, accuracy, risk = (
        result(dashboard.forecast_daily_accuracy_kpis).to_pandas().itertuples()
    )
    assert (
        total.value > 0
        and 0 < accuracy.value < 100
        and risk.display == f"{risk.value}%"
    )


def test_short_history_yields_kpis_without_backtest(spark, tmp_path):
    kpis = dashboard.forecast_dashboard_kpis(
        spark, write_exports(tmp_path, **make_matched_bookings(days=60))
    ).collect()
    assert [(kpi.value, kpi.basis) for kpi in kpis] == [
        (150, None),
        (0, 5),
        (100, None),
        (0, None),
    ]


def test_single_day_history_yields_no_kpis(spark, tmp_path):
    assert dashboard.forecast_dashboard_kpis(
        spark, write_exports(tmp_path, **make_matched_bookings(days=1))
    ).isEmpty()


def test_exports_are_written_to_warehouse_output_directory(spark, tmp_path):
    source = write_exports(tmp_path / "in", **make_matched_bookings(days=70))
    output = tmp_path / "out"
    for job in (
        forecasts.forecast_publish,
        forecasts.forecast_by_category,
        forecasts.forecast_json_export,
    ):
        job(spark, source, str(output))

    store = Store(spark, str(output))
    assert store.read("forecast_metrics").select("mae", "horizon_days").collect() == [
        (0, 30)
    ]
    assert store.read("category_forecast_metrics").columns == [
        "id_category",
        "mae",
        "mape",
        "last_update",
    ]
    for name, row_count in (
        ("forecast_csv", 93),
        ("history_csv", 63),
        ("category_forecast_csv", 93),
    ):
        assert (
            sum(len(pd.read_csv(file)) for file in output.glob(f"{name}/*/*.csv"))
            == row_count
        )
    (json_path,) = output.glob("forecast_json/*/*.json")
    metrics = json.loads(json_path.read_text())["metrics"]
    assert metrics == {
        "mae": 0,
        "rmse": 0,
        "mape": 0,
        "horizon_days": 30,
        "train_days": 33,
    }
