"""Test the cancellation models against closed-form solutions and metrics recomputed from their predictions."""

import numpy as np
import pandas as pd
import pytest

from fetemart.models.forests import Forest
from fetemart.plans.cancellation import dashboard, histogram, sql, study
from fetemart.plans.cancellation.features import FEATURES, VOLUME_AND_PRICE_FEATURES
from tests.support import assert_same_rows, make_matched_bookings, write_exports

FOLDERS = ["sample", "awkward"]


def assert_scored_on_test_rows(rows: pd.DataFrame) -> None:
    test = rows[rows.is_test]
    residuals = test.actual - test.predicted
    metrics = [
        1 - (residuals**2).mean() / test.actual.var(ddof=0),
        np.sqrt((residuals**2).mean()),
        residuals.abs().mean(),
    ]
    assert (len(rows), len(test)) == (46, 10)
    np.testing.assert_allclose(rows[["r2", "rmse", "mae"]], [metrics] * 46)


@pytest.mark.parametrize("folder", FOLDERS)
def test_models_are_compared_on_same_holdout(result, expected, folder):
    rows = (
        result(study.cancellation_model_comparison, folder)
        .to_pandas()
        .sort_values("bucket")
    )
    buckets = expected(sql.CANCELLATION_BUCKET_FEATURES_SQL, folder).sort_values(
        "bucket"
    )
    features = buckets[list(FEATURES)].to_numpy(float)
    assert (rows.groupby("bucket").is_test.nunique() == 1).all()
    assert set(rows.model[rows.is_best]) == {rows.model[rows.r2.idxmax()]}
    assert (rows.acceptable == (rows.r2 >= 0.3)).all()
    for model in study.MODELS:
        model_rows = rows[rows.model == model]
        training = model_rows[~model_rows.is_test]
        assert_scored_on_test_rows(model_rows)
        assert (
            (training.actual - training.predicted) ** 2
        ).mean() <= training.actual.var(ddof=0)
        if model in ("linear", "ridge"):
            centred = features - features[~model_rows.is_test].mean(axis=0)
            x = centred[~model_rows.is_test]
            y = training.actual.to_numpy()
            coefficients = (
                np.linalg.pinv(x.T @ x + (model == "ridge") * np.eye(len(FEATURES)))
                @ x.T
                @ y
            )
            np.testing.assert_allclose(
                model_rows.predicted, y.mean() + centred @ coefficients, atol=1e-6
            )


@pytest.mark.parametrize("folder", FOLDERS)
def test_forest_tuning_uses_same_holdout_and_bins_residuals(result, folder):
    rows = result(study.cancellation_forest_tuning, folder).to_pandas()
    comparison = result(study.cancellation_model_comparison, folder).to_pandas()
    assert set(rows.bucket[rows.is_test]) == set(comparison.bucket[comparison.is_test])
    assert set(rows.trees[rows.is_best]) == {rows.trees[rows.r2.idxmax()]}
    for num_trees in (100, 200, 300):
        model_rows = rows[rows.trees == num_trees]
        test = model_rows[model_rows.is_test]
        training = model_rows[~model_rows.is_test]
        assert_scored_on_test_rows(model_rows)
        assert model_rows.predicted.between(
            training.actual.min(), training.actual.max()
        ).all()
        assert training.residual_bin.isna().all()
        assert (
            test.residual_bin
            == np.digitize(
                test.residual, np.histogram_bin_edges(test.residual, 10)[1:-1]
            )
        ).all()


@pytest.mark.parametrize("folder", FOLDERS)
def test_dashboard_tables_use_same_forest_model(result, expected, folder):
    months = expected(sql.CANCELLATION_MONTHLY_FEATURES_SQL, folder).sort_values(
        "month"
    )
    rates = months.cancellation_rate
    (next_month,) = result(dashboard.cancellation_next_month, folder).to_pylist()
    assert [next_month[name] for name in VOLUME_AND_PRICE_FEATURES] == pytest.approx(
        months[list(VOLUME_AND_PRICE_FEATURES)].mean().tolist()
    )
    assert [
        next_month["cancel_rate_lag2"],
        next_month["cancel_rate_lag1"],
    ] == pytest.approx(rates[-2:].tolist())
    assert rates.min() <= next_month["predicted_rate"] <= rates.max()
    assert next_month["alarm"] == (next_month["predicted_rate"] > 0.1)

    kpis = result(dashboard.cancellation_dashboard_kpis, folder).to_pandas()
    rate, deviation, reliability, accuracy = kpis.itertuples()
    assert (
        rate.value
        == round(100 * next_month["predicted_rate"], 2)
        == pytest.approx(deviation.value + 10)
    )
    assert (rate.display, rate.months) == (f"{rate.value}%", len(months))
    assert 30 <= reliability.value <= 100 and 0 < accuracy.value <= 100

    table = result(dashboard.cancellation_dashboard_series, folder)
    assert_same_rows(
        table.drop_columns("predicted_rate"), expected(sql.CATEGORY_RATES_SQL, folder)
    )
    chart = table.to_pandas()
    assert (chart.groupby("month").predicted_rate.nunique() == 1).all()
    assert chart.predicted_rate.between(rates.min(), rates.max()).all()


def test_feature_importances_are_ranked_and_sum_to_one(result):
    rows = (
        result(dashboard.cancellation_feature_importance)
        .to_pandas()
        .sort_values("position")
    )
    assert set(rows.feature) == set(
        FEATURES
    ) and rows.importance.sum() == pytest.approx(1)
    assert rows.importance.is_monotonic_decreasing


def test_feature_importances_are_normalized_across_all_trees(spark):
    # A single outlier, identified only by ``spike``, accounts for nearly all the error,
    # but is missing from the bootstrap samples of about a third of the trees.
    df = spark.range(40).selectExpr(
        "id % 2 AS parity", "INT(id = 0) AS spike", "id % 2 + 1000 * INT(id = 0) AS y"
    )
    forest = Forest.fit(df, "y", ["parity", "spike"])
    assert (
        forest.importances(spark)["spike"]
        > 0.999
        > 0.8
        > forest.model.featureImportances[1]
    )


def test_time_split_holds_out_last_20_percent_of_months_with_reservations(result):
    months = result(dashboard.cancellation_monthly_features).to_pandas()
    holdout, training = (
        result(dashboard.cancellation_time_split)
        .to_pandas()
        .sort_values("sample")
        .itertuples()
    )
    assert (
        holdout.months + training.months
        == (months.total_reservations > 0).sum()
        < len(months)
    )
    assert holdout.months == (holdout.months + training.months) // 5
    assert holdout.first_month > training.first_month and holdout.r2 < training.r2


def test_insufficient_data_yields_zero_importances_and_no_buckets(spark, tmp_path):
    source = write_exports(tmp_path, **make_matched_bookings(days=95))
    importances = sorted(
        dashboard.cancellation_feature_importance(spark, source).collect()
    )
    assert importances == [
        (name, 0, True, position) for position, name in enumerate(sorted(FEATURES), 1)
    ]
    assert study.cancellation_bucket_features(spark, source).isEmpty()
    (non_empty_bin,) = (
        histogram.cancellation_rate_histogram(spark, source)
        .where("services > 0")
        .collect()
    )
    assert (non_empty_bin.bin, non_empty_bin.reservations) == (7, 95)
