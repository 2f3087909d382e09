"""Tests for analytics jobs that read from a persisted fact table."""

import pandas as pd
import pytest

from fetemart.cli import discover_jobs
from fetemart.plans.cancellation.dashboard import (
    cancellation_dashboard_series,
    cancellation_monthly_features,
)
from fetemart.plans.demand.forecasts import forecast_holdout
from fetemart.plans.demand.series import daily_category_series, forecast_features
from fetemart.plans.marts.refresh import analytics_refresh_run, refresh_analytics
from fetemart.plans.warehouse.bookings import read_bookings
from fetemart.plans.warehouse.fact_jobs import fact_load_strict
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store, Table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def warehouse(spark, exports, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    fact_load_strict(spark, exports["sample"], warehouse_dir)
    return warehouse_dir


@pytest.mark.parametrize(
    "job",
    [
        daily_category_series,
        forecast_features,
        forecast_holdout,
        cancellation_monthly_features,
    ],
)
def test_analytics_job_reads_only_from_up_to_date_warehouse(
    spark, exports, result, warehouse, job
):
    df = job(spark, exports["sample"], warehouse)
    assert df.inputFiles() and all(warehouse in path for path in df.inputFiles())
    assert_same_rows(df, result(job))


def test_refresh_persists_job_outputs_without_reading_source_sheets(
    spark, result, warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delattr(Sheets, "raw")
        table_names = [
            row.table_name
            for row in refresh_analytics(spark, warehouse, str(tmp_path)).collect()
        ]
    assert len(table_names) == 11
    for name in table_names:
        stored = Store(spark, str(tmp_path)).read(name).toArrow()
        job_output = result(discover_jobs()[name])
        if name.startswith("cancellation_dashboard"):
            assert (stored.column_names, stored.num_rows) == (
                job_output.column_names,
                job_output.num_rows,
            )
        else:
            assert_same_rows(stored, job_output)


def test_second_refresh_fully_overwrites_first(result):
    summary = (
        result(analytics_refresh_run)
        .to_pandas()
        .set_index(["refresh_no", "table_name"])
    )
    assert len(summary) == 22 and summary.total[1].sum() < summary.total[2].sum()
    for name, stats in summary.loc[2].iterrows():
        pdf = result(discover_jobs()[name]).to_pandas()
        dates = pdf.filter(["ds", "month"])
        values = pdf.filter(["y", "actual", "total_reservations"])
        assert stats.stored_rows == len(pdf)
        assert stats.last_day == (None if dates.empty else dates.iloc[:, 0].max())
        assert (
            pd.isna(stats.total)
            if values.empty
            else stats.total == values.iloc[:, 0].sum()
        )
    assert result(analytics_refresh_run, "empty")["stored_rows"].to_pylist() == [0] * 22


def test_reservation_dimension_is_not_broadcast(spark, warehouse):
    plan = (
        read_bookings(Store(spark, warehouse))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "Join [reservation_sk" in plan
        and "BroadcastHashJoin [reservation_sk" not in plan
    )


def test_refresh_jobs_do_not_recompute_warehouse_joins(
    spark, warehouse, tmp_path, monkeypatch
):
    input_files = []
    monkeypatch.setattr(
        Table, "replace", lambda _, df: input_files.extend(df.inputFiles()) or df
    )
    refresh_analytics(spark, warehouse, str(tmp_path))
    assert input_files and not any(warehouse in path for path in input_files)


def test_cancellation_dashboard_does_not_recompute_warehouse_joins(
    spark, exports, warehouse
):
    input_files = cancellation_dashboard_series(
        spark, exports["sample"], warehouse
    ).inputFiles()
    assert input_files and not any(warehouse in path for path in input_files)
