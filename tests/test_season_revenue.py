from fetemart.plans.marts.market import season_weather_revenue
from tests.support import make_matched_bookings, write_exports


def test_season_revenue_does_not_broadcast_reservations(spark, tmp_path):
    rows_by_table = make_matched_bookings(days=2)
    rows_by_table["stg_workbook"].append(
        {"sheet": "season_2024", "cells": ["W1", "2024-12-24", "Winter", "Snow"]}
    )
    report_df = season_weather_revenue(spark, write_exports(tmp_path, **rows_by_table))
    assert (
        "SortMergeJoin [reservation_sk"
        in report_df._jdf.queryExecution().executedPlan().toString()
    )
    assert report_df.collect() == [("Winter", "Snow", 2, 0, 0)]
