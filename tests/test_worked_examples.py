"""Tests of job results and output tables and files against small, hand-calculated examples."""

from decimal import Decimal

import pytest

from fetemart.plans.demand.providers import provider_naive_backtest
from fetemart.plans.imputation import fills
from fetemart.plans.marts.market import revenue_rollup
from fetemart.plans.quality.scores import quality_report
from fetemart.plans.staging import rejects, strict
from fetemart.plans.warehouse import fact_jobs
from fetemart.sources.delimited import PIPE_DELIMITED
from fetemart.sources.schemas import EVENT
from fetemart.sources.store import Store
from tests.support import (
    EARLY_DROP_DATE,
    make_matched_bookings,
    make_sheet_table,
    stamp,
    get_file_mtimes,
    write_exports,
)


@pytest.fixture
def four_bookings(tmp_path) -> str:
    """Export four reservations: 0 matches all lookups, 1 is cancelled, 2 has an unknown service, 3 has no evaluation."""
    rows = make_matched_bookings(days=4)
    for reservation, price in zip(rows["stg_reservation"], ("10", "20", "40.50", "80")):
        reservation["final_price"] = price
    rows["stg_reservation"][1]["status"] = "Cancelled"
    rows["stg_reservation"][2]["id_service"] = "7"
    rows["stg_evaluation"] = [
        {**row, "rating": "4"} for row in rows["stg_evaluation"][:3]
    ]
    rows["stg_service"][0]["price"] = "15"
    rows["stg_provider"][0]["city"] = "Aby"
    rows["stg_workbook"] += [
        {"sheet": "location", "cells": [code]} for code in ("0100", "0200")
    ]
    rows["stg_event_venue"] = [
        {"id_event": "1", "postal_code": code} for code in ("0100", " 200")
    ]
    return write_exports(tmp_path / "in", **rows)


def test_lenient_fact_keeps_unmatched_reservations(spark, four_bookings):
    fact_df = fact_jobs.fact_load_lenient(spark, four_bookings).orderBy(
        "id_reservation"
    )
    columns = [
        "reservation_sk",
        "service_sk",
        "evaluation_sk",
        "reservation_date_fk",
        "price",
        "rating",
    ]
    assert fact_df.select(columns).collect() == [
        (1, 1, 1, 20240101, 15, 4),
        (2, 1, 2, 20240102, 15, 4),
        (3, None, 3, 20240103, None, 4),
        (4, 1, None, 20240104, 15, None),
    ]


def test_lookup_failures_are_counted_and_quarantined(spark, four_bookings, tmp_path):
    losses = fact_jobs.fact_lookup_losses(spark, four_bookings, f"{tmp_path}/out")
    assert sorted(losses.collect()) == [
        ("evaluation", 1, 0.25, 80),
        ("loaded", 2, 0.5, 30),
        ("service", 1, 0.25, 40.5),
    ]
    quarantine_df = Store(spark, f"{tmp_path}/out").read(fact_jobs.QUARANTINE)
    assert sorted(quarantine_df.select("id_reservation", "outcome").collect()) == [
        (2, "service"),
        (3, "evaluation"),
    ]


def test_revenue_fact_uses_last_venue_as_event_location(spark, four_bookings):
    assert (
        fact_jobs.fact_revenues_load(spark, four_bookings)
        .select("location_sk")
        .collect()
        == [(2,)] * 4
    )


def test_rollup_excludes_revenue_from_cancelled_reservations(spark, four_bookings):
    food_totals = (3, 1, 1, 90)
    unknown_totals = (1, 0, 1, 40.5)
    assert sorted(revenue_rollup(spark, four_bookings).collect()) == [
        (0, "ALL", "ALL", "ALL", 4, 1, 1, 130.5),
        (1, "Food", "ALL", "ALL", *food_totals),
        (1, "Unknown", "ALL", "ALL", *unknown_totals),
        (2, "Food", "Aby", "ALL", *food_totals),
        (2, "Unknown", "Unknown", "ALL", *unknown_totals),
        (3, "Food", "Aby", "2024-01", *food_totals),
        (3, "Unknown", "Unknown", "2024-01", *unknown_totals),
    ]


def test_quality_report_scores_completeness_uniqueness_and_validity(spark, tmp_path):
    event = {"id_event": "1", "event_date": "2024-02-29", "title": " "}
    report_df = quality_report(
        spark,
        write_exports(tmp_path, stg_event=[event, event, {"event_date": "2023-02-29"}]),
    )
    scores = {row.table_name: row[1:] for row in report_df.collect()}
    # 7 of 18 cells are populated, 2 of 3 rows are distinct and 2 of 3 dates are valid.
    assert scores["stg_event"] == (
        *map(Decimal, ("38.89", "66.67", "66.67", "57.41")),
        False,
    )
    assert scores["stg_service"] == (None, 100, 100, None, False)
    assert scores["ALL"] == (None, None, None, Decimal("57.41"), False)


def test_naive_backtest_metrics_with_booking_spike_on_last_day(spark, tmp_path):
    rows = make_matched_bookings(days=70)
    rows["stg_reservation"] += [
        {**rows["stg_reservation"][-1], "id_reservation": str(100 + i)}
        for i in range(3)
    ]
    (metrics,) = provider_naive_backtest(
        spark, write_exports(tmp_path, **rows)
    ).collect()
    # The forecast is one booking per day. The holdout period has 33 bookings and a total sum of squares of 8.7.
    assert metrics[:6] == pytest.approx(
        (1, 70, 3 / 30, (9 / 30) ** 0.5, 75 / 30, 1 - 9 / 8.7)
    )
    assert metrics[6:] == pytest.approx((300 / 33, 3000 / 33, 3000 / 33))


def test_rejected_row_preserves_raw_cells(spark, tmp_path):
    row = {
        **make_matched_bookings(days=1)["stg_reservation"][0],
        "id_event": " #REF!",
        "final_price": "1,250.00",
    }
    rejects.reservation_reject_split(
        spark, write_exports(tmp_path / "in", stg_reservation=[row]), f"{tmp_path}/out"
    )
    (rejected,) = (
        Store(spark, f"{tmp_path}/out").read(rejects.QUARANTINE_TABLE).collect()
    )
    assert (rejected.raw_cells.asDict(), rejected.error_message) == (
        row,
        "id_event is unreadable:  #REF!",
    )


def test_imputed_events_and_services_are_written(spark, tmp_path):
    events = [
        {"id_event": "1", "budget": " 70", "title": "a|b"},
        {"id_event": "2", "budget": "n/a", "event_date": "soon"},
    ]
    services = [{"id_service": "1", "price": "12.5"}, {"id_service": "2", "title": " "}]
    source = write_exports(tmp_path / "in", stg_event=events, stg_service=services)
    output = f"{tmp_path}/out"
    fills.impute_event_budget_forest(spark, source, output)
    fills.impute_service_price_forest(spark, source, output)
    assert sorted(
        PIPE_DELIMITED.read(
            spark, f"{output}/event_completed/000001", EVENT.schema
        ).collect()
    ) == [
        (1, EARLY_DROP_DATE, "1", "a|b", None, " 70", None, None),
        (2, EARLY_DROP_DATE, "2", None, "soon", "70.00", None, None),
    ]
    priced_df = (
        Store(spark, output)
        .read("stg_service_priced")
        .select("id_service", "price", "title")
    )
    assert sorted(priced_df.collect()) == [("1", "12.5", None), ("2", "12.50", " ")]


@pytest.mark.parametrize(
    ("column", "cell"), [("id_event", "#REF!"), ("id_event", None), ("event_date", " ")]
)
def test_strict_load_raises_on_invalid_cell_and_leaves_table_unchanged(
    spark, tmp_path, column, cell
):
    store = Store(spark, str(tmp_path))
    valid = {"id_event": " 1", "event_date": stamp(EARLY_DROP_DATE), "budget": ""}
    event_df = strict.load_sheet_strict(
        spark.createDataFrame(make_sheet_table(EVENT.name, [valid, valid])),
        EVENT,
        store,
    )
    assert (
        event_df.select("id_event", "budget", "id_beneficiary").collect()
        == [(1, 0, None)] * 2
    )

    before = get_file_mtimes(tmp_path)
    rows = [valid, {**valid, column: cell, "budget": "12x"}, {**valid, "id_event": "x"}]
    with pytest.raises(
        strict.InvalidCellError, match=f"stg_event: row 2 has {cell!r} in {column}"
    ):
        strict.load_sheet_strict(
            spark.createDataFrame(make_sheet_table(EVENT.name, rows)), EVENT, store
        )
    assert get_file_mtimes(tmp_path) == before
