"""Test the shuffles performed by the fact table's lookup joins."""

import re

import pytest

from fetemart.plans.warehouse import dimensions, facts
from fetemart.plans.warehouse.loader import refresh_dimensions
from fetemart.plans.warehouse.lookups import Lookups
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store
from tests.support import make_matched_bookings, collect_shuffle_stats, write_exports


@pytest.mark.parametrize("derive", [facts.first_bookings, facts.matched_reservations])
def test_many_null_ids_add_no_extra_shuffle(large_table_spark, tmp_path, derive):
    rows = make_matched_bookings(days=3)
    rows["stg_reservation"] += [
        {"id_service": str(i), "id_event": str(i)} for i in range(5000)
    ]
    fact_df = derive(
        Lookups(Sheets.exported(large_table_spark, write_exports(tmp_path, **rows)))
    )
    plan = fact_df._jdf.queryExecution().executedPlan().toString()
    # Expect one shuffle each for the reservation rows, the dimension members and the evaluations.
    assert len(re.findall(r"Exchange hashpartitioning\(id_reservation", plan)) == 3
    assert fact_df.count() == 3


def test_event_lookup_is_already_partitioned_by_join_key(large_table_spark, tmp_path):
    sheets = Sheets.exported(
        large_table_spark, write_exports(tmp_path, **make_matched_bookings(days=1))
    )
    warehouse = Store(large_table_spark)
    refresh_dimensions([dimensions.EVENT, dimensions.BENEFICIARY], sheets, warehouse)
    events_df = Lookups(sheets, warehouse).events(with_complaint=False)
    deduplicated_df = events_df.dropDuplicates(["id_event"])
    plans = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (events_df, deduplicated_df)
    )
    assert len({plan.count("Exchange hashpartitioning") for plan in plans}) == 1
    assert events_df.select("id_event", "event_sk", "beneficiary_sk").collect() == [
        (1, 1, 1)
    ]


def test_skewed_service_join_is_salted_without_shuffling_row_number(
    large_table_spark, tmp_path
):
    rows = make_matched_bookings(days=3)
    rows["stg_reservation"] *= 2000
    matched_df = facts.matched_reservations(
        Lookups(Sheets.exported(large_table_spark, write_exports(tmp_path, **rows)))
    )
    fact_df = matched_df.select(*facts.COLUMNS)
    shuffled_columns = {
        name
        for columns, _ in collect_shuffle_stats(fact_df)
        if "final_price" in columns
        for name in columns
    }
    assert "_salt" in shuffled_columns and "row_no" not in shuffled_columns
    assert sorted(row.id_reservation for row in fact_df.collect()) == [0, 1, 2]


def test_latest_evaluation_lookup_shuffles_each_column_and_reservation_once(
    large_table_spark, tmp_path
):
    evaluations = [
        ("1", "7", "5"),
        ("2", "8", "4"),
        ("3", "7", "2"),
        (None, "7", "1"),
        ("4", "8", None),
        ("5", None, "3"),
    ]
    rows = [
        dict(zip(("id_evaluation", "id_reservation", "rating"), values))
        for values in evaluations
    ]
    latest_df = Lookups(
        Sheets.exported(large_table_spark, write_exports(tmp_path, stg_evaluation=rows))
    ).evaluations()
    assert [
        (len(columns), count) for columns, count in collect_shuffle_stats(latest_df)
    ] == [(4, 2)]
    assert sorted(latest_df.collect()) == [(7, 3, 2), (8, 4, 0)]
