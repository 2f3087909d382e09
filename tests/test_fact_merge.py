"""Test that source changes propagate to the stored fact table and that merges avoid unnecessary work."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import udf

from fetemart.plans.warehouse import dimensions, fact_jobs, fact_merge, facts, sql
from fetemart.plans.warehouse.full_run import warehouse_load
from fetemart.plans.warehouse.loader import load_dimension
from fetemart.sources.schemas import MARKETING_SPEND
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_matched_bookings,
    query_duckdb,
    stamp,
    write_exports,
)

VALUE_COLUMNS = ["id_reservation", *facts.DATE_ROLES, *facts.MEASURES]
OLD_DAY = stamp(date(2023, 5, 1))
OLD_EVENT_DAY = stamp(date(2023, 6, 1))

# (sheet, late-arriving row, expected change to the 2023 reservation), applied in order.
LATE_ROWS = [
    ("stg_provider", {"id_provider": "2"}, None),
    ("stg_beneficiary", {"id_beneficiary": "2"}, None),
    ("stg_complaint", {"id_complaint": "2", "id_beneficiary": "2"}, "inserted"),
    (
        "stg_evaluation",
        {"id_evaluation": "100", "id_reservation": "99", "rating": "4"},
        "updated",
    ),
    ("stg_service", {"id_service": "2", "id_provider": "2", "price": "75"}, "updated"),
    ("stg_visitors", {"date": OLD_EVENT_DAY, "visitors": "900"}, "updated"),
    ("stg_marketing_spend", {"month": "2023-05", "marketing_spend": "10"}, "updated"),
    (
        "stg_event",
        {"id_event": "2", "event_date": "postponed", "id_beneficiary": "2"},
        "deleted",
    ),
]


def test_late_arriving_rows_reprocess_only_affected_reservations_and_partitions(
    spark, tmp_path, monkeypatch
):
    rows = make_matched_bookings(days=5)
    output = tmp_path / "out"
    affected_ids = []
    rows["stg_reservation"].append(
        {
            "id_reservation": "99",
            "id_service": "2",
            "id_event": "2",
            "reservation_date": OLD_DAY,
            "status": "pending",
        }
    )
    rows["stg_evaluation"].append({"id_evaluation": "99", "id_reservation": "99"})
    rows["stg_service"].append({"id_service": "2", "id_provider": "2"})
    rows["stg_event"].append(
        {"id_event": "2", "event_date": OLD_EVENT_DAY, "id_beneficiary": "2"}
    )
    rows["stg_visitors"].append({"date": OLD_EVENT_DAY})
    rows["stg_marketing_spend"].append({"month": "2023-05"})
    fact_merge.merge_fact(
        Sheets.exported(spark, write_exports(tmp_path / "in", **rows)),
        Store(spark, str(output)),
    )
    original_lookups_for = fact_merge._lookups_for

    def spy_lookups_for(reservations, *args):
        affected_ids[:] = [row.id_reservation for row in reservations.collect()]
        return original_lookups_for(reservations, *args)

    monkeypatch.setattr(fact_merge, "_lookups_for", spy_lookups_for)
    for sheet, row, change in LATE_ROWS:
        affected_ids.clear()
        rows[sheet].append(row)
        source = write_exports(tmp_path / sheet, **rows)
        report_df = fact_jobs.fact_incremental_merge(spark, source, str(output)).select(
            "id_reservation", "change"
        )
        assert sorted(report_df.collect()) == [
            *((day, "kept") for day in range(5)),
            *([(99, change)] if change else []),
        ]
        assert affected_ids == [99]
        latest_version_dir = max((output / "fact").iterdir())
        assert [path.name for path in latest_version_dir.glob("*=*")] == (
            ["reservation_year=2023"] if change else []
        )
        expected = query_duckdb(
            connect_duckdb(source), sql.FACT_LOAD_STRICT_SQL
        ).select(VALUE_COLUMNS)
        assert_same_rows(
            facts.read_fact(facts.STRICT, Store(spark, str(output))).select(
                VALUE_COLUMNS
            ),
            expected,
        )


@pytest.mark.parametrize(
    "job",
    [fact_jobs.fact_load_strict, fact_jobs.fact_incremental_merge, warehouse_load],
)
def test_same_size_file_edit_in_directory_export_updates_fact_table(
    spark, tmp_path, job
):
    source = write_exports(
        tmp_path / "in", skip=[MARKETING_SPEND.name], **make_matched_bookings(days=1)
    )
    part_file = tmp_path / "in" / f"{MARKETING_SPEND.name}.csv" / "part.csv"
    part_file.parent.mkdir()
    for spend in (100, 900):
        part_file.write_text(
            f"row_no,drop_date,{','.join(MARKETING_SPEND.columns)}\n1,2024-06-01,1,2024-01,{spend},0\n"
        )
        job(spark, source, f"{tmp_path}/out")
        assert Store(spark, f"{tmp_path}/out").read("fact").select(
            "marketing_spend"
        ).collect() == [(spend,)]


def test_patch_overwrites_adds_and_clears_partitions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "value string, year int")

    table = Store(spark, str(tmp_path)).table("years")
    table.replace(make_df(("a", 1), ("b", 2), ("c", 3)), partition_by=["year"])
    table.patch(make_df(("d", 2), ("e", 4)), "", "year", [2, 3, 4])
    assert sorted(Store(spark, str(tmp_path)).read("years").collect()) == [
        ("a", 1),
        ("d", 2),
        ("e", 4),
    ]
    table.patch(make_df(), "", "year", [1, 2, 4])
    assert_same_rows(Store(spark, str(tmp_path)).read("years"), make_df())


def test_upsert_computes_each_dimension_member_once(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    warehouse = Store(spark, f"{tmp_path}/out")
    counting_udf = udf(
        lambda key: call_count.add(1) or key, "bigint", useArrow=False
    ).asNondeterministic()

    def spy_members(sheets):
        return dimensions.EVENT.members(sheets).withColumn(
            "id_event", counting_udf("id_event")
        )

    def make_sheets(name, *event_ids):
        rows = [{"id_event": event_id, "title": name} for event_id in event_ids]
        return Sheets.exported(spark, write_exports(tmp_path / name, stg_event=rows))

    load_dimension(dimensions.EVENT, make_sheets("old", "7", "8"), warehouse)
    dimension_df = load_dimension(
        replace(dimensions.EVENT, members=spy_members),
        make_sheets("new", "9", "8"),
        warehouse,
    )
    assert sorted(row[:3] for row in dimension_df.collect()) == [
        (1, 7, "old"),
        (2, 8, "new"),
        (3, 9, "new"),
    ]
    assert call_count.value == 2


def test_merge_with_many_affected_reservations_does_not_copy_raw_sheets(
    spark, tmp_path, monkeypatch
):
    rows = make_matched_bookings(days=3)
    warehouse = Store(spark, f"{tmp_path}/out")
    fact_merge.merge_fact(
        Sheets.exported(spark, write_exports(tmp_path / "old", **rows)), warehouse
    )
    rows["stg_evaluation"].append(
        {"id_evaluation": "9", "id_reservation": "1", "rating": "4"}
    )
    monkeypatch.setattr(fact_merge, "FEW_KEYS", 0)
    monkeypatch.delattr(Sheets, "replacing")
    report_df = fact_merge.merge_and_report(
        Sheets.exported(spark, write_exports(tmp_path / "new", **rows)), warehouse
    )
    changes_df = report_df.select("id_reservation", "change", "rating")
    assert sorted(changes_df.collect()) == [
        (0, "kept", 0),
        (1, "updated", 4),
        (2, "kept", 0),
    ]
