"""Streaming tests for mid-batch failure recovery and out-of-order deliveries."""

from contextlib import suppress
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, monotonically_increasing_id

from fetemart.plans.staging.rejects import ACCEPTED_TABLE, QUARANTINE_TABLE
from fetemart.plans.staging.sql import RESERVATION_REJECT_SPLIT_SQL
from fetemart.sources.schemas import BENEFICIARY, EVALUATION, EVENT, RESERVATION
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store, Table
from fetemart.streaming import bookings, ingest, ledger, sql
from fetemart.streaming.landing import LandingZone, process_available
from tests.support import (
    EARLY_DROP_DATE,
    assert_same_rows,
    connect_duckdb,
    query_duckdb,
    make_sheet_table,
    stamp,
    write_exports,
)


def staged_rows(store: Store):
    staged_df = store.read(ACCEPTED_TABLE).unionByName(
        store.read(QUARANTINE_TABLE), allowMissingColumns=True
    )
    return staged_df.drop("drop_date", "raw_cells")


# Stream name -> (streamed sheets, stream factory taking the static sheets, output reader, SQL for the expected rows).
STREAMS = {
    "staging": (
        [RESERVATION],
        lambda _: ingest.keep_reservations_staged,
        staged_rows,
        RESERVATION_REJECT_SPLIT_SQL,
    ),
    "beneficiaries": (
        [BENEFICIARY],
        lambda _: ingest.keep_beneficiaries_current,
        lambda store: ingest.get_beneficiary_dimension(store)
        .current()
        .drop("beneficiary_sk"),
        sql.CURRENT_BENEFICIARIES_SQL,
    ),
    "quality": (
        [EVENT],
        lambda _: ingest.keep_deliveries_scored,
        lambda store: ingest.get_quality_score_table(store).current(),
        sql.STREAM_QUALITY_MONITOR_SQL,
    ),
    "ratings": (
        [RESERVATION, EVALUATION],
        lambda _: bookings.keep_reservations_rated,
        lambda store: bookings.get_rating_fact(store).current(),
        sql.STREAM_RESERVATION_RATINGS_SQL,
    ),
    "demand": (
        [RESERVATION],
        lambda sheets: partial(bookings.keep_daily_demand, catalogue=sheets),
        lambda store: store.read(bookings.DAILY_DEMAND_TABLE),
        sql.STREAM_DAILY_DEMAND_SQL,
    ),
    "alerts": (
        [RESERVATION],
        lambda sheets: partial(bookings.keep_cancellation_alerts, catalogue=sheets),
        lambda store: bookings.cancellation_alerts(store).current(),
        sql.STREAM_CANCELLATION_ALERTS_SQL,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_across_crashes_and_compaction(
    spark, exports, tmp_path, monkeypatch, name
):
    sources, stream_factory, read_output, expected_sql = STREAMS[name]
    sheets = Sheets.exported(spark, exports["awkward"])
    landing = LandingZone(spark, f"{tmp_path}/landing")
    original_write = Table._write
    crashed_paths = set()

    def deliver_half(parity: int) -> None:
        for sheet in sources:
            landing.deliver(
                sheet,
                sheets.raw(sheet).filter(monotonically_increasing_id() % 2 == parity),
            )

    def run_stream() -> None:
        process_available(
            stream_factory(sheets)(landing, Store(spark, f"{tmp_path}/store"))
        )

    def write_then_crash_once_per_table(table, *args):
        written_df = original_write(table, *args)
        if str(tmp_path) in table.path and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise InterruptedError
        return written_df

    deliver_half(0)
    run_stream()
    deliver_half(1)
    monkeypatch.setattr(ledger, "WRITES_BEFORE_COMPACTION", 1)
    monkeypatch.setattr(Table, "_write", write_then_crash_once_per_table)
    with pytest.raises(StreamingQueryException):
        run_stream()
    for _ in range(2):
        with suppress(StreamingQueryException):
            run_stream()
    run_stream()
    assert_same_rows(
        read_output(Store(spark, f"{tmp_path}/store")),
        query_duckdb(connect_duckdb(exports["awkward"]), expected_sql),
    )


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_beneficiary_upsert_assigns_consecutive_surrogate_keys(result, exports, folder):
    dim_beneficiary = result(ingest.stream_beneficiary_upsert, folder)
    assert sorted(dim_beneficiary["beneficiary_sk"].to_pylist()) == list(
        range(1, dim_beneficiary.num_rows + 1)
    )
    expected = query_duckdb(
        connect_duckdb(exports[folder]), sql.CURRENT_BENEFICIARIES_SQL
    )
    assert_same_rows(dim_beneficiary.drop_columns("beneficiary_sk"), expected)


def test_correction_retracts_alert_and_stale_row_does_not_restore_it(spark, tmp_path):
    catalogue = Sheets.exported(
        spark,
        write_exports(
            tmp_path / "in", stg_service=[{"id_service": "1", "id_provider": "2"}]
        ),
    )
    landing = LandingZone(spark, f"{tmp_path}/landing")
    store = Store(spark, f"{tmp_path}/store")
    booking = {
        "id_reservation": "1",
        "id_service": "1",
        "reservation_date": stamp(EARLY_DROP_DATE),
    }
    for row_no, status, expected_alerts in (
        (5, "cancelled", 1),
        (9, "confirmed", 0),
        (7, "cancelled", 0),
    ):
        rows = make_sheet_table(
            RESERVATION.name, [{"row_no": row_no, "status": status, **booking}]
        )
        landing.deliver(RESERVATION, spark.createDataFrame(rows))
        process_available(bookings.keep_cancellation_alerts(landing, store, catalogue))
        assert bookings.cancellation_alerts(store).current().count() == expected_alerts


def test_alert_is_reassigned_when_reservation_changes_provider(spark, tmp_path):
    services = [
        {"id_service": service_id, "id_provider": service_id} for service_id in "12"
    ]
    catalogue = Sheets.exported(
        spark, write_exports(tmp_path / "in", stg_service=services)
    )
    landing = LandingZone(spark, f"{tmp_path}/landing")
    store = Store(spark, f"{tmp_path}/store")
    booking = {
        "id_reservation": "1",
        "status": "cancelled",
        "reservation_date": stamp(EARLY_DROP_DATE),
    }
    for provider_id in (1, 2):
        rows = make_sheet_table(
            RESERVATION.name,
            [{"row_no": provider_id, "id_service": str(provider_id), **booking}],
        )
        landing.deliver(RESERVATION, spark.createDataFrame(rows))
        process_available(bookings.keep_cancellation_alerts(landing, store, catalogue))
        assert bookings.cancellation_alerts(store).current().collect() == [
            (provider_id, EARLY_DROP_DATE, 1, 1, 1.0)
        ]


@pytest.mark.parametrize("name", STREAMS)
def test_small_batch_skips_history_scan_and_keeps_state_off_heap(
    large_table_spark, exports, tmp_path, monkeypatch, name
):
    spark, (sources, stream_factory, _, _) = large_table_spark, STREAMS[name]
    sheets = Sheets.exported(spark, exports["sample"])
    landing = LandingZone(spark, f"{tmp_path}/landing")
    for sheet in sources:
        landing.deliver(sheet, sheets.raw(sheet))
    writer = stream_factory(sheets)(landing, Store(spark, f"{tmp_path}/store"))
    process_available(writer)

    original_read, tables_read = Table.read, set()
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: tables_read.add(table.path.rpartition("/")[2])
        or original_read(table),
    )
    landing.deliver(
        sources[-1],
        sheets.raw(sources[-1]).limit(3).withColumn("row_no", col("row_no") + 10**15),
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    *aggregate_states, row_state = query.recentProgress[0].stateOperators
    assert row_state.numRowsUpdated <= 3 < row_state.numRowsTotal
    assert row_state.customMetrics["rocksdbGetCount"] < 20
    # An update can move a row between groups, so each input row may change two aggregates.
    assert all(
        state.numRowsUpdated <= 6 < state.numRowsTotal for state in aggregate_states
    )
    assert tables_read <= {bookings.DAILY_DEMAND_TABLE, "dim_beneficiary_live_size"}


def test_two_streams_share_a_store(spark, exports, tmp_path):
    sheets = Sheets.exported(spark, exports["awkward"])
    landing = LandingZone(spark, f"{tmp_path}/landing")
    store = Store(spark, f"{tmp_path}/store")
    for (sheet,), stream_factory, read_output, expected_sql in (
        STREAMS["quality"],
        STREAMS["staging"],
    ):
        landing.deliver(sheet, sheets.raw(sheet))
        process_available(stream_factory(sheets)(landing, store))
        assert_same_rows(
            read_output(store),
            query_duckdb(connect_duckdb(exports["awkward"]), expected_sql),
        )
