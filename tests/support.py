"""Helpers for building small sheets and comparing results."""

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fetemart.sources.schemas import (
    EXPORTED_SHEETS,
    SUPPLEMENTARY_SHEETS,
    WORKBOOK_NAME,
)

Rows = DataFrame | pd.DataFrame | pa.Table

EARLY_DROP_DATE = date(2024, 6, 1)

_LOAD_FIELDS = [("row_no", pa.int64()), ("drop_date", pa.date32())]
SCHEMAS = {
    **{
        sheet.name: pa.schema(
            _LOAD_FIELDS + [(name, pa.string()) for name in sheet.columns]
        )
        for sheet in EXPORTED_SHEETS + SUPPLEMENTARY_SHEETS
    },
    WORKBOOK_NAME: pa.schema(
        _LOAD_FIELDS + [("sheet", pa.string()), ("cells", pa.list_(pa.string()))]
    ),
}


def stamp(day: date) -> str:
    """Format a date in the timestamp format used by the source sheets."""
    return day.strftime("%a %b %d 00:00:00 WAT %Y")


def make_sheet_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table for an export.

    By default, ``row_no`` counts from 1 and ``drop_date`` is ``EARLY_DROP_DATE``. Other missing values are null.
    """
    numbered_rows = [
        {"row_no": row_no, "drop_date": EARLY_DROP_DATE, **row}
        for row_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(numbered_rows, SCHEMAS[name])


def write_exports(
    folder: Path, skip: Sequence[str] = (), **rows: Sequence[Mapping]
) -> str:
    """Write each export not in ``skip`` as Parquet and return the folder path. Exports not in ``rows`` are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() - skip:
        pq.write_table(
            make_sheet_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under the folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute a DataFrame and return the column names and number of records written for each shuffle."""
    df.collect()
    stats = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            stats.append(
                (
                    list(node.schema().fieldNames()),
                    node.longMetric("shuffleRecordsWritten").value(),
                )
            )
    return stats


def make_matched_bookings(days: int) -> dict[str, list[dict]]:
    """Build export rows with one reservation per day from January 2024, each matching all lookups with demand 5."""
    event_date = stamp(date(2024, 12, 24))
    booking = {"id_service": "1", "id_event": "1", "status": "confirmed"}
    return {
        "stg_reservation": [
            {
                "id_reservation": str(day),
                "reservation_date": stamp(date(2024, 1, 1) + timedelta(day)),
                **booking,
            }
            for day in range(days)
        ],
        "stg_evaluation": [
            {"id_evaluation": str(day), "id_reservation": str(day)}
            for day in range(days)
        ],
        "stg_event": [
            {"id_event": "1", "event_date": event_date, "id_beneficiary": "1"}
        ],
        "stg_service": [
            {"id_service": "1", "id_provider": "1", "id_subcategory": "S1"}
        ],
        "stg_provider": [{"id_provider": "1"}],
        "stg_beneficiary": [{"id_beneficiary": "1"}],
        "stg_complaint": [{"id_complaint": "1", "id_beneficiary": "1"}],
        "stg_visitors": [{"date": event_date, "reservations": "5"}],
        "stg_marketing_spend": [
            {"month": f"2024-{month:02d}"} for month in range(1, 13)
        ],
        "stg_workbook": [
            {"sheet": "category", "cells": ["C1", "Food"]},
            {"sheet": "category_service", "cells": ["C1", "S1"]},
        ],
    }


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each export."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def query_duckdb(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    """Run a query and return the result as an Arrow table."""
    return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table, sort_columns: Sequence[str]) -> list[tuple]:
    rows = zip(*(table[name].to_pylist() for name in sort_columns))
    return sorted(
        rows,
        key=lambda row: [(cell is None, 0 if cell is None else cell) for cell in row],
    )


def _cells_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int | Decimal):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _to_arrow(rows: Rows) -> pa.Table:
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, preserve_index=False)
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding differences."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns), _sorted_rows(expected, sort_columns)
    ):
        assert actual_row == expected_row or all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"
