"""Load sheet exports into string-typed staging tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, struct

from fetemart.functions.arithmetic import zero_if_null
from fetemart.operators.frames import inline_records, union_all
from fetemart.operators.merge import find_new_rows
from fetemart.session import run_concurrently
from fetemart.sources.schemas import (
    COMPLAINT,
    EXPORTED_SHEETS,
    RESERVATION,
    VISITORS,
    WORKBOOK_SHEETS,
    Sheet,
)
from fetemart.sources.sheets import DEFAULT_SPLIT_DATE, Sheets
from fetemart.sources.store import Store

FULL_REFRESH_SHEETS = tuple(sheet for sheet in EXPORTED_SHEETS if not sheet.appended)
DAILY_SHEETS = (RESERVATION, COMPLAINT, VISITORS)


def stage_sheet(sheets: Sheets, sheet: Sheet, store: Store) -> DataFrame:
    """Load a sheet's raw rows into its staging table and return the table. The load is idempotent.

    A sheet exported as a full snapshot overwrites its table. An append-only sheet adds only the rows
    that are not stored yet, tagged with the run number in ``load_run``.
    """
    table = store.table(sheet.name)
    fingerprint = sheets.fingerprint([sheet])
    if not sheet.appended:
        return table.replace(sheets.raw(sheet), fingerprint)
    previous_load_count = table.write_count()
    new_rows_df = find_new_rows(
        sheets.raw(sheet), table.read() if previous_load_count else None
    )
    table.append(
        new_rows_df.withColumn("load_run", lit(previous_load_count + 1)), fingerprint
    )
    return table.read()


def stage_sheets(
    sheets: Sheets, selected_sheets: Sequence[Sheet], store: Store
) -> dict[Sheet, DataFrame]:
    """Stage the selected sheets concurrently."""
    return dict(
        zip(
            selected_sheets,
            run_concurrently(
                store.spark,
                lambda sheet: stage_sheet(sheets, sheet, store),
                selected_sheets,
            ),
        )
    )


def _profile_staged_columns(sheet: Sheet, staged_df: DataFrame) -> DataFrame:
    column_stats = {
        name: struct(
            count(name).alias("filled_cells"),
            zero_if_null(F.sum(length(name))).alias("characters"),
        )
        for name in sheet.columns
    }
    return (
        staged_df.agg(
            count("*").alias("stored_rows"),
            *(stats.alias(name) for name, stats in column_stats.items())
        )
        .unpivot("stored_rows", list(column_stats), "column_name", "total")
        .select(
            lit(sheet.name).alias("table_name"), "column_name", "stored_rows", "total.*"
        )
    )


def staging_full_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Overwrite the staging tables of the full-snapshot sheets and report reconciliation totals.

    Returns the row count, non-null count and total character count for each column. The load runs
    twice by default, so the totals also show that a reload overwrites rather than appends.
    """
    sheets = Sheets.exported(spark, source_dir)
    store = Store(spark, output_dir)
    for _ in range(runs):
        stage_sheets(sheets, FULL_REFRESH_SHEETS, store)
    return union_all(
        _profile_staged_columns(sheet, store.read(sheet.name))
        for sheet in FULL_REFRESH_SHEETS
    )


def staging_append_drops(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split_day: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Append the daily batches to their staging tables without duplicating rows.

    The first run loads the batches before ``split_day``; the second replays all batches to simulate
    a restart. Returns the load run, row count and ``row_no`` range for each table and batch.
    """
    sheets = Sheets.exported(spark, source_dir)
    store = Store(spark, output_dir)
    stage_sheets(sheets.delivered_before(split_day), DAILY_SHEETS, store)
    staged_df = union_all(
        df.select(
            lit(sheet.name).alias("table_name"), "drop_date", "load_run", "row_no"
        )
        for sheet, df in stage_sheets(sheets, DAILY_SHEETS, store).items()
    )
    return staged_df.groupBy("table_name", "drop_date").agg(
        F.min("load_run").alias("load_run"),
        count("*").alias("stored_rows"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
    )


def staging_workbook_split(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the workbook into its five staging tables, unioning the yearly season sheets.

    Returns one row per staged cell.
    """
    staged_dfs = stage_sheets(
        Sheets.exported(spark, source_dir), WORKBOOK_SHEETS, Store(spark, output_dir)
    )
    return union_all(
        df.select(
            lit(sheet.name).alias("table_name"),
            "row_no",
            inline_records(
                {"column_name": name, "value": col(name)} for name in sheet.columns
            ),
        )
        for sheet, df in staged_dfs.items()
    )
