"""Parse and load a sheet atomically: any invalid cell aborts the load and leaves the table unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from fetemart.functions.arithmetic import money_total, zero_if_null
from fetemart.functions.parsing import (
    NUMBER_TYPE,
    keep_text,
    parse_count,
    parse_number,
    make_strict,
)
from fetemart.functions.text import is_blank
from fetemart.operators.dedup import deduplicate_by_row_no
from fetemart.operators.frames import union_all
from fetemart.session import run_concurrently
from fetemart.sources.schemas import (
    BENEFICIARY,
    EVENT,
    FACT_SHEETS,
    LOAD_COLUMNS,
    PROVIDER,
    RESERVATION,
    Sheet,
)
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

# Columns that must not be blank, by sheet.
MANDATORY_COLUMNS = {
    RESERVATION: ("reservation_date", "final_price"),
    EVENT: ("id_event", "event_date"),
    PROVIDER: ("id_provider",),
    BENEFICIARY: ("id_beneficiary",),
}


class InvalidCellError(ValueError):
    """Raised when a sheet fails validation. Identifies the leftmost invalid cell in the first invalid row."""

    def __init__(self, table: str, row_no: int, column: str, value: str | None):
        super().__init__(
            f"{table}: row {row_no} has {value!r} in {column}. Nothing was loaded."
        )
        self.table = table
        self.row_no = row_no
        self.column = column
        self.value = value


def get_typed_table_name(sheet: Sheet) -> str:
    """Return the name of the sheet's typed table."""
    return f"{sheet.name}_typed"


def find_first_invalid_cell(sheet: Sheet) -> Column:
    """Return a raw row's leftmost invalid cell as a (``column``, ``value``) struct, or null if there is none.

    A cell is invalid if it is non-blank and unparseable, or blank in a mandatory column.
    """
    return coalesce(
        *(
            when(
                parser(name).isNull()
                & (lit(name in MANDATORY_COLUMNS.get(sheet, ())) | ~is_blank(name)),
                struct(lit(name).alias("column"), col(name).alias("value")),
            )
            for name, parser in sheet.columns.items()
            if parser is not keep_text
        )
    )


def _get_numeric_columns(sheet: Sheet) -> list[str]:
    return [
        name
        for name, parser in sheet.columns.items()
        if parser in (parse_number, parse_count)
    ]


def load_sheet_strict(raw_df: DataFrame, sheet: Sheet, store: Store) -> DataFrame:
    """Overwrite the sheet's typed table with the parsed rows, one per ``row_no``, or raise ``InvalidCellError``.

    Blank numbers and counts default to 0. The write also parses strictly, so it fails without
    committing if the source rows have become invalid since validation.
    """
    invalid_df = raw_df.filter(find_first_invalid_cell(sheet).isNotNull()).select(
        "row_no", find_first_invalid_cell(sheet).alias("cell")
    )
    if invalid_row := invalid_df.orderBy("row_no").first():
        raise InvalidCellError(sheet.name, invalid_row.row_no, *invalid_row.cell)
    parsed_columns = (
        make_strict(parser)(name).alias(name) for name, parser in sheet.columns.items()
    )
    typed_df = raw_df.select(*LOAD_COLUMNS, *parsed_columns).withColumns(
        {name: zero_if_null(name) for name in _get_numeric_columns(sheet)}
    )
    return store.table(get_typed_table_name(sheet)).replace(
        deduplicate_by_row_no(typed_df) if sheet.appended else typed_df
    )


def _try_strict_load(
    raw_df: DataFrame, sheet: Sheet, store: Store, load_run: int
) -> DataFrame:
    outcome = "loaded"
    row_no = None
    column = None
    value = None
    try:
        load_sheet_strict(raw_df, sheet, store)
    except InvalidCellError as error:
        outcome, row_no, column, value = (
            "stopped",
            error.row_no,
            error.column,
            error.value,
        )
    row_total = sum(
        (col(name) for name in _get_numeric_columns(sheet)), lit(0).cast(NUMBER_TYPE)
    )
    return store.read(get_typed_table_name(sheet)).agg(
        lit(sheet.name).alias("table_name"),
        lit(load_run).alias("load_run"),
        lit(raw_df.select("row_no").distinct().count())
        .cast("bigint")
        .alias("offered_rows"),
        lit(outcome).alias("outcome"),
        lit(row_no).cast("bigint").alias("bad_row_no"),
        lit(column).cast("string").alias("bad_column"),
        lit(value).cast("string").alias("bad_value"),
        count("*").alias("stored_rows"),
        money_total(row_total).alias("control_total"),
    )


def staging_strict_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each of the main fact table's nine source sheets atomically, reporting any cell that aborts a load.

    Each sheet is loaded twice: first with only its valid rows, then with all rows, which aborts if any
    is invalid. The row count and control total after each run show that an aborted load changes nothing.
    """
    sheets = Sheets.exported(spark, source_dir)
    store = Store(spark, output_dir)

    def load_valid_then_all_rows(sheet: Sheet) -> DataFrame:
        input_dfs = (
            sheets.raw(sheet).filter(find_first_invalid_cell(sheet).isNull()),
            sheets.raw(sheet),
        )
        return union_all(
            _try_strict_load(raw_df, sheet, store, load_run)
            for load_run, raw_df in enumerate(input_dfs, 1)
        )

    return union_all(run_concurrently(spark, load_valid_then_all_rows, FACT_SHEETS))
