"""Read source sheets as DataFrames: raw, parsed, or deduplicated by business key."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from datetime import date
from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, xxhash64

from fetemart.functions.parsing import parse_id
from fetemart.operators.dedup import first_per_key, first_value, last_per_key
from fetemart.operators.lookup import HotKeys, is_broadcastable
from fetemart.operators.repeats import split_duplicate_candidates
from fetemart.sources import files
from fetemart.sources.delimited import SPREADSHEET_CSV
from fetemart.sources.schemas import (
    EXPORTED_SHEETS,
    LOAD_COLUMNS,
    SEASON,
    SUPPLEMENTARY_SHEETS,
    WORKBOOK_NAME,
    WORKBOOK_SCHEMA,
    WORKBOOK_SHEETS,
    Sheet,
)
from fetemart.sources.store import Store

# Default cutoff between the initial and incremental deliveries for jobs that load in two steps.
DEFAULT_SPLIT_DATE = date(2025, 1, 1)

_ALL_SHEETS = EXPORTED_SHEETS + SUPPLEMENTARY_SHEETS + WORKBOOK_SHEETS


def parse_sheet(
    raw_df: DataFrame, sheet: Sheet, keep_raw: str | None = None
) -> DataFrame:
    """Parse each column, keeping the raw values in a struct named ``keep_raw`` if given.

    Catalyst prunes the parsing expressions of unused columns.
    """
    parse_exprs = [
        f"{parser.sql(name)} AS `{name}`" for name, parser in sheet.columns.items()
    ]
    raw_columns = ", ".join(f"`{name}`" for name in sheet.columns)
    return raw_df.selectExpr(
        *LOAD_COLUMNS,
        *parse_exprs,
        *([f"struct({raw_columns}) AS `{keep_raw}`"] if keep_raw else []),
    )


def _profile_join_keys(raw_df: DataFrame, sheet: Sheet) -> HotKeys:
    key_parsers = {
        name: parse
        for name, parse in sheet.columns.items()
        if parse is parse_id or name.startswith("id_")
    }
    return HotKeys(
        raw_df.select(*key_parsers),
        {name: xxhash64(parse(name)) for name, parse in key_parsers.items()},
    )


def _read_export(spark: SparkSession, folder: str, sheet: Sheet) -> DataFrame:
    if sheet in WORKBOOK_SHEETS:
        workbook_df = spark.read.schema(WORKBOOK_SCHEMA).parquet(
            f"{folder}/{WORKBOOK_NAME}.parquet"
        )
        sheet_col = col("sheet")
        sheet_df = workbook_df.filter(
            sheet_col.startswith("season_")
            if sheet is SEASON
            else sheet_col == sheet.name
        )
        return sheet_df.select(
            *LOAD_COLUMNS,
            *(get("cells", i).alias(name) for i, name in enumerate(sheet.columns)),
        )
    parquet_path = f"{folder}/{sheet.name}.parquet"
    csv_path = f"{folder}/{sheet.name}.csv"
    if files.exists(spark, csv_path) and not files.exists(spark, parquet_path):
        return SPREADSHEET_CSV.read(spark, csv_path, sheet.schema)
    return spark.read.schema(sheet.schema).parquet(parquet_path)


def _compute_export_fingerprints(spark: SparkSession, folder: str) -> Counter[str]:
    """Map each export name to a fingerprint that changes whenever any of its files change."""
    known_names = {
        WORKBOOK_NAME,
        *(sheet.name for sheet in EXPORTED_SHEETS + SUPPLEMENTARY_SHEETS),
    }
    exports = {
        f"{folder}/{name}": name.partition(".")[0]
        for name in files.list_folder(spark, folder)
    }
    fingerprints = Counter()
    for path, fingerprint in files.compute_fingerprints(
        spark, [path for path, name in exports.items() if name in known_names]
    ).items():
        fingerprints[exports[path]] += fingerprint
    return fingerprints


class Sheets:
    """A consistent view of the source sheets."""

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Sheet], DataFrame],
        fingerprint: Callable[[Sequence[Sheet]], str],
    ):
        self.spark = spark
        self._fingerprint = fingerprint
        self._read = cache(read)
        self._parse = cache(lambda sheet: parse_sheet(self._read(sheet), sheet))
        self._profile = cache(
            lambda sheet: _profile_join_keys(self._read(sheet), sheet)
        )
        self._in_place = False

    @classmethod
    def exported(cls, spark: SparkSession, folder: str) -> "Sheets":
        """Read the exports in a folder: ``<sheet>.parquet`` or ``<sheet>.csv``, each a file or a folder."""
        get_fingerprints = cache(lambda: _compute_export_fingerprints(spark, folder))
        lock = Lock()

        def compute_fingerprint(sheets: Sequence[Sheet]) -> str:
            export_names = {
                WORKBOOK_NAME if sheet in WORKBOOK_SHEETS else sheet.name
                for sheet in sheets
            }
            with lock:
                return f"{sum(get_fingerprints()[name] for name in export_names) % 2**64:016x}"

        return cls(
            spark, lambda sheet: _read_export(spark, folder, sheet), compute_fingerprint
        )

    def fingerprint(self, sheets: Sequence[Sheet] = _ALL_SHEETS) -> str:
        """Return a fingerprint that changes whenever the contents of any of the given sheets change."""
        return self._fingerprint(sheets)

    def as_staged_in(self, store: Store) -> "Sheets":
        """Return a view backed by the staging tables that these sheets were loaded into."""
        return Sheets(
            self.spark,
            lambda sheet: store.read(sheet.name).select(*LOAD_COLUMNS, *sheet.columns),
            self.fingerprint,
        )

    def replacing(
        self, overrides: Mapping[Sheet, DataFrame], description: str
    ) -> "Sheets":
        """Return a view in which ``overrides`` replaces the raw rows of some sheets.

        Overrides may derive from any sheet, so every fingerprint covers all sheets plus ``description``.
        """
        return Sheets(
            self.spark,
            lambda sheet: overrides[sheet] if sheet in overrides else self.raw(sheet),
            lambda _: f"{self.fingerprint()}-{description}",
        )

    def delivered_before(self, cutoff_date: date) -> "Sheets":
        """Return a view of the deliveries before ``cutoff_date``. Workbook sheets are not filtered."""
        return self._deliveries(col("drop_date") < cutoff_date, f"before-{cutoff_date}")

    def delivered_since(self, cutoff_date: date) -> "Sheets":
        """Return a view of the deliveries on or after ``cutoff_date``. Workbook sheets are not filtered."""
        return self._deliveries(col("drop_date") >= cutoff_date, f"since-{cutoff_date}")

    def _deliveries(self, condition: Column, description: str) -> "Sheets":
        def read(sheet: Sheet) -> DataFrame:
            return (
                self.raw(sheet)
                if sheet in WORKBOOK_SHEETS
                else self.raw(sheet).filter(condition)
            )

        return Sheets(
            self.spark, read, lambda sheets: f"{self.fingerprint(sheets)}-{description}"
        )

    def in_place(self) -> "Sheets":
        """Return a view whose ``first`` and ``last`` shuffle only the duplicate candidates of a large sheet.

        The results are the same but are not partitioned by key. Use this when the next step shuffles on another key.
        """
        sheets = copy(self)
        sheets._in_place = True
        return sheets

    def raw(self, sheet: Sheet) -> DataFrame:
        """Return all rows with their cells as unparsed strings."""
        return self._read(sheet)

    def typed(self, sheet: Sheet) -> DataFrame:
        """Return all rows with their cells parsed. Values that cannot be parsed are null."""
        return self._parse(sheet)

    def hot_keys(self, sheet: Sheet) -> HotKeys:
        """Return the hot keys of the sheet's ID and code columns, shared by all lookups on its rows."""
        return self._profile(sheet)

    def first(self, sheet: Sheet) -> DataFrame:
        """Return the earliest parsed row for each business key, by arrival order."""
        return self._one_per_key(sheet, first_per_key, {})

    def last(
        self, sheet: Sheet, first_row_columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return the latest parsed row for each business key, by arrival order.

        ``first_row_columns`` maps additional output column names to source columns in the key's earliest row.
        """
        return self._one_per_key(sheet, last_per_key, first_row_columns or {})

    def _one_per_key(
        self,
        sheet: Sheet,
        deduplicate: Callable[..., DataFrame],
        first_row_columns: Mapping[str, str],
    ) -> DataFrame:
        df = self.typed(sheet)
        extra_aggs = [
            first_value(column).alias(name)
            for name, column in first_row_columns.items()
        ]
        if not self._in_place or is_broadcastable(df):
            return deduplicate(df, sheet.key, extra=extra_aggs)
        unique_df, candidates_df = split_duplicate_candidates(df, sheet.key)
        extra_columns = (
            col(column).alias(name) for name, column in first_row_columns.items()
        )
        return deduplicate(candidates_df, sheet.key, extra=extra_aggs).unionByName(
            unique_df.select("*", *extra_columns)
        )
