"""Incrementally merge new source rows into the stored main fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from fetemart.functions.dates import calendar_day, month_start
from fetemart.functions.text import as_column
from fetemart.operators.frames import union_all
from fetemart.operators.merge import UNCHANGED, UPDATED, apply_changes, build_change_set
from fetemart.plans.warehouse import facts
from fetemart.plans.warehouse.facts import GRAIN, STRICT, PARTITION_COLUMN
from fetemart.plans.warehouse.lookups import Lookups
from fetemart.session import run_concurrently
from fetemart.sources import schemas
from fetemart.sources.arrivals import SheetChangeTracker
from fetemart.sources.schemas import EVALUATION, EVENT, RESERVATION, SERVICE
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

CHANGES_TABLE = "fact_changes"
RECEIPT_TABLE = "fact_receipt"

# A row is reported as updated only if one of these columns changes, not just a surrogate key.
FIGURES = ("event_date_fk", *facts.MEASURES)

# Maximum number of keys to broadcast. Keys compress too well for file size to be a reliable estimate.
FEW_KEYS = 100_000

_CATEGORY_SHEETS = (schemas.CATEGORY, schemas.CATEGORY_BRIDGE)


def _materialize_distinct_keys(*keys: DataFrame) -> DataFrame:
    """Union, deduplicate and materialize the keys. Hint a sort-merge join if there are too many to broadcast."""
    distinct_keys = materialize(union_all(keys).distinct())
    return (
        distinct_keys
        if distinct_keys.count() <= FEW_KEYS
        else distinct_keys.hint("merge")
    )


def _filter_by_keys(df: DataFrame, key: Column | str, keys: DataFrame) -> DataFrame:
    """Return the rows whose key appears in the single-column DataFrame ``keys``."""
    return (
        df.withColumn("_key", as_column(key))
        .join(keys.toDF("_key"), "_key", "left_semi")
        .drop("_key")
    )


def _find_affected_reservations(
    sheets: Sheets, tracker: SheetChangeTracker
) -> DataFrame:
    """Return the IDs of all reservations that new rows may affect, directly or through lookups."""
    new_rows = tracker.new_rows
    all_rows = sheets.typed
    beneficiaries = tracker.new_keys(schemas.BENEFICIARY).union(
        new_rows(schemas.COMPLAINT).select("id_beneficiary")
    )
    days = new_rows(schemas.VISITORS).select(calendar_day("date").alias("day"))
    changed_keys = (
        beneficiaries,
        days,
        tracker.new_keys(schemas.PROVIDER),
        new_rows(schemas.MARKETING_SPEND).select("month"),
    )
    beneficiaries, days, providers, months = run_concurrently(
        sheets.spark, _materialize_distinct_keys, changed_keys
    )
    events = [
        new_rows(EVENT),
        _filter_by_keys(all_rows(EVENT), "id_beneficiary", beneficiaries),
        _filter_by_keys(all_rows(EVENT), calendar_day("event_date"), days),
    ]
    services = [
        new_rows(SERVICE),
        _filter_by_keys(all_rows(SERVICE), "id_provider", providers),
    ]
    affected_dfs = [
        new_rows(RESERVATION),
        new_rows(EVALUATION),
        _filter_by_keys(
            all_rows(RESERVATION),
            "id_event",
            _materialize_distinct_keys(*(df.select("id_event") for df in events)),
        ),
        _filter_by_keys(
            all_rows(RESERVATION),
            "id_service",
            _materialize_distinct_keys(*(df.select("id_service") for df in services)),
        ),
        _filter_by_keys(
            all_rows(RESERVATION), month_start(calendar_day("reservation_date")), months
        ),
    ]
    return _materialize_distinct_keys(
        *(df.select("id_reservation") for df in affected_dfs)
    )


def _lookups_for(reservations: DataFrame, sheets: Sheets, warehouse: Store) -> Lookups:
    """Build lookups with the large sheets and dimensions filtered to the rows these reservations need.

    Above ``FEW_KEYS`` reservations, prefiltering the sheets would shuffle all their raw text. The
    reservation lookup filters them instead, as part of its existing shuffle of parsed columns.
    """
    if reservations.count() > FEW_KEYS:
        return Lookups(sheets, warehouse, only=[reservations])

    def filter_sheet(sheet: schemas.Sheet, join_key: str, keys: DataFrame) -> DataFrame:
        return materialize(
            _filter_by_keys(sheets.raw(sheet), sheet.columns[join_key](join_key), keys)
        )

    filtered_dfs = {
        sheet: filter_sheet(sheet, "id_reservation", reservations)
        for sheet in (RESERVATION, EVALUATION)
    }
    event_ids = _materialize_distinct_keys(
        filtered_dfs[RESERVATION].select(EVENT.parsed_key().alias("id_event"))
    )
    evaluation_ids = filtered_dfs[EVALUATION].select(
        EVALUATION.parsed_key().alias("id_evaluation")
    )
    filtered_sheets = sheets.replacing(
        {**filtered_dfs, EVENT: filter_sheet(EVENT, "id_event", event_ids)}, "narrowed"
    )
    return Lookups(
        filtered_sheets, warehouse, only=(reservations, event_ids, evaluation_ids)
    )


def _compute_changes(
    sheets: Sheets, warehouse: Store, tracker: SheetChangeTracker
) -> DataFrame:
    stored_df = facts.read_fact(STRICT, warehouse)
    lookups = Lookups(sheets, warehouse)
    if tracker.only_added() and tracker.grown_sheets().isdisjoint(
        sheet.name for sheet in _CATEGORY_SHEETS
    ):
        affected_ids = _find_affected_reservations(sheets, tracker)
        stored_df = _filter_by_keys(stored_df, "id_reservation", affected_ids)
        lookups = _lookups_for(affected_ids, sheets, warehouse)
    return build_change_set(stored_df, STRICT.rows(lookups), GRAIN)


def merge_fact(sheets: Sheets, warehouse: Store) -> DataFrame:
    """Merge changes from the sheets into the strict fact and return the stored table.

    Only reservations affected by new rows are recomputed. The change set is written to
    ``CHANGES_TABLE`` for downstream consumers, and only the affected year partitions are rewritten.
    Falls back to comparing all reservations if an existing row was updated or deleted, the categories
    changed, or the last write to the star schema was not a completed merge. Dimension members keep
    their surrogate keys. An empty warehouse gets a full load.
    """
    fact_table = warehouse.table(STRICT.name)
    receipt_table = warehouse.table(RECEIPT_TABLE)
    if not fact_table.exists():
        facts.load_fact(STRICT, sheets, warehouse)
    is_receipt_valid = receipt_table.is_at(
        fact_table.label()
    ) and fact_table.label().endswith(
        facts.get_dimension_versions_label(STRICT, warehouse)
    )
    label = facts.prepare_load(STRICT, sheets, warehouse, keep_keys=True)
    if not receipt_table.is_at(label):
        tracker = SheetChangeTracker(
            sheets,
            schemas.FACT_SHEETS + _CATEGORY_SHEETS,
            receipt_table.read() if is_receipt_valid else None,
        )
        if not fact_table.is_at(label):
            changes_df = warehouse.table(CHANGES_TABLE).replace(
                _compute_changes(sheets, warehouse, tracker), label
            )
            years = [
                row[0]
                for row in changes_df.select(facts.get_partition_year(STRICT))
                .distinct()
                .collect()
            ]
            merged_df = apply_changes(
                fact_table.read()
                .filter(col(PARTITION_COLUMN).isin(years))
                .drop(PARTITION_COLUMN),
                changes_df,
                GRAIN,
            )
            fact_table.patch(
                facts.sort_for_write(STRICT, merged_df), label, PARTITION_COLUMN, years
            )
        receipt_table.replace(tracker.receipt, label)
    return facts.read_fact(STRICT, warehouse)


def merge_and_report(sheets: Sheets, warehouse: Store) -> DataFrame:
    """Merge into a populated warehouse and return each row's ``change`` type, plus its ``FIGURES`` unless deleted."""
    previous_version = warehouse.table(STRICT.name).version()
    merged_df = merge_fact(sheets, warehouse).select(
        *GRAIN, lit(UNCHANGED).alias("change"), *FIGURES
    )
    if warehouse.table(STRICT.name).version() == previous_version:
        return merged_df
    values_changed = struct(*FIGURES) != struct(
        *(col("before")[name].alias(name) for name in FIGURES)
    )
    changes_df = (
        warehouse.read(CHANGES_TABLE)
        .filter((col("change") != UPDATED) | values_changed)
        .select(merged_df.columns)
    )
    return merged_df.join(changes_df, list(GRAIN), "left_anti").unionByName(changes_df)
