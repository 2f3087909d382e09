"""Jobs that load a fact table, after its dimensions, into the warehouse at ``output_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fetemart.functions.arithmetic import money_total
from fetemart.plans.warehouse import facts
from fetemart.plans.warehouse.fact_merge import merge_and_report, merge_fact
from fetemart.plans.warehouse.lookups import (
    Lookups,
    get_fact_input,
    first_failed_lookup,
)
from fetemart.plans.warehouse.revenues import REVENUES
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import DEFAULT_SPLIT_DATE, Sheets
from fetemart.sources.store import Store

QUARANTINE = "fact_quarantine"


def _load(
    fact: facts.Fact, spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    return facts.load_fact(
        fact, Sheets.exported(spark, source_dir), Store(spark, output_dir)
    )


def fact_load_strict(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the main fact table with the reservation versions that match every mandatory lookup."""
    return _load(facts.STRICT, spark, source_dir, output_dir).select(*facts.COLUMNS)


def fact_load_lenient(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a fact table with one row per reservation. Failed lookups yield nulls instead of dropping rows."""
    return _load(facts.LENIENT, spark, source_dir, output_dir)


def fact_keys_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the factless fact table that links each reservation row to its service and event."""
    return _load(facts.KEYS, spark, source_dir, output_dir)


def fact_season_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fact table that links each reservation row to the season and weather on its event date."""
    return _load(facts.SEASON, spark, source_dir, output_dir)


def fact_revenues_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the revenue fact table, with twelve dimension keys, four role-playing dates and thirteen measures."""
    return _load(REVENUES, spark, source_dir, output_dir)


def fact_incremental_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split_day: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Merge late-arriving and corrected rows into the main fact table and report the changes.

    If the table does not exist, it is first loaded from the batches before ``split_day``. Each fact row
    is reported as inserted, deleted, kept, or updated if its event date or a measure changed.
    """
    sheets = Sheets.exported(spark, source_dir)
    warehouse = Store(spark, output_dir)
    if not warehouse.table(facts.STRICT.name).exists():
        merge_fact(sheets.delivered_before(split_day), warehouse)
    report_df = merge_and_report(sheets, warehouse)
    return report_df.select(
        *facts.GRAIN,
        "change",
        "event_date_fk",
        "final_price",
        "price",
        "budget",
        "rating"
    )


def fact_lookup_losses(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the count and total final price of the reservation rows dropped by each mandatory lookup.

    Each row is counted under its first failed lookup, or as 'loaded'. Dropped rows are quarantined.
    """
    lookups = Lookups(Sheets.exported(spark, source_dir))
    source_df = get_fact_input(lookups.sheets)
    resolved_df = lookups.with_context(
        facts.deduplicate_versions(lookups.with_reservation(source_df))
    )
    outcome = coalesce(first_failed_lookup(), lit("loaded")).alias("outcome")
    outcomes_df = materialize(resolved_df.select(*source_df.columns, outcome))
    Store(spark, output_dir).table(QUARANTINE).replace(
        outcomes_df.filter(col("outcome") != "loaded")
    )
    totals_df = outcomes_df.groupBy("outcome").agg(
        count("*").alias("source_rows"),
        money_total("final_price").alias("final_price_sum"),
    )
    share = col("source_rows") / F.sum("source_rows").over(Window.partitionBy())
    return totals_df.select(
        "outcome", "source_rows", share.alias("share"), "final_price_sum"
    )
