"""Jobs that load one dimension into the warehouse at ``output_dir`` and return the stored table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from fetemart.functions.dates import calendar_day, date_key
from fetemart.operators.merge import UNCHANGED, diff_snapshots
from fetemart.plans import entities
from fetemart.plans.warehouse import dimensions
from fetemart.plans.warehouse.loader import Dimension, load_dimension
from fetemart.sources.schemas import EVENT
from fetemart.sources.sheets import DEFAULT_SPLIT_DATE, Sheets
from fetemart.sources.store import Store


def _load(
    dimension: Dimension, spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    return load_dimension(
        dimension, Sheets.exported(spark, source_dir), Store(spark, output_dir)
    )


def _count_rows_per_day(df: DataFrame, name: str) -> DataFrame:
    """Count rows per day. The result has at most one row per calendar day, so it gets a broadcast hint."""
    counts_df = df.groupBy("ds").agg(
        count("*").alias(name), date_key(F.max("ds")).alias("date_id")
    )
    return broadcast(counts_df.drop("ds"))


def dim_date_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the date dimension and return it with daily counts of reservations made and events held."""
    sheets = Sheets.exported(spark, source_dir)
    event_dates_df = sheets.last(EVENT).select(calendar_day("event_date").alias("ds"))
    return (
        load_dimension(dimensions.DATE, sheets, Store(spark, output_dir))
        .join(
            _count_rows_per_day(entities.reservations(sheets), "reservations_made"),
            "date_id",
            "left",
        )
        .join(_count_rows_per_day(event_dates_df, "events_held"), "date_id", "left")
        .fillna(0, ["reservations_made", "events_held"])
    )


def dim_beneficiary_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild beneficiaries from the latest record per key, defaulting blank personal fields to 'Unknown'."""
    return _load(dimensions.BENEFICIARY, spark, source_dir, output_dir)


def dim_provider_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert providers from the latest record per key, defaulting null emails to 'unknown'."""
    return _load(dimensions.PROVIDER, spark, source_dir, output_dir)


def dim_service_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert services, predicting missing titles from descriptions. Titles are set on insert only."""
    return _load(dimensions.SERVICE, spark, source_dir, output_dir)


def dim_category_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert categories, each with the name of its most recently linked subcategory."""
    return _load(dimensions.CATEGORY, spark, source_dir, output_dir)


def dim_event_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert events from the latest record per key, keeping event dates in local time."""
    return _load(dimensions.EVENT, spark, source_dir, output_dir)


def dim_reservation_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild reservations from the first record per key, excluding those whose initial status is null."""
    return _load(dimensions.RESERVATION, spark, source_dir, output_dir)


def dim_evaluation_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild evaluations from the latest record per key. Missing comments get no default."""
    return _load(dimensions.EVALUATION, spark, source_dir, output_dir)


def dim_complaint_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert complaints from the first record per key, defaulting null subjects to 'unknown'."""
    return _load(dimensions.COMPLAINT, spark, source_dir, output_dir)


def dim_competitor_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert competitors from the first record per key. The business key is a case-sensitive string."""
    return _load(dimensions.COMPETITOR, spark, source_dir, output_dir)


def dim_review_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert reviews from the first record per key, unquoting titles and defaulting missing text to 'Unknown'."""
    return _load(dimensions.REVIEW, spark, source_dir, output_dir)


def dim_season_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the season and weather of each day from all yearly season sheets."""
    return _load(dimensions.SEASON, spark, source_dir, output_dir)


def dim_location_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert locations from the latest record per postal code."""
    return _load(dimensions.LOCATION, spark, source_dir, output_dir)


def dim_event_incremental_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split_day: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Merge batches delivered on or after ``split_day`` into the event dimension, preserving surrogate keys.

    If the table does not exist, it is first loaded from the earlier batches. Returns every dimension
    row, with ``change`` indicating whether it was inserted, updated or unchanged.
    """
    sheets = Sheets.exported(spark, source_dir)
    warehouse = Store(spark, output_dir)
    if not warehouse.table(dimensions.EVENT.name).exists():
        load_dimension(dimensions.EVENT, sheets.delivered_before(split_day), warehouse)
    before_df = warehouse.read(dimensions.EVENT.name)
    after_df = load_dimension(
        dimensions.EVENT, sheets.delivered_since(split_day), warehouse
    )
    diff_df = diff_snapshots(
        before_df, after_df, ["id_event"], ["title", "event_date", "type"]
    ).drop("before")
    return diff_df.replace(UNCHANGED, "unchanged", "change")
