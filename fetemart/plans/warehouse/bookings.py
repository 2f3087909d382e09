"""Denormalized view of the main fact table for the demand and cancellation analyses.

A booking is a row of the strict fact table with its reservation date ``ds``, its ``event_day``, the
category code and name, a ``cancelled`` flag, and the eight measures.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from fetemart.functions.dates import date_from_key
from fetemart.operators.lookup import lookup, shuffled_lookup
from fetemart.plans.entities import is_cancelled
from fetemart.plans.warehouse import dimensions, facts
from fetemart.plans.warehouse.lookups import Lookups
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

COLUMNS = (
    "ds",
    "event_day",
    "id_category",
    "category_name",
    "cancelled",
    *facts.MEASURES,
)


def get_bookings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Return bookings from the warehouse if ``warehouse_dir`` is set, or derive the same rows from the sheets."""
    sheets = Sheets.exported(spark, source_dir)
    if warehouse_dir:
        return load_warehouse_bookings(sheets, Store(spark, warehouse_dir))
    return facts.matched_reservations(Lookups(sheets)).select(*COLUMNS)


def load_warehouse_bookings(sheets: Sheets, warehouse: Store) -> DataFrame:
    """Load the fact and dimension tables unless they are up to date, then read the bookings from them."""
    facts.load_fact(facts.STRICT, sheets, warehouse)
    return read_bookings(warehouse)


def read_bookings(warehouse: Store) -> DataFrame:
    """Read bookings from the stored fact and dimension tables, without accessing the source sheets."""
    fact_df = facts.read_fact(facts.STRICT, warehouse).withColumn(
        "_row", F.hash(*facts.GRAIN)
    )
    categories_df = warehouse.read(dimensions.CATEGORY.name).select(
        "category_sk", "id_category", "category_name"
    )
    cancellations_df = warehouse.read(dimensions.RESERVATION.name).filter(
        is_cancelled("status")
    )
    statuses_df = cancellations_df.select(
        "reservation_sk", lit(True).alias("cancelled")
    )
    enriched_df = fact_df
    for join_fn, join_key, lookup_df in (
        (lookup, "category_sk", categories_df),
        (shuffled_lookup, "reservation_sk", statuses_df),
    ):
        # Deduplicating tells Catalyst the join key is unique, so it can eliminate the join if its columns are unused.
        enriched_df = join_fn(
            enriched_df,
            lookup_df.dropDuplicates([join_key]),
            join_key,
            spread_by="_row",
            keyed_like=fact_df,
        )
    date_columns = {
        "ds": date_from_key("reservation_date_fk"),
        "event_day": date_from_key("event_date_fk"),
    }
    return enriched_df.withColumns(
        {**date_columns, "cancelled": isnotnull("cancelled")}
    ).select(*COLUMNS)
