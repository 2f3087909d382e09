"""Shared definitions of the marketplace entities used by all jobs.

Reservations are deduplicated to their first record; services, events and providers to their
latest record. Dates outside the calendar range are null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, rlike, when

from fetemart.functions.arithmetic import zero_if_null
from fetemart.functions.dates import calendar_day, in_calendar, month_start
from fetemart.operators.dedup import (
    first_per_key,
    first_per_key_ignoring_case,
    last_per_key,
)
from fetemart.operators.frames import with_pushdown_barrier
from fetemart.operators.lookup import lookup
from fetemart.sources.schemas import (
    CATEGORY,
    CATEGORY_BRIDGE,
    MARKETING_SPEND,
    RESERVATION,
    SERVICE,
    VISITORS,
    Sheet,
)
from fetemart.sources.sheets import Sheets

# The business aims to keep cancellations at or under this percentage of reservations.
CANCELLATION_TARGET_PERCENT = 10


def is_cancelled(status: Column | str) -> Column:
    """Check whether a status equals 'cancelled', ignoring case. False for nulls, padded values and other spellings."""
    return rlike(status, lit(r"(?i)\Acancelled\z")).eqNullSafe(True)


def add_booking_fields(typed_reservations: DataFrame) -> DataFrame:
    """Add the booking date ``ds``, ``has_status``, ``cancelled`` and ``revenue`` (null if cancelled)."""
    cancelled = is_cancelled("status")
    return typed_reservations.withColumns(
        {
            "ds": calendar_day("reservation_date"),
            "has_status": isnotnull("status"),
            "cancelled": cancelled,
            "revenue": when(~cancelled, col("final_price")),
        }
    )


def reservation_rows(sheets: Sheets) -> DataFrame:
    """Return all rows of the reservation sheet, including corrections and duplicates."""
    return add_booking_fields(sheets.typed(RESERVATION))


def reservations(sheets: Sheets) -> DataFrame:
    """Return the first record for each reservation."""
    return first_per_key(reservation_rows(sheets), "id_reservation")


def join_lookup_tables(
    df: DataFrame,
    sheets: Sheets,
    sheet: Sheet,
    spread_by: Column | str = "row_no",
    **lookup_tables: DataFrame
) -> DataFrame:
    """Join rows derived from ``sheet`` to lookup tables, each passed as ``join_key=table``."""
    for join_key, lookup_df in lookup_tables.items():
        df = lookup(
            df, lookup_df, join_key, spread_by, keyed_like=sheets.hot_keys(sheet)
        )
    return df


def enrich_reservations(sheets: Sheets, **lookup_tables: DataFrame) -> DataFrame:
    """Join deduplicated reservations to lookup tables, each passed as ``join_key=table``.

    The ``id_reservation`` join runs first and unsalted, since the rows are already unique and partitioned on that key.
    """
    df = reservations(sheets)
    if "id_reservation" in lookup_tables:
        df = df.join(
            lookup_tables.pop("id_reservation").hint("merge"), "id_reservation", "left"
        )
    return join_lookup_tables(df, sheets, RESERVATION, **lookup_tables)


def enrich_services(sheets: Sheets, **lookup_tables: DataFrame) -> DataFrame:
    """Join the latest record for each service to lookup tables, each passed as ``join_key=table``."""
    return join_lookup_tables(sheets.last(SERVICE), sheets, SERVICE, **lookup_tables)


def get_categories(sheets: Sheets) -> DataFrame:
    """Return the first record for each category code, ignoring case."""
    return first_per_key_ignoring_case(sheets.raw(CATEGORY), "id_category")


def get_category_by_subcategory(sheets: Sheets) -> DataFrame:
    """Map each subcategory to a category using its latest bridge record, dropping unmatched subcategories."""
    bridge = sheets.last(CATEGORY_BRIDGE).select("id_subcategory", "id_category")
    return bridge.join(
        get_categories(sheets).select("id_category", "category_name"), "id_category"
    )


def get_daily_traffic(sheets: Sheets) -> DataFrame:
    """Return the site's latest reported ``visitors`` and ``reservations`` for each calendar day ``ds``."""
    metric_cols = (
        zero_if_null(name).alias(name) for name in ("visitors", "reservations")
    )
    traffic = with_pushdown_barrier(
        sheets.typed(VISITORS).select(
            "row_no", calendar_day("date").alias("ds"), *metric_cols
        )
    )
    return last_per_key(traffic, "ds").drop("row_no")


def get_monthly_marketing(sheets: Sheets) -> DataFrame:
    """Return the maximum reported ``marketing_spend`` and ``new_beneficiaries`` for each calendar ``month``."""
    max_exprs = (
        F.max(zero_if_null(name)).alias(name)
        for name in ("marketing_spend", "new_beneficiaries")
    )
    return (
        sheets.typed(MARKETING_SPEND)
        .filter(in_calendar("month"))
        .groupBy("month")
        .agg(*max_exprs)
    )


def with_traffic(df: DataFrame, sheets: Sheets, date_col: str) -> DataFrame:
    """Join daily traffic on ``date_col``. The calendar range limits the broadcast side to 1,826 rows."""
    return df.join(
        broadcast(get_daily_traffic(sheets).withColumnRenamed("ds", date_col)),
        date_col,
        "left",
    )


def with_marketing(df: DataFrame, sheets: Sheets) -> DataFrame:
    """Add the ``month`` of ``ds`` and its marketing data. The calendar range limits the broadcast side to 60 rows."""
    return df.withColumn("month", month_start("ds")).join(
        broadcast(get_monthly_marketing(sheets)), "month", "left"
    )
