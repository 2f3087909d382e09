"""Streaming queries that maintain reservation metrics, handling arbitrarily late rows and corrections.

Each ``keep_*`` function returns a stream writer that can be started with any trigger. The corresponding
``stream_*`` job backfills that stream from an export and returns the resulting table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, min_by, try_divide
from pyspark.sql.streaming import DataStreamWriter

from fetemart.functions.arithmetic import MONEY_TOTAL_TYPE, zero_if_null
from fetemart.functions.dates import month_start
from fetemart.functions.text import default_if_null
from fetemart.operators.lookup import lookup
from fetemart.plans import entities
from fetemart.sources.schemas import EVALUATION, RESERVATION, SERVICE
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets, parse_sheet
from fetemart.sources.store import Store
from fetemart.streaming.landing import LandingZone, backfill, build_foreach_batch_writer
from fetemart.streaming.ledger import MergeOnReadTable, RunningTotals
from fetemart.streaming.takeovers import capture_row_changes, aggregate_latest_rows

DAILY_DEMAND_TABLE = "daily_demand"
ALERTS_TABLE = "cancellation_alerts"


def _read_enriched_reservations(
    landing: LandingZone, services_df: DataFrame
) -> DataFrame:
    """Return the reservation stream enriched with service columns. Hot keys are detected from already landed rows."""
    reservations_df = entities.add_booking_fields(
        parse_sheet(landing.stream(RESERVATION), RESERVATION)
    )
    landed_df = parse_sheet(landing.landed(RESERVATION), RESERVATION)
    return lookup(
        reservations_df, materialize(services_df), "id_service", keyed_like=landed_df
    )


def keep_daily_demand(
    landing: LandingZone, store: Store, catalogue: Sheets
) -> DataStreamWriter:
    """Maintain ``DAILY_DEMAND_TABLE``: count and booked value by day and category, from each reservation's first row.

    Services and categories are read from ``catalogue`` as of the start of the stream.
    """
    services_df = entities.enrich_services(
        catalogue, id_subcategory=entities.get_category_by_subcategory(catalogue)
    )
    reservations_df = _read_enriched_reservations(
        landing, services_df.select("id_service", "id_category")
    ).select(
        *("id_reservation", "row_no", "ds"),
        default_if_null("id_category").alias("id_category"),
        zero_if_null("final_price").alias("booked_value"),
    )
    demand = RunningTotals(
        store.table(DAILY_DEMAND_TABLE),
        ("ds", "id_category"),
        "reservations",
        {"booked_value": MONEY_TOTAL_TYPE},
    )
    return build_foreach_batch_writer(
        capture_row_changes(reservations_df, "id_reservation", latest_wins=False),
        store,
        DAILY_DEMAND_TABLE,
        demand.apply,
    )


def stream_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream reservations into daily totals per category, including late rows and excluding duplicates."""
    sheets = Sheets.exported(spark, source_dir)
    return backfill(
        sheets, [RESERVATION], partial(keep_daily_demand, catalogue=sheets)
    ).read(DAILY_DEMAND_TABLE)


def cancellation_alerts(store: Store) -> MergeOnReadTable:
    """Return the alert table maintained by the stream: provider-months that exceed the cancellation target."""
    exceeds_target = (
        f"100 * cancelled > {entities.CANCELLATION_TARGET_PERCENT} * reservations"
    )
    return MergeOnReadTable(
        store.table(ALERTS_TABLE), ["id_provider", "month"], listed_if=exceeds_target
    )


def keep_cancellation_alerts(
    landing: LandingZone, store: Store, catalogue: Sheets
) -> DataStreamWriter:
    """Raise and clear ``cancellation_alerts`` based on each reservation's latest row.

    Services are read from ``catalogue`` as of the start of the stream.
    """
    alerts = cancellation_alerts(store)
    reservations_df = _read_enriched_reservations(
        landing, catalogue.last(SERVICE).select("id_service", "id_provider")
    ).select(
        "id_reservation",
        "row_no",
        "id_provider",
        month_start("ds").alias("month"),
        col("cancelled").cast("int"),
    )
    monthly_df = aggregate_latest_rows(
        reservations_df, "id_reservation", alerts.key, "reservations", ["cancelled"]
    )
    rates_df = monthly_df.withColumn(
        "cancellation_rate", try_divide("cancelled", "reservations")
    )
    return build_foreach_batch_writer(rates_df, store, ALERTS_TABLE, alerts.record)


def stream_cancellation_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream reservations into an alert table of provider-months that exceed the 10% cancellation target."""
    sheets = Sheets.exported(spark, source_dir)
    store = backfill(
        sheets, [RESERVATION], partial(keep_cancellation_alerts, catalogue=sheets)
    )
    return cancellation_alerts(store).current()


def get_rating_fact(store: Store) -> MergeOnReadTable:
    """Return the rating fact table maintained by the stream."""
    return MergeOnReadTable(store.table("reservation_ratings"), ["id_reservation"])


def keep_reservations_rated(landing: LandingZone, store: Store) -> DataStreamWriter:
    """Enrich each reservation's first row with its latest evaluation, regardless of which arrives first.

    A stream-stream join would need a watermark, which limits the allowed delay between the two.
    Aggregating over their union needs no watermark and keeps one small state row per reservation.
    """
    reservations_df = parse_sheet(landing.stream(RESERVATION), RESERVATION).select(
        "id_reservation",
        col("row_no").alias("booking_no"),
        "id_service",
        "status",
        "final_price",
    )
    evaluations_df = (
        parse_sheet(landing.stream(EVALUATION), EVALUATION)
        .filter(isnotnull("id_evaluation"))
        .select(
            "id_reservation",
            col("row_no").alias("rating_no"),
            "id_evaluation",
            zero_if_null("rating").alias("rating"),
        )
    )
    merged_df = (
        reservations_df.unionByName(evaluations_df, allowMissingColumns=True)
        .filter(isnotnull("id_reservation"))
        .groupBy("id_reservation")
        .agg(
            F.min("booking_no").alias("booking_no"),
            *(
                min_by(name, "booking_no").alias(name)
                for name in ("id_service", "status", "final_price")
            ),
            *(
                max_by(name, "rating_no").alias(name)
                for name in ("id_evaluation", "rating")
            ),
        )
    )
    fact_df = merged_df.filter(isnotnull("booking_no")).drop("booking_no")
    return build_foreach_batch_writer(
        fact_df, store, "reservation_ratings", get_rating_fact(store).record
    )


def stream_reservation_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream reservations and evaluations into an incrementally updated rating fact table."""
    store = backfill(
        Sheets.exported(spark, source_dir),
        [RESERVATION, EVALUATION],
        keep_reservations_rated,
    )
    return get_rating_fact(store).current()
