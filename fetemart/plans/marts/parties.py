"""Reports on providers and beneficiaries.

Inputs are aggregated separately before they are combined, to avoid double counting from join fan-out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull

from fetemart.functions.arithmetic import (
    most_frequent,
    mean,
    money_total,
    zero_if_null,
    ratio,
)
from fetemart.functions.text import normalize_label, default_if_null
from fetemart.operators.frames import union_all
from fetemart.operators.quantiles import quantiles
from fetemart.plans import entities
from fetemart.sources.schemas import (
    BENEFICIARY,
    COMPLAINT,
    EVALUATION,
    EVENT,
    PROVIDER,
    SERVICE,
)
from fetemart.sources.sheets import Sheets


def provider_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each provider's services, reservations, cancellations, revenue, ratings and complaints."""
    sheets = Sheets.exported(spark, source_dir)
    services = sheets.last(SERVICE).select("id_service", "id_provider")
    ratings = (
        sheets.last(EVALUATION)
        .groupBy("id_reservation")
        .agg(count("rating").alias("ratings"), F.sum("rating").alias("rating_sum"))
    )
    reservation_totals = (
        entities.enrich_reservations(
            sheets, id_reservation=ratings, id_service=services
        )
        .groupBy("id_provider")
        .agg(
            count("*").alias("reservations"),
            count_if("cancelled").alias("cancelled"),
            *(F.sum(name).alias(name) for name in ("revenue", "ratings", "rating_sum")),
        )
    )
    service_counts = services.groupBy("id_provider").agg(count("*").alias("services"))
    complaint_counts = (
        sheets.first(COMPLAINT)
        .groupBy("id_provider")
        .agg(count("*").alias("complaints"))
    )
    providers = sheets.last(PROVIDER)
    for totals in (service_counts, reservation_totals, complaint_counts):
        providers = providers.join(totals, "id_provider", "left")
    return providers.select(
        "id_provider",
        "name",
        "city",
        *(
            zero_if_null(name).alias(name)
            for name in ("services", "reservations", "cancelled")
        ),
        zero_if_null(ratio("cancelled", "reservations")).alias("cancellation_rate"),
        *(zero_if_null(name).alias(name) for name in ("revenue", "ratings")),
        ratio("rating_sum", "ratings").alias("avg_rating"),
        zero_if_null("complaints").alias("complaints"),
    )


def budget_by_event_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare planned budgets with booked spending for each type of event."""
    sheets = Sheets.exported(spark, source_dir)
    events = sheets.last(EVENT).withColumn(
        "event_type", default_if_null(normalize_label("type"), "unknown")
    )
    spend_by_event = (
        entities.reservations(sheets)
        .groupBy("id_event")
        .agg(F.sum("revenue").alias("spend"))
    )
    totals = (
        events.join(spend_by_event, "id_event", "left")
        .groupBy("event_type")
        .agg(
            count("*").alias("events"),
            count_distinct("id_beneficiary").alias("beneficiaries"),
            count("budget").alias("budgeted_events"),
            mean("budget").alias("avg_budget"),
            money_total("spend").alias("total_spend"),
            count_if(zero_if_null("spend") > col("budget")).alias("over_budget_events"),
        )
    )
    medians = quantiles(events, "budget", {"median_budget": 0.5}, by=["event_type"])
    spend_cols = ("total_spend", "over_budget_events")
    output_cols = [*totals.drop(*spend_cols).columns, "median_budget", *spend_cols]
    return totals.join(medians, "event_type", "left").select(output_cols)


def beneficiary_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each beneficiary's budgets, spending, favourite event type and favourite category."""
    sheets = Sheets.exported(spark, source_dir)
    events = sheets.last(EVENT)
    services = entities.enrich_services(
        sheets, id_subcategory=entities.get_category_by_subcategory(sheets)
    )
    reservations = entities.enrich_reservations(
        sheets,
        id_event=events.select("id_event", "id_beneficiary"),
        id_service=services.select("id_service", "id_category"),
    )

    beneficiaries = sheets.typed(BENEFICIARY).select(
        "id_beneficiary", isnotnull("id_beneficiary").alias("is_member")
    )
    type_totals = events.groupBy(
        "id_beneficiary", normalize_label("type").alias("type")
    ).agg(count("*").alias("events"), F.sum("budget").alias("budget"))
    category_totals = reservations.groupBy("id_beneficiary", "id_category").agg(
        count("*").alias("reservations"), F.sum("revenue").alias("revenue")
    )
    return (
        union_all([beneficiaries, type_totals, category_totals], pad=True)
        .groupBy("id_beneficiary")
        .agg(
            F.max("is_member").alias("is_member"),
            zero_if_null(F.sum("events")).alias("events"),
            money_total("budget").alias("total_budget"),
            most_frequent("type", "events").alias("favourite_type"),
            zero_if_null(F.sum("reservations")).alias("reservations"),
            money_total("revenue").alias("total_spend"),
            most_frequent("id_category", "reservations").alias("favourite_category"),
        )
        .filter("is_member")
        .drop("is_member")
    )
