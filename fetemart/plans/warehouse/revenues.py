"""The revenue fact table, which references all thirteen dimensions.

Reviews and competitor listings have no join key to reservations. Rather than join them arbitrarily,
the fact holds three row types, identified by ``grain``. Each measure can be aggregated along its
own dimensions and is null for the other row types.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, ltrim, when

from fetemart.functions.dates import date_key
from fetemart.functions.parsing import NUMBER_TYPE
from fetemart.functions.text import blank_to_null, trim_padding
from fetemart.operators.frames import union_all
from fetemart.operators.lookup import lookup
from fetemart.plans.warehouse import dimensions
from fetemart.plans.warehouse.facts import STAR_DIMENSIONS, Fact, first_bookings
from fetemart.plans.warehouse.lookups import Lookups
from fetemart.sources.schemas import COMPETITOR, EVENT_VENUE, REVIEW

_RESERVATION_DIMENSIONS = (*STAR_DIMENSIONS, dimensions.LOCATION, dimensions.SEASON)


def _join_event_locations(lookups: Lookups) -> DataFrame:
    """Join each event to its latest venue's location. Postal codes are matched ignoring padding and leading zeros."""
    postal_code = ltrim(trim_padding(blank_to_null("postal_code")), lit("0")).alias(
        "code"
    )
    locations = (
        lookups.keys(dimensions.LOCATION)
        .groupBy(postal_code)
        .agg(F.min("location_sk").alias("location_sk"))
    )
    venues = lookup(
        lookups.sheets.last(EVENT_VENUE).select("row_no", "id_event", postal_code),
        locations,
        "code",
    )
    return lookups.events().join(
        venues.select("id_event", "location_sk"), "id_event", "left"
    )


def _build_reservation_rows(lookups: Lookups) -> DataFrame:
    events = lookups.with_season(_join_event_locations(lookups))
    return lookups.with_context(first_bookings(lookups), events=events).select(
        lit("reservation").alias("grain"),
        *(dimension.surrogate for dimension in _RESERVATION_DIMENSIONS),
        "event_date_fk",
        "reservation_date_fk",
        when(isnotnull("visitors"), col("event_date_fk")).alias("visitor_date_fk"),
        when(isnotnull("marketing_spend"), date_key("month")).alias(
            "marketing_spend_date_fk"
        ),
        "price",
        "budget",
        "final_price",
        "marketing_spend",
        "new_beneficiaries",
        col("reservations").alias("site_reservations"),
        "visitors",
        col("rating").cast(NUMBER_TYPE).alias("evaluation_rating"),
    )


def _build_review_rows(lookups: Lookups) -> DataFrame:
    reviews = lookups.sheets.first(REVIEW).join(
        lookups.keys(dimensions.REVIEW), "bk_comment"
    )
    return reviews.select(
        lit("review").alias("grain"), "review_sk", col("rating").alias("review_rating")
    )


def _build_competitor_rows(lookups: Lookups) -> DataFrame:
    listings = lookups.sheets.first(COMPETITOR).join(
        lookups.keys(dimensions.COMPETITOR), "bk_competitor"
    )
    measures = ("starting_price", "rating_stars", "value_money", "functionality")
    return listings.select(
        lit("competitor").alias("grain"),
        "competitor_sk",
        *(col(name).alias(f"competitor_{name}") for name in measures),
    )


def _build_revenue_fact(lookups: Lookups) -> DataFrame:
    return union_all(
        [
            _build_reservation_rows(lookups),
            _build_review_rows(lookups),
            _build_competitor_rows(lookups),
        ],
        pad=True,
    )


REVENUES = Fact(
    "fact_revenues",
    (*_RESERVATION_DIMENSIONS, dimensions.REVIEW, dimensions.COMPETITOR),
    _build_revenue_fact,
    "reservation_date_fk",
)
