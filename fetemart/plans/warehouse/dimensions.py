"""Definitions of the thirteen dimensions: how their members and attributes are extracted from the sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    isnotnull,
    isnull,
    lit,
    month,
    quarter,
    when,
    year,
)

from fetemart.functions.dates import (
    CALENDAR_DAYS,
    CALENDAR_START,
    date_key,
    format_month,
)
from fetemart.functions.text import (
    blank_to_null,
    default_if_blank,
    default_if_null,
    is_blank,
    remove_quotes,
)
from fetemart.models.text_classifier import TextClassifier
from fetemart.operators.dedup import (
    FIRST_ROW_NO,
    first_per_key_ignoring_case,
    last_per_key,
)
from fetemart.plans import entities
from fetemart.plans.warehouse.loader import Dimension
from fetemart.sources import schemas
from fetemart.sources.schemas import Sheet
from fetemart.sources.scratch import materialize
from fetemart.sources.sheets import Sheets

PERSONAL_FIELDS = ("first_name", "last_name", "email", "phone")


def _select_latest_records(
    sheets: Sheets, sheet: Sheet, *attributes: Column | str
) -> DataFrame:
    return sheets.last(sheet, {FIRST_ROW_NO: "row_no"}).select(
        sheet.key, *attributes, FIRST_ROW_NO
    )


def _select_first_records(
    sheets: Sheets, sheet: Sheet, *attributes: Column | str
) -> DataFrame:
    return sheets.first(sheet).select(
        sheet.key, *attributes, col("row_no").alias(FIRST_ROW_NO)
    )


def build_personal_columns() -> list[Column]:
    """Return the beneficiary attribute columns, replacing blank values with a default."""
    return [default_if_blank(name).alias(name) for name in PERSONAL_FIELDS]


def _days(sheets: Sheets) -> DataFrame:
    day = date_add(lit(CALENDAR_START), col("id").cast("int"))
    return sheets.spark.range(CALENDAR_DAYS, numPartitions=1).select(
        date_key(day).alias("date_id"),
        concat(day.cast("string"), lit(" 00:00:00")).alias("date_text"),
        format_month(day).alias("month"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        when(month(day) <= 6, 1).otherwise(2).alias("semester"),
        date_format(day, "EEEE").alias("day_name"),
    )


def _extract_beneficiaries(sheets: Sheets) -> DataFrame:
    return _select_latest_records(
        sheets, schemas.BENEFICIARY, *build_personal_columns()
    )


def _extract_providers(sheets: Sheets) -> DataFrame:
    email = default_if_null("email", "unknown").alias("email")
    return _select_latest_records(
        sheets, schemas.PROVIDER, "name", "service_type", email, "phone", "city"
    )


def _extract_services(sheets: Sheets) -> DataFrame:
    first_record_columns = {
        "first_title": "title",
        "first_description": "description",
        FIRST_ROW_NO: "row_no",
    }
    services_df = sheets.last(schemas.SERVICE, first_record_columns).withColumn(
        "given_title", blank_to_null("first_title")
    )
    return services_df.select(
        "id_service", "description", "given_title", "first_description", FIRST_ROW_NO
    )


def _impute_titles(new: DataFrame, members: DataFrame) -> DataFrame:
    all_members_new = new is members
    new = materialize(new)
    is_title_missing = isnull("given_title")
    if new.filter(is_title_missing).isEmpty():
        imputed_df = new.withColumn("title", col("given_title"))
    else:
        training_df = (new if all_members_new else members).filter(
            ~is_title_missing & ~is_blank("first_description")
        )
        classifier = TextClassifier.fit(
            training_df, text="first_description", label="given_title"
        )
        imputed_df = classifier.fill_gaps(
            new, "first_description", "given_title", "title"
        )
    return imputed_df.select(
        "id_service",
        "description",
        "given_title",
        "title",
        is_title_missing.alias("title_predicted"),
        FIRST_ROW_NO,
    )


def get_category_bridge(sheets: Sheets) -> DataFrame:
    """Return the deduplicated category-subcategory bridge table, joined with subcategory names."""
    bridge_df = first_per_key_ignoring_case(
        sheets.raw(schemas.CATEGORY_BRIDGE), "id_category", "id_subcategory"
    )
    subcategories_df = first_per_key_ignoring_case(
        sheets.raw(schemas.SUBCATEGORY), "id_subcategory"
    )
    names_df = subcategories_df.select(
        "id_subcategory", col("name").alias("subcategory_name")
    )
    return bridge_df.join(names_df, "id_subcategory", "left")


def _extract_categories(sheets: Sheets) -> DataFrame:
    latest_subcategory_df = last_per_key(
        get_category_bridge(sheets), "id_category"
    ).select("id_category", "subcategory_name")
    return (
        entities.get_categories(sheets)
        .join(latest_subcategory_df, "id_category", "left")
        .select(
            "id_category",
            "category_name",
            "subcategory_name",
            col("row_no").alias(FIRST_ROW_NO),
        )
    )


def _extract_events(sheets: Sheets) -> DataFrame:
    return _select_latest_records(sheets, schemas.EVENT, "title", "event_date", "type")


def _extract_reservations(sheets: Sheets) -> DataFrame:
    return _select_first_records(sheets, schemas.RESERVATION, "status").filter(
        isnotnull("status")
    )


def _extract_evaluations(sheets: Sheets) -> DataFrame:
    return _select_latest_records(sheets, schemas.EVALUATION, "comment")


def _extract_complaints(sheets: Sheets) -> DataFrame:
    subject = default_if_null("subject", "unknown").alias("subject")
    return _select_first_records(
        sheets, schemas.COMPLAINT, subject, "description", "status"
    )


def _extract_competitors(sheets: Sheets) -> DataFrame:
    return _select_first_records(
        sheets, schemas.COMPETITOR, "brand_name", "top_features", "brand_description"
    )


def _extract_reviews(sheets: Sheets) -> DataFrame:
    title = default_if_null(remove_quotes("title")).alias("title")
    description = default_if_blank("description").alias("description")
    return _select_first_records(sheets, schemas.REVIEW, "username", title, description)


def _extract_seasons(sheets: Sheets) -> DataFrame:
    return _select_latest_records(
        sheets, schemas.SEASON, "event_date", "season", "weather_description"
    )


def _extract_locations(sheets: Sheets) -> DataFrame:
    return _select_latest_records(
        sheets, schemas.LOCATION, "venue", "city", "address", "country"
    )


DATE = Dimension("dim_date", "date_id", "date_id", _days, sources=())
BENEFICIARY = Dimension(
    "dim_beneficiary",
    "id_beneficiary",
    "beneficiary_sk",
    _extract_beneficiaries,
    (schemas.BENEFICIARY,),
    rebuilt=True,
)
PROVIDER = Dimension(
    "dim_provider",
    "id_provider",
    "provider_sk",
    _extract_providers,
    (schemas.PROVIDER,),
)
SERVICE = Dimension(
    "dim_service",
    "id_service",
    "service_sk",
    _extract_services,
    (schemas.SERVICE,),
    complete=_impute_titles,
    frozen=("given_title", "title", "title_predicted"),
)
CATEGORY = Dimension(
    "dim_category",
    "id_category",
    "category_sk",
    _extract_categories,
    (schemas.CATEGORY, schemas.CATEGORY_BRIDGE, schemas.SUBCATEGORY),
)
EVENT = Dimension(
    "dim_event", "id_event", "event_sk", _extract_events, (schemas.EVENT,)
)
RESERVATION = Dimension(
    "dim_reservation",
    "id_reservation",
    "reservation_sk",
    _extract_reservations,
    (schemas.RESERVATION,),
    rebuilt=True,
)
EVALUATION = Dimension(
    "dim_evaluation",
    "id_evaluation",
    "evaluation_sk",
    _extract_evaluations,
    (schemas.EVALUATION,),
    rebuilt=True,
)
COMPLAINT = Dimension(
    "dim_complaint",
    "id_complaint",
    "complaint_sk",
    _extract_complaints,
    (schemas.COMPLAINT,),
)
COMPETITOR = Dimension(
    "dim_competitor",
    "bk_competitor",
    "competitor_sk",
    _extract_competitors,
    (schemas.COMPETITOR,),
)
REVIEW = Dimension(
    "dim_review", "bk_comment", "review_sk", _extract_reviews, (schemas.REVIEW,)
)
SEASON = Dimension(
    "dim_season", "id_season", "season_sk", _extract_seasons, (schemas.SEASON,)
)
LOCATION = Dimension(
    "dim_location",
    "postal_code",
    "location_sk",
    _extract_locations,
    (schemas.LOCATION,),
)

# Ordered slowest first, so the faster loads run concurrently with the slow ones.
ALL = (
    SERVICE,
    RESERVATION,
    EVALUATION,
    EVENT,
    COMPLAINT,
    BENEFICIARY,
    REVIEW,
    CATEGORY,
    COMPETITOR,
    PROVIDER,
    SEASON,
    LOCATION,
    DATE,
)
