"""Schemas of the marketplace's source sheets: columns, parsers and business keys."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from fetemart.functions.parsing import (
    Parser,
    keep_text,
    parse_count,
    parse_id,
    parse_iso_date,
    parse_iso_time,
    parse_month,
    parse_number,
    parse_stamp,
)

# Every export starts with two load metadata columns: the arrival sequence number and the delivery date.
LOAD_COLUMNS = ("row_no", "drop_date")
_LOAD_SCHEMA = "row_no bigint, drop_date date"


@dataclass(frozen=True, eq=False)
class Sheet:
    """Definition of a source sheet whose cells all arrive as strings.

    An ``appended`` sheet is delivered incrementally, and deliveries may be resent: rows with the same
    ``row_no`` are duplicates. All other sheets are exported as full snapshots.
    """

    name: str
    key: str
    columns: Mapping[str, Parser]
    appended: bool = False

    @property
    def cell_schema(self) -> str:
        """The DDL schema of the data columns, excluding load metadata."""
        return ", ".join(f"`{column}` string" for column in self.columns)

    @property
    def schema(self) -> str:
        """The DDL schema of the raw export."""
        return f"{_LOAD_SCHEMA}, {self.cell_schema}"

    def parsed_key(self) -> Column:
        """Return the parsed business key of a raw row, or null if it cannot be parsed."""
        return self.columns[self.key](self.key)


RESERVATION = Sheet(
    "stg_reservation",
    key="id_reservation",
    appended=True,
    columns={
        "id_reservation": parse_id,
        "id_service": parse_id,
        "id_event": parse_id,
        "reservation_date": parse_stamp,
        "status": keep_text,
        "final_price": parse_number,
    },
)
EVENT = Sheet(
    "stg_event",
    key="id_event",
    columns={
        "id_event": parse_id,
        "title": keep_text,
        "event_date": parse_stamp,
        "budget": parse_number,
        "type": keep_text,
        "id_beneficiary": parse_id,
    },
)
SERVICE = Sheet(
    "stg_service",
    key="id_service",
    columns={
        "id_service": parse_id,
        "price": parse_number,
        "description": keep_text,
        "id_provider": parse_id,
        "id_subcategory": keep_text,
        "title": keep_text,
    },
)
PROVIDER = Sheet(
    "stg_provider",
    key="id_provider",
    columns={
        "id_provider": parse_id,
        "name": keep_text,
        "service_type": keep_text,
        "email": keep_text,
        "phone": keep_text,
        "city": keep_text,
    },
)
BENEFICIARY = Sheet(
    "stg_beneficiary",
    key="id_beneficiary",
    columns={
        "id_beneficiary": parse_id,
        "first_name": keep_text,
        "last_name": keep_text,
        "email": keep_text,
        "phone": keep_text,
    },
)
EVALUATION = Sheet(
    "stg_evaluation",
    key="id_evaluation",
    columns={
        "id_evaluation": parse_id,
        "id_reservation": parse_id,
        "rating": parse_count,
        "comment": keep_text,
    },
)
COMPLAINT = Sheet(
    "stg_complaint",
    key="id_complaint",
    appended=True,
    columns={
        "id_complaint": parse_id,
        "description": keep_text,
        "status": keep_text,
        "id_beneficiary": parse_id,
        "id_provider": parse_id,
        "subject": keep_text,
    },
)
REVIEW = Sheet(
    "stg_review",
    key="bk_comment",
    columns={
        "username": keep_text,
        "title": keep_text,
        "rating": parse_number,
        "description": keep_text,
        "bk_comment": keep_text,
    },
)
COMPETITOR = Sheet(
    "stg_competitor",
    key="bk_competitor",
    appended=True,
    columns={
        "brand_id": parse_id,
        "bk_competitor": keep_text,
        "brand_name": keep_text,
        "rating_stars": parse_number,
        "top_features": keep_text,
        "brand_description": keep_text,
        "value_money": parse_number,
        "starting_price": parse_number,
        "functionality": parse_number,
        "rating_top_feat": parse_number,
        "top_features_2": keep_text,
        "rating_top_feat_2": parse_number,
        "top_features_3": keep_text,
        "rating_top_feat_3": parse_number,
    },
)
VISITORS = Sheet(
    "stg_visitors",
    key="id",
    appended=True,
    columns={
        "id": parse_id,
        "date": parse_stamp,
        "visitors": parse_count,
        "reservations": parse_count,
    },
)
MARKETING_SPEND = Sheet(
    "stg_marketing_spend",
    key="id",
    columns={
        "id": parse_id,
        "month": parse_month,
        "marketing_spend": parse_number,
        "new_beneficiaries": parse_count,
    },
)

EXPORTED_SHEETS = (
    RESERVATION,
    EVENT,
    SERVICE,
    PROVIDER,
    BENEFICIARY,
    EVALUATION,
    COMPLAINT,
    REVIEW,
    COMPETITOR,
    VISITORS,
    MARKETING_SPEND,
)

# The exported sheets that feed the main fact table.
FACT_SHEETS = (
    RESERVATION,
    SERVICE,
    EVENT,
    PROVIDER,
    BENEFICIARY,
    EVALUATION,
    COMPLAINT,
    VISITORS,
    MARKETING_SPEND,
)

EVENT_VENUE = Sheet(
    "stg_event_venue",
    key="id_event",
    columns={"id_event": parse_id, "postal_code": keep_text},
)
MARKET_DEMAND = Sheet(
    "stg_market_demand",
    key="source",
    appended=True,
    columns={
        "event_type": keep_text,
        "country": keep_text,
        "trend_date": parse_iso_date,
        "demand_index": parse_number,
        "source": keep_text,
        "scraped_at": parse_iso_time,
        "season": keep_text,
    },
)

# These come from other systems and are required only by the jobs that read them.
SUPPLEMENTARY_SHEETS = (EVENT_VENUE, MARKET_DEMAND)

# The small sheets share one export, with each row's cells in an array.
WORKBOOK_NAME = "stg_workbook"
WORKBOOK_SCHEMA = f"{_LOAD_SCHEMA}, sheet string, cells array<string>"

CATEGORY = Sheet(
    "category",
    key="id_category",
    columns={"id_category": keep_text, "category_name": keep_text},
)
SUBCATEGORY = Sheet(
    "subcategory",
    key="id_subcategory",
    columns={"id_subcategory": keep_text, "name": keep_text, "id_category": keep_text},
)
CATEGORY_BRIDGE = Sheet(
    "category_service",
    key="id_subcategory",
    columns={"id_category": keep_text, "id_subcategory": keep_text},
)
LOCATION = Sheet(
    "location",
    key="postal_code",
    columns=dict.fromkeys(
        ["postal_code", "venue", "city", "address", "country"], keep_text
    ),
)
SEASON = Sheet(
    "season",
    key="id_season",
    columns={
        "id_season": keep_text,
        "event_date": parse_iso_date,
        "season": keep_text,
        "weather_description": keep_text,
    },
)

WORKBOOK_SHEETS = (CATEGORY, SUBCATEGORY, CATEGORY_BRIDGE, LOCATION, SEASON)
