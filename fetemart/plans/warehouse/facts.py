"""The reservation facts: their rows, and how they are stored."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64, year

from fetemart.functions.dates import date_key, date_from_key
from fetemart.operators.dedup import first_per_key
from fetemart.operators.frames import drop_null_rows
from fetemart.plans.warehouse import dimensions
from fetemart.plans.warehouse.loader import Dimension, refresh_dimensions
from fetemart.plans.warehouse.lookups import Lookups, get_fact_input, passing_so_far
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

STAR_DIMENSIONS = (
    dimensions.RESERVATION,
    dimensions.SERVICE,
    dimensions.EVENT,
    dimensions.PROVIDER,
    dimensions.CATEGORY,
    dimensions.EVALUATION,
    dimensions.BENEFICIARY,
    dimensions.COMPLAINT,
)
DATE_ROLES = ("reservation_date_fk", "event_date_fk")
MEASURES = (
    "final_price",
    "price",
    "budget",
    "marketing_spend",
    "rating",
    "visitors",
    "reservations",
    "new_beneficiaries",
)
COLUMNS = (
    "id_reservation",
    *(dimension.surrogate for dimension in STAR_DIMENSIONS),
    *DATE_ROLES,
    *MEASURES,
)

# These determine all other keys of the strict fact, and mean the same in every load.
GRAIN = ("id_reservation", "id_service", "id_event", "reservation_date_fk")

PARTITION_COLUMN = "reservation_year"


@dataclass(frozen=True)
class Fact:
    """A fact table. With a ``day_key`` it is stored in yearly partitions, each file sorted by day."""

    name: str
    dimensions: Sequence[Dimension]
    rows: Callable[[Lookups], DataFrame]
    day_key: str | None = None


def matched_reservations(lookups: Lookups) -> DataFrame:
    """The versions of reservations that pass every mandatory lookup, one row per ``GRAIN``.

    Versions merge, each measure taking its maximum, right after the lookups by reservation. They
    are partitioned by reservation then, so the merge needs no shuffle of its own. The grain tells
    the merged rows apart, so it spreads those of a hot key and ``row_no`` need not travel with them.
    """
    rated = passing_so_far(
        lookups.with_reservation(get_fact_input(lookups.sheets), members_only=True)
    ).drop("row_no")
    grain = ["id_reservation", "id_service", "id_event", "ds"]
    merged = rated.groupBy(*grain).agg(
        *(F.max(name).alias(name) for name in rated.columns if name not in grain)
    )
    return lookups.with_context(merged, strict=True, spread_by=xxhash64(*grain))


def first_bookings(lookups: Lookups) -> DataFrame:
    """The first row of each member of the reservation dimension, after the lookups by reservation."""
    first_rows = first_per_key(get_fact_input(lookups.sheets), "id_reservation")
    return lookups.with_reservation(first_rows, members_only=True)


def deduplicate_versions(rows: DataFrame) -> DataFrame:
    """Reservation rows without their copies. Naming the id too lets a partitioning by it serve."""
    return rows.dropDuplicates(["id_reservation", "row_no"])


def _resolve_reservation_versions(lookups: Lookups) -> DataFrame:
    return deduplicate_versions(
        lookups.with_reservation(
            get_fact_input(lookups.sheets), rated=False, members_only=True
        )
    )


def _build_strict_fact(lookups: Lookups) -> DataFrame:
    return matched_reservations(lookups).select(*COLUMNS, "id_service", "id_event")


def _build_lenient_fact(lookups: Lookups) -> DataFrame:
    return lookups.with_context(first_bookings(lookups)).select(*COLUMNS)


def _build_keys_fact(lookups: Lookups) -> DataFrame:
    surrogates = [dimension.surrogate for dimension in KEYS.dimensions]
    linked = lookups.attach(
        _resolve_reservation_versions(lookups),
        id_event=lookups.keys(dimensions.EVENT),
        id_service=lookups.keys(dimensions.SERVICE),
    )
    return drop_null_rows(linked, *surrogates).select("row_no", *surrogates)


def _build_season_fact(lookups: Lookups) -> DataFrame:
    surrogates = [dimension.surrogate for dimension in SEASON.dimensions]
    linked = lookups.attach(
        _resolve_reservation_versions(lookups),
        id_event=lookups.with_season(lookups.events(with_complaint=False)),
        id_service=lookups.services(categorised=False),
    )
    return drop_null_rows(linked, *surrogates, "ds").select(
        "row_no",
        *surrogates,
        date_key("ds").alias("date_id"),
        "price",
        "budget",
        "final_price",
    )


STRICT = Fact("fact", STAR_DIMENSIONS, _build_strict_fact, "reservation_date_fk")
LENIENT = Fact(
    "fact_lenient", STAR_DIMENSIONS, _build_lenient_fact, "reservation_date_fk"
)
KEYS = Fact(
    "fact_keys",
    (dimensions.RESERVATION, dimensions.SERVICE, dimensions.EVENT),
    _build_keys_fact,
)
SEASON = Fact(
    "fact_season",
    (*KEYS.dimensions, dimensions.PROVIDER, dimensions.BENEFICIARY, dimensions.SEASON),
    _build_season_fact,
    "date_id",
)


def get_dimension_versions_label(fact: Fact, warehouse: Store) -> str:
    """The end of a fact's label, which changes with every write to one of its dimensions."""
    return f"-v{sum(warehouse.table(each.name).version() for each in fact.dimensions)}"


def prepare_load(
    fact: Fact, sheets: Sheets, warehouse: Store, keep_keys: bool = False
) -> str:
    """Make the fact's dimensions current, and return a label for these sheets and dimension versions."""
    refresh_dimensions(fact.dimensions, sheets, warehouse, keep_keys)
    return sheets.fingerprint() + get_dimension_versions_label(fact, warehouse)


def get_partition_year(fact: Fact) -> Column:
    """The partition of a fact's row."""
    return year(date_from_key(fact.day_key))


def sort_for_write(fact: Fact, rows: DataFrame) -> DataFrame:
    """The rows with their ``YEAR``, sorted for the writer. Reservation keys compress better if they ascend."""
    reservation = dimensions.RESERVATION.surrogate
    if not fact.day_key:
        return rows.sortWithinPartitions(reservation)
    return rows.withColumn(
        PARTITION_COLUMN, get_partition_year(fact)
    ).sortWithinPartitions(PARTITION_COLUMN, fact.day_key, reservation)


def read_fact(fact: Fact, warehouse: Store) -> DataFrame:
    """A fact as stored."""
    return warehouse.read(fact.name).drop(PARTITION_COLUMN)


def load_fact(fact: Fact, sheets: Sheets, warehouse: Store) -> DataFrame:
    """Load a fact after its dimensions, skipping what is current already, and return it as stored."""
    label = prepare_load(fact, sheets, warehouse)
    if not warehouse.table(fact.name).is_at(label):
        rows = sort_for_write(fact, fact.rows(Lookups(sheets, warehouse)))
        warehouse.table(fact.name).replace(
            rows, label, [PARTITION_COLUMN] if fact.day_key else []
        )
    return read_fact(fact, warehouse)
