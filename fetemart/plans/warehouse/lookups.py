"""Lookups that enrich reservations with dimension keys and measures.

The outermost tables are joined first: providers and categories to services; beneficiaries,
complaints and traffic to events. Reservations, by far the largest table, then need only three
join keys: the reservation, service and event IDs. No lookup causes row fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, when

from fetemart.functions.arithmetic import zero_if_null
from fetemart.functions.dates import calendar_day, date_key
from fetemart.operators.dedup import top_per_group
from fetemart.operators.frames import with_pushdown_barrier, drop_null_rows
from fetemart.operators.lookup import (
    HotKeySource,
    is_broadcastable,
    lookup,
    shuffled_lookup,
    shuffled_matches,
)
from fetemart.plans import entities
from fetemart.plans.warehouse import dimensions
from fetemart.plans.warehouse.loader import Dimension
from fetemart.sources.schemas import COMPLAINT, EVALUATION, EVENT, RESERVATION, Sheet
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store

# Mandatory lookups in check order, each mapped to a column that is null when the lookup fails.
MANDATORY_LOOKUPS = {
    "reservation": "reservation_sk",
    "service": "service_sk",
    "event": "event_sk",
    "provider": "provider_sk",
    "evaluation": "evaluation_sk",
    "beneficiary": "beneficiary_sk",
    "complaint": "complaint_sk",
    "reservation_date": "ds",
    "event_date": "event_day",
    "visitors": "visitors",
    "marketing": "marketing_spend",
}


def first_failed_lookup() -> Column:
    """Return the name of an enriched row's first failed mandatory lookup, or null if all succeeded."""
    return coalesce(
        *(when(isnull(column), name) for name, column in MANDATORY_LOOKUPS.items())
    )


def passing_so_far(rows: DataFrame) -> DataFrame:
    """Drop rows that failed any mandatory lookup applied so far."""
    return drop_null_rows(
        rows,
        *(column for column in MANDATORY_LOOKUPS.values() if column in rows.columns),
    )


def get_fact_input(sheets: Sheets) -> DataFrame:
    """Return all reservation rows with the columns the fact tables need."""
    final_price = zero_if_null("final_price").alias("final_price")
    rows = entities.reservation_rows(sheets)
    return with_pushdown_barrier(
        rows.select(
            "row_no", "id_reservation", "id_service", "id_event", "ds", final_price
        )
    )


class Lookups:
    """Lookup tables for building the facts. Null measures in matched rows default to 0.

    Surrogate keys come from the dimensions stored in ``warehouse``. Without a warehouse, each ``*_sk`` is
    the business key itself, which identifies the same members and lets analyses skip the dimension loads.
    ``only`` holds DataFrames of one business key column each, which restrict the members that are read.
    """

    def __init__(
        self,
        sheets: Sheets,
        warehouse: Store | None = None,
        only: Sequence[DataFrame] = (),
    ):
        self.sheets = sheets
        self.warehouse = warehouse
        self._only = {keys.columns[0]: keys for keys in only}

    def keys(self, dimension: Dimension) -> DataFrame:
        """Return the business key and surrogate key of each dimension member."""
        if self.warehouse:
            return self._stored(dimension).select(dimension.key, dimension.surrogate)
        return dimension.members(self.sheets).select(
            dimension.key, col(dimension.key).alias(dimension.surrogate)
        )

    def reservations(self) -> DataFrame:
        """Return the surrogate key and booked-as-cancelled flag per ``id_reservation``."""
        if self.warehouse:
            members = self._stored(dimensions.RESERVATION)
            is_cancelled = entities.is_cancelled("status").alias("cancelled")
            return members.select("id_reservation", "reservation_sk", is_cancelled)
        members = entities.reservations(self.sheets).filter("has_status")
        return members.select(
            "id_reservation", col("id_reservation").alias("reservation_sk"), "cancelled"
        )

    def evaluations(self) -> DataFrame:
        """Return the surrogate key and rating of the latest evaluation per ``id_reservation``."""
        latest_df = self._last_about(
            EVALUATION, "id_reservation", dimensions.EVALUATION
        )
        return latest_df.select(
            "id_reservation", "evaluation_sk", zero_if_null("rating").alias("rating")
        )

    def services(self, categorised: bool = True) -> DataFrame:
        """Return the surrogate key, list price, provider and, optionally, category per ``id_service``."""
        lookup_tables = {"id_provider": self.keys(dimensions.PROVIDER)}
        columns = [
            "id_service",
            "service_sk",
            "provider_sk",
            zero_if_null("price").alias("price"),
        ]
        if categorised:
            categories = entities.get_category_by_subcategory(self.sheets)
            lookup_tables["id_subcategory"] = self._with_key(
                categories, dimensions.CATEGORY
            )
            columns += ["category_sk", "id_category", "category_name"]
        services = entities.enrich_services(self.sheets, **lookup_tables)
        return self._with_key(services, dimensions.SERVICE).select(*columns)

    def events(self, with_complaint: bool = True) -> DataFrame:
        """Return the surrogate key, date, budget, beneficiary and, optionally, their latest complaint per ``id_event``."""
        beneficiaries = self.keys(dimensions.BENEFICIARY)
        if with_complaint:
            complaints = self._last_about(
                COMPLAINT, "id_beneficiary", dimensions.COMPLAINT
            )
            beneficiaries = beneficiaries.join(
                complaints.select("id_beneficiary", "complaint_sk"),
                "id_beneficiary",
                "left",
            )
        # Add the surrogate key last so the join with reservations can reuse its partitioning by event.
        events = (
            self.sheets if is_broadcastable(beneficiaries) else self.sheets.in_place()
        ).last(EVENT)
        joined_df = lookup(
            events,
            beneficiaries,
            "id_beneficiary",
            keyed_like=self.sheets.hot_keys(EVENT),
        )
        return self._with_key(joined_df, dimensions.EVENT).select(
            "id_event",
            "event_sk",
            "event_date",
            calendar_day("event_date").alias("event_day"),
            zero_if_null("budget").alias("budget"),
            *beneficiaries.drop("id_beneficiary").columns,
        )

    def with_season(self, events: DataFrame) -> DataFrame:
        """Add the ``season_sk`` for each event's date, using the highest key if several match."""
        members = self.warehouse.read(dimensions.SEASON.name)
        seasons = members.groupBy(col("event_date").alias("held_on")).agg(
            F.max("season_sk").alias("season_sk")
        )
        event_date = col("event_date").cast("date").alias("held_on")
        event_dates_df = self.sheets.typed(EVENT).select(event_date)
        return lookup(
            events.select("*", event_date),
            seasons,
            "held_on",
            spread_by="id_event",
            keyed_like=event_dates_df,
        )

    def attach(
        self,
        rows: DataFrame,
        spread_by: Column | str = "row_no",
        **lookup_tables: DataFrame
    ) -> DataFrame:
        """Join reservation rows to lookup tables, each passed as a keyword argument named after its join key."""
        return entities.join_lookup_tables(
            rows, self.sheets, RESERVATION, spread_by, **lookup_tables
        )

    def with_reservation(
        self, rows: DataFrame, rated: bool = True, members_only: bool = False
    ) -> DataFrame:
        """Add the keys and measures looked up by ``id_reservation``, with nulls where a lookup fails.

        With ``members_only``, drop rows that have no match in the reservation dimension.
        """
        lookup_df = self.reservations()
        if rated:
            lookup_df = lookup_df.join(
                self.evaluations().hint("merge"), "id_reservation", "left"
            )
        join_fn = shuffled_matches if members_only else shuffled_lookup
        return join_fn(
            rows,
            lookup_df,
            "id_reservation",
            keyed_like=self.sheets.hot_keys(RESERVATION),
        )

    def with_context(
        self,
        rows: DataFrame,
        events: DataFrame | None = None,
        strict: bool = False,
        spread_by: Column | str = "row_no",
    ) -> DataFrame:
        """Add the keys and measures looked up by event, service and date, with nulls where a lookup fails.

        With ``strict``, rows that fail a mandatory lookup are dropped before the next shuffle.
        ``events`` overrides the default event lookup table for facts that need more columns.
        """
        filter_if_strict = passing_so_far if strict else lambda df: df
        lookup_tables = {
            "id_service": self.services(),
            "id_event": self.events() if events is None else events,
        }
        # The event lookup adds the most columns and fails most often, so run it first only if failed rows are dropped.
        for key in reversed(lookup_tables) if strict else lookup_tables:
            rows = filter_if_strict(
                self.attach(
                    rows, spread_by, **{key: filter_if_strict(lookup_tables[key])}
                )
            )
        rows = filter_if_strict(
            entities.with_marketing(
                entities.with_traffic(rows, self.sheets, "event_day"), self.sheets
            )
        )
        return rows.withColumns(
            {
                "reservation_date_fk": date_key("ds"),
                "event_date_fk": date_key("event_day"),
            }
        )

    def _stored(self, dimension: Dimension) -> DataFrame:
        members = self.warehouse.read(dimension.name)
        if dimension.key in self._only:
            return members.join(self._only[dimension.key], dimension.key, "left_semi")
        return members

    def _last_about(
        self, sheet: Sheet, group_key: str, dimension: Dimension
    ) -> DataFrame:
        """Return the latest row per ``group_key`` with its surrogate key, ignoring null business or group keys.

        The surrogate key is added first so the result stays partitioned by ``group_key`` for the next join.
        Ranking shuffles ``row_no`` once, whereas an aggregation would shuffle a copy of it for every column.
        """
        valid_df = drop_null_rows(self.sheets.typed(sheet), sheet.key, group_key)
        keyed_df = self._with_key(
            valid_df, dimension, keyed_like=self.sheets.hot_keys(sheet)
        )
        return top_per_group(keyed_df, [group_key], [desc("row_no")], 1).drop("rank")

    def _with_key(
        self, df: DataFrame, dimension: Dimension, keyed_like: HotKeySource = None
    ) -> DataFrame:
        """Add the surrogate key to rows whose business keys are known to exist in the dimension.

        Pass ``keyed_like`` to handle skew, as in ``lookup``, unless each key appears in only a few rows.
        """
        if not self.warehouse:
            return df.withColumn(dimension.surrogate, col(dimension.key))
        if keyed_like is None:
            return df.join(self.keys(dimension), dimension.key, "left")
        return shuffled_lookup(
            df, self.keys(dimension), dimension.key, keyed_like=keyed_like
        )
