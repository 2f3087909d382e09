"""Generic dimension loader: build members, assign surrogate keys and upsert into the stored table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetemart.operators.dedup import FIRST_ROW_NO
from fetemart.operators.merge import update_matching
from fetemart.operators.numbering import number_rows
from fetemart.session import run_concurrently
from fetemart.sources.schemas import Sheet
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition.

    ``members`` returns one row per business key, with its attributes and either a computed surrogate
    key or ``FIRST_ROW_NO``, which sets the order in which new members are assigned keys.
    It reads only ``sources``, so changes to other sheets do not make the dimension stale.
    ``complete`` takes the members to insert and all members, and may use a model to impute missing
    values in the former. A ``rebuilt`` dimension gets a full refresh; any other is upserted, with its
    ``frozen`` attributes keeping their originally inserted values.
    """

    name: str
    key: str
    surrogate: str
    members: Callable[[Sheets], DataFrame]
    sources: Sequence[Sheet]
    complete: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    rebuilt: bool = False
    frozen: Sequence[str] = ()


def _assign_surrogate_keys(
    dimension: Dimension, new_members: DataFrame, members: DataFrame, start: int
) -> DataFrame:
    if dimension.complete:
        new_members = dimension.complete(new_members, members)
    if dimension.surrogate in new_members.columns:
        return new_members
    attributes = [name for name in new_members.columns if name != FIRST_ROW_NO]
    return number_rows(new_members, FIRST_ROW_NO, dimension.surrogate, start).select(
        dimension.surrogate, *attributes
    )


def _upsert_members(
    dimension: Dimension, stored_members: DataFrame, members: DataFrame
) -> DataFrame:
    max_key = stored_members.agg(F.max(dimension.surrogate)).first()[0] or 0
    updated_members, new_members = update_matching(
        stored_members,
        members,
        dimension.key,
        dimension.frozen,
        drop_absent=dimension.rebuilt,
    )
    return updated_members.unionByName(
        _assign_surrogate_keys(dimension, new_members, members, max_key + 1)
    )


def load_dimension(
    dimension: Dimension, sheets: Sheets, warehouse: Store, keep_keys: bool = False
) -> DataFrame:
    """Load a dimension and return the stored table.

    Existing members keep their surrogate keys, and new keys continue after the current maximum. A
    ``rebuilt`` dimension has its keys regenerated instead, unless ``keep_keys`` is set because a
    stored fact will be merged rather than reloaded.
    """
    table = warehouse.table(dimension.name)
    label = sheets.fingerprint(dimension.sources)
    if table.exists() and (keep_keys or not dimension.rebuilt):
        return table.replace(
            _upsert_members(dimension, table.read(), dimension.members(sheets)), label
        )
    # Key assignment shuffles the members by arrival order, so partitioning them by key first would not help.
    members = dimension.members(sheets.in_place())
    return table.replace(
        _assign_surrogate_keys(dimension, members, members, start=1), label
    )


def refresh_dimensions(
    dimensions: Sequence[Dimension],
    sheets: Sheets,
    warehouse: Store,
    keep_keys: bool = False,
) -> None:
    """Concurrently load the dimensions whose source sheets have changed since their last load."""
    stale_dimensions = [
        dimension
        for dimension in dimensions
        if not warehouse.table(dimension.name).is_at(
            sheets.fingerprint(dimension.sources)
        )
    ]
    run_concurrently(
        warehouse.spark,
        lambda dimension: load_dimension(dimension, sheets, warehouse, keep_keys),
        stale_dimensions,
    )
