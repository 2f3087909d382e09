"""Deduplication and top-N selection by key.

Every operator reduces each group on the map side before the shuffle, so a heavily skewed key costs
no more than any other. Rows that tie on the order column must be exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lower, row_number

from fetemart.operators.frames import drop_null_rows

FIRST_ROW_NO = "first_row_no"


def _pick_by_order(name: str, pick: str, order: str) -> Column:
    return expr(
        f"{pick}(`{name}`)" if name == order else f"{pick}_by(`{name}`, `{order}`)"
    )


def first_value(name: str, order: str = "row_no") -> Column:
    """Return an aggregate for the column's value in the group's first row, even if that value is null."""
    return _pick_by_order(name, "min", order)


def _pick(
    rows: DataFrame, keys: Sequence[str], pick: str, order: str, extra: Sequence[Column]
) -> DataFrame:
    # Aggregate per column rather than as a struct, so Catalyst can prune unused columns and fixed-width ones stay
    # in a hash aggregate. Each min_by/max_by shuffles a copy of the order column, so that column uses plain min/max.
    agg_exprs = [
        _pick_by_order(name, pick, order).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return drop_null_rows(rows, *keys).groupBy(*keys).agg(*agg_exprs, *extra)


def first_per_key(
    rows: DataFrame, *keys: str, order: str = "row_no", extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the first row for each non-null key, with any ``extra`` aggregates over the whole group."""
    return _pick(rows, keys, "min", order, extra)


def last_per_key(
    rows: DataFrame, *keys: str, order: str = "row_no", extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the last row for each non-null key, with any ``extra`` aggregates over the whole group."""
    return _pick(rows, keys, "max", order, extra)


def first_per_key_ignoring_case(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the first row for each non-null string key, comparing keys case-insensitively."""
    lowercase_keys = {f"_{key}_folded": lower(key) for key in keys}
    return first_per_key(rows.withColumns(lowercase_keys), *lowercase_keys).drop(
        *lowercase_keys
    )


def deduplicate_by_row_no(rows: DataFrame) -> DataFrame:
    """Keep one row per ``row_no``."""
    return rows.dropDuplicates(["row_no"])


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the limit in every map task first, so no task receives a whole group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)
