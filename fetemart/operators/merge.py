"""Upserts and change sets for table formats that do not support MERGE."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from fetemart.operators.dedup import deduplicate_by_row_no
from fetemart.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "kept"


def update_matching(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    immutable_cols: Collection[str] = (),
    drop_absent: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Update target rows from matching source rows and return the updated target and the new source rows.

    ``key`` must be unique on both sides. Source values overwrite target values even when null.
    ``immutable_cols`` and columns missing from the source are never updated. Unmatched target rows are
    kept unchanged unless ``drop_absent`` is set. Both results come from a single materialized join, so
    each side is computed and shuffled once.
    """
    source_cols = [name for name in source_df.columns if name != key]
    update_cols = [
        name
        for name in target_df.columns
        if name in source_cols and name not in immutable_cols
    ]
    new, is_new = col("_new"), isnull("_stored")
    updates = {
        name: when(new.isNull(), col(name)).when(~is_new, new[name])
        for name in update_cols
    }
    packed_df = source_df.select(key, struct(*source_cols).alias("_new")).hint("merge")
    joined_df = target_df.withColumn("_stored", lit(True)).join(
        packed_df, key, "right" if drop_absent else "full"
    )
    merged_df = materialize(
        joined_df.withColumns({**updates, "_new": when(is_new, new)})
    )
    return merged_df.filter(~is_new).select(*target_df.columns), merged_df.filter(
        is_new
    ).select(key, "_new.*")


def find_new_rows(source_df: DataFrame, target_df: DataFrame | None) -> DataFrame:
    """Return the source rows whose ``row_no`` is not in the target, deduplicated by ``row_no``.

    The target is filtered to the source's ``row_no`` range, so Parquet statistics can skip older data
    when a recent batch is checked against a long history.
    """
    if target_df is None:
        return deduplicate_by_row_no(source_df)
    min_row_no, max_row_no = source_df.agg(F.min("row_no"), F.max("row_no")).first()
    existing_df = target_df.select("row_no").filter(
        col("row_no").between(lit(min_row_no), lit(max_row_no))
    )
    return deduplicate_by_row_no(source_df).join(existing_df, "row_no", "left_anti")


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Compare two snapshots and return one row per key found in either.

    The result has the columns of ``new_df`` (non-key columns are null for deletes), the ``change`` type,
    and ``before``, a struct of the old ``compare_cols`` values. Keys must be unique and non-null.
    A row counts as updated if any of ``compare_cols`` differs under null-safe comparison.
    """
    old, new = col("_old"), col("_new")
    joined_df = old_df.select(*keys, struct(*compare_cols).alias("_old")).join(
        new_df.withColumn("_new", struct(*compare_cols)), list(keys), "full"
    )
    change = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(old != new, UPDATED)
        .otherwise(UNCHANGED)
    )
    return joined_df.select(
        *new_df.columns, change.alias("change"), old.alias("before")
    )


def build_change_set(
    current_df: DataFrame, desired_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``current_df`` into ``desired_df``."""
    value_cols = [name for name in desired_df.columns if name not in keys]
    return diff_snapshots(current_df, desired_df, keys, value_cols).filter(
        col("change") != UNCHANGED
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a change set to the target rows. The operation is idempotent."""
    upserts_df = changes_df.filter(col("change") != DELETED).select(*target_df.columns)
    return (
        target_df.join(changes_df, list(keys), "left_anti")
        .unionByName(upserts_df)
        .select(*target_df.columns)
    )
