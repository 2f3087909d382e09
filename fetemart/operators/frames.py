"""Small helpers for reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    struct,
)


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With ``pad``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, each predicate is pushed down separately."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def _record_array(records: Iterable[Mapping[str, object]]) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in record.items()))
            for record in records
        )
    )


def inline_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that expands each input row into ``records``. Values may be columns or literals."""
    return inline(_record_array(records))


def inline_constants(schema: str, rows: Iterable[Sequence[object]]) -> Column:
    """Like ``inline_records``, but for constant values. All rows are sent to the JVM as a single literal."""
    field_names = [field.split()[0] for field in schema.split(", ")]
    rows_json = json.dumps([dict(zip(field_names, row, strict=True)) for row in rows])
    return inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))


def constant_rows(spark: SparkSession, generator: Column) -> DataFrame:
    """Build a DataFrame from a constant generator, e.g. for report rows that must appear even with empty input."""
    return spark.range(1, numPartitions=1).select(generator)


def summary_rows(
    df: DataFrame, columns: Sequence[str], row_specs: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small summary table of constants and global aggregates. The result is empty if ``df`` is empty."""
    summary_array = _record_array(
        dict(zip(columns, row_spec, strict=True)) for row_spec in row_specs
    )
    totals_df = df.agg(count("*").alias("_rows"), summary_array.alias("_cells"))
    return totals_df.filter(col("_rows") > 0).select(inline("_cells"))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows with a barrier that blocks predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parsed
    column would otherwise be parsed again for every downstream predicate and join key.
    """
    return df.select(inline(array(struct(*df.columns))))


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to every row, evaluating ``df`` only once.

    Each group is collected into one array, so use this only for groups bounded by a date range, such as
    one model's forecast days. Unlike a window, this accepts expressions that combine several aggregates.
    """
    group_rows = collect_list(struct(*df.columns)).alias("_members")
    grouped_df = df.groupBy(*group_cols).agg(
        group_rows, *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return grouped_df.select(inline("_members"), *aggregates)
