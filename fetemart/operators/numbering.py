"""Global row numbers and running totals without a single-partition sort.

Rows are grouped into blocks by the high bits of a unique integer. A window computes the prefix sum
within each block, and the same step is applied recursively to the block totals to get each block's
offset. A block spanning ``n`` low bits holds at most ``2**n`` rows regardless of skew. Nothing depends
on sampling or partition boundaries, so results are deterministic when a task is recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from fetemart.sources.scratch import materialize

PRECEDING = "_preceding"
TOTAL = "_total"

# Two levels of blocks leave the top 22 bits of a BIGINT, so no window partition exceeds about 4 million rows.
BIGINT_LEVELS = (20, 22)


def running_total(
    df: DataFrame,
    order_col: str,
    weight: Column,
    by: Sequence[str] = (),
    level_bits: Sequence[int] = BIGINT_LEVELS,
) -> DataFrame:
    """Add ``PRECEDING``, the exclusive running sum of ``weight`` per group, and ``TOTAL``, the group total.

    ``order_col`` must be an integer column, unique within each group. It and the ``by`` columns must be non-null.
    """
    if not level_bits:
        window = Window.partitionBy(*by).orderBy(order_col)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                PRECEDING: _preceding_weight(weight, window),
                TOTAL: F.sum(weight).over(full_window),
            }
        )

    block_col = f"_block_{len(level_bits)}"
    blocked_df = df.withColumn(
        block_col, shiftright(coalesce(order_col, lit(0)), level_bits[0])
    )
    block_totals_df = blocked_df.groupBy(*by, block_col).agg(
        F.sum(weight).alias("_weight")
    )
    offsets_df = running_total(
        block_totals_df, block_col, col("_weight"), by, level_bits[1:]
    )
    block_prefix_sum = _preceding_weight(
        weight, Window.partitionBy(*by, block_col).orderBy(order_col)
    )
    return (
        blocked_df.withColumn("_within", block_prefix_sum)
        .join(
            offsets_df.select(*by, block_col, PRECEDING, TOTAL),
            [*by, block_col],
            "left",
        )
        .select(*df.columns, (col(PRECEDING) + col("_within")).alias(PRECEDING), TOTAL)
    )


def _preceding_weight(weight: Column, window: WindowSpec) -> Column:
    return (
        F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )


def number_rows(
    df: DataFrame,
    order_col: str,
    output_col: str,
    start: int = 1,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Assign consecutive row numbers within each group, ordered by a unique integer column.

    If ``total`` is given, also add the group's row count under that name.
    """
    counted_df = running_total(df, order_col, lit(1), by)
    total_cols = [col(TOTAL).alias(total)] if total else []
    return counted_df.select(
        *df.columns, (col(PRECEDING) + start).alias(output_col), *total_cols
    )


def rank_rows(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Assign row numbers like ``number_rows``, but for any total ordering.

    A distributed sort maps the ordering to monotonically increasing IDs. The IDs depend on the sort's
    partitioning, so they are materialized before the rows are numbered.
    """
    sorted_df = materialize(
        df.orderBy(*by, *order_cols).withColumn("_place", monotonically_increasing_id())
    )
    return number_rows(sorted_df, "_place", output_col, start, by, total).drop("_place")
