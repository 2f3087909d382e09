"""Shard data into contiguous ranges of a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every dimension, so each shard has a small bounding
box and a filter on any of the columns can skip most files. Implemented entirely in Spark SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from fetemart.llm.tables import stored
from fetemart.operators.frames import with_pushdown_barrier

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33


def _with_cumulative_weight(
    df: DataFrame, order_by: Sequence[Column | str], weighted: bool
) -> DataFrame:
    """Add each row's sort ``position`` and ``middle``, twice the cumulative weight at the row's midpoint.

    Also adds the ``total`` weight. Uses the ``weight`` column if ``weighted``, otherwise 1 per row. The
    sorted rows are materialized first because a sort's partition boundaries are nondeterministic.
    """
    sorted_df = stored(
        df.orderBy(*order_by).withColumn("place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("part", shiftright("place", _ROW_OFFSET_BITS))
    weight = col("weight") if weighted else lit(1)
    # One row per sort partition, regardless of data size.
    partition_stats = sorted_df.groupBy("part").agg(
        count("*").alias("part_rows"), F.sum(weight).alias("part_weight")
    )
    partition_offsets = partition_stats.selectExpr(
        "part",
        "sum(part_rows) OVER (ORDER BY part) - part_rows AS rows_before",
        "sum(part_weight) OVER (ORDER BY part) - part_weight AS weight_before",
        "sum(part_weight) OVER () AS total",
    )
    row_offset = col("place") % (1 << _ROW_OFFSET_BITS)
    running_weight = (
        F.sum(weight).over(Window.partitionBy("part").orderBy("place"))
        if weighted
        else row_offset + 1
    )
    return sorted_df.join(broadcast(partition_offsets), "part").select(
        *df.columns,
        (col("rows_before") + row_offset).alias("position"),
        (2 * (col("weight_before") + running_weight) - weight).alias("middle"),
        "total",
    )


def _weighted_bucket(num_buckets: int) -> Column:
    """Return the equal-weight bucket containing a row's midpoint. Requires ``_with_cumulative_weight``."""
    return expr(
        f"CAST(CAST(middle AS decimal(20)) * {num_buckets} DIV (2 * total) AS int)"
    )


def quantise(df: DataFrame, column: str, bits: int) -> Column:
    """Map the column's values to ``2 ** bits`` ordered bins, with equal row counts as far as ties allow.

    Bins use exact global ranks, so data type and skew do not matter. Nulls map to bin 0.
    """
    counts = (
        df.groupBy(col(column).alias("value"))
        .agg(count("*").alias("weight"))
        .filter("value IS NOT NULL")
    )
    ranked = _with_cumulative_weight(counts, ["value"], weighted=True)
    boundaries = (
        ranked.groupBy(_weighted_bucket(1 << bits).alias("cell"))
        .agg(F.min("value").alias("value"))
        .collect()
    )
    if not boundaries:
        return lit(0)
    bins, lower_bounds = (lit(list(values)) for values in zip(*sorted(boundaries)))
    steps = lit([1 << bit for bit in reversed(range(bits))])
    bin_index = aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            col(column) >= get(lower_bounds, acc + step), acc + step
        ).otherwise(acc),
    )
    return when(col(column).isNotNull(), get(bins, bin_index)).otherwise(0)


def with_hilbert_index(
    df: DataFrame, coordinates: Sequence[Column], bits: int
) -> DataFrame:
    """Return each row as a ``row`` struct with the Hilbert ``curve_index`` of its ``bits``-bit coordinates.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004), with one projection per step.
    """
    if not 0 < len(coordinates) * bits <= 63:
        raise ValueError(
            "The curve needs at least one dimension, and at most 63 bits in all."
        )
    axes = [f"x{i}" for i in range(len(coordinates))]
    # Without the barrier, Catalyst inlines constant coordinates, tripling the expression size at every step.
    points = with_pushdown_barrier(
        df.select(struct("*"), *(coord.cast("long") for coord in coordinates)).toDF(
            "row", *axes
        )
    )

    def update_axes(points: DataFrame, updates: dict[str, str]) -> DataFrame:
        return points.selectExpr(
            "row", *(f"{updates.get(axis, axis)} AS {axis}" for axis in axes)
        )

    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = f"getbit({axis}, {level}) = 1"
            diff_bits = f"(x0 ^ {axis}) & {low_mask}"
            swapped = f"{axis} ^ IF({is_set}, 0, {diff_bits})"
            points = update_axes(
                points,
                {axis: swapped, "x0": f"x0 ^ IF({is_set}, {low_mask}, {diff_bits})"},
            )
    points = update_axes(
        points, {axis: " ^ ".join(axes[: i + 1]) for i, axis in enumerate(axes)}
    )
    bit_exprs = (
        f"shiftleft((shiftright({axis}, {level}) ^ bit_count(shiftright({axes[-1]}, {level + 1}))) & 1, {shift})"
        for shift, (level, axis) in enumerate(
            (level, axis) for level in range(bits) for axis in reversed(axes)
        )
    )
    return points.selectExpr("row", f"{' | '.join(bit_exprs)} AS curve_index")


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    ties: Sequence[str] = ("doc_id",),
    size: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` (0 to ``num_shards - 1``) and ``slot`` (consecutive from 0 per shard).

    Shard row counts differ by at most one. If ``size`` names an integer column, shards are balanced by its
    sum instead, each within the largest row's size of the mean. Null sizes and sizes below 1 count as 1.

    Rows with the same curve index are ordered by ``ties`` and may be split, so a hot value can span
    several shards. Nulls sort first and duplicate rows get separate slots. With fewer rows than
    shards, some shards are empty. Empty input returns an empty DataFrame.
    """
    passthrough_cols = [
        name
        for name in df.columns
        if name.lower() not in ("curve_index", "shard", "slot")
    ]
    indexed_df = with_hilbert_index(
        df, [quantise(df, column, bits) for column in dimensions], bits
    )
    if size:
        indexed_df = indexed_df.withColumn(
            "weight", greatest(col("row")[size].cast("long"), lit(1))
        )
    order_by = ["curve_index", *(col("row")[name] for name in ties)]
    sharded_df = _with_cumulative_weight(
        indexed_df, order_by, weighted=bool(size)
    ).withColumn("shard", _weighted_bucket(num_shards))
    shard_offsets = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (col("position") - col("first")).alias("slot")
    columns = (col("row")[name].alias(name) for name in passthrough_cols)
    return sharded_df.join(broadcast(shard_offsets), "shard").select(
        *columns, "curve_index", "shard", slot
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard pruning statistics: the ``rows`` count and a ``min``/``max`` struct for each dimension."""
    bounds = (
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(count("*").alias("rows"), *bounds)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to ``<path>/shard=<number>`` as Parquet in slot order, without another shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
