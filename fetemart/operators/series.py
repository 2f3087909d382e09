"""Gap filling and window features for daily and monthly time series.

A series has one row per calendar day or month, so a window over one series holds at most 1,826
rows regardless of how many reservations were aggregated into it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    months_between,
    row_number,
    sequence,
    when,
)

from fetemart.functions.arithmetic import EPSILON, ratio
from fetemart.operators.lookup import shuffle_partitions

# Rolling-origin cross-validation: minimum training history, spacing between cutoffs, and forecast horizon.
INITIAL_DAYS = 365
CUTOFF_SPACING_DAYS = 90
HORIZON_DAYS = 30


@dataclass(frozen=True)
class Grain:
    """A time granularity, with functions to count periods between dates and to add periods to a date."""

    name: str
    between: Callable[[Column, Column], Column]
    ahead: Callable[[Column, Column], Column]


DAILY = Grain("days", datediff, date_add)
MONTHLY = Grain(
    "months", lambda end, start: months_between(end, start).cast("int"), add_months
)


@dataclass(frozen=True)
class Series:
    """The key columns, period column and grain of a time series DataFrame."""

    by: Sequence[str] = ()
    period: str = "ds"
    grain: Grain = DAILY

    @property
    def in_order(self) -> WindowSpec:
        """Window partitioned by series and ordered by ascending period."""
        return Window.partitionBy(*self.by).orderBy(self.period)

    @property
    def whole(self) -> WindowSpec:
        """Unbounded window over the series. It keeps the ordering so it shares a sort with the other windows."""
        return self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by series key with an explicit partition count.

        Adaptive query execution sizes partitions by their input and would otherwise coalesce them before
        steps that explode the rows or fit a model to each series.
        """
        return df.repartition(shuffle_partitions(df), *self.by)

    def fill_gaps(
        self, df: DataFrame, span: tuple[date, date] | None = None
    ) -> DataFrame:
        """Add a zero-filled row for each missing period, within each series' own range or across ``span``."""
        period = col(self.period)
        offset = col("_step")
        first_offset = last_offset = lit(0)
        if span:
            span_start_offset, last_offset = (
                self.grain.between(lit(day), period) for day in span
            )
            first_offset = when(
                self.lag(self.period, 1).isNull(), span_start_offset
            ).otherwise(0)
        gap_length = self.grain.between(lead(period).over(self.in_order), period) - 1
        measure_cols = [
            name for name in df.columns if name not in (*self.by, self.period)
        ]
        return (
            df.withColumns(
                {"_from": first_offset, "_to": coalesce(gap_length, last_offset)}
            )
            .withColumn("_step", explode(sequence("_from", "_to")))
            .select(
                *self.by,
                self.grain.ahead(period, offset).alias(self.period),
                *(
                    when(offset == 0, col(name)).otherwise(0).alias(name)
                    for name in measure_cols
                ),
            )
        )

    def gaps(self, df: DataFrame) -> DataFrame:
        """Return the start, end and number of missing periods for each gap in a series."""
        period = col(self.period)
        next_period = lead(self.period).over(self.in_order)
        gaps_df = df.select(
            *self.by,
            self.grain.ahead(period, lit(1)).alias("gap_start"),
            self.grain.ahead(next_period, lit(-1)).alias("gap_end"),
            (self.grain.between(next_period, period) - 1).alias(
                f"missing_{self.grain.name}"
            ),
        )
        return gaps_df.filter(col("gap_start") <= col("gap_end"))

    def position(self) -> Column:
        """Return the 1-based row number within the series."""
        return row_number().over(self.in_order)

    def length(self) -> Column:
        """Return the number of rows in the series."""
        return count("*").over(self.whole)

    def rows_after(self) -> Column:
        """Return the number of rows in the series after the current row."""
        return self.length() - self.position()

    def lag(self, column: str, offset: int) -> Column:
        """Return the value ``offset`` rows earlier, or null before the start of the series."""
        return F.lag(column, offset).over(self.in_order)

    def rolling_mean(self, column: str, window_size: int, skip: int = 0) -> Column:
        """Average ``window_size`` rows ending ``skip`` rows back, using a partial window at the start of the series."""
        window = self.in_order.rowsBetween(1 - window_size - skip, -skip)
        return ratio(
            F.sum(column).over(window), least(self.position() - skip, lit(window_size))
        )

    def min_max_scaled(self, column: str) -> Column:
        """Min-max scale the column to [0, 1) within each series."""
        min_value = F.min(column).over(self.whole)
        max_value = F.max(column).over(self.whole)
        return (col(column) - min_value).cast("double") / (
            (max_value - min_value).cast("double") + EPSILON
        )

    def extend(
        self,
        history_df: DataFrame,
        fill_cols: Sequence[str],
        periods: int = HORIZON_DAYS,
    ) -> DataFrame:
        """Append future periods, flagged with ``is_future``.

        In future rows, ``fill_cols`` are filled with their mean over the last ``periods`` rows; other measures are null.
        """
        trailing_window = self.in_order.rowsBetween(1 - periods, 0)
        offset = col("_step")
        is_future = offset > 0

        def extend_column(name: str) -> Column:
            if name in self.by:
                return col(name)
            if name == self.period:
                return self.grain.ahead(col(name), offset)
            return when(~is_future, col(name)).otherwise(
                col(f"_recent_{name}") if name in fill_cols else None
            )

        recent_means = {
            f"_recent_{name}": avg(col(name).cast("double")).over(trailing_window)
            for name in fill_cols
        }
        return (
            history_df.withColumns(
                {
                    **recent_means,
                    "_to": when(self.rows_after() == 0, periods).otherwise(0),
                }
            )
            .withColumn("_step", explode(sequence(lit(0), "_to")))
            .select(
                *(extend_column(name).alias(name) for name in history_df.columns),
                is_future.alias("is_future"),
            )
        )

    def folds(self, history_df: DataFrame) -> DataFrame:
        """Expand a gap-free daily series into rolling-origin folds, identified by ``cutoff``.

        Each fold contains all days up to its cutoff and the ``HORIZON_DAYS`` after it. The last fold ends
        on the last day of the series, and the first has at least ``INITIAL_DAYS`` before its cutoff.
        """
        first_day = F.min(self.period).over(self.whole)
        last_day = F.max(self.period).over(self.whole)
        last_cutoff = date_sub(last_day, HORIZON_DAYS)
        cutoff_range_days = datediff(last_cutoff, first_day) - INITIAL_DAYS
        return (
            history_df.withColumns(
                {"_last_cutoff": last_cutoff, "_room": cutoff_range_days}
            )
            .filter(col("_room") >= 0)
            .withColumn(
                "_back", explode(sequence(lit(0), "_room", lit(CUTOFF_SPACING_DAYS)))
            )
            .select(
                *history_df.columns, date_sub("_last_cutoff", "_back").alias("cutoff")
            )
            .filter(datediff(self.period, "cutoff") <= HORIZON_DAYS)
        )
