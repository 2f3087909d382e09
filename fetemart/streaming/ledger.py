"""Idempotent streaming sinks: replaying a micro-batch leaves the stored results unchanged."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from fetemart.operators.frames import drop_null_rows
from fetemart.sources.store import Table
from fetemart.streaming.takeovers import compute_aggregate_deltas

BATCH = "batch_id"
WRITES_BEFORE_COMPACTION = 32


def batch_label(batch_id: int) -> str:
    """Return the label that identifies a batch's writes."""
    return f"batch{batch_id}"


def _is_replayed_batch(table: Table, batch_df: DataFrame, batch_id: int) -> bool:
    """Return whether the batch is already in the table. If so, consume its rows anyway, or the state would not advance."""
    if is_replay := table.is_at(batch_label(batch_id)):
        batch_df.write.format("noop").mode("append").save()
    return is_replay


def append_idempotent(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    compact: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append a batch's rows to a table, skipping the write if the batch is a replay.

    The table is rewritten with ``compact`` only when the number of batches has doubled, so the
    amortised cost per batch is rewriting about twice its own rows.
    """
    label = batch_label(batch_id)
    if _is_replayed_batch(table, batch_df, batch_id):
        return
    if table.write_count() >= max(WRITES_BEFORE_COMPACTION, table.version() / 2):
        table.replace(compact(table.read().unionByName(batch_df)), label)
    else:
        table.append(batch_df, label)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one current row per key, to which each batch appends only its changed rows.

    An append is proportional to the batch size and does not read the table. Compaction removes
    superseded rows at increasing intervals. The immutable ``frozen`` columns are only required in a
    key's first row. A row that fails the SQL condition ``listed_if`` acts as a tombstone for its key.
    """

    table: Table
    key: Sequence[str]
    frozen: Sequence[str] = ()
    listed_if: str = "true"

    def current(self) -> DataFrame:
        """Return the current row for each key."""
        return self._latest(self.table.read()).drop(BATCH)

    def record(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's new and changed rows, skipping the write if the batch is a replay."""
        versioned_df = changes_df.withColumn(BATCH, lit(batch_id).cast("bigint"))
        append_idempotent(self.table, versioned_df, batch_id, self._latest)

    def _latest(self, df: DataFrame) -> DataFrame:
        frozen_exprs = [F.max(name).alias(name) for name in self.frozen]
        latest_exprs = [
            max_by(name, BATCH).alias(name)
            for name in df.drop(*self.key, *self.frozen).columns
        ]
        return (
            drop_null_rows(df, *self.key)
            .groupBy(*self.key)
            .agg(*frozen_exprs, *latest_exprs)
            .filter(self.listed_if)
        )


@dataclass(frozen=True)
class RunningTotals:
    """Incrementally maintained sums by group over the current row for each key.

    When a row is replaced, its contribution is retracted and the new row's is added. Rows with a null
    group are excluded. ``counter`` names the key count column; ``measures`` gives the type of each sum.
    Every batch rewrites the table, so use this only when the number of groups does not grow with the data.
    """

    totals: Table
    groups: Sequence[str]
    counter: str
    measures: dict[str, str]

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes from ``capture_row_changes`` to the totals, unless the batch is a replay."""
        if _is_replayed_batch(self.totals, changes_df, batch_id):
            return
        contributions_df = compute_aggregate_deltas(
            changes_df, self.groups, self.counter, self.measures
        )
        if self.totals.exists():
            contributions_df = contributions_df.unionByName(self.totals.read())
        column_types = {self.counter: "bigint", **self.measures}
        sum_exprs = (
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
        totals_df = (
            contributions_df.groupBy(*self.groups)
            .agg(*sum_exprs)
            .filter(col(self.counter) > 0)
        )
        self.totals.replace(totals_df, batch_label(batch_id))
