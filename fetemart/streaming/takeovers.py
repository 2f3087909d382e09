"""Change data capture for streams, tracking the current row for each key in Spark's state store."""

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    lit,
    shiftright,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fetemart.operators.frames import drop_null_rows

# Keys that differ only in this many low-order bits share one state entry and one Python call.
BLOCK_BITS = 8

_STATE_SCHEMA = "keys array<bigint>, row_nos array<bigint>, contents array<string>"

_CORRECTNESS_CHECK_SETTING = (
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
)


def capture_row_changes(
    df: DataFrame, key_col: str, latest_wins: bool, output_mode: str = "update"
) -> DataFrame:
    """Emit the key, new row (``now``) and previous row (``was``) for each integer key whose row changes in a batch.

    The highest ``row_no`` is kept if ``latest_wins``, otherwise the lowest, regardless of arrival
    order. ``was`` is null for a new key. A batch reads and writes only the state of its own keys, and
    hot keys are deduplicated to one row per input chunk before the shuffle.
    """
    payload_schema = df.drop(key_col).schema

    def deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            yield chunk.sort_values(
                "row_no", ascending=not latest_wins
            ).drop_duplicates(key_col)

    def update_state(
        _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_rows = {
            key: (row_no, payload)
            for key, row_no, payload in zip(*(state.getOption or ()))
        }
        updates = {}
        for chunk in chunks:
            for key, row_no, payload in zip(
                *(chunk[name].tolist() for name in (key_col, "row_no", "content"))
            ):
                current = updates.get(key) or stored_rows.get(key)
                if not current or (
                    row_no > current[0] if latest_wins else row_no < current[0]
                ):
                    updates[key] = row_no, payload
        if updates:
            entries = ((key, *row) for key, row in (stored_rows | updates).items())
            state.update(tuple(map(list, zip(*entries))))
            changes = [
                (key, row[1], stored_rows.get(key, (None, None))[1])
                for key, row in updates.items()
            ]
            yield pd.DataFrame(changes, columns=[key_col, "now", "was"])

    # Pass rows to Python as JSON so that pandas cannot lose precision on IDs or decimals.
    json_df = df.where(isnotnull(key_col)).select(
        key_col,
        shiftright(key_col, BLOCK_BITS).alias("block"),
        "row_no",
        to_json(struct(*payload_schema.names)).alias("content"),
    )
    blocks = json_df.mapInPandas(deduplicate_chunks, json_df.schema).groupBy("block")
    output_schema = f"{key_col} bigint, now string, was string"
    changes_df = blocks.applyInPandasWithState(
        update_state,
        output_schema,
        _STATE_SCHEMA,
        output_mode,
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.select(
        key_col,
        *(from_json(name, payload_schema).alias(name) for name in ("now", "was")),
    )


def compute_aggregate_deltas(
    changes_df: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    measure_cols: Iterable[str],
) -> DataFrame:
    """Convert ``capture_row_changes`` output to signed deltas that add each new row and retract the row it replaces.

    ``count_col`` names the column holding the sign, 1 or -1. Rows with a null group are excluded.
    """
    signed_structs = (
        col(name).withField(count_col, lit(sign))
        for name, sign in (("now", 1), ("was", -1))
    )
    signed_df = drop_null_rows(
        changes_df.select(inline(array(*signed_structs))), count_col, *group_cols
    )
    return signed_df.select(
        *group_cols,
        count_col,
        *((col(name) * col(count_col)).alias(name) for name in measure_cols),
    )


def aggregate_latest_rows(
    df: DataFrame,
    key_col: str,
    group_cols: Sequence[str],
    count_col: str,
    measure_cols: Sequence[str],
) -> DataFrame:
    """Aggregate each key's latest row by group and stream the changed totals. An emptied group has totals of 0.

    The totals are also kept in the state store, so a batch touches only its own groups, however many exist.
    """
    # Spark's correctness check flags chained stateful operators, as a watermark could drop rows between them. No watermark is used here.
    df.sparkSession.conf.set(
        _CORRECTNESS_CHECK_SETTING,
        df.sparkSession.conf.get(_CORRECTNESS_CHECK_SETTING, "false"),
    )
    deltas_df = compute_aggregate_deltas(
        capture_row_changes(df, key_col, latest_wins=True, output_mode="append"),
        group_cols,
        count_col,
        measure_cols,
    )
    return deltas_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in (count_col, *measure_cols))
    )
