"""Pack document pieces into training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from the length histogram, which has
at most ``capacity`` entries regardless of corpus size. The plan is global, so no partition ends up
with its own underfilled bins. Spark then assigns the pieces of each length to that length's slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from fetemart.llm.tables import join_narrow, stored
from fetemart.operators.frames import constant_rows, inline_constants

# Salting for ranking pieces of equal length: minimum group count and approximate maximum rows per group.
MIN_GROUPS = 256
GROUP_ROWS = 8192

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_bin long, first_bin long, first_offset long"


def find_min_slack_bin(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the packing pattern with the least slack among those that include the longest piece.

    ``available`` maps lengths, longest first, to counts. ``sums`` is a subset-sum bitset: bit ``n`` is set
    if some subset of the pieces seen so far sums to ``n``. Starting from the longest piece (Fleszar and
    Hindi, 2002) and stopping at the first exact fit saves the short pieces for the bins that need them.
    """
    longest = next(iter(available))
    free_space = capacity - longest
    mask, sums, steps = (2 << free_space) - 1, 1, []
    for length, count in available.items():
        if sums >> free_space:
            break
        if length > free_space:
            continue
        for _ in range(count - (length == longest)):
            next_sums = (sums | sums << length) & mask
            if next_sums == sums:
                break
            steps.append((length, sums))
            sums = next_sums

    pattern = Counter([longest])
    remaining = sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        if not prev_sums >> remaining & 1:
            pattern[length] += 1
            remaining -= length
    return pattern


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield successive minimum-slack patterns, each with the number of bins it fills before a length runs out."""
    available = dict(sorted(counts.items(), reverse=True))
    while available:
        pattern = find_min_slack_bin(available, capacity)
        num_bins = min(
            available[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            available[length] -= per_bin * num_bins
            if not available[length]:
                del available[length]
        yield pattern, num_bins


def _plan_slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the plan as ``_SLOT_SCHEMA`` rows. Each pattern at least halves a count, so ``capacity`` bounds plan size."""
    assigned, first_bin = Counter(), 0
    for pattern, num_bins in plan_bins(counts, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + per_bin * num_bins, per_bin, first_bin, offset
            assigned[length] += per_bin * num_bins
            offset += length * per_bin
        first_bin += num_bins


def _rank_within_length(pieces: DataFrame, num_groups: int) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and zero-based ``rank`` within that length."""
    salt = pmod(xxhash64("doc_id", "piece"), num_groups)
    salted = pieces.select(struct("*"), zeroifnull("length"), salt).toDF(
        "row", "length", "salt"
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_count - col("count")).alias("rank"))
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    return join_narrow(salted, group_offsets, ["length", "salt"]).withColumn(
        "rank", col("rank") + local_rank
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Existing columns with those two names are replaced; others pass through. Duplicate rows and null ids
    are packed like any other, and empty input gives empty output. A piece whose length is null or outside
    1 to ``capacity`` fits no sequence, so it is returned with a null ``sequence_id`` and ``offset``.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    counts = dict(
        pieces.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    slots = constant_rows(
        pieces.sparkSession,
        inline_constants(_SLOT_SCHEMA, _plan_slots(counts, capacity)),
    )
    ranked = _rank_within_length(
        pieces, max(MIN_GROUPS, max(counts.values(), default=0) // GROUP_ROWS)
    )
    join_condition = (ranked["length"] == slots["length"]) & expr(
        "rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(broadcast(slots), join_condition, "left").selectExpr(
        "row.*",
        "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
        "first_offset + (rank - first_rank) % per_bin * row.length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, ``length``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
