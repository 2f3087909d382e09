"""Separate rows with unique keys from candidate duplicates, shuffling only the keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    try_sum,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from fetemart.operators.frames import drop_null_rows

# Dimensions of the duplicate-key bitmap, with one row of 64-bit words per bucket: at most 4 MB of bits for any input.
BUCKETS = 1 << 15
WORDS_PER_BUCKET = 16

# IDs that differ only in their low NEIGHBOUR_BITS share one BIGINT of packed counters, each DIGIT_BITS wide.
NEIGHBOUR_BITS = 4
DIGIT_BITS = 3


def _candidate_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all duplicate keys, plus every ID in a packed group where a counter overflowed."""
    if df.schema[key].dataType != LongType():
        return (
            df.groupBy(key)
            .agg(count("*").alias("_rows"))
            .filter(col("_rows") > 1)
            .select(key)
        )
    num_slots = 1 << NEIGHBOUR_BITS
    increment = expr(f"shiftleft(1L, int(`{key}` & {num_slots - 1}) * {DIGIT_BITS})")
    grouped = df.groupBy(col(key).bitwiseAND(-num_slots).alias("_lowest"))
    packed_df = grouped.agg(
        try_sum(increment).alias("_digits"), count("*").alias("_rows")
    )
    counts = [
        f"(shiftright(_digits, {slot * DIGIT_BITS}) & {(1 << DIGIT_BITS) - 1})"
        for slot in range(num_slots)
    ]
    # Detect overflow: any carry makes the counters sum to less than the row count.
    checked_df = packed_df.withColumn(
        "_exact", expr(" + ".join(counts)).eqNullSafe(col("_rows"))
    )
    slots_df = checked_df.selectExpr(
        "_lowest",
        "_exact",
        f"posexplode(array({', '.join(counts)})) AS (_place, _count)",
    )
    return slots_df.filter("NOT _exact OR _count > 1").select(
        (col("_lowest") + col("_place")).alias(key)
    )


def split_duplicate_candidates(
    df: DataFrame, key: str, num_buckets: int = BUCKETS
) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows with a guaranteed unique key and candidate duplicates, dropping null keys.

    All rows with the same key go to the same output. A unique key whose hash collides with a duplicate key
    becomes a candidate, so a saturated bitmap gives more false positives but never a false negative.
    """
    bucket_bits = WORDS_PER_BUCKET * 64
    hash_cols = {
        "_bucket": pmod(F.hash(key), num_buckets),
        "_mark": pmod(xxhash64(key), bucket_bits).cast("int"),
    }
    word_index = shiftright("_mark", 6)
    bit_mask = expr("shiftleft(1L, _mark % 64)")
    non_null_df = drop_null_rows(df, key)
    candidates_df = _candidate_duplicate_keys(non_null_df, key)
    words = array(
        *(
            bit_or(when(word_index == i, bit_mask).otherwise(0))
            for i in range(WORDS_PER_BUCKET)
        )
    )
    # Repartition first: bit positions are much smaller than the buckets a partial aggregate would shuffle.
    bitmap_df = (
        candidates_df.withColumns(hash_cols)
        .repartition("_bucket")
        .groupBy("_bucket")
        .agg(words.alias("_words"))
    )
    joined_df = non_null_df.withColumns(hash_cols).join(
        broadcast(bitmap_df), "_bucket", "left"
    )
    is_unique = coalesce(get("_words", word_index), lit(0)).bitwiseAND(bit_mask) == 0
    return joined_df.filter(is_unique).select(*df.columns), joined_df.filter(
        ~is_unique
    ).select(*df.columns)
