"""Skew-tolerant joins to lookup tables that have one row per join key."""

import json
import math
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    from_json,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fetemart.operators.frames import drop_null_rows

# A single column or a composite key.
JoinKey = str | list[str]

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# A key is hot if its rows would fill more than this fraction of an average partition.
HOT_SHARE = 0.25

# Salts hash to random partitions, so an even distribution needs many salts per partition.
SALTS_PER_PARTITION = 256

_SALT = "_salt"

# ``xxhash64`` returns its seed for null input.
_NULL_HASH = 42


class HotKeys:
    """Lazily detects the hot values of several join keys in a single pass over a sample."""

    def __init__(self, rows: DataFrame, key_hashes: Mapping[str, Column]):
        self._rows = rows
        self._key_hashes = key_hashes

    @cached_property
    def salts(self) -> dict[str, dict[int, int]]:
        """For each join key, map the hash of every hot value, including null, to its number of salts.

        The number of hot values per key is at most the partition count divided by ``HOT_SHARE``.
        """
        salt_counts = {name: {} for name in self._key_hashes}
        hashes = posexplode(array(*self._key_hashes.values())).alias("key", "hash")
        sample_df = self._rows.sample(SAMPLE_FRACTION, seed=0).select(hashes)
        counts_df = sample_df.groupingSets([["key", "hash"], []], "key", "hash").agg(
            F.count("*").alias("sampled")
        )
        frequent_df = counts_df.filter(col("sampled") >= MIN_SAMPLED_ROWS).orderBy(
            desc("sampled"), "key"
        )
        num_partitions = shuffle_partitions(self._rows)
        total_row, *candidates = frequent_df.take(
            math.ceil(len(salt_counts) * num_partitions / HOT_SHARE) + 1
        ) or [None]
        for candidate in candidates:
            partition_load = (
                candidate.sampled
                * len(salt_counts)
                / total_row.sampled
                * num_partitions
            )
            if partition_load > HOT_SHARE:
                salt_counts[list(salt_counts)[candidate.key]][candidate.hash] = (
                    math.ceil(partition_load * SALTS_PER_PARTITION)
                )
        return salt_counts


HotKeySource = DataFrame | HotKeys | None


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    spread_by: Column | str = "row_no",
    keyed_like: HotKeySource = None,
) -> DataFrame:
    """Left join ``rows`` to ``table``, which must be unique on ``key``.

    To keep only matched rows, filter on an added column; Catalyst then plans an inner join. Filter
    ``rows`` before the join, since predicates are not pushed below the salt column.

    A table within Spark's broadcast threshold is broadcast. Otherwise, rows with hot keys are salted by
    ``spread_by`` and the matching table row is replicated for each salt. Hot keys come from ``keyed_like``:
    either a DataFrame to sample that is cheaper than ``rows`` and has a similar key distribution, or a
    ``HotKeys`` shared by several lookups. Sampling affects only partitioning, never the result.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), key, "left")
    return _salted_join(rows, table, key, spread_by, keyed_like)


def shuffled_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    spread_by: str = "row_no",
    keyed_like: HotKeySource = None,
) -> DataFrame:
    """Like ``lookup``, but for a table about as large as ``rows``, which is never worth broadcasting."""
    if is_broadcastable(table) and is_broadcastable(rows):
        return rows.join(table.hint("shuffle_hash"), key, "left")
    return _salted_join(rows, table.hint("merge"), key, spread_by, keyed_like)


def shuffled_matches(
    rows: DataFrame, table: DataFrame, key: str, keyed_like: HotKeySource = None
) -> DataFrame:
    """Like ``shuffled_lookup``, but with an inner join.

    Null keys are dropped before the shuffle, so they need no salting. Unless a non-null key is hot, both
    sides are partitioned by the join key alone, so upstream and downstream steps can share that partitioning.
    """
    return _salted_join(
        drop_null_rows(rows, key),
        table.hint("merge"),
        key,
        "row_no",
        keyed_like,
        "inner",
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's inputs is within the broadcast threshold.

    Spark's own estimate multiplies the sizes of joined inputs, which is far too conservative for
    lookups because they never increase the row count.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            int(str(plan_leaves.apply(i).stats().sizeInBytes()))
            for i in range(plan_leaves.size())
        )
        <= threshold
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: JoinKey,
    spread_by: Column | str,
    keyed_like: HotKeySource,
    how: str = "left",
) -> DataFrame:
    key_cols = [key] if isinstance(key, str) else key
    # Cast so that equal keys have the same hash on both sides, even if one side uses a narrower type.
    key_hash = xxhash64(
        *(col(name).try_cast(table.schema[name].dataType) for name in key_cols)
    )
    key_name = ", ".join(key_cols)
    if not isinstance(keyed_like, HotKeys):
        keyed_like = HotKeys(
            (rows if keyed_like is None else keyed_like).select(*key_cols),
            {key_name: key_hash},
        )
    salt_counts = {
        hash_value: count
        for hash_value, count in keyed_like.salts[key_name].items()
        if how == "left" or hash_value != _NULL_HASH
    }
    if not salt_counts:
        return rows.join(table, key_cols, how)

    map_arrays = (
        from_json(lit(json.dumps(list(values))), "array<bigint>")
        for values in (salt_counts, salt_counts.values())
    )
    salt_count_map = map_from_arrays(*map_arrays).cast("map<bigint, int>")
    num_salts = when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
    # Hashing the partition ID also distributes exact duplicates. Unlike a random salt, it is stable across task retries.
    salted_df = rows.withColumn(
        _SALT, pmod(xxhash64(spread_by, spark_partition_id()), num_salts).cast("int")
    )
    replicated_df = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*key_cols, _SALT], how).drop(_SALT)
