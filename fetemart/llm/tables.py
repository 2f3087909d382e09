"""Helpers for text columns, intermediate tables and joins in corpus jobs."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    make_valid_utf8,
    pmod,
    shiftleft,
    xxhash64,
)

from fetemart.llm.arrays import SLICE_BYTES, text_slices
from fetemart.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Intermediate rows can be megabytes each. Small row groups, checked after every row, bound reader and writer memory.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_utf8().alias("text")
    )


def _release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise withhold it from the JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless already configured, since each batch has several off-heap copies."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "2m")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused worker memory."""
    _use_small_batches(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        for result in func(batches):
            yield result
            if result.nbytes > SLICE_BYTES / 4:
                _release_memory()
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply a vectorized function to ``text`` in slices of bounded size. It must return one result per text."""
    _use_small_batches(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )
        _release_memory()
        return results

    return arrow_udf(apply, result_type)(sanitize_utf8())


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the cluster's shared scratch directory and read it back.

    This truncates the lineage, so Spark is told to delete upstream shuffle files immediately
    instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def sample_by_hash(
    df: DataFrame, hash_cols: Sequence[str], sample_size: int, min_input_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hashes. ``min_input_rows`` is a lower bound on the row count.

    Hashes too high to be selected are filtered first. Otherwise every task would send ``sample_size`` rows to one partition.
    """
    hash_fraction = pmod(xxhash64(*hash_cols), 2**53) / 2**53
    return (
        df.filter(hash_fraction * min_input_rows < 2 * sample_size + 50)
        .orderBy(hash_fraction, *hash_cols)
        .limit(sample_size)
    )


def join_narrow(
    wide_df: DataFrame,
    narrow_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join wide text rows to narrow rows with a shuffle hash join, so the texts are streamed and never sorted."""
    return wide_df.join(narrow_df.hint("shuffle_hash"), on, how)


def join_skewed_totals(
    df: DataFrame, totals_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to its per-key aggregate on a possibly skewed integer key.

    AQE splits a skewed partition across tasks only if both sides come directly from a shuffle.
    The no-op bit shift on the join key stops Spark from reusing the aggregate's partitioning.
    """
    return df.join(totals_df.withColumn(key, shiftleft(key, 0)), key, how)
