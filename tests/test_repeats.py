"""Tests for deduplicating by key without shuffling rows whose keys are already unique."""

import pytest
from pyspark.sql.functions import col, when

from fetemart.operators import dedup
from fetemart.operators.repeats import BUCKETS, split_duplicate_candidates
from fetemart.plans.warehouse import dimensions
from fetemart.plans.warehouse.loader import load_dimension
from fetemart.sources.sheets import Sheets
from fetemart.sources.store import Store
from tests.support import collect_shuffle_stats, write_exports


@pytest.mark.parametrize(("buckets", "fewest_singles"), [(BUCKETS, 1990), (1, 1)])
def test_duplicates_are_never_classified_as_unique_despite_bitmap_collisions(
    spark, buckets, fewest_singles
):
    df = spark.range(4010).withColumn(
        "key", when(col("id") < 4000, col("id") % 3000 - 1000)
    )
    unique_rows, candidate_rows = (
        split_df.collect()
        for split_df in split_duplicate_candidates(df, "key", buckets)
    )
    assert sorted(row.id for row in unique_rows + candidate_rows) == list(range(4000))
    assert (
        all(row.key >= 0 for row in unique_rows) and len(unique_rows) >= fewest_singles
    )


def test_dimension_load_aggregates_only_rows_with_duplicate_keys(
    large_table_spark, tmp_path, monkeypatch
):
    rows = [("7", "old"), ("5", "only"), (None, "no id"), (" 7", None), ("6", "late")]
    input_dir = write_exports(
        tmp_path,
        stg_evaluation=[{"id_evaluation": key, "comment": text} for key, text in rows],
    )
    dedup_inputs, original_pick = [], dedup._pick
    monkeypatch.setattr(
        dedup,
        "_pick",
        lambda df, *args: dedup_inputs.append(df) or original_pick(df, *args),
    )
    dim_df = load_dimension(
        dimensions.EVALUATION,
        Sheets.exported(large_table_spark, input_dir),
        Store(large_table_spark),
    )
    assert sorted(dim_df.collect()) == [(1, 7, None), (2, 5, "only"), (3, 6, "late")]
    assert [row.id_evaluation for df in dedup_inputs for row in df.collect()] == [7, 7]


def test_adjacent_ids_are_counted_in_one_shuffle_record(spark):
    _, candidates_df = split_duplicate_candidates(
        spark.range(1600, numPartitions=2).selectExpr("greatest(id, 1) AS key"), "key"
    )
    assert max(count for _, count in collect_shuffle_stats(candidates_df)) == 100
    assert candidates_df.collect() == [(1,), (1,)]


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize("session", ["spark", "large_table_spark"])
def test_duplicate_keys_are_detected_regardless_of_frequency(
    request, session, key_type
):
    duplicate_counts = {
        -(2**63): 2,
        -1: 3,
        16: 7,
        32: 8,
        48: 9,
        79: 8,
        80: 65,
        111: 2**19 + 1,
        2**63 - 1: 2,
    }
    unique_counts = {-(2**63) + 1: 1, -2: 1, 17: 1, 2**63 - 2: 1}
    counts_df = request.getfixturevalue(session).createDataFrame(
        list((duplicate_counts | unique_counts).items()), "key bigint, times int"
    )
    df = counts_df.selectExpr(
        f"cast(key AS {key_type}) AS key", "explode(sequence(1, times))"
    )
    unique_df, candidates_df = split_duplicate_candidates(df, "key")
    assert sorted(int(row.key) for row in unique_df.collect()) == sorted(unique_counts)
    assert {
        int(key): count for key, count in candidates_df.groupBy("key").count().collect()
    } == duplicate_counts
