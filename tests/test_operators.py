import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from fetemart.operators.dedup import first_per_key, last_per_key
from fetemart.operators.lookup import HotKeys, lookup
from fetemart.operators.merge import apply_changes, build_change_set
from fetemart.operators.numbering import number_rows, rank_rows
from fetemart.operators.quantiles import QUARTILES, median, summarize
from fetemart.operators.series import MONTHLY, Series
from tests.support import assert_same_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("hot_key", [5, None])
def test_lookup_distributes_hot_key_evenly_across_partitions(
    large_table_spark, hot_key
):
    session = large_table_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    skewed_df = session.range(90_000).select(
        col("id").alias("row_no"), join_key.alias("key")
    )
    lookup_df = session.range(80_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )

    joined_df = lookup(skewed_df, lookup_df, "key")

    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes = (
        joined_df.select(spark_partition_id().alias("task"), "value")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.max() < 1.1 * 90_000 / 8


def test_single_sample_detects_all_hot_keys_in_multiple_columns(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    df = session.range(3_000_000).selectExpr(
        "id % 500 AS many", "IF(id % 3 = 0, 0, id) AS one", "id AS none"
    )
    salts = HotKeys(df, {name: col(name) for name in df.columns}).salts
    assert {name: set(values) for name, values in salts.items()} == {
        "many": set(range(500)),
        "one": {0},
        "none": set(),
    }
    assert salts["one"][0] == pytest.approx(1000 * 256 / 3, rel=0.05)


def test_lookup_broadcasts_only_tables_within_threshold(spark):
    df = spark.range(10).withColumn("row_no", col("id"))
    small_df, large_df = (
        spark.range(size).withColumn("value", col("id")) for size in (10, 10**9)
    )
    assert "BroadcastHashJoin" in get_physical_plan(lookup(df, small_df, "id"))
    assert "Broadcast" not in get_physical_plan(lookup(df, large_df, "id"))


def test_rows_are_numbered_across_all_block_boundaries(spark):
    boundaries = {
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in (0, 20, 42, 62)
        for offset in range(-3, 4)
    }
    values = sorted(boundaries | {-(2**63), 2**63 - 1})
    df = spark.createDataFrame(
        [(value,) for value in random.Random(0).sample(values, len(values))],
        "place bigint",
    )
    numbered = number_rows(df, "place", "number", start=10, total="total").collect()
    assert sorted(numbered) == [
        (value, row_number, len(values)) for row_number, value in enumerate(values, 10)
    ]


def test_rows_are_ranked_within_groups_by_code_point(spark):
    words = ["", " ", "Z", "a", "é", "\uffff", "🎉"]
    df = spark.createDataFrame(
        [(group, word) for group in "xy" for word in reversed(words)],
        "g string, word string",
    )
    ranked = rank_rows(df, ["word"], "rank", by=["g"]).collect()
    assert sorted(ranked) == [
        (group, word, rank) for group in "xy" for rank, word in enumerate(words, 1)
    ]


def test_ranks_are_consecutive_across_sort_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).select((col("id") * 37 % 5000).alias("score"))
    ranked = rank_rows(df, [desc("score")], "rank").collect()
    assert sorted(ranked) == [(score, 5000 - score) for score in range(5000)]


def test_summary_statistics_are_exact_for_large_values(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.randint(-(10**12) + 1, 10**12 - 1) for _ in range(200)],
        "far and narrow": [10**12 - rng.randint(1, 4) for _ in range(101)],
    }
    rows = [
        (name, Decimal(cents) / 100)
        for name, values in groups.items()
        for cents in values
    ] + [("none", None)]
    summary = summarize(
        spark.createDataFrame(rows, "g string, x decimal(12,2)"), "x", ["g"]
    ).collect()
    by_group = {row.g: row for row in summary}
    for name, cents in groups.items():
        row = by_group[name]
        assert [row[q] for q in QUARTILES] == pytest.approx(
            np.quantile(cents, list(QUARTILES.values())) / 100, abs=1e-5
        )
        assert row.std == pytest.approx(
            np.std(np.array(cents) - cents[0], ddof=1) / 100, rel=1e-12
        )
        assert row.distinct_values == len(set(cents))
    assert (
        by_group["none"].missing_count,
        by_group["none"].distinct_values,
        by_group["none"].p50,
    ) == (1, 0, None)


def test_median_applies_weights(spark):
    assert (
        median(
            spark.createDataFrame([(1, 3), (2, 1), (9, 2)], "x int, copies int"),
            "x",
            weight="copies",
        )
        == 1.5
    )


def test_change_set_syncs_target_to_source_idempotently(spark):
    target_df = spark.createDataFrame(
        [(1, None), (2, "old"), (3, "gone"), (5, "x")], "key int, value string"
    )
    source_df = spark.createDataFrame(
        [(1, None), (2, None), (4, None), (5, "x")], "key int, value string"
    )
    changes_df = build_change_set(target_df, source_df, ["key"])
    assert {row.key: row.change for row in changes_df.collect()} == {
        2: "updated",
        3: "deleted",
        4: "inserted",
    }
    assert_same_rows(
        apply_changes(
            apply_changes(target_df, changes_df, ["key"]), changes_df, ["key"]
        ),
        source_df,
    )


def test_gaps_are_filled_over_explicit_date_range(spark):
    df = spark.createDataFrame(
        [(date(2024, 2, 1), 7), (date(2024, 4, 1), 8)], "month date, y int"
    )
    filled_df = Series(period="month", grain=MONTHLY).fill_gaps(
        df, span=(date(2023, 12, 1), date(2024, 5, 1))
    )
    assert [row.y for row in sorted(filled_df.collect())] == [0, 0, 7, 0, 8, 0]


@pytest.mark.parametrize(
    ("pick", "chosen"), [(first_per_key, (7, 1, None)), (last_per_key, (7, 3, 30))]
)
def test_deduplication_shuffles_ordering_column_as_single_value(spark, pick, chosen):
    df = spark.createDataFrame(
        [(7, 2, 20), (7, 1, None), (7, 3, 30), (None, 4, 0)],
        "key int, row_no int, x int",
    )
    assert "_by(row_no" not in get_physical_plan(pick(df, "key"))
    assert pick(df, "key").collect() == [chosen]
