import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fetemart.llm.jobs import document_shards, read_table
from fetemart.llm.sharding import (
    hilbert_shards,
    quantise,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_workers,
    sample_folder,
)


def assert_contiguous_curve_ranges(rows, num_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    assert [(row.shard, row.slot) for row in rows] == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    return [counts[shard] for shard in range(num_shards)]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    num_cells = 2 ** (dimensions * bits)
    coordinates = (
        f"(id >> {bits * axis}) % {2**bits} AS x{axis}" for axis in range(dimensions)
    )
    grid_df = spark.range(num_cells).selectExpr(*coordinates)
    curve = (
        with_hilbert_index(grid_df, [col(name) for name in grid_df.columns], bits)
        .orderBy("curve_index")
        .collect()
    )
    assert [point.curve_index for point in curve] == list(range(num_cells))
    assert (
        np.abs(np.diff([point.row for point in curve], axis=0)).sum(axis=1) == 1
    ).all()


def test_quantise_produces_equal_frequency_cells_for_skewed_values(spark):
    input_df = spark.range(800).selectExpr(
        "id", "concat('https://same.example/', lpad(id * id * id, 12, '0')) AS url"
    )
    cells = input_df.select("id", quantise(input_df, "url", bits=3)).collect()
    assert sorted(cells) == [(i, i // 100) for i in range(800)]


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    input_df = spark.range(8000).selectExpr(
        "id AS doc_id",
        "format_string('%02d', id % 20) AS a",
        "exp(id DIV 20 % 20) AS b",
        "date'2024-01-01' + int(id / 400) AS c",
    )
    write_shards(hilbert_shards(input_df, ["a", "b", "c"], 64), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(written_df.select(input_df.columns).collect()) == sorted(
        input_df.collect()
    )
    shard_stats = shard_bounds(written_df, ["a", "b", "c"]).collect()
    target_row = input_df.filter("doc_id = 2947").first()
    for name in "abc":
        assert (
            sum(
                stats[name].min <= target_row[name] <= stats[name].max
                for stats in shard_stats
            )
            == 16
        )


def test_sample_corpus_is_sharded_evenly(spark):
    sharded_df = document_shards(spark, sample_folder())
    assert not uses_python_workers(sharded_df)
    assert sharded_df.schema.simpleString().startswith(
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    )
    rows = sharded_df.collect()
    docs = read_table(spark, sample_folder(), "documents").collect()
    assert assert_contiguous_curve_ranges(rows, 40) == [25] * 40
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 16, zlib.crc32(doc.text.encode()), "rows")
        for doc in docs
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)


def test_handles_edge_case_rows_and_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(9, "same")] * 40,
        *((doc_id, "hot") for doc_id in range(10, 300)),
    ]
    input_df = documents(session, rows).withColumns(
        {"bytes": col("doc_id") % 50, "blank": lit(None).cast("int")}
    )
    sharded_by_count = hilbert_shards(input_df, ["text", "blank"], 7).collect()
    assert Counter(row[:2] for row in sharded_by_count) == Counter(rows)
    assert set(assert_contiguous_curve_ranges(sharded_by_count, 7)) == {48, 49}

    sharded_by_size = hilbert_shards(input_df, ["text"], 7, size="bytes").collect()
    assert_contiguous_curve_ranges(sharded_by_size, 7)
    sizes = np.bincount(
        [row.shard for row in sharded_by_size],
        [row.bytes or 1 for row in sharded_by_size],
    )
    assert np.abs(sizes - sizes.mean()).max() <= 49


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, count):
    sharded = hilbert_shards(
        documents(spark, enumerate("abc"[:count])), ["text"], 40
    ).collect()
    assert (
        sorted(assert_contiguous_curve_ranges(sharded, 40))
        == [0] * (40 - count) + [1] * count
    )
