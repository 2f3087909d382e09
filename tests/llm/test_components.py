import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, pmod, xxhash64

from fetemart.llm.arrays import (
    rebatch_by_bytes,
    compress_ints,
    text_slices,
    decompress_ints,
)
from fetemart.llm.components import connected_components, label_components
from fetemart.llm.tables import sample_by_hash, join_skewed_totals, map_batches, stored
from fetemart.llm.words import split_words
from tests.llm.support import components, get_physical_plan


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, leaf) for leaf in range(100, 400)),
        (500, 500),
        (7, 8),
        (8, 7),
    ]
    result_df = connected_components(
        spark.createDataFrame(
            [*edges, (None, 600), (None, None)], "node long, root long"
        )
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert dict(result_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
@settings(database=None, deadline=None)
def test_label_components_matches_union_find(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(label_components(31, left, right))) == components(
        range(31), edges
    )


@given(st.lists(st.integers(0, 2**64 - 1)))
@settings(database=None, deadline=None)
def test_integer_compression_round_trips(values):
    assert (
        decompress_ints(compress_ints(np.array(values, np.uint64))).tolist() == values
    )


@given(st.lists(st.none() | st.text(" \t\n\x0b\x1c\xa0abé🎉")))
@settings(database=None, deadline=None)
def test_split_words_on_slices_matches_whitespace_split(texts):
    text_array = pa.array(texts, pa.string())
    actual = []
    for row_slice in text_slices(text_array, most_bytes=10):
        words = split_words(text_array[row_slice])
        actual += [
            words.vocabulary.take(codes).to_pylist()
            for codes in np.split(words.codes, words.bounds[1:-1])
        ]
    assert actual == [(text or "").encode().split() for text in texts]


@given(st.lists(st.none() | st.text("ab")), st.integers(1, 9))
@settings(database=None, deadline=None)
def test_rebatching_preserves_rows_and_order_for_any_batch_size(texts, batch_size):
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(batch_size)
    slices = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(batches, "text", most_bytes=10)
    ]
    assert [text for rows in slices for text in rows] == texts
    assert all(
        rows and sum(len(text or "") for text in rows[:-1]) < 10 for rows in slices
    )


def test_join_skewed_totals_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_skewed_totals(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).select(bit_xor("load"), F.max("count"))
    assert joined_df.collect()[0][1] == 90_001
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("count", [3, 100_000])
def test_sample_by_hash_selects_rows_with_lowest_hashes(spark, count):
    df = spark.range(count)
    assert sample_by_hash(df, ["id"], 40, count).collect() == df.orderBy(
        pmod(xxhash64("id"), 2**53)
    ).take(40)


def test_intermediate_tables_use_checkpoint_dir_and_preserve_user_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "77m")
    files = stored(map_batches(session.range(5), iter, "id long")).inputFiles()
    assert files and all(str(tmp_path) in path for path in files)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "77m"
