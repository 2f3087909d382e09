import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fetemart.llm import jaccard_join, shingle_census
from fetemart.llm.arrays import bounds_from_lengths, mix64
from fetemart.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from fetemart.llm.jobs import read_table, text_near_duplicates
from fetemart.llm.parity_sketch import Threshold, folded_sketches, segment_signatures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    tokenize_ascii,
    documents,
    apply_random_edits,
    jaccard_components,
    generate_words,
    sample_folder,
    shingles,
)


def assert_equals_brute_force(result_df, rows, percent=75, width=5):
    component_ids = jaccard_components(rows, percent, width)
    expected = [
        (doc_id, len(shingles(tokenize_ascii(text), width)), component_ids.get(doc_id))
        for doc_id, text in rows
    ]
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def generate_near_duplicate_corpus(seed: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows for near-duplicate detection.

    Includes near-threshold variants at a range of document lengths, a chain of successive edits,
    two overlapping clusters, and many documents with a common prefix.
    """
    rng, texts = random.Random(seed), []
    for size in (1, 4, 5, 6, 8, 11, 19, 35, 68, 132, 260, 900):
        base = generate_words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, size // 25 + 1))
            for _ in range(12)
        ]
        texts += [base[: rng.randint(size // 2, size)] for _ in range(4)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1][:150], 3))
    prefix = generate_words(rng, 80)
    cluster_suffixes = (generate_words(rng, 16), generate_words(rng, 16))
    texts += [prefix + generate_words(rng, rng.randint(5, 60)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, prefix + rng.choice(cluster_suffixes), 1)
        for _ in range(60)
    ]
    return list(
        zip(rng.sample(range(-(10**6), 10**6), len(texts)), map(" ".join, texts))
    )


@pytest.mark.parametrize(
    ("percent", "width", "block_sets"),
    [(75, 5, 512), (75, 5, 3), (90, 2, 8), (40, 3, 64)],
)
def test_groups_match_brute_force(spark, percent, width, block_sets):
    rows = generate_near_duplicate_corpus(seed=block_sets)
    result_df = near_duplicate_groups(
        documents(spark, rows), percent / 100, width, block_sets
    )
    assert_equals_brute_force(result_df, rows, percent, width)


def test_sample_corpus_matches_brute_force(spark):
    rows = (
        read_table(spark, sample_folder(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_equals_brute_force(text_near_duplicates(spark, sample_folder()), rows)


def test_handles_exact_threshold_and_edge_case_texts_and_ids(large_table_spark):
    long_doc = generate_words(random.Random(0), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        "A  b\tc d\ne f g h",
        "Z",
        "z ",
        "É",
        " ".join(long_doc),
    ]
    rows = [
        *enumerate(texts),
        (90, " ".join(long_doc[9000:])),
        (None, "z"),
        (None, "alone"),
    ]
    rows += [
        (91, "twice"),
        (91, "twice"),
        (91, "again"),
        (92, "again"),
        (2**63 - 1, "TWICE"),
    ]
    result_df = near_duplicate_groups(documents(large_table_spark, rows))
    assert_equals_brute_force(result_df, rows)
    assert (17, 4, 16) in result_df.collect()


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_work_scales_linearly_with_near_duplicate_cluster_size(spark, monkeypatch):
    link_tiles = jaccard_join._link_tiles
    assignment_counts = Counter()
    rng = random.Random(1)
    base = generate_words(rng, 150)

    def generate_variant() -> str:
        replacements = dict(
            zip(rng.sample(range(150), rng.randint(1, 9)), generate_words(rng, 9))
        )
        return " ".join(replacements.get(i, word) for i, word in enumerate(base))

    def link_tiles_spy(assignments_df, *args):
        assignment_counts[size] += assignments_df.count()
        return link_tiles(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_link_tiles", link_tiles_spy)
    for size in (500, 2000):
        cluster = [" ".join(base), *(generate_variant() for _ in range(size))]
        near_duplicate_groups(documents(spark, enumerate(cluster)), block_sets=32)
    assert 0 < assignment_counts[2000] < 5 * assignment_counts[500]


def test_partial_aggregates_are_independent_of_row_order_on_task_retry(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    texts = list(
        enumerate(text for _, text in generate_near_duplicate_corpus(seed=0)[:100])
    )

    def collect_partial_aggregates(rows):
        input_df = session.createDataFrame(rows, "set_id long, text string").coalesce(1)
        return shingle_census._partial_aggregates(
            input_df, partial(jaccard_join.shingle_sets, 5), buckets=4
        ).collect()

    assert collect_partial_aggregates(texts) == collect_partial_aggregates(
        random.Random(0).sample(texts, len(texts))
    )


def test_bucket_merged_in_slices_counts_each_shared_shingle_once(monkeypatch):
    rng = np.random.default_rng(0)
    sets = [
        np.unique(np.append(7, rng.integers(0, 2000, 30))).astype(np.uint64)
        for _ in range(60)
    ]
    aggregates = [
        shingle_census._aggregate_batch(
            np.array([set_id]), hashes, bounds_from_lengths([len(hashes)]), 1
        )
        for set_id, hashes in enumerate(sets)
    ]
    monkeypatch.setattr(shingle_census, "TALLY_BYTES", 400)
    slices = list(
        shingle_census._merge_bucket_counts(
            batch for table in aggregates for batch in table.to_batches()
        )
    )
    shared_counts = Counter()
    for row in (row for batch in slices for row in batch.to_pylist()):
        shared_counts[row["set_id"]] += row["shared"]
    doc_frequencies = Counter(np.concatenate(sets))
    assert len(slices) > 10
    assert shared_counts == {
        set_id: sum(doc_frequencies[shingle] > 1 for shingle in hashes)
        for set_id, hashes in enumerate(sets)
    }


def test_deduplication_keeps_one_document_per_group_and_preserves_schema(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (4, None),
        (5, None),
        (None, "a b"),
        (6, "z"),
        (6, "y"),
        (6, "y"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        [rows[1], rows[2], rows[3], rows[4], rows[6]]
    )


@given(
    st.integers(1, 300), st.integers(0, 60), st.integers(0, 60), st.integers(0, 2**40)
)
@settings(database=None, deadline=None, max_examples=300)
def test_sketches_lower_bound_symmetric_difference_and_similar_sets_share_a_signature(
    overlap, only_a, only_b, seed
):
    hashes = mix64(np.arange(only_a + overlap + only_b, dtype=np.uint64) + seed + 1)
    a, b = hashes[: only_a + overlap], hashes[only_a:]
    left, right = folded_sketches(
        np.append(a, b), bounds_from_lengths([len(a), len(b)])
    )
    assert np.bitwise_count(left ^ right).sum() <= only_a + only_b

    threshold = Threshold.of(0.75)
    band = min(len(a), len(b)).bit_length()
    if threshold.reached(overlap, len(a), len(b)):
        assert band in threshold.bands(len(a), overlap) and band in threshold.bands(
            len(b), overlap
        )
        prefix_length = threshold.greatest_difference(overlap, band) + 1
        left, right = (
            sorted(
                segment_signatures(
                    members, threshold.segment_count(band), prefix_length
                )
            )[:prefix_length]
            for members in (a, b)
        )
        assert set(left) & set(right)
