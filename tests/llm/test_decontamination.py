import random
import re
from collections import Counter

import pytest

from fetemart.llm.decontamination import Benchmark
from fetemart.llm.jobs import benchmark_leaks, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    get_physical_plan,
    generate_words,
    sample_folder,
    shingles,
)


def make_benchmark_items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_overlaps(docs, items, min_containment=0.5):
    docs, items = (
        [
            (key, shingles(re.findall(r"[^\W_]+", (text or "").lower())))
            for key, text in rows
        ]
        for rows in (docs, items)
    )
    return Counter(
        (doc_id, item_id, len(item_shingles), overlap, overlap / len(item_shingles))
        for doc_id, doc_shingles in docs
        for item_id, item_shingles in items
        if (overlap := len(item_shingles & doc_shingles))
        and overlap / len(item_shingles) >= min_containment
    )


@pytest.mark.parametrize(
    ("containment", "index_bytes"), [(0.5, 128 << 20), (0.8, 100_000)]
)
def test_leaks_of_varying_lengths_match_brute_force(spark, containment, index_bytes):
    rng = random.Random(0)
    shared_prefix = generate_words(rng, 6)
    items = [
        generate_words(rng, size)
        for size in (5, 6, 7, 9, 12, 13, 20, 21, 36, 37, 70, 150, 600)
    ]
    items += [shared_prefix + generate_words(rng, 20) for _ in range(40)]
    texts = [shared_prefix + generate_words(rng, 100) for _ in range(20)]
    for item in items:
        half = len(item) // 2
        for leak in (
            item,
            apply_random_edits(rng, item, 2),
            item[: half + 2],
            item[:half] + generate_words(rng, 300) + item[half:],
        ):
            texts.append(
                generate_words(rng, rng.choice([0, 3, 2000]))
                + leak
                + generate_words(rng, rng.choice([0, 50]))
            )
    docs, items = (list(enumerate(map(" ".join, rows))) for rows in (texts, items))

    benchmark = Benchmark(
        make_benchmark_items(spark, items), containment, index_bytes=index_bytes
    )
    expected = brute_force_overlaps(docs, items, containment)
    assert Counter(benchmark.find_in(documents(spark, docs)).collect()) == expected
    clean_df = benchmark.remove_from(documents(spark, docs))
    assert clean_df.columns == documents(spark, []).columns
    assert {row.doc_id for row in clean_df.select("doc_id").collect()} == set(
        dict(docs)
    ) - {row[0] for row in expected}


def test_sample_corpus_matches_brute_force_without_shuffle(spark):
    docs = (
        read_table(spark, sample_folder(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    leaks_df = benchmark_leaks(spark, sample_folder())
    expected = brute_force_overlaps(
        docs, read_table(spark, sample_folder(), "benchmark").collect()
    )
    assert expected and Counter(leaks_df.collect()) == expected
    assert "Exchange" not in get_physical_plan(leaks_df)


def test_handles_nulls_duplicates_and_edge_case_texts(large_table_spark):
    question = "Which river, if any, flows through Århus?"
    items = [(1, question), (1, question), (None, "two words"), (2, None), (3, "?!")]
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Two words."),
        (20, "more than two words"),
    ]
    docs += [
        (21, "filler " * 200_000 + "WHICH river if any\nflows | through århus")
    ] * 2
    leaks_df = Benchmark(make_benchmark_items(large_table_spark, items)).find_in(
        documents(large_table_spark, docs)
    )
    assert Counter(leaks_df.collect()) == {
        (21, 1, 3, 3, 1.0): 2,
        (None, None, 1, 1, 1.0): 1,
    }


@pytest.mark.parametrize(
    ("items", "docs"),
    [([], [(1, "text")]), ([(1, "text")], []), ([(1, "text")], [(1, None)])],
)
def test_empty_benchmark_or_corpus_has_no_leaks(spark, items, docs):
    benchmark = Benchmark(make_benchmark_items(spark, items))
    assert benchmark.find_in(documents(spark, docs)).collect() == []
    assert benchmark.remove_from(documents(spark, docs)).count() == len(docs)
