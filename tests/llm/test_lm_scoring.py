import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fetemart.llm.jobs import quality_likeness, read_table
from fetemart.llm.lm_scoring import cross_entropy_difference
from tests.llm.support import documents, sample_folder


def ngrams(text, order):
    """Return the n-grams of length 1 to `order` ending at each token."""
    tokens = (
        ["<start>"] * order
        + re.findall(r"[^\W_]+|[^\w\s]+", (text or "").lower())
        + ["<end>"]
    )
    return [
        [tuple(tokens[end - n : end + 1]) for n in range(order)]
        for end in range(order, len(tokens))
    ]


def brute_force_scores(rows, in_target, order, smoothing):
    doc_ngrams = [ngrams(text, order) for _, text in rows]
    vocab_size = len(
        {token_ngrams[0] for document in doc_ngrams for token_ngrams in document}
    )

    def cross_entropy(document, corpus, target_size):
        corpus_ngrams = [
            ngram
            for training_doc in corpus
            for token_ngrams in training_doc
            for ngram in token_ngrams
        ]
        counts = Counter(corpus_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in corpus_ngrams)
        bits = 0
        scale = target_size / max(context_counts[()], 1)
        for unigram, *higher_order_ngrams in document:
            probability = (scale * counts[unigram] + 1) / (target_size + vocab_size)
            for ngram in higher_order_ngrams:
                smoothed_context_count = scale * context_counts[ngram[:-1]] + smoothing
                probability = (
                    scale * counts[ngram] + smoothing * probability
                ) / smoothed_context_count
            bits -= math.log2(probability)
        return bits / len(document)

    for i, document in enumerate(doc_ngrams):
        target_docs = [
            other
            for j, other in enumerate(doc_ngrams)
            if j != i and in_target(rows[j][0])
        ]
        target_size = sum(map(len, target_docs))
        target_entropy = cross_entropy(document, target_docs, target_size)
        general_entropy = cross_entropy(
            document, doc_ngrams[:i] + doc_ngrams[i + 1 :], target_size
        )
        yield rows[i][0], len(
            document
        ), target_entropy, general_entropy, target_entropy - general_entropy


@pytest.mark.parametrize(
    ("order", "shard_bytes", "fan_out"),
    [(1, 6 << 20, 8192), (2, 300, 8192), (3, 1000, 8192), (2, 300, 16)],
)
def test_scores_match_leave_one_out_brute_force(
    large_table_spark, order, shard_bytes, fan_out
):
    rng = random.Random(order)
    words = ["the", "The", "cat", "sat", "é", "mat.", "###", "9"]
    texts = [
        " ".join(rng.choices(words, [3, 1, 2, 2, 1, 1, num_words % 3, 1], k=num_words))
        for num_words in range(40)
    ]
    rows = [
        *enumerate(texts),
        (7, texts[7]),
        (None, "the cat"),
        (42, None),
        (43, " \n"),
        (45, "sat the 🎉 " * 1500),
    ]
    input_df = documents(large_table_spark, rows)
    actual = cross_entropy_difference(
        input_df, col("doc_id") % 3 == 0, order, 5, shard_bytes, fan_out
    ).collect()
    expected = brute_force_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order, 5
    )
    actual, expected = (
        np.array(sorted(scores, key=lambda row: str(row[0])), float)
        for scores in (actual, expected)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_low_quality_documents_score_worse_than_high_quality(spark):
    scores_df = quality_likeness(spark, sample_folder("sf0.1"))
    rows = scores_df.join(
        read_table(spark, sample_folder("sf0.1"), "labels"), "doc_id", "left"
    ).toPandas()
    high_quality_scores, low_quality_scores = (
        rows.score[rows.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert len(rows) == 10_000 and np.isfinite(rows.score).all()
    assert (high_quality_scores[:, None] < low_quality_scores).mean() > 0.8


@pytest.mark.parametrize("everyone", [True, False, None])
def test_scores_are_zero_when_target_is_empty_or_entire_corpus(spark, everyone):
    rows = [(1, "one text"), (2, None), (3, "a very long one " * 100_000)]
    scores = cross_entropy_difference(documents(spark, rows), lit(everyone)).collect()
    assert [(row.tokens, row.score) for row in sorted(scores)] == [
        (3, 0),
        (1, 0),
        (400_001, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cross_entropy_difference(documents(spark, []), lit(True)).collect() == []
