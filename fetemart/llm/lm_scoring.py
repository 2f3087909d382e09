"""Cross-entropy difference (Moore and Lewis, 2010) between n-gram models of a target set and of the corpus.

The models count every n-gram in every document, so they grow with the corpus and stay distributed.
The corpus is split into shards of a few megabytes. Each shard sends the counts of its distinct n-grams
to their hash buckets and receives the totals in the same order. An n-gram is therefore shuffled once
per shard regardless of its frequency, and tokens are never exploded into individual rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
)

from fetemart.llm.arrays import (
    bounds_from_lengths,
    extend_hash,
    row_indices,
    row_sums,
    rebatch_by_bytes,
    compress_ints,
    decompress_ints,
)
from fetemart.llm.ngram_totals import (
    REQUEST_SCHEMA,
    Route,
    aggregate_requests,
    decode_totals,
)
from fetemart.llm.tables import map_batches, stored, sanitize_utf8
from fetemart.llm.words import hash_strings, words_and_marks

# Approximate number of tokens per n-gram bucket, and the minimum number of buckets.
BUCKET_TOKENS = 1_000_000
MIN_BUCKETS = 256

_SHARD_SCHEMA = "documents array<struct<doc_id: long, target: boolean, tokens: long>>, words array<long>, codes binary"
_SCORE_SCHEMA = "doc_id long, tokens long, target_entropy double, background_entropy double, score double"


def _encode_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard, with tokens dictionary-encoded against its word hashes. Code 0 ends a document."""
    for batch in rebatch_by_bytes(batches, "text", shard_bytes):
        words = words_and_marks(batch["text"])
        documents = (
            batch.drop_columns("text")
            .append_column("tokens", np.diff(words.bounds) + 1)
            .to_struct_array()
        )
        yield pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays([0, len(batch)], documents),
                "words": [np.append(0, hash_strings(words.vocabulary).view(np.int64))],
                "codes": [
                    compress_ints(np.insert(words.codes + 1, words.bounds[1:], 0))
                ],
            }
        )


class _Shard:
    """A shard's sorted distinct ``grams``. ``places`` indexes the n-gram ending at each token, one row per order."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int):
        self.documents = row["documents"][0].values
        self.in_target = self.documents.field("target").to_numpy(zero_copy_only=False)
        self.lengths = self.documents.field("tokens").to_numpy()
        self.bounds = bounds_from_lengths(self.lengths)
        tokens = (
            row["words"][0]
            .values.to_numpy()
            .view(np.uint64)[decompress_ints(row["codes"][0].as_py())]
        )
        ngrams = [tokens]
        for context_length in range(1, order):
            context = np.roll(ngrams[-1], 1)
            context[self.bounds[:-1]] = context_length
            ngrams.append(extend_hash(context, tokens))
        self.grams, indices = np.unique(np.concatenate(ngrams), return_inverse=True)
        self.places = indices.astype(np.int32).reshape(order, -1)

    def own_counts(self, indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        _, inverse, counts = np.unique(
            row_indices(self.bounds) << 32 | indices,
            return_inverse=True,
            return_counts=True,
        )
        return counts[inverse]


def _count_ngrams(
    order: int, route: Route, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's requests, with its n-gram counts for target documents and for all documents."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        shard = _Shard(row, order)
        target_indices = shard.places[:, np.repeat(shard.in_target, shard.lengths)]
        counts = np.stack(
            [
                np.bincount(indices.ravel(), minlength=len(shard.grams))
                for indices in (target_indices, shard.places)
            ]
        )
        yield route.requests(row["shard"][0].as_py(), shard.grams, counts)


@dataclass(frozen=True)
class _LanguageModels:
    """Shared hyperparameters and corpus sizes of the target and background models."""

    order: int
    smoothing: float
    vocabulary_size: int
    target_tokens: int
    all_tokens: int

    def score(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard(row, self.order)
        target_totals, corpus_totals = decode_totals(responses)
        doc_counts = [shard.own_counts(indices) for indices in shard.places]
        target_size = self.target_tokens - shard.lengths * shard.in_target
        scale = np.repeat(
            target_size / np.maximum(self.all_tokens - shard.lengths, 1), shard.lengths
        )
        in_target = np.repeat(shard.in_target, shard.lengths)
        target_counts = (
            target_totals[indices] - counts * in_target
            for indices, counts in zip(shard.places, doc_counts)
        )
        background_counts = (
            (corpus_totals[indices] - counts) * scale
            for indices, counts in zip(shard.places, doc_counts)
        )
        target, background = (
            self._entropies(shard, counts, target_size)
            for counts in (target_counts, background_counts)
        )
        scores = {
            "target_entropy": target,
            "background_entropy": background,
            "score": target - background,
        }
        return pa.table(
            {
                "doc_id": shard.documents.field("doc_id"),
                "tokens": shard.lengths,
                **scores,
            }
        )

    def _entropies(
        self,
        shard: _Shard,
        counts_by_order: Iterator[np.ndarray],
        corpus_size: np.ndarray,
    ) -> np.ndarray:
        lower_order_counts = next(counts_by_order)
        num_documents = lower_order_counts[shard.bounds[1:] - 1]
        probabilities = (lower_order_counts + 1) / np.repeat(
            corpus_size + self.vocabulary_size, shard.lengths
        )
        for counts in counts_by_order:
            context_counts = np.roll(lower_order_counts, 1)
            context_counts[shard.bounds[:-1]] = num_documents
            probabilities = (counts + self.smoothing * probabilities) / (
                context_counts + self.smoothing
            )
            lower_order_counts = counts
        return -row_sums(np.log2(probabilities), shard.bounds) / shard.lengths


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    order: int = 2,
    smoothing: float = 1000.0,
    shard_bytes: int = 6 << 20,
    fan_out: int = 8192,
) -> DataFrame:
    """Score each document by its similarity to the ``in_target`` documents relative to the whole corpus.

    Returns ``doc_id``, ``tokens``, ``target_entropy`` and ``background_entropy`` in bits per token, and
    their difference ``score``, where lower means closer to the target. Tokens are lowercased words,
    runs of punctuation, and an end-of-document marker.

    Both models have the given ``order``, use add-one smoothing over a shared vocabulary (all words in
    the corpus), and give each context ``smoothing`` pseudo-counts from the next lower order. Background
    counts are scaled to the size of the target. Scoring is leave-one-out for both models, so belonging
    to the target gives a document no advantage.

    ``shard_bytes`` and ``fan_out`` (the maximum requests per shard) affect execution but not the scores.

    A null or empty text has only the end marker. A null ``in_target`` is false. Duplicate rows and null
    ids are counted and returned like any other, and identical texts with the same ``in_target`` score
    the same. If the target is empty or the whole corpus, all scores are 0. Empty input gives empty output.
    """
    target = coalesce(in_target, lit(False)).alias("target")
    sanitized = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        target,
        sanitize_utf8().alias("text"),
    )
    encoded = map_batches(
        sanitized, partial(_encode_shards, shard_bytes), _SHARD_SCHEMA
    )
    shards = stored(encoded.withColumn("shard", monotonically_increasing_id()))

    token_totals = (
        shards.select(inline("documents"))
        .selectExpr("sum(IF(target, tokens, 0))", "sum(tokens)")
        .fillna(0)
    )
    models = _LanguageModels(
        order,
        smoothing,
        shards.select(explode("words")).distinct().count(),
        *token_totals.first(),
    )
    route = Route.to(max(MIN_BUCKETS, models.all_tokens // BUCKET_TOKENS), fan_out)
    responses = aggregate_requests(
        map_batches(shards, partial(_count_ngrams, order, route), REQUEST_SCHEMA), route
    )
    cogrouped = shards.groupBy("shard").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda row, totals: models.score(row, totals), _SCORE_SCHEMA
    )
