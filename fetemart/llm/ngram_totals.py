"""Aggregate n-gram counts across the corpus and return the totals to the shards that hold the n-grams.

The hash space is partitioned into buckets. A shard sends each bucket one request with its distinct
n-grams in that bucket and their counts, and receives the totals in the same order.

With very many buckets, requests would shrink to single n-grams, and the bucket of a frequent word would
receive one from every shard. In that case requests pass through levels of intermediate aggregators.
Each merges the requests of one sender group for one bucket range and forwards the partial sums. This
bounds the number of requests and n-grams per group, regardless of corpus size or key skew.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fetemart.llm.arrays import (
    bounds_from_lengths,
    run_starts,
    mix64,
    compress_ints,
    decompress_ints,
)

REQUEST_SCHEMA = "sender long, receiver long, grams binary, counts binary"
_RESPONSE_SCHEMA = "sender long, receiver long, counts binary"


@dataclass(frozen=True)
class Route:
    """Multi-level routing plan. At each level, a sender partitions its n-grams ``fan_out`` ways."""

    buckets: int
    fan_out: int
    levels: int

    @classmethod
    def to(cls, min_buckets: int, max_fan_out: int) -> "Route":
        """Return the route with the fewest levels that reaches at least ``min_buckets`` buckets."""
        if max_fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")
        levels = next(
            levels for levels in count(1) if max_fan_out**levels >= min_buckets
        )
        fan_out = min(math.ceil(min_buckets ** (1 / levels)), max_fan_out)
        return cls(fan_out**levels, fan_out, levels)

    def onward(self) -> "Route":
        """Return the remaining route after the first aggregation level."""
        return Route(self.buckets, self.fan_out, self.levels - 1)

    def requests(
        self, sender: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a ``REQUEST_SCHEMA`` batch for sorted distinct n-grams. ``counts`` has two rows: target and overall."""
        num_groups = self.fan_out ** (self.levels - 1)
        sender_group = mix64(np.array([sender], np.uint64)).item() % num_groups
        bucket_ranges = ((ngrams >> 32) * self.buckets >> 32).view(
            np.int64
        ) // num_groups
        starts = np.flatnonzero(run_starts(bucket_ranges))
        return pa.record_batch(
            {
                "sender": pa.repeat(sender, len(starts)),
                "receiver": bucket_ranges[starts] * num_groups + sender_group,
                "grams": [
                    compress_ints(chunk) for chunk in np.split(ngrams, starts[1:])
                ],
                "counts": _compress_counts(counts, starts),
            }
        )


def _compress_counts(counts: np.ndarray, starts: np.ndarray) -> list[bytes]:
    return [
        compress_ints(chunk.ravel()) for chunk in np.split(counts, starts[1:], axis=1)
    ]


def _decompress_counts(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [decompress_ints(blob).reshape(2, -1) for blob in blobs.to_pylist()], axis=1
    ).view(np.int64)


class _MergedRequests:
    """All requests for one receiver, merged into sorted distinct ``grams``."""

    def __init__(self, requests: pa.Table):
        ngram_chunks = [decompress_ints(blob) for blob in requests["grams"].to_pylist()]
        self.grams, self._places = np.unique(
            np.concatenate(ngram_chunks), return_inverse=True
        )
        self._requests = requests
        self._starts = bounds_from_lengths([len(chunk) for chunk in ngram_chunks])[:-1]

    def sums(self) -> np.ndarray:
        return np.stack(
            [
                np.bincount(self._places, counts)
                for counts in _decompress_counts(self._requests["counts"])
            ]
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        blobs = _compress_counts(totals.take(self._places, axis=1), self._starts)
        return self._requests.select(["sender", "receiver"]).append_column(
            "counts", [blobs]
        )


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode all responses to one sender into totals with the same shape as the counts it sent."""
    return _decompress_counts(responses.sort_by("receiver")["counts"])


def aggregate_requests(requests: DataFrame, route: Route) -> DataFrame:
    """Return one response per request. Group the responses by ``sender`` and read them with ``decode_totals``."""

    def sum_counts(received: pa.Table) -> pa.Table:
        merged = _MergedRequests(received)
        return merged.answers(merged.sums())

    def forward_requests(received: pa.Table) -> pa.Table:
        merged = _MergedRequests(received)
        return pa.table(
            route.onward().requests(
                received["receiver"][0].as_py(), merged.grams, merged.sums()
            )
        )

    def scatter_totals(received: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(received).answers(decode_totals(responses))

    by_receiver = requests.groupBy("receiver")
    if route.levels == 1:
        return by_receiver.applyInArrow(sum_counts, _RESPONSE_SCHEMA)
    next_level_responses = aggregate_requests(
        by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA), route.onward()
    )
    return by_receiver.cogroup(next_level_responses.groupBy("sender")).applyInArrow(
        scatter_totals, _RESPONSE_SCHEMA
    )
