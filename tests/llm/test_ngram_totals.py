from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fetemart.llm.arrays import mix64, decompress_ints
from fetemart.llm.ngram_totals import (
    REQUEST_SCHEMA,
    Route,
    aggregate_requests,
    decode_totals,
)


def make_shards(num_shards: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Generate n-gram hashes and counts keyed by sender ID. Every shard contains n-gram 1."""
    rng, shards = np.random.default_rng(0), {}
    for i in range(num_shards):
        ngrams = np.unique(
            mix64(np.append(1, rng.integers(2, 3000, 80)).astype(np.uint64))
        )
        shards[i << 33] = ngrams, rng.integers(0, 2**33, (2, len(ngrams)))
    return shards


@pytest.mark.parametrize(("fan_out", "levels"), [(64, 1), (10, 2), (4, 3)])
def test_every_sender_gets_exact_totals_at_any_aggregation_depth(
    spark, fan_out, levels
):
    route = Route.to(64, fan_out)
    shards = make_shards(40)
    expected = Counter()
    for ngrams, counts in shards.values():
        for ngram, count_pair in zip(ngrams, counts.T):
            expected[ngram] = expected[ngram] + count_pair
    requests = pa.Table.from_batches(
        [route.requests(sender, *shard) for sender, shard in shards.items()]
    )
    responses = aggregate_requests(
        spark.createDataFrame(requests.combine_chunks(), REQUEST_SCHEMA), route
    ).toArrow()
    assert route.levels == levels
    for sender, (ngrams, _) in shards.items():
        totals = decode_totals(responses.filter(pc.field("sender") == sender))
        np.testing.assert_array_equal(totals.T, [expected[ngram] for ngram in ngrams])


@pytest.mark.parametrize("senders", [64, 512])
def test_receiver_fan_in_stays_bounded_as_corpus_grows(senders):
    route = Route.to(senders, 8)
    ngrams_by_sender = {
        sender: ngrams for sender, (ngrams, _) in make_shards(senders).items()
    }
    while route.levels:
        batches_by_receiver = {}
        for sender, ngrams in ngrams_by_sender.items():
            for request in route.requests(
                sender, ngrams, np.ones((2, len(ngrams)), int)
            ).to_pylist():
                batches_by_receiver.setdefault(request["receiver"], []).append(
                    decompress_ints(request["grams"])
                )
        assert max(map(len, batches_by_receiver.values())) <= 3 * route.fan_out
        route = route.onward()
        ngrams_by_sender = {
            receiver: np.unique(np.concatenate(batches))
            for receiver, batches in batches_by_receiver.items()
        }
    assert max(Counter(np.concatenate(list(ngrams_by_sender.values()))).values()) == 1


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError):
        Route.to(64, 1)
