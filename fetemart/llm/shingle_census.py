"""Count how many of each text's shingles occur in any other text.

The count is an upper bound on the text's overlap with any other text. Most texts in a corpus share
few shingles, so a similarity join can prune them after one compact shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from fetemart.llm.arrays import (
    from_binary_array,
    argsort_groups,
    row_indices,
    row_sums,
    run_starts,
    rebatch_by_bytes,
    to_binary_array,
)
from fetemart.llm.tables import map_batches

Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Shingles are counted in hash buckets: the target bytes of input text per bucket, and the minimum bucket count.
BUCKET_BYTES = 8 << 20
LEAST_BUCKETS = 256

# Bytes of shingle keys processed at a time when merging a bucket.
TALLY_BYTES = 2 << 20

_TALLY = "set_id long, size long, shared long"
_REPORT = f"bucket long, {_TALLY}, keys binary, owners binary"

# Sentinel owner for a shingle that occurs in multiple texts within a batch.
_SEVERAL = -1


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys that occur more than once, and the distinct duplicated keys."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_first = run_starts(sorted_keys)
    in_duplicate_run = ~(is_first & np.roll(is_first, -1))
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[in_duplicate_run]] = True
    return is_duplicate, sorted_keys[is_first & in_duplicate_run]


def _deduplicate_keys(
    keys: np.ndarray,
    owners: np.ndarray,
    is_duplicate: np.ndarray,
    duplicate_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their owners, given the output of ``_find_duplicate_keys``."""
    return np.append(keys[~is_duplicate], duplicate_keys), np.append(
        owners[~is_duplicate], np.full(len(duplicate_keys), _SEVERAL)
    )


def _aggregate_batch(
    set_ids: np.ndarray, shingles: np.ndarray, bounds: np.ndarray, buckets: int
) -> pa.Table:
    """Return a batch's partial counts per text, plus its deduplicated shingles grouped by bucket."""
    is_duplicate, duplicate_keys = _find_duplicate_keys(shingles)
    counts = {
        "set_id": set_ids,
        "size": np.diff(bounds),
        "shared": row_sums(is_duplicate, bounds),
    }
    keys, owners = _deduplicate_keys(
        shingles, set_ids[row_indices(bounds)], is_duplicate, duplicate_keys
    )
    order, bucket_ids, bucket_bounds = argsort_groups((keys >> 32) % buckets)
    blocks = {
        "keys": to_binary_array(keys.astype(np.uint32)[order], bucket_bounds),
        "owners": to_binary_array(owners[order], bucket_bounds),
    }
    tables = [
        pa.table({"bucket": set_ids % buckets, **counts}),
        pa.table({"bucket": bucket_ids, **blocks}),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _partial_aggregates(
    texts: DataFrame, shingler: Shingler, buckets: int
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            yield from _aggregate_batch(
                batch["set_id"].to_numpy(), *shingler(batch["text"]), buckets
            ).to_batches()

    # Sort to make batching deterministic: after an executor loss, buckets may read different attempts of a task.
    return map_batches(
        texts.select("set_id", "text").sortWithinPartitions("set_id"),
        aggregate_partition,
        _REPORT,
    )


def _merge_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a bucket in chunks, deduplicating after each one because a hot shingle arrives from every batch."""
    keys = np.empty(0, np.uint32)
    owners = np.empty(0, np.int64)
    for partials in rebatch_by_bytes(batches, "keys", TALLY_BYTES):
        keys = np.append(keys, from_binary_array(partials["keys"], np.uint32)[0])
        owners = np.append(owners, from_binary_array(partials["owners"], np.int64)[0])
        is_duplicate, duplicate_keys = _find_duplicate_keys(keys)
        set_ids, shared = np.unique(
            owners[is_duplicate & (owners != _SEVERAL)], return_counts=True
        )
        new_counts = pa.record_batch(
            {"set_id": set_ids, "size": np.zeros_like(shared), "shared": shared}
        )
        yield pa.concat_batches(
            [new_counts, partials.select(new_counts.column_names).drop_null()]
        )
        keys, owners = _deduplicate_keys(keys, owners, is_duplicate, duplicate_keys)


def count_shared_shingles(
    texts: DataFrame, shingler: Shingler, text_bytes: int
) -> DataFrame:
    """Return the shingle set ``size`` and ``shared`` shingle count for each non-negative ``set_id`` and its ``text``.

    Shingles are compared by a 32-bit hash within a bucket, so ``shared`` may slightly overcount but never
    undercounts. ``text_bytes``, the total size of the texts, only determines the number of buckets.
    """
    partials = _partial_aggregates(
        texts, shingler, max(LEAST_BUCKETS, text_bytes // BUCKET_BYTES)
    )
    counts = partials.groupBy("bucket").applyInArrow(_merge_bucket_counts, _TALLY)
    size = F.max("size")
    return counts.groupBy("set_id").agg(
        size.alias("size"), least(F.sum("shared"), size).alias("shared")
    )
