"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are
therefore partitioned by size (following Zhu et al., "LSH Ensemble", 2016), and each partition is
compared with overlapping document windows of twice its maximum item size. This puts a lower bound on
the similarity of a contained item, which determines the number of hash functions required. Each
candidate is then verified by computing its exact containment in the full document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, lit, pmod, xxhash64

from fetemart.llm.arrays import (
    bounds_from_lengths,
    from_binary_array,
    argsort_groups,
    ranges,
    row_indices,
    unique_within_rows,
    row_sums,
    mix64,
    take_rows,
    to_binary_array,
)
from fetemart.llm.tables import map_texts, stored
from fetemart.llm.words import plain_words
from fetemart.operators.frames import union_all

_MATCHES_TYPE = "array<struct<item_id: long, item_shingles: long, shared_shingles: long, containment: double>>"

# Slots per signature value in the Bloom-style prefilter (``marks``), which rejects most lookups early.
FILTER_SLOTS_PER_VALUE = 64


def required_num_hashes(containment: float, miss_rate: float) -> int:
    """Return the number of MinHash functions needed to keep the false negative rate within ``miss_rate``.

    A false negative occurs when all MinHash values differ between an item and its window. The worst
    case is an item of half its partition's size, which is a quarter of the window.
    """
    return math.ceil(math.log(miss_rate) / math.log1p(-containment / (5 - containment)))


def _sliding_windows(
    bounds: np.ndarray, stride: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's sliding windows, one column per window, and the per-row window bounds.

    A window that extends past the end of its row is padded with the row's last index.
    """
    counts = -(-np.diff(bounds) // stride)
    starts = np.repeat(bounds[:-1], counts) + stride * ranges(
        np.zeros_like(counts), counts
    )
    return np.minimum(
        starts + np.arange(window_size)[:, None], np.repeat(bounds[1:] - 1, counts)
    ), bounds_from_lengths(counts)


@dataclass(frozen=True)
class _Partition:
    """Index of items with a shingle count in ``(size / 2, size]``. Each array has one row per hash function."""

    size: int
    minima: np.ndarray
    items: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, size: int, items: np.ndarray, signatures: np.ndarray) -> "_Partition":
        order = np.argsort(signatures, axis=1)
        prefilter = np.zeros(
            (
                len(signatures),
                1 << (FILTER_SLOTS_PER_VALUE * len(items) // 2).bit_length(),
            ),
            bool,
        )
        np.put_along_axis(prefilter, signatures % prefilter.shape[1], True, axis=1)
        return cls(
            size, np.take_along_axis(signatures, order, axis=1), items[order], prefilter
        )

    def look_up(
        self, hash_index: int, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows whose MinHash matches an item, and the matches' start and end offsets in ``items.flat``."""
        windows = np.flatnonzero(
            self.marks[hash_index].take(minhashes & (self.marks.shape[1] - 1))
        )
        starts, ends = (
            np.searchsorted(self.minima[hash_index], minhashes[windows], side)
            for side in ("left", "right")
        )
        matched = ends > starts
        row_offset = hash_index * self.items.shape[1]
        return (
            windows[matched],
            row_offset + starts[matched],
            row_offset + ends[matched],
        )


class ItemIndex:
    """In-memory index of MinHash signatures and shingles for a bounded number of benchmark items."""

    def __init__(
        self, items: pa.Table, width: int, containment: float, num_hashes: int
    ):
        self._ids = items["item_id"].combine_chunks()
        self._width = width
        self._containment = containment
        self._shingles, self._bounds = from_binary_array(items["shingles"], np.uint64)
        self._multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        shingles32 = self._shingles.astype(np.uint32)
        signatures = np.stack(
            [
                np.minimum.reduceat(shingles32 * m, self._bounds[:-1])
                for m in self._multipliers
            ]
        )
        sizes = 2 ** np.ceil(np.log2(np.diff(self._bounds))).astype(int)
        self._partitions = [
            _Partition.of(
                size, np.flatnonzero(sizes == size), signatures[:, sizes == size]
            )
            for size in np.unique(sizes)
        ]

    def _hits(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a (document, partition, start, end) row for each range of items sharing a MinHash with a window."""
        # Each partition's blocks are merged to form the next partition's. A window is two consecutive blocks.
        levels, prev_size = [], 1
        for partition in self._partitions:
            blocks, bounds = _sliding_windows(
                bounds, partition.size // prev_size, partition.size // prev_size
            )
            levels.append(
                (
                    partition,
                    blocks,
                    _sliding_windows(bounds, 1, 2)[0][1],
                    row_indices(bounds),
                )
            )
            prev_size = partition.size
        base_blocks = shingles.astype(np.uint32)[levels[0][1]]
        hits = []
        for hash_index, multiplier in enumerate(self._multipliers):
            minhashes = (base_blocks * multiplier).min(axis=0)
            for level, (partition, blocks, next_blocks, doc_indices) in enumerate(
                levels
            ):
                minhashes = minhashes.take(blocks).min(axis=0) if level else minhashes
                windows, starts, ends = partition.look_up(
                    hash_index, np.minimum(minhashes, minhashes.take(next_blocks))
                )
                hits.append(
                    np.column_stack(
                        [
                            doc_indices[windows],
                            np.full(len(windows), level),
                            starts,
                            ends,
                        ]
                    )
                )
        return np.concatenate(hits)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items that meet the containment threshold for each text."""
        shingles, bounds = plain_words(texts).shingles(self._width)
        hits = self._hits(shingles, bounds)
        sizes = np.diff(self._bounds)
        order, doc_indices, hit_bounds = argsort_groups(hits[:, 0])
        match_counts = np.zeros(len(texts), int)
        verified = [np.empty((2, 0), int)]
        for doc_index, doc_hits in zip(
            doc_indices, np.split(hits[order, 1:], hit_bounds[1:-1])
        ):
            candidates = [
                self._partitions[level].items.flat[a:b]
                for level, a, b in set(map(tuple, doc_hits.tolist()))
            ]
            items = np.unique(np.concatenate(candidates))
            item_shingles, item_bounds = take_rows(self._shingles, self._bounds, items)
            overlap = row_sums(
                np.isin(
                    item_shingles, shingles[bounds[doc_index] : bounds[doc_index + 1]]
                ),
                item_bounds,
            )
            is_contained = overlap / sizes[items] >= self._containment
            match_counts[doc_index] = is_contained.sum()
            verified.append(np.stack([items, overlap])[:, is_contained])
        items, overlap = np.concatenate(verified, axis=1)
        fields = {
            "item_id": self._ids.take(items),
            "item_shingles": sizes[items],
            "shared_shingles": overlap,
        }
        matches = pa.record_batch(
            {**fields, "containment": overlap / sizes[items]}
        ).to_struct_array()
        return pa.ListArray.from_arrays(bounds_from_lengths(match_counts), matches)


class Benchmark:
    """Benchmark items (``item_id``, ``text``) used to decontaminate a corpus.

    A document contains an item if it has at least a ``containment`` fraction (inclusive) of the item's
    distinct ``width``-word shingles, ignoring case and punctuation. There are no false positives. The
    false negative rate is below ``miss_rate`` for a passage exactly at the threshold, and below
    ``miss_rate ** 2`` for a fully contained item.

    The item index is sent to the executors, so documents are never shuffled. An index larger than about
    ``index_bytes`` is sharded, and the documents are scanned once per shard.

    An item with fewer than ``width`` words matches only a text consisting of exactly those words. Items
    and documents that are null or have no words never match. Items are deduplicated, duplicate
    documents are processed independently, and null IDs are preserved.
    """

    def __init__(
        self,
        items: DataFrame,
        containment: float = 0.5,
        width: int = 5,
        miss_rate: float = 1e-4,
        index_bytes: int = 128 << 20,
    ):
        self._width = width
        self._containment = containment
        self._hashes = required_num_hashes(containment, miss_rate)
        shingles = map_texts(
            lambda texts: to_binary_array(
                *unique_within_rows(*plain_words(texts).shingles(width))
            ),
            "binary",
        )
        shingled_items = items.select(
            col("item_id").cast("long").alias("item_id"), shingles.alias("shingles")
        )
        self._items = stored(shingled_items.distinct()).filter(length("shingles") > 0)
        estimated_bytes = self._items.agg(
            F.sum(length("shingles") + self._hashes * (FILTER_SLOTS_PER_VALUE + 12))
        ).first()[0]
        self._parts = math.ceil((estimated_bytes or 0) / index_bytes)

    def _searches(self) -> Iterator[Column]:
        for shard in range(self._parts):
            items = self._items.filter(
                pmod(xxhash64("item_id", "shingles"), self._parts) == shard
            ).toArrow()
            if len(items):
                yield map_texts(
                    ItemIndex(
                        items, self._width, self._containment, self._hashes
                    ).search,
                    _MATCHES_TYPE,
                )

    def _released(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` if the index is sharded, so the current shard's memory can be freed for the next."""
        return stored(df) if self._parts > 1 else df

    def find_in(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment`` per match."""
        match_dfs = [
            documents.limit(0).select("doc_id", inline(lit(None).cast(_MATCHES_TYPE)))
        ]
        match_dfs += [
            self._released(documents.select("doc_id", inline(matches)))
            for matches in self._searches()
        ]
        return union_all(match_dfs)

    def remove_from(self, documents: DataFrame) -> DataFrame:
        """Drop documents that contain a benchmark item, preserving all columns."""
        for matches in self._searches():
            documents = self._released(documents.filter(F.size(matches) == 0))
        return documents
