"""Parity sketches of sets, and the bounds that let a Jaccard join use them without false negatives.

Each set member flips the bit indexed by its hash. Shared members flip the same bits in both
sketches, so the sketches' Hamming distance is at most the size of the sets' symmetric difference.
When split into segments, sketches at distance ``d`` differ in at most ``d`` of them, so by the
pigeonhole principle at least one of any ``d + 1`` segments matches.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from fetemart.llm.arrays import extend_hash, row_indices

# Minimum bits per member in a folded sketch, based on the average set size.
BITS_PER_MEMBER = 8


@dataclass(frozen=True)
class Threshold:
    """A Jaccard similarity threshold of ``part / whole``, with exact bounds for integers, arrays and columns."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Convert a decimal similarity to a rational threshold."""
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def reached(self, overlap, size, other_size):
        """Return whether two sets of these sizes with ``overlap`` members in common meet the threshold."""
        return (self.whole + self.part) * overlap >= self.part * (size + other_size)

    def bands(self, size: int, num_shared: int) -> range:
        """Return the size bands in which a set can match if only ``num_shared`` of its members occur in other sets.

        A pair belongs to the band of its smaller set, and band ``b`` holds the sizes with bit length ``b``.
        """
        min_size = -(-size * self.part // self.whole)
        max_size = num_shared * (self.whole + self.part) // self.part - size
        return range(
            min_size.bit_length(), max(0, min(size, max_size)).bit_length() + 1
        )

    def greatest_difference(self, num_shared: int, band: int) -> int:
        """Return the maximum symmetric difference from a match in ``band``, given ``num_shared`` shared members."""
        return min(num_shared, 2**band - 1) * (self.whole - self.part) // self.part

    def segment_count(self, band: int) -> int:
        """Return about three times as many segments as can differ, so a set can choose its most selective ones."""
        return 3 * (self.greatest_difference(2**band, band) + 1)


def segment_signatures(
    members: np.ndarray, num_segments: int, min_signatures: int
) -> np.ndarray:
    """Return a 64-bit signature for each non-empty segment of a set's sketch.

    The sketch has one bit per 64-bit hash, and a segment is identified by the XOR of its set bit positions.
    Empty segments have poor selectivity, so they always come last and only as padding up to ``min_signatures``.
    """
    parity = np.zeros(num_segments, np.uint64)
    np.bitwise_xor.at(parity, (members % num_segments).view(np.int64), members)
    selected = np.argsort(parity == 0, kind="stable")[
        : max(np.count_nonzero(parity), min_signatures)
    ]
    return extend_hash(
        parity[selected], (selected + (num_segments << 32)).view(np.uint64)
    ).view(np.int64)


def folded_sketches(members: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sketches of a ragged array of sets, folded to a common width, as rows of 64-bit words."""
    num_sets = len(bounds) - 1
    num_words = BITS_PER_MEMBER * len(members) // (64 * num_sets) + 1
    sketches = np.zeros(num_sets * num_words, np.uint64)
    word_indices = row_indices(bounds) * num_words + ((members >> 6) % num_words).view(
        np.int64
    )
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (members & 63))
    return sketches.reshape(num_sets, num_words)


def merge_similar_sets(
    members: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    num_probes: int,
    threshold: Threshold,
) -> np.ndarray:
    """Return cluster labels after merging the clusters of the first ``num_probes`` sets with those of their matches.

    A merge keeps the smaller label. Sets in the same cluster are never compared, so a cluster of near-duplicates
    costs about one verification per set. Other pairs are verified only if their sketches are close enough.
    """
    labels = labels.copy()
    sizes = np.diff(bounds)
    sketches = folded_sketches(members, bounds)
    sets = np.split(members, bounds[1:-1])
    for probe in range(num_probes):
        candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (
            sizes[probe]
            + sizes[candidates]
            - np.maximum(distances, abs(sizes[probe] - sizes[candidates]))
        ) // 2
        for candidate in candidates[
            threshold.reached(max_overlap, sizes[probe], sizes[candidates])
        ]:
            if labels[candidate] != labels[probe]:
                overlap = len(
                    np.intersect1d(sets[probe], sets[candidate], assume_unique=True)
                )
                if threshold.reached(overlap, sizes[probe], sizes[candidate]):
                    min_label, max_label = sorted(labels[[probe, candidate]])
                    labels[labels == max_label] = min_label
    return labels
