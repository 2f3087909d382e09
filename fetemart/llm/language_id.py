"""Language identification with one Bloom filter of character n-grams per language.

The filters are stored bit-sliced: a slot holds one bit per language, so AND-ing the slots of
an n-gram gives the bitmask of all languages that contain it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from fetemart.llm.arrays import (
    bounds_from_lengths,
    extend_hash,
    from_binary_array,
    row_indices,
    row_sums,
    mix64,
    rebatch_by_bytes,
)
from fetemart.llm.tables import (
    join_skewed_totals,
    map_batches,
    map_texts,
    stored,
    sanitize_utf8,
)
from fetemart.llm.words import LETTERS, plain_words

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 5
NUM_PROBES = 3

# Each training task pre-aggregates n-gram counts across batches and flushes once it exceeds this many entries.
MAX_PENDING_COUNTS = 2_000_000


def word_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space at both ends and return its character n-gram hashes as a ragged array."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    text = (
        from_binary_array(padded, np.uint8)[0].tobytes().decode()
        + " " * MAX_NGRAM_LENGTH
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    bounds = bounds_from_lengths(pc.utf8_length(padded).to_numpy())
    num_chars = bounds[-1]
    ngrams = [mix64(code_points[:num_chars])]
    for offset in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(extend_hash(ngrams[-1], code_points[offset : num_chars + offset]))
    is_valid = (
        np.arange(MAX_NGRAM_LENGTH)
        < (bounds[1:][row_indices(bounds)] - np.arange(num_chars))[:, None]
    )
    is_valid[:, 0] = code_points[:num_chars] != ord(" ")
    return np.stack(ngrams, axis=1)[is_valid], bounds_from_lengths(
        row_sums(is_valid.ravel(), bounds * MAX_NGRAM_LENGTH)
    )


def _probe_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    for _ in range(NUM_PROBES):
        yield (ngrams >> (64 - slot_bits)).view(np.int64)
        ngrams = ngrams * np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. ``slots`` has one row per slot, with bit ``i`` (little-endian) for ``languages[i]``."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the languages whose filter contains it."""
        slot_bits = len(self.slots).bit_length() - 1
        return np.bitwise_and.reduce(
            [
                self.slots.take(slots, axis=0)
                for slots in _probe_slots(ngrams, slot_bits)
            ]
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the language matching the largest fraction of each text's n-grams, with that fraction as the score."""
        words = plain_words(texts, LETTERS)
        ngrams, ngram_bounds = word_ngrams(words.vocabulary)
        masks = self.masks(ngrams)
        ngram_counts = np.maximum(
            row_sums(np.diff(ngram_bounds)[words.codes], words.bounds), 1
        )
        best_language = np.zeros(len(texts), int)
        best_score = np.zeros(len(texts))
        for bit, fp_rate in enumerate(self.false_positive_rates):
            hits_per_word = row_sums(masks[:, bit // 8] >> bit % 8 & 1, ngram_bounds)
            # Correct for false positives: a fraction ``fp_rate`` of the n-grams absent from a language still match.
            score = (
                row_sums(hits_per_word[words.codes], words.bounds) / ngram_counts
                - fp_rate
            ) / max(1 - fp_rate, 1e-9)
            best_language[score > best_score] = bit
            best_score = np.maximum(best_score, score)
        has_letters = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_letters, best_language, len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [predictions, np.minimum(best_score, 1) * has_letters],
            ["lang_pred", "score"],
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: dict[str, pa.Table] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while pending:
            language, counts = pending.popitem()
            yield from counts.append_column(
                "lang", pa.repeat(language, len(counts))
            ).to_batches()

    for batch in rebatch_by_bytes(batches, "text"):
        for language in batch["lang"].unique().to_pylist():
            words = plain_words(
                batch["text"].filter(pc.equal(batch["lang"], language)), LETTERS
            )
            ngrams, ngram_bounds = word_ngrams(words.vocabulary)
            occurrences = np.repeat(np.bincount(words.codes), np.diff(ngram_bounds))
            counts = pa.table({"gram": ngrams.view(np.int64), "uses": occurrences})
            combined = pa.concat_tables([pending.get(language, counts[:0]), counts])
            aggregated = combined.group_by("gram", use_threads=False).aggregate(
                [("uses", "sum")]
            )
            pending[language] = aggregated.rename_columns({"uses_sum": "uses"})
        if sum(map(len, pending.values())) > MAX_PENDING_COUNTS:
            yield from flush()
    yield from flush()


def train_language_filters(
    examples: DataFrame,
    slot_bits: int = 22,
    min_frequency: float = 1e-6,
    max_frequency_ratio: float = 3.0,
) -> LanguageFilters:
    """Build the filters from the ``text`` and ``lang`` of all examples. Rows missing either are ignored.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_frequency`` and it is at most ``max_frequency_ratio`` times as frequent in any other language.
    This excludes quotations and mislabeled text, and caps each filter at ``1 / min_frequency`` entries.
    Each filter has ``2 ** slot_bits`` bits.
    """
    labeled = examples.select(
        col("lang").cast("string"), sanitize_utf8().alias("text")
    ).dropna(subset="lang")
    partial_counts = map_batches(
        labeled, _count_ngrams, "gram long, uses long, lang string"
    )
    counts = stored(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    keyed_counts = counts.withColumn("lang_key", xxhash64("lang"))
    totals = keyed_counts.groupBy("lang_key").agg(F.sum("uses").alias("total"))
    selected_ngrams = (
        join_skewed_totals(keyed_counts, totals, "lang_key")
        .withColumn("rate", col("uses") / col("total"))
        .filter(col("rate") >= min_frequency)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") * max_frequency_ratio >= col("top_rate"))
    )

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(1 << slot_bits, bool)
        for slots in _probe_slots(ngrams["gram"].to_numpy().view(np.uint64), slot_bits):
            bits[slots] = True
        return (
            ngrams[:1]
            .select(["lang", "total"])
            .append_column("bits", [[np.packbits(bits).tobytes()]])
        )

    by_language = selected_ngrams.select("lang", "total", "gram").groupBy("lang")
    filters = by_language.applyInArrow(
        build_filter, "lang string, total long, bits binary"
    ).collect()
    filters.sort(key=lambda row: (-row.total, row.lang))
    slots = np.zeros((1 << slot_bits, len(filters) // 8 + 1), np.uint8)
    fp_rates = np.zeros(len(filters))
    for bit, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        slots[:, bit // 8] |= bits << bit % 8
        fp_rates[bit] = bits.mean() ** NUM_PROBES
    return LanguageFilters(tuple(row.lang for row in filters), slots, fp_rates)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the fraction of the text's n-grams matching that language.

    Each row is scored independently, using only its full ``text``. Text that is null or has no letters
    gets ``und`` with score 0, as does every text if no language was learned. Ties, and texts with no
    known n-grams, resolve to the language with the most training text.
    """
    prediction = map_texts(filters.identify, "lang_pred string, score double")
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
