"""Tokenize batches of texts into dictionary-encoded words, so expensive work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fetemart.llm.arrays import (
    bounds_from_lengths,
    extend_hash,
    from_binary_array,
    ranges,
    take_rows,
    to_binary_array,
)

LETTERS = r"\pL\pM"
LETTERS_AND_DIGITS = r"\pL\pM\pN"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's ``width``-word shingles, in order, as a ragged array.

        A shorter text yields a single shingle of all its words, and a text without words yields none.
        """
        word_hashes = np.append(
            hash_strings(self.vocabulary)[self.codes], np.zeros(width, np.uint64)
        )
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        num_words = len(self.codes)
        shingle_hashes = word_hashes[:num_words]
        for offset in range(1, width):
            extended = extend_hash(
                shingle_hashes, word_hashes[offset : num_words + offset]
            )
            short_text_starts = starts[(lengths > 0) & (lengths <= offset)]
            extended[short_text_starts] = shingle_hashes[short_text_starts]
            shingle_hashes = extended
        counts = np.maximum(lengths - width + 1, lengths > 0)
        return shingle_hashes[ranges(starts, counts)], bounds_from_lengths(counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(strings))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text yields no words."""
    data, bounds = from_binary_array(texts, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_word_start = np.ones(len(data) + 1, bool)
    is_word_start[1:] = ~in_word
    is_word_start[bounds] = True
    is_word_start = is_word_start[:-1] & in_word
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_word_start), bounds),
    )


def _retokenize(texts: pa.Array, pattern: str, replacement: str) -> TokenizedTexts:
    raw = split_words(texts)
    lowercased = pc.utf8_lower(raw.vocabulary.cast(pa.string()))
    subtokens = split_words(
        pc.replace_substring_regex(lowercased, pattern, replacement)
    )
    codes, bounds = take_rows(subtokens.codes, subtokens.bounds, raw.codes)
    return TokenizedTexts(subtokens.vocabulary, codes, bounds[raw.bounds])


def plain_words(
    texts: pa.Array, char_class: str = LETTERS_AND_DIGITS
) -> TokenizedTexts:
    """Split texts into lowercase words, treating any character outside ``char_class`` as a delimiter."""
    return _retokenize(texts, f"[^{char_class}]+", " ")


def words_and_marks(texts: pa.Array) -> TokenizedTexts:
    """Tokenize like ``plain_words``, but also keep each run of punctuation or symbols as a token."""
    return _retokenize(texts, f"[^{LETTERS_AND_DIGITS}]+", r" \0 ")
