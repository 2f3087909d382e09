"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
import os
from array import array
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fetemart.llm.arrays import (
    bounds_from_lengths,
    from_binary_array,
    ranges,
    row_indices,
    rebatch_by_bytes,
    take_rows,
    to_binary_array,
)
from fetemart.llm.tables import select_id_and_text, map_batches

TOKEN = np.dtype("<u4")

# A task clears its cache of tokenized words once it exceeds this many entries.
REMEMBERED_WORDS = 1_000_000

# Each encoding takes about a kilobyte even for one word, so tokenize in small batches.
TEXTS_PER_CALL = 512


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets in UTF-8 text that are always token boundaries for a byte-level tokenizer.

    Boundaries fall at a space or line feed after printable ASCII or a character from U+00C0 to U+07FF,
    and at a comma or period after a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= (data == ord(" ")) | (data == ord("\n"))
    is_boundary[1:-1] |= ((data >= ord("a")) & (data <= ord("z")))[:-1] & (
        (data == ord(",")) | (data == ord("."))
    )[1:]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _tokenizes_word_by_word(settings: dict) -> bool:
    """Return whether the tokenizer's settings guarantee that no token crosses ``_word_bounds``."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    return (
        settings["model"].get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not settings.get("normalizer")
        and not any(
            token["rstrip"] or set(token["content"]) & set(" \n,.")
            for token in settings["added_tokens"]
        )
    )


class TokenEncoder:
    """Tokenizer wrapper that caches token IDs per distinct word when doing so cannot change the output."""

    def __init__(self, tokenizer_json: str, word_by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = word_by_word
        if word_by_word:
            # The model's own cache would never be hit, and it outlives the model in a reused worker.
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of each text as a ragged array."""
        if not self._word_by_word:
            return self._tokenize(texts.fill_null(""))
        data, text_bounds = from_binary_array(texts, np.uint8)
        word_bounds = _word_bounds(data, text_bounds)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids, token_bounds = take_rows(
            self._ids, self._bounds, cache_indices[words.indices.to_numpy()]
        )
        return ids, token_bounds[np.searchsorted(word_bounds, text_bounds)]

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = array("I"), [0]
        for batch in batched(texts.to_numpy(zero_copy_only=False), TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                bounds.append(len(ids))
        return np.array(ids, TOKEN), np.array(bounds)

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.binary()),
            np.empty(0, TOKEN),
            bounds_from_lengths([]),
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids, bounds = self._tokenize(uncached_words.cast(pa.string()))
        self._bounds = np.append(self._bounds, len(self._ids) + bounds[1:])
        self._ids = np.append(self._ids, ids)
        self._words = pa.concat_arrays([self._words, uncached_words])
        return cache_indices


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Every chunk except a document's first is full.
    The tokenizer file is read on the driver.

    A null or empty text yields one chunk containing only ``end_id``. Rows are processed independently,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    word_by_word = _tokenizes_word_by_word(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in rebatch_by_bytes(batches, "text"):
            encoder = encoder or TokenEncoder(tokenizer_json, word_by_word)
            ids, bounds = encoder.encode(batch["text"])
            doc_lengths = np.diff(bounds) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = row_indices(bounds_from_lengths(chunk_counts))
            chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
            ends = (
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(
                        np.insert(ids, bounds[1:], end_id),
                        bounds_from_lengths(ends - starts),
                    ),
                }
            )

    return map_batches(
        select_id_and_text(documents),
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
