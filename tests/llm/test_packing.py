import json
import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fetemart.llm import tokens
from fetemart.llm.jobs import TOKENIZER, read_table, sequence_packing
from fetemart.llm.packing import (
    assemble_sequences,
    find_min_slack_bin,
    pack_pieces,
    plan_bins,
)
from fetemart.llm.tokens import TOKEN, TokenEncoder, tokenize_and_split, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sample_folder,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　,.'aZé×1🎉語",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(Path(tokenizer_file(TOKENIZER)).read_text(), word_by_word=True)


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def sequence_lengths(packed_pieces) -> list[int]:
    """Return the length of each sequence, asserting that piece offsets and sequence IDs are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@settings(database=None, deadline=None, max_examples=500)
def test_word_by_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == expected


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 2)
    for text in ("one two three four", "four five one", "six"):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_falls_back_to_full_text_encoding_when_word_by_word_is_unsupported(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [(1, "Two  Words,\nor three."), (2, None)]
    assert tokens._tokenizes_word_by_word(
        json.loads(Path(tokenizer_file(TOKENIZER)).read_text())
    )
    assert not tokens._tokenizes_word_by_word(json.loads(Path(path).read_text()))
    pieces_df = tokenize_and_split(documents(spark, rows), path, capacity=4, end_id=0)
    assert sorted(pieces_df.collect()) == list(
        expected_pieces(Tokenizer.from_file(path), rows, 4)
    )


@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
@settings(database=None, deadline=None)
def test_min_slack_bin_is_optimal_among_bins_containing_longest_piece(lengths):
    longest, *others = sorted(lengths, reverse=True)
    best_bin = find_min_slack_bin(Counter([longest, *others]), 30)
    subset_sums = (
        longest + sum(subset)
        for count in range(len(lengths))
        for subset in combinations(others, count)
    )
    assert best_bin <= Counter(lengths) and sum(best_bin.elements()) == max(
        total for total in subset_sums if total <= 30
    )


def test_plan_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert list(plan_bins({4: 2 * 10**9, 3: 4 * 10**9}, 10)) == [
        ({4: 1, 3: 2}, 2 * 10**9)
    ]


def test_sample_corpus_packing_is_lossless_and_near_optimal(spark, tokenizer):
    packed_df = sequence_packing(spark, sample_folder())
    assert packed_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    pieces = packed_df.collect()
    rows = (
        read_table(spark, sample_folder(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(tokenizer, rows, 2048)
    ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_edge_case_rows_round_trip_through_assembled_sequences(
    large_table_spark, tokenizer
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS[:-1],
                " a" * 63,
                " a" * 64,
                " a" * 127,
                "long text. " * 20_000,
            ]
        )
    ]
    rows += [(None, "no id"), *[(50, "the same row")] * 300]
    pieces_df = tokenize_and_split(
        documents(large_table_spark, rows),
        tokenizer_file(TOKENIZER),
        capacity=64,
        end_id=0,
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df).withColumn("offset", pieces_df["ids"]),
        capacity=64,
    )
    packed_pieces = packed_df.select(
        *pieces_df.columns, "sequence_id", "offset"
    ).collect()
    assert Counter(piece[:5] for piece in packed_pieces) == Counter(
        expected_pieces(tokenizer, rows, 64)
    )
    assert max(sequence_lengths(packed_pieces)) == 64

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_pieces:
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and len(sequence.ids) == 4 * sequence.length
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_handles_empty_input_and_invalid_piece_lengths(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), tokenizer_file(TOKENIZER), 8, 0), 8
        ).collect()
        == []
    )
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    assert [row.sequence_id for row in sorted(pack_pieces(pieces_df, 8).collect())] == [
        None,
        None,
        None,
        0,
    ]
