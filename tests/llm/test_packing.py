"""Test tokenization and packing against the tokenizer and a reference best-fit implementation."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm import queries
from reelmart.llm.packing import assemble_sequences, pack, plan_best_fit
from reelmart.llm.tokens import tokenize_into_pieces
from reelmart.llm.word_encoder import WordEncoder
from tests.llm.support import create_documents_df, make_edge_case_documents
from tests.support import assert_rows_equal

FRAGMENTS = [
    *"aaaÉßÿ.,!#' \n",
    "the",
    "ING",
    "'s",
    "\u0301",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def word_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    return tokenizer, WordEncoder(tokenizer)


def reference_chunks(rows, tokenizer_file, capacity, eos_token_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def reference_bin_fills(lengths, capacity):
    bin_fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in bin_fills if fill + length <= capacity), default=0
        )
        if best_fill:
            bin_fills.remove(best_fill)
        bin_fills.append(best_fill + length)
    return sorted(bin_fills)


def get_validated_bin_fills(placements):
    bin_fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_fills[sequence_id]
        bin_fills[sequence_id] += length
    assert sorted(bin_fills) == list(range(len(bin_fills)))
    return sorted(bin_fills.values())


@given(st.lists(st.integers(1, 24), max_size=120))
def test_plan_matches_best_fit_decreasing(lengths):
    plan = plan_best_fit(Counter(lengths), 24)
    placements = [
        (
            step.first_sequence + sequence_index,
            step.offset + copy_index * step.length,
            step.length,
        )
        for step in plan
        for sequence_index in range(step.sequences)
        for copy_index in range(step.copies)
    ]
    assert get_validated_bin_fills(placements) == reference_bin_fills(lengths, 24)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    plan = plan_best_fit({length: 10**9 + length**3 for length in range(1, 2049)}, 2048)
    assert len(plan) < 4 * 2048


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
@settings(deadline=None)
def test_word_encoder_matches_tokenizer(word_tokenizer, texts):
    tokenizer, encoder = word_tokenizer
    encoded_words, offsets = encoder.words_of(tokenizer, pa.array([*texts, "x"]))
    for text, (start, end) in zip(texts, pairwise(offsets)):
        token_ids = np.frombuffer(b"".join(encoded_words[start:end].to_pylist()), "<u4")
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_packing_matches_reference_chunks_and_bin_fills(spark, mixed, mixed_rows):
    rows = queries.best_fit_packing(spark, mixed).collect()
    chunks = list(reference_chunks(mixed_rows, queries.TOKENIZER_FILE, 2048, 0))
    assert_rows_equal(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert get_validated_bin_fills(placements) == reference_bin_fills(
        [chunk[3] for chunk in chunks], 2048
    )


def test_assembled_sequences_preserve_all_chunks(spark):
    rows = make_edge_case_documents()
    chunks_df = tokenize_into_pieces(
        create_documents_df(spark, rows),
        tokenizer_path("byte_bpe_50k.json"),
        500,
        50256,
    )
    actual = []
    for row in assemble_sequences(pack(chunks_df, 500)).collect():
        assert len(row.ids) == 4 * row.length <= 4 * 500
        spans = zip(row.doc_ids, row.offsets, [*row.offsets[1:], row.length])
        actual += [
            (doc_id, row.ids[4 * start : 4 * end]) for doc_id, start, end in spans
        ]
    expected = reference_chunks(rows, "byte_bpe_50k.json", 500, 50256)
    assert_rows_equal(actual, [(chunk[0], chunk[4]) for chunk in expected])


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "IF(id % 3 = 0, id % 10 + 1, 3) AS length",
        "id AS rank",
        "id AS salt",
        "id AS item",
        "'old' AS `offset`",
    )
    rows = pack(chunks_df, 10).collect()
    assert all(row.rank == row.salt == row.item == row.doc_id for row in rows)
    assert (
        max(
            get_validated_bin_fills(
                (row.sequence_id, row.offset, row.length) for row in rows
            )
        )
        == 10
    )
    assert_rows_equal(pack(chunks_df.repartition(7), 10), rows)


@pytest.mark.parametrize("length", ["0", "11", "int(NULL)"])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack(spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, {length} AS length"), 10)
