"""Tests for context-mixing probabilities, and for unigram scores against reference counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import bit_predictors
from reelmart.llm.context_mixing import fit_mixing_model
from reelmart.llm.unigrams import fit_unigrams, score_unigrams
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing_model(
        create_documents_df(spark, [(n, generate_text(n, 200)) for n in range(200)])
    )


def score_texts(spark, model, texts, num_partitions=1):
    scored_df = create_documents_df(spark, enumerate(texts), num_partitions).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("max_head_tokens", [0, 50, 1_000_000])
def test_unigram_scores_match_reference_for_any_head_size(
    spark, hot_keys, max_head_tokens
):
    rows = make_edge_case_documents() + [(50, ("-" * 40 + " ") * 20)] * 2
    counts = Counter(token for _, text in rows[1::2] for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in tokenize(text)
            ),
        )
        for doc_id, text in rows
    ]
    unigrams = fit_unigrams(create_documents_df(spark, rows[1::2]), max_head_tokens)
    assert (
        sum(count >= unigrams.head_count for count in counts.values())
        <= max_head_tokens
    )
    assert_rows_equal(
        score_unigrams(create_documents_df(spark, rows), unigrams, "doc_id"), expected
    )


def test_events_encode_each_byte_with_four_byte_context():
    texts = ["", "A", "", "ab  C\n", "long énough", "xy"]
    expected = []
    for text in texts:
        padded = b"\xff" * 4 + b" ".join(text.encode().lower().split()) + b"\xff"
        expected += [
            int.from_bytes(padded[pos : pos + 5], "little")
            for pos in range(len(padded) - 4)
        ]
    assert bit_predictors.encode_events(pa.array(texts))[0].tolist() == expected


@pytest.mark.parametrize("context", [b"ba d", b"\xff" * 4, b"?!?!"])
def test_next_byte_probabilities_sum_to_one(model, context):
    events = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    probabilities = bit_predictors.sigmoid(
        model.opinions(events)[0].astype(float)
    ).prod(axis=1)
    assert probabilities.sum() == pytest.approx(1, abs=1e-6)


def reference_log_probability(model, text):
    logits = model.opinions(bit_predictors.encode_events(pa.array([text]))[0]).astype(
        float
    )
    weights = np.array([1.0, 0.0])
    pending_update = np.zeros(2)
    log10_probability = 0.0
    for step, inputs in enumerate(logits.reshape(2, -1).T, 1):
        probability = 1 / (1 + math.exp(-weights @ inputs))
        log10_probability += math.log10(probability)
        pending_update += 2e-4 * (1 - probability) * inputs
        if step % (512 * 8) == 0:
            weights = np.clip(weights + pending_update, -0.5, 1.5)
            pending_update = np.zeros(2)
    return log10_probability


def test_scores_match_bit_by_bit_reference(spark, model):
    full_text = generate_text(1000, 150) + " unfamiliar words, too" * 30
    # Use more texts than are scored at once, with some ending at or near a weight update boundary.
    texts = [
        full_text[:size]
        for size in (*range(0, 1400, 100), 510, 511, 512, 513, 1023, None)
    ]
    for text, score in zip(texts, score_texts(spark, model, texts), strict=True):
        expected = reference_log_probability(model, text)
        assert score.log10_probability == pytest.approx(expected, rel=1e-5)
        assert score.bits_per_byte * score.n_bytes == pytest.approx(
            -expected / math.log10(2)
        )


def test_held_out_bits_per_byte_is_close_to_source_entropy(spark, model):
    text = generate_text(1000, 2_000)
    shuffled_text = "".join(random.Random(0).sample(text, len(text)))
    held_out_score, shuffled_score = score_texts(spark, model, [text, shuffled_text])
    # Each word has one of three lengths and averages two syllables (out of 65) in five bytes.
    entropy = (math.log2(3) + 2 * math.log2(65)) / 5
    assert entropy - 0.05 < held_out_score.bits_per_byte < entropy + 0.25
    assert shuffled_score.bits_per_byte > entropy + 1


def test_final_mixer_adapts_to_out_of_distribution_text(spark, model):
    short_score, long_score = score_texts(
        spark, model, ["whizz " * 80, "whizz " * 2_000]
    )
    assert long_score.bits_per_byte < 0.9 * short_score.bits_per_byte


def test_scores_are_independent_of_partitioning(spark, model):
    texts = [text for _, text in make_edge_case_documents()]
    scores = score_texts(spark, model, texts)
    assert scores == score_texts(spark, model, texts, 5)
    assert scores[0] == scores[1] == scores[2] and scores[0].n_bytes == 1
    assert all(-math.inf < score.log10_probability < 0 for score in scores)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = fit_mixing_model(create_documents_df(spark, []))
    assert [
        score.bits_per_byte
        for score in score_texts(spark, untrained_model, [None, generate_text(1)])
    ] == [8, 8]
