"""Tests for similarity digests against naive sliding-window feature selection."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from reelmart.llm import digests
from reelmart.llm.batches import get_text_buffers
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df


def reference_entropy_classes(data):
    starts = range(len(data) - digests.WINDOW_BYTES + 1)
    counts = (
        Counter(data[start : start + digests.WINDOW_BYTES]).values() for start in starts
    )
    return [
        sum(round(8 * count * math.log2(count)) for count in window)
        for window in counts
    ]


def reference_features(data, ranks):
    ranked = [
        (ranks[entropy], pos)
        for pos, entropy in enumerate(reference_entropy_classes(data))
    ]
    starts = range(len(ranked) - digests.NEIGHBOURS + 1)
    votes = Counter(
        min(ranked[start : start + digests.NEIGHBOURS])[1] for start in starts
    )
    return sorted(pos for pos, count in votes.items() if count >= digests.MIN_VOTES)


def test_feature_positions_match_reference_across_chunks_and_texts():
    texts = [
        "",
        "é" * 31,
        "a" * 200,
        generate_text(1, 14_000),
        "short",
        generate_text(2, 15),
        generate_text(3, 300),
    ]
    ranks = (
        np.random.default_rng(0).permutation(digests.ENTROPY_CLASSES).astype(np.int32)
    )
    data, offsets = get_text_buffers(pa.array(texts))
    expected = [
        offset + pos
        for offset, text in zip(offsets.tolist(), texts)
        for pos in reference_features(text.encode(), ranks.tolist())
    ]
    assert digests.find_feature_positions(data, offsets, ranks).tolist() == expected


def test_entropy_ranks_are_ordered_by_corpus_frequency(spark):
    texts = [
        None,
        "",
        generate_text(1, 14_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    counts = Counter(
        entropy for text in texts for entropy in reference_entropy_classes(text or "")
    )
    ranks = digests.compute_entropy_ranks(create_documents_df(spark, enumerate(texts)))
    assert np.argsort(ranks).tolist() == sorted(
        range(len(ranks)), key=counts.__getitem__
    )


def test_digests_are_equal_iff_texts_are_equal(spark):
    rows = list(enumerate(text for _, text in make_edge_case_documents()))
    digest_by_id = dict(
        digests.fingerprint_documents(
            create_documents_df(spark, rows + rows[:2])
        ).collect()
    )
    assert len({(text or "", digest_by_id[doc_id]) for doc_id, text in rows}) == len(
        set(digest_by_id.values())
    )
    assert len(set(digest_by_id.values())) == len({text or "" for _, text in rows})
    assert len(digest_by_id[0]) == 256 < len(digest_by_id[9])


def test_similarity_approximates_text_overlap(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 3_000)
    overlaps = [1, 0.9, 0.5, 0.2, 0]
    edited_texts = [
        text[: int(len(text) * overlap)] + other_text[: int(len(text) * (1 - overlap))]
        for overlap in overlaps
    ]
    pairs = [
        (text, edited) for edited in [*edited_texts, "A new start. " + text, ""]
    ] + [(None, "")]
    pairs_df = create_df(spark, "a string, b string", pairs)
    ranks = digests.compute_entropy_ranks(
        create_documents_df(spark, [(1, text), (2, other_text)])
    )
    a = digests.compute_digest("a", ranks)
    b = digests.compute_digest("b", ranks)
    scores_ab, scores_ba = zip(
        *pairs_df.select(
            digests.compute_similarity(a, b), digests.compute_similarity(b, a)
        ).collect()
    )
    assert np.allclose(scores_ab, scores_ba) and scores_ab[0] == scores_ab[-1] == 1
    assert np.allclose(scores_ab, [*overlaps, 1, 0, 1], atol=0.1)


def test_similarity_detects_short_near_duplicates(spark):
    pairs_df = create_df(
        spark, "a string, b string", [("A short line.", "A short lane"), ("One", "Two")]
    )
    ranks = digests.compute_entropy_ranks(create_documents_df(spark, []))
    similarity = digests.compute_similarity(
        digests.compute_digest("a", ranks), digests.compute_digest("b", ranks)
    )
    (edited_score,), (unrelated_score,) = pairs_df.select(similarity).collect()
    assert edited_score > 0.5 and unrelated_score == 0


def test_near_duplicates_are_similar_across_size_boundaries(spark):
    sizes = [(127, 128), (120, 135), (255, 256)]
    pairs = [
        (generate_text(n, 99)[:size_a], generate_text(n, 99)[:size_b])
        for n in range(10)
        for size_a, size_b in sizes
    ]
    ranks = digests.compute_entropy_ranks(
        create_documents_df(spark, [(1, generate_text(1, 3_000))])
    )
    similarity = digests.compute_similarity(
        digests.compute_digest("a", ranks), digests.compute_digest("b", ranks)
    )
    assert (
        min(create_df(spark, "a string, b string", pairs).select(similarity).collect())[
            0
        ]
        > 0.85
    )
