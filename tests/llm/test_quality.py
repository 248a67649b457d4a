"""Test the quality classifier on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import queries
from reelmart.llm.ngrams import ngram_indicators
from reelmart.llm.quality import fit_quality_model, filter_by_quality
from reelmart.llm.svm import fit_hinge, fit_sigmoid
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df


def generate_low_quality_text(seed):
    # Simulate keyword stuffing.
    return (generate_text(seed, 1) + " ") * 40


def labels(spark, rows):
    return create_df(spark, "doc_id bigint, label bigint", rows)


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    rows = queries.quality_scores(spark, sample).collect()
    true_labels = dict(read_table_rows(sample, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions) > 0

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids))
        for doc_id, label in true_labels.items()
    ]
    reversed_docs = reversed(read_table_rows(sample, "documents", "doc_id", "text"))
    modified_corpus_dir = write_corpus(
        tmp_path, documents=reversed_docs, labels=flipped_labels
    )
    assert_rows_equal(queries.quality_scores(spark, modified_corpus_dir), rows)


def test_ngram_features_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_documents()]
    row_indices, batch_features = ngram_indicators(pa.array(texts), 20)
    for row_index, text in enumerate(texts):
        _, single_text_features = ngram_indicators(pa.array([text]), 20)
        assert (
            batch_features[row_indices == row_index].tolist()
            == single_text_features.tolist()
        )


def test_coordinate_descent_finds_maximum_margin():
    points = [(2, 1), (3, 1), (-2, -1), (-5, -1)]
    feature_rows = [(np.array([0]), np.array([x], np.float32)) for x, _ in points]
    targets = np.array([target for _, target in points])
    weights, bias = fit_hinge(
        feature_rows, targets, 1, cost=100, tolerance=1e-5, max_sweeps=1000
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=1e-3)


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    targets = np.where(
        rng.random(len(margins)) < 1 / (1 + np.exp(1 - 2 * margins)), 1, -1
    )
    assert fit_sigmoid(margins, targets) == pytest.approx((2, -1), abs=0.1)


def test_model_generalizes_from_small_sample_with_noisy_labels(spark):
    rows = [
        (100 + n, generate_text(n) if n % 3 else generate_low_quality_text(n))
        for n in range(90)
    ]
    clean_labels = [(100 + n, int(n % 3 > 0)) for n in range(60)]
    noisy_labels = [
        (0, 0),
        (1, None),
        (3, 7),
        (None, 1),
        (4, 0),
        (4, 1),
        (999, 1),
        (101, 1),
    ]
    docs_df = create_documents_df(spark, rows + make_edge_case_documents())
    model = fit_quality_model(
        docs_df, labels(spark, clean_labels + noisy_labels), max_sample_rows=40
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    unseen_df = filtered_df.filter("doc_id BETWEEN 160 AND 189").select("doc_id")
    assert_rows_equal(unseen_df, [(100 + n,) for n in range(60, 90) if n % 3])
    scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert scores[0] == scores[1] == scores[2] and all(
        0 <= score <= 1 for score in scores.values()
    )


@pytest.mark.parametrize("marks, expected", [([], 0.5), ([(3, 1), (4, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, expected):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    model = fit_quality_model(docs_df, labels(spark, marks), feature_bits=12)
    assert_rows_equal(docs_df.select(model.score("text")).distinct(), [(expected,)])
