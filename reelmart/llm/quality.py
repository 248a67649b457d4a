"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Spark computes each n-gram's document frequency per class over all labelled documents. The log-count
ratio scales the n-gram's indicator, and a hinge-loss model is fitted to the scaled indicators of a
bounded sample. Scoring is a single pass over the full texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelmart.llm import batches
from reelmart.llm.frames import broadcast_if_small, select_texts
from reelmart.llm.ngrams import ngram_indicators
from reelmart.llm.svm import SparseRow, fit_hinge, fit_sigmoid
from reelmart.sources.scratch import checkpoint, checkpoint_scope

DEFAULT_THRESHOLD = 0.3

# An n-gram that occurs in only one document does not generalize.
_MIN_DOCUMENTS = 2
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Linear model for the log odds of label 1 over a text's L2-normalized n-gram ``ratios``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null or empty texts are scored on the bias alone."""
        return batches.map_texts(self._score_texts, text, "double", batches.MEGABYTE)

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        row_indices, features = ngram_indicators(
            texts, len(self.ratios).bit_length() - 1
        )
        values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.bincount(row_indices, values * values, len(texts)))
        dot_products = np.bincount(
            row_indices, values * self.weights[features], len(texts)
        )
        log_odds = dot_products / np.maximum(norms, 1) + self.bias
        return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_bits: int = 20,
    cost: float = 1.0,
    max_sample_rows: int = 8_000,
    max_sample_features: int = 10_000_000,
) -> QualityModel:
    """Train on the documents labelled 1 or 0 in ``labels`` (``doc_id, label``).

    Other labels, null ids and ids with conflicting labels are ignored. Examples are deduplicated by
    text and label. The hinge-loss model is fitted on a hash-based sample of at most
    ``max_sample_rows`` documents and ``max_sample_features`` indicators in total. Only that sample
    and one pair of counts per feature are collected to the driver. If the sample lacks either
    class, every text is scored with the smoothed positive rate.
    """
    with checkpoint_scope(docs.sparkSession):
        examples = checkpoint(_build_training_examples(docs, labels, feature_bits))
        ratios = _log_count_ratios(examples, 1 << feature_bits)
        sample = _sample_examples(examples, max_sample_rows, max_sample_features)
    targets = sample["label"].to_numpy() * 2 - 1
    positive_count = int(np.sum(targets > 0))
    negative_count = int(np.sum(targets < 0))
    if not positive_count or not negative_count:
        return QualityModel(
            ratios,
            np.zeros_like(ratios),
            np.log((positive_count + 1) / (negative_count + 1)),
        )

    indicators = (
        np.frombuffer(encoded.as_py(), np.int32) for encoded in sample["features"]
    )
    rows = [_scale_features(features, ratios) for features in indicators]
    fit = partial(fit_hinge, width=len(ratios), cost=cost)
    weights, bias = fit(rows, targets)
    # Calibrate probabilities on out-of-fold margins, unless a class has fewer examples than there
    # are folds. The folds are stratified by class.
    margins = np.array([weights[features] @ values + bias for features, values in rows])
    if min(positive_count, negative_count) >= _CALIBRATION_FOLDS:
        folds = np.argsort(np.argsort(targets, kind="stable")) % _CALIBRATION_FOLDS
        for fold in range(_CALIBRATION_FOLDS):
            train_idx, val_idx = np.flatnonzero(folds != fold), np.flatnonzero(
                folds == fold
            )
            fold_weights, fold_bias = fit(
                [rows[i] for i in train_idx], targets[train_idx]
            )
            margins[val_idx] = [
                fold_weights[rows[i][0]] @ rows[i][1] + fold_bias for i in val_idx
            ]
    slope, intercept = fit_sigmoid(margins, targets)
    return QualityModel(ratios, slope * weights, slope * bias + intercept)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores at least the threshold."""
    return docs.filter(model.score("text") >= threshold)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, feature_bits: int
) -> DataFrame:
    """Return ``draw, label, size, features`` per distinct labelled text; ``draw`` is a hash."""
    consistent_labels = checkpoint(
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            expr("int(min(label)) AS label"), expr("min(label) = max(label) AS agreed")
        )
        .filter("agreed")
        .drop("agreed")
    )

    def featurize(texts: pa.Array) -> pa.Array:
        row_indices, features = ngram_indicators(texts, feature_bits)
        byte_lengths = (
            np.bincount(row_indices, minlength=len(texts)) * features.itemsize
        )
        return batches.build_binary_array(
            features, batches.lengths_to_offsets(byte_lengths)
        )

    labelled_df = select_texts(docs).join(
        broadcast_if_small(consistent_labels), "doc_id"
    )
    deduped_df = labelled_df.selectExpr(
        "xxhash64(text, label) AS draw", "label", "text"
    ).distinct()
    features = batches.map_texts(featurize, "text", "binary", batches.MEGABYTE).alias(
        "features"
    )
    return deduped_df.select("draw", "label", features).withColumn(
        "size", expr("length(features) div 4")
    )


def _log_count_ratios(examples: DataFrame, width: int) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of positive to negative documents."""

    def count_features(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * width, np.int64)
        for batch in batches.sliced(stream, "features", batches.MEGABYTE):
            features = batches.get_text_buffers(batch["features"])[0].view(np.int32)
            labels = np.repeat(batch["label"].to_numpy(), batch["size"].to_numpy())
            np.add.at(totals, labels * width + features, 1)
        indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": indices.astype(np.int32), "documents": totals[indices]}
        )

    partial_counts = examples.mapInArrow(count_features, "cell int, documents long")
    doc_freqs = (
        partial_counts.groupBy("cell")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.zeros((2, width))
    counts.ravel()[doc_freqs["cell"].to_numpy()] = doc_freqs["documents"].to_numpy()
    # Smooth in proportion to class size so that an unseen n-gram has a ratio of 1.
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    neg, pos = (counts + 2 * class_shares) / class_shares
    return np.where(counts.sum(axis=0) >= _MIN_DOCUMENTS, np.log(pos / neg), 0).astype(
        np.float32
    )


def _sample_examples(examples: DataFrame, max_rows: int, max_features: int) -> pa.Table:
    """Collect examples in ascending ``draw`` hash order, up to the row and feature limits."""
    candidates = (
        examples.select("draw", "size").orderBy("draw").limit(max_rows).toArrow()
    )
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_features
    ]
    is_sampled = col("draw") <= int(hashes[-1]) if len(hashes) else lit(False)
    return examples.filter(is_sampled).toArrow().sort_by("draw")


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> SparseRow:
    features = features[ratios[features] != 0]
    values = ratios[features]
    return features, values / max(float(np.linalg.norm(values)), 1)
