"""Similarity digests from statistically improbable features (after Roussev, 2010).

Entropy is computed over a sliding byte window and ranked by its frequency in the corpus. In each
run of neighbouring windows, the one with the rarest entropy gets a vote, and windows with enough
votes become the text's features. Selection depends only on nearby bytes, so it is robust to edits
elsewhere. Features are inserted into a chain of small Bloom filters, and the similarity of two
digests is measured by the bit overlap of their filters.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from reelmart.llm import batches
from reelmart.llm.frames import select_texts

WINDOW_BYTES = 32
# Must be a power of two.
NEIGHBOURS = 32
MIN_VOTES = 4
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
# Below this size, a single edit can change all of a text's features.
SHORT_TEXT_BYTES = 128
# Build run filters well above that size, so near-duplicates of a short text also have one.
_RUN_FILTER_THRESHOLD_BYTES = 2 * SHORT_TEXT_BYTES
_FILTER_BYTES = FILTER_BITS // 8

# A window's entropy is a constant minus the sum of c log c over its byte counts c. That sum,
# quantised in steps of 1/8, is its entropy class.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_CONCENTRATION = np.rint(8 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))).astype(np.int16)
_CONCENTRATION_DELTA = np.diff(_CONCENTRATION)
ENTROPY_CLASSES = int(_CONCENTRATION[-1]) + 1

# Process bytes in chunks that fit in the CPU cache, regardless of text length.
_CHUNK_BYTES = 1 << 16
_POSITION_BITS = 17
_RUN_BYTES = NEIGHBOURS + WINDOW_BYTES - 1
_FILTER_PAIRS_PER_BATCH = 1 << 14


def compute_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy classes by window count across the corpus, with 0 for the rarest.

    Ties are broken in favour of higher entropy. Digests are comparable only if they were computed
    with the same ranks.
    """

    def count_windows(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        class_counts = np.zeros(ENTROPY_CLASSES, np.int64)
        for batch in record_batches:
            data, offsets = batches.get_text_buffers(batch["text"])
            for start in range(0, len(data), _CHUNK_BYTES):
                classes = compute_entropy_classes(
                    data[start : start + _CHUNK_BYTES + WINDOW_BYTES - 1]
                )
                valid_mask = _within_one_text(
                    offsets, start, len(classes), WINDOW_BYTES
                )
                class_counts += np.bincount(
                    classes[valid_mask], minlength=ENTROPY_CLASSES
                )
        seen_classes = np.flatnonzero(class_counts)
        yield pa.record_batch(
            {"entropy": seen_classes, "windows": class_counts[seen_classes]}
        )

    counts_df = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_windows, "entropy long, windows long")
    )
    window_counts = dict(counts_df.groupBy("entropy").sum("windows").collect())
    order = np.argsort(
        [window_counts.get(class_id, 0) for class_id in range(ENTROPY_CLASSES)],
        kind="stable",
    )
    return np.argsort(order).astype(np.int32)


def compute_digest(text: Column | str, ranks: np.ndarray) -> Column:
    """Return the binary digest of a whole text: 256 bytes for every 160 distinct features.

    If a text is too short or uniform to have features, the whole text is used as its only feature.
    A text of 4 to 255 bytes also gets a run filter, containing all its 4-byte shingles, and a
    trailing marker byte. Null is treated as empty.
    """
    return batches.map_texts(
        partial(_compute_digests, ranks=ranks), text, "binary", batches.MEGABYTE
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, digest`` for every row, using entropy ranks computed from ``docs``."""
    return docs.select(
        "doc_id", compute_digest("text", compute_entropy_ranks(docs)).alias("digest")
    )


def compute_similarity(left: Column | str, right: Column | str) -> Column:
    """Compare two digests: 1 if they are equal, near 0 if unrelated, and null if either is null.

    The overlap of two filters is normalised to the correlation of their bits, which corrects for
    chance overlap. Each filter in either digest is scored by its best match in the other, and the
    result is the mean score, weighted by the number of set bits. If both digests have a run filter,
    only those are compared; otherwise any run filter is ignored.
    """

    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [_compute_pair_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return arrow_udf(compare, "double")(left, right)


def compute_entropy_classes(data: np.ndarray) -> np.ndarray:
    """Compute each window's entropy class incrementally as bytes enter and leave the window."""
    preceding_counts, following_counts = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_equal = (data[lag:] == data[:-lag]).view(np.uint8)
        preceding_counts[lag:] += is_equal
        following_counts[:-lag] += is_equal
    deltas = _CONCENTRATION_DELTA.take(preceding_counts)
    deltas[WINDOW_BYTES:] -= _CONCENTRATION_DELTA.take(following_counts[:-WINDOW_BYTES])
    return np.cumsum(deltas, dtype=np.int16)[WINDOW_BYTES - 1 :]


def find_feature_positions(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return feature start positions in the concatenated texts. Ties go to the leftmost window."""
    positions = [np.empty(0, np.int64)]
    for chunk_start in range(0, len(data), _CHUNK_BYTES):
        start = max(chunk_start - NEIGHBOURS + 1, 0)
        classes = compute_entropy_classes(
            data[start : chunk_start + _CHUNK_BYTES + _RUN_BYTES - 1]
        )
        min_keys = ranks.take(classes) << _POSITION_BITS | np.arange(
            len(classes), dtype=np.int32
        )
        for power in range(NEIGHBOURS.bit_length() - 1):
            min_keys = np.minimum(min_keys[: -(1 << power)], min_keys[1 << power :])
        votes = min_keys[_within_one_text(offsets, start, len(min_keys), _RUN_BYTES)]
        selected = (
            np.flatnonzero(np.bincount(votes & (1 << _POSITION_BITS) - 1) >= MIN_VOTES)
            + start
        )
        positions.append(
            selected[
                (selected >= chunk_start) & (selected < chunk_start + _CHUNK_BYTES)
            ]
        )
    return np.concatenate(positions)


def _within_one_text(
    offsets: np.ndarray, start: int, num_windows: int, width: int
) -> np.ndarray:
    """Return a mask of the ``width``-byte windows from ``start`` that cross no text boundary."""
    valid_mask = np.ones(num_windows, bool)
    first, last = np.searchsorted(offsets, [start, start + num_windows + width])
    for boundary in (offsets[first:last] - start).tolist():
        valid_mask[max(boundary - width + 1, 0) : boundary] = False
    return valid_mask


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, offsets = batches.get_text_buffers(texts)

    def hash_features(
        positions: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        step = min(width, 8)
        uint_view = np.ndarray(
            max(len(data) - step + 1, 0), f"<u{step}", data, strides=1
        )
        hashes = np.full(len(positions), width, np.uint64)
        for byte_offset in range(0, width, step):
            hashes = batches.splitmix64(hashes + uint_view[positions + byte_offset])
        return np.searchsorted(offsets, positions, "right") - 1, hashes

    text_indices, hashes = hash_features(
        find_feature_positions(data, offsets, ranks), WINDOW_BYTES
    )
    featureless_rows = np.setdiff1d(np.arange(len(texts)), text_indices)
    text_hashes = (
        xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
        for row in featureless_rows
    )
    text_indices, hashes = np.append(text_indices, featureless_rows), np.append(
        hashes, np.fromiter(text_hashes, np.uint64)
    )
    unique_indices = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    )
    unique_indices = unique_indices[
        np.argsort(text_indices[unique_indices], kind="stable")
    ]
    lengths = np.diff(offsets)
    run_starts = batches.concat_ranges(
        offsets[:-1],
        np.maximum(lengths - 3, 0) * (lengths < _RUN_FILTER_THRESHOLD_BYTES),
    )
    chains = _build_chained_filters(
        text_indices[unique_indices], hashes[unique_indices]
    )
    return pc.binary_join_element_wise(
        chains, _build_run_filters(*hash_features(run_starts, 4), len(texts)), b""
    )


def _build_chained_filters(text_indices: np.ndarray, hashes: np.ndarray) -> pa.Array:
    """Insert each text's features in order, starting a new filter whenever one is full."""
    feature_counts = np.bincount(text_indices)
    chain_offsets = batches.lengths_to_offsets(-(-feature_counts // FILTER_FEATURES))
    filter_indices = (
        chain_offsets[text_indices]
        + batches.concat_ranges(np.zeros_like(feature_counts), feature_counts)
        // FILTER_FEATURES
    )
    return batches.build_binary_array(
        _build_bloom_filters(chain_offsets[-1], filter_indices, hashes),
        chain_offsets * _FILTER_BYTES,
    )


def _build_run_filters(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> pa.Array:
    """Return a run filter and marker byte per text, or empty bytes if it has no shingle hashes."""
    filter_offsets = batches.lengths_to_offsets(
        np.bincount(text_indices, minlength=num_texts) > 0
    )
    padded_filters = np.pad(
        _build_bloom_filters(filter_offsets[-1], filter_offsets[text_indices], hashes),
        [(0, 0), (0, 1)],
    )
    return batches.build_binary_array(
        padded_filters, filter_offsets * (_FILTER_BYTES + 1)
    )


def _build_bloom_filters(
    num_filters: int, filter_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return one row of bytes per Bloom filter; ``filter_indices`` maps each hash to its filter."""
    bits = np.zeros(num_filters * FILTER_BITS, bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices * FILTER_BITS + bit_indices.view(np.int64)] = True
    return np.packbits(bits).reshape(num_filters, _FILTER_BYTES)


def _iter_comparable_filters(*digests: bytes) -> Iterator[np.ndarray]:
    """Yield the run filters if both digests have one, otherwise their chained filters."""
    run_filter_flags = [len(digest) % _FILTER_BYTES for digest in digests]
    for digest, has_run_filter in zip(digests, run_filter_flags):
        filters = np.frombuffer(digest, np.uint64, len(digest) // 8).reshape(
            -1, FILTER_BITS // 64
        )
        yield (
            filters[-1:]
            if all(run_filter_flags)
            else filters[: len(filters) - has_run_filter]
        )


def _compute_pair_similarity(left: bytes, right: bytes) -> float:
    if left == right:
        return 1.0
    a, b = _iter_comparable_filters(left, right)
    a_density, b_density = (
        np.bitwise_count(filters).sum(axis=1) / FILTER_BITS for filters in (a, b)
    )
    a_best = np.zeros(len(a))
    b_best = np.zeros(len(b))
    batch_size = max(_FILTER_PAIRS_PER_BATCH // len(b), 1)
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(a), batch_size)
    ):
        overlap = np.bitwise_count(a[rows, None] & b).sum(axis=2) / FILTER_BITS
        expected = a_density[rows, None] * b_density
        correlation = (overlap - expected) / np.sqrt(
            expected * (1 - a_density[rows, None]) * (1 - b_density)
        )
        a_best[rows] = correlation.max(axis=1, initial=0)
        b_best = np.maximum(b_best, correlation.max(axis=0))
    return min(
        float(
            (a_best @ a_density + b_best @ b_density)
            / (a_density.sum() + b_density.sum())
        ),
        1.0,
    )
