"""Hashed n-gram indicator features for words and word shapes."""

import string

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelmart.llm import batches

WORD_GRAMS = 2
SHAPE_GRAMS = 4

# Byte classes: lowercase (including non-ASCII), uppercase or digit. Other bytes map to themselves.
_CHAR_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)
# An odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_indicators(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``(text index, feature)`` pairs; features are below ``2**bits``.

    Words retain case and punctuation. A word's shape is its byte classes with runs collapsed
    (``Hello,`` becomes ``Aa,``), plus whether it repeats the previous word. Unlike word features,
    shapes generalise to unseen words and languages, capturing all-caps text, menus, symbol noise
    and keyword stuffing.
    """
    words, offsets = batches.split_words(texts)
    text_indices = batches.offsets_to_segment_ids(offsets)
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    shapes = _word_shapes(words.dictionary).dictionary_encode()
    shape_hashes = ~_hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        word_ids
    ]
    shape_hashes[1:] += (word_ids[1:] == word_ids[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )

    word_hashes = _hash_strings(words.dictionary)[word_ids]
    pairs = []
    for token_hashes, max_n in (word_hashes, WORD_GRAMS), (shape_hashes, SHAPE_GRAMS):
        ngram_hashes = np.zeros(len(token_hashes) + 1, np.uint64)
        for token_offset in range(max_n):
            ngram_hashes = (
                ngram_hashes[:-1] + token_hashes[token_offset:]
            ) * _HASH_MULTIPLIER
            features = (ngram_hashes >> np.uint64(64 - bits)).view(np.int64)
            valid_mask = (
                text_indices[token_offset:] == text_indices[: len(ngram_hashes)]
            )
            pairs.append((text_indices[token_offset:] << bits | features)[valid_mask])
    sorted_pairs = np.sort(np.concatenate(pairs))
    unique_pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) != 0]
    return unique_pairs >> bits, (unique_pairs & (1 << bits) - 1).astype(np.int32)


def _word_shapes(words: pa.Array) -> pa.Array:
    data, offsets = batches.get_text_buffers(words)
    classes = _CHAR_CLASSES[data]
    is_run_start = np.ones(len(classes), bool)
    is_run_start[1:] = classes[1:] != classes[:-1]
    is_run_start[offsets[:-1]] = True
    return batches.build_binary_array(
        classes[is_run_start], batches.lengths_to_offsets(is_run_start)[offsets]
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
