"""Array helpers for operators that process Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

MEGABYTE = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    if len(sizes):
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        split_points = np.flatnonzero(np.diff(starts // limit)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split non-null texts into slices of about ``max_bytes`` to bound a task's memory usage."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def release_memory() -> None:
    """Release unused Arrow memory so reused workers don't hold their peak usage in later stages."""
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
    max_bytes: int,
) -> Column:
    """Apply ``func`` to a text column in slices via an Arrow UDF, treating nulls as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [func(texts[rows]) for rows in iter_text_slices(texts, max_bytes)]
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)(coalesce(text_col, lit("")))


def sliced(
    record_batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about ``max_bytes`` of a non-null column."""
    for batch in record_batches:
        yield from (batch[rows] for rows in iter_text_slices(batch[column], max_bytes))
        release_memory()


def aggregate_text_counts(
    count_fn: Callable[[pa.Array], Iterable[pa.Array]], texts: pa.Array, max_bytes: int
) -> list[pa.Array]:
    """Apply ``count_fn`` to slices of texts and return the distinct values and total counts."""
    partial_counts = (
        count_fn(texts[rows]) for rows in iter_text_slices(texts, max_bytes)
    )
    values, counts = map(pa.concat_arrays, zip(*partial_counts))
    values = values.dictionary_encode()
    totals = np.bincount(values.indices.to_numpy(), counts.to_numpy()).astype(np.int64)
    release_memory()
    return [values.dictionary, pa.array(totals)]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`get_text_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets, from 0 to the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_empty = pc.binary_length(words).to_numpy() == 0
    if not is_empty.any():
        return words, offsets.astype(np.int64)
    return words.filter(~is_empty), offsets - np.searchsorted(
        np.flatnonzero(is_empty), offsets
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
