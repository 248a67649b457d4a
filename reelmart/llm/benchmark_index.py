"""A search index over a block of benchmark items, small enough to broadcast."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm import batches
from reelmart.llm.cgk import (
    EDIT_KINDS,
    UNKNOWN,
    RandomWalks,
    compute_edit_distances,
    with_edited_ends,
    with_random_edits,
)

# Keep ASCII alphanumerics and all non-ASCII bytes; map every other byte to a space.
_WORD_BYTES = np.array(
    [n if n > 127 or chr(n).isalnum() else 32 for n in range(256)], np.uint8
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_LENGTH_GROWTH = 1.25
_RECALL_TRIALS = 600
_MAX_WALKS = 512
_MAX_CELLS_PER_BATCH = 1 << 21
# Scan forward from the first word of a match and backward from its last.
_DIRECTIONS = (1, -1)


@dataclass(frozen=True)
class Matching:
    """Settings for fuzzy matching against benchmark items.

    A passage matches if its word-level edit distance is at most ``max_edit_share`` of the item's
    length, rounded down. Items shorter than ``min_words`` are too short to indicate contamination.
    Each signature samples ``sampled`` positions. Walks are added until recall on synthetic matches
    with the maximum number of edits reaches ``target_recall`` for all four edit patterns: scattered
    edits, and contiguous substitutions, insertions or deletions near both ends. Exact matches and
    matches with a single contiguous run of edits are always found, and every result is verified.
    """

    max_edit_share: float = 0.2
    min_words: int = 5
    target_recall: float = 0.95
    sampled: int = 4
    seed: int = 0


@dataclass(frozen=True)
class _HashFilter:
    """An approximate membership filter for 32-bit hashes; false positives are possible."""

    table: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> Self:
        hash_filter = cls(np.zeros(1 << min((32 * hashes.size).bit_length(), 23), bool))
        hash_filter.table[hash_filter._slots(hashes)] = True
        return hash_filter

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self.table.take(self._slots(hashes))

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint32(33 - len(self.table).bit_length())


@dataclass(frozen=True)
class _LengthBucket:
    """Items of similar length, indexed by the signatures of their prefix and suffix windows."""

    walks: RandomWalks
    shortest: int
    longest: int
    max_edits: int
    pairs: _HashFilter
    known: _HashFilter
    signatures: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark items encoded as word IDs, with the LSH signatures of their embeddings."""

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    classes: list[_LengthBucket]

    @classmethod
    def build(cls, texts: pa.Array, settings: Matching) -> Self:
        """Index non-null texts, identifying each item by its position in ``texts``."""
        words, offsets = tokenize_words(texts)
        words = words.dictionary_encode()
        word_ids = words.indices.to_numpy() + 1
        lengths = np.diff(offsets)
        max_edits = np.floor(lengths * settings.max_edit_share + 1e-9).astype(np.int64)
        index = cls(words.dictionary, word_ids, offsets, max_edits, [])
        min_length = max(settings.min_words, 2)
        while min_length <= lengths.max(initial=0):
            next_min_length = max(int(min_length * _LENGTH_GROWTH), min_length + 1)
            item_ids = np.flatnonzero(
                (lengths >= min_length) & (lengths < next_min_length)
            )
            if len(item_ids):
                index.classes.append(index._size_class(item_ids, min_length, settings))
            min_length = next_min_length
        return index

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return sorted (text index, item index, min edit distance) rows, one per matching pair."""
        words, offsets = tokenize_words(texts)
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        bigrams = _hash_bigrams(word_ids)
        results = [np.empty((0, 3), np.int64)]
        for bucket in self.classes:
            for direction, starts in _iter_candidate_starts(
                bucket, word_ids, offsets, bigrams
            ):
                windows = _extract_windows(
                    word_ids, offsets, direction, starts, bucket.walks.width
                )
                for window_ids, item_ids in self._proposals(bucket, windows):
                    results += self._verify(
                        word_ids, offsets, direction, starts[window_ids], item_ids
                    )
        matches = np.unique(np.concatenate(results), axis=0)
        return matches[np.unique(matches[:, :2], axis=0, return_index=True)[1]]

    def _proposals(
        self, bucket: _LengthBucket, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of window and item indices for candidate pairs that share a signature."""
        signatures = bucket.walks.signatures(windows)
        window_ids, table_ids = np.nonzero(bucket.known.holds(signatures))
        low, high = (
            np.searchsorted(bucket.signatures, signatures[window_ids, table_ids], side)
            for side in ("left", "right")
        )
        counts = high - low
        for batch in batches.slice_by_size(counts, _MAX_CELLS_PER_BATCH):
            item_ids = bucket.items[batches.concat_ranges(low[batch], counts[batch])]
            pair_keys = (
                np.repeat(window_ids[batch], counts[batch]) * len(self.budgets)
                + item_ids
            )
            yield np.divmod(np.unique(pair_keys), len(self.budgets))

    def _verify(
        self,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        direction: int,
        starts: np.ndarray,
        item_ids: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Verify each candidate item by exact edit distance to the passage around its window."""
        lengths = self.offsets[item_ids + 1] - self.offsets[item_ids]
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            max_edits = int(self.budgets[item_ids[indices[0]]])
            for batch in np.array_split(
                indices, len(indices) * length // _MAX_CELLS_PER_BATCH + 1
            ):
                item_words = self.words[
                    self.offsets[item_ids[batch], None] + np.arange(length)
                ]
                passages = _extract_windows(
                    word_ids,
                    offsets,
                    direction,
                    starts[batch],
                    length + 2 * max_edits,
                    2 * max_edits,
                )
                distances = compute_edit_distances(item_words[:, ::direction], passages)
                text_ids = np.searchsorted(offsets, starts[batch], "right") - 1
                yield np.column_stack([text_ids, item_ids[batch], distances])[
                    distances <= max_edits
                ]

    def _size_class(
        self, item_ids: np.ndarray, min_length: int, settings: Matching
    ) -> _LengthBucket:
        """Build a length bucket with enough walks to reach the target recall.

        A walk rarely realigns after a contiguous run of edits. The window is therefore half the
        length left after the maximum number of edits, so any single run leaves one window intact.
        """
        rng = np.random.default_rng([settings.seed, min_length])
        items = [self.words[self.offsets[i] : self.offsets[i + 1]] for i in item_ids]
        max_edits = self.budgets[item_ids].tolist()
        width = min(len(item) - edits + 1 for item, edits in zip(items, max_edits)) // 2
        windows = _extract_end_windows(items, width)
        trial_indices = rng.integers(len(item_ids), size=_RECALL_TRIALS)
        end_edit_fns = (
            partial(with_edited_ends, kind=kind, width=width) for kind in EDIT_KINDS
        )
        trials = [
            _extract_end_windows(
                (edit_fn(items[i], max_edits[i], rng) for i in trial_indices), width
            )
            for edit_fn in (with_random_edits, *end_edit_fns)
        ]
        num_walks, num_positions = 1, settings.sampled
        while True:
            walks = RandomWalks.draw(width, num_walks, num_positions, rng)
            expected = _compute_signatures(walks, windows[trial_indices])
            recalls = (
                (_compute_signatures(walks, trial) == expected).any(axis=1).mean()
                for trial in trials
            )
            if all(recall >= settings.target_recall for recall in recalls):
                break
            if num_walks < _MAX_WALKS:
                num_walks += -(-num_walks // 2)
            elif num_positions > 1:
                num_walks, num_positions = 1, num_positions - 1
            else:
                raise ValueError(
                    "no number of walks reaches this recall with so many edits"
                )
        signatures = _compute_signatures(walks, windows)
        order = np.argsort(signatures, axis=None, kind="stable")
        return _LengthBucket(
            walks,
            min_length,
            max(map(len, items)),
            max(max_edits),
            _HashFilter.of(np.concatenate([_hash_bigrams(item) for item in items])),
            _HashFilter.of(signatures),
            signatures.ravel()[order],
            item_ids[order // signatures.shape[1]].astype(np.int32),
        )


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lowercase words made of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    data, offsets = batches.get_text_buffers(normalized)
    return batches.split_words(
        batches.build_binary_array(_WORD_BYTES[data], offsets).view(pa.string())
    )


def _iter_candidate_starts(
    bucket: _LengthBucket,
    word_ids: np.ndarray,
    offsets: np.ndarray,
    bigrams: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(direction, starts)`` batches of the positions where a match could start.

    An edit changes at most two bigrams, so a span with too few of the items' bigrams cannot begin
    or end a match and need not be embedded. Passages repeated within a text are deduplicated per
    batch. A span may extend past either end of a text, since a match can be shorter than its item.
    """
    span = bucket.shortest - 1
    hit_counts = np.zeros(len(word_ids) + 2 * span, np.int32)
    hit_counts[span + 1 : span + 1 + len(bigrams)] = bucket.pairs.holds(bigrams)
    np.cumsum(hit_counts, out=hit_counts)
    margin = 2 * bucket.max_edits
    span_ends = np.flatnonzero(hit_counts[span:] - hit_counts[:-span] >= span - margin)
    starts_by_direction = (
        span_ends[span_ends >= span] - span,
        span_ends[span_ends < len(word_ids)],
    )
    multipliers = batches.splitmix64(np.arange(bucket.longest + 2 * margin) + 1).view(
        np.int64
    )
    for direction, starts in zip(_DIRECTIONS, starts_by_direction):
        for batch in _iter_batches(
            starts, max(bucket.walks.coins.size, len(multipliers))
        ):
            passages = _extract_windows(
                word_ids, offsets, direction, batch, bucket.longest + margin, margin
            )
            dedup_keys = passages @ multipliers + np.searchsorted(
                offsets, batch, "right"
            )
            yield direction, batch[np.unique(dedup_keys, return_index=True)[1]]


def _extract_end_windows(items: Iterable[Sequence[int]], width: int) -> np.ndarray:
    return np.array(
        [[item[::direction][:width] for direction in _DIRECTIONS] for item in items]
    )


def _compute_signatures(walks: RandomWalks, windows: np.ndarray) -> np.ndarray:
    """Return one row per item with the signatures of its prefix and suffix windows."""
    window_batches = _iter_batches(windows.reshape(-1, walks.width), walks.coins.size)
    return np.concatenate(
        [walks.signatures(batch) for batch in window_batches]
    ).reshape(len(windows), -1)


def _iter_batches(rows: np.ndarray, cells_per_row: int) -> Iterator[np.ndarray]:
    batch_size = max(_MAX_CELLS_PER_BATCH // cells_per_row, 1)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _extract_windows(
    word_ids: np.ndarray,
    offsets: np.ndarray,
    direction: int,
    starts: np.ndarray,
    lookahead: int,
    lookbehind: int = 0,
) -> np.ndarray:
    """Return the word IDs around each start, padded beyond the boundaries of its text."""
    next_text_ids = np.searchsorted(offsets, starts, "right")[:, None]
    positions = starts[:, None] + direction * np.arange(-lookbehind, lookahead)
    in_bounds = (positions >= offsets[next_text_ids - 1]) & (
        positions < offsets[next_text_ids]
    )
    return np.where(in_bounds, word_ids.take(positions, mode="clip"), UNKNOWN)


def _hash_bigrams(word_ids: np.ndarray) -> np.ndarray:
    unsigned_ids = word_ids.astype(np.uint32)
    return (unsigned_ids[:-1] * np.uint32(0x9E3779B1) + unsigned_ids[1:]) * np.uint32(
        0x85EBCA6B
    )
