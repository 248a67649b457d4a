"""Locality-sensitive hashing for edit distance over windows of word IDs.

The embedding of Chakraborty, Goldenberg and Koucky (2016) is a random walk over a window. Each step
emits the word at the pointer, and a random bit that depends only on the step and that word decides
whether the pointer advances. Walks over two windows that differ by an edit diverge but tend to
realign, so a small edit distance maps to a small Hamming distance. Sampling a few positions of the
embedding then gives a signature that similar windows are likely to share.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from reelmart.llm.batches import splitmix64

# ID for words outside the benchmark vocabulary and for padding past the end of a window.
UNKNOWN = 0
SAMPLES_PER_WALK = 8
# (words removed, words inserted) for a substitution, an insertion and a deletion.
EDIT_KINDS = ((1, 1), (0, 1), (1, 0))


@dataclass(frozen=True)
class RandomWalks:
    """Random walks for fixed-width windows, and the positions sampled from each walk."""

    width: int
    coins: np.ndarray
    places: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(
        cls, width: int, num_walks: int, num_positions: int, source: np.random.Generator
    ) -> Self:
        """Draw a hash multiplier per step and walk, and ``num_positions`` positions per signature.

        The pointer advances on about half of the steps. The embedding ends before most walks leave
        the window, since padding carries no information. Each signature samples one position from
        each segment of the walk.
        """
        num_steps = max(round(1.75 * width), num_positions)
        step_multipliers = (
            source.integers(1 << 32, size=(num_steps, num_walks, 1), dtype=np.uint32)
            | 1
        )
        bounds = (
            np.arange(num_positions + 1)[:, None, None] * num_steps // num_positions
        )
        positions = source.integers(
            bounds[:-1], bounds[1:], (num_positions, SAMPLES_PER_WALK, num_walks)
        )
        signature_multipliers = (
            source.integers(1 << 32, size=(*positions.shape, 1), dtype=np.uint32) | 1
        )
        return cls(width, step_multipliers, positions, signature_multipliers)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the hashes of the emitted words, with shape (steps, walks, windows)."""
        num_steps, num_walks, _ = self.coins.shape
        padded = np.full((len(windows), num_steps), UNKNOWN)
        padded[:, : self.width] = windows[:, : self.width]
        word_hashes = splitmix64(padded + 1).astype(np.uint32)
        pointers = np.tile(np.arange(len(windows)) * num_steps, (num_walks, 1))
        embeddings = np.empty((num_steps, num_walks, len(windows)), np.uint32)
        for step, multipliers in enumerate(self.coins):
            word_hashes.take(pointers, out=embeddings[step], mode="clip")
            pointers += (embeddings[step] * multipliers).view(np.int32) < 0
        return embeddings

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of signatures for each window of word IDs."""
        embeddings = self.embed(windows)
        sampled = embeddings[self.places, np.arange(embeddings.shape[1])]
        return (
            (sampled * self.factors)
            .sum(axis=0, dtype=np.uint32)
            .reshape(-1, len(windows))
            .T
        )


def compute_edit_distances(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the minimum edit distance between each item and any contiguous span of its passage."""
    columns = np.arange(passages.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(items), len(columns)), np.int32)
    for words in items.T:
        next_costs = costs + 1
        np.minimum(
            next_costs[:, 1:],
            costs[:, :-1] + (passages != words[:, None]),
            out=next_costs[:, 1:],
        )
        costs = np.minimum.accumulate(next_costs - columns, axis=1) + columns
    return costs.min(axis=1)


def with_random_edits(
    item: np.ndarray, edits: int, source: np.random.Generator
) -> list[int]:
    """Return a copy with ``edits`` substitutions, insertions or deletions at random positions."""
    words = item.tolist()
    for position in sorted(
        source.choice(len(item), edits, replace=False).tolist(), reverse=True
    ):
        num_removed, num_inserted = EDIT_KINDS[source.integers(len(EDIT_KINDS))]
        words[position : position + num_removed] = [UNKNOWN] * num_inserted
    return words


def with_edited_ends(
    item: np.ndarray,
    edits: int,
    source: np.random.Generator,
    kind: tuple[int, int],
    width: int,
) -> list[int]:
    """Return a copy with two contiguous runs of edits, one within ``width`` words of each end."""
    words, (num_removed, num_inserted) = item.tolist(), kind
    for run_length in edits // 2, edits - edits // 2:
        start = source.integers(max(width - run_length, 0) + 1)
        words[start : start + num_removed * run_length] = [UNKNOWN] * (
            num_inserted * run_length
        )
        words.reverse()
    return words
