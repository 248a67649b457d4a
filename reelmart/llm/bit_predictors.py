"""Vectorized bit prediction for context mixing.

An event is a byte and its preceding context bytes, packed into one integer. Document-independent
predictions depend only on the event, so they are computed once per distinct event in a batch rather
than once per byte. Arrays have one row per event and one column per bit.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmart.llm.batches import lengths_to_offsets, splitmix64

# Context length of each predictor, in bytes.
ORDERS = (0, 1, 2, 3, 4)
# A gate combines the bit position with the log-scaled counts of the two longest contexts.
_CONFIDENCE_LEVELS = 8
NUM_GATES = 8 * _CONFIDENCE_LEVELS**2
# The adaptive probability map has one knot per partial byte and integer log odds within this bound.
MAX_LOG_ODDS = 12
NUM_KNOTS = 256 * (2 * MAX_LOG_ODDS + 2)

_MAX_ORDER = max(ORDERS)
# This byte never occurs in UTF-8. It pads the context before a text and marks the text's end.
_BOUNDARY_MARKER = b"\xff"
_PRIOR = np.float32(0.2)
_BIT_POSITIONS = np.arange(8)
# Lookup tables per byte value: its bits (MSB first), and each bit's prefix with a leading 1.
_BITS = (np.arange(256)[:, None] >> 7 - _BIT_POSITIONS & 1).astype(np.float32)
_PARTIAL_BYTES = np.arange(256, 512)[:, None] >> 8 - _BIT_POSITIONS


class MixerInputs(NamedTuple):
    """Per-bit predictor outputs and observed bits for a batch of events."""

    log_odds: np.ndarray
    gates: np.ndarray
    partial_bytes: np.ndarray
    bits: np.ndarray


def encode_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated events of all texts and the per-text offsets.

    Each text is ASCII-lowercased, its words are joined by single spaces, and an end marker is added.
    """
    normalized = [
        b" ".join(text.lower().split())
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) + 1 for text in normalized])
    buffer = (
        _BOUNDARY_MARKER * _MAX_ORDER
        + _BOUNDARY_MARKER.join(normalized)
        + _BOUNDARY_MARKER * 8
    )
    events = (
        np.ndarray(offsets[-1], "<i8", buffer, strides=1)
        & (1 << 8 * (_MAX_ORDER + 1)) - 1
    )
    # Mask the context of each text's first bytes so the previous text does not leak into it.
    for position in range(_MAX_ORDER - 1):
        indices = (offsets[:-1] + position)[np.diff(offsets) > position]
        events[indices] |= (1 << 8 * (_MAX_ORDER - position)) - 1
    return events, offsets


def extract_bits(events: np.ndarray) -> np.ndarray:
    """Return the bits of each event's target byte."""
    return _BITS[events >> 8 * _MAX_ORDER]


def compute_slots(events: np.ndarray, slot_count: int) -> np.ndarray:
    """Return the count table slot for each order and bit. ``slot_count`` must be a power of two."""
    contexts = [
        events >> 8 * (_MAX_ORDER - order) & (1 << 8 * order) - 1 for order in ORDERS
    ]
    hashes = splitmix64(np.array(contexts) * 8 + np.array(ORDERS)[:, None]).view(
        np.int64
    )
    return (
        hashes[:, :, None] + _PARTIAL_BYTES[events >> 8 * _MAX_ORDER] & slot_count - 1
    )


def predict(
    events: np.ndarray, counts: np.ndarray, leave_out: bool = False
) -> MixerInputs:
    """Compute each order's prediction from a table of zero and one counts.

    Set ``leave_out`` for events included in ``counts`` to get leave-one-out predictions. Otherwise
    the mixer would learn that a context seen only once always predicts correctly.
    """
    bits = extract_bits(events)
    bit_counts = counts.take(compute_slots(events, len(counts)), axis=0)
    zeros = bit_counts[..., 0] - leave_out * (1 - bits)
    ones = bit_counts[..., 1] - leave_out * bits
    _, exponents = np.frexp(zeros[-2:] + ones[-2:])
    lower_order_level, top_order_level = np.minimum(
        (exponents + 1) // 2, _CONFIDENCE_LEVELS - 1
    )
    gates = (
        lower_order_level * _CONFIDENCE_LEVELS + top_order_level
    ) * 8 + _BIT_POSITIONS
    log_odds = np.log((ones + _PRIOR) / (zeros + _PRIOR))
    return MixerInputs(log_odds, gates, _PARTIAL_BYTES[events >> 8 * _MAX_ORDER], bits)


def mix(inputs: MixerInputs, weights: np.ndarray) -> np.ndarray:
    """Return the clipped sum of the predictors' log odds, weighted according to each bit's gate."""
    mixed = sum(
        w.take(inputs.gates) * log_odds
        for w, log_odds in zip(weights.T, inputs.log_odds)
    )
    return np.clip(mixed, -MAX_LOG_ODDS, MAX_LOG_ODDS)


def locate_knots(
    inputs: MixerInputs, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower knot index and interpolation fraction for each mixed prediction."""
    floored = np.floor(mixed)
    knots = (
        inputs.partial_bytes * (NUM_KNOTS // 256)
        + floored.astype(np.int64)
        + MAX_LOG_ODDS
    )
    return knots, mixed - floored


def interpolate_corrections(
    inputs: MixerInputs, mixed: np.ndarray, corrections: np.ndarray
) -> np.ndarray:
    """Interpolate the additive log-odds correction for each mixed prediction and partial byte."""
    knots, fraction = locate_knots(inputs, mixed)
    return (
        corrections.take(knots) * (1 - fraction)
        + corrections.take(knots + 1) * fraction
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-log_odds))
