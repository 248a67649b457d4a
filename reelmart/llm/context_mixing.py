"""Score texts with online logistic context mixing, as used by the PAQ family of compressors.

Each bit is predicted from counts in several hashed contexts. A gate selects the weights that mix
these predictions, and an adaptive probability map (APM) refines the result. A final mixer adapts
online within each text and is reset for the next, so texts are scored independently.

Unlike a compressor, which reads a single stream, training is distributed. Counts are
order-independent, so Spark aggregates them over the whole corpus. The gated weights are trained
online in parallel streams that together cover every distinct event and its frequency, then merged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from reelmart.llm import batches
from reelmart.llm import bit_predictors as bit
from reelmart.llm.frames import coalesce_for_row_count, select_texts
from reelmart.sources.scratch import checkpoint, checkpoint_scope

# Each input byte expands to an 8-byte event, so process texts in small slices to limit memory.
_TEXT_SLICE_BYTES = 2 * batches.MEGABYTE
_EVENTS_PER_STREAM = 131_072
_EVENTS_PER_STEP = 2048
_MIN_STEPS = 32
# Regularization strength; keeps weights and corrections close to their initial values.
_REGULARIZATION = 8.0
# The final mixer updates its weights after each chunk of this many bytes.
_ADAPT_BYTES = 512
_ADAPT_RATE = np.float32(2e-4)
# Number of texts scored together, small enough for their current chunks to fit in the CPU cache.
_TEXTS_PER_BATCH = 16
_SCORE_SCHEMA = "struct<n_bytes long, log10_probability double, bits_per_byte double>"
_CELL_SCHEMA = "cell int, value double"


@dataclass(frozen=True)
class MixingModel:
    """A model with broadcast bit ``counts``, per-gate mixer ``weights`` and APM ``corrections``."""

    counts: Broadcast
    weights: np.ndarray
    corrections: np.ndarray

    def score(self, text_col: Column | str) -> Column:
        """Return a struct of ``n_bytes, log10_probability, bits_per_byte`` for each text.

        Scores cover the normalized text: ASCII-lowercased words joined by single spaces, plus an
        end marker. A null or empty text is scored as the end marker alone.
        """
        return batches.map_texts(
            self._score_texts, text_col, _SCORE_SCHEMA, _TEXT_SLICE_BYTES
        )

    def opinions(self, events: np.ndarray) -> np.ndarray:
        """Return the final mixer's inputs for each bit, as log odds of the observed value.

        The inputs are the refined mixture and the order-1 predictor, a fallback for
        out-of-distribution text.
        """
        log_odds = np.empty((2, len(events), 8), np.float32)
        for start in range(0, len(events), _EVENTS_PER_STEP):
            batch = slice(start, start + _EVENTS_PER_STEP)
            inputs = bit.predict(events[batch], self.counts.value)
            mixed = bit.mix(inputs, self.weights)
            refined = mixed + bit.interpolate_corrections(
                inputs, mixed, self.corrections
            )
            log_odds[:, batch] = np.stack([refined, inputs.log_odds[1]]) * (
                2 * inputs.bits - 1
            )
        return log_odds

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        events, offsets = bit.encode_events(texts)
        events = pa.array(events).dictionary_encode()
        log_odds = self.opinions(events.dictionary.to_numpy())
        event_ids = events.indices.to_numpy()
        code_lengths = _compute_code_lengths(log_odds, event_ids, offsets)
        columns = [
            np.diff(offsets),
            -code_lengths * math.log10(2),
            code_lengths / np.diff(offsets),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_bytes", "log10_probability", "bits_per_byte"]
        )


def fit_mixing_model(docs: DataFrame, max_table_bits: int = 22) -> MixingModel:
    """Fit a model on every byte of the documents. With no input, every bit has probability 0.5.

    The count table grows with the number of distinct events, up to ``2**max_table_bits`` slots of
    8 bytes; contexts with colliding hashes share slots. Nothing larger is collected or
    broadcast.
    """
    spark = docs.sparkSession
    with checkpoint_scope(spark):
        partial_counts = (
            select_texts(docs)
            .select("text")
            .mapInArrow(_count_events, "event long, n long")
        )
        events = checkpoint(partial_counts.groupBy("event").agg(F.sum("n").alias("n")))
        num_events = events.count()
        events = coalesce_for_row_count(events, num_events)
        slot_count = 1 << min((64 * num_events + 256).bit_length(), max_table_bits)
        count_table = _sum_and_collect(
            events.mapInArrow(partial(_count_bits, slot_count), _CELL_SCHEMA),
            2 * slot_count,
        )
        counts = spark.sparkContext.broadcast(
            count_table.astype(np.float32).reshape(-1, 2)
        )

        num_streams = num_events // _EVENTS_PER_STREAM + 1
        num_orders = len(bit.ORDERS)
        shape = (bit.NUM_GATES, num_orders, num_orders + 1)
        weight_stats = _train_over_streams(
            events, num_streams, partial(_learn_weights, counts), shape
        )
        # Merge the per-stream weights with a Hessian-weighted average.
        hessian = weight_stats[..., :-1] + _REGULARIZATION * np.eye(num_orders)
        weight_delta = np.linalg.solve(hessian, weight_stats[..., -1:])[..., 0]
        weights = (weight_delta + 1 / num_orders).astype(np.float32)

        train_fn = partial(_learn_corrections, counts, weights)
        errors, hessian = _train_over_streams(
            events, num_streams, train_fn, (2, bit.NUM_KNOTS)
        )
    corrections = np.clip(errors / (hessian + _REGULARIZATION), -1, 1).astype(
        np.float32
    )
    return MixingModel(counts, weights, corrections)


def _compute_code_lengths(
    log_odds: np.ndarray, event_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's code length in bits. Each chunk is scored before the mixer trains on it.

    Texts of similar length are batched and processed chunk by chunk, each with its own weights.
    """
    lengths = np.diff(offsets)
    windows = sliding_window_view(np.pad(event_ids, (0, _ADAPT_BYTES)), _ADAPT_BYTES)
    longest_first = np.argsort(-lengths)
    code_lengths = np.zeros(len(lengths))
    for text_ids in np.split(
        longest_first, range(_TEXTS_PER_BATCH, len(lengths), _TEXTS_PER_BATCH)
    ):
        weights = np.tile(np.float32([1, 0]), (len(text_ids), 1, 1))
        for start in range(0, lengths[text_ids].max(initial=0), _ADAPT_BYTES):
            text_ids = text_ids[lengths[text_ids] > start]
            weights = weights[: len(text_ids)]
            chunks = windows[offsets[text_ids] + start]
            inputs = (
                log_odds.take(chunks, axis=1)
                .reshape(2, len(text_ids), -1)
                .swapaxes(0, 1)
            )
            odds_against = -weights @ inputs
            np.exp(odds_against, out=odds_against)
            # Mask positions past the end of a text so they do not add to its code length.
            is_padding = (
                np.arange(start, start + _ADAPT_BYTES) >= lengths[text_ids, None]
            )
            odds_against.reshape(*chunks.shape, 8)[is_padding] = 0
            inverse_probs = odds_against + 1
            errors = np.divide(odds_against, inverse_probs, out=odds_against)
            products = inverse_probs.reshape(len(text_ids), 8, -1).prod(
                axis=1, dtype=np.float64
            )
            code_lengths[text_ids] += np.log2(products).sum(axis=1)
            weights = (weights + _ADAPT_RATE * (inputs @ errors.mT).mT).clip(-0.5, 1.5)
    return code_lengths


def _count_events(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice(texts: pa.Array) -> Iterator[pa.Array]:
        return map(pa.array, np.unique(bit.encode_events(texts)[0], return_counts=True))

    for batch in stream:
        event_counts = batches.aggregate_text_counts(
            count_slice, batch["text"], _TEXT_SLICE_BYTES
        )
        yield pa.record_batch(event_counts, ["event", "n"])


def _count_bits(
    slot_count: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count_table = np.zeros(2 * slot_count)
    for batch in stream:
        events = batch["event"].to_numpy()
        cells = 2 * bit.compute_slots(events, slot_count) + bit.extract_bits(
            events
        ).astype(np.int64)
        frequencies = np.broadcast_to(
            batch["n"].to_numpy().astype(np.float64)[:, None], cells.shape
        )
        np.add.at(count_table, cells.ravel(), frequencies.ravel())
    yield _to_sparse_batch(count_table)


def _learn_weights(counts: Broadcast, steps: Iterator[np.ndarray]) -> np.ndarray:
    """Train the mixer weights with one online Newton step per mini-batch.

    Return each gate's Hessian, concatenated with its product with the change in weights.
    """
    num_orders = len(bit.ORDERS)
    weights = np.full((bit.NUM_GATES, num_orders), 1 / num_orders)
    hessian = np.zeros((bit.NUM_GATES, num_orders, num_orders))
    for events, frequencies in steps:
        inputs = bit.predict(events, counts.value, leave_out=True)
        probs = bit.sigmoid(bit.mix(inputs, weights))
        errors, variances = frequencies[:, None] * [
            inputs.bits - probs,
            probs * (1 - probs),
        ]
        sum_by_gate = partial(
            np.bincount, inputs.gates.ravel(), minlength=bit.NUM_GATES
        )
        gradient = np.array(
            [sum_by_gate((errors * x).ravel()) for x in inputs.log_odds]
        ).T
        batch_hessian = [
            [sum_by_gate((variances * x_i * x_j).ravel()) for x_i in inputs.log_odds]
            for x_j in inputs.log_odds
        ]
        hessian += np.transpose(batch_hessian)
        step = np.linalg.solve(
            hessian + _REGULARIZATION * np.eye(num_orders), gradient[..., None]
        )[..., 0]
        # Clip the step: a confident misprediction has a large gradient but little curvature.
        weights += step / np.maximum(4 * np.abs(step).max(axis=1, keepdims=True), 1)
    return np.dstack([hessian, hessian @ (weights - 1 / num_orders)[..., None]])


def _learn_corrections(
    counts: Broadcast, weights: np.ndarray, steps: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the mixer's summed errors and Hessian terms at each APM knot."""
    totals = np.zeros((2, bit.NUM_KNOTS))
    for events, frequencies in steps:
        inputs = bit.predict(events, counts.value, leave_out=True)
        mixed = bit.mix(inputs, weights)
        probs = bit.sigmoid(mixed.astype(np.float64))
        knots, fraction = bit.locate_knots(inputs, mixed)
        for total, values in zip(totals, [inputs.bits - probs, probs * (1 - probs)]):
            for knot, knot_weight in (knots, 1 - fraction), (knots + 1, fraction):
                np.add.at(
                    total,
                    knot.ravel(),
                    (frequencies[:, None] * values * knot_weight).ravel(),
                )
    return totals


def _train_over_streams(
    events: DataFrame,
    num_streams: int,
    train_fn: Callable[[Iterator[np.ndarray]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Hash-partition events into bounded, shuffled streams, train on each and sum the results."""

    def train_stream(stream: pa.Table) -> pa.Table:
        event_counts = np.array([stream["event"].to_numpy(), stream["n"].to_numpy()])
        shuffled = event_counts[:, np.argsort(batches.splitmix64(event_counts[0]))]
        num_steps = min(len(stream), max(len(stream) // _EVENTS_PER_STEP, _MIN_STEPS))
        return pa.table(
            _to_sparse_batch(
                train_fn(iter(np.array_split(shuffled, num_steps, axis=1)))
            )
        )

    grouped = events.withColumn("stream", pmod(xxhash64("event"), num_streams)).groupBy(
        "stream"
    )
    return _sum_and_collect(
        grouped.applyInArrow(train_stream, _CELL_SCHEMA), math.prod(shape)
    ).reshape(shape)


def _to_sparse_batch(array: np.ndarray) -> pa.RecordBatch:
    cells = np.flatnonzero(array)
    return pa.record_batch(
        {"cell": cells.astype(np.int32), "value": array.ravel()[cells]}
    )


def _sum_and_collect(cells: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task sparse arrays in Spark and collect a dense array of length ``size``."""
    totals = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    array = np.zeros(size)
    array[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return array
