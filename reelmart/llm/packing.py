"""Best-fit packing of document pieces into training sequences, planned on a length histogram.

Pieces of equal length are interchangeable in best-fit decreasing, so only their counts are needed.
The plan is built from at most ``capacity`` counts, and its size depends on the capacity, not on the
corpus. Each piece is then assigned a slot based on its rank among the pieces of the same length.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from reelmart.llm.frames import typed_literal, create_literal_df
from reelmart.schemas import quoted
from reelmart.sources.scratch import checkpoint

# Pieces are ranked in salted slices. These limit the approximate slice count and target slice size.
_MAX_SLICES = 65_536
_MIN_SLICE_ROWS = 256


class Placement(NamedTuple):
    """Slots in consecutive sequences for pieces of one length, starting at ``first_rank``.

    Each of the ``sequences`` holds ``copies`` contiguous pieces, beginning at ``offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    copies: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same layout and remaining capacity."""

    free: int
    first: int
    size: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    The best-fitting sequence remains the best fit until it has no room for another piece, so a
    whole run of sequences is filled in one step. Each length adds only a few runs, regardless of
    its count.
    """
    runs: list[_SequenceRun] = []
    plan: list[Placement] = []
    sequence_count = 0
    for length, piece_count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < piece_count:
            remaining = piece_count - rank
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                run = runs.pop(best_fit_index)
            else:
                run = _SequenceRun(
                    capacity, sequence_count, -(-remaining // (capacity // length))
                )
                sequence_count += run.size
            copies = min(run.free // length, remaining)
            used = min(run.size, remaining // copies)
            plan.append(
                Placement(length, rank, run.first, used, copies, capacity - run.free)
            )
            insort(runs, _SequenceRun(run.free - copies * length, run.first, used))
            if used < run.size:
                insort(runs, _SequenceRun(run.free, run.first + used, run.size - used))
            rank += used * copies
    return plan


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    id_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal
    length are assigned slots by ``id_columns``, with a hash of the whole row as the tiebreaker;
    duplicate rows each get a slot. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and all others are preserved. Raises ``ValueError`` if a length is null or out of range.
    """
    pieces_df = checkpoint(pieces.drop("sequence_id", "offset"))
    valid_length = expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = dict.fromkeys(Placement._fields, "bigint")
    plan_df = create_literal_df(
        pieces.sparkSession, schema, plan_best_fit(histogram, capacity)
    )
    join_expr = "item.length = length AND rank - first_rank BETWEEN 0 AND sequences * copies - 1"
    assigned_df = _rank_within_length(pieces_df, histogram, id_columns).join(
        broadcast(plan_df), expr(join_expr)
    )
    return assigned_df.selectExpr(
        "item.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "`offset` + (rank - first_rank) % copies * length AS `offset`",
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], id_columns: Sequence[str]
) -> DataFrame:
    """Return each row as ``item``, with its zero-based ``rank`` among rows of the same length.

    Frequent lengths are salted into multiple slices to avoid skew in the sort. The broadcast table
    of each slice's starting rank has at most ``_MAX_SLICES`` rows plus one per length.
    """
    slice_rows = max(_MIN_SLICE_ROWS, sum(histogram.values()) / _MAX_SLICES)
    lengths = range(max(histogram, default=0) + 1)
    salt_counts = typed_literal(
        [math.ceil(histogram.get(n, 0) / slice_rows) for n in lengths], "array<int>"
    )
    id_names = [quoted(name) for name in id_columns]
    salt = pmod(xxhash64(*id_names), get(salt_counts, col("length").cast("int"))).alias(
        "salt"
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    offsets_df = (
        pieces.groupBy("length", salt)
        .count()
        .select("length", "salt", rank_offset.alias("first"))
    )
    sort_keys = [*(f"item.{name}" for name in id_names), xxhash64("item")]
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy(*sort_keys)) - 1
    )
    return (
        pieces.select("length", salt, struct("*").alias("item"))
        .join(broadcast(offsets_df), ["length", "salt"])
        .select("item", (col("first") + local_rank).alias("rank"))
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids``, returning ``sequence_id, length, ids, doc_ids, offsets``.

    ``offsets`` holds the start of each piece, for masking attention across documents. The number of
    ids per group is bounded by the sequence capacity.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("sort_array(collect_list(struct(`offset`, doc_id, ids))) AS pieces"),
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (so_far, ids) -> so_far || ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.`offset` AS offsets",
    )
