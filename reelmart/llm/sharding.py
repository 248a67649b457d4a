"""Partition documents into shards of nearly equal byte size using histogram sort.

Every document has a 128-bit key: a hash of its text followed by a hash of its id. Key order is thus
a deterministic shuffle of the corpus that keeps duplicates adjacent. Splitters are computed from
keys and sizes alone. Each pass counts the exact bytes between candidate keys, and the next probes
only the ranges with a splitter still out of tolerance. Full documents are shuffled once, at the end.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    lit,
    lpad,
    row_number,
    struct,
    xxhash64,
)

from reelmart.llm.frames import typed_literal, count_at_or_below
from reelmart.schemas import quoted
from reelmart.sources.scratch import checkpoint, checkpoint_scope

_KEY_DIGITS = 32
_DOC_SIZE_EXPR = "octet_length(coalesce(text, '')) + 1L"
# Approximate limit on probe keys per pass, and bounds on the probes per unresolved range.
_PROBES_PER_PASS = 65_536
_MIN_PROBES_PER_GAP, _MAX_PROBES_PER_GAP = 4, 256


class KeyRange(NamedTuple):
    """A histogram bucket whose minimum and maximum observed keys are ``low`` and ``high``."""

    low: int
    high: int
    size: int
    rows: int
    size_before: int
    rows_before: int


class Splitter(NamedTuple):
    """A boundary key with the exact byte and row counts below it."""

    key: int
    size_below: int
    rows_below: int


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.001,
    part_bytes: int = 1 << 30,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, replacing any columns of those names.

    A document's size is the UTF-8 byte length of its text (0 if null) plus one. Each shard boundary
    is within ``tolerance`` times the mean shard size of its ideal position, or else at the nearest
    document boundary. Identical texts share a shard unless that would violate this constraint.
    Slots are consecutive from 0. Rows with the same id and text get adjacent slots.

    Each shard is sorted in partitions of about ``part_bytes``, one per task, so the number of
    shards does not limit parallelism. Only one summary row per probe is collected to the driver.
    """
    if shards < 1 or part_bytes < 1 or tolerance < 0:
        raise ValueError(
            "shards and part_bytes must be positive, and tolerance not negative"
        )
    key = _sort_key(seed)
    with checkpoint_scope(docs.sparkSession):
        sizes_df = checkpoint(
            docs.select(key.alias("key"), F.expr(_DOC_SIZE_EXPR).alias("size"))
        )
        histogram = _compute_histogram(sizes_df, [])
        total_bytes = sum(bucket.size for bucket in histogram)
        parts_per_shard = max(1, math.ceil(total_bytes / shards / part_bytes))
        tolerance_bytes = min(tolerance * total_bytes / shards, part_bytes / 4)
        splitters = find_splitters(
            sizes_df, histogram, shards * parts_per_shard, tolerance_bytes
        )

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % parts_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    doc_columns = map(quoted, docs.drop("size", "shard", "slot").columns)
    keyed_df = docs.select(
        struct(*doc_columns).alias("doc"),
        key.alias("key"),
        F.expr(f"{_DOC_SIZE_EXPR} AS size"),
    )
    assigned_df = keyed_df.withColumn(
        "part", _count_boundaries_at_or_below([splitter.key for splitter in splitters])
    )
    local_rank = row_number().over(Window.partitionBy("part").orderBy("key")) - 1
    return assigned_df.repartitionById(shards * parts_per_shard, "part").select(
        "doc.*",
        "size",
        F.expr(f"int(part div {parts_per_shard}) AS shard"),
        (get(typed_literal(slot_offsets, "array<bigint>"), "part") + local_rank).alias(
            "slot"
        ),
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` to a new folder as Parquet partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def find_splitters(
    sizes_df: DataFrame,
    histogram: Sequence[KeyRange],
    range_count: int,
    tolerance_bytes: float,
) -> list[Splitter]:
    """Refine a histogram until it splits ``key, size`` rows into ``range_count`` equal ranges.

    A splitter is resolved once it is within ``tolerance_bytes`` of its target, or the target falls
    within a single key. Each pass at least halves every unresolved range, so the search terminates.
    """
    total_bytes = sum(bucket.size for bucket in histogram)
    targets = (
        [total_bytes * i // range_count for i in range(1, range_count)]
        if histogram
        else []
    )
    splitters: list[Splitter] = []
    while targets:
        unresolved_ranges: dict[KeyRange, list[int]] = {}
        for target in targets:
            key_range = histogram[
                bisect_right(histogram, target, key=lambda bucket: bucket.size_before)
                - 1
            ]
            nearest = min(
                _boundary_splitters(key_range),
                key=lambda splitter: abs(splitter.size_below - target),
            )
            if (
                abs(nearest.size_below - target) <= tolerance_bytes
                or key_range.low == key_range.high
            ):
                splitters.append(nearest)
            else:
                unresolved_ranges.setdefault(key_range, []).append(target)
        targets = [
            target for pending in unresolved_ranges.values() for target in pending
        ]
        if targets:
            histogram = _compute_histogram(
                sizes_df, _generate_probes(list(unresolved_ranges))
            )
    return sorted(splitters)


def _boundary_splitters(bucket: KeyRange) -> tuple[Splitter, Splitter]:
    return (
        Splitter(bucket.low, bucket.size_before, bucket.rows_before),
        Splitter(
            bucket.high + 1,
            bucket.size_before + bucket.size,
            bucket.rows_before + bucket.rows,
        ),
    )


def _generate_probes(buckets: Sequence[KeyRange]) -> list[int]:
    """Return evenly spaced candidate keys for each bucket, including both of its boundaries."""
    steps = max(
        _MIN_PROBES_PER_GAP, min(_MAX_PROBES_PER_GAP, _PROBES_PER_PASS // len(buckets))
    )
    probes = {
        bucket.low + (bucket.high + 1 - bucket.low) * step // steps
        for bucket in buckets
        for step in range(steps + 1)
    }
    return sorted(probes)


def _compute_histogram(sizes_df: DataFrame, probes: Sequence[int]) -> list[KeyRange]:
    """Count the bytes and rows between adjacent probes, across all partitions."""
    bucket_stats = sizes_df.groupBy(
        _count_boundaries_at_or_below(probes).alias("gap")
    ).agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    buckets, size_before, rows_before = [], 0, 0
    for _, low, high, size, rows in sorted(bucket_stats.collect()):
        buckets.append(
            KeyRange(int(low, 16), int(high, 16), size, rows, size_before, rows_before)
        )
        size_before = size_before + size
        rows_before = rows_before + rows
    return buckets


def _sort_key(seed: int) -> Column:
    hashes = (
        xxhash64(lit(seed), F.expr(expr)) for expr in ("coalesce(text, '')", "doc_id")
    )
    return concat(
        *(lpad(F.hex(hash_column), _KEY_DIGITS // 2, "0") for hash_column in hashes)
    )


def _count_boundaries_at_or_below(boundaries: Sequence[int]) -> Column:
    hex_boundaries = [
        f"{key:0{_KEY_DIGITS}X}" for key in boundaries if key < 16**_KEY_DIGITS
    ]
    return count_at_or_below(col("key"), hex_boundaries, "string")
