"""Link 64-bit fingerprints within a Hamming distance using pivot-based filtering.

A fingerprint's coordinates are its distances to a set of reference fingerprints, the pivots. By
the triangle inequality, two fingerprints within distance k differ by at most k in every coordinate.
Pairs whose largest difference exceeds k are pruned, and the exact Hamming distance is computed only
for the remaining candidates.

The pivots are chosen so that the coordinates also provide blocking keys. They form k + 1 families,
and each family's pivots differ from a common anchor only within that family's region of bits. Two
fingerprints within distance k agree on at least one region, so they have the same coordinates in
that family, relative to the anchor's. These relative coordinates identify a cell. Oversized cells,
common with many near duplicates, are split again using new pivots. There are no false negatives.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelmart.llm.batches import slice_by_size, offsets_to_segment_ids
from reelmart.llm.components import find_min_connected_nodes
from reelmart.llm.frames import join_lookup
from reelmart.operators.ranking import union_by_name
from reelmart.sources.scratch import checkpoint

# With more families, each region has too few bits for splitting a cell to reduce the work.
MAX_DISTANCE = 7
_MEMBERS_PER_BATCH = 50_000


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 2,
    family_size: int = 10,
    max_cell: int = 256,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the full near-duplicate graph.

    ``fingerprints`` should be materialized, with one row per ``fingerprint``. Each batch's edges
    are reduced to a spanning forest, so a dense cluster yields about as many edges as it has
    members. No task collects more than ``max_cell`` members of a cell.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_cell < 16:
        raise ValueError(
            f"the distance must be 0 to {MAX_DISTANCE}, and a cell hold 16 or more"
        )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    points = fingerprints.selectExpr("0L AS cell", "fingerprint")
    edge_dfs = []
    for depth in count():
        members = _assign_cells(points, max_distance + 1, family_size, depth)
        oversized_cells = checkpoint(
            members.groupBy("cell").count().filter(col("count") > max_cell)
        )
        oversized_count = oversized_cells.count()
        members = join_lookup(members, oversized_cells, "cell", oversized_count, "left")
        cells = (
            members.filter("count IS NULL")
            .repartition("cell")
            .groupBy("cell")
            .agg(expr("collect_list(struct(fingerprint, coordinates)) AS members"))
        )
        candidate_cells = cells.filter("size(members) > 1").select("members")
        edge_dfs.append(candidate_cells.mapInArrow(find_edges, "a long, b long"))
        if not oversized_count:
            return union_by_name(edge_dfs)
        points = checkpoint(
            members.filter("count IS NOT NULL").select("cell", "fingerprint")
        )


def choose_pivots(
    family_count: int, family_size: int, seed: int
) -> tuple[int, list[list[int]]]:
    """Return an anchor and pivot families, each differing from it in a disjoint region of bits."""
    rng = random.Random(seed)
    anchor = rng.getrandbits(64)
    bits = rng.sample(range(64), 64)
    masks = (
        sum(1 << bit for bit in bits[family::family_count])
        for family in range(family_count)
    )
    return anchor, [
        [anchor ^ (rng.getrandbits(64) & mask) for _ in range(family_size)]
        for mask in masks
    ]


def _assign_cells(
    points: DataFrame, family_count: int, family_size: int, seed: int
) -> DataFrame:
    """Compute each point's ``coordinates`` and assign it to one child ``cell`` per pivot family."""

    def build_distance_expr(pivot: int) -> str:
        return f"tinyint(bit_count(fingerprint ^ {pivot - (pivot >> 63 << 64)}L))"

    anchor, families = choose_pivots(family_count, family_size, seed)
    distances = ", ".join(
        map(
            build_distance_expr,
            [anchor, *(pivot for pivots in families for pivot in pivots)],
        )
    )
    cell_exprs = []
    for family in range(family_count):
        pivot_indices = range(1 + family * family_size, 1 + (family + 1) * family_size)
        relative_coords = ", ".join(
            f"coordinates[{i}] - coordinates[0]" for i in pivot_indices
        )
        cell_exprs.append(f"xxhash64(cell, {family}, {relative_coords})")
    return points.selectExpr("*", f"array({distances}) AS coordinates").selectExpr(
        f"explode(array({', '.join(cell_exprs)})) AS cell", "fingerprint", "coordinates"
    )


def _find_spanning_edges(
    stream: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        for chunk in slice_by_size(
            batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_BATCH
        ):
            cells = batch["members"][chunk]
            members = cells.flatten()
            offsets = cells.offsets.to_numpy()
            fingerprints = members.field("fingerprint").to_numpy()
            coords = (
                members.field("coordinates")
                .flatten()
                .to_numpy()
                .reshape(len(members), -1)
            )
            a, b = _find_candidate_pairs(coords, offsets - offsets[0], max_distance)
            differing_bits = (fingerprints[a] ^ fingerprints[b]).view(np.uint64)
            is_match = np.bitwise_count(differing_bits) <= max_distance
            roots = fingerprints[
                find_min_connected_nodes(a[is_match], b[is_match], len(members))
            ]
            is_non_root = roots != fingerprints
            yield pa.record_batch(
                {"a": roots[is_non_root], "b": fingerprints[is_non_root]}
            )


def _find_candidate_pairs(
    coords: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs within each cell whose coordinates differ by at most ``max_distance``."""
    rows = np.arange(len(coords))
    cell_ends = offsets[1:][offsets_to_segment_ids(offsets)]
    candidate_pairs = [np.empty((2, 0), np.int64)]
    for step in range(1, int(np.diff(offsets).max())):
        rows = rows[rows + step < cell_ends[rows]]
        matched_rows = rows[
            np.abs(coords[rows] - coords[rows + step]).max(axis=1) <= max_distance
        ]
        candidate_pairs.append(np.stack([matched_rows, matched_rows + step]))
    return np.hstack(candidate_pairs)
