"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from reelmart.llm import frames, queries
from reelmart.llm.components import connected_components
from reelmart.llm.pivots import find_near_duplicate_edges
from reelmart.llm.simhash import drop_near_duplicates
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b and b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_components_match_brute_force(spark, mixed_rows, tmp_path):
    rows = mixed_rows + [
        (2000 + n, f"{generate_text(9, 500)} {generate_text(n, 8)}") for n in range(60)
    ]
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_connected_components(
        find_near_duplicate_pairs({simhash for _, simhash in fingerprints}, 2)
    )
    expected = []
    for doc_id, simhash in fingerprints:
        member_ids = {
            other_id
            for other_id, other_hash in fingerprints
            if other_hash in components.get(simhash, [simhash])
        } - {None}
        expected.append((doc_id, f"{simhash:016x}", min(member_ids, default=None)))
    assert len(components) > 10
    assert_rows_equal(
        queries.simhash_components(spark, write_corpus(tmp_path, documents=rows)),
        expected,
    )


@pytest.mark.parametrize("distance, max_cell", [(0, 256), (2, 64), (3, 2000)])
def test_pivot_index_preserves_connectivity_in_dense_cells(spark, distance, max_cell):
    rng, fingerprints = random.Random(0), set()
    for cluster_size, num_bits in [(700, 16), (200, 64), *[(4, 64)] * 50]:
        center, variable_bits = rng.getrandbits(64), rng.sample(range(64), num_bits)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6))
            )
            fingerprints.add((center ^ flip_mask) - 2**63)
    edges_df = find_near_duplicate_edges(
        create_df(spark, "fingerprint bigint", zip(fingerprints)),
        distance,
        max_cell=max_cell,
    )
    assert find_connected_components(edges_df.collect()) == find_connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize(
    "max_broadcast_rows, edges_per_merge", [(200_000, 60), (0, 400)]
)
def test_connected_components_handles_path_and_star_graphs(
    spark, monkeypatch, max_broadcast_rows, edges_per_merge
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    edges = [
        *pairwise(range(300)),
        *((-1, -n) for n in range(2, 200)),
        (900, 901),
        (901, 900),
    ]
    random.Random(0).shuffle(edges)
    edges_df = create_df(spark, "a bigint, b bigint", [*edges, (5, None), (950, 950)])
    labels = connected_components(edges_df, edges_per_merge).collect()
    assert find_connected_components(labels) == find_connected_components(
        edges
    ) and len(labels) == len(find_connected_components(edges))
    assert len({row.component for row in labels}) == 3


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = make_edge_case_documents()
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    dropped_rows = [(1, ""), rows[2], (8, generate_text(1)), (None, None)]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), set(rows) - set(dropped_rows)
    )
