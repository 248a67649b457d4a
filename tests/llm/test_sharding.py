"""Test shard assignment by histogram sort."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from reelmart.llm import queries
from reelmart.llm.sharding import assign_shards, write_shards
from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_rows_equal


def compute_boundary_errors(rows, num_shards):
    """Assert that slots are contiguous and return each shard boundary's absolute error in bytes."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    cumulative_sizes = accumulate(shard_sizes[shard] for shard in range(num_shards))
    return [
        abs(size - shard_sizes.total() * count / num_shards)
        for count, size in enumerate(cumulative_sizes, 1)
    ]


def test_sharding_reports_document_sizes_and_minimizes_boundary_error(
    spark, mixed, mixed_rows
):
    rows = queries.balanced_shards(spark, mixed).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in mixed_rows]
    assert_rows_equal(
        [(*row[:4], row.grown_shard) for row in rows],
        [
            (doc_id, len(data) + 1, zlib.crc32(data), "bytes", None)
            for doc_id, data in encoded_docs
        ],
    )
    assert (
        max(compute_boundary_errors(rows, 16)) <= max(row.size for row in rows) / 2 + 1
    )


def test_sharding_splits_hot_key_and_is_independent_of_partitioning(spark):
    rows = [(n, "the same" if n % 2 else generate_text(n, 2)) for n in range(6000)]
    sharded_rows = assign_shards(
        create_documents_df(spark, rows), 8, 0.01, part_bytes=2000
    ).collect()
    assert (
        max(compute_boundary_errors(sharded_rows, 8))
        <= 0.01 * sum(row.size for row in sharded_rows) / 8 + 1
    )
    assert (
        {row.key for row in sharded_rows}
        == {row.part for row in sharded_rows}
        == {"extra"}
    )
    repartitioned_df = assign_shards(
        create_documents_df(spark, reversed(rows), 5), 8, 0.01, part_bytes=2000
    )
    assert_rows_equal(repartitioned_df, sharded_rows)


def test_duplicates_are_colocated_when_tolerance_allows(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n % 500, 5)) for n in range(1500)]
    )
    assert (
        assign_shards(docs_df, 4, 0.05).select("text", "shard").distinct().count()
        == 500
    )


def test_write_shards_preserves_all_rows_when_some_shards_are_empty(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (None, None)]
    sharded_df = assign_shards(
        create_documents_df(spark, rows).select("doc_id", "text"), 16
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert max(compute_boundary_errors(written_df.collect(), 16)) <= 3
