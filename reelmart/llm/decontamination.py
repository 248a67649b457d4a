"""Detect and remove documents that contain exact or near-duplicate benchmark items.

Texts are compared as lowercased words without punctuation. Item-sized windows are embedded with CGK
random walks, sampled signatures of the embeddings generate candidates, and exact edit distance
verifies them. The benchmark is the query set: it is indexed in size-bounded blocks, and each block
is matched map-side against all documents. A single-block benchmark thus needs one scan and no
shuffle, however many documents match. Each additional block needs its own scan, so that a task
holds one index at a time, and its matches are joined back to the documents.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from reelmart.llm.batches import MEGABYTE, map_texts
from reelmart.llm.benchmark_index import BenchmarkIndex, Matching
from reelmart.llm.frames import filter_by_keys, row_key
from reelmart.operators.ranking import union_by_name
from reelmart.sources.scratch import checkpoint

BLOCK_BYTES = 4 * MEGABYTE


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, item_id, edits`` for each benchmark item found in a document.

    ``benchmark`` has columns ``item_id, text``; ``edits`` is the minimum word-level edit distance
    among the matches found. Null, empty and too-short items never match, nor do null or empty
    documents. Duplicate rows on either side are each reported. A block contains at most
    ``block_bytes`` of items, or a single oversized item.
    """
    search_exprs = _build_search_expressions(benchmark, matching, block_bytes)
    return union_by_name(docs.select("doc_id", inline(expr)) for expr in search_exprs)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, fewest_edits`` for every row.

    ``item_ids`` is sorted, deduplicated and free of nulls. For a clean document it is empty and
    ``fewest_edits`` is null.
    """
    first_expr, *other_exprs = _build_search_expressions(
        benchmark, matching, block_bytes
    )
    matches_df = docs.select(
        "doc_id", row_key().alias("key"), first_expr.alias("copies")
    )
    if other_exprs:
        matches_agg = F.expr("collect_set(struct(item_id, edits)) AS more")
        joined_df = matches_df.join(
            _find_contamination(docs, other_exprs).groupBy("key").agg(matches_agg),
            "key",
            "left",
        )
        matches_df = joined_df.withColumn(
            "copies", F.expr("copies || coalesce(more, array())")
        )
    return matches_df.selectExpr(
        "doc_id",
        "size(copies) > 0 AS contaminated",
        "sort_array(array_distinct(array_compact(copies.item_id))) AS item_ids",
        "array_min(copies.edits) AS fewest_edits",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that match any benchmark item."""
    first_expr, *other_exprs = _build_search_expressions(
        benchmark, matching, block_bytes
    )
    clean_df = docs.filter(size(first_expr) == 0)
    return (
        filter_by_keys(
            clean_df, checkpoint(_find_contamination(docs, other_exprs)), "anti"
        )
        if other_exprs
        else clean_df
    )


def _build_search_expressions(
    benchmark: DataFrame, matching: Matching, block_bytes: int
) -> list[Column]:
    """Build one expression per block that returns the ``item_id, edits`` matches in ``text``."""
    if not 0 <= matching.max_edit_share < 0.5:
        raise ValueError("a copy must keep more than half of an item's words")
    items_df = benchmark.selectExpr(
        "item_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return_type = (
        f"array<struct<item_id {dict(items_df.dtypes)['item_id']}, edits long>>"
    )
    search_fns = (
        partial(_search_index, BenchmarkIndex.build(item_texts, matching), item_ids)
        for item_ids, item_texts in _iter_blocks(items_df, block_bytes)
    )
    text = make_valid_utf8("text")
    return [
        map_texts(search_fn, text, return_type, 4 * MEGABYTE)
        for search_fn in search_fns
    ]


def _find_contamination(docs: DataFrame, search_exprs: list[Column]) -> DataFrame:
    return union_by_name(
        docs.select(row_key().alias("key"), inline(expr)) for expr in search_exprs
    )


def _iter_blocks(
    items_df: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Recursively hash-partition the items to fit ``max_bytes``, collecting one block at a time."""
    item_hash = xxhash64(lit(depth), "item_id", "text")
    total_bytes, is_splittable = items_df.select(
        F.sum(octet_length("text") + 1), F.min(item_hash) != F.max(item_hash)
    ).first()
    if is_splittable and total_bytes > max_bytes:
        num_buckets = math.ceil(1.25 * total_bytes / max_bytes)
        for bucket in range(num_buckets):
            yield from _iter_blocks(
                items_df.filter(pmod(item_hash, num_buckets) == bucket),
                max_bytes,
                depth + 1,
            )
    elif total_bytes or not depth:
        block = items_df.toArrow().sort_by("text")
        yield block["item_id"].combine_chunks(), block["text"].combine_chunks()


def _search_index(
    index: BenchmarkIndex, item_ids: pa.Array, texts: pa.Array
) -> pa.Array:
    text_indices, item_indices, edits = index.search(texts).T
    matches = pa.StructArray.from_arrays(
        [item_ids.take(item_indices), edits], ["item_id", "edits"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), matches
    )
