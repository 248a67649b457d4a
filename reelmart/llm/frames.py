"""Column expressions and join helpers shared by the operators, using only Spark built-ins."""

import json
import math
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    from_json,
    get,
    inline,
    lit,
    translate,
    when,
)

from reelmart.operators.skew import lookup_join, split_hot_keys
from reelmart.schemas import Schema, to_ddl

# Broadcast threshold for narrow rows: a few dozen megabytes as a hash table.
MAX_BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 250_000


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.selectExpr("doc_id", "coalesce(text, '') AS text")


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a composite join key from a row's id and content hash.

    The key matches even if the id is null, and distinguishes different rows that share an id.
    Unlike a content-only key, it does not cause skew when many rows have duplicate content.
    """
    return expr(
        f"struct({id_column} AS id, xxhash64(coalesce({content_column}, '')) AS content)"
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``; false for null ids."""
    return expr(f"crc32(cast(doc_id AS string)) % {num_folds} <=> {fold}")


def typed_literal(value: object, spark_type: str) -> Column:
    """Encode a list or dict of any size as a single literal to keep the query plan small."""
    return from_json(lit(json.dumps(value)), spark_type)


def count_at_or_below(value: Column, boundaries: Sequence, spark_type: str) -> Column:
    """Count the sorted boundaries at or below ``value`` by binary search; return 0 for null."""
    boundary_array = typed_literal(list(boundaries), f"array<{spark_type}>")
    strides = [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(typed_literal(strides, "array<int>"), lit(0), advance)


def create_literal_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from literal rows, such as rules, templates or other settings."""
    records = [dict(zip(schema, row)) for row in rows]
    record_array = typed_literal(records, f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(record_array))


def coalesce_for_row_count(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce at most ``row_count`` narrow rows, so iterations speed up as the data shrinks."""
    return rows.coalesce(max(1, math.ceil(row_count / ROWS_PER_TASK)))


def broadcast_if_small(table: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has few rows; larger tables are shuffled."""
    row_count = table.count() if row_count is None else row_count
    return broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, row_count: int, how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a lookup table of at most ``row_count`` rows, one per key."""
    if row_count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), key, how)
    return lookup_join(rows, table, [key], how)


def join_lookup_many(
    rows: DataFrame, table: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Inner-join like :func:`join_lookup`, but allow any number of lookup rows per key."""
    if row_count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), key)
    return split_hot_keys(rows, [key]).pair(table).rows()


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) rows whose :func:`row_key` is in materialised ``keys``."""
    keys_df = broadcast_if_small(keys.select("key")).alias("listed")
    join_condition = row_key("doc.doc_id", "doc.text") == col("listed.key")
    return docs.alias("doc").join(keys_df, join_condition, how)
