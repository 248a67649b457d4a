"""Group near-duplicate documents by SimHash, and keep one document per group.

Texts are read once and hashed to 64 bits without a shuffle. Identical fingerprints are deduplicated
before the similarity search, so a text with millions of copies is searched for only once.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from reelmart.llm.batches import MEGABYTE, map_texts
from reelmart.llm.components import connected_components
from reelmart.llm.frames import (
    join_lookup,
    filter_by_keys,
    row_key,
    coalesce_for_row_count,
)
from reelmart.llm.pivots import find_near_duplicate_edges
from reelmart.schemas import quoted
from reelmart.sources.scratch import checkpoint

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash fingerprint as a bigint.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms one shingle, and a null text or one without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        text,
        "long",
        MEGABYTE,
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. It is null only if all ids in the component are null.
    Texts without words share the fingerprint 0, which is treated like any other.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.selectExpr(
        "key.id AS doc_id", "fingerprint", "leader.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component, ordering nulls last.

    If several rows share that id and text, a hash of all columns breaks the tie.
    """
    duplicates = _assign_components(docs, shingle_words, max_distance).filter(
        "members > 1"
    )
    key_counts = duplicates.groupBy("key", expr("key = leader AS leads")).count()
    duplicate_keys = checkpoint(key_counts.filter("NOT leads OR count > 1"))
    unique_docs = filter_by_keys(docs, duplicate_keys, "anti")
    if duplicate_keys.filter("leads").isEmpty():
        return unique_docs
    doc_struct = struct(*map(quoted, docs.columns))
    tied_rows = filter_by_keys(docs, duplicate_keys.filter("leads"), "semi").groupBy(
        row_key()
    )
    deduped_df = tied_rows.agg(
        min_by(doc_struct, xxhash64(to_json(doc_struct))).alias("doc")
    )
    return unique_docs.union(deduped_df.select("doc.*"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key, fingerprint``, and its component's ``leader, members``."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_df = checkpoint(docs.select(row_key().alias("key"), fingerprint))
    fingerprint_groups = checkpoint(
        hashed_df.groupBy("fingerprint").agg(
            expr("min(struct(key.id IS NULL AS unnamed, key)) AS first"),
            count("*").alias("members"),
        )
    )
    edges = find_near_duplicate_edges(fingerprint_groups, max_distance)
    labels = connected_components(edges).toDF("fingerprint", "component")
    label_count = labels.count()
    labelled_df = join_lookup(
        fingerprint_groups, labels, "fingerprint", label_count, "left"
    )
    component_stats = (
        labelled_df.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("first"), F.sum("members").alias("members"))
    )
    linked_df = join_lookup(
        labels,
        coalesce_for_row_count(component_stats, label_count),
        "component",
        label_count,
    )
    # Most documents are in singleton components, which need no row in the lookup table.
    lookup_df = checkpoint(
        linked_df.unionByName(labelled_df.filter("component IS NULL AND members > 1"))
    )
    return join_lookup(
        hashed_df, lookup_df, "fingerprint", lookup_df.count(), "left"
    ).selectExpr(
        "key",
        "fingerprint",
        "coalesce(first.key, key) AS leader",
        "nvl(members, 1) AS members",
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            chunk = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            bit_counts += (
                np.unpackbits(chunk, bitorder="little")
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))
