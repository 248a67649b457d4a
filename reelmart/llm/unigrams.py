"""An exact unigram language model, used as a baseline for stronger models.

Text is split on ASCII whitespace, A to Z are lower-cased, and one end token is appended. The
vocabulary is a table of any size. Its most frequent tokens (the head) would be hot join keys, so
they are broadcast and looked up during the scan. The remaining tokens (the tail) are joined to the
table, with skew handling for any that are still hot because they are too long for the head or
were unseen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from reelmart.llm import batches
from reelmart.llm.frames import select_texts
from reelmart.operators.skew import lookup_join
from reelmart.sources.scratch import checkpoint

SMOOTHING = 0.5

# Words are never empty, so this sentinel cannot collide with one.
_END_TOKEN = ""
_MAX_HEAD_TOKEN_BYTES = 32
_TEXT_BATCH_BYTES = 4 * batches.MEGABYTE
_LOOKUP_SCHEMA = (
    "struct<n_tokens long, n_known long, log_counts double, tail array<string>>"
)


@dataclass(frozen=True)
class UnigramModel:
    """The checkpointed ``token, count`` vocabulary and the minimum count for a head token."""

    vocabulary: DataFrame
    total: int
    distinct: int
    head_count: int


def fit_unigrams(docs: DataFrame, max_head_tokens: int = 1_000_000) -> UnigramModel:
    """Count tokens across all documents. At most ``max_head_tokens`` are broadcast for scoring."""
    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(_count_tokens, "token string, count long")
    )
    vocabulary = checkpoint(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    buckets = vocabulary.groupBy(expr("length(bin(count))")).agg(
        F.min("count"), F.max("count"), count("*"), F.sum("count")
    )
    total, distinct, head_count = 0, 0, 1
    for _, min_count, max_count, n_tokens, occurrences in sorted(
        buckets.collect(), reverse=True
    ):
        if distinct <= max_head_tokens:
            head_count = (
                min_count if distinct + n_tokens <= max_head_tokens else max_count + 1
            )
        total = total + occurrences
        distinct = distinct + n_tokens
    return UnigramModel(vocabulary, total, distinct, head_count)


def score_unigrams(
    docs: DataFrame, model: UnigramModel, *passthrough: Column | str
) -> DataFrame:
    """Return the ``passthrough`` columns and ``n_tokens, n_known, log10_probability`` for each row.

    A token seen c times among N training tokens, with vocabulary size V, has probability
    (c + 0.5) / (N + 0.5 (V + 1)). It is known if c > 0. A null or empty text consists of only the
    end token.
    """
    in_head = f"count >= {model.head_count} AND octet_length(token) <= {_MAX_HEAD_TOKEN_BYTES}"
    head = model.vocabulary.filter(in_head).toArrow().combine_chunks()
    score_head = partial(
        _score_head_tokens, head=docs.sparkSession.sparkContext.broadcast(head)
    )
    head_scores = checkpoint(
        docs.select(
            struct(*passthrough).alias("carried"),
            batches.map_texts(
                score_head, "text", _LOOKUP_SCHEMA, _TEXT_BATCH_BYTES
            ).alias("head"),
        ).selectExpr("monotonically_increasing_id() AS row", "carried", "head.*")
    )
    # Use decimals so the sum does not depend on aggregation order.
    gain = f"log10(count / {SMOOTHING}D + 1)::decimal(18, 14)"
    tail_tokens = head_scores.selectExpr("row", "explode(tail) AS token")
    tail_scores = (
        lookup_join(
            tail_tokens, model.vocabulary.filter(f"NOT ({in_head})"), ["token"], "inner"
        )
        .groupBy("row")
        .agg(count("*").alias("tail_known"), expr(f"double(sum({gain})) AS tail_gain"))
    )
    log_normalizer = float(np.log10(model.total + SMOOTHING * (model.distinct + 1)))
    return head_scores.join(tail_scores, "row", "left").select(
        "carried.*",
        "n_tokens",
        expr("n_known + nvl(tail_known, 0) AS n_known"),
        (
            expr("log_counts + nvl(tail_gain, 0)") - col("n_tokens") * log_normalizer
        ).alias("log10_probability"),
    )


def _count_tokens(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_words(texts: pa.Array) -> list[pa.Array]:
        return batches.split_words(pc.ascii_lower(texts))[0].value_counts().flatten()

    for batch in stream:
        yield pa.record_batch({"token": [_END_TOKEN], "count": [len(batch)]})
        for row_slice in batches.iter_text_slices(batch["text"], 4 * _TEXT_BATCH_BYTES):
            counts = batches.aggregate_text_counts(
                count_words, batch["text"][row_slice], _TEXT_BATCH_BYTES
            )
            yield pa.record_batch(counts, ["token", "count"])


def _score_head_tokens(texts: pa.Array, head: Broadcast) -> pa.Array:
    """Score texts with all non-head tokens treated as unseen, and list those tokens in ``tail``."""
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays(
        [words, pa.array([_END_TOKEN], words.type)]
    ).dictionary_encode()
    codes = tokens.indices.to_numpy()
    codes = np.insert(codes[:-1], offsets[1:], codes[-1])
    offsets = offsets + np.arange(len(offsets))

    # Use the head as the probe side to avoid building a hash table over all of its tokens.
    indices = pc.index_in(head.value["token"], tokens.dictionary)
    counts = np.zeros(len(tokens.dictionary))
    counts[indices.drop_null().to_numpy()] = (
        head.value["count"].filter(indices.is_valid()).to_numpy()
    )

    tail_positions = np.flatnonzero((counts == 0)[codes])
    tail_offsets = np.searchsorted(tail_positions, offsets)
    tail = pa.ListArray.from_arrays(
        tail_offsets, tokens.dictionary.take(codes[tail_positions])
    )
    log_counts = np.add.reduceat(np.log10(counts + SMOOTHING)[codes], offsets[:-1])
    columns = [np.diff(offsets), np.diff(offsets - tail_offsets), log_counts, tail]
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "n_known", "log_counts", "tail"]
    )
