"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block is a paragraph, or a line that ends a sentence, so a notice wrapped over several lines is
not split. Blocks and templates are sets of tokens, where each token is a word bigram: with
unigrams, "released under the BSD license" would match the MIT notice. A block matches a template if
it contains a given fraction of the template's tokens. Multi-paragraph templates, such as the full
text of a licence, need larger blocks: pass a different ``block_end``, or :data:`NO_DELIMITER`.

Tokens are sorted by ascending corpus frequency. Prefix, length and positional filters then prune
candidate pairs without false negatives. Texts are read once and never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    concat,
    expr,
    flatten,
    get,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from reelmart.llm.frames import (
    ascii_lower,
    typed_literal,
    create_literal_df,
    row_key,
    select_texts,
)
from reelmart.llm.license_notices import PHRASES, TEMPLATES, Template
from reelmart.sources.scratch import checkpoint

# Matches digits, a-z and all non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Block delimiters: a blank line or a sentence-ending line break; or none, for one block per text.
PARAGRAPH_DELIMITER = r"[.!?\n][ \t\r]*+\n"
NO_DELIMITER = "(?!)"
_POSTING_SCHEMA = {
    "token": "string",
    "template": "int",
    "label": "string",
    "family": "string",
    "wanted": "array<string>",
    "needed": "int",
    "wanted_at": "int",
}


def match_blocks(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    block_end: str = PARAGRAPH_DELIMITER,
) -> DataFrame:
    """Return ``doc_id, block, template, label, containment`` for every block-template match.

    Blocks and templates are indexed from 0. ``containment`` is the fraction of the template's
    tokens found in the block, and is at least ``threshold``. Duplicate rows are reported once.
    """
    template_tokens = _tokenize_templates(docs.sparkSession, templates)
    tokenized_df = checkpoint(
        _split_into_blocks(docs, block_end).select(
            "key", _build_token_sets(template_tokens)
        )
    )
    return _similarity_join(
        tokenized_df, templates, template_tokens, threshold
    ).selectExpr("key.id AS doc_id", "block", "template", "label", "containment")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    block_end: str = PARAGRAPH_DELIMITER,
) -> DataFrame:
    """Return one row per document with the licences detected in it.

    ``n_words`` is the word count. ``n_base`` counts word-for-word matches of ``phrases``;
    ``first_word`` and ``last_word`` are the zero-based start positions of the first and last match,
    or null, and ``base_labels`` lists the matched phrases' labels. ``labels`` adds the best
    template per family in each block, ranked by containment, overlap, then label, all descending.
    Both lists are sorted and deduplicated. ``score`` is 1 if a phrase matches, otherwise the
    highest containment, or 0 if nothing matches. A null or empty text has no words and no labels.
    """
    spark = docs.sparkSession
    template_tokens = _tokenize_templates(spark, templates)
    phrase_words = _evaluate(spark, list(phrases), _extract_words(ascii_lower("text")))
    phrase_positions = [
        _find_phrase_positions(words, label)
        for words, label in zip(phrase_words, phrases.values())
    ]
    empty_positions = typed_literal([], "array<struct<start int, label string>>")
    tokenized_df = checkpoint(
        _split_into_blocks(docs, block_end)
        .withColumn("words", flatten("blocks"))
        .select(
            "key",
            expr("bigint(size(words)) AS n_words"),
            concat(empty_positions, *phrase_positions).alias("places"),
            _build_token_sets(template_tokens),
        )
    )
    matches_df = (
        _similarity_join(tokenized_df, templates, template_tokens, threshold)
        .groupBy("key", "block", "family")
        .agg(expr("max(struct(containment, overlap, label)) AS best"))
        .groupBy("key")
        .agg(
            expr("collect_set(best.label) AS found"),
            expr("max(best.containment) AS score"),
        )
    )
    return tokenized_df.join(matches_df, "key", "left").selectExpr(
        "key.id AS doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.start)) AS first_word",
        "bigint(array_max(places.start)) AS last_word",
        "array_sort(array_distinct(places.label)) AS base_labels",
        "array_sort(array_union(places.label, coalesce(found, array()))) AS labels",
        "IF(size(places) > 0, 1D, coalesce(score, 0D)) AS score",
    )


def _similarity_join(
    tokenized_df: DataFrame,
    templates: Sequence[Template],
    template_tokens: list[list[str]],
    threshold: float,
) -> DataFrame:
    """Join the checkpointed ``token_sets`` to the templates by containment of ``template_tokens``.

    A pair that meets the minimum overlap has its rarest shared token in the prefix of both sides.
    Collected and broadcast data is bounded by one row per template token.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    blocks_df = tokenized_df.selectExpr("key", "inline(token_sets)")
    token_counts = dict(
        blocks_df.selectExpr("explode(tokens) AS token")
        .groupBy("token")
        .count()
        .collect()
    )
    token_order = sorted({token for tokens in template_tokens for token in tokens})
    token_order.sort(key=lambda token: token_counts.get(token, 0))
    ranks = {token: rank for rank, token in enumerate(token_order)}

    postings = []
    for template_id, ((label, family, _), tokens) in enumerate(
        zip(templates, template_tokens)
    ):
        tokens = sorted(tokens, key=ranks.get)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        prefix = enumerate(tokens[: len(tokens) - min_overlap + 1])
        postings += [
            (token, template_id, label, family, tokens, min_overlap, pos)
            for pos, token in prefix
        ]
    index_df = create_literal_df(tokenized_df.sparkSession, _POSTING_SCHEMA, postings)

    # array_intersect preserves the order of its first argument.
    ordered_df = blocks_df.withColumn(
        "tokens", array_intersect(_string_array_literal(token_order), "tokens")
    )
    candidates_df = (
        ordered_df.selectExpr("*", "posexplode_outer(tokens) AS (held_at, token)")
        .join(broadcast(index_df), "token")
        # Length filter, then positional filter, which also restricts the block to its prefix.
        .filter("size(tokens) >= needed")
        .filter("least(size(tokens) - held_at, size(wanted) - wanted_at) >= needed")
    )
    return (
        candidates_df.withColumn("overlap", size(array_intersect("tokens", "wanted")))
        .filter("overlap >= needed")
        .withColumn("containment", expr("overlap / size(wanted)"))
        .select("key", "block", "template", "label", "family", "overlap", "containment")
        .repartition("key")
        .distinct()
    )


def _split_into_blocks(docs: DataFrame, block_end: str) -> DataFrame:
    """Return each row's ``key`` and its ``blocks``, which are arrays of words."""
    blocks = transform(split(ascii_lower("text"), block_end), _extract_words)
    return select_texts(docs).select(row_key().alias("key"), blocks.alias("blocks"))


def _build_token_sets(template_tokens: list[list[str]]) -> Column:
    """Convert ``blocks`` to sets of template tokens; other tokens cannot add to an overlap."""
    vocabulary = sorted({token for tokens in template_tokens for token in tokens})

    def tokenize_block(words: Column, block_index: Column) -> Column:
        tokens = array_distinct(
            F.filter(_build_bigrams(words), lambda token: token.isin(vocabulary))
        )
        return struct(block_index.alias("block"), tokens.alias("tokens"))

    token_sets = F.filter(
        transform("blocks", tokenize_block), lambda block: size(block["tokens"]) > 0
    )
    return token_sets.alias("token_sets")


def _find_phrase_positions(phrase: list[str], label: str) -> Column:
    """Return the start position and label of each occurrence of a phrase in ``words``."""
    if not phrase:
        raise ValueError(f"the phrase for {label} has no words")

    def matches_at(start: Column) -> Column:
        return reduce(
            and_,
            (
                get("words", start + offset) == word
                for offset, word in enumerate(phrase)
            ),
        )

    has_all_words = reduce(and_, (array_contains("words", word) for word in phrase))
    starts = when(has_all_words, F.filter(expr("sequence(0, size(words))"), matches_at))
    return transform(
        starts.otherwise(array()),
        lambda start: struct(start.alias("start"), lit(label).alias("label")),
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> list[list[str]]:
    tokens_expr = array_distinct(
        array_compact(_build_bigrams(_extract_words(ascii_lower("text"))))
    )
    template_tokens = _evaluate(
        spark, [template.text for template in templates], tokens_expr
    )
    if not all(template_tokens):
        raise ValueError("a template must have at least two words")
    return template_tokens


def _evaluate(spark: SparkSession, texts: list[str], expression: Column) -> list:
    """Evaluate a ``text`` expression on config strings so they are parsed just like documents."""
    texts_df = create_literal_df(spark, {"text": "string"}, zip(texts))
    return [value for (value,) in texts_df.select(expression).collect()]


def _extract_words(lowered: Column) -> Column:
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _build_bigrams(words: Column) -> Column:
    """Return the bigram starting at each word, or null for the last word."""
    return transform(
        words, lambda word, pos: concat(word, lit(" "), get(words, pos + 1))
    )


def _string_array_literal(values: list[str]) -> Column:
    return typed_literal(values, "array<string>")
