"""Detect and mask personal data (PII) by bootstrapping context patterns from the corpus.

E-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The tokens around each
mention form its lexical patterns, giving a bipartite graph of patterns and the distinct strings
they match. Scores propagate iteratively: a pattern is trusted if most of its strings are known PII,
and a string becomes known PII if a trusted pattern matches it. This finds identifiers in formats
that no rule covers, such as the account number after "you can reach me at".
"""

from dataclasses import dataclass
from itertools import islice, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelmart.llm.frames import (
    join_lookup,
    broadcast_if_small,
    typed_literal,
    row_key,
    coalesce_for_row_count,
)
from reelmart.llm.mentions import KINDS, find_mentions
from reelmart.schemas import quoted
from reelmart.sources.scratch import checkpoint

# Context windows for a mention's patterns, as (tokens before, tokens after).
PATTERN_SHAPES = ((2, 0), (3, 0), (1, 1), (0, 2))
_CONTEXT_TOKEN = r"\p{L}+|[^\s\p{L}]+"
_SPANS = "array<struct<kind string, start bigint, end bigint, confidence double>>"
# Sum as decimals so the result does not depend on row order.
_TOTAL_CONFIDENCE = "zeroifnull(sum(confidence::decimal(10, 9)))"
# Code point lookup is linear in the offset, so masking splits texts into chunks first.
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence and convergence settings for pattern bootstrapping.

    A pattern's confidence is ``sum(string scores) / (string count + doubt)``, where ``doubt`` is a
    smoothing term that penalizes low support. Seeds score 1. A discovered string scores ``decay``
    times its best pattern's confidence, so scores decrease with each hop from the seeds. Iteration
    stops when the total score increases by no more than ``tolerance``, or after ``steps``
    iterations if that is set.
    """

    min_confidence: float = 0.75
    doubt: float = 2.0
    decay: float = 0.95
    steps: int | None = None
    tolerance: float = 1e-6


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id, spans`` for every row; a null, empty or PII-free text has no spans.

    A span is ``kind, start, end, confidence``, with zero-based, end-exclusive code point offsets.
    Spans are sorted by start and then in the order email, ip, card, phone, identifier. Seeds of
    different kinds may overlap. Discovered spans have the kind ``identifier`` and never overlap.
    """
    keys_df = docs.select(row_key().alias("key"))
    doc_spans_df = _collect_spans_per_document(_find_spans(docs, config), "confidence")
    return keys_df.join(doc_spans_df, "key", "left").selectExpr(
        "key.id AS doc_id", f"coalesce(spans, cast(array() AS {_SPANS})) AS spans"
    )


def mask_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans,
    including nulls, are unchanged. An ``n_chars`` column, if present, is updated for masked texts.
    """
    window = Window.partitionBy("key").orderBy("start", "kind")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans_df = _find_spans(docs, config).withColumn(
        "covered", zeroifnull(max_prior_end)
    )
    doc_spans_df = checkpoint(_collect_spans_per_document(spans_df, "covered"))
    span_count = doc_spans_df.selectExpr("zeroifnull(sum(size(spans)))").first()[0]
    keyed_df = docs.select(row_key().alias("key"), struct("*").alias("doc"))
    chunks_expr = f"regexp_extract_all(doc.text, '(?s).{{1,{_CHUNK_CHARS}}}', 0)"
    masked_df = (
        keyed_df.join(broadcast_if_small(doc_spans_df, span_count), "key", "left")
        .selectExpr("doc", "spans", f"IF(spans IS NULL, NULL, {chunks_expr}) AS chunks")
        .select("doc", when(col("spans").isNotNull(), _masked_text()).alias("masked"))
    )
    columns = {name: col(f"doc.{quoted(name)}") for name in docs.columns}
    columns["text"] = coalesce("masked", columns["text"])
    if "n_chars" in columns:
        masked_length = length("masked").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(masked_length, columns["n_chars"])
    return masked_df.select(*(column.alias(name) for name, column in columns.items()))


def discover_identifiers(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``value, confidence`` for the candidate strings matched by trusted patterns.

    Pattern-string pairs are deduplicated, so repeated mentions do not increase confidence.
    """
    edges = checkpoint(
        _with_patterns(mentions)
        .groupBy("pattern", "value")
        .agg(F.max("is_seed").alias("is_seed"))
    )
    edge_count = edges.count()
    # Seed scores are constant, so count seeds once and exclude them from the loop. Also exclude
    # patterns that match only seeds, or too few strings to ever reach the minimum confidence.
    pattern_counts = edges.groupBy("pattern").agg(
        count("*").alias("strings"), count_if("is_seed").alias("seeds")
    )
    eligible_patterns = pattern_counts.filter("seeds < strings").filter(
        col("strings") / (col("strings") + config.doubt) >= config.min_confidence
    )
    candidate_edges = checkpoint(
        coalesce_for_row_count(
            join_lookup(
                edges.filter("NOT is_seed"), eligible_patterns, "pattern", edge_count
            ),
            edge_count,
        )
    )
    candidate_count = candidate_edges.count()

    support = expr(f"max(seeds) + double({_TOTAL_CONFIDENCE})")
    known_df = candidate_edges.selectExpr("value", "0D AS confidence").limit(0)
    known_count = 0
    total = 0
    for _ in islice(repeat(None), config.steps):
        trusted_patterns = (
            join_lookup(candidate_edges, known_df, "value", known_count, "left")
            .groupBy("pattern")
            .agg((support / (F.max("strings") + config.doubt)).alias("trust"))
            .filter(col("trust") >= config.min_confidence)
        )
        matches = join_lookup(
            candidate_edges, trusted_patterns, "pattern", candidate_count
        ).groupBy("value")
        scored_df = matches.agg((F.max("trust") * config.decay).alias("confidence"))
        known_df = checkpoint(coalesce_for_row_count(scored_df, candidate_count))
        previous_total = total
        known_count, total = known_df.selectExpr("count(*)", _TOTAL_CONFIDENCE).first()
        # Scores never decrease. Even without a new string, an increase may qualify another pattern.
        if total - previous_total <= config.tolerance:
            break
    return known_df


def _find_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the spans of all seeds and discovered identifiers, with their ``confidence``."""
    mentions = checkpoint(find_mentions(docs))
    identifiers = discover_identifiers(mentions, config)
    discovered_df = join_lookup(
        mentions.filter("NOT is_seed"), identifiers, "value", identifiers.count()
    )
    seeds = mentions.filter("is_seed").withColumn("confidence", lit(1.0))
    return seeds.unionByName(discovered_df).select(
        "key", "kind", "start", "end", "confidence"
    )


def _with_patterns(mentions: DataFrame) -> DataFrame:
    """Explode mentions into one row per ``pattern`` containing a word, such as ``write to <>``."""

    def tokenize(column_name: str) -> Column:
        normalized = regexp_replace(lower(column_name), "[0-9]+", "0")
        return regexp_extract_all(normalized, lit(_CONTEXT_TOKEN), 0).alias(column_name)

    def build_pattern_expr(tokens_before: int, tokens_after: int) -> str:
        left = (f"try_element_at(before, {i})" for i in range(-tokens_before, 0))
        right = (f"try_element_at(after, {i + 1})" for i in range(tokens_after))
        return " || ' ' || ".join([*left, "'<>'", *right])

    pattern_exprs = ", ".join(build_pattern_expr(*shape) for shape in PATTERN_SHAPES)
    return (
        mentions.select("value", "is_seed", tokenize("before"), tokenize("after"))
        .selectExpr("value", "is_seed", f"explode(array({pattern_exprs})) AS pattern")
        .filter(col("pattern").rlike(r"\p{L}"))
    )


def _collect_spans_per_document(spans_df: DataFrame, extra_column: str) -> DataFrame:
    """Collect each key's sorted ``spans`` as ``kind, start, end`` plus ``extra_column``."""
    kind_names = typed_literal([kind.name for kind in KINDS], "array<string>")

    def resolve_kind_name(span: Column) -> Column:
        other_fields = (
            span[field].alias(field) for field in ("start", "end", extra_column)
        )
        return struct(get(kind_names, span["kind"]).alias("kind"), *other_fields)

    sorted_spans = sort_array(
        collect_list(struct("start", "kind", "end", extra_column))
    )
    return spans_df.groupBy("key").agg(
        transform(sorted_spans, resolve_kind_name).alias("spans")
    )


def _masked_text() -> Column:
    """Concatenate the text in ``chunks`` outside any span, with a placeholder per masked range."""

    def build_substring_expr(start: str, end: str) -> str:
        first_chunk = f"{start} div {_CHUNK_CHARS} + 1"
        chunk_count = f"({end} - {start}) div {_CHUNK_CHARS} + 2"
        chunk_text = (
            f"array_join(slice(chunks, int({first_chunk}), int({chunk_count})), '')"
        )
        return f"substr({chunk_text}, int({start} % {_CHUNK_CHARS} + 1), int({end} - {start}))"

    segment = f"{build_substring_expr('span.covered', 'span.start')} || '[' || upper(span.kind) || ']'"
    segments = f"transform(filter(spans, span -> span.start >= span.covered), span -> {segment})"
    tail = build_substring_expr("array_max(spans.`end`)", "length(doc.text)")
    return expr(f"array_join({segments}, '') || {tail}")
