"""Locate known and candidate mentions of personally identifiable information (PII) in text.

The regexes use possessive quantifiers and match only from the start of a run of their characters.
They are equivalent to the naive patterns, but take linear time and constant stack space on runs of
any length.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
)

from reelmart.llm.frames import row_key


class MentionKind(NamedTuple):
    """A kind of mention: a regular expression, and a SQL condition on each matched ``value``."""

    name: str
    regex: str
    condition: str


_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, at) -> try_cast(digit AS int) * (1 + at % 2)),
    0,
    (total, product) -> total + IF(product > 9, product - 9, product)
)"""
_OCTET = "^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"

# Kinds identifiable by format alone. They seed the search for other identifiers.
SEED_KINDS = (
    MentionKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    MentionKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        f"forall(split(value, '[.]'), part -> part RLIKE '{_OCTET}')",
    ),
    MentionKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length(digits) BETWEEN 12 AND 19 AND {_LUHN_SUM} % 10 = 0",
    ),
    MentionKind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 9 AND 15"),
)
# Anything resembling a code, number or handle. It can only be classified as PII from context.
CANDIDATE_KIND = MentionKind(
    "identifier",
    r"[+@]?[A-Za-z0-9]++(?:[._@/:-][A-Za-z0-9]++|(?<=[0-9]) [0-9]++(?![A-Za-z]))*+",
    "length(value) BETWEEN 6 AND 128 AND (length(digits) >= 3 OR contains(value, '@'))",
)
KINDS = (*SEED_KINDS, CANDIDATE_KIND)

# Every mention contains a digit or an at sign.
MENTION_PREFILTER = "coalesce(text, '') RLIKE '[0-9@]'"
_CONTEXT_CHARS = 64


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return ``key, kind, is_seed, start, end, value, before, after`` for every mention.

    ``key`` is the document's row key and ``kind`` is an index into :data:`KINDS`. Offsets are
    zero-based, end-exclusive and measured in code points. Each kind is matched independently,
    leftmost first and without overlaps. Matches that fail their condition are dropped, as are
    candidates that overlap a seed. ``before`` and ``after`` contain short context snippets.
    Duplicate rows are reported once.
    """
    matches_df = (
        docs.filter(MENTION_PREFILTER)
        .select(
            row_key().alias("key"),
            posexplode(array(*map(_split_text_by_kind, KINDS))).alias("kind", "c"),
        )
        .selectExpr(
            "key",
            "kind",
            f"""inline(transform(c.found, (value, at) -> struct(
                at AS at,
                value AS value,
                length(c.gaps[at]) + length(value) AS advance,
                right(c.gaps[at], {_CONTEXT_CHARS}) AS before,
                left(c.gaps[at + 1], {_CONTEXT_CHARS}) AS after
            )))""",
        )
        # Partition matches by document so distinct() and all windows below share one shuffle.
        .repartition("key")
        .distinct()
    )
    when_clauses = " ".join(
        f"WHEN {kind_index} THEN {kind.condition}"
        for kind_index, kind in enumerate(KINDS)
    )
    spans_df = (
        matches_df.withColumn(
            "end", expr("sum(advance) OVER (PARTITION BY key, kind ORDER BY at)")
        )
        .withColumn("start", col("end") - length("value"))
        .withColumn("digits", regexp_replace("value", "[^0-9]+", ""))
        .filter(f"CASE kind {when_clauses} END")
        .withColumn("is_seed", col("kind") < len(SEED_KINDS))
    )
    doc_window = Window.partitionBy("key")
    max_seed_end = expr("max(IF(is_seed, `end`, 0))").over(doc_window.orderBy("start"))
    next_seed_start = expr("min(IF(is_seed, start, NULL))").over(
        doc_window.orderBy(desc("start"))
    )
    no_seed_overlap = (max_seed_end <= col("start")) & (
        coalesce(next_seed_start, "end") >= col("end")
    )
    return (
        spans_df.withColumn("is_clear", no_seed_overlap)
        .filter("is_seed OR is_clear")
        .select("key", "kind", "is_seed", "start", "end", "value", "before", "after")
    )


def _split_text_by_kind(kind: MentionKind) -> Column:
    """Split ``text`` into regex matches (``found``) and the segments around them (``gaps``)."""
    regex = kind.regex
    if kind is CANDIDATE_KIND:
        # Skip ordinary words here so they are never exploded into rows.
        regex = r"(?<![A-Za-z0-9])(?=[A-Za-z._/:+-]{0,127}+[0-9@])" + regex
    matches = regexp_extract_all("text", lit(regex), 0)
    return struct(matches.alias("found"), split("text", regex).alias("gaps"))
