"""Allow or block URLs using rule lists of any size.

Each rule is compiled to a regular expression and the literal tokens that any matching URL must
contain, then indexed by whichever of those tokens occurs in the fewest URLs. An equi-join on URL
tokens selects a few candidate rules, and only their expressions are evaluated. If the index is too
large to broadcast, hot tokens such as ``com`` are salted, or dropped before the shuffle if no rule
is indexed by them.

Compiled rules have the columns ``rule, kind, verdict, priority, regex, tokens``, and several lists
can be combined with ``unionByName``. They are matched against a URL's host, path and query.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    when,
)

from reelmart.llm.frames import (
    ascii_lower,
    join_lookup,
    join_lookup_many,
    broadcast_if_small,
    row_key,
)
from reelmart.sources.scratch import checkpoint

SITE_RULE_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}
PATTERN_RULE_SCHEMA = {"verdict": "string", "pattern": "string"}

# A starter blocklist for gambling, adult, pill, spam and advertising URLs.
UNWANTED_PATTERNS = (
    ("block", "||casino^"),
    ("block", "||casino-"),
    ("block", "||casino."),
    ("block", "-casino."),
    ("block", "||poker."),
    ("block", "-bets."),
    ("block", "||adult-"),
    ("block", "||porn."),
    ("block", "||xxx^"),
    ("block", "-pills."),
    ("block", "/buy-viagra-"),
    ("block", "||spam-"),
    ("block", "||ads."),
    ("block", "||ads-"),
    ("block", "||adserver."),
    ("block", "/banner/*/click^"),
    ("block", "^affiliate_id="),
    ("allow", "||adult-education."),
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_ANY_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^A-Za-z0-9_.%-]|\z)"
# Added to every URL's tokens so that rules without a literal token are still evaluated.
_MATCH_ALL_TOKEN = ""
# Nominal row size, used to convert index bytes to a row count for the broadcast threshold.
_SHORT_ROW_BYTES = 64


def site_rules(rules: DataFrame) -> DataFrame:
    """Compile ``verdict, host, path`` rows into rules with names like ``example.org/en/``.

    A rule matches its host and all subdomains if its path is a case-sensitive prefix of the URL's
    path. The longest rule wins, and site rules take precedence over pattern rules. Rows with a null
    are ignored.
    """
    named_rules = rules.dropna(subset=list(SITE_RULE_SCHEMA)).select(
        concat(ascii_lower("host"), "path").alias("rule"), "verdict", "path"
    )
    has_path = col("path") != ""
    host_boundary = when(has_path, "").otherwise("(?![^/?])")
    return named_rules.select(
        "rule",
        lit("site").alias("kind"),
        "verdict",
        (length("rule") + 1).alias("priority"),
        concat(lit(_ANY_SUBDOMAIN), _escape_regex("rule"), host_boundary).alias(
            "regex"
        ),
        _extract_complete_tokens(
            concat("rule", when(has_path, "*").otherwise(""))
        ).alias("tokens"),
    )


def pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile ``verdict, pattern`` rows written in Adblock-style filter syntax.

    ``*`` matches any text, ``^`` a separator or the end, a leading ``||`` the start of the host or
    one of its labels, and a trailing ``|`` the end. Matching is ASCII case-insensitive. ``allow``
    rules are exceptions and take precedence over ``block`` rules. Rows with a null or an empty
    pattern are ignored.
    """
    pattern = col("pattern")
    host_anchored = pattern.startswith("||")
    end_anchored = pattern.endswith("|")
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    body_regex = replace(_escape_regex(body), lit(r"\*"), lit(".*"))
    regex = concat(
        lit("(?is)"),
        when(host_anchored, _ANY_SUBDOMAIN).otherwise(""),
        replace(body_regex, lit(r"\^"), lit(_SEPARATOR)),
        when(end_anchored, r"\z").otherwise(""),
    )
    padded = concat(
        when(host_anchored, "").otherwise("*"),
        body,
        when(end_anchored, "").otherwise("*"),
    )
    return rules.filter("verdict IS NOT NULL AND pattern != ''").select(
        pattern.alias("rule"),
        lit("pattern").alias("kind"),
        "verdict",
        expr("IF(verdict = 'allow', 0, -1) AS priority"),
        regex.alias("regex"),
        _extract_complete_tokens(padded).alias("tokens"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Return ``page_id, host, path, rule, kind, verdict`` for each ``page_id, url`` row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A to Z lower-cased; the path
    continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The matching
    rule with the highest priority wins; ties prefer ``block``, then the first rule by name.
    Unmatched URLs get a null rule and the ``default`` verdict.
    """
    urls = _parse_urls(pages)
    url_tokens = regexp_extract_all(ascii_lower("address"), lit("[a-z0-9]+"), 0)
    exploded = urls.select(
        "key",
        "address",
        explode(array_union(url_tokens, array(lit(_MATCH_ALL_TOKEN)))).alias("token"),
    )
    index = checkpoint(index_rules(rules, exploded))
    index_bytes = (
        index.selectExpr("sum(octet_length(rule || regex || token))").first()[0] or 0
    )
    candidates = join_lookup_many(
        exploded, index, "token", index_bytes // _SHORT_ROW_BYTES
    )
    best_expr = (
        "min(struct(-priority, verdict != 'block', rule, kind, verdict)) AS best"
    )
    best_matches = (
        candidates.filter("address RLIKE regex").groupBy("key").agg(expr(best_expr))
    )
    return urls.join(best_matches, "key", "left").select(
        col("key.id").alias("page_id"),
        "host",
        "path",
        "best.rule",
        "best.kind",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Replace each rule's ``tokens`` with its least frequent ``token`` in ``url_tokens``.

    Ties go to the longest token.
    """
    rule_tokens = checkpoint(
        rules.withColumn("token", explode_outer("tokens"))
        .drop("tokens")
        .fillna({"token": _MATCH_ALL_TOKEN})
    )
    rule_token_count = rule_tokens.count()
    token_filter = broadcast_if_small(rule_tokens.select("token"), rule_token_count)
    counts = url_tokens.groupBy("token").count().join(token_filter, "token", "semi")
    rarest_first = Window.partitionBy(
        "rule", "kind", "verdict", "priority", "regex"
    ).orderBy(asc_nulls_first("count"), length("token").desc(), "token")
    ranked = join_lookup(
        rule_tokens, counts, "token", rule_token_count, "left"
    ).withColumn("rarity", row_number().over(rarest_first))
    return ranked.filter("rarity = 1").drop("count", "rarity")


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path, query = (
        regexp_extract(expr("nvl(url, '')"), _URL_PARTS, n) for n in (1, 2, 3)
    )
    parts = pages.select(
        row_key("page_id", "url").alias("key"),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    return parts.selectExpr("key", "host", "path", "host || path || query AS address")


def _escape_regex(literal: Column | str) -> Column:
    return regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _extract_complete_tokens(pattern: Column) -> Column:
    """Return alphanumeric runs not adjacent to ``*``, which must be whole tokens in a matching URL."""
    token_regex = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
    return array_distinct(regexp_extract_all(ascii_lower(pattern), lit(token_regex), 0))
