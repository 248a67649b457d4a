"""Column expressions for parsing request URLs and the JSON in their query parameters.

``parse_url`` rejects URLs that contain raw JSON or an unescaped percent sign. Both are common in
pasted URLs, so these functions parse the string directly. Columns are passed by name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    get,
    lit,
    nullif,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from reelmart.schemas import quoted

_MALFORMED_ESCAPE = "%(?![0-9A-Fa-f]{2})"
# Java replaces an encoded surrogate as a whole, whereas Unicode calls for one replacement per byte.
_SURROGATE_START = "(?i)%ED(?=%[AB])"

# Spark's JSON parser has a nesting limit of 1,000, which text with fewer brackets cannot reach.
_BRACKET_COUNT_THRESHOLD = 990
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_SCALAR = r"true|false|null|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# An array or object containing only placeholders: \x01 for a string and \x02 for any other value.
_FLAT_CONTAINER = r"\[(?:V(?:,V)*+)?\]|\{(?:\x01:V(?:,\x01:V)*+)?\}".replace(
    "V", r"[\x01\x02]"
)
_DEPTH_AFTER_TOKEN = (
    "so_far.depth + int(token IN ('[', '{')) - int(token IN (']', '}'))"
)


def extract_url_endpoint(url: str) -> Column:
    """Return the URL without its query string and fragment."""
    return regexp_extract(url, r"\A[^?#]*", 0)


def parse_url_parameters(url: str) -> Column:
    """Parse the query string into an ordered array of decoded ``(name, value)`` pairs.

    Plus signs become spaces, percent escapes are decoded as UTF-8, and malformed escapes are left
    unchanged.
    """
    query = rf"regexp_extract({quoted(url)}, r'\A[^?#]*+\?([^#]*)', 1)"
    query = f"regexp_replace({query}, r'{_MALFORMED_ESCAPE}', '%25')"
    pairs = f"split(regexp_replace({query}, r'{_SURROGATE_START}', '%FF'), '&')"
    return expr(f"""transform({pairs}, pair -> named_struct(
            'name', url_decode(substring_index(pair, '=', 1)),
            'value', url_decode(get(split(pair, '=', 2), 1))))""")


def get_first_parameter(parameters: str, name: str, default: str) -> Column:
    """Return the first non-empty value for ``name``, or ``default`` if there is none.

    ``parameters`` names a column produced by :func:`parse_url_parameters`.
    """
    matches = F.filter(
        parameters, lambda pair: (pair["name"] == name) & (pair["value"] != "")
    )
    return coalesce(get(matches, 0)["value"], lit(default))


def is_json_object(column: str) -> Column:
    """Check whether the text is exactly one strictly valid JSON object.

    Spark's parser ignores anything after the first value. No trailing content is valid inside both
    an array and an object, so the text is wrapped in each and parsed twice.
    """
    text = quoted(column)
    is_parseable = f"""try_parse_json('[' || {text} || ']') IS NOT NULL
        AND try_parse_json('{{"value":' || {text} || '}}') IS NOT NULL"""
    is_valid = f"IF({_count_opening_brackets(text)} < {_BRACKET_COUNT_THRESHOLD}, {is_parseable}, {_is_valid_deep_json(text)})"
    return expr(rf"{text} RLIKE r'\A\s*\{{' AND {is_valid}")


def extract_json_string(column: str, path: str) -> Column:
    """Return the value at a JSON path of object keys if it is a non-empty string, else null."""
    text = quoted(column)
    shallow_json = f"IF({_count_opening_brackets(text)} < {_BRACKET_COUNT_THRESHOLD}, {text}, {_truncate_json_depth(text, path.count('.'))})"
    value = try_variant_get(try_parse_json(expr(shallow_json)), path, "variant")
    is_string = schema_of_variant(value) == "STRING"
    return nullif(when(is_string, value.cast("string")), lit(""))


def extract_json_members(column: str) -> Column:
    """Return the ``name`` and raw ``text`` of each top-level member of a valid JSON object.

    The object may be nested to any depth.
    """
    tokens = rf"""regexp_extract_all(
        {quoted(column)}, r'{_STRING}|[\[\]{{}},]|[^"\[\]{{}},]++', 0)"""
    # Valid JSON has no control characters other than whitespace, so chr(1) is a safe delimiter.
    is_boundary = f"least(so_far.depth, {_DEPTH_AFTER_TOKEN}) = 0 OR so_far.depth = 1 AND token = ','"
    delimited = _rewrite_json_tokens(tokens, f"IF({is_boundary}, chr(1), token)")
    name = f"try_parse_json(regexp_extract(member, r'{_STRING}', 0))::string"
    return expr(f"""transform(
            filter(split({delimited}, chr(1)), member -> contains(member, ':')),
            member -> named_struct('name', {name}, 'text', member))""")


def _count_opening_brackets(text: str) -> str:
    return rf"regexp_count({text}, r'[\[{{]')"


def _is_valid_deep_json(text: str) -> str:
    """Build SQL that validates JSON of any depth by repeatedly collapsing innermost containers."""
    masked = f"regexp_replace(regexp_replace({text}, r'{_STRING}', chr(1)), r'{_SCALAR}', chr(2))"
    compact = rf"regexp_replace({masked}, r'[ \t\n\r]', '')"
    reduced = f"""aggregate(sequence(1, {_count_opening_brackets(text)}), {compact},
        (rest, step) -> regexp_replace(rest, r'{_FLAT_CONTAINER}', chr(2)))"""
    return rf"NOT {text} RLIKE r'[\x01\x02]' AND {reduced} = chr(2)"


def _truncate_json_depth(text: str, max_depth: int) -> str:
    """Build SQL that empties arrays and objects nested deeper than ``max_depth`` in valid JSON."""
    tokens = (
        rf"""regexp_extract_all({text}, r'{_STRING}|[\[\]{{}}]|[^"\[\]{{}}]++', 0)"""
    )
    return _rewrite_json_tokens(
        tokens,
        f"IF(least(so_far.depth, {_DEPTH_AFTER_TOKEN}) <= {max_depth}, token, '')",
    )


def _rewrite_json_tokens(tokens: str, replacement: str) -> str:
    """Build SQL that replaces each JSON token and concatenates the results.

    The ``replacement`` expression may reference ``token`` and ``so_far.depth``.
    """
    merge_expr = (
        f"struct({_DEPTH_AFTER_TOKEN} AS depth, so_far.kept || {replacement} AS kept)"
    )
    return f"aggregate({tokens}, struct(0 AS depth, '' AS kept), (so_far, token) -> {merge_expr}).kept"
