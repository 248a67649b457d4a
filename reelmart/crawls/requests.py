"""Parse and build the search API requests for a crawl."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from reelmart.functions.urls import (
    get_first_parameter,
    is_json_object,
    extract_json_members,
    extract_json_string,
    extract_url_endpoint,
    parse_url_parameters,
)

# Crawler defaults for values missing from a crawl's settings or URL.
DEFAULT_ENDPOINT = "https://api.titles.example/"
DEFAULT_OPERATION = "AdvancedTitleSearch"
DEFAULT_QUERY_HASH = "default"
DEFAULT_PAGING = {"row_limit": 1000, "page_size": 50}
DEFAULT_SEARCH = {
    "locale": "zh-TW",
    "sort_by": "POPULARITY",
    "sort_order": "ASC",
    "min_rating": 8.0,
    "max_rating": 10.0,
}

REQUEST_PARTS = ("endpoint", "operation_name", "variables_json", "query_hash")


def parse_request_urls(
    df: DataFrame, url_col: str, default_hash: str = DEFAULT_QUERY_HASH
) -> DataFrame:
    """Replace a column of request URLs with ``is_valid`` and the :data:`REQUEST_PARTS` columns.

    A URL is valid if it is HTTP or HTTPS and its ``variables`` and ``extensions``, which default to
    ``{}``, are JSON objects. All request parts are null for an invalid URL.
    """
    other_cols = [name for name in df.columns if name != url_col]
    parsed = df.withColumn("_parameters", parse_url_parameters(url_col)).withColumns(
        {
            "endpoint": extract_url_endpoint(url_col),
            "operation_name": get_first_parameter(
                "_parameters", "operationName", DEFAULT_OPERATION
            ),
            "variables_json": get_first_parameter("_parameters", "variables", "{}"),
            "_extensions": get_first_parameter("_parameters", "extensions", "{}"),
        }
    )
    is_valid = col(url_col).rlike(r"\Ahttps?://") & is_json_object("variables_json")
    query_hash = extract_json_string("_extensions", "$.persistedQuery.sha256Hash")
    validated = parsed.withColumns(
        {
            "is_valid": coalesce(is_valid & is_json_object("_extensions"), lit(False)),
            "query_hash": coalesce(query_hash, lit(default_hash)),
        }
    )
    request_cols = (
        expr(f"IF(is_valid, {name}, NULL) AS {name}") for name in REQUEST_PARTS
    )
    return validated.select(*other_cols, "is_valid", *request_cols)


def with_settings(crawls: DataFrame, runs: DataFrame) -> DataFrame:
    """Join settings from ``runs`` onto ``crawls`` (one row per crawl), filling nulls with defaults.

    A crawl that ``uses_start_url`` takes its search from that URL, so its search settings are null.
    """
    settings = runs.selectExpr(
        "crawl_id", "start_url", *DEFAULT_PAGING, *DEFAULT_SEARCH
    )
    return (
        crawls.join(settings, "crawl_id", "left")
        .fillna(DEFAULT_PAGING | DEFAULT_SEARCH)
        .withColumn("uses_start_url", expr("coalesce(start_url != '', false)"))
        .withColumns(
            {name: expr(f"IF(uses_start_url, NULL, {name})") for name in DEFAULT_SEARCH}
        )
    )


def with_requests(settings: DataFrame, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Add each crawl's :data:`REQUEST_PARTS` columns to the output of :func:`with_settings`.

    They are parsed from the start URL if there is one, and are null if it is invalid. Otherwise
    they are built from the search settings.
    """
    variables = expr(
        """to_json(named_struct(
            'locale', locale, 'sortBy', sort_by, 'sortOrder', sort_order,
            'userRatingsConstraint', named_struct(
                'aggregateRatingRange', named_struct('min', min_rating, 'max', max_rating))))"""
    )
    fallbacks = (
        lit(endpoint),
        lit(DEFAULT_OPERATION),
        variables,
        lit(DEFAULT_QUERY_HASH),
    )
    uses_start_url = col("uses_start_url")
    request_cols = {
        name: when(uses_start_url, col(name)).otherwise(fallback)
        for name, fallback in zip(REQUEST_PARTS, fallbacks)
    }
    return parse_request_urls(settings, "start_url").withColumns(request_cols)


def build_next_requests(
    resume_points: DataFrame, runs: DataFrame, endpoint: str = DEFAULT_ENDPOINT
) -> DataFrame:
    """Build the next request URL for each resume point.

    Search variables are preserved, with ``first`` set to the page size and ``after`` to the latest
    cursor. ``request_url`` is null for a crawl whose start URL is invalid.
    """
    crawls = with_settings(
        resume_points.select("crawl_id", "next_page_no", "after_cursor"), runs
    )
    paging_json = (
        "to_json(map('first', page_size::variant, 'after', after_cursor::variant))"
    )
    search_vars = (
        "filter(members, member -> member.name NOT IN ('first', 'after')).text"
    )
    variables = f"'{{' || array_join(array_append({search_vars}, substr({paging_json}, 2)), ',')"
    extensions = """to_json(named_struct(
        'persistedQuery', named_struct('sha256Hash', query_hash, 'version', 1)))"""
    url = f"""endpoint
        || '?operationName=' || url_encode(operation_name)
        || '&variables=' || url_encode({variables})
        || '&extensions=' || url_encode({extensions})"""
    requests = with_requests(crawls, endpoint)
    requests = requests.withColumn("members", extract_json_members("variables_json"))
    return requests.selectExpr("crawl_id", "next_page_no", f"{url} AS request_url")
