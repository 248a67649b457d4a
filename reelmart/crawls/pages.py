"""Parse saved search pages into DataFrames, deduplicating by crawl id and page number.

Payloads are parsed in the scan stage, so only the extracted fields are shuffled.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import contains, expr, lit

from reelmart.crawls import responses
from reelmart.crawls.json_search import configure_arrow_batch_size
from reelmart.functions.numbers import seconds_to_minutes
from reelmart.functions.text import join_genre_names
from reelmart.operators.ranking import first_per_key
from reelmart.schemas import TITLE_FIELDS

PAGE_KEY = {"crawl_id": "bigint", "page_no": "bigint"}
PARSED_PAGE_SCHEMA = PAGE_KEY | responses.RESPONSE_SCHEMA | {"end_cursor": "string"}


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep one arbitrary row per crawl id and page number."""
    return pages.dropDuplicates(list(PAGE_KEY))


def parse_pages(pages: DataFrame, detail: responses.Detail = "fields") -> DataFrame:
    """Replace ``payload`` with the :data:`PARSED_PAGE_SCHEMA` columns. Supports streaming input.

    ``status`` is ``unreadable`` (not a single valid JSON object), ``no_data``, ``no_connection`` or
    ``found``. ``end_cursor`` is ``pageInfo.endCursor``, falling back to the last item's cursor, and
    is null if the page has no items.
    """
    other_cols = [name for name in pages.columns if name != "payload"]
    end_cursor = """IF(size(items) > 0,
        coalesce(stated_cursor, nullif(try_element_at(items, -1).item_cursor, '')), NULL)"""
    response = responses.parse_response("payload", detail)
    parsed = configure_arrow_batch_size(pages).withColumn("response", response)
    return parsed.selectExpr(*other_cols, "response.*").withColumn(
        "end_cursor", expr(end_cursor)
    )


def extract_page_connections(pages: DataFrame) -> DataFrame:
    """Return each page's status and, if present, its connection path and pagination metadata."""
    parsed = parse_pages(pages, detail="connection")
    return deduplicate_pages(
        parsed.selectExpr(*PAGE_KEY, *responses.RESPONSE_SCHEMA).drop("items")
    )


def _normalize_title_fields(df: DataFrame) -> DataFrame:
    derived_cols = {
        "runtime_minutes": seconds_to_minutes("runtime_seconds"),
        "genres": join_genre_names("genre_names"),
    }
    normalized = df.withColumns(derived_cols).fillna(
        "", ["tconst", "title", "title_type"]
    )
    return normalized.drop("runtime_seconds", "genre_names")


def explode_page_items(parsed: DataFrame) -> DataFrame:
    """Explode deduplicated parsed pages into one row per item, with title fields and page columns.

    ``edge_no`` is the item's 0-based index among all edges. Missing strings are empty, and numbers
    that are missing or have the wrong JSON type are null.
    """
    return _normalize_title_fields(
        parsed.selectExpr("*", "inline(items)").drop("items")
    )


def extract_title_fields(nodes: DataFrame, column: str) -> DataFrame:
    """Replace a JSON string column of title nodes with the fields of :func:`explode_page_items`."""
    other_cols = [name for name in nodes.columns if name != column]
    title = responses.parse_title_node(column)
    parsed = (
        configure_arrow_batch_size(nodes)
        .withColumn("_title", title)
        .select(*other_cols, "_title.*")
    )
    return _normalize_title_fields(parsed).select(*other_cols, *TITLE_FIELDS)


def page_title_ids(pages: DataFrame) -> DataFrame:
    """Return every title id found anywhere in each page, numbered from 1 in document order."""
    ids = responses.find_ids("payload").alias("ids")
    ids_by_page = deduplicate_pages(
        configure_arrow_batch_size(pages).select(*PAGE_KEY, ids)
    )
    exploded = ids_by_page.selectExpr(*PAGE_KEY, "posexplode(ids) AS (place, tconst)")
    return exploded.selectExpr(*PAGE_KEY, "place + 1L AS hit_no", "tconst")


def page_first_value(
    pages: DataFrame, keys: Collection[str] = ("message", "code")
) -> DataFrame:
    """Return each page's first value for any of ``keys``, at any depth; omit pages with none."""
    if all(key.isascii() and key.isidentifier() for key in keys):
        # These keys appear in the payload either verbatim or with a Unicode-escaped ASCII
        # character. Most pages contain neither, so pre-filter to avoid parsing them.
        tokens = [*keys, *(f"\\u00{digit}" for digit in "34567")]
        pages = pages.filter(
            reduce(or_, (contains("payload", lit(token)) for token in tokens))
        )
    first_value = responses.find_first_value("payload", keys).alias("found")
    extracted = configure_arrow_batch_size(pages).select(*PAGE_KEY, first_value)
    return (
        deduplicate_pages(extracted)
        .select(*PAGE_KEY, "found.*")
        .filter("found_path IS NOT NULL")
    )


def page_key_paths(pages: DataFrame, max_items: int = 3) -> DataFrame:
    """Profile the title node schema: the item count and first and last seen times per key path.

    Array elements share a structure, so only the first ``max_items`` of each array are inspected.
    """
    paths = responses.extract_node_key_paths("payload", max_items).alias("paths")
    return (
        deduplicate_pages(
            configure_arrow_batch_size(pages).select(*PAGE_KEY, "fetched_at", paths)
        )
        .selectExpr("fetched_at", "inline(paths)")
        .groupBy("key_path")
        .agg(
            expr("sum(item_count) AS item_count"),
            expr("min(fetched_at) AS first_seen"),
            expr("max(fetched_at) AS last_seen"),
        )
    )


def get_first_pages(pages: DataFrame) -> DataFrame:
    """Return each crawl's first saved page."""
    return first_per_key(pages, ["crawl_id"], ["page_no"])


def schema_hints(pages: DataFrame) -> DataFrame:
    """Return the sorted ``key_paths`` of each page's first item; empty if the page has no items."""
    paths = responses.extract_node_key_paths("payload", first_only=True)["key_path"]
    return configure_arrow_batch_size(pages).select(*PAGE_KEY, paths.alias("key_paths"))
