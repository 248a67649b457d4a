"""Column functions that parse saved search responses regardless of their JSON structure.

A response holds its results in a GraphQL connection: an object with an ``edges`` array and,
usually, a ``pageInfo``. An item is an edge that resolves to a title id.
"""

import re
import sys
from collections import Counter
from collections.abc import Collection, Iterator
from typing import Literal

from pyspark import cloudpickle
from pyspark.sql import Column

from reelmart.crawls.json_search import (
    walk_json,
    key_paths,
    map_documents,
    find_matching_strings,
    get_nested_value,
    replace_lone_surrogates,
)
from reelmart.functions.text import TITLE_ID
from reelmart.schemas import to_ddl

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Level of detail to parse: no items, only item ids and cursors, or their title fields as well.
Detail = Literal["connection", "ids", "fields"]

_TITLE_SCHEMA = """tconst string, title string, title_type string, release_year bigint,
    runtime_seconds double, genre_names array<string>, average_rating double, num_votes bigint"""
RESPONSE_SCHEMA = {
    "status": "string",
    "connection_path": "string",
    "edge_count": "bigint",
    "stated_cursor": "string",
    "has_next_page": "boolean",
    "items": f"array<struct<edge_no bigint, item_cursor string, {_TITLE_SCHEMA}>>",
}

_TITLE_ID = re.compile(TITLE_ID)
_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


def parse_response(payload: Column | str, detail: Detail = "fields") -> Column:
    """Return a :data:`RESPONSE_SCHEMA` struct with the connection path, paging state and items."""

    def parse_document(document: dict | None) -> dict:
        if get_nested_value(document, (dict,), "data") is None:
            return {
                "status": "unreadable" if document is None else "no_data",
                "items": [],
            }
        path, connection = _find_connection(document)
        if connection is None:
            return {"status": "no_connection", "items": []}
        items = () if detail == "connection" else _iter_items(connection)
        return {
            "status": "found",
            "connection_path": replace_lone_surrogates(f"data{path}"),
            "edge_count": len(connection["edges"]),
            "stated_cursor": _get_string(connection, "pageInfo", "endCursor") or None,
            "has_next_page": get_nested_value(
                connection, (bool,), "pageInfo", "hasNextPage"
            ),
            "items": [
                item | _extract_title_fields(node) if detail == "fields" else item
                for item, node in items
            ],
        }

    return map_documents(payload, parse_document, to_ddl(RESPONSE_SCHEMA))


def parse_title_node(node: Column | str) -> Column:
    """Return the id and fields of one title node, as :func:`parse_response` does for each item."""

    def parse_document(document: dict | None) -> dict:
        return {"tconst": _extract_title_id(document)} | _extract_title_fields(document)

    return map_documents(node, parse_document, _TITLE_SCHEMA)


def extract_node_key_paths(
    payload: Column | str, max_items: int = 3, first_only: bool = False
) -> Column:
    """Return an array of ``(key_path, item_count)`` for all item nodes, or only the first."""

    def count_paths(document: dict | None) -> list[tuple[str, int]]:
        counts: Counter[str] = Counter()
        for _, node in _iter_items(_find_connection(document)[1]):
            counts.update(key_paths(node, max_items))
            if first_only:
                break
        return sorted(
            (replace_lone_surrogates(path[1:]), count) for path, count in counts.items()
        )

    return map_documents(
        payload, count_paths, "array<struct<key_path string, item_count bigint>>"
    )


def find_ids(payload: Column | str, pattern: str = TITLE_ID) -> Column:
    """Return every string value that fully matches ``pattern``, in document order."""
    regex = re.compile(pattern)

    def find_matches(document: dict | None) -> list[str]:
        return [
            replace_lone_surrogates(text)
            for text in find_matching_strings(document, regex)
        ]

    return map_documents(payload, find_matches, "array<string>")


def find_first_value(payload: Column | str, keys: Collection[str]) -> Column:
    """Return the path, type and text of the first non-null, non-empty value for any of ``keys``."""
    target_keys = frozenset(keys)

    def find_match(document: dict | None) -> tuple[str | None, ...]:
        for path, key, value in walk_json(document):
            if key in target_keys and value is not None and value != "":
                return (
                    replace_lone_surrogates(path[1:]),
                    _TYPE_NAMES[type(value)],
                    _get_string(value),
                )
        return None, None, None

    return map_documents(
        payload, find_match, "found_path string, value_type string, text_value string"
    )


def _find_connection(document: dict | None) -> tuple[str, dict | None]:
    """Find a connection in ``data``, searching in reverse so later connections take precedence."""
    for path, _, value in walk_json(
        get_nested_value(document, (dict,), "data"), last_first=True
    ):
        if get_nested_value(value, (list,), "edges") is not None:
            return path, value
    return "", None


def _iter_items(connection: dict | None) -> Iterator[tuple[dict, dict]]:
    """Yield ``(item, node)`` for each edge that is an object and resolves to a title id."""
    for edge_no, edge in enumerate(
        get_nested_value(connection, (list,), "edges") or ()
    ):
        node = _unwrap(edge, "node")
        if type(edge) is dict and (title_id := _extract_title_id(node)):
            cursor = _get_string(edge, "cursor") or ""
            yield {"edge_no": edge_no, "item_cursor": cursor, "tconst": title_id}, node


def _extract_title_id(node: dict | None) -> str | None:
    """Return the title's ``id`` if valid, falling back to the first valid id nested within it."""
    title = _unwrap(node, "title")
    title_id = get_nested_value(title, (str,), "id")
    if title_id and _TITLE_ID.fullmatch(title_id):
        return title_id
    return next(find_matching_strings(title, _TITLE_ID), None)


def _extract_title_fields(node: dict | None) -> dict:
    """Extract title fields. Values of the wrong JSON type, such as quoted numbers, become None."""
    title = _unwrap(node, "title")
    genres = get_nested_value(title, (list,), "titleGenres", "genres") or ()
    return {
        "title": _get_string(title, "titleText", "text"),
        "title_type": _get_string(title, "titleType", "text"),
        "release_year": _get_bigint(title, "releaseYear", "year"),
        "runtime_seconds": _get_double(title, "runtime", "seconds"),
        "genre_names": [_get_string(entry, "genre", "text") for entry in genres],
        "average_rating": _get_double(title, "ratingsSummary", "aggregateRating"),
        "num_votes": _get_bigint(title, "ratingsSummary", "voteCount"),
    }


def _unwrap(outer: dict | None, key: str) -> dict | None:
    inner = get_nested_value(outer, (dict,), key)
    return outer if inner is None else inner


def _get_string(value: object, *keys: str) -> str | None:
    return replace_lone_surrogates(get_nested_value(value, (str,), *keys))


def _get_bigint(value: object, *keys: str) -> int | None:
    number = get_nested_value(value, (int,), *keys)
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _get_double(value: object, *keys: str) -> float | None:
    number = get_nested_value(value, (int, float), *keys)
    return (
        float(number)
        if number is not None and abs(number) <= sys.float_info.max
        else None
    )
