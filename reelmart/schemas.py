"""Schemas for the raw inputs and the typed tables built from them.

A schema is an ordered mapping from column name to Spark SQL type, so schemas can be merged with
``|`` and unpacked directly into ``select``.
"""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def string_schema(columns: Iterable[str]) -> dict[str, str]:
    """Return a schema in which all the given columns are strings."""
    return dict.fromkeys(columns, "string")


def quoted(name: str) -> str:
    """Quote a column name for use in Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


BASICS_SCHEMA = {
    "tconst": "string",
    "title_type": "string",
    "primary_title": "string",
    "original_title": "string",
    "is_adult": "bigint",
    "start_year": "bigint",
    "end_year": "bigint",
    "runtime_minutes": "bigint",
    "genres": "string",
}
RATINGS_SCHEMA = {"tconst": "string", "average_rating": "double", "num_votes": "bigint"}
CATALOG_SCHEMA = BASICS_SCHEMA | RATINGS_SCHEMA
DUMP_ORDER = {"basics_line_no": "bigint", "ratings_line_no": "bigint"}

CRAWL_ID_FIELD = {"crawl_id": "bigint"}
LINE_NUMBER_FIELD = {"line_no": "bigint"}
TITLE_FIELDS = {
    "tconst": "string",
    "title": "string",
    "title_type": "string",
    "release_year": "bigint",
    "runtime_minutes": "bigint",
    "genres": "string",
    "average_rating": "double",
    "num_votes": "bigint",
}
LIST_FIELDS = {"list_rank": "bigint"} | TITLE_FIELDS | {"title_url": "string"}
RANKED_LIST = CRAWL_ID_FIELD | LIST_FIELDS
COHORT = {
    "crawl_id": "bigint",
    "list_rank": "bigint",
    "tconst": "string",
    "title": "string",
    "title_type": "string",
    "start_year": "bigint",
    "runtime_minutes": "bigint",
    "genres": "string",
    "average_rating": "double",
    "num_votes": "bigint",
    "title_url": "string",
    "decade": "bigint",
}

# Null markers used in the dumps.
DUMP_NULL = "\\N"
DUMP_MISSING_VALUES = ("", DUMP_NULL)

# Maps column names to their headers in dump and list files, where the two differ.
FILE_HEADERS = {
    "list_rank": "rank",
    "title_type": "titleType",
    "primary_title": "primaryTitle",
    "original_title": "originalTitle",
    "is_adult": "isAdult",
    "start_year": "startYear",
    "end_year": "endYear",
    "release_year": "year",
    "runtime_minutes": "runtimeMinutes",
    "average_rating": "averageRating",
    "num_votes": "numVotes",
}

RAW_TABLES: Mapping[str, Schema] = {
    "title_basics": LINE_NUMBER_FIELD | string_schema(BASICS_SCHEMA),
    "title_ratings": LINE_NUMBER_FIELD | string_schema(RATINGS_SCHEMA),
    "basics_lines": {"line_id": "bigint", "dump_date": "date", "raw_line": "string"},
    "rating_updates": {
        "update_id": "bigint",
        **string_schema(RATINGS_SCHEMA),
        "observed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "crawl_runs": {
        "crawl_id": "bigint",
        "search_id": "bigint",
        "started_at": "timestamp_ntz",
        "start_url": "string",
        "locale": "string",
        "sort_by": "string",
        "sort_order": "string",
        "min_rating": "double",
        "max_rating": "double",
        "row_limit": "bigint",
        "page_size": "bigint",
    },
    "api_pages": {
        "crawl_id": "bigint",
        "page_no": "bigint",
        "fetched_at": "timestamp_ntz",
        "request_url": "string",
        "payload": "string",
    },
    "list_rows": CRAWL_ID_FIELD | LINE_NUMBER_FIELD | string_schema(LIST_FIELDS),
    "list_files": {
        "crawl_id": "bigint",
        "landed_at": "timestamp_ntz",
        "csv_text": "string",
    },
}
