"""Cast the basics and ratings dumps to their schemas and join them into the catalog.

Catalog rows include ``basics_line_no`` and ``ratings_line_no``, which record the source row order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelmart.operators.cleaning import (
    coerce_numeric,
    filter_max_missing,
    require_columns,
)
from reelmart.operators.ordered import rank_first_rows
from reelmart.operators.ranking import first_per_key
from reelmart.operators.skew import many_to_many_join, many_to_many_left_join
from reelmart.schemas import (
    BASICS_SCHEMA,
    CATALOG_SCHEMA,
    DUMP_MISSING_VALUES,
    DUMP_NULL,
    DUMP_ORDER,
    RATINGS_SCHEMA,
    Schema,
)

JOIN_TYPES = ("left", "inner")


@dataclass(frozen=True)
class MergeOptions:
    """Join and filter options for the catalog merge. For both limits, 0 means no limit."""

    join_type: str = "left"
    max_missing_fields: int = 0
    row_limit: int = 0


def _clean_dump(raw: DataFrame, schema: Schema, dump_name: str) -> DataFrame:
    require_columns(raw.columns, ["line_no", *schema], f"the {dump_name} dump")
    # Leave the id unmodified so this filter and any later lookup can be pushed down to the scan.
    rows_with_id = raw.filter(f"tconst NOT IN ('', r'{DUMP_NULL}')")
    typed = coerce_numeric(rows_with_id, schema).selectExpr(
        *schema, f"line_no AS {dump_name}_line_no"
    )
    return typed.replace(
        list(DUMP_MISSING_VALUES), None, [name for name in schema if name != "tconst"]
    )


def clean_basics(raw: DataFrame) -> DataFrame:
    """Cast the basics dump and drop rows without an id. Text and duplicate ids are preserved."""
    return _clean_dump(raw, BASICS_SCHEMA, "basics")


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Cast the ratings dump and drop rows without an id. Value ranges are not validated."""
    return _clean_dump(raw, RATINGS_SCHEMA, "ratings")


def merge_titles(
    basics: DataFrame, ratings: DataFrame, join_type: str = "left"
) -> DataFrame:
    """Join cleaned basics and ratings on the exact id. Duplicate ids match many-to-many.

    A ``left`` join also keeps titles that have no ratings row; an ``inner`` join does not.
    """
    if join_type not in JOIN_TYPES:
        raise ValueError(f"the join type must be one of {', '.join(JOIN_TYPES)}")
    join_fn = many_to_many_left_join if join_type == "left" else many_to_many_join
    return join_fn(basics, ratings, ["tconst"]).selectExpr(*CATALOG_SCHEMA, *DUMP_ORDER)


def build_catalog(
    basics: DataFrame, ratings: DataFrame, options: MergeOptions
) -> DataFrame:
    """Join the cleaned dumps, drop rows with too many missing fields, and apply the row limit."""
    merged = merge_titles(basics, ratings, options.join_type)
    filtered = filter_max_missing(merged, options.max_missing_fields, CATALOG_SCHEMA)
    if options.row_limit <= 0:
        return filtered
    return rank_first_rows(filtered, list(DUMP_ORDER), options.row_limit, "place").drop(
        "place"
    )


def deduplicate_basics(basics: DataFrame) -> DataFrame:
    """Keep the first row per id in the cleaned basics dump."""
    return first_per_key(basics, ["tconst"], ["basics_line_no"]).drop("basics_line_no")


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the first row per id in the cleaned ratings dump."""
    return first_per_key(ratings, ["tconst"], ["ratings_line_no"]).drop(
        "ratings_line_no"
    )


def build_unique_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the first catalog row per id, deduplicating before the join to avoid fan-out."""
    return deduplicate_basics(basics).join(
        deduplicate_ratings(ratings), "tconst", "left"
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the first row per id in an already merged catalog."""
    return first_per_key(catalog, ["tconst"], list(DUMP_ORDER)).drop(*DUMP_ORDER)
