"""Prepare cleaned lists for analysis, with optional enrichment from the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, sort_array

from reelmart.functions.numbers import decade_of
from reelmart.functions.text import parse_known_genre_tags
from reelmart.lists.cleaning import list_members
from reelmart.operators.cleaning import filter_valid_ids
from reelmart.operators.skew import lookup_join, split_hot_keys
from reelmart.schemas import COHORT

# The catalog is the source of truth for title metadata. The list has more recent ratings and votes.
_CATALOG_PRIORITY_COLUMNS = ("title_type", "start_year", "runtime_minutes", "genres")
_LIST_PRIORITY_COLUMNS = ("average_rating", "num_votes")


def prepare_cohorts(lists: DataFrame) -> DataFrame:
    """Rename ``release_year`` to ``start_year``, add ``decade`` and select the cohort columns."""
    renamed = lists.withColumnRenamed("release_year", "start_year")
    return renamed.withColumn("decade", decade_of("start_year")).selectExpr(*COHORT)


def _join_catalog(lists: DataFrame, titles: DataFrame) -> DataFrame:
    """Join the catalog columns onto each listed title, prefixed with ``catalog_``."""
    columns = ("primary_title", *_CATALOG_PRIORITY_COLUMNS, *_LIST_PRIORITY_COLUMNS)
    catalog = titles.selectExpr(
        "tconst",
        "true AS in_catalog",
        *(f"{name} AS catalog_{name}" for name in columns),
    )
    return lookup_join(
        lists.withColumnRenamed("release_year", "start_year"), catalog, ["tconst"]
    )


def enrich_cohorts(lists: DataFrame, titles: DataFrame) -> DataFrame:
    """Enrich cleaned lists from ``titles``, which must have one row per id.

    The catalog takes precedence for type, year, runtime and genres. The list takes precedence for
    rating, votes and non-empty titles. Nulls fall back to the other source, and no rows are added
    or dropped.
    """
    coalesce_exprs = {
        name: f"coalesce(catalog_{name}, {name})" for name in _CATALOG_PRIORITY_COLUMNS
    }
    coalesce_exprs |= {
        name: f"coalesce({name}, catalog_{name})" for name in _LIST_PRIORITY_COLUMNS
    }
    coalesce_exprs["title"] = "coalesce(nullif(title, ''), catalog_primary_title, '')"
    joined = _join_catalog(lists, titles)
    return prepare_cohorts(
        joined.withColumns({name: expr(sql) for name, sql in coalesce_exprs.items()})
    )


def get_enriched_genres(staged: DataFrame, basics: DataFrame) -> DataFrame:
    """Compute only ``crawl_id, tconst, genres`` of the enriched cohorts from the staged lists.

    Ratings are not required. Hot keys are detected before the lists are deduplicated.
    """
    members = split_hot_keys(filter_valid_ids(staged), ["tconst"]).transform(
        list_members
    )
    joined = members.lookup(
        basics.selectExpr("tconst", "genres AS catalog_genres")
    ).rows()
    return joined.selectExpr(
        "crawl_id", "tconst", "coalesce(catalog_genres, genres) AS genres"
    )


def reconcile_with_catalog(lists: DataFrame, titles: DataFrame) -> DataFrame:
    """Count each list's conflicts with the catalog, i.e. values that enrichment would overwrite.

    A conflict requires a value on both sides. Genres are compared as sets of known tags.
    """
    joined = _join_catalog(lists, titles).withColumns(
        {
            name: sort_array(array_distinct(parse_known_genre_tags(name)))
            for name in ("genres", "catalog_genres")
        }
    )
    genres_differ = (
        "size(genres) > 0 AND size(catalog_genres) > 0 AND genres != catalog_genres"
    )
    return joined.groupBy("crawl_id").agg(
        expr("count(*) AS cohort_rows"),
        expr("count_if(in_catalog IS NULL) AS unmatched_titles"),
        expr("count_if(start_year != catalog_start_year) AS year_conflicts"),
        expr(
            "count_if(runtime_minutes != catalog_runtime_minutes) AS runtime_conflicts"
        ),
        expr(f"count_if({genres_differ}) AS genre_conflicts"),
        expr("avg(abs(average_rating - catalog_average_rating)) AS mean_rating_gap"),
    )
