"""Summaries of the catalog by genre, decade, runtime and votes.

Only rated rows are included, and they are not deduplicated. Means are unweighted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from reelmart.catalog.facets import Catalog, aggregate_by_facet
from reelmart.functions.bands import CATALOG_RUNTIME_BANDS, CATALOG_VOTE_BANDS, Bands
from reelmart.operators.ranking import first_per_key, top_k, with_row_number
from reelmart.operators.tallies import fill_missing_bands, with_means

MEASURES = ("title_count", "mean_rating", "mean_votes")


def filter_min_support(summary: DataFrame, min_titles: int) -> DataFrame:
    """Keep groups that meet the minimum sample size of ``min_titles`` titles."""
    return summary.filter(col("title_count") >= min_titles)


def genre_summary(catalog: Catalog) -> DataFrame:
    """Summarize each genre, highest rated first. Duplicate tags in a row are each counted."""
    summary = with_means(aggregate_by_facet(catalog, "genre")).select(
        "genre", *MEASURES
    )
    return with_row_number(summary, [desc("mean_rating"), desc("title_count"), "genre"])


def top_rated_genres(genres: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest-rated rows of :func:`genre_summary`, with no minimum title count."""
    return top_k(
        genres.select("genre", *MEASURES), [desc("mean_rating"), "genre"], count
    )


def decade_summary(catalog: Catalog) -> DataFrame:
    """Summarize each decade, earliest first."""
    summary = with_means(aggregate_by_facet(catalog, "decade")).select(
        "decade", *MEASURES
    )
    return with_row_number(summary, ["decade"])


def summarize_bands(catalog: Catalog, bands: Bands) -> DataFrame:
    """Summarize every band, including empty ones. Return no rows if no title qualifies."""
    return fill_missing_bands(
        with_means(aggregate_by_facet(catalog, bands)), bands, MEASURES
    )


def runtime_bin_summary(catalog: Catalog) -> DataFrame:
    """Summarize ratings and votes by runtime band."""
    return summarize_bands(catalog, CATALOG_RUNTIME_BANDS)


def votes_bin_summary(catalog: Catalog) -> DataFrame:
    """Summarize ratings by vote band."""
    return summarize_bands(catalog, CATALOG_VOTE_BANDS).drop("mean_votes")


def summarize_decade_genres(catalog: Catalog) -> DataFrame:
    """Summarize each combination of decade and genre present in the catalog."""
    aggregates = aggregate_by_facet(catalog, "decade_genre")
    return with_means(aggregates).select(
        "decade", "genre", "title_count", "mean_rating"
    )


def get_decade_top_genre_by_count(summary: DataFrame) -> DataFrame:
    """Return each decade's most common genre from :func:`summarize_decade_genres`.

    Ties are broken by highest mean rating.
    """
    return first_per_key(
        summary, ["decade"], [desc("title_count"), desc("mean_rating"), "genre"]
    )


def get_decade_top_genre_by_rating(
    summary: DataFrame, min_titles: int = 20
) -> DataFrame:
    """Return each decade's highest-rated genre among those with at least ``min_titles`` titles.

    Ties are broken by highest title count.
    """
    order = [desc("mean_rating"), desc("title_count"), "genre"]
    return first_per_key(filter_min_support(summary, min_titles), ["decade"], order)
