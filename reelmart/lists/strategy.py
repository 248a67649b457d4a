"""Turn a cohort's marts into recommendations for producing a title that is likely to be listed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, desc, expr, lit

from reelmart.catalog.summaries import filter_min_support
from reelmart.operators.ranking import first_per_key, union_by_name

_REASONS = {
    "target_genres_by_penetration": (
        "These genres place the largest share of their catalog titles on the list."
    ),
    "preferred_runtime_bin": "This is the best-rated runtime band with enough listed titles.",
    "high_consensus_vote_threshold": (
        "A title needs about this many votes to be in the most voted quarter of the list."
    ),
}


def _format_recommendation(df: DataFrame, key: str, value: Column) -> DataFrame:
    return df.select(
        "crawl_id",
        lit(key).alias("recommendation_key"),
        value.alias("recommendation"),
        lit(_REASONS[key]).alias("reason"),
    )


def build_recommendations(
    audit: DataFrame,
    runtimes: DataFrame,
    penetration: DataFrame | None = None,
    genre_count: int = 3,
    min_titles: int = 20,
) -> DataFrame:
    """Build one to three recommendations per cohort, with values formatted as strings.

    The vote threshold from the cohort ``audit`` is always included, and is ``N/A`` if there is no
    vote data. The highest-rated band in ``runtimes`` with at least ``min_titles`` titles, if any,
    is recommended, preferring the shorter on a tie. Genres are recommended only if ``penetration``
    is provided.
    """
    vote_threshold = expr("coalesce(string(core_votes_threshold_p75), 'N/A')")
    best_runtime = first_per_key(
        filter_min_support(runtimes, min_titles),
        ["crawl_id"],
        [desc("mean_rating"), "sort_position"],
    )
    recommendations = [
        _format_recommendation(
            best_runtime, "preferred_runtime_bin", col("runtime_bin")
        ),
        _format_recommendation(audit, "high_consensus_vote_threshold", vote_threshold),
    ]
    if penetration is not None:
        top_genres = (
            penetration.filter(col("sort_position") <= genre_count)
            .groupBy("crawl_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(sort_position, genre))).genre AS names"
                )
            )
        )
        recommendations.append(
            _format_recommendation(
                top_genres, "target_genres_by_penetration", array_join("names", ", ")
            )
        )
    return union_by_name(recommendations)
