"""Per-genre quantiles of ratings, votes and runtimes, showing spread that means do not capture."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, map_from_arrays, percentile_approx

from reelmart.catalog.facets import explode_genres

_MEASURES = ["average_rating", "num_votes", "runtime_minutes"]


def approx_genre_quantiles(
    catalog: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles by genre and measure, shuffling only a small sketch for each.

    Unrated rows are included. ``value_count`` is the exact number of non-null values.
    """
    unpivoted = (
        explode_genres(catalog).unpivot("genre", _MEASURES, "measure", "value").dropna()
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = unpivoted.groupBy("genre", "measure").agg(
        expr("count(*) AS value_count"),
        percentile_approx("value", probabilities, round(1 / rank_error)).alias(
            "estimates"
        ),
    )
    by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "estimates"
    )
    return quantiles.select(
        "*", explode(by_percentile).alias("quantile_percent", "estimate")
    ).select("genre", "measure", "quantile_percent", "value_count", "estimate")
