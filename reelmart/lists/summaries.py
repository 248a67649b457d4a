"""Summaries of each cohort by votes, decade and runtime."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from reelmart.catalog.summaries import MEASURES
from reelmart.functions.bands import COHORT_RUNTIME_BANDS, COHORT_VOTE_BANDS, Bands
from reelmart.operators.quantiles import exact_quantiles
from reelmart.operators.skew import KeySplit
from reelmart.operators.tallies import (
    merge_tallies,
    fill_missing_bands,
    tally,
    tally_aggregates,
    with_means,
)


def summarize_vote_bands(
    lists: KeySplit, bands: Bands = COHORT_VOTE_BANDS
) -> DataFrame:
    """Summarize each cohort's rated titles by vote band, including the exact median rating.

    ``lists`` must be split by crawl. Every band is returned for every cohort, even if none of its
    titles has both a rating and a vote count.
    """
    band_position = when(isnotnull("average_rating"), bands.position())
    banded = lists.transform(
        lambda cohorts: cohorts.withColumn("sort_position", band_position)
    )
    groups = replace(banded, keys=["crawl_id", "sort_position"])
    summary = exact_quantiles(
        groups, {"median_rating": "average_rating"}, 0.5, tally_aggregates()
    )
    measures = ("title_count", "mean_rating", "median_rating", "mean_votes")
    return fill_missing_bands(with_means(summary), bands, measures, ["crawl_id"])


def period_tallies(
    cohorts: DataFrame, bands: Bands = COHORT_RUNTIME_BANDS
) -> DataFrame:
    """Pre-aggregate each cohort's rated titles by decade and runtime band.

    The result is the input to :func:`runtime_bins` and :func:`decade_rating`.
    """
    rated_titles = cohorts.filter("average_rating IS NOT NULL")
    has_runtime = isnotnull(bands.measure).alias("timed")
    return tally(
        rated_titles,
        "crawl_id",
        "decade",
        has_runtime,
        bands.position().alias("sort_position"),
    )


def runtime_bins(tallies: DataFrame, bands: Bands = COHORT_RUNTIME_BANDS) -> DataFrame:
    """Summarize cohorts by runtime band, omitting those where no rated title has a runtime."""
    summary = with_means(
        merge_tallies(tallies.filter("timed"), "crawl_id", "sort_position")
    )
    return fill_missing_bands(summary, bands, MEASURES, ["crawl_id"])


def decade_rating(tallies: DataFrame) -> DataFrame:
    """Summarize each cohort's rated titles by decade."""
    summary = with_means(
        merge_tallies(tallies.filter("decade IS NOT NULL"), "crawl_id", "decade")
    )
    return summary.select("crawl_id", "decade", *MEASURES)
