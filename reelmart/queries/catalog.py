"""Queries on the title catalog."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog import bootstrap, robustness, spread, summaries
from reelmart.catalog.merge import MergeOptions, build_catalog
from reelmart.catalog.raking import compute_raking_weights
from reelmart.catalog.search import search_titles
from reelmart.functions.bands import CATALOG_RUNTIME_BANDS, CATALOG_VOTE_BANDS
from reelmart.queries.inputs import Inputs
from reelmart.schemas import DUMP_ORDER


def catalog_complete_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that appear in both dumps and have at most one missing field."""
    inputs = Inputs(spark, data_dir)
    options = MergeOptions(join_type="inner", max_missing_fields=1)
    return build_catalog(inputs.basics(), inputs.ratings(), options).drop(*DUMP_ORDER)


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the merged catalog, in dump order."""
    inputs = Inputs(spark, data_dir)
    preview_df = build_catalog(
        inputs.basics(), inputs.ratings(), MergeOptions(row_limit=5)
    )
    return preview_df.drop(*DUMP_ORDER)


def high_confidence_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog rows with at least 1,000 votes."""
    return robustness.filter_high_confidence(
        Inputs(spark, data_dir).rated_catalog()
    ).drop(*DUMP_ORDER)


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles rated from 8 to 10 by vote count and return the top 1,000."""
    return search_titles(Inputs(spark, data_dir).titles())


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated title count, mean rating and mean votes per genre."""
    return summaries.genre_summary(Inputs(spark, data_dir).rated_catalog())


def top_rated_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genres with the highest mean rating."""
    return summaries.top_rated_genres(genre_summary(spark, data_dir))


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and votes by release decade."""
    return summaries.decade_summary(Inputs(spark, data_dir).rated_catalog())


def runtime_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and votes by runtime band."""
    return summaries.runtime_bin_summary(Inputs(spark, data_dir).rated_catalog())


def votes_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by vote band."""
    return summaries.votes_bin_summary(Inputs(spark, data_dir).rated_catalog())


def decade_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated title count and mean rating per decade and genre."""
    return summaries.summarize_decade_genres(Inputs(spark, data_dir).rated_catalog())


def decade_top_genre_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre with the most rated titles in each decade."""
    return summaries.get_decade_top_genre_by_count(
        decade_genre_summary(spark, data_dir)
    )


def decade_top_genre_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-rated genre in each decade, among those with at least 20 titles."""
    return summaries.get_decade_top_genre_by_rating(
        decade_genre_summary(spark, data_dir)
    )


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and 95th percentile of rating, votes and runtime per genre."""
    return spread.approx_genre_quantiles(Inputs(spark, data_dir).catalog())


def subset_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size and overall means of the catalog and its high-confidence subset."""
    return robustness.compare_subsets(Inputs(spark, data_dir).catalog())


def catalog_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all vs. high-confidence titles by type and decade, with subtotals and a grand total."""
    return robustness.build_catalog_rollup(Inputs(spark, data_dir).catalog())


def genre_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's mean rating with and without low-vote titles."""
    return robustness.compare_genres(Inputs(spark, data_dir).rated_catalog())


def decade_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each decade's mean rating with and without low-vote titles."""
    return robustness.compare_decades(Inputs(spark, data_dir).rated_catalog())


def runtime_bin_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each runtime band's mean rating with and without low-vote titles."""
    return robustness.compare_bands(
        Inputs(spark, data_dir).rated_catalog(), CATALOG_RUNTIME_BANDS
    )


def votes_bin_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vote band's mean rating with and without low-vote titles."""
    return robustness.compare_bands(
        Inputs(spark, data_dir).rated_catalog(), CATALOG_VOTE_BANDS
    )


def runtime_rating_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between runtime and rating with and without low-vote titles."""
    return robustness.compute_runtime_rating_corr(
        Inputs(spark, data_dir).rated_catalog()
    )


def genre_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank changes for the ten highest-rated genres when using only high-confidence titles."""
    return robustness.compute_genre_rank_shift(Inputs(spark, data_dir).rated_catalog())


def robustness_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the robustness check at each vote band boundary to show sensitivity to the threshold."""
    return robustness.sweep_vote_thresholds(Inputs(spark, data_dir).rated_catalog())


def genre_rank_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's bootstrap probability of ranking in the top ten by rating."""
    return bootstrap.bootstrap_genre_ranks(Inputs(spark, data_dir).rated_catalog())


def hc_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that rake high-confidence titles to the catalog's type and decade marginals."""
    return compute_raking_weights(Inputs(spark, data_dir).rated_catalog())
