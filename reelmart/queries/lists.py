"""Queries on the ranked lists."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.catalog.summaries import genre_summary
from reelmart.lists import across, genres, summaries, winners
from reelmart.lists.cleaning import conform_list_files
from reelmart.lists.cohorts import enrich_cohorts
from reelmart.lists.coverage import compute_search_coverage
from reelmart.lists.strategy import build_recommendations
from reelmart.operators.skew import split_hot_keys
from reelmart.queries.inputs import Inputs
from reelmart.ratings.readings import ratings_at_crawl_start
from reelmart.sources.scratch import checkpoint


def _decade_genre_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cohorts_df = Inputs(spark, data_dir).cohorts()
    decade_genre_df = genres.decade_genre_cells(
        genres.genre_tallies(cohorts_df, "decade")
    )
    # Co-locate each cohort's few aggregate rows so downstream summaries avoid another shuffle.
    return decade_genre_df.repartition("crawl_id")


def _period_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.period_tallies(Inputs(spark, data_dir).cohorts())


def list_files_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all staged CSV files to the common list schema, regardless of their headers."""
    return conform_list_files(Inputs(spark, data_dir).raw("list_files"))


def cohort_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned lists by filling and correcting values from the catalog."""
    inputs = Inputs(spark, data_dir)
    return enrich_cohorts(inputs.lists(), inputs.titles())


def cohort_votes_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each list's ratings by vote band."""
    cohorts_df = Inputs(spark, data_dir).stored_cohorts()
    return summaries.summarize_vote_bands(split_hot_keys(cohorts_df, ["crawl_id"]))


def cohort_decade_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each list's ratings and votes by release decade."""
    return summaries.decade_rating(_period_tallies(spark, data_dir))


def cohort_runtime_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each list's ratings and votes by runtime band."""
    return summaries.runtime_bins(_period_tallies(spark, data_dir))


def cohort_genre_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre distribution of each list."""
    return genres.genre_structure(
        genres.genre_tallies(Inputs(spark, data_dir).cohorts())
    )


def cohort_decade_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a matrix of title counts by decade and genre for each list."""
    return genres.build_decade_genre_matrix(_decade_genre_cells(spark, data_dir))


def cohort_decade_genre_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common genre per list and decade."""
    return genres.decade_genre_hotspots(_decade_genre_cells(spark, data_dir))


def cohort_top_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trends by decade for each list's top six genres."""
    return genres.top_genre_trends(_decade_genre_cells(spark, data_dir))


def cohort_winner_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each list's exact top-quartile rating and vote thresholds."""
    return winners.compute_winner_thresholds(Inputs(spark, data_dir).stored_cohorts())


def approx_winner_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each list's top-quartile rating and vote thresholds in a single pass."""
    return winners.approx_winner_thresholds(Inputs(spark, data_dir).members())


def cohort_core_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each listed title is in its list's top quartile for both rating and votes."""
    flagged_df = winners.flag_core_winners(
        Inputs(spark, data_dir).stored_cohorts("tconst")
    )
    return flagged_df.select("crawl_id", "tconst", *winners.THRESHOLDS, "core_winner")


def cohort_core_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each list's core winners with its other titles."""
    cohorts_df = Inputs(spark, data_dir).stored_cohorts("runtime_minutes", "start_year")
    return winners.build_core_profile(winners.flag_core_winners(cohorts_df))


def cohort_core_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each list's core winner profile to one metric per row."""
    return winners.unpivot_core_profile(cohort_core_profile(spark, data_dir))


def cohort_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended runtime and vote threshold per list, without catalog enrichment."""
    cohorts_df = Inputs(spark, data_dir).stored_cohorts(
        "runtime_minutes", "decade", "genres"
    )
    audit_df = winners.format_cohort_audit(
        winners.compute_cohort_stats(split_hot_keys(cohorts_df, ["crawl_id"]))
    )
    return build_recommendations(
        audit_df, summaries.runtime_bins(summaries.period_tallies(cohorts_df))
    )


def genre_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each genre's catalog titles that appear in each list."""
    inputs = Inputs(spark, data_dir)
    return genres.compute_genre_penetration(inputs.listed_genres(), inputs.basics())


def approx_genre_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the share of each genre's catalog titles that appear in any list."""
    inputs = Inputs(spark, data_dir)
    return genres.approx_genre_penetration(inputs.listed_genres(), inputs.basics())


def cross_stage_genre_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each genre's concentration per list, relative to the rated catalog."""
    catalog_genres_df = checkpoint(
        genre_summary(Inputs(spark, data_dir).rated_catalog())
    )
    return genres.genre_bias(cohort_genre_structure(spark, data_dir), catalog_genres_df)


def list_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that were added, removed or reranked between successive crawls of a search."""
    inputs = Inputs(spark, data_dir)
    return across.compute_rank_changes(inputs.lists(), inputs.raw("crawl_runs"))


def title_list_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank titles across all lists by how often they appear and how often they are winners."""
    return across.rank_titles_by_presence(Inputs(spark, data_dir).lists())


def list_consensus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a consensus score for each listed title, adjusted for the strength of its lists."""
    return across.consensus_scores(Inputs(spark, data_dir).lists())


def list_ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed title's rating as of its crawl's start time."""
    inputs = Inputs(spark, data_dir)
    cohorts_df = inputs.stored_cohorts("tconst")
    return ratings_at_crawl_start(
        cohorts_df, inputs.raw("crawl_runs"), inputs.readings()
    )


def list_search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each list's coverage of the catalog titles in its search's rating range."""
    inputs = Inputs(spark, data_dir)
    cohorts_df = inputs.stored_cohorts("tconst")
    return compute_search_coverage(
        cohorts_df, inputs.raw("crawl_runs"), inputs.titles()
    )
