"""Core winners: the titles in their cohort's top quartile for both rating and votes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, count, desc, expr, lit, percentile_approx

from reelmart.functions.text import parse_known_genre_tags
from reelmart.operators.quantiles import exact_quantiles
from reelmart.operators.ranking import with_row_number
from reelmart.operators.skew import KeySplit, split_hot_keys
from reelmart.operators.tallies import tally_aggregates, with_means

WINNER_QUANTILE = 0.75
THRESHOLDS = {"rating_threshold": "average_rating", "votes_threshold": "num_votes"}

# Maps the profile's mean columns to the metric names used in charts.
_CHART_METRICS = {
    "mean_rating": "averageRating",
    "mean_votes": "numVotes",
    "mean_runtime": "runtimeMinutes",
}


def meets_thresholds() -> Column:
    """Check whether rating and votes both meet their thresholds; null if the result is unknown."""
    return expr("average_rating >= rating_threshold AND num_votes >= votes_threshold")


def compute_winner_thresholds(
    cohorts: DataFrame, quantile: float = WINNER_QUANTILE
) -> DataFrame:
    """Compute each cohort's exact rating and vote quantiles, ignoring nulls in each column."""
    return exact_quantiles(split_hot_keys(cohorts, ["crawl_id"]), THRESHOLDS, quantile)


def approx_winner_thresholds(
    cohorts: DataFrame, quantile: float = WINNER_QUANTILE, rank_error: float = 0.001
) -> DataFrame:
    """Approximate :func:`compute_winner_thresholds` in one pass, with a small sketch per cohort."""
    accuracy = round(1 / rank_error)
    return cohorts.groupBy("crawl_id").agg(
        expr("count(average_rating) AS rating_count"),
        expr("count(num_votes) AS votes_count"),
        *(
            percentile_approx(column, quantile, accuracy).cast("double").alias(name)
            for name, column in THRESHOLDS.items()
        ),
    )


def flag_core_winners(
    cohorts: DataFrame, quantile: float = WINNER_QUANTILE
) -> DataFrame:
    """Add both thresholds and a ``core_winner`` flag, false if any compared value is null."""
    lists = split_hot_keys(cohorts, ["crawl_id"])
    return flag_by_thresholds(lists, exact_quantiles(lists, THRESHOLDS, quantile))


def flag_by_thresholds(lists: KeySplit, thresholds: DataFrame) -> DataFrame:
    """Flag titles as in :func:`flag_core_winners`, using precomputed per-cohort thresholds."""
    with_thresholds = lists.lookup(thresholds.select("crawl_id", *THRESHOLDS)).rows()
    return with_thresholds.withColumn(
        "core_winner", coalesce(meets_thresholds(), lit(False))
    )


def build_core_profile(flagged: DataFrame) -> DataFrame:
    """Compare each flagged cohort's core winners with its other titles, winners first."""
    group_stats = flagged.groupBy("crawl_id", "core_winner").agg(
        *tally_aggregates(),
        expr("avg(runtime_minutes) AS mean_runtime"),
        expr("avg(start_year) AS mean_year"),
    )
    profile = with_means(group_stats).selectExpr(
        "crawl_id",
        "IF(core_winner, 'core_winners', 'others') AS group_name",
        "core_winner",
        "title_count",
        "mean_rating",
        "mean_votes",
        "mean_runtime",
        "mean_year",
    )
    return with_row_number(profile, [desc("core_winner")], ["crawl_id"])


def unpivot_core_profile(profile: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`build_core_profile` to one metric per row for charts.

    Rows with null values are kept, but runtime rows are dropped for cohorts with no runtime data.
    """
    has_runtime = count("mean_runtime").over(Window.partitionBy("crawl_id")) > 0
    wide_profile = profile.withColumn("timed", has_runtime).withColumnsRenamed(
        _CHART_METRICS
    )
    metrics = list(_CHART_METRICS.values())
    unpivoted = wide_profile.unpivot(
        ["crawl_id", "group_name", "timed"], metrics, "metric", "metric_value"
    )
    return unpivoted.filter(
        f"timed OR metric != '{_CHART_METRICS['mean_runtime']}'"
    ).drop("timed")


def compute_cohort_stats(lists: KeySplit, is_enriched: bool = False) -> DataFrame:
    """Compute each cohort's row count, thresholds and analyses ``skipped`` due to missing data."""
    preconditions = {
        "decade_rating": "any(decade IS NOT NULL AND average_rating IS NOT NULL)",
        "core_runtime_panel": "any(runtime_minutes IS NOT NULL)",
        "runtime_bin_analysis": "any(runtime_minutes IS NOT NULL AND average_rating IS NOT NULL)",
        "genre_structure": "any(size(tags) > 0)",
        "genre_penetration": str(is_enriched),
    }
    skipped = ", ".join(
        f"IF({condition}, NULL, '{analysis}')"
        for analysis, condition in preconditions.items()
    )
    cohort_aggs = [
        expr("count(*) AS cohort_rows"),
        expr(f"concat_ws(',', {skipped}) AS skipped"),
    ]
    with_tags = lists.transform(
        lambda cohorts: cohorts.withColumn("tags", parse_known_genre_tags("genres"))
    )
    return exact_quantiles(with_tags, THRESHOLDS, WINNER_QUANTILE, cohort_aggs)


def format_cohort_audit(cohort_stats: DataFrame) -> DataFrame:
    """Format the output of :func:`compute_cohort_stats` for reporting, with rounded thresholds."""
    return cohort_stats.selectExpr(
        "crawl_id",
        "cohort_rows",
        "bround(rating_threshold, 4) AS core_rating_threshold_p75",
        "bigint(votes_threshold) AS core_votes_threshold_p75",
        "skipped",
    )
