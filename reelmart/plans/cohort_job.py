"""Stage 2, analysis: profile the winners of every cleaned list."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from reelmart.catalog.merge import deduplicate_catalog
from reelmart.lists import genres, summaries, winners
from reelmart.lists.cohorts import enrich_cohorts, prepare_cohorts
from reelmart.lists.strategy import build_recommendations
from reelmart.operators.skew import KeySplit, split_hot_keys
from reelmart.plans import layout
from reelmart.plans.workspace import Dataset, Workspace
from reelmart.sources.filesystem import COMPRESSION_OPTIONS
from reelmart.sources.frames import create_empty_df, write_with_metrics
from reelmart.sources.scratch import checkpoint, checkpoint_scope

# Output paths, keyed by their name in the run summary.
_OUTPUTS = {
    "cohort_enrich": layout.COHORTS.folder,
    "cohort_votes_bins": layout.VOTES_BINS.folder,
    "cohort_decade_rating": layout.DECADE_RATING.folder,
    "cohort_runtime_bins": layout.RUNTIME_BINS.folder,
    "cohort_core_profile": layout.CORE_PROFILE.folder,
    "cohort_core_profile_long": layout.CORE_PROFILE_LONG.folder,
    "cohort_genre_structure": layout.GENRE_STRUCTURE.folder,
    "cohort_decade_genre_hotspots": layout.DECADE_GENRE_HOTSPOTS.folder,
    "cohort_top_genre_trends": layout.TOP_GENRE_TRENDS.folder,
    "genre_penetration": layout.GENRE_PENETRATION.folder,
    "recommendations": layout.RECOMMENDATIONS.folder,
    "cohort_audits": layout.COHORT_AUDITS,
}
# The only title columns required by the marts.
_MEASURE_COLUMNS = (
    "start_year",
    "decade",
    "runtime_minutes",
    "genres",
    "average_rating",
    "num_votes",
)


def analyze_cohorts(workspace: Workspace, enrich: bool = False) -> DataFrame:
    """Overwrite the cohorts, their marts and recommendations, and return each cohort's audit.

    With ``enrich``, the cleaned lists are first enriched from the stored merged catalog, and genre
    penetration is also computed. Otherwise, that mart is emptied to avoid leaving stale data.
    """
    sources = {"cleaned_lists": layout.CLEANED_LISTS}
    if enrich:
        sources["catalog"] = layout.MERGED_CATALOG
    workspace.require(sources.values())
    with checkpoint_scope(workspace.spark):
        if enrich:
            cleaned_df, catalog_df = map(workspace.scan, sources.values())
            cohorts_df = checkpoint(
                enrich_cohorts(cleaned_df, deduplicate_catalog(catalog_df)),
                **COMPRESSION_OPTIONS
            )
            cohort_split = _bucket_measures_by_list(cohorts_df)
            penetration_df = genres.compute_genre_penetration(
                cohort_split.rows(), catalog_df
            )
        else:
            cohorts_df = prepare_cohorts(workspace.scan(layout.CLEANED_LISTS))
            cohort_split = _bucket_measures_by_list(cohorts_df)
            penetration_df = create_empty_df(
                workspace.spark, layout.GENRE_PENETRATION.schema
            )
        audit_df = _write_marts(
            workspace, cohorts_df, cohort_split, penetration_df, enrich
        )
        metrics = write_with_metrics(
            partial(workspace.write_records, layout.COHORT_AUDITS),
            audit_df,
            cohorts="count(*)",
            rows="coalesce(sum(cohort_rows), 0)",
        )
    files = workspace.files_used(
        {name: dataset.folder for name, dataset in sources.items()}, _OUTPUTS
    )
    summary = {
        "enriched": enrich,
        "output_folder": workspace.path(layout.COHORT_OUTPUTS),
    }
    workspace.write_summary(layout.COHORT_SUMMARY, summary | files | metrics)
    return workspace.spark.read.json(
        workspace.path(layout.COHORT_AUDITS), audit_df.schema
    )


def _bucket_measures_by_list(cohorts_df: DataFrame) -> KeySplit:
    return split_hot_keys(
        cohorts_df.select("crawl_id", *_MEASURE_COLUMNS), ["crawl_id"]
    ).bucketed()


def _write_marts(
    workspace: Workspace,
    cohorts_df: DataFrame,
    cohort_split: KeySplit,
    penetration_df: DataFrame,
    enriched: bool,
) -> DataFrame:
    """Write every CSV output and return the audit.

    Pre-aggregation barely reduces the row count of a short list, so non-hot lists are aggregated
    within their buckets and only the tallies of hot lists are shuffled.
    """

    def write_all(outputs: Sequence[tuple[Dataset, DataFrame]]) -> None:
        workspace.side_by_side(partial(workspace.write, *output) for output in outputs)

    def write_profile_and_vote_bands() -> DataFrame:
        stats_df = checkpoint(winners.compute_cohort_stats(cohort_split, enriched))
        profile_df = winners.build_core_profile(
            winners.flag_by_thresholds(cohort_split, stats_df)
        )
        write_all(
            [
                (layout.CORE_PROFILE, profile_df),
                (layout.VOTES_BINS, summaries.summarize_vote_bands(cohort_split)),
            ]
        )
        return winners.format_cohort_audit(stats_df)

    by_period = cohort_split.transform(summaries.period_tallies)
    by_genre = cohort_split.transform(genres.genre_tallies)
    by_decade_and_genre = cohort_split.transform(
        lambda df: genres.genre_tallies(df, "decade")
    )
    decade_genre_stats = by_decade_and_genre.transform(genres.decade_genre_cells)
    independent_outputs = [
        (layout.DECADE_RATING, by_period.transform(summaries.decade_rating).rows()),
        (layout.RUNTIME_BINS, by_period.transform(summaries.runtime_bins).rows()),
        (layout.GENRE_STRUCTURE, by_genre.transform(genres.genre_structure).rows()),
        (
            layout.DECADE_GENRE_HOTSPOTS,
            decade_genre_stats.transform(genres.decade_genre_hotspots).rows(),
        ),
        (
            layout.TOP_GENRE_TRENDS,
            decade_genre_stats.transform(genres.top_genre_trends).rows(),
        ),
        (layout.GENRE_PENETRATION, penetration_df),
        (layout.COHORTS, cohorts_df),
    ]
    audit_df, _ = workspace.side_by_side(
        [write_profile_and_vote_bands, partial(write_all, independent_outputs)]
    )
    long_profile_df = winners.unpivot_core_profile(workspace.read(layout.CORE_PROFILE))
    stored_penetration_df = (
        workspace.read(layout.GENRE_PENETRATION) if enriched else None
    )
    recommendations_df = build_recommendations(
        audit_df, workspace.read(layout.RUNTIME_BINS), stored_penetration_df
    )
    write_all(
        [
            (layout.CORE_PROFILE_LONG, long_profile_df),
            (layout.RECOMMENDATIONS, recommendations_df),
        ]
    )
    return audit_df
