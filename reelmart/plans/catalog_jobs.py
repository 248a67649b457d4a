"""Stage 1: merge the two dumps, then summarize the catalog."""

import time
from collections.abc import Iterable
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from reelmart.catalog import robustness, summaries
from reelmart.catalog.facets import TallyCube
from reelmart.catalog.merge import (
    MergeOptions,
    build_catalog,
    clean_basics,
    clean_ratings,
)
from reelmart.catalog.robustness import AnalysisSettings
from reelmart.operators.profiling import profile_table
from reelmart.operators.ranking import head_rows
from reelmart.plans import layout
from reelmart.plans.workspace import Workspace
from reelmart.schemas import (
    BASICS_SCHEMA,
    DUMP_MISSING_VALUES,
    DUMP_ORDER,
    RATINGS_SCHEMA,
)
from reelmart.sources.dumps import read_dump
from reelmart.sources.scratch import checkpoint, checkpoint_scope

MIN_PREVIEW_ROWS = 5

_SAMPLE_ROWS = 3
_MERGE_OUTPUTS = {
    "catalog": layout.MERGED_CATALOG.folder,
    "preview": layout.CATALOG_PREVIEW.folder,
    "profile": layout.DUMP_PROFILES,
}


def clean_merge(
    workspace: Workspace,
    options: MergeOptions = MergeOptions(),
    force: bool = False,
    basics_path: str | None = None,
    ratings_path: str | None = None,
    preview_rows: int = MIN_PREVIEW_ROWS,
) -> bool:
    """Write the merged catalog, a profile of each dump, a preview and a run summary.

    The dumps are read from the workspace unless their paths are given. ``preview_rows`` is clamped
    to a minimum of five. Returns False if the job was skipped because its outputs already exist.
    """
    basics_path = basics_path or workspace.path(layout.BASICS_DUMP)
    ratings_path = ratings_path or workspace.path(layout.RATINGS_DUMP)
    outputs = [layout.MERGED_CATALOG.folder, layout.CATALOG_PREVIEW.folder]
    preview_rows = max(preview_rows, MIN_PREVIEW_ROWS)
    run_merge = partial(
        _merge_dumps, workspace, basics_path, ratings_path, options, preview_rows
    )
    return workspace.run_unless_done("clean_merge", outputs, force, run_merge)


def _merge_dumps(
    workspace: Workspace,
    basics_path: str,
    ratings_path: str,
    options: MergeOptions,
    preview_rows: int,
) -> None:
    start_time = time.monotonic()
    # Gzip is not splittable, so decompress each dump once into a splittable checkpoint.
    raw_basics_df, raw_ratings_df = workspace.side_by_side(
        [
            lambda: checkpoint(read_dump(workspace.spark, basics_path, BASICS_SCHEMA)),
            lambda: checkpoint(
                read_dump(workspace.spark, ratings_path, RATINGS_SCHEMA)
            ),
        ]
    )
    basics_df = clean_basics(raw_basics_df)
    ratings_df = clean_ratings(raw_ratings_df)
    merged_count, basics_count, ratings_count, *profiles = workspace.side_by_side(
        [
            lambda: _write_catalog(
                workspace, build_catalog(basics_df, ratings_df, options), preview_rows
            ),
            basics_df.count,
            ratings_df.count,
            lambda: _profile_dump(raw_basics_df, "title_basics", BASICS_SCHEMA),
            lambda: _profile_dump(raw_ratings_df, "title_ratings", RATINGS_SCHEMA),
        ]
    )
    workspace.write_summary(layout.DUMP_PROFILES, dict(profiles))
    workspace.write_summary(
        layout.MERGE_SUMMARY,
        workspace.files_used({}, _MERGE_OUTPUTS)
        | {
            "read": {"title_basics": basics_path, "title_ratings": ratings_path},
            "settings": asdict(options),
            "rows_after_clean_basics": basics_count,
            "rows_after_clean_ratings": ratings_count,
            "rows_after_merge": merged_count,
            "elapsed_seconds": round(time.monotonic() - start_time, 2),
        },
    )


def _write_catalog(
    workspace: Workspace, catalog_df: DataFrame, preview_rows: int
) -> int:
    """Write the catalog and its preview, and return the catalog's row count."""
    row_count = workspace.store(layout.MERGED_CATALOG, catalog_df)
    stored_df = workspace.scan(layout.MERGED_CATALOG)
    workspace.write(
        layout.CATALOG_PREVIEW, head_rows(stored_df, list(DUMP_ORDER), preview_rows)
    )
    return row_count


def _profile_dump(
    raw_df: DataFrame, table_name: str, columns: Iterable[str]
) -> tuple[str, dict[str, Any]]:
    profile_df = profile_table(raw_df, table_name, list(columns), DUMP_MISSING_VALUES)
    column_stats = profile_df.orderBy("sort_position").collect()
    sample_rows = head_rows(raw_df, ["line_no"], _SAMPLE_ROWS).drop("line_no").collect()
    return table_name, {
        "row_count": column_stats[0].row_count,
        "columns": list(columns),
        "missing_percent": {
            row.column_name: row.missing_percent for row in column_stats
        },
        "sample_rows": [row.asDict() for row in sample_rows],
    }


def analyze_catalog(
    workspace: Workspace, settings: AnalysisSettings = AnalysisSettings()
) -> None:
    """Overwrite the eight catalog summaries using two passes over the stored merged catalog."""
    with checkpoint_scope(workspace.spark):
        catalog_df = workspace.scan(layout.MERGED_CATALOG)
        cube = TallyCube.of(catalog_df, settings.min_votes)
        decade_genres_df = summaries.summarize_decade_genres(cube)
        top_rated_df = summaries.get_decade_top_genre_by_rating(
            decade_genres_df, settings.min_decade_genre_titles
        )
        outputs = [
            (
                layout.ROBUSTNESS_SUMMARY,
                robustness.summarize_robustness(catalog_df, settings, cube),
            ),
            (
                layout.SUBSET_COMPARISON,
                robustness.compare_subsets(cube, settings.min_votes),
            ),
            (layout.GENRE_SUMMARY, summaries.genre_summary(cube)),
            (layout.DECADE_SUMMARY, summaries.decade_summary(cube)),
            (layout.RUNTIME_BIN_SUMMARY, summaries.runtime_bin_summary(cube)),
            (layout.VOTES_BIN_SUMMARY, summaries.votes_bin_summary(cube)),
            (
                layout.DECADE_TOP_GENRE_BY_COUNT,
                summaries.get_decade_top_genre_by_count(decade_genres_df),
            ),
            (layout.DECADE_TOP_GENRE_BY_RATING, top_rated_df),
        ]
        workspace.side_by_side(partial(workspace.write, *output) for output in outputs)
