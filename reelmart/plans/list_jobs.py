"""Stage 2 ingestion: collect ranked lists from saved pages and clean them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelmart.crawls import collect as crawls
from reelmart.crawls.pages import schema_hints
from reelmart.errors import MissingInputError
from reelmart.lists import cleaning
from reelmart.operators.cleaning import conform_columns
from reelmart.plans import layout
from reelmart.plans.workspace import Workspace
from reelmart.sources.filesystem import require_path
from reelmart.sources.frames import write_with_metrics
from reelmart.sources.saved_pages import (
    read_crawl_settings,
    read_page_archives,
    read_page_files,
)
from reelmart.sources.scratch import checkpoint
from reelmart.sources.staged_lists import read_list_files, read_staged_lists

_COLLECT_OUTPUTS = {
    "staged_lists": layout.STAGED_LISTS.folder,
    "sample_pages": layout.SAMPLE_PAGES,
    "schema_hints": layout.SCHEMA_HINTS,
}
_CLEANING_OUTPUTS = {
    "cleaned_lists": layout.CLEANED_LISTS.folder,
    "list_audits": layout.LIST_AUDITS,
}


def collect(
    workspace: Workspace,
    force: bool = False,
    pages_path: str | None = None,
    settings_path: str | None = None,
    file_per_page: bool = False,
) -> bool:
    """Write every crawl's staged list, fetch summary, first page and schema hint.

    Pages and crawl settings are read from the workspace unless their paths are given. Returns False
    if the step was skipped because its outputs already exist.
    """
    spark = workspace.spark
    source_path = pages_path or workspace.path(layout.SAVED_PAGES)
    outputs = _COLLECT_OUTPUTS | {"fetch_summaries": layout.FETCH_SUMMARIES}

    def run_step() -> None:
        pages = (read_page_files if file_per_page else read_page_archives)(
            spark, source_path
        )
        if settings_path:
            require_path(spark, settings_path, "crawl settings")
        settings = read_crawl_settings(
            spark, settings_path or workspace.path(layout.CRAWL_SETTINGS)
        )
        parsed = crawls.parse_pages_for_storage(pages)
        crawl_bounds = checkpoint(crawls.get_crawl_bounds(parsed, settings))
        row_count, _ = workspace.side_by_side(
            [
                partial(_write_staged_lists, workspace, parsed, crawl_bounds),
                partial(_write_samples, workspace, pages, crawl_bounds),
            ]
        )
        run_metadata = {"read": {"saved_pages": source_path}, "rows_written": row_count}
        workspace.write_summary(
            layout.COLLECT_SUMMARY, workspace.files_used({}, outputs) | run_metadata
        )

    return workspace.run_unless_done("collect", list(outputs.values()), force, run_step)


def _write_staged_lists(
    workspace: Workspace, parsed: DataFrame, ends: DataFrame
) -> int:
    ranked_lists = checkpoint(crawls.build_ranked_lists(parsed, ends))
    staged = ranked_lists.selectExpr("*", "list_rank AS line_no")
    path_columns = {
        name: lit(workspace.path(folder)) for name, folder in _COLLECT_OUTPUTS.items()
    }
    summary = crawls.summarize_fetches(
        crawls.audit_crawls(parsed, ends, ranked_lists), ends
    )
    row_count, _ = workspace.side_by_side(
        [
            partial(workspace.write, layout.STAGED_LISTS, staged),
            partial(
                workspace.write_records,
                layout.FETCH_SUMMARIES,
                summary.withColumns(path_columns),
            ),
        ]
    )
    return row_count


def _write_samples(workspace: Workspace, pages: DataFrame, ends: DataFrame) -> None:
    samples = crawls.sample_pages(pages, ends)
    workspace.write_records(layout.SAMPLE_PAGES, samples)
    stored_samples = read_page_archives(
        workspace.spark, workspace.path(layout.SAMPLE_PAGES)
    )
    workspace.write_records(layout.SCHEMA_HINTS, schema_hints(stored_samples))


def clean_lists(
    workspace: Workspace,
    force: bool = False,
    lists_path: str | None = None,
    file_per_list: bool = False,
) -> bool:
    """Write the cleaned lists, a per-list audit and an overall summary.

    The staged lists are read from the workspace unless their path is given. Returns False if the
    step was skipped because its outputs exist and no lists have been collected since it last ran.
    """
    if file_per_list and lists_path is None:
        raise MissingInputError("lists that are one file each need a path")
    source_path = lists_path or workspace.path(layout.STAGED_LISTS.folder)

    def run_step() -> None:
        if lists_path is None:
            workspace.require([layout.STAGED_LISTS])
        if file_per_list:
            df = cleaning.stage_list_files(
                read_list_files(workspace.spark, source_path)
            )
        else:
            df = read_staged_lists(workspace.spark, source_path)
        staged = checkpoint(conform_columns(df, layout.STAGED_LISTS.schema))
        workspace.store(layout.CLEANED_LISTS, cleaning.clean_lists(staged))
        _write_audit(workspace, staged, source_path)

    outputs = list(_CLEANING_OUTPUTS.values())
    return workspace.run_unless_done(
        "clean_lists", outputs, force, run_step, after=["collect"]
    )


def _write_audit(workspace: Workspace, staged: DataFrame, source_path: str) -> None:
    audit = cleaning.audit_cleaning(staged, workspace.scan(layout.CLEANED_LISTS))
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in audit.drop("crawl_id").columns
    }
    write = partial(workspace.write_records, layout.LIST_AUDITS)
    totals = write_with_metrics(write, audit, lists="count(*)", **sum_exprs)
    lineage = workspace.files_used({}, _CLEANING_OUTPUTS) | {
        "read": {"staged_lists": source_path}
    }
    workspace.write_summary(layout.CLEANING_SUMMARY, lineage | totals)
