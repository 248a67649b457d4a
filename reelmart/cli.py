"""CLI for the full pipeline, its individual steps, and the incremental maintenance jobs."""

import argparse
import dataclasses
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from reelmart.catalog.merge import JOIN_TYPES, MergeOptions
from reelmart.catalog.robustness import AnalysisSettings
from reelmart.catalog.search import lookup_title
from reelmart.errors import ReelmartError
from reelmart.plans import catalog_jobs, cohort_job, list_jobs, maintenance
from reelmart.plans.load import STAGES, TITLES, load
from reelmart.plans.manifest import trace_run
from reelmart.plans.marts import reconcile_marts
from reelmart.plans.reports import export
from reelmart.plans.restore import CRAWL_TABLES, DUMP_TABLES, restore_inputs
from reelmart.plans.run import run
from reelmart.plans.workspace import Workspace
from reelmart.session import build_session
from reelmart.sources.warehouse import SAVE_MODES

_MAX_DISPLAY_ROWS = 200


def _restore(workspace: Workspace, data_dir: str) -> None:
    restore_inputs(workspace, data_dir, *DUMP_TABLES, *CRAWL_TABLES)


def _clean_merge(
    workspace: Workspace,
    join_type: str,
    max_missing_fields: int,
    row_limit: int,
    **others: Any,
) -> bool:
    options = MergeOptions(join_type, max_missing_fields, row_limit)
    return catalog_jobs.clean_merge(workspace, options, **others)


def _analyze_catalog(workspace: Workspace, **settings: Any) -> None:
    catalog_jobs.analyze_catalog(workspace, AnalysisSettings(**settings))


def _lookup(workspace: Workspace, title_id: str) -> DataFrame:
    return lookup_title(workspace.warehouse().table(TITLES.name), title_id)


def _reconcile(workspace: Workspace) -> DataFrame:
    return reconcile_marts(workspace.warehouse()).orderBy("table_name", "sort_position")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each option's ``dest`` is a parameter of the subcommand's job."""
    parser = argparse.ArgumentParser(
        prog="reelmart", description="Build the ratings warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, summary: str) -> Callable[..., Any]:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "root", help="workspace folder, on storage that all executors share"
        )
        subparser.add_argument("--database", help="database of the published tables")
        return subparser.add_argument

    enrich_kwargs = {
        "action": "store_true",
        "help": "fill the lists from the merged catalog",
    }
    force_kwargs = {
        "action": "store_true",
        "help": "redo the step even if its outputs exist",
    }

    add_arg = add_command("run", run, "run the steps, from raw files to reports")
    add_arg("--stage", choices=STAGES, default="all")
    add_arg("--enrich", **enrich_kwargs)
    add_arg(
        "--skip-publish",
        dest="publish",
        action="store_false",
        help="neither load nor export",
    )
    add_arg(
        "--resume",
        dest="force",
        action="store_false",
        help="skip finished ingest steps",
    )

    add_arg = add_command(
        "restore", _restore, "write the raw files from Parquet tables"
    )
    add_arg("data_dir", help="folder of raw Parquet tables")

    add_arg = add_command(
        "clean_merge", _clean_merge, "merge the two dumps into the typed catalog"
    )
    add_arg("--force", **force_kwargs)
    add_arg(
        "--basics",
        dest="basics_path",
        help="basics dump, if it is not in the workspace",
    )
    add_arg(
        "--ratings",
        dest="ratings_path",
        help="ratings dump, if it is not in the workspace",
    )
    add_arg("--join-type", choices=JOIN_TYPES, default="left")
    add_arg(
        "--max-missing-fields",
        type=int,
        default=0,
        help="drop rows that lack more; 0 is off",
    )
    add_arg(
        "--row-limit", type=int, default=0, help="keep only the first rows; 0 is off"
    )
    add_arg(
        "--preview-rows",
        type=int,
        default=catalog_jobs.MIN_PREVIEW_ROWS,
        help="at least 5",
    )

    add_arg = add_command(
        "analyze_catalog", _analyze_catalog, "summarise and test the catalog"
    )
    for field in dataclasses.fields(AnalysisSettings):
        flag = "--" + field.name.replace("_", "-")
        add_arg(
            flag, type=field.type, default=field.default, help="default: %(default)s"
        )

    add_arg = add_command(
        "collect", list_jobs.collect, "turn saved pages into ranked lists"
    )
    add_arg("--force", **force_kwargs)
    add_arg(
        "--pages",
        dest="pages_path",
        help="saved pages, if they are not in the workspace",
    )
    add_arg("--settings", dest="settings_path", help="JSON Lines of crawl settings")
    add_arg(
        "--file-per-page", action="store_true", help="pages are saved one to a file"
    )

    add_arg = add_command(
        "clean_lists", list_jobs.clean_lists, "clean and renumber the staged lists"
    )
    add_arg("--force", **force_kwargs)
    add_arg(
        "--lists",
        dest="lists_path",
        help="staged lists, if they are not in the workspace",
    )
    add_arg(
        "--file-per-list",
        action="store_true",
        help="each list is a file with its own header",
    )

    add_arg = add_command(
        "analyze_cohorts", cohort_job.analyze_cohorts, "profile each cleaned list"
    )
    add_arg("--enrich", **enrich_kwargs)

    add_arg = add_command("load", load, "publish the fact tables and marts")
    add_arg("--stage", choices=STAGES, default="all")
    add_arg("--if-exists", choices=SAVE_MODES, default="replace")
    add_arg(
        "--facts-only",
        dest="with_marts",
        action="store_false",
        help="leave the marts out",
    )
    add_arg(
        "--strict-ids",
        action="store_true",
        help="fail if the catalog repeats a title id",
    )

    add_arg = add_command("export", export, "export the reports as CSV")
    add_arg("--suite", choices=STAGES, default="all")

    add_arg = add_command(
        "lookup", _lookup, "show one title of the published title table"
    )
    add_arg("title_id")

    add_command(
        "manifest", trace_run, "list and verify the files that the step summaries name"
    )
    add_command(
        "reconcile", _reconcile, "check the published catalog marts against the titles"
    )

    readings_kwargs = {"help": "Parquet rows of rating readings"}
    lines_kwargs = {"help": "Parquet rows of later dump lines"}
    add_arg = add_command(
        "append", maintenance.append, "append later dumps that hold only new titles"
    )
    add_arg("lines_path", **lines_kwargs)

    add_arg = add_command(
        "upsert_titles", maintenance.upsert_titles, "merge in later dump lines"
    )
    add_arg("lines_path", **lines_kwargs)

    add_arg = add_command(
        "upsert_ratings", maintenance.upsert_ratings, "merge in later readings"
    )
    add_arg("readings_path", **readings_kwargs)

    add_arg = add_command(
        "refresh", maintenance.refresh, "publish later dump lines and readings"
    )
    add_arg("lines_path", **lines_kwargs)
    add_arg("readings_path", **readings_kwargs)

    add_command(
        "superseded",
        maintenance.superseded,
        "list old table versions that may be removed",
    )

    add_arg = add_command(
        "refresh_decades", maintenance.refresh_decades, "version the decade mart"
    )
    add_arg("lines_path", **lines_kwargs)

    add_arg = add_command("follow", maintenance.follow, "run a streaming job")
    add_arg("stream", choices=maintenance.STREAMS)
    add_arg("inbox", help="folder in which Parquet files of raw rows land")
    add_arg(
        "--interval",
        help="such as '5 minutes'; without it the job stops once it is caught up",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    job = options.pop("job")
    workspace = Workspace(build_session(), options.pop("root"), options.pop("database"))
    try:
        result = job(workspace, **options)
    except ReelmartError as exc:
        print(f"reelmart: {exc}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif isinstance(result, dict):
        print(json.dumps(result, indent=2))
    elif isinstance(result, list):
        for record in result:
            print(json.dumps(record._asdict(), default=str))
    return 0
