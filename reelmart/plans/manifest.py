"""Trace a run's lineage from its step summaries and verify the files they reference."""

from functools import partial
from typing import NamedTuple

from reelmart.errors import MissingInputError
from reelmart.plans import layout
from reelmart.plans.workspace import Workspace
from reelmart.sources.filesystem import is_complete, path_exists, read_json_document
from reelmart.sources.text_files import scan_csv

_SUMMARIES = {
    "clean_merge": layout.MERGE_SUMMARY,
    "collect": layout.COLLECT_SUMMARY,
    "clean_lists": layout.CLEANING_SUMMARY,
    "analyze_cohorts": layout.COHORT_SUMMARY,
}


class FileUse(NamedTuple):
    """A step's recorded ``read`` or ``write`` of a file or folder. Only CSV rows are counted."""

    step_name: str
    dataset: str
    direction: str
    path: str
    row_count: int | None = None


def trace_run(workspace: Workspace) -> list[FileUse]:
    """List the inputs and outputs recorded in the available step summaries.

    Raises an error listing all missing paths, if any. A partially written output counts as missing.
    """
    spark = workspace.spark
    entries = [
        FileUse(step, dataset, direction, path)
        for step, summary_path in _SUMMARIES.items()
        if (summary := read_json_document(spark, workspace.path(summary_path)))
        for direction in ("read", "write")
        for dataset, path in summary[direction].items()
    ]
    if not entries:
        raise MissingInputError(f"no step has left a summary in {workspace.root}")

    def is_present(entry: FileUse) -> bool:
        is_output_folder = entry.direction == "write" and not entry.path.endswith(
            ".json"
        )
        return (
            is_complete(spark, entry.path)
            if is_output_folder
            else path_exists(spark, entry.path)
        )

    missing = {entry.path for entry in entries if not is_present(entry)}
    if missing:
        raise MissingInputError(
            f"the summaries name missing files: {', '.join(sorted(missing))}"
        )

    def count_records(path: str) -> int:
        return scan_csv(spark, path).count()

    paths = {entry.path for entry in entries}
    csv_paths = [path for path in paths if path_exists(spark, path + "/*.{csv,csv.gz}")]
    row_counts = dict(
        zip(
            csv_paths,
            workspace.side_by_side(partial(count_records, path) for path in csv_paths),
        )
    )
    return [entry._replace(row_count=row_counts.get(entry.path)) for entry in entries]
