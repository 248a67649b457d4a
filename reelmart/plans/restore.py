"""Restore a workspace's input files from the archived raw tables."""

from functools import partial

from reelmart.errors import OutputExistsError
from reelmart.plans import layout
from reelmart.plans.workspace import Workspace
from reelmart.sources.dumps import write_dump
from reelmart.sources.filesystem import exists
from reelmart.sources.raw_tables import read_raw_table
from reelmart.sources.saved_pages import write_page_archives
from reelmart.sources.text_files import write_csv, write_json

DUMP_TABLES = ("title_basics", "title_ratings")
CRAWL_TABLES = ("api_pages", "crawl_runs")

_WRITERS = {
    "title_basics": (write_dump, layout.BASICS_DUMP),
    "title_ratings": (write_dump, layout.RATINGS_DUMP),
    "api_pages": (write_page_archives, layout.SAVED_PAGES),
    "crawl_runs": (write_json, layout.CRAWL_SETTINGS),
    "list_rows": (write_csv, layout.STAGED_LISTS.folder),
}


def restore_inputs(workspace: Workspace, data_dir: str, *tables: str) -> Workspace:
    """Write all rows of the given raw tables, unchanged, as job input files.

    Existing input files are never overwritten.
    """
    folders = (workspace.path(_WRITERS[table][1]) for table in tables)
    existing_folders = [folder for folder in folders if exists(workspace.spark, folder)]
    if existing_folders:
        raise OutputExistsError(
            f"these inputs already exist: {', '.join(existing_folders)}"
        )

    def restore_table(table: str) -> None:
        write, folder = _WRITERS[table]
        write(read_raw_table(workspace.spark, data_dir, table), workspace.path(folder))

    workspace.side_by_side(partial(restore_table, table) for table in tables)
    return workspace
